"""Table-backed history for streaming deduplication and joins.

When a duplicate or join match can arrive arbitrarily late, rows can never be evicted. Keeping that
history in the state store would cause unbounded state growth on the executors.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, split, substring_index

from waferline.functions.instants import utc_date
from waferline.operators.joins import join_null_safe
from waferline.plans.tables import SLICE, UNDATED
from waferline.schema import START_TIME_COL
from waferline.sources.namespace import Namespace, Table
from waferline.streaming.sizing import scale_shuffle_partitions


def append_unseen(
    namespace: Namespace, table: Table, batch: DataFrame, batch_id: int
) -> None:
    """Deduplicate the batch and append the rows not present in earlier batches."""
    new_df, shuffle_inputs = batch.distinct(), [batch]
    if namespace.exists(table):
        history_df = filter_by_start_dates(
            filter_before_batch(namespace.read(table), batch_id), get_start_dates(batch)
        )
        new_df = join_null_safe(new_df, history_df, new_df.columns, "left_anti")
        shuffle_inputs.append(history_df)
    with scale_shuffle_partitions(new_df.sparkSession, shuffle_inputs):
        namespace.append_batch(table, new_df, batch_id)


def filter_by_batch(history_df: DataFrame, batch_id: int) -> DataFrame:
    """Return the rows appended by the given batch."""
    return history_df.filter(substring_index(SLICE, "_", -1) == str(batch_id))


def filter_before_batch(history_df: DataFrame, batch_id: int) -> DataFrame:
    """Return the rows appended before ``batch_id``, which must be the latest batch."""
    return history_df.filter(substring_index(SLICE, "_", -1) != str(batch_id))


def filter_by_slices(history_df: DataFrame, prefixes: Iterable[str]) -> DataFrame:
    """Return rows for the given dates or buckets across all batches, pruning other partitions."""
    return history_df.filter(substring_index(SLICE, "_", 1).isin(sorted(prefixes)))


def is_mixed_slice() -> Column:
    """Return a predicate for slices with no process in their name, which may hold any process."""
    return array_size(split(SLICE, "_")) == 2


def filter_by_process(history_df: DataFrame, process: str) -> DataFrame:
    """Return the rows for ``process``, pruning partitions specific to other processes."""
    pruned_df = history_df.filter(
        is_mixed_slice() | col(SLICE).contains(f"_{process}_")
    )
    return pruned_df.filter(col("process") == process)


def get_start_dates(df: DataFrame) -> list[date | None]:
    """Return the distinct UTC start dates of the runs in ``df``.

    For stored history, dates are parsed from the input files' partition paths without reading rows.
    """
    if SLICE in df.columns:
        days = {
            path.rpartition(f"/{SLICE}=")[2].partition("_")[0]
            for path in df.inputFiles()
        }
        return [None if day == UNDATED else date.fromisoformat(day) for day in days]
    return [day for (day,) in df.select(utc_date(START_TIME_COL)).distinct().collect()]


def filter_by_start_dates(
    history_df: DataFrame, dates: Iterable[date | None]
) -> DataFrame:
    """Return the rows for runs that started on the given dates. None selects undated runs."""
    return filter_by_slices(
        history_df, {day.isoformat() if day else UNDATED for day in dates}
    )
