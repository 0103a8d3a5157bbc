"""Streaming validation, deduplication and pairing of individual readings."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, isnull

from waferline.functions.instants import (
    elapsed_microseconds,
    to_microseconds,
    period_index,
)
from waferline.functions.numeric import is_finite
from waferline.operators.profiling import with_rejection_reason
from waferline.plans.tables import (
    DISTINCT_READINGS,
    PAIRING_READINGS,
    PROBE_FINAL_PAIRS,
    REJECTED_READINGS,
    VALID_READINGS,
)
from waferline.schema import START_TIME_COL, VALUE_COL
from waferline.settings import FINAL_TEST, PROBER
from waferline.sources.namespace import Namespace
from waferline.streaming.history import (
    append_unseen,
    filter_before_batch,
    is_mixed_slice,
    filter_by_batch,
    filter_by_process,
    get_start_dates,
    filter_by_start_dates,
)
from waferline.streaming.sinks import write_incremental
from waferline.streaming.sizing import (
    FILE_BYTES_PER_TASK,
    estimate_size_in_bytes,
    limit_input_partition_size,
)

_DIE_KEY = ("serial_number", "chip")


def validate_readings(
    namespace: Namespace, points: DataFrame, limits: DataFrame
) -> None:
    """Append valid points to the valid readings table and quarantine the rest with a reason."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = with_rejection_reason(batch_df, limits)
        is_valid = isnull("reason")
        namespace.append_batch(
            VALID_READINGS, validated_df.filter(is_valid).drop("reason"), batch_id
        )
        namespace.append_batch(
            REJECTED_READINGS, validated_df.filter(~is_valid), batch_id
        )

    write_incremental(namespace, VALID_READINGS, points, write_batch)


def deduplicate_readings(namespace: Namespace, points: DataFrame) -> None:
    """Append distinct readings, dropping duplicates no matter how late they arrive.

    Duplicates match on every column except ``ingested_at``, so a retest with a different value is
    kept. Each task holds its distinct readings in memory, so the task count scales with batch size.
    """
    write_batch = partial(append_unseen, namespace, DISTINCT_READINGS)
    with limit_input_partition_size(points.sparkSession):
        write_incremental(
            namespace, DISTINCT_READINGS, points.drop("ingested_at"), write_batch
        )


def pair_probe_and_final(
    namespace: Namespace, points: DataFrame, within: timedelta = timedelta(days=30)
) -> None:
    """Join each die's prober readings to final tests that started at most ``within`` later.

    Either side may arrive first, with no limit on lateness. Each pair is appended once, by the
    batch that first completes it, and only stored dates within the join window of the new rows are
    read. The two sides are partitioned separately, so each can be read without scanning the other.
    """

    def filter_to_join_window(
        stored_df: DataFrame, new_df: DataFrame, direction: int
    ) -> DataFrame:
        offsets = [timedelta(days=direction * n) for n in range(1 - (-within).days)]
        return filter_by_start_dates(
            stored_df,
            (day + offset for day in get_start_dates(new_df) for offset in offsets),
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not _is_stored_in_mixed_layout(namespace, batch_id):
            append_unseen(namespace, PAIRING_READINGS, batch_df, batch_id)
        stored_df = namespace.read(PAIRING_READINGS)
        all_probes, all_finals = (
            filter_by_process(stored_df, process) for process in (PROBER, FINAL_TEST)
        )
        new_probes, new_finals = (
            filter_by_batch(df, batch_id) for df in (all_probes, all_finals)
        )
        candidate_finals = filter_to_join_window(all_finals, new_probes, 1)
        prior_probes = filter_to_join_window(
            filter_before_batch(all_probes, batch_id), new_finals, -1
        )
        pairs = _join_probes_to_finals(new_probes, candidate_finals, within).union(
            _join_probes_to_finals(prior_probes, new_finals, within)
        )
        namespace.append_batch(PROBE_FINAL_PAIRS, pairs, batch_id)

    eligible_points = points.filter(
        col("process").isin(PROBER, FINAL_TEST) & is_finite(col(VALUE_COL))
    )
    readings = eligible_points.select(
        *_DIE_KEY, "process", START_TIME_COL, VALUE_COL
    ).dropna()
    write_incremental(namespace, PROBE_FINAL_PAIRS, readings, write_batch)


def _is_stored_in_mixed_layout(namespace: Namespace, batch_id: int) -> bool:
    """Check if a replayed batch is stored in the legacy layout, where both sides share a slice.

    Writing it again would duplicate the data in those slices instead of overwriting them.
    """
    if not namespace.exists(PAIRING_READINGS):
        return False
    return bool(
        filter_by_batch(namespace.read(PAIRING_READINGS), batch_id)
        .filter(is_mixed_slice())
        .inputFiles()
    )


def _join_probes_to_finals(
    probes: DataFrame, finals: DataFrame, within: timedelta
) -> DataFrame:
    """Join on die and time period, so a frequently probed die is not joined to its full history."""
    period = period_index(START_TIME_COL, within or timedelta(days=1))
    if not (probes.inputFiles() and finals.inputFiles()):
        # Short-circuit the join, or Spark would fully scan one side before finding the other empty.
        probes = probes.limit(0)
    elif (
        min(estimate_size_in_bytes(probes), estimate_size_in_bytes(finals))
        > FILE_BYTES_PER_TASK
    ):
        # Force a sort-merge join: files that look small enough to broadcast may not fit in memory.
        probes = probes.hint("merge")

    def prepare_join_side(df: DataFrame, prefix: str, period_col: Column) -> DataFrame:
        reading_cols = col(START_TIME_COL).alias(f"{prefix}_start"), col(
            VALUE_COL
        ).alias(f"{prefix}_value")
        return df.select(*_DIE_KEY, period_col.alias("period"), *reading_cols)

    return (
        prepare_join_side(probes, "probe", period)
        .join(
            prepare_join_side(finals, "final", explode(array(period - 1, period))),
            [*_DIE_KEY, "period"],
        )
        .filter(
            elapsed_microseconds("probe_start", "final_start").between(
                0, to_microseconds(within)
            )
        )
        .withColumn("value_shift", col("final_value") - col("probe_value"))
        .drop("period")
    )
