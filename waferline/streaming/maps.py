"""Build wafer maps and their verdicts from a stream of points."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    greatest,
    lit,
    substring_index,
    timestamp_micros,
    unix_micros,
)

from waferline.functions.arrays import array_mean
from waferline.functions.instants import to_microseconds, utc_week
from waferline.operators.maps import assemble_wafermaps, merge_wafermaps
from waferline.operators.scoring import with_verdict
from waferline.plans.silver import merge_maps, merge_points
from waferline.plans.tables import (
    BOUNDED_MAPS,
    BUCKET,
    CLOSED_MAPS,
    CLOSING_MAPS,
    WAFER_MAPS,
    WAFER_STATUS,
)
from waferline.schema import MAP_KEY, START_TIME_COL, VALUE_COL
from waferline.settings import LATENESS_LIMIT, Scoring
from waferline.sources.namespace import Namespace, Table
from waferline.streaming.sinks import write_incremental

# Lateness is based on start time, so with a lateness limit a resumed run gets one map per start.
RUN_KEY = (*MAP_KEY, START_TIME_COL)

# Spark does not prune columns across ``foreachBatch``, so streams select what they need up front.
_DIE_COLUMNS = (*RUN_KEY, "x", "y", VALUE_COL)


def stream_wafermaps(namespace: Namespace, points: DataFrame) -> None:
    """Incrementally update the wafer map table, accepting arbitrarily late rows.

    The table serves as the state: each batch is merged into the existing dies of its maps. The
    merge keeps the maximum value, so replaying a batch is idempotent.
    """
    df = points.select(*_DIE_COLUMNS)
    write_incremental(
        namespace, WAFER_MAPS, df, lambda batch_df, _: merge_points(namespace, batch_df)
    )


def stream_wafermaps_bounded(
    namespace: Namespace, points: DataFrame, lateness: timedelta = LATENESS_LIMIT
) -> None:
    """Maintain one map per key and start time, dropping rows of runs past the lateness limit.

    A run is past the limit once an earlier batch contains a run that started at least ``lateness``
    after it. Its stored map is then final, so each batch only rewrites recent weeks. A cutoff based
    on the latest start time is persisted per batch. A Spark watermark would truncate to
    milliseconds, lag by one batch and duplicate each open die in the state store.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _merge_open_runs(namespace, BOUNDED_MAPS, batch_df, batch_id, lateness)

    write_incremental(
        namespace, BOUNDED_MAPS, points.select(*_DIE_COLUMNS), write_batch
    )


def stream_closed_maps(
    namespace: Namespace,
    readings: DataFrame,
    lateness: timedelta = LATENESS_LIMIT,
    threshold: float = Scoring.threshold,
) -> None:
    """Append each run's verdict once, in the batch where the run passes the lateness limit.

    Until then, its dies are stored as in ``stream_wafermaps_bounded``.
    """
    values = col("wafer_map.rh")
    min_max_columns = {"min_value": array_min(values), "max_value": array_max(values)}

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_newly_closed = _merge_open_runs(
            namespace, CLOSING_MAPS, batch_df, batch_id, lateness
        )
        runs_df = namespace.read(CLOSING_MAPS).filter(is_newly_closed)
        verdicts_df = with_verdict(runs_df.withColumns(min_max_columns), threshold)
        closed_df = verdicts_df.select(
            *RUN_KEY, "measurement_count", "spread", "wafer_status"
        )
        namespace.append_batch(CLOSED_MAPS, closed_df, batch_id)

    write_incremental(
        namespace, CLOSED_MAPS, readings.select(*_DIE_COLUMNS), write_batch
    )


def stream_wafer_status(
    namespace: Namespace, readings: DataFrame, threshold: float = Scoring.threshold
) -> None:
    """Incrementally update each map's statistics and verdict from its valid readings.

    The table also stores the dies, because a higher repeat reading can raise a map's minimum.
    """

    def merge_status(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        values = col("wafer_map.rh")
        stats = {
            "mean_value": array_mean(values),
            "min_value": array_min(values),
            "max_value": array_max(values),
            "last_ingested_at": greatest(
                "last_ingested_at", "previous.last_ingested_at"
            ),
        }
        merged_df = (
            merge_wafermaps(existing_df, updates_df).withColumns(stats).drop("previous")
        )
        return with_verdict(merged_df, threshold)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        maps_df = assemble_wafermaps(batch_df).withColumnRenamed(
            "ingested_at", "last_ingested_at"
        )
        namespace.upsert(WAFER_STATUS, maps_df, merge_status)

    write_incremental(
        namespace,
        WAFER_STATUS,
        readings.select(*_DIE_COLUMNS, "ingested_at"),
        write_batch,
    )


def _merge_open_runs(
    namespace: Namespace,
    table: Table,
    batch_df: DataFrame,
    batch_id: int,
    lateness: timedelta,
) -> Column:
    """Merge the batch's open runs into the table and return a predicate for newly closed runs.

    The cutoff is the latest start time, in microseconds, that is past the lateness limit. Batches
    alternate between two state files, so a replayed batch can still read the previous cutoff.
    """
    start = unix_micros(START_TIME_COL)
    week = substring_index(BUCKET, "_", 1)

    def to_week(micros: int) -> Column:
        return utc_week(timestamp_micros(lit(micros))).cast("string")

    prev_cutoff = namespace.recall(f"{table.name}_cut_off_{(batch_id - 1) % 2}")
    on_time_df = (
        batch_df if prev_cutoff is None else batch_df.filter(start > prev_cutoff)
    )
    affected_df = merge_maps(
        namespace, assemble_wafermaps(on_time_df, key=RUN_KEY), table
    )
    (cutoff,) = affected_df.agg(
        greatest(F.max(start) - to_microseconds(lateness), lit(prev_cutoff))
    ).first()
    namespace.remember(f"{table.name}_cut_off_{batch_id % 2}", cutoff)
    if cutoff == prev_cutoff:
        return lit(False)
    is_closed = (start <= cutoff) & (week <= to_week(cutoff))
    return (
        is_closed
        if prev_cutoff is None
        else is_closed & (start > prev_cutoff) & (week >= to_week(prev_cutoff))
    )
