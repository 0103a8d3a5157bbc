"""Build wafer maps from a stream, rejecting maps with duplicate die measurements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, row_number, struct, when

from waferline.functions.numeric import is_finite
from waferline.functions.wafer_map import make_entry
from waferline.operators.joins import hint_hash_join, join_null_safe
from waferline.operators.lanes import (
    SALT,
    collect_salted_dies,
    repartition_with_salt,
    salted_sort_key,
)
from waferline.plans.maintenance import DuplicateDieError
from waferline.plans.silver import map_rows
from waferline.plans.tables import (
    SLICE,
    STRICT_MAPS,
    STRICT_OUTCOMES,
    STRICT_POINTS,
    STRICT_QUARANTINE,
)
from waferline.schema import MAP_KEY, START_TIME_COL, VALUE_COL
from waferline.session import estimate_num_partitions
from waferline.sources.namespace import BATCH_ID, Namespace
from waferline.sources.scratch import checkpoint
from waferline.streaming.history import (
    filter_before_batch,
    filter_by_slices,
    filter_by_batch,
)
from waferline.streaming.sinks import write_incremental

_OUTCOME_COLUMNS = (
    "outcome",
    "first_repeat_at",
    "repeat_x",
    "repeat_y",
    "readings",
    "value_sum",
)


def stream_strict_maps(
    namespace: Namespace, points: DataFrame, quarantine: bool = True
) -> None:
    """Maintain a table of maps with no duplicate dies and a table of per-map validation outcomes.

    When a duplicate arrives, no matter how late, its map is deleted and all of the map's past and
    future points are quarantined. If ``quarantine`` is false, the stream instead fails with an
    error identifying the die. Points are logged per batch and the affected maps are revalidated
    from that log, so a replayed batch is not treated as a duplicate.
    """
    is_accepted = col("outcome") == "accepted"

    def select_accepted_maps(_: DataFrame, validated_df: DataFrame) -> DataFrame:
        return map_rows(validated_df.filter(is_accepted))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        namespace.append_batch(STRICT_POINTS, batch_df, batch_id)
        affected_points = _get_points_for_affected_maps(
            namespace.read(STRICT_POINTS), batch_id
        )
        maps = checkpoint(_validate_maps(affected_points))
        rejected_maps = maps.filter(~is_accepted).select(
            *MAP_KEY, "repeat_x", "repeat_y"
        )
        if not quarantine and (duplicate_die := rejected_maps.first()):
            raise DuplicateDieError(
                f"die measured more than once: {duplicate_die.asDict()}"
            )
        rejected_keys = hint_hash_join(
            rejected_maps.select(*MAP_KEY), rejected_maps.count()
        )
        namespace.upsert(
            STRICT_QUARANTINE,
            join_null_safe(affected_points, rejected_keys, MAP_KEY, "left_semi"),
        )
        namespace.upsert(STRICT_MAPS, maps, select_accepted_maps)
        namespace.upsert(STRICT_OUTCOMES, maps.select(*MAP_KEY, *_OUTCOME_COLUMNS))

    write_incremental(namespace, STRICT_MAPS, points, write_batch)


def _get_points_for_affected_maps(points_log: DataFrame, batch_id: int) -> DataFrame:
    new_points = filter_by_batch(points_log, batch_id)
    buckets = (
        slice_name.partition("_")[0]
        for (slice_name,) in new_points.select(SLICE).distinct().collect()
    )
    prior_points = filter_before_batch(filter_by_slices(points_log, buckets), batch_id)
    if not prior_points.isEmpty():
        affected_keys = new_points.select(*MAP_KEY).distinct()
        prior_points = join_null_safe(
            prior_points,
            hint_hash_join(affected_keys, affected_keys.count()),
            MAP_KEY,
            "left_semi",
        )
    return new_points.unionByName(prior_points).drop(SLICE, BATCH_ID)


def _validate_maps(points: DataFrame) -> DataFrame:
    """Return one row per map with its validation outcome and, if accepted, its dies.

    Duplicates are detected with ``row_number`` per die, which avoids a per-task hash table of dies.
    """
    x, y, value, duplicate = (col(name) for name in ("x", "y", VALUE_COL, "repeat"))
    ingested_at = col("ingested_at")
    is_first = col("so_far") == 1
    num_partitions = estimate_num_partitions(points)
    die_window = Window.partitionBy(salted_sort_key(), SALT, *MAP_KEY, x, y).orderBy(
        ingested_at, value.desc()
    )
    ranked_points = repartition_with_salt(points, num_partitions).withColumn(
        "so_far", row_number().over(die_window)
    )
    duplicate_sort_key = struct(ingested_at.alias("at"), x.isNull(), x, y.isNull(), y)
    readings = ranked_points.withColumns(
        {
            "readings": lit(1),
            "value_sum": when(is_finite(value), value).otherwise(0.0),
            "repeat": when(~is_first & ingested_at.isNotNull(), duplicate_sort_key),
        }
    )
    die_entries = {"wafer_map": when(is_first, make_entry(x, y, value))}
    aggregations = {
        "repeat": F.min,
        "readings": F.sum,
        "value_sum": F.sum,
        START_TIME_COL: F.min,
    }
    return collect_salted_dies(
        readings, num_partitions, die_entries, aggregations
    ).select(
        *MAP_KEY,
        when(duplicate.isNull(), "accepted").otherwise("quarantined").alias("outcome"),
        duplicate["at"].alias("first_repeat_at"),
        duplicate["x"].alias("repeat_x"),
        duplicate["y"].alias("repeat_y"),
        "readings",
        "value_sum",
        when(duplicate.isNull(), col("wafer_map")).alias("wafer_map"),
        array_size("wafer_map").cast("long").alias("measurement_count"),
        START_TIME_COL,
    )
