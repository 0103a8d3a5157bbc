"""Deduplicate points into dies, assemble dies into wafer maps, and explode maps back into rows."""

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    current_timestamp,
    inline,
    least,
    lit,
    max_by,
    raise_error,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
)

from waferline.functions.arrays import array_sum
from waferline.functions.wafer_map import (
    make_entry,
    max_per_position,
    entries_or_empty,
    get_valid_dies,
)
from waferline.operators.bundles import bundle_dies, explode_bundle
from waferline.operators.joins import join_null_safe
from waferline.operators.lanes import (
    SALT,
    collect_salted_dies,
    aggregate_salted_positions,
)
from waferline.schema import MAP_KEY, START_TIME_COL, VALUE_COL
from waferline.session import estimate_num_partitions

DuplicatePolicy = Literal["max", "mean", "latest", "error"]


def aggregate_by_position(
    points: DataFrame,
    *aggregates: Column,
    key: Sequence[str] = MAP_KEY,
    of_text: bool = False,
) -> DataFrame:
    """Aggregate points by map and position.

    Shuffling by position as well as by map spreads skewed maps across partitions.
    Set ``of_text`` for string aggregates: they force a sort, which a hash prefix speeds up.
    """
    num_partitions = estimate_num_partitions(points)
    return aggregate_salted_positions(
        points, num_partitions, *aggregates, key=key, of_text=of_text
    ).drop(SALT)


def resolve_duplicate_value(policy: DuplicatePolicy) -> Column:
    """Return an aggregate for ``aggregate_by_position`` that resolves a die's duplicate readings.

    ``latest`` orders by ``ingested_at`` and breaks ties by the larger value. ``error`` fails the
    job and reports the die. Only ``max`` is idempotent when rows are redelivered.
    """
    if policy == "max":
        return F.max(VALUE_COL)
    if policy == "mean":
        return avg(VALUE_COL)
    if policy == "latest":
        return F.max(struct("ingested_at", VALUE_COL))[VALUE_COL]
    if policy == "error":
        die_json = to_json(struct("map", "x", "y"), {"ignoreNullFields": "false"})
        duplicate_error = raise_error(
            concat(lit("die measured more than once: "), die_json)
        )
        return when(F.count("*") > 1, duplicate_error).otherwise(F.max(VALUE_COL))
    raise ValueError(f"unknown duplicate policy {policy!r}")


def deduplicate_dies(
    points: DataFrame,
    on_duplicate: DuplicatePolicy = "max",
    key: Sequence[str] = MAP_KEY,
) -> DataFrame:
    """Return one row per map and position, with its value, earliest start and latest ingest time."""
    if on_duplicate == "max":
        timestamp_aggs = {
            name: agg_fn.__name__
            for name, agg_fn in _timestamp_agg_functions(points, key).items()
        }
        bundles = bundle_dies(
            points, estimate_num_partitions(points), key, per_die=timestamp_aggs
        )
        return bundles.select(*key, explode_bundle(*timestamp_aggs))
    value = resolve_duplicate_value(on_duplicate).alias(VALUE_COL)
    return aggregate_by_position(
        points, value, *_timestamp_aggregates(points, key), key=key
    )


def deduplicate_into_bundles(
    points: DataFrame,
    num_partitions: int,
    on_duplicate: DuplicatePolicy = "max",
    labels: Sequence[str] = (),
    key: Sequence[str] = MAP_KEY,
) -> DataFrame:
    """Like ``deduplicate_dies``, but return one bundle per salt bucket with each label's minimum."""
    if on_duplicate == "max":
        return bundle_dies(
            points, num_partitions, key, per_lane=dict.fromkeys(labels, "min")
        )
    value = resolve_duplicate_value(on_duplicate).alias(VALUE_COL)
    label_aggs = [F.min(n).alias(n) for n in labels]
    has_string_labels = any((name, "string") in points.dtypes for name in labels)
    dies = aggregate_salted_positions(
        points, num_partitions, value, *label_aggs, key=key, of_text=has_string_labels
    )
    collected_dies = collect_list(struct("x", "y", VALUE_COL)).alias("dies")
    bundles = dies.groupBy(SALT, *key).agg(collected_dies, *label_aggs)
    return bundles.select(*key, SALT, *labels, "dies.x", "dies.y", f"dies.{VALUE_COL}")


def collect_dies() -> Column:
    """Return an aggregate that collects a map's dies into ``wafer_map``, sorted by x, then y."""
    die = make_entry(col("x"), col("y"), col(VALUE_COL))
    return sort_array(collect_list(die)).alias("wafer_map")


def assemble_wafermaps(
    points: DataFrame,
    on_duplicate: DuplicatePolicy = "max",
    key: Sequence[str] = MAP_KEY,
) -> DataFrame:
    """Return one row per map, with its dies, die count, earliest start and latest ingest time."""
    value = resolve_duplicate_value(on_duplicate).alias(VALUE_COL)
    num_partitions = estimate_num_partitions(points)
    dies = aggregate_salted_positions(
        points, num_partitions, value, *_timestamp_aggregates(points, key), key=key
    )
    die = make_entry(col("x"), col("y"), col(VALUE_COL))
    timestamp_aggs = _timestamp_agg_functions(points, key)
    maps = collect_salted_dies(
        dies, num_partitions, {"wafer_map": die}, timestamp_aggs, key
    )
    count = array_size("wafer_map").cast("long").alias("measurement_count")
    return maps.select(*key, "wafer_map", count, *timestamp_aggs)


def wafer_stats(
    points: DataFrame,
    on_duplicate: DuplicatePolicy = "max",
    key: Sequence[str] = MAP_KEY,
) -> DataFrame:
    """Compute each map's die count, mean, minimum and maximum value, and earliest start time."""
    start_cols = list(_timestamp_agg_functions(points.drop("ingested_at"), key))
    bundles = deduplicate_into_bundles(
        points, estimate_num_partitions(points), on_duplicate, start_cols, key
    )
    values = array_compact(VALUE_COL)
    return bundles.groupBy(*key).agg(
        F.sum(array_size(VALUE_COL)).alias("measurement_count"),
        try_divide(F.sum(array_sum(values)), F.sum(array_size(values))).alias(
            "mean_value"
        ),
        F.min(array_min(VALUE_COL)).alias("min_value"),
        F.max(array_max(VALUE_COL)).alias("max_value"),
        *_timestamp_aggregates(bundles, key),
    )


def find_duplicate_dies(points: DataFrame) -> DataFrame:
    """Return the dies with multiple readings and the value each duplicate policy would keep."""
    return aggregate_by_position(
        points,
        F.count("*").alias("readings"),
        resolve_duplicate_value("max").alias("max_value"),
        resolve_duplicate_value("mean").alias("mean_value"),
        resolve_duplicate_value("latest").alias("latest_value"),
        (F.max(VALUE_COL) - F.min(VALUE_COL)).alias("value_range"),
    ).filter(col("readings") > 1)


def explode_wafermaps(maps: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode ``wafer_map`` into one row per entry as stored, passing through ``keep_cols``."""
    projected = maps.select(*keep_cols, "wafer_map")
    # With a bare column, Spark would infer non-empty filters and recompute a derived map for each.
    entries = inline(entries_or_empty(col("wafer_map"))).alias("x", "y", VALUE_COL)
    return projected.select(*projected.columns[:-1], entries)


def clean_wafermaps(maps: DataFrame) -> DataFrame:
    """Reduce stored entries to valid dies. This works within each row, so it needs no shuffle."""
    return maps.withColumn("wafer_map", get_valid_dies(col("wafer_map")))


def merge_wafermaps(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str] = MAP_KEY
) -> DataFrame:
    """Merge existing dies into each incoming map; ``previous`` holds the existing row, if any.

    Each position keeps its maximum value, so merges are order-independent and idempotent.
    """
    previous = col("previous")
    previous_rows = existing.select(*key, struct("*").alias("previous"))
    merged_dies = max_per_position(concat(previous.wafer_map, col("wafer_map")))
    merged = join_null_safe(incoming, previous_rows, key, "left")
    merged = merged.withColumn("wafer_map", coalesce(merged_dies, "wafer_map"))
    if START_TIME_COL not in key:
        merged = merged.withColumn(
            START_TIME_COL, least(START_TIME_COL, previous[START_TIME_COL])
        )
    return merged.withColumn("measurement_count", array_size("wafer_map").cast("long"))


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each key's latest row (by ``generated_at``, then ``map_id``) and ``versions`` count.

    Existing ``versions`` counts are summed, which makes the operation idempotent.
    """
    version_count = col("versions") if "versions" in versions.columns else lit(1)
    row = struct(*versions.drop(*MAP_KEY, "versions").columns)
    return (
        versions.groupBy(*MAP_KEY)
        .agg(
            max_by(row, struct("generated_at", "map_id")).alias("current"),
            F.sum(version_count).alias("versions"),
        )
        .select(*MAP_KEY, "current.*", "versions")
    )


def add_layer_metadata(
    df: DataFrame,
    layer: str,
    time_column: str = "generated_at",
    as_of: datetime | str | None = None,
) -> DataFrame:
    """Add the layer name and a timestamp: ``as_of`` (datetime or column name) or the current time."""
    if as_of is None:
        timestamp = current_timestamp()
    else:
        timestamp = col(as_of) if isinstance(as_of, str) else lit(as_of)
    return df.withColumns({time_column: timestamp, "layer": lit(layer)})


def _timestamp_aggregates(df: DataFrame, key: Sequence[str]) -> list[Column]:
    """Return aggregates for the earliest start and latest ingest time, if present and not in ``key``."""
    return [
        agg_fn(name).alias(name)
        for name, agg_fn in _timestamp_agg_functions(df, key).items()
    ]


def _timestamp_agg_functions(
    df: DataFrame, key: Sequence[str]
) -> dict[str, Callable[[str], Column]]:
    agg_functions = {START_TIME_COL: F.min, "ingested_at": F.max}
    return {
        name: agg_functions[name]
        for name in agg_functions
        if name in df.columns and name not in key
    }
