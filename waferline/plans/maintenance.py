"""Maintenance jobs for the silver tables. Each job is safe to rerun and returns a report."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, isnull, lit, when

from waferline.operators.joins import attach_chip_limits, join_null_safe
from waferline.operators.maps import (
    assemble_wafermaps,
    collect_dies,
    aggregate_by_position,
)
from waferline.operators.selection import select_points, filter_usable_points
from waferline.plans.silver import map_rows, merge_maps, merge_points, update_images
from waferline.plans.tables import (
    MAP_IMAGES,
    PRODUCT_RULES,
    DUPLICATE_READINGS,
    WAFER_MAPS,
)
from waferline.schema import MAP_KEY, START_TIME_COL, VALUE_COL
from waferline.settings import Bounds, Selection
from waferline.sources.namespace import Namespace
from waferline.sources.scratch import checkpoint


class DuplicateDieError(ValueError):
    """Raised when a die has multiple readings and duplicates are not allowed."""


def ingest_points(
    namespace: Namespace,
    points: DataFrame,
    limits: DataFrame,
    bounds: Bounds = Bounds(),
) -> DataFrame:
    """Merge new and late points into existing silver tables and report each map's outcome."""

    def read_map_state(suffix: str) -> DataFrame:
        renames = {"dies_hash": f"hash_{suffix}", "measurement_count": f"dies_{suffix}"}
        return (
            namespace.read(WAFER_MAPS)
            .select(*MAP_KEY, *renames)
            .withColumnsRenamed(renames)
        )

    state_before = checkpoint(read_map_state("before"))
    merge_points(namespace, points)
    rendered = update_images(namespace, limits, bounds).withColumn("drawn", lit(True))

    # Each DataFrame has at most one row per map, so a union and one groupBy replace three joins.
    combined = read_map_state("after")
    for df in (
        state_before,
        rendered,
        namespace.read(MAP_IMAGES).select(*MAP_KEY, "has_image"),
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)
    agg_exprs = (F.max(name).alias(name) for name in combined.drop(*MAP_KEY).columns)
    maps = combined.groupBy(*MAP_KEY).agg(*agg_exprs).filter(isnotnull("hash_after"))

    is_new = isnull("hash_before")
    is_changed = col("hash_before") != col("hash_after")
    return maps.select(
        *MAP_KEY,
        when(is_new, "new")
        .when(is_changed, "changed")
        .otherwise("unchanged")
        .alias("outcome"),
        coalesce("dies_before", lit(0)).alias("dies_before"),
        "dies_after",
        (col("has_image") & (is_new | isnotnull("drawn"))).alias("redrawn"),
    )


def backfill_maps(
    namespace: Namespace,
    measurements: DataFrame,
    rules: DataFrame,
    selection: Selection = Selection(),
) -> DataFrame:
    """Backfill runs from before ``selection.earliest_start`` and report on their maps.

    Only rows before the cutoff are read. If a run spans the cutoff, its older dies are merged in.
    """
    points = select_points(measurements, rules, replace(selection, earliest_start=None))
    older_maps = checkpoint(
        assemble_wafermaps(
            points.filter(col(START_TIME_COL) < selection.earliest_start)
        )
    )

    def read_affected_maps() -> DataFrame:
        return join_null_safe(
            namespace.read(WAFER_MAPS),
            older_maps.select(*MAP_KEY),
            MAP_KEY,
            "left_semi",
        )

    count = col("measurement_count")
    counts_before = checkpoint(
        read_affected_maps().select(*MAP_KEY, count.alias("count_before"))
    )
    merge_maps(namespace, older_maps)
    return join_null_safe(read_affected_maps(), counts_before, MAP_KEY, "left").select(
        *MAP_KEY,
        when(isnull("count_before"), "added").otherwise("rebuilt").alias("outcome"),
        coalesce("count_before", lit(0)).alias("count_before"),
        count,
        START_TIME_COL,
    )


def onboard_products(
    namespace: Namespace,
    measurements: DataFrame,
    rules: DataFrame,
    proposed_rules: DataFrame,
    limits: DataFrame,
    selection: Selection = Selection(),
    bounds: Bounds = Bounds(),
) -> DataFrame:
    """Add rules for products that have none, build their maps and images, and report on those maps.

    Maps without chip limits are rendered by the first image update that receives their limits.
    """
    new_rules = checkpoint(
        proposed_rules.join(rules, "product", "left_anti").distinct()
    )
    conflict = new_rules.groupBy("product").count().filter("count > 1").first()
    if conflict:
        raise ValueError(f"more than one rule is proposed for {conflict.product}")
    merge_points(
        namespace,
        filter_usable_points(select_points(measurements, new_rules, selection)),
    )
    chips = new_rules.select(col("product").alias("chip"))
    update_images(namespace, limits, bounds, chips)
    # Write the rules last, because rerunning an interrupted job skips products that have a rule.
    namespace.materialize(PRODUCT_RULES, rules.unionByName(new_rules))

    images = attach_chip_limits(
        namespace.read(MAP_IMAGES).join(chips, "chip", "left_semi"), limits
    )
    image_state = when(isnull("xmin"), "no_limits").when(col("has_image"), "drawn")
    return images.select(
        *MAP_KEY,
        "measurement_count",
        START_TIME_COL,
        image_state.otherwise("too_few_dies").alias("image_state"),
    )


def assemble_without_duplicates(
    namespace: Namespace, points: DataFrame, quarantine: bool = True
) -> DataFrame:
    """Build the map table from maps with no duplicate dies and report each map's outcome.

    All points of maps with duplicates are quarantined. If ``quarantine`` is false, a duplicate die
    raises ``DuplicateDieError`` instead, before anything is written.
    """
    positions = aggregate_by_position(
        points,
        F.count("*").alias("rows"),
        (F.min(VALUE_COL) != F.max(VALUE_COL)).alias("conflicting"),
        F.max(VALUE_COL).alias(VALUE_COL),
        F.min(START_TIME_COL).alias(START_TIME_COL),
    )
    count_exprs = {
        "readings": F.sum("rows"),
        "positions": F.count("*"),
        "repeated_positions": count_if(col("rows") > 1),
        "conflicting_positions": count_if("conflicting"),
    }
    if not quarantine:
        duplicate_die = (
            positions.filter(col("rows") > 1).select(*MAP_KEY, "x", "y").first()
        )
        if duplicate_die:
            raise DuplicateDieError(
                f"die measured more than once: {duplicate_die.asDict()}"
            )
    maps = checkpoint(
        positions.groupBy(*MAP_KEY).agg(
            collect_dies(),
            F.min(START_TIME_COL).alias(START_TIME_COL),
            *(expr.alias(name) for name, expr in count_exprs.items()),
        )
    )
    is_valid = col("repeated_positions") == 0
    valid_maps = maps.filter(is_valid).withColumnRenamed(
        "positions", "measurement_count"
    )
    namespace.materialize(WAFER_MAPS, map_rows(valid_maps))
    invalid_keys = maps.filter(~is_valid).select(*MAP_KEY)
    namespace.materialize(
        DUPLICATE_READINGS, join_null_safe(points, invalid_keys, MAP_KEY, "left_semi")
    )
    outcome = when(is_valid, "accepted").otherwise("quarantined")
    return maps.select(*MAP_KEY, *count_exprs, outcome.alias("outcome"))
