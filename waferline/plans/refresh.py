"""Full refresh of the silver and gold layers from the source."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnotnull

from waferline.functions.geometry import spans_area
from waferline.operators.joins import attach_chip_limits
from waferline.operators.scoring import (
    build_daily_summary,
    assemble_maps_with_usable_dies,
    build_scoring_input,
)
from waferline.operators.selection import select_points
from waferline.plans import gold, silver
from waferline.plans.tables import (
    DAILY_SUMMARY,
    FEATURES,
    MAP_IMAGES,
    PREDICTIONS,
    WAFER_MAPS,
)
from waferline.schema import MAP_KEY, MAP_SOURCE, START_TIME_COL
from waferline.settings import Bounds, Scoring, Selection
from waferline.sources.namespace import Namespace
from waferline.sources.readers import scan_table
from waferline.sources.scratch import checkpoint

LAYERS = (WAFER_MAPS, MAP_IMAGES, FEATURES, PREDICTIONS, DAILY_SUMMARY)


def refresh_layers(
    namespace: Namespace,
    source_path: str,
    rules: DataFrame,
    limits: DataFrame,
    selection: Selection = Selection(),
    bounds: Bounds = Bounds(),
    scoring: Scoring = Scoring(as_of=START_TIME_COL),
    only: Collection[str] | None = None,
) -> None:
    """Rebuild all ``LAYERS`` tables from the source, or those named in ``only`` from their inputs.

    Each table is fully overwritten, so an interrupted refresh is safe to rerun.
    """
    unknown_names = set(only or ()) - {table.name for table in LAYERS}
    if unknown_names:
        raise ValueError(
            f"not among the tables to refresh: {', '.join(sorted(unknown_names))}"
        )
    points = select_points(
        scan_table(namespace.spark, source_path, MAP_SOURCE), rules, selection
    )
    target_tables = {table for table in LAYERS if only is None or table.name in only}

    maps = assemble_maps_with_usable_dies(points)
    if {WAFER_MAPS, FEATURES} <= target_tables:
        maps = checkpoint(maps)
    if WAFER_MAPS in target_tables:
        silver.rebuild_maps(namespace, maps)
    if MAP_IMAGES in target_tables:
        silver.rebuild_images(namespace, limits, bounds)
    if FEATURES in target_tables:
        usable_maps = maps.filter(isnotnull("usable")).select(*MAP_KEY, "usable.*")
        namespace.materialize(FEATURES, build_scoring_input(usable_maps))
    if PREDICTIONS in target_tables:
        gold.publish_predictions(namespace, namespace.read(FEATURES), scoring)
    if DAILY_SUMMARY in target_tables:
        namespace.materialize(
            DAILY_SUMMARY, _build_summary(namespace.read(PREDICTIONS), limits)
        )


def _build_summary(predictions: DataFrame, limits: DataFrame) -> DataFrame:
    """Build the daily summary with a count of renderable maps.

    Uses the usable dies in ``predictions`` because a NaN can mask a valid reading in the map table.
    """
    is_renderable = isnotnull("xmin") & spans_area(col("wafer_map"))
    with_limits = attach_chip_limits(predictions, limits)
    return build_daily_summary(
        with_limits, count_if(is_renderable).alias("drawable_maps")
    )
