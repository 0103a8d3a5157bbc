"""Scheduled job that merges new measurements into wafer maps and refreshes their images."""

from pyspark.sql import DataFrame

from waferline.operators.selection import select_points
from waferline.plans import silver
from waferline.plans.tables import WAFER_MAPS
from waferline.schema import MAP_SOURCE
from waferline.settings import Bounds, Selection
from waferline.sources.namespace import Namespace
from waferline.sources.readers import scan_stream
from waferline.streaming.maps import stream_wafermaps


def update_silver(
    namespace: Namespace,
    source: str,
    rules: DataFrame,
    limits: DataFrame,
    selection: Selection = Selection(),
    bounds: Bounds = Bounds(),
    files_per_batch: int | None = None,
) -> None:
    """Merge unprocessed source rows into the wafer maps, then update their images.

    Rows already processed under a different selection or different rules are not reprocessed; use
    ``backfill_maps`` or ``onboard_products`` to add them.
    """
    stream = scan_stream(namespace.spark, source, MAP_SOURCE, files_per_batch)
    stream_wafermaps(namespace, select_points(stream, rules, selection))
    if namespace.exists(WAFER_MAPS):
        silver.update_images(namespace, limits, bounds)
