"""Centring and scaling of die values. Both take maps of valid dies and return one row per die."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col

from waferline.functions.arrays import array_median
from waferline.functions.numeric import rescale
from waferline.functions.wafer_map import apply_scale, value_scale
from waferline.operators.joins import broadcast_if_small
from waferline.operators.maps import explode_wafermaps
from waferline.schema import MAP_KEY, VALUE_COL
from waferline.settings import Bounds
from waferline.sources.scratch import checkpoint


def with_median(maps: DataFrame) -> DataFrame:
    """Add each map's exact ``median_value``."""
    return maps.withColumn("median_value", array_median(col("wafer_map.rh")))


def center_by_median(maps: DataFrame, keep_cols: Sequence[str] = MAP_KEY) -> DataFrame:
    """Return each die with its map's ``median_value`` and its own ``centered_value``."""
    dies = explode_wafermaps(with_median(maps), *keep_cols, "median_value")
    centered = (col(VALUE_COL) - col("median_value")).alias("centered_value")
    return dies.select(*keep_cols, "x", "y", VALUE_COL, "median_value", centered)


def normalize_fixed_bounds(
    maps: DataFrame, scales: Mapping[str, Bounds], keep_cols: Sequence[str] = MAP_KEY
) -> DataFrame:
    """Scale die values without clipping, producing one column per set of bounds in ``scales``."""
    map_scales = (
        value_scale(col("wafer_map"), scales[name]).alias(name) for name in scales
    )
    scaled = (apply_scale(col(VALUE_COL), col(name)).alias(name) for name in scales)
    return explode_wafermaps(maps, *keep_cols, *map_scales).select(
        *keep_cols, "x", "y", *scaled
    )


def normalize_per_wafer(
    maps: DataFrame, keep_cols: Sequence[str] = MAP_KEY
) -> DataFrame:
    """Min-max scale die values to [0, 1] within each map; a constant map scales to 0."""
    return normalize_fixed_bounds(maps, {"normalized_value": Bounds()}, keep_cols)


def normalize_global_bounds(maps: DataFrame) -> DataFrame:
    """Min-max scale centred die values to [0, 1] using each chip's ``vmin`` and ``vmax``."""
    maps = checkpoint(with_median(maps.select(*MAP_KEY, "wafer_map")))
    median = col("median_value")
    bounds = maps.groupBy("chip").agg(
        F.min(array_min("wafer_map.rh") - median).alias("vmin"),
        F.max(array_max("wafer_map.rh") - median).alias("vmax"),
    )
    maps_with_bounds = maps.join(broadcast_if_small(bounds), "chip")
    scaled = rescale(col(VALUE_COL) - median, col("vmin"), col("vmax"))
    return explode_wafermaps(maps_with_bounds, *MAP_KEY, median, "vmin", "vmax").select(
        *MAP_KEY, "x", "y", "vmin", "vmax", scaled.alias("normalized_value")
    )
