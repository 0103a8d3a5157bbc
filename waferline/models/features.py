"""Wafer pattern features that are invariant to rotation and probe layout."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    covar_pop,
    greatest,
    hypot,
    least,
    lit,
    signum,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from waferline.functions.geometry import grid_size, half_cells_from_center
from waferline.functions.numeric import clamp
from waferline.operators.joins import attach_chip_limits
from waferline.operators.normalize import center_by_median
from waferline.schema import LIMIT_COLUMNS

# Radial band boundaries, normalised so that the wafer edge is at 1.
RADIAL_BAND_EDGES = (0.0, 0.15, 0.3, 0.45, 0.6, 0.75, 0.9, 1.5)
# Deviations are clipped to this magnitude so that a dead die does not outweigh a clearly bad one.
MAX_DEVIATION = 4.0
# Deviations above this magnitude are treated as defects rather than noise.
DEFECT_DEVIATION_THRESHOLD = 1.0


def extract_pattern_features(samples: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Aggregate ``(u, v, deviation)`` samples into one ``features`` array of finite values per key.

    ``u`` and ``v`` range from -1 to 1 across the wafer. The features are the mean per radial band,
    roughness, tilt, and the amount and spatial distribution of high and low defects.
    """
    u, v, deviation, radius = (col(name) for name in ("u", "v", "deviation", "radius"))
    band_means = [
        avg(when((radius >= a) & (radius < b), deviation))
        for a, b in pairwise(RADIAL_BAND_EDGES)
    ]
    tilt = hypot(covar_pop(u, deviation), covar_pop(v, deviation))
    features = [
        *band_means,
        avg(F.abs(deviation)),
        avg(least(F.abs(deviation), lit(DEFECT_DEVIATION_THRESHOLD))),
        tilt,
        try_divide(tilt, stddev_pop(deviation)),
        *_defect_features(col("high")),
        *_defect_features(col("low")),
    ]
    return (
        samples.withColumn("deviation", clamp(deviation, -MAX_DEVIATION, MAX_DEVIATION))
        .withColumns(
            {
                "radius": sqrt(u * u + v * v),
                "high": greatest(deviation - DEFECT_DEVIATION_THRESHOLD, lit(0.0)),
                "low": greatest(-deviation - DEFECT_DEVIATION_THRESHOLD, lit(0.0)),
            }
        )
        .groupBy(*key_cols)
        .agg(
            array(*(coalesce(value, lit(0.0)) for value in features)).alias("features")
        )
    )


def extract_map_features(
    maps: DataFrame, limits: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Extract features for each map with a usable die. Limits default to the map's bounding box."""
    bounds = {
        f"{axis}{suffix}": coalesce(
            f"{axis}{suffix}", agg_fn(f"wafer_map.{axis}")
        ).cast("long")
        for axis in "xy"
        for suffix, agg_fn in (("min", array_min), ("max", array_max))
    }
    bounded_maps = attach_chip_limits(maps, limits).withColumns(bounds)
    samples = center_by_median(bounded_maps, [*key_cols, *LIMIT_COLUMNS]).select(
        *key_cols,
        clamp(half_cells_from_center("x") / grid_size("x"), -1.0, 1.0).alias("u"),
        clamp(half_cells_from_center("y") / grid_size("y"), -1.0, 1.0).alias("v"),
        col("centered_value").alias("deviation"),
    )
    return extract_pattern_features(samples, key_cols)


def _defect_features(weight: Column) -> list[Column]:
    """Return defect rate, severity, mean radius, centroid offset, and spatial and radial spread."""

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(weight * value), F.sum(weight))

    def safe_sqrt(value: Column) -> Column:
        return sqrt(greatest(value, lit(0.0)))

    radius = col("radius")
    centroid_offset = hypot(weighted_mean(col("u")), weighted_mean(col("v")))
    return [
        avg(signum(weight)),
        avg(weight),
        weighted_mean(radius),
        centroid_offset,
        safe_sqrt(weighted_mean(radius * radius) - centroid_offset * centroid_offset),
        safe_sqrt(
            weighted_mean(radius * radius)
            - weighted_mean(radius) * weighted_mean(radius)
        ),
    ]
