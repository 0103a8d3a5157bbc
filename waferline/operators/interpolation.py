"""Triangulation and interpolation of wafer maps. Input maps must contain only valid dies."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    isnan,
    lit,
    nanvl,
    sequence,
    when,
)

from waferline.functions.wafer_map import normalize_map
from waferline.kernels.delaunay import triangulate
from waferline.kernels.raster import grid_stretches, interpolate_at
from waferline.operators.joins import attach_chip_limits
from waferline.operators.per_map import repartition_maps, apply_per_map
from waferline.schema import LIMIT_COLUMNS
from waferline.settings import Bounds

_SEGMENT_SCHEMA = (
    "y int, x_from int, x_to int, first_value double, slope double, is_die boolean"
)


def triangulate_maps(maps: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per Delaunay triangle of each map's dies, regardless of chip.

    Vertices ``(x1, y1, rh1)`` to ``(x3, y3, rh3)`` are sorted by x, then y. For cocircular dies,
    the choice among valid triangulations depends only on their positions.
    """

    def build_triangles(
        x: np.ndarray, y: np.ndarray, values: np.ndarray
    ) -> list[np.ndarray]:
        mesh = np.sort(triangulate(x, y), axis=1)
        vertices = [field[vertex] for vertex in mesh.T for field in (x, y, values)]
        return [np.arange(1, len(mesh) + 1), *vertices]

    vertex_schema = ", ".join(f"x{n} int, y{n} int, rh{n} double" for n in "123")
    return apply_per_map(
        maps, build_triangles, f"triangle_no int, {vertex_schema}", keep_cols
    )


def interpolate_grid(
    maps: DataFrame,
    limits: DataFrame,
    key: Sequence[str],
    bounds: Bounds = Bounds(),
    fill: float = 0.0,
) -> DataFrame:
    """Return a scaled value for every grid cell of each map whose dies span an area.

    ``cell_source`` is ``measured``, ``interpolated`` (inside the dies' convex hull) or ``fill``.
    Each grid line is split into linear segments, which Spark explodes into cells. Neither segments
    nor cells are shuffled.
    """
    maps_with_limits = repartition_maps(
        attach_chip_limits(maps, limits, required=True), key
    )
    scaled = maps_with_limits.withColumn(
        "wafer_map", normalize_map(col("wafer_map"), bounds)
    )
    x = col("x")
    outside_hull = isnan("first_value")
    source = (
        when(outside_hull, "fill")
        .when(col("is_die"), "measured")
        .otherwise("interpolated")
    )
    interpolated = col("first_value") + col("slope") * (x - col("x_from"))
    value = when(outside_hull, float(fill)).otherwise(interpolated)
    return (
        apply_per_map(scaled, grid_stretches, _SEGMENT_SCHEMA, key, LIMIT_COLUMNS)
        .withColumn("x", explode(sequence("x_from", "x_to")))
        .select(*key, x, "y", source.alias("cell_source"), value.alias("cell_value"))
    )


def compute_interpolation_error(
    maps: DataFrame, key: Sequence[str], stride: int = 5
) -> DataFrame:
    """Compute per-map interpolation error, holding out every ``stride``-th die in row-major order."""

    def compute_holdout_errors(
        x: np.ndarray, y: np.ndarray, values: np.ndarray
    ) -> list[np.ndarray]:
        holdout = np.lexsort((x, y))[stride - 1 :: stride]
        training = (np.delete(field, holdout) for field in (x, y, values))
        return [
            np.abs(interpolate_at(*training, x[holdout], y[holdout]) - values[holdout])
        ]

    error = nanvl("error", lit(None))
    return (
        apply_per_map(
            repartition_maps(maps, key), compute_holdout_errors, "error double", key
        )
        .groupBy(*key)
        .agg(
            count("*").alias("held_out"),
            count(error).alias("covered"),
            avg(error).alias("mean_error"),
            F.max(error).alias("max_error"),
        )
    )
