"""Spatial pattern analysis of wafers. Operators take maps of usable dies."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    avg,
    col,
    collect_list,
    count,
    first,
    floor,
    least,
    lit,
    sqrt,
    stddev_samp,
    struct,
    transform,
    try_divide,
    when,
)

from waferline.functions.arrays import array_mean, array_median, array_sum, bind
from waferline.functions.geometry import grid_size, half_cells_from_center, spans_area
from waferline.kernels.lattice import fill_holes, polish
from waferline.operators.joins import attach_chip_limits
from waferline.operators.normalize import center_by_median
from waferline.operators.per_map import repartition_maps, apply_per_map
from waferline.schema import LIMIT_COLUMNS, MAP_KEY, VALUE_COL

RINGS = 10


def ring_number(num_rings: int = RINGS) -> Column:
    """Return the equal-area ring index of die ``(x, y)``; dies beyond the edge get the last."""
    width = grid_size("x").cast("double")
    height = grid_size("y").cast("double")
    u = half_cells_from_center("x") * height
    v = half_cells_from_center("y") * width
    # Divide once, at the end, so that rounding error cannot move a die off a ring boundary.
    fractional_ring = num_rings * (u * u + v * v) / (width * width * height * height)
    return floor(least(fractional_ring, lit(num_rings - 1))).cast("int")


def radial_profile(
    maps: DataFrame, limits: DataFrame, num_rings: int = RINGS
) -> DataFrame:
    """Compute each map's die count, mean and median offset per ring, from centre to edge."""
    dies = center_by_median(
        attach_chip_limits(maps, limits, required=True), [*MAP_KEY, *LIMIT_COLUMNS]
    )
    return dies.groupBy(*MAP_KEY, ring_number(num_rings).alias("ring")).agg(
        count("*").alias("dies"),
        avg(VALUE_COL).alias("mean_value"),
        (array_median(collect_list(VALUE_COL)) - first("median_value")).alias(
            "median_offset"
        ),
    )


def wafer_tilt(maps: DataFrame) -> DataFrame:
    """Return each map's least-squares plane slopes and residuals; null if dies are collinear."""
    dies = col("wafer_map")
    die_count = array_size(dies).cast("long").alias("dies")
    fit = when(spans_area(dies), bind(_center_on_centroid(dies), _fit_plane))
    return maps.select(*MAP_KEY, die_count, fit.alias("fit")).select(
        *MAP_KEY, "dies", "fit.*"
    )


def composite_map(maps: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of median-centred values per chip and position."""
    return (
        center_by_median(maps, ["chip"])
        .groupBy("chip", "x", "y")
        .agg(
            count("*").alias("maps"),
            avg("centered_value").alias("mean_centered"),
            stddev_samp("centered_value").alias("sd_centered"),
        )
    )


def median_polish(maps: DataFrame, sweeps: int = 5) -> DataFrame:
    """Estimate each map's row and column effects with ``sweeps`` iterations of median polish."""
    output_schema = "axis string, coordinate int, dies bigint, effect double"
    return apply_per_map(maps, partial(polish, sweeps=sweeps), output_schema, MAP_KEY)


def fill_map_holes(
    maps: DataFrame,
    limits: DataFrame,
    key_cols: Sequence[str],
    support: int = 4,
    rounds: int = 10,
) -> DataFrame:
    """Iteratively impute and return the empty cells that have at least ``support`` neighbours."""
    maps_with_limits = repartition_maps(
        attach_chip_limits(maps, limits, required=True), key_cols
    )
    kernel = partial(fill_holes, support=support, rounds=rounds)
    output_schema = "x int, y int, fill_round int, cell_value double"
    return apply_per_map(
        maps_with_limits, kernel, output_schema, key_cols, LIMIT_COLUMNS
    )


def _center_on_centroid(dies: Column) -> Column:
    fields = ("x", "y", "rh")
    return bind(
        struct(*(array_mean(dies[name]).alias(name) for name in fields)),
        lambda mean: transform(
            dies,
            lambda die: struct(
                *((die[name] - mean[name]).alias(name) for name in fields)
            ),
        ),
    )


def _fit_plane(dies: Column) -> Column:
    """Fit a least-squares plane through the origin to mean-centred dies."""

    def moment(field_a: str, field_b: str) -> Column:
        return array_sum(dies, lambda die: die[field_a] * die[field_b])

    def solve_normal_equations(m: Column) -> Column:
        determinant = m.xx * m.yy - m.xy * m.xy
        return struct(
            try_divide(m.xv * m.yy - m.yv * m.xy, determinant).alias("x"),
            try_divide(m.yv * m.xx - m.xv * m.xy, determinant).alias("y"),
        )

    def summarize_fit(slope: Column) -> Column:
        return bind(
            transform(dies, lambda die: die.rh - slope.x * die.x - slope.y * die.y),
            lambda residuals: struct(
                slope.x.alias("slope_x"),
                slope.y.alias("slope_y"),
                sqrt(
                    array_sum(residuals, lambda r: r * r) / array_size(residuals)
                ).alias("residual_rms"),
                (array_max(residuals) - array_min(residuals)).alias("residual_spread"),
            ),
        )

    moments = struct(
        moment("x", "x").alias("xx"),
        moment("x", "y").alias("xy"),
        moment("y", "y").alias("yy"),
        moment("x", "rh").alias("xv"),
        moment("y", "rh").alias("yv"),
    )
    return bind(bind(moments, solve_normal_equations), summarize_fit)
