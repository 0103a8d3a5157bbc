"""Die-level outlier and defect detection. Operators take maps of usable dies."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    array_size,
    bool_or,
    col,
    concat,
    count,
    count_if,
    get,
    greatest,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from waferline.functions.arrays import array_mean, array_median, array_sum, bind
from waferline.functions.verdict import wafer_status
from waferline.functions.wafer_map import make_entry
from waferline.kernels.lattice import label_connected_components
from waferline.operators.normalize import center_by_median
from waferline.operators.per_map import apply_per_map
from waferline.schema import MAP_KEY, VALUE_COL
from waferline.settings import BAD_DIE_DEVIATION

# Converts the median absolute deviation (MAD) to a standard deviation, assuming normality.
MAD_TO_SIGMA = 1.4826


def outlier_dies(maps: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Return dies more than ``threshold`` robust standard deviations from their map's median."""
    values = col("wafer_map.rh")

    def filter_by_z_score(median: Column, sigma: Column) -> Column:
        def robust_z(die: Column) -> Column:
            return try_divide(die.rh - median, sigma)

        outliers = F.filter("wafer_map", lambda die: F.abs(robust_z(die)) > threshold)
        return transform(outliers, lambda die: die.withField("z", robust_z(die)))

    def find_mad_outliers(median: Column) -> Column:
        mad = array_median(transform(values, lambda value: F.abs(value - median)))
        return bind(MAD_TO_SIGMA * mad, lambda sigma: filter_by_z_score(median, sigma))

    outlier_rows = inline(bind(array_median(values), find_mad_outliers))
    return maps.select(*MAP_KEY, outlier_rows.alias("x", "y", VALUE_COL, "robust_z"))


def neighbour_residuals(
    maps: DataFrame, threshold: float = 1.0, min_neighbours: int = 3
) -> DataFrame:
    """Return dies more than ``threshold`` from the median of their 8-connected neighbours."""
    neighbour_count = array_size("around").alias("neighbours")
    return (
        maps.select(*MAP_KEY, inline(_collect_neighbour_values(col("wafer_map"))))
        .filter(neighbour_count >= min_neighbours)
        .withColumn("local_median", array_median(col("around")))
        .withColumn("residual", col("rh") - col("local_median"))
        .filter(F.abs("residual") > threshold)
        .select(*MAP_KEY, "x", "y", neighbour_count, "local_median", "residual")
    )


def repeating_defect_sites(
    maps: DataFrame,
    threshold: float = BAD_DIE_DEVIATION,
    min_bad_wafers: int = 3,
    min_bad_fraction: float = 0.5,
) -> DataFrame:
    """Return positions that fail on many of the wafers probed there. Retested wafers count once."""
    return (
        center_by_median(maps.dropna(subset=["wafer_nr"]), ["chip", "wafer_nr"])
        .groupBy("chip", "x", "y", "wafer_nr")
        .agg(bool_or(F.abs("centered_value") > threshold).alias("bad"))
        .groupBy("chip", "x", "y")
        .agg(count("*").alias("wafers"), count_if("bad").alias("bad_wafers"))
        .withColumn("bad_share", col("bad_wafers") / col("wafers"))
        .filter(
            (col("bad_wafers") >= min_bad_wafers)
            & (col("bad_share") >= min_bad_fraction)
        )
    )


def find_defect_clusters(
    maps: DataFrame, threshold: float = BAD_DIE_DEVIATION
) -> DataFrame:
    """Find clusters of two or more adjacent bad dies, keyed by the first die in row-major order."""

    def filter_bad_dies(median: Column) -> Column:
        bad_dies = F.filter("wafer_map", lambda die: F.abs(die.rh - median) > threshold)
        return transform(
            bad_dies, lambda die: make_entry(die.x, die.y, F.abs(die.rh - median))
        )

    def assign_clusters(
        x: np.ndarray, y: np.ndarray, deviations: np.ndarray
    ) -> list[np.ndarray]:
        order = np.lexsort((x, y))
        anchor_idx = order[label_connected_components(y[order], x[order])]
        return [x[anchor_idx], y[anchor_idx], x[order], y[order], deviations[order]]

    defect_maps = maps.withColumn(
        "wafer_map", bind(array_median(col("wafer_map.rh")), filter_bad_dies)
    )
    output_schema = "anchor_x int, anchor_y int, x int, y int, distance double"
    return (
        apply_per_map(defect_maps, assign_clusters, output_schema, MAP_KEY)
        .groupBy(*MAP_KEY, "anchor_x", "anchor_y")
        .agg(
            count("*").alias("dies"),
            F.min("x").alias("x_min"),
            F.max("x").alias("x_max"),
            F.max("y").alias("y_max"),
            F.max("distance").alias("peak_deviation"),
        )
        .filter(col("dies") > 1)
    )


def sigma_clipped_stats(maps: DataFrame, num_sigmas: float = 3.0) -> DataFrame:
    """Compute per-map statistics after iteratively sigma-clipping until no outliers remain."""
    values = col("values")
    kept_count = col("result.dies").cast("long")
    low = col("result.low")
    high = col("result.high")

    def get_inliers(state: Column) -> Column:
        return F.filter(values, lambda value: value.between(state.low, state.high))

    # Spark copies the accumulator at every step, so store the inlier range instead of the values.
    def make_state(inliers: Column, iterations: Column, converged: Column) -> Column:
        fields = {
            "low": array_min(inliers),
            "high": array_max(inliers),
            "dies": array_size(inliers),
        }
        fields |= {"rounds": iterations, "settled": converged}
        return struct(*(field.alias(name) for name, field in fields.items()))

    def clip_step(state: Column, _: Column) -> Column:
        def update_state(inliers: Column) -> Column:
            converged = array_size(inliers) == state.dies
            return make_state(
                inliers, state.rounds + (~converged).cast("int"), converged
            )

        next_state = bind(
            bind(get_inliers(state), lambda inliers: _sigma_clip(inliers, num_sigmas)),
            update_state,
        )
        return when(state.settled, state).otherwise(next_state)

    # Every iteration except the last removes at least one die, so one step per die is enough.
    result = aggregate(
        values,
        make_state(values, lit(0), lit(False)),
        clip_step,
        lambda state: state.withField("mean", array_mean(get_inliers(state))),
    )
    return (
        maps.withColumn("values", col("wafer_map.rh"))
        .withColumn("result", result)
        .select(
            *MAP_KEY,
            "result.rounds",
            kept_count.alias("kept_dies"),
            (array_size(values) - kept_count).alias("removed_dies"),
            col("result.mean").alias("clipped_mean"),
            (high - low).alias("clipped_spread"),
            wafer_status(low, high).alias("clipped_status"),
        )
    )


def _sigma_clip(values: Column, num_sigmas: float) -> Column:
    def drop_outliers(mean: Column) -> Column:
        sum_of_squares = array_sum(
            values, lambda value: (value - mean) * (value - mean)
        )
        stddev = sqrt(sum_of_squares / greatest(array_size(values) - 1, lit(1)))
        return bind(
            num_sigmas * stddev,
            lambda cutoff: F.filter(values, lambda v: F.abs(v - mean) <= cutoff),
        )

    return bind(array_mean(values), drop_outliers)


def _collect_neighbour_values(dies: Column) -> Column:
    """Return the dies that have neighbours, with the neighbours' values in the ``around`` field.

    Each die is replicated into three bands: its own grid column and the two adjacent ones. After
    sorting by band and y, a die's neighbours are within four entries on either side of it.
    """

    def assign_band(x_offset: int) -> Column:
        return transform(
            dies,
            lambda d: struct(
                (d.x.cast("long") + x_offset).alias("band"),
                d.y.alias("y"),
                d.x.alias("x"),
                d.rh.alias("rh"),
            ),
        )

    def collect_neighbours(entries: Column) -> Column:
        def with_neighbours(die: Column, index: Column) -> Column:
            def is_adjacent(other: Column) -> Column:
                return (other.band == die.band) & (
                    F.abs(other.y.cast("long") - die.y) <= 1
                )

            candidates = [
                get(entries, index + offset) for offset in (-1, 1, -2, 2, -3, 3, -4, 4)
            ]
            neighbour_values = F.filter(array(*candidates), is_adjacent).rh.alias(
                "around"
            )
            return when(
                (die.band == die.x)
                & (is_adjacent(candidates[0]) | is_adjacent(candidates[1])),
                struct(
                    die.x.alias("x"),
                    die.y.alias("y"),
                    die.rh.alias("rh"),
                    neighbour_values,
                ),
            )

        return array_compact(transform(entries, with_neighbours))

    return bind(
        sort_array(concat(assign_band(-1), assign_band(0), assign_band(1))),
        collect_neighbours,
    )
