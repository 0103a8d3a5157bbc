"""Chip grid generation, bounds checks and gap detection for wafer maps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from waferline.functions.arrays import array_count, bind
from waferline.functions.geometry import grid_cells, grid_size, is_on_grid
from waferline.functions.numeric import integer_divide
from waferline.operators.joins import attach_chip_limits
from waferline.operators.per_map import repartition_maps
from waferline.schema import LIMIT_COLUMNS


def explode_grid_lines(maps: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per map and grid line ``y``. Chip limits must already be attached."""
    return maps.select(
        *key, *LIMIT_COLUMNS, explode(sequence("ymin", "ymax")).alias("y")
    )


def build_chip_grid(
    maps: DataFrame, limits: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row per map and cell ``(x, y)`` of its chip's grid."""
    maps_with_limits = attach_chip_limits(maps, limits, required=True).select(
        *key, *LIMIT_COLUMNS
    )
    lines = explode_grid_lines(repartition_maps(maps_with_limits, key), key)
    return lines.select(*key, explode(sequence("xmin", "xmax")).alias("x"), "y")


def count_out_of_bounds_entries(
    maps: DataFrame, limits: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return each stored map's limits, grid size and out-of-bounds count; null for unknown chips."""
    out_of_bounds_count = array_count(
        col("wafer_map"),
        lambda entry: entry.x.isNotNull()
        & entry.y.isNotNull()
        & ~is_on_grid(entry.x, entry.y),
    )
    return attach_chip_limits(maps, limits).select(
        *key,
        "chip",
        *LIMIT_COLUMNS,
        grid_cells().alias("grid_cells"),
        when(col("xmin").isNotNull(), out_of_bounds_count).alias("entries_outside"),
    )


def find_grid_gaps(maps: DataFrame, limits: DataFrame, key: Sequence[str]) -> DataFrame:
    """Find the runs of unmeasured cells on each grid line, given maps of valid dies.

    Gaps are the ranges between consecutive dies in row-major order, split at line boundaries.
    This avoids materializing the full grid.
    """
    width = grid_size("x").cast("long")
    xmin = col("xmin")
    ymin = col("ymin")
    on_grid_dies = F.filter("wafer_map", lambda die: is_on_grid(die.x, die.y))
    cell_indices = sort_array(
        transform(on_grid_dies, lambda die: (die.y - ymin) * width + die.x - xmin)
    )

    def build_gap_ranges(occupied: Column) -> Column:
        return zip_with(
            array_prepend(occupied, lit(-1).cast("long")),
            array_append(occupied, grid_cells()),
            lambda before, after: struct(
                (before + 1).alias("first"), (after - 1).alias("last")
            ),
        )

    first = col("first")
    last = col("last")
    line = col("line")
    spanned_lines = sequence(integer_divide(first, width), integer_divide(last, width))
    start = greatest(first - line * width, lit(0))
    end = least(last - line * width, width - 1)
    return (
        attach_chip_limits(maps, limits, required=True)
        .select(*key, *LIMIT_COLUMNS, inline(bind(cell_indices, build_gap_ranges)))
        .filter(first <= last)
        .withColumn("line", explode(spanned_lines))
        .select(
            *key,
            (ymin + line).cast("int").alias("y"),
            (xmin + start).cast("int").alias("x_from"),
            (xmin + end).cast("int").alias("x_to"),
            (end - start + 1).cast("int").alias("cells"),
        )
    )
