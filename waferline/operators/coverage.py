"""Measurement coverage of chip grids. Operators take die rows and skip chips without limits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    floor,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from waferline.functions.arrays import array_sum, bind
from waferline.functions.geometry import (
    convex_chain,
    scanline_intersection,
    grid_cells,
    grid_lines_between,
    is_on_grid,
)
from waferline.functions.numeric import clamp
from waferline.operators.grid import build_chip_grid
from waferline.operators.joins import attach_chip_limits
from waferline.schema import LIMIT_COLUMNS, MAP_KEY
from waferline.session import estimate_num_partitions
from waferline.sources.scratch import checkpoint


def compute_probe_coverage(dies: DataFrame, limits: DataFrame) -> DataFrame:
    """Count the maps and wafers measured at each grid cell of every probed chip."""
    probe_counts = checkpoint(
        dies.groupBy("chip", "x", "y").agg(
            count("*").alias("maps"), count_distinct("wafer_nr").alias("wafers")
        )
    )
    cells = build_chip_grid(probe_counts.select("chip").distinct(), limits, ["chip"])
    return cells.join(probe_counts, ["chip", "x", "y"], "left").fillna(0)


def map_coverage(dies: DataFrame, limits: DataFrame) -> DataFrame:
    """Count the measured, interpolated and fill cells in each map's grid.

    Only the two outermost dies of a grid row can be convex hull vertices, so only those are
    collected.
    """
    measured = col("measured_cells")
    row_bounds = (
        attach_chip_limits(
            dies.repartition(estimate_num_partitions(dies), *MAP_KEY),
            limits,
            required=True,
        )
        .groupBy(*MAP_KEY, *LIMIT_COLUMNS, "y")
        .agg(
            F.min("x").alias("left"),
            F.max("x").alias("right"),
            count_if(is_on_grid(col("x"), col("y"))).alias("measured_cells"),
        )
    )
    outlines = row_bounds.groupBy(*MAP_KEY, *LIMIT_COLUMNS).agg(
        sort_array(collect_list(struct("y", "left", "right"))).alias("lines"),
        F.sum(measured).alias("measured_cells"),
    )
    side_metrics = {side: _left_of_hull_side(side) for side in ("left", "right")}
    left, right = col("left"), col("right")
    area = right.area - left.area
    interpolated = when(
        area > 0, (right.cells - left.cells).cast("long") - measured
    ).otherwise(0)
    return outlines.withColumns(side_metrics).select(
        *MAP_KEY,
        measured,
        interpolated.alias("interpolated_cells"),
        (grid_cells() - measured - interpolated).alias("fill_cells"),
        area.alias("hull_area"),
    )


def _left_of_hull_side(side: str) -> Column:
    """Compute the area and grid cell count to the left of one side of the convex hull.

    Subtracting the left side's result from the right side's gives the hull's totals. The right
    side's count includes cells on the boundary, so the hull includes both boundaries.
    """
    outline = transform(
        "lines", lambda line: struct(line[side].alias("x"), line.y.alias("y"))
    )
    xmin, xmax = col("xmin"), col("xmax")

    def cells_left_of(x: Column) -> Column:
        return (
            clamp(floor(x) + 1 if side == "right" else ceil(x), xmin, xmax + 1) - xmin
        )

    def cells_left_of_edge(edge: Column) -> Column:
        scanlines = grid_lines_between(edge.a.y + 1, edge.b.y)
        return array_sum(
            scanlines, lambda y: cells_left_of(scanline_intersection(edge.a, edge.b, y))
        )

    def area_left_of_edge(edge: Column) -> Column:
        return (edge.a.x / 2 + edge.b.x / 2) * (edge.b.y.cast("double") - edge.a.y)

    def compute_chain_metrics(chain: Column) -> Column:
        edge_count = array_size(chain) - 1
        start = chain[0]
        edges = zip_with(
            F.slice(chain, 1, edge_count),
            F.slice(chain, 2, edge_count),
            lambda a, b: struct(a.alias("a"), b.alias("b")),
        )
        first_row_cells = array_sum(
            grid_lines_between(start.y, start.y), lambda _: cells_left_of(start.x)
        )
        return struct(
            array_sum(edges, area_left_of_edge).alias("area"),
            (first_row_cells + array_sum(edges, cells_left_of_edge)).alias("cells"),
        )

    return bind(
        convex_chain(outline, 1 if side == "right" else -1), compute_chain_metrics
    )
