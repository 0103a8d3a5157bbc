"""2D geometry expressions for die positions.

Functions that use the chip's grid require the ``xmin``, ``xmax``, ``ymin`` and ``ymax`` columns
added by ``attach_chip_limits``. Coordinates are multiplied as doubles, which is exact for
positions up to tens of millions apart and never overflows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    element_at,
    exists,
    get,
    greatest,
    least,
    sequence,
    try_divide,
    when,
)

from waferline.functions.arrays import bind


def grid_size(axis: str) -> Column:
    """Return the number of cells in the chip's grid along axis ``"x"`` or ``"y"``."""
    return col(f"{axis}max") - col(f"{axis}min") + 1


def grid_cells() -> Column:
    """Return the total number of cells in the chip's grid."""
    return grid_size("x").cast("long") * grid_size("y")


def grid_lines_between(low: Column, high: Column) -> Column:
    """Return the y coordinates in ``low..high``, clipped to the chip's grid; may be empty."""
    first = greatest(low, "ymin")
    last = least(high, "ymax")
    return when(first <= last, sequence(first, last)).otherwise(array())


def is_on_grid(x: Column, y: Column) -> Column:
    """Check whether a position is within the chip's grid limits (inclusive)."""
    return x.between(col("xmin"), col("xmax")) & y.between(col("ymin"), col("ymax"))


def half_cells_from_center(axis: str) -> Column:
    """Return the ``axis`` offset from the grid centre in half cells; edges are +/-``grid_size``."""
    return 2.0 * col(axis) - col(f"{axis}min") - col(f"{axis}max")


def signed_double_area(a: Column, b: Column, c: Column) -> Column:
    """Return twice the signed area of a triangle of ``(x, y)`` structs; anticlockwise is positive."""
    ax, ay = a.x.cast("double"), a.y.cast("double")
    return (b.x - ax) * (c.y - ay) - (b.y - ay) * (c.x - ax)


def spans_area(dies: Column) -> Column:
    """Check whether an array of distinct positions contains three non-collinear points."""
    return bind(
        dies,
        lambda points: exists(
            points,
            lambda point: signed_double_area(points[0], element_at(points, -1), point)
            != 0,
        ),
    )


def scanline_intersection(a: Column, b: Column, y: Column) -> Column:
    """Return the x where line ``a``-``b`` intersects scanline ``y``, or null if horizontal."""
    ax, ay = a.x.cast("double"), a.y.cast("double")
    return ax + try_divide((b.x - ax) * (y - ay), b.y - ay)


def convex_chain(points: Column, side: int) -> Column:
    """Return the left (``side=-1``) or right (``side=1``) convex hull of points sorted by y.

    Uses Andrew's monotone chain algorithm: each new point removes vertices that become interior.
    """

    def extend_chain(chain: Column, point: Column) -> Column:
        def is_hull_vertex(vertex: Column, index: Column) -> Column:
            return (index == 0) | (
                side * signed_double_area(get(chain, index - 1), vertex, point) > 0
            )

        return concat(F.filter(chain, is_hull_vertex), array(point))

    return aggregate(points, F.slice(points, 1, 0), extend_chain)
