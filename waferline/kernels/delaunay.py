"""Delaunay triangulation of a wafer map's die positions, using exact integer arithmetic.

Dies are arranged in columns, so the initial mesh is built by triangulating between adjacent
columns. Batched edge flips (Lawson 1977) then convert it to a Delaunay triangulation.
"""

import numpy as np

# Up to this extent the in-circle determinant fits in 64 bits; beyond it Python integers are used.
_MAX_NATIVE_INT_EXTENT = 1 << 14


def triangulate(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the vertex indices of each Delaunay triangle.

    Positions must be distinct and sorted by x, then y. The result is empty if there are fewer than
    three positions or all of them are collinear.
    """
    if len(x) < 3:
        return np.empty((0, 3), np.int64)
    x = x.astype(np.int64) - x.min()
    y = y.astype(np.int64) - y.min()
    column_ends = np.flatnonzero(np.diff(x))
    mesh = np.concatenate(
        [
            _triangulate_columns(x, y),
            _triangulate_hull_pockets(x, y, np.append(0, column_ends + 1)),
            _triangulate_hull_pockets(x, y, np.append(column_ends, len(x) - 1)[::-1]),
        ]
    )
    if max(x.max(), y.max()) > _MAX_NATIVE_INT_EXTENT:
        x, y = x.astype(object), y.astype(object)
    return _flip_edges(x, y, mesh.ravel()).reshape(-1, 3)


def _triangulate_columns(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Connect each vertical edge in a column to the opposite die in each adjacent column."""
    column = np.append(0, np.cumsum(np.diff(x) > 0))
    lower = np.flatnonzero(np.diff(x) == 0)
    edge_column = column[lower]
    stride = 2 * y.max() + 1
    midpoint_keys = edge_column * stride + y[lower] + y[lower + 1]
    # Each column has one more die than edges, so edge rank plus column index gives a die index.
    right = (
        np.searchsorted(midpoint_keys, midpoint_keys + stride, "left") + edge_column + 1
    )
    left = (
        np.searchsorted(midpoint_keys, midpoint_keys - stride, "right")
        + edge_column
        - 1
    )
    return np.concatenate(
        [
            np.stack([lower, right, lower + 1], axis=1)[edge_column < column[-1]],
            np.stack([lower, lower + 1, left], axis=1)[edge_column > 0],
        ]
    )


def _triangulate_hull_pockets(
    x: np.ndarray, y: np.ndarray, boundary: np.ndarray
) -> np.ndarray:
    """Triangulate the area between an anticlockwise boundary chain and the convex hull."""
    hull, triangles = [], []
    for c, cx, cy in zip(
        boundary.tolist(), x[boundary].tolist(), y[boundary].tolist(), strict=True
    ):
        while len(hull) > 1:
            (a, ax, ay), (b, bx, by) = hull[-2:]
            if (bx - ax) * (cy - ay) >= (by - ay) * (cx - ax):
                break
            triangles.append((a, c, b))
            hull.pop()
        hull.append((c, cx, cy))
    return np.array(triangles, np.int64).reshape(-1, 3)


def _flip_edges(x: np.ndarray, y: np.ndarray, origin: np.ndarray) -> np.ndarray:
    """Flip edges until no circumcircle contains a die. Half-edge ``e`` starts at ``origin[e]``."""
    n_edges = len(origin)
    edge_ids = np.arange(n_edges).reshape(-1, 3)
    next_edge = edge_ids[:, [1, 2, 0]].ravel()
    prev_edge = edge_ids[:, [2, 0, 1]].ravel()
    twin = _find_twin_edges(origin, origin[next_edge], len(x))
    edges = np.flatnonzero(twin[:n_edges] < edge_ids.ravel())
    while True:
        twins = twin[edges]
        quads = origin[np.stack([edges, twins, prev_edge[edges], prev_edge[twins]])]
        illegal = _in_circumcircle(x[quads], y[quads])
        if not illegal.any():
            return origin
        edge_pairs = np.stack([edges[illegal], twins[illegal]])
        triangles = edge_pairs // 3

        # Each triangle allows one flip per pass; hashed priorities let many flips run together.
        priority = edge_pairs[0] * 2654435761 % (1 << 32)
        max_priority = np.zeros(len(edge_ids), np.int64)
        np.maximum.at(max_priority, triangles.ravel(), np.tile(priority, 2))
        flipped = edge_pairs[:, (max_priority[triangles] == priority).all(axis=0)]

        diagonal = prev_edge[flipped]
        origin[flipped] = origin[diagonal[::-1]]
        edge_remap = np.arange(n_edges + 1)
        edge_remap[diagonal[::-1]] = flipped
        outer = edge_remap[twin[diagonal[::-1]]]
        twin[flipped], twin[outer] = outer, flipped
        twin[diagonal] = diagonal[::-1]

        affected_edges = edge_ids[triangles.ravel()].ravel()
        needs_check = np.zeros(n_edges + 1, bool)
        needs_check[np.maximum(affected_edges, twin[affected_edges])] = True
        edges = np.flatnonzero(needs_check[:n_edges])


def _find_twin_edges(tail: np.ndarray, head: np.ndarray, n_dies: int) -> np.ndarray:
    """Return each half-edge's twin, using the edge count as a sentinel for hull edges."""
    edge_keys = np.minimum(tail, head) * n_dies + np.maximum(tail, head)
    order = np.argsort(edge_keys)
    shared = np.flatnonzero(np.diff(edge_keys[order]) == 0)
    twin = np.full(len(tail) + 1, len(tail))
    twin[order[shared]], twin[order[shared + 1]] = order[shared + 1], order[shared]
    return twin


def _in_circumcircle(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Check if row 3 lies strictly inside the circle through the anticlockwise rows 0, 1 and 2."""
    (ax, bx, cx), (ay, by, cy) = dx, dy = x[:3] - x[3], y[:3] - y[3]
    a, b, c = dx * dx + dy * dy
    return (
        a * (bx * cy - by * cx) + b * (cx * ay - cy * ax) + c * (ax * by - ay * bx) > 0
    )
