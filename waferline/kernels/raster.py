"""Linear interpolation over a triangulated wafer map, and resizing of the resulting image."""

import numpy as np

from waferline.kernels.delaunay import triangulate

# Approximate number of cells rasterised per batch, chosen so the arrays fit in the CPU cache.
_CELLS_AT_ONCE = 20_000
# Number of resized rows computed per matrix multiplication with the nearby source rows.
_ROW_BATCH_SIZE = 16


def interpolate_at(
    x: np.ndarray,
    y: np.ndarray,
    values: np.ndarray,
    query_x: np.ndarray,
    query_y: np.ndarray,
) -> np.ndarray:
    """Interpolate at query points sorted by y, then x; NaN outside the dies' convex hull."""
    lines, line_idx = np.unique(query_y, return_inverse=True)
    columns, column_idx = np.unique(query_x, return_inverse=True)
    line, left, right, level, slope = _spans(x, y, values, triangulate(x, y), lines)
    flat_idx = line_idx * len(columns) + column_idx
    first = np.searchsorted(
        flat_idx, line * len(columns) + np.searchsorted(columns, left, "left")
    )
    stop = np.searchsorted(
        flat_idx, line * len(columns) + np.searchsorted(columns, right, "right")
    )
    target, left, level, slope = _expand_ranges(first, stop, left, level, slope)
    interpolated = np.full(len(query_x), np.nan)
    interpolated[target] = level + slope * (query_x[target] - left)
    return interpolated


def rasterize_grid(
    x: np.ndarray,
    y: np.ndarray,
    values: np.ndarray,
    xmin: int,
    xmax: int,
    ymin: int,
    ymax: int,
) -> np.ndarray | None:
    """Render values scaled to 0..1 as a greyscale image on a chip's grid.

    Returns ``None`` if the dies span no area.
    """
    triangles = triangulate(x, y)
    if not len(triangles):
        return None
    width, height = xmax - xmin + 1, ymax - ymin + 1
    x = x.astype(np.int64) - xmin
    y = y.astype(np.int64) - ymin
    greys = values * 255
    line, left, right, level, slope = _spans(x, y, greys, triangles, np.arange(height))
    line_start = line * width
    first = line_start + np.ceil(left).clip(0, width).astype(np.int64)
    stop = line_start + (np.floor(right) + 1).clip(0, width).astype(np.int64)
    spans = first, stop, level - slope * (line_start + left), slope
    image = np.zeros(height * width, np.uint8)
    step = len(line) * _CELLS_AT_ONCE // len(image) + 1
    for start in range(0, len(line), step):
        cell, level, grey = _expand_ranges(
            *(field[start : start + step] for field in spans)
        )
        grey *= cell
        grey += level
        image[cell] = grey.clip(0.0, 255.0, out=grey).astype(np.uint8)
    in_bounds = (x >= 0) & (x < width) & (y >= 0) & (y < height)
    image[(y * width + x)[in_bounds]] = greys[in_bounds].clip(0, 255)
    return image.reshape(height, width)


def grid_stretches(
    x: np.ndarray,
    y: np.ndarray,
    values: np.ndarray,
    xmin: int,
    xmax: int,
    ymin: int,
    ymax: int,
) -> list[np.ndarray]:
    """Split a chip's grid rows into disjoint segments on which the surface is linear.

    Returns each segment's y, first and last x, first value (NaN outside the hull), slope and
    whether it is a die. There is at most one segment per cell, and none if the dies span no area.
    """
    triangles = triangulate(x, y)
    if not len(triangles):
        return [[]] * 6
    width, height = xmax - xmin + 1, ymax - ymin + 1
    x = x.astype(np.int64) - xmin
    y = y.astype(np.int64) - ymin
    line, left, right, level, slope = _spans(x, y, values, triangles, np.arange(height))
    first = line * width + np.ceil(left).clip(0, width).astype(np.int64)
    stop = line * width + (np.floor(right) + 1).clip(0, width).astype(np.int64)

    # Label each cell with its triangle span, its die (numbered after the spans) or -1 for neither.
    labels = np.full(height * width, -1)
    cell, span_idx = _expand_ranges(first, stop, np.arange(len(line)))
    labels[cell] = span_idx
    in_bounds = (x >= 0) & (x < width) & (y >= 0) & (y < height)
    labels[(y * width + x)[in_bounds]] = len(line) + np.flatnonzero(in_bounds)
    is_start = labels != np.roll(labels, 1)
    is_start[::width] = True
    starts = np.flatnonzero(is_start)
    label = labels[is_start]
    padding = np.zeros(len(x) + 1)
    left = np.append(left, padding)[label]
    slope = np.append(slope, padding)[label]
    row, column = np.divmod(starts, width)
    last = column + np.diff(starts, append=len(labels)) - 1
    value = np.concatenate([level, values, [np.nan]])[label] + slope * (column - left)
    return [row + ymin, column + xmin, last + xmin, value, slope, label >= len(line)]


def resize(levels: np.ndarray, size: int) -> np.ndarray:
    """Resize an image to ``size`` by ``size`` with a triangle filter.

    Runs a horizontal pass and then a vertical pass, rounding after each.
    """
    return _resize_rows(_resize_rows(levels.T, size).T, size)


def resize_lines(
    lines: np.ndarray, positions: np.ndarray, levels: np.ndarray, length: int, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one pass of ``resize`` on a sparse image, along lines of ``length`` pixels.

    Takes and returns the line, position within the line and grey level of each non-zero pixel.
    """
    radius = 2 * max(length, size)
    centers = (2 * np.arange(size) + 1) * length

    def compute_weight(position: np.ndarray, target: np.ndarray) -> np.ndarray:
        return radius - np.abs((2 * position + 1) * size - centers[target])

    bounds = (centers - radius + size) // (2 * size), (centers + radius + size) // (
        2 * size
    )
    tap, tap_target = _expand_ranges(
        *(bound.clip(0, length) for bound in bounds), np.arange(size)
    )
    weight_sums = np.zeros(size, np.int64)
    np.add.at(weight_sums, tap_target, compute_weight(tap, tap_target))

    unique_lines, line_idx = np.unique(lines, return_inverse=True)
    positions = positions.astype(np.int64)
    bounds = (
        np.searchsorted(centers, (2 * positions + 1) * size + offset)
        for offset in (-radius, radius)
    )
    target, line, position, level = _expand_ranges(*bounds, line_idx, positions, levels)
    sums = np.zeros(len(unique_lines) * size, np.int64)
    np.add.at(sums, line * size + target, level * compute_weight(position, target))
    nonzero = np.flatnonzero(2 * sums.reshape(-1, size) >= weight_sums)
    line, target = np.divmod(nonzero, size)
    return (
        unique_lines[line],
        target,
        (2 * sums[nonzero] + weight_sums[target]) // (2 * weight_sums[target]),
    )


def _resize_rows(levels: np.ndarray, size: int) -> np.ndarray:
    """Resample an image to ``size`` rows with a triangle filter.

    Distances are measured in units of ``1 / (2 * size)`` source rows, which makes them integers.
    The weighted sums are integers too, so the matrix product is exact in any summation order.
    """
    levels, length = np.ascontiguousarray(levels), len(levels)
    radius = 2 * max(length, size)
    centers = (2 * np.arange(size) + 1) * length
    taps = (centers - radius + size) // (2 * size) + np.arange(-(-radius // size))[
        :, None
    ]
    weights = np.maximum(0, radius - np.abs((2 * taps + 1) * size - centers))
    valid = (taps >= 0) & (taps < length)
    weight_sums = (weights * valid).sum(axis=0)[:, None]
    # float32 is faster and rounds to the same grey level for all but very large grids.
    dtype = np.float32 if weight_sums.max() < 1 << 14 else np.float64
    offsets = np.maximum(taps[0, ::_ROW_BATCH_SIZE], 0)
    target = np.nonzero(valid)[1]
    source = taps[valid] - offsets[target // _ROW_BATCH_SIZE]
    bands = np.zeros((size, source.max() + 1), dtype)
    bands[target, source] = weights[valid]
    levels, sums = levels.astype(dtype), np.empty((size, levels.shape[1]), dtype)
    for start, first in zip(
        range(0, size, _ROW_BATCH_SIZE), offsets.tolist(), strict=True
    ):
        batch = slice(start, start + _ROW_BATCH_SIZE)
        rows = levels[first : first + bands.shape[1]]
        np.matmul(bands[batch, : len(rows)], rows, out=sums[batch])
    sums += (weight_sums // 2).astype(dtype)
    sums /= weight_sums.astype(dtype)
    return sums.astype(np.uint8)


def _spans(
    x: np.ndarray,
    y: np.ndarray,
    values: np.ndarray,
    triangles: np.ndarray,
    lines: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Intersect triangles with scanlines sorted in ascending order.

    Returns each span's scanline index, left and right x, value at the left end and slope.
    """
    vertices = np.take_along_axis(triangles, np.argsort(y[triangles], axis=1), axis=1).T
    xs = x[vertices].astype(float)
    ys = y[vertices].astype(float)
    vs = values[vertices]
    (bx, cx), (by, cy), (bv, cv) = xs[1:] - xs[0], ys[1:] - ys[0], vs[1:] - vs[0]
    det = bx * cy - by * cx
    plane = vs[0], (bv * cy - cv * by) / det, (cv * bx - bv * cx) / det

    # Scanlines below a triangle's middle vertex cross one short edge; the rest cross the other.
    bounds = np.stack(
        [*np.searchsorted(lines, ys[:2]), np.searchsorted(lines, ys[2], "right")]
    )
    spans_per_triangle = bounds[2] - bounds[0]
    spans_per_half = np.diff(bounds, axis=0).T.ravel()

    def expand(field: np.ndarray) -> np.ndarray:
        return field.repeat(spans_per_triangle)

    def expand_halves(fields: np.ndarray) -> np.ndarray:
        return fields.T.ravel().repeat(spans_per_half)

    (line,) = _expand_ranges(bounds[0], bounds[2])
    line_y = lines.astype(float)[line]
    x0 = expand(xs[0])
    y_offset = line_y - expand(ys[0])
    long_edge_x = x0 + expand(cx) * y_offset / expand(cy)
    dx = xs[::2] - xs[1]
    dy = np.maximum(np.abs(ys[::2] - ys[1]), 1)
    short_edge_x = expand(xs[1]) + expand_halves(dx) * np.abs(
        line_y - expand(ys[1])
    ) / expand_halves(dy)
    left = np.minimum(long_edge_x, short_edge_x)
    right = np.maximum(long_edge_x, short_edge_x)
    v0, slope_x, slope_y = (expand(coefficient) for coefficient in plane)
    return line, left, right, v0 + slope_x * (left - x0) + slope_y * y_offset, slope_x


def _expand_ranges(
    first: np.ndarray, stop: np.ndarray, *fields: np.ndarray
) -> list[np.ndarray]:
    """Expand each range ``[first, stop)`` into integers, repeating its ``fields`` to match."""
    counts = np.maximum(stop - first, 0)
    indices = np.repeat(first + counts - np.cumsum(counts), counts)
    indices += np.arange(len(indices))
    return [indices, *(np.repeat(field, counts) for field in fields)]
