"""Iterations within one map. As joins, each of their rounds would shuffle or sort every die."""

import numpy as np

_X_STRIDE = 1 << 32
_NEIGHBOUR_OFFSETS = np.array(
    [dx * _X_STRIDE + dy for dx in (-1, 0, 1) for dy in (-1, 0, 1) if dx or dy]
)


def label_connected_components(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For positions ordered by x, then y: the index of the first one that each is chained to.

    Groups hook onto their lowest neighbour and paths are then halved (Shiloach and Vishkin 1982).
    """
    cells = _encode_positions(x, y)
    beside = cells[:, None] + _NEIGHBOUR_OFFSETS
    found = np.searchsorted(cells, beside).clip(max=len(cells) - 1)
    own, direction = np.nonzero(cells[found] == beside)
    other = found[own, direction]
    root = np.arange(len(cells))
    while (root[own] != root[other]).any():
        np.minimum.at(root, root[own], root[other])
        while (root != root[root]).any():
            root = root[root]
    return root


def fill_holes(
    x: np.ndarray,
    y: np.ndarray,
    values: np.ndarray,
    *grid: int,
    support: int,
    rounds: int
) -> tuple[np.ndarray, ...]:
    """Position, round and value of each grid cell that gets the mean of enough neighbours."""
    xmin, xmax, ymin, ymax = grid
    near = (x >= xmin - 1) & (x <= xmax + 1) & (y >= ymin - 1) & (y <= ymax + 1)
    cells = _encode_positions(x[near] - xmin, y[near] - ymin)
    values = values[near]
    known = cells
    waiting, counts, sums = cells[:0], values[:0], values[:0]
    filled = [(waiting, waiting, sums)]
    for number in range(1, rounds + 1):
        reached = np.append(waiting, cells + _NEIGHBOUR_OFFSETS[:, None])
        waiting, slot = np.unique(reached, return_inverse=True)
        counts = np.bincount(slot, np.append(counts, np.ones(8 * len(cells))))
        sums = np.bincount(slot, np.append(sums, np.tile(values, 8)))
        column, row = np.divmod(waiting, _X_STRIDE)
        ready = (
            (counts >= support)
            & (column >= 0)
            & (column <= xmax - xmin)
            & (row <= ymax - ymin)
        )
        ready[ready] = ~np.isin(waiting[ready], known)
        if not ready.any():
            break
        cells = waiting[ready]
        values = sums[ready] / counts[ready]
        known = np.append(known, cells)
        filled.append((cells, np.full(len(cells), number), values))
        waiting, counts, sums = (
            field[counts < support] for field in (waiting, counts, sums)
        )
    cells, numbers, values = (
        np.concatenate(field) for field in zip(*filled, strict=True)
    )
    return cells // _X_STRIDE + xmin, cells % _X_STRIDE + ymin, numbers, values


def polish(
    x: np.ndarray, y: np.ndarray, values: np.ndarray, sweeps: int
) -> list[np.ndarray]:
    """Tukey's median polish: the axis, coordinate, die count and effect of each row and column."""
    residuals = values - np.median(values) if len(values) else values
    axes = [
        np.unique(field, return_inverse=True, return_counts=True) for field in (y, x)
    ]
    effects = [np.zeros(len(coordinates)) for coordinates, _, _ in axes]
    for _ in range(sweeps):
        for (_, line, dies), effect in zip(axes, effects, strict=True):
            ordered = residuals[np.lexsort((residuals, line))]
            first = np.cumsum(dies) - dies
            medians = (
                ordered[first + (dies - 1) // 2] + ordered[first + dies // 2]
            ) / 2
            residuals = residuals - medians[line]
            effect += medians
    coordinates, _, dies = zip(*axes, strict=True)
    names = np.repeat(["row", "column"], [len(effect) for effect in effects])
    return [names, *(np.concatenate(field) for field in (coordinates, dies, effects))]


def _encode_positions(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return x.astype(np.int64) * _X_STRIDE + y
