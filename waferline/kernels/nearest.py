"""Exact nearest neighbour search within a bounded block of signatures."""

import numpy as np

_QUERY_BATCH_SIZE = 32


def nearest_in_block(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    block: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find at least the ``k`` nearest neighbours of each query, if the block has that many.

    Returns query ids, neighbour ids and distances, excluding self-matches. Ties are broken in
    favour of earlier rows in the block.
    """
    # Fetch one extra neighbour because a query may match itself.
    top_k = np.empty((len(queries), min(k + 1, len(ids))), np.int64)
    squared_norms = (block * block).sum(axis=1)
    weights = np.ascontiguousarray(-2 * block.T)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        distance_scores = queries[batch] @ weights
        distance_scores += squared_norms
        for rank in top_k[batch].T:
            rank[:] = distance_scores.argmin(axis=1)
            distance_scores[np.arange(len(rank)), rank] = np.inf
    query, rank = np.nonzero(ids[top_k] != query_ids[:, None])
    nearest = top_k[query, rank]
    return (
        query_ids[query],
        ids[nearest],
        np.linalg.norm(queries[query] - block[nearest], axis=1),
    )
