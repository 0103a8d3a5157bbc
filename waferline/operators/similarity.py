"""Nearest-neighbour search within each chip, over signatures keyed by ``map_id`` and ``chip``."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    row_number,
    sqrt,
    stddev_pop,
    xxhash64,
)

from waferline.functions.numeric import integer_divide
from waferline.kernels.nearest import nearest_in_block
from waferline.operators.joins import broadcast_if_small
from waferline.operators.ordering import add_row_numbers
from waferline.operators.signatures import ZONES, signature_distance
from waferline.sources.scratch import checkpoint

BLOCK_ROWS = 8192
_NUM_HYPERPLANES = 512
_PASSES_PER_WIDTH = 8
_MATCH_COLUMNS = ["map_id", "neighbour_id", "signature_distance"]
_MATCH_SCHEMA = "map_id bigint, neighbour_id bigint, signature_distance double"


def select_top_maps_by_spread(signatures: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` maps with the largest spread for each chip."""
    window = Window.partitionBy("chip").orderBy(desc("spread"), "map_id")
    ranked = signatures.withColumn("_rank", row_number().over(window))
    return ranked.filter(col("_rank") <= count).drop("_rank")


def find_exact_neighbours(
    queries: DataFrame, signatures: DataFrame, count: int = 5
) -> DataFrame:
    """Find the exact nearest neighbours of a few query maps in one pass over all signatures."""
    query_vectors = broadcast_if_small(
        queries.select("chip", "map_id", col("signature").alias("probe"))
    )
    distance = signature_distance(col("probe"), col("signature"))
    matches = (
        signatures.select("chip", col("map_id").alias("neighbour_id"), "signature")
        .join(query_vectors, "chip")
        .filter(col("map_id") != col("neighbour_id"))
        .select("map_id", "neighbour_id", distance.alias("signature_distance"))
    )
    return _select_top_k(matches, count)


def find_approximate_neighbours(
    signatures: DataFrame,
    count: int = 5,
    recall: float = 0.9,
    block_rows: int = BLOCK_ROWS,
    sample_size: int = 2048,
) -> DataFrame:
    """Find every map's approximate nearest neighbours, at a cost per pass linear in dataset size.

    Each pass sorts a chip's maps by a random-hyperplane locality-sensitive hash (Bawa, Condie and
    Ganesan 2005), splits them into blocks of at most ``block_rows`` and searches each block
    exactly. Blocks are assigned by rank, so duplicate signatures cannot skew block sizes.

    Passes repeat, doubling the block size after every eight, until the estimated recall reaches
    ``recall``; a result below that target is never returned. Recall is estimated on
    ``sample_size`` random maps, searched exactly against the full dataset, and must exceed the
    target by two standard errors. That margin is at most ``1 / sqrt(sample_size)``, regardless of
    dataset size.
    """
    if block_rows < 2 * (count + 1):
        raise ValueError("block_rows must be at least twice count + 1")
    if not 0 <= recall <= 1:
        raise ValueError("recall must lie between 0 and 1")
    signatures = checkpoint(signatures.select("chip", "map_id", "signature"))
    ground_truth = broadcast_if_small(
        _compute_kth_neighbour_distance(signatures, count, sample_size)
    )
    top_k = None
    for seed in itertools.count(1):
        num_blocks = ceil(
            col("group_size") / (block_rows << (seed - 1) // _PASSES_PER_WIDTH)
        )
        block_id = integer_divide((col("ordinal") - 1) * num_blocks, col("group_size"))
        lsh_key = _hyperplane_hash(_sample(signatures, seed, _NUM_HYPERPLANES + 1))
        sort_keys = [col("sides"), xxhash64("signature", lit(seed)), col("map_id")]
        ranked = add_row_numbers(
            signatures.withColumn("sides", lsh_key), ["chip"], sort_keys
        )
        candidates = _search_blocks(ranked, block_id, count)
        if top_k is not None:
            candidates = candidates.union(top_k.select(*_MATCH_COLUMNS)).dropDuplicates(
                _MATCH_COLUMNS[:2]
            )
        top_k = checkpoint(_select_top_k(candidates, count))
        if _estimate_recall_lower_bound(top_k, ground_truth) >= recall:
            return top_k


def _estimate_recall_lower_bound(matches: DataFrame, ground_truth: DataFrame) -> float:
    """Return the sample's mean recall minus two standard errors, or 1 if no map has a neighbour."""
    hit = (col("signature_distance") <= col("reach") + 1e-6).cast("int")
    recall_per_map = (
        matches.join(ground_truth, "map_id")
        .groupBy("map_id")
        .agg(avg(hit).alias("recall"))
    )
    margin = 2 * stddev_pop("recall") / sqrt(greatest(F.count("*"), lit(1)))
    return recall_per_map.agg(coalesce(avg("recall") - margin, lit(1.0))).first()[0]


def _select_top_k(matches: DataFrame, count: int) -> DataFrame:
    window = Window.partitionBy("map_id").orderBy("signature_distance", "neighbour_id")
    rank = row_number().over(window).alias("neighbour_rank")
    ranked = matches.select("map_id", rank, "neighbour_id", "signature_distance")
    return ranked.filter(col("neighbour_rank") <= count)


def _extract_ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["signature"].combine_chunks().flatten().to_numpy()
    return table["map_id"].to_numpy(), vectors.reshape(-1, ZONES)


def _search_knn(queries: pa.Table, block: pa.Table, count: int) -> pa.Table:
    block = block.sort_by("map_id")
    matches = nearest_in_block(
        *_extract_ids_and_vectors(queries), *_extract_ids_and_vectors(block), count
    )
    return pa.table(list(matches), names=_MATCH_COLUMNS)


def _search_blocks(signatures: DataFrame, block_id: Column, count: int) -> DataFrame:
    return (
        signatures.select("chip", block_id.alias("block"), "map_id", "signature")
        .groupBy("chip", "block")
        .applyInArrow(lambda block: _search_knn(block, block, count), _MATCH_SCHEMA)
    )


def _sample(signatures: DataFrame, seed: int, size: int) -> pa.Table:
    return signatures.orderBy(xxhash64("map_id", lit(seed))).limit(size).toArrow()


def _compute_kth_neighbour_distance(
    signatures: DataFrame, count: int, sample_size: int
) -> DataFrame:
    """Return each sampled map's distance to the farthest of its exact nearest neighbours."""
    sample = _sample(signatures, 0, sample_size)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample_chips = sample["chip"].to_numpy()
        for table in map(pa.table, batches):
            chips = table["chip"].to_numpy()
            for chip in np.intersect1d(sample_chips, chips):
                queries = sample.filter(sample_chips == chip)
                block = table.filter(chips == chip)
                yield from _search_knn(queries, block, count).to_batches()

    top_k = _select_top_k(signatures.mapInArrow(search_partition, _MATCH_SCHEMA), count)
    return top_k.groupBy("map_id").agg(F.max("signature_distance").alias("reach"))


def _hyperplane_hash(sample: pa.Table) -> Column:
    """Hash signatures to one bit per pair of consecutive sample maps, marking the nearer map."""
    _, vectors = _extract_ids_and_vectors(sample)
    normals = np.diff(vectors, axis=0)
    offsets = np.diff((vectors * vectors).sum(axis=1)) / 2

    @arrow_udf("binary")
    def hash_signatures(signatures: pa.Array) -> pa.Array:
        bits = signatures.flatten().to_numpy().reshape(-1, ZONES) @ normals.T > offsets
        return pa.array(
            [row.tobytes() for row in np.packbits(bits, axis=1)], pa.binary()
        )

    return hash_signatures("signature")
