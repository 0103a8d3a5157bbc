"""Group near-duplicate documents without materializing all pairs within a group.

1. Documents with identical shingle sets collapse into one ``node``, so exact duplicates add no
   further cost.
2. Nodes that share a band of their MinHash signatures share an LSH ``bucket``.
3. Following each bucket's minimum node groups nodes into candidate clusters (``family``). Clusters
   are packed or split into *blocks* of bounded size, and a task links the nodes of a block, keeping
   only one edge per node. A split cluster is partitioned in two ways to connect its blocks.
4. Nodes that share a bucket but are not yet compared or connected are compared in pairs of blocks.
   Large components get dedicated blocks in this step, so their members are not compared with each
   other again.

Every candidate pair is therefore either verified or transitively connected. A group of close
duplicates takes linear work. Nodes that resemble a group without joining it cost one pass over the
group per block of such nodes. Any digest, bucket, cluster or component may hold much of the corpus,
so joins on those keys are salted.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from waferline.llm import ragged
from waferline.llm.components import connected_components
from waferline.llm.corpus import (
    alias_passthrough_columns,
    restore_passthrough_columns,
    checkpoint_and_cleanup,
    select_id_and_text,
)
from waferline.llm.crowds import SkewedKeys, salted_join
from waferline.llm.minhash import (
    BYTES_PER_HASH,
    SKETCH_SCHEMA,
    SimilarityConfig,
    CandidateVerifier,
    compute_sketches,
)
from waferline.llm.tasks import make_chunked_udf

BLOCK_SHINGLES = 400_000

# Added to each node's shingle count to limit the number of short texts in a block.
_NODE_WEIGHT = 200
# Clusters smaller than this fraction of a block are packed together.
_SMALL_CLUSTER_FRACTION = 1 / 8


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` and ``kept`` flag.

    The component id is the minimum id in a connected component of similar documents, and the
    document with that id is kept. A text shorter than a shingle counts as one shingle. Null and
    blank texts have no shingles and are never linked. Texts are compared in full. Every row is
    returned, including duplicates; rows that share an id are distinguished by their text; and null
    ids sort last. An empty corpus produces an empty result. ``block_shingles`` controls task size
    and does not affect the result.
    """
    sketches, representatives = _group_near_duplicates(
        select_id_and_text(docs), similarity, block_shingles
    )
    is_ungrouped = col("keeper").isNull()
    component = when(is_ungrouped, col("doc_id")).otherwise(col("keeper.doc_id"))
    return salted_join(sketches, representatives, "digest", "row_key", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep exactly one unmodified row per component found by ``find_near_duplicates``.

    The row with the minimum id is kept. Among rows with the same id and text, the choice is
    arbitrary.
    """
    sketches, representatives = _group_near_duplicates(
        select_id_and_text(docs), similarity, block_shingles
    )
    grouped = salted_join(sketches, representatives, "digest", "row_key")
    duplicate_keys = grouped.filter(col("row_key") != col("keeper.row_key")).select(
        "row_key"
    )
    deduplicated = _deduplicate_rows(alias_passthrough_columns(docs)).join(
        duplicate_keys, "row_key", "left_anti"
    )
    return restore_passthrough_columns(deduplicated, docs)


def _group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig, capacity: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's sketch and the component representative per non-empty set's ``digest``."""
    sketch_udf = make_chunked_udf(
        lambda texts: compute_sketches(texts, similarity), SKETCH_SCHEMA
    )
    sketched = docs.select("doc_id", _row_key(), sketch_udf("text").alias("sketch"))
    sketches = checkpoint_and_cleanup(sketched.select("doc_id", "row_key", "sketch.*"))
    sort_key = struct(col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    nodes = checkpoint_and_cleanup(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min(sort_key).alias("first"),
            (first("n_shingles") + _NODE_WEIGHT).alias("weight"),
            first("signature").alias("signature"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    roots = _find_component_roots(docs, nodes, similarity, capacity)
    labeled_nodes = checkpoint_and_cleanup(
        _with_component(nodes.select("node", "digest", "first"), roots)
    )
    representatives = labeled_nodes.groupBy("component").agg(
        F.min("first").alias("keeper")
    )
    return sketches, salted_join(
        labeled_nodes, representatives, "component", "node"
    ).select("digest", "keeper")


def _find_component_roots(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, capacity: int
) -> DataFrame:
    """Return the ``root`` of every ``node`` that is connected to a node with a smaller id."""
    members, skewed_buckets = _find_candidate_buckets(nodes, similarity)
    node_attributes = nodes.select("node", "weight", "signature", "first.row_key")
    candidates = checkpoint_and_cleanup(
        _assign_candidate_clusters(members)
        .join(node_attributes, "node")
        .join(_deduplicate_rows(docs), "row_key")
        .select("node", "family", "weight", "signature", "text")
    )
    (total_weight,) = candidates.agg(F.sum("weight")).first()
    n_shared_groups = math.ceil((total_weight or 1) / capacity)
    verifier = CandidateVerifier(similarity)

    assigned = checkpoint_and_cleanup(
        _assign_block_groups(
            candidates.select("node", "family", "weight"), capacity, n_shared_groups
        )
    )
    roots = connected_components(
        _verify_candidates(
            _plan_intra_cluster_comparisons(assigned), candidates, verifier
        )
    )

    labeled_nodes = checkpoint_and_cleanup(
        _with_component(assigned.withColumn("first_block", _block_index()), roots)
    )
    reassigned = checkpoint_and_cleanup(
        _assign_block_groups(
            checkpoint_and_cleanup(_isolate_large_components(labeled_nodes, capacity)),
            capacity,
            n_shared_groups,
        )
    )
    edges = _verify_candidates(
        _plan_cross_block_comparisons(reassigned, members, skewed_buckets),
        candidates,
        verifier,
    )
    return connected_components(roots.unionByName(edges))


def _row_key() -> Column:
    """Build a 128-bit key from id and text to distinguish rows with duplicate or null ids."""
    doc_id = coalesce(col("doc_id").cast("long").cast("string"), lit(""))
    return unhex(md5(concat_ws(" ", doc_id, "text"))).alias("row_key")


def _deduplicate_rows(docs: DataFrame) -> DataFrame:
    return docs.select("*", _row_key()).dropDuplicates(["row_key"])


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots, "node", "left")
    return joined.withColumn("component", coalesce("root", "node")).drop("root")


def _find_candidate_buckets(
    nodes: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, SkewedKeys]:
    """Return the members of LSH buckets with multiple nodes, and the skewed bucket keys.

    Each member row has its ``bucket``, its ``node`` and the bucket's minimum node as ``leader``.
    """
    band_bytes = similarity.band_hashes * BYTES_PER_HASH
    bucket_keys = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(similarity.n_bands)
    ]
    members = nodes.select("node", explode(array(*bucket_keys)).alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("n")
    )
    candidate_buckets = checkpoint_and_cleanup(buckets.filter(col("n") > 1))
    skewed_buckets = SkewedKeys(candidate_buckets, "bucket", weight="n")
    return (
        checkpoint_and_cleanup(
            skewed_buckets.join(members, candidate_buckets.drop("n"), "bucket", "node")
        ),
        skewed_buckets,
    )


def _assign_candidate_clusters(members: DataFrame) -> DataFrame:
    """Assign each node a cluster by following its minimum bucket neighbor for three hops."""
    parents = checkpoint_and_cleanup(
        members.groupBy("node").agg(F.min("leader").alias("family"))
    )
    clusters = parents
    for _ in range(2):
        next_hop = salted_join(
            clusters, parents.toDF("family", "next"), "family", "node"
        )
        clusters = next_hop.select("node", col("next").alias("family"))
    return clusters


def _assign_block_groups(
    nodes: DataFrame, capacity: int, n_shared_groups: int
) -> DataFrame:
    """Assign each cluster a block group (``home``) and a block count (``n_blocks``).

    Small clusters are hashed into shared groups; every other cluster gets a dedicated group.
    """
    cluster, weight = col("family"), F.sum("weight")
    shared_group = when(
        weight < capacity * _SMALL_CLUSTER_FRACTION,
        pmod(xxhash64(cluster), lit(n_shared_groups)),
    )
    block_groups = nodes.groupBy("family").agg(
        shared_group.otherwise(-1 - cluster).alias("home"),
        ceil(weight / capacity).alias("n_blocks"),
    )
    return salted_join(nodes.drop("home", "n_blocks"), block_groups, "family", "node")


def _block_index(seed: int = 0) -> Column:
    """Hash a node to a block in its block group; each ``seed`` gives a different partitioning."""
    partition = pmod(xxhash64("node", lit(seed)), col("n_blocks"))
    return concat_ws("/", "home", partition)


def _plan_intra_cluster_comparisons(assigned: DataFrame) -> DataFrame:
    tiles = explode(array_distinct(array(_block_index(0), _block_index(1))))
    return assigned.select(tiles.alias("tile"), "node", col("node").alias("component"))


def _isolate_large_components(nodes: DataFrame, capacity: int) -> DataFrame:
    """Move each large component into its own cluster with an odd id; the others get even ids."""
    sizes = nodes.groupBy("component").agg(
        (F.sum("weight") >= capacity * _SMALL_CLUSTER_FRACTION).alias("large")
    )
    cluster = when(col("large"), 2 * col("component") + 1).otherwise(2 * col("family"))
    flagged_nodes = salted_join(nodes, sizes, "component", "node")
    return flagged_nodes.withColumn("family", cluster).drop("large")


def _plan_cross_block_comparisons(
    assigned: DataFrame, members: DataFrame, skewed_buckets: SkewedKeys
) -> DataFrame:
    """Pair a node's block with all blocks of each group holding one of its unchecked candidates."""
    assigned_members = members.join(assigned, "node")
    skip_cols = ("component", "first_block")
    common_values = (
        when(F.min(name) == F.max(name), F.min(name)).alias(f"all_{name}")
        for name in skip_cols
    )
    target_groups = assigned_members.groupBy(
        "bucket", col("home").alias("host"), col("n_blocks").alias("host_blocks")
    ).agg(*common_values)
    already_connected, already_compared = (
        col(name).eqNullSafe(col(f"all_{name}")) for name in skip_cols
    )
    source_block = col("block")
    target_block = concat_ws("/", "host", "host_part")
    return (
        skewed_buckets.join(assigned_members, target_groups, "bucket", "node")
        .filter(~already_connected & ~already_compared)
        .select(
            "node", *skip_cols, _block_index().alias("block"), "host", "host_blocks"
        )
        .distinct()
        .withColumn("host_part", explode(sequence(lit(0), col("host_blocks") - 1)))
        .select(
            concat_ws(
                " ",
                least(source_block, target_block),
                greatest(source_block, target_block),
            ).alias("tile"),
            "node",
            *skip_cols,
            when(source_block != target_block, source_block)
            .otherwise(col("node").cast("string"))
            .alias("side"),
        )
    )


def _verify_candidates(
    comparisons: DataFrame, candidates: DataFrame, verifier: CandidateVerifier
) -> DataFrame:
    """Compare the nodes in each ``tile`` and return edges linking the components of similar ones.

    Pairs that match on any additional column of ``comparisons`` are skipped.
    """
    skip_cols = [
        name
        for name in comparisons.columns
        if name not in ("tile", "node", "component")
    ]

    def verify_tile(tile: pa.Table) -> pa.Table:
        columns = {name: tile[name].combine_chunks() for name in tile.column_names}
        old_labels = columns["component"].to_numpy()
        skip_keys = [
            columns[name].dictionary_encode().indices.to_numpy() for name in skip_cols
        ]
        new_labels = verifier.link(
            columns["text"], columns["signature"], old_labels, skip_keys
        )
        unique_idx, _ = ragged.distinct(old_labels)
        changed_idx = unique_idx[
            np.not_equal(old_labels[unique_idx], new_labels[unique_idx])
        ]
        return pa.table(
            {"node": old_labels[changed_idx], "root": new_labels[changed_idx]}
        )

    joined = comparisons.join(candidates.select("node", "signature", "text"), "node")
    return joined.groupBy("tile").applyInArrow(verify_tile, "node long, root long")
