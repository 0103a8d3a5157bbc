"""Test shard tree load balancing, data movement on rebalance, and slot numbering."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    canonicalize_rows,
    make_edge_case_rows,
    add_conflicting_columns,
)
from waferline.llm.sharding import Shard, ShardTree, assign_shards, write_shards

TREE = ShardTree.uniform(3, 2, 4)
N_KEYS = 24_000


def collect_shard_assignments(spark, *trees):
    return (
        spark.range(N_KEYS)
        .select(*(tree.locate(col("id")) for tree in trees))
        .collect()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = Counter(
        assignment.shard
        for (assignment,) in collect_shard_assignments(
            spark, TREE.reweighted({0: 3, 9: 0, 23: 0})
        )
    )
    assert set(counts) == set(range(24)) - {9, 23}
    for shard, count in counts.items():
        assert count == pytest.approx(3000 if shard == 0 else 1000, rel=0.12)


def test_adding_shard_moves_proportional_share_only_to_new_shard(spark):
    rows = collect_shard_assignments(spark, TREE, TREE.grown(), TREE.grown().grown())
    for step in (0, 1):
        target_shards = [
            row[step + 1].shard for row in rows if row[step] != row[step + 1]
        ]
        assert set(target_shards) == {24 + step}
        assert len(target_shards) == pytest.approx(N_KEYS / (25 + step), rel=0.12)


def test_rows_move_only_into_subtrees_with_increased_weight(spark):
    reweighted_path = ("region-1", "rack-0", 9)
    moves = [
        (old, new)
        for old, new in collect_shard_assignments(spark, TREE, TREE.reweighted({9: 2}))
        if old != new
    ]
    assert moves
    for old, new in moves:
        first_changed_level = next(
            level for level in range(3) if old[level] != new[level]
        )
        assert (
            tuple(new)[: first_changed_level + 1]
            == reweighted_path[: first_changed_level + 1]
        )


def test_slots_are_contiguous_and_independent_of_striping_and_partitioning(table):
    docs_df = add_conflicting_columns(
        table([*((n, "same") for n in range(600)), *make_edge_case_rows()]),
        "order",
        "Slot",
    )
    sharded_df = assign_shards(docs_df, TREE)
    assert sharded_df.columns == [
        *docs_df.drop("Slot").columns,
        "region",
        "rack",
        "shard",
        "slot",
    ]
    rows = sharded_df.collect()
    assert canonicalize_rows(row[:-4] for row in rows) == canonicalize_rows(
        docs_df.drop("Slot").collect()
    )
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    assert canonicalize_rows(
        assign_shards(docs_df.repartition(5), TREE, stripe_bits=1).collect()
    ) == canonicalize_rows(rows)
    assert assign_shards(table([]), TREE).collect() == []


def test_output_is_partitioned_by_region_rack_and_shard(spark, table, tmp_path):
    tree = ShardTree((Shard("north", "a", 0), Shard("south", "a", 1)))
    write_shards(table([(n, str(n)) for n in range(50)]), tree, str(tmp_path / "out"))
    partition_dirs = ("region=north/rack=a/shard=0", "region=south/rack=a/shard=1")
    assert (
        sum(
            spark.read.parquet(f"{tmp_path}/out/{name}").count()
            for name in partition_dirs
        )
        == 50
    )


def test_rejects_invalid_shard_trees():
    for shards in (
        (),
        (Shard("r", "a", 0, -1),),
        (Shard("r", "a", 0), Shard("r", "b", 0)),
    ):
        with pytest.raises(ValueError):
            ShardTree(shards)
