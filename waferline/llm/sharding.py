"""Assign documents to shards by weighted rendezvous hashing over regions, racks and shards.

At each level of the tree, every child is scored by a hash of the document id and its own name,
scaled by its weight, and the best score wins, as in CRUSH straw buckets (Weil et al. 2006). A
child's score does not depend on its siblings, so changing the tree only moves a document out of a
subtree that lost weight or into one that gained weight. Uses only column expressions.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    from_json,
    get,
    inline,
    lit,
    log,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from waferline.functions.arrays import bind
from waferline.llm.corpus import alias_passthrough_columns, restore_passthrough_columns

LEVELS = ("region", "rack", "shard")
# The rows of each shard are numbered in 2 ** STRIPE_BITS independent stripes (hash ranges).
STRIPE_BITS = 12


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree, which receives documents in proportion to its weight."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """A region/rack/shard hierarchy. Each node's weight is the sum of its shards' weights."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if not all(0 <= weight < float("inf") for weight in weights) or not any(
            weights
        ):
            raise ValueError("weights must be finite, not negative and not all zero")
        if len({shard.shard for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must be unique")

    @classmethod
    def uniform(
        cls, regions: int, racks_per_region: int, shards_per_rack: int
    ) -> "ShardTree":
        """Build a balanced tree of equally weighted shards, numbered from 0."""
        locations = [
            (f"region-{region}", f"rack-{rack}")
            for region in range(regions)
            for rack in range(racks_per_region)
            for _ in range(shards_per_rack)
        ]
        return cls(
            tuple(
                Shard(*location, shard_id)
                for shard_id, location in enumerate(locations)
            )
        )

    def grown(self, region: str | None = None, rack: str = "rack-0") -> "ShardTree":
        """Return a copy with one more shard, which gets the average weight and the next id.

        By default the shard is added in a new region, so documents move only to the new shard. In
        an existing region, some documents from other regions also move to that region's old shards.
        """
        shard_id = max(shard.shard for shard in self.shards) + 1
        weight = sum(shard.weight for shard in self.shards) / len(self.shards)
        return ShardTree(
            (*self.shards, Shard(region or f"annex-{shard_id}", rack, shard_id, weight))
        )

    def reweighted(self, weights: dict[int, float]) -> "ShardTree":
        """Return a copy with new weights for the given shards; a weight of 0 drains a shard."""
        updated = (
            replace(shard, weight=weights.get(shard.shard, shard.weight))
            for shard in self.shards
        )
        return ShardTree(tuple(updated))

    def locate(self, key: Column) -> Column:
        """Return the ``region``, ``rack`` and ``shard`` for a nullable integer key."""
        schema = "struct<path:string,weight:double,place:struct<region:string,rack:string,shard:int>>"
        for _ in LEVELS:
            schema = f"struct<path:string,weight:double,children:array<{schema}>>"
        active_shards = [shard for shard in self.shards if shard.weight]
        node = from_json(lit(json.dumps(_build_subtree(active_shards, ()))), schema)
        for _ in LEVELS:
            node = bind(
                node["children"],
                lambda children: _select_rendezvous_child(children, key.cast("long")),
            )
        return node["place"]


def assign_shards(
    docs: DataFrame, tree: ShardTree, stripe_bits: int = STRIPE_BITS
) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot``, a gapless 0-based index within the shard.

    Placement depends only on ``doc_id`` and the tree, so rows with the same id (including null)
    share a shard. Slots are ordered by a hash of id and text, giving a reproducible pseudorandom
    order. Duplicate rows get adjacent slots, and null, empty and long texts get no special
    handling. Existing columns with the output names are replaced. Empty input produces an empty
    result.

    To avoid sorting a whole shard in one task, each stripe of the hash range is numbered separately
    and offset by the row count of the preceding stripes. ``stripe_bits`` does not affect the result.
    """
    if not 1 <= stripe_bits <= 24:
        raise ValueError("stripe_bits must lie between 1 and 24")
    striped_df = (
        alias_passthrough_columns(docs)
        .select("*", inline(array(tree.locate(col("doc_id")))))
        .withColumn("order", xxhash64(col("doc_id").cast("long"), "text"))
        .withColumn("stripe", shiftright("order", 64 - stripe_bits))
    )
    stripe_size = col("count")
    shard_window = Window.partitionBy("shard").orderBy("stripe")
    offsets_df = (
        striped_df.groupBy("shard", "stripe")
        .count()
        .select(
            "shard",
            "stripe",
            (F.sum(stripe_size).over(shard_window) - stripe_size).alias("offset"),
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "stripe").orderBy("order", "doc_id")
    )
    slot = col("offset") + row_number - 1
    assigned_df = striped_df.join(offsets_df, ["shard", "stripe"]).withColumn(
        "slot", slot
    )
    return restore_passthrough_columns(assigned_df, docs, *LEVELS, "slot")


def write_shards(docs: DataFrame, tree: ShardTree, output_dir: str) -> None:
    """Write a new Parquet dataset partitioned by region, rack and shard, sorting files by slot."""
    assigned_df = assign_shards(docs, tree).sortWithinPartitions(*LEVELS, "slot")
    assigned_df.write.partitionBy(*LEVELS).parquet(output_dir)


def _build_subtree(shards: Sequence[Shard], path: tuple) -> dict:
    node = {"path": json.dumps(path), "weight": sum(shard.weight for shard in shards)}
    if len(path) == len(LEVELS):
        return node | {"place": dict(zip(LEVELS, path, strict=True))}
    shards_by_child: dict[str | int, list[Shard]] = {}
    for shard in shards:
        shards_by_child.setdefault(getattr(shard, LEVELS[len(path)]), []).append(shard)
    return node | {
        "children": [
            _build_subtree(child_shards, (*path, name))
            for name, child_shards in shards_by_child.items()
        ]
    }


def _select_rendezvous_child(children: Column, key: Column) -> Column:
    """Select the child with the lowest score, an exponential variate whose rate is its weight."""

    def score_child(child: Column, index: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(child["path"], key), 12) + 0.5) / 2.0**52
        return struct(
            (-log(uniform) / child["weight"]).alias("wait"), index.alias("at")
        )

    return get(children, array_min(transform(children, score_child))["at"])
