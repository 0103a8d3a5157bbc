"""Distributed connected components for graphs that do not fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    explode,
    greatest,
    least,
    when,
)

from waferline.llm.corpus import checkpoint_and_cleanup
from waferline.llm.crowds import SkewedKeys


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    ``edges`` has ``node`` and ``root`` columns, with ``root < node``. The result has the same
    columns and one row per node, excluding the smallest node of each component. Each iteration
    hooks nodes to their smallest neighbour, applies pointer jumping and redirects the remaining
    edges to parent nodes (Liu and Tarjan 2019), so the iteration count is polylogarithmic in the
    component size. Adjacency lists are never collected, and joins on high-degree nodes are salted
    to spread their edges across tasks.
    """
    node = col("node")
    root = col("root")
    parent = col("parent")
    root_parent = coalesce("grandparent", "root")
    is_parent_edge = root == parent
    edges = checkpoint_and_cleanup(edges)
    while True:
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        skewed_keys = SkewedKeys(edges, explode(array(node, root)))
        with_parents = skewed_keys.join(edges, parents, "node", salt="root")
        updated_edges = checkpoint_and_cleanup(
            skewed_keys.join(
                with_parents,
                parents.toDF("root", "grandparent"),
                "root",
                "node",
                "left",
            )
            .select(
                when(is_parent_edge, node)
                .otherwise(greatest(parent, root_parent))
                .alias("node"),
                least(parent, root_parent).alias("root"),
                (~is_parent_edge | (root_parent != root)).alias("moved"),
            )
            .filter(node != root)
            .groupBy("node", "root")
            .agg(bool_and("moved").alias("new"))
        )
        edges = updated_edges.drop("new")
        if not updated_edges.filter("new").count():
            return edges
