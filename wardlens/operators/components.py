"""Connected components of a graph of any size and diameter.

This alternates the large-star step of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), with a contraction of each partition's edges in place of their small-star step. The
number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.frames import materialize
from wardlens.operators.joins import skew_aware_join

# A graph of up to 8 MB is contracted in a single task, which avoids further iterations.
EDGES_PER_TASK = 500_000


def label_components(nodes: DataFrame, edges: DataFrame, node_col: str) -> DataFrame:
    """Add ``component``, the minimum node id in each node's component, and ``component_size``.

    ``nodes`` has one row per node, with a long id in ``node_col``. ``edges`` has two columns of
    ids, in either direction, and may contain duplicates.
    """
    stars = compute_star_edges(edges)
    sizes = stars.groupBy("parent").agg((F.count("*") + 1).alias("component_size"))
    roots = sizes.withColumn("child", F.col("parent"))
    members = skew_aware_join(stars, sizes, "parent").unionByName(roots)
    return nodes.join(
        members.withColumnRenamed("child", node_col), node_col, "left"
    ).select(
        *nodes.columns,
        F.coalesce("parent", node_col).alias("component"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def compute_star_edges(raw_edges: DataFrame) -> DataFrame:
    """Return one (child, parent) edge from each non-root node to its component's minimum node."""
    non_loops = raw_edges.toDF("a", "b").filter("a != b")
    edges = materialize(
        non_loops.selectExpr("greatest(a, b) AS child", "least(a, b) AS parent")
    )
    if edges.count() <= EDGES_PER_TASK:
        return materialize(_contract_partitions(edges.coalesce(1)))
    while True:
        # Rebalancing keeps partitions at the advisory size by splitting high-degree nodes.
        edges = materialize(_contract_partitions(edges.hint("rebalance", "child")))
        if _is_star_forest(edges):
            return edges
        edges = _link_to_grandparents(edges)


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every child has exactly one edge: no second parent and no child of its own."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    violates_star = F.bool_or("is_child") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _link_to_grandparents(edges: DataFrame) -> DataFrame:
    grandparents = (
        edges.groupBy("child").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return skew_aware_join(edges, grandparents, "parent", "left").select(
        "child", F.coalesce("grandparent", "parent").alias("parent")
    )


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Replace each partition's edges with a star forest that preserves connectivity."""

    def contract(batches):
        pairs = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if not pairs:
            return
        ids, endpoints = np.unique(np.hstack(pairs).ravel(), return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(ids))
        # Union-find: attach each edge's larger root to its smaller root, then compress paths.
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
            endpoints = root[endpoints]
        children = np.flatnonzero(ids != ids[root])
        yield pa.record_batch(
            [ids[children], ids[root[children]]], names=["child", "parent"]
        )

    return edges.mapInArrow(contract, "child long, parent long")
