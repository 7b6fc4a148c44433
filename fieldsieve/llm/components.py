"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsieve.llm.batches import Batches
from fieldsieve.llm.tables import store, aggregate_by_key


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots have no row.

    `pairs` is an edge list with two node columns. The number of iterations is logarithmic in the
    component size. Neighbours are only aggregated to their minimum, so no task collects the
    adjacency list of a high-degree node. Each iteration first contracts the edges within each
    batch, which reduces the data shuffled for dense components.
    """
    node_cols = pairs.columns
    edges = pairs.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    while True:
        edges = store(
            edges.filter(F.col("node") != F.col("root")).distinct(), "components"
        )
        if _is_forest_of_stars(edges):
            return edges
        edges = _small_star(
            _large_star(edges.mapInArrow(_contract_edges, edges.schema))
        )


def _contract_edges(batches: Batches) -> Batches:
    """Replace the edges of each batch with star graphs that have the same connectivity."""
    for batch in batches:
        endpoints = np.concatenate(
            [col.to_numpy(zero_copy_only=False) for col in batch.columns]
        )
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        endpoints = endpoints.reshape(2, -1)
        while endpoints.size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
            endpoints = roots[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        leaves = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes[leaves], nodes[roots[leaves]]], schema=batch.schema
        )


def _edge(node: str, root: str) -> Column:
    return F.struct(F.col(node).alias("node"), F.col(root).alias("root"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.inline(F.array(_edge("node", "root"), _edge("root", "node"))))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_by_key(edges, "node", F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(
        F.inline(F.array(_edge("node", "lowest"), _edge("root", "lowest")))
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = by_node.agg(F.count("*").alias("degree"), F.min("root").alias("lowest"))
    return (
        degrees.filter(
            (F.col("lowest") < F.col("node")) & (F.col("degree") > 1)
        ).count()
        == 0
    )
