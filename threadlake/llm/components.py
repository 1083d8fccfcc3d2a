"""Connected components, computed in memory within a task or distributed over an edge table."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from threadlake.llm.frames import Materializer
from threadlake.operators.joins import lookup_join


def spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of the edges, and the smallest node in each one's component.

    Tasks emit these instead of all edges, so a group of n near duplicates costs n rows, not n^2.
    """
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    roots = np.arange(len(nodes))
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
    return nodes, nodes[roots]


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Given (`node`, `root`) edges, return each `node` with the smallest node in its component
    as its `root`. The roots themselves get no row.

    Alternates the large-star and small-star operations of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, the number of iterations is
    logarithmic in the component size, and `materialize` writes each iteration to a table.
    """
    endpoints = greatest("node", "root").alias("node"), least("node", "root").alias(
        "root"
    )
    edges = materialize(
        edges.filter(col("node") != col("root")).select(*endpoints).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's smallest neighbour, if it is smaller."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    joined_df = lookup_join(edges, min_neighbours, "root", "left", spread_by="node")
    return joined_df.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined_df = edges.join(
        edges.groupBy("node").agg(F.min("root").alias("smallest")), "node"
    )
    new_node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return joined_df.select(
        new_node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_larger").alias("has_root"), count("*").alias("n")
    )
    return degrees.filter((col("has_root") == 1) & (col("n") > 1)).count() == 0
