"""Connected components of nodes linked by shared tokens.

Uses the alternating large-star and small-star contraction of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014), which collapses even long chains in a few iterations.
Before each iteration, every task contracts the edges in its own partition.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from lotflow.operators.joins import lookup_join
from lotflow.sources.scratch import discard, materialize

# Number of Arrow batches of edges that a task contracts at once. This bounds its memory usage.
_BATCHES_PER_CONTRACTION = 50


def group_by_shared_tokens(
    memberships: DataFrame, node_col: str, token_col: str
) -> DataFrame:
    """Return (`node_col`, `root`) rows mapping each node to the smallest node in its component.

    Nodes that share a token are in the same component. Each token links its nodes only to its
    smallest node, never pairwise. Root nodes, including isolated nodes, have no output row.
    """
    hubs = (
        memberships.groupBy(token_col)
        .agg(F.min(node_col).alias("low"), count("*").alias("members"))
        .filter(col("members") > 1)
    )
    edges = lookup_join(memberships, hubs, token_col, "inner").select(
        col(node_col).alias("high"), "low"
    )
    return connected_components(edges).toDF(node_col, "root")


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges (`high`, `low`), where high >= low, to one edge from each node to its root."""
    current = _contract_edges(edges)
    while not _is_star_forest(current):
        previous = current
        current = _contract_edges(_small_star(_large_star(current)))
        discard(previous)
    return current


def _contract_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("high") != col("low")).distinct()
    return materialize(
        non_loop_edges.mapInPandas(_contract_partition, non_loop_edges.schema)
    )


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    joined = lookup_join(
        edges, _smallest_neighbours(edges).withColumnRenamed("high", "low"), "low"
    )
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _smallest_neighbours(edges), "high", "inner")
    child = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined.select(child.alias("high"), col("smallest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return nodes.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()


def _contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace a partition's edges with star graphs that preserve connectivity."""
    while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        edges = pd.concat(chunk)
        codes, nodes = pd.factorize(pd.concat([edges["high"], edges["low"]]), sort=True)
        roots = find_component_roots(codes.reshape(2, -1), len(nodes))
        is_child = roots != np.arange(len(nodes))
        yield pd.DataFrame({"high": nodes[is_child], "low": nodes[roots[is_child]]})


def find_component_roots(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node index reachable from each node. `endpoints` has shape (2, edges)."""
    roots = np.arange(num_nodes)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return roots
