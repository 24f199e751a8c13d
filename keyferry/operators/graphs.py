"""Chain resolution and connected components at any depth, in a logarithmic number of passes.

Each pass is materialized to scratch storage, which keeps query plans short and limits
recomputation after an executor failure to one pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from keyferry.operators.per_key import join_per_key
from keyferry.sources.scratch import ScratchFolder

# Pointer jumps per pass. Each jump covers the distance accumulated by all earlier passes.
_JUMPS_PER_PASS = 3
# Enough to resolve any chain of up to 2^64 nodes, so anything still unresolved implies a cycle.
_MAX_PASSES = 32


def resolve_chains(nodes: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Follow `next` from every node to the end of its chain, using pointer jumping.

    Args:
        nodes: Rows with a unique `node`, its `next` node (or null), and a `value` of any type.

    Returns:
        `node`, the `value` of its chain's terminal node, and `length`, the number of nodes on
        the path including both ends.
    """
    initial = nodes.select("node", "next", "value", lit(1).cast("long").alias("length"))
    current = scratch.materialize(initial)
    resolved: list[DataFrame] = []
    for _ in range(_MAX_PASSES):
        unresolved = current.filter(col("next").isNotNull())
        all_nodes = reduce(DataFrame.union, resolved, current)
        if unresolved.isEmpty():
            return all_nodes.drop("next")
        resolved.append(current.filter(col("next").isNull()))
        current = scratch.materialize(_jump_pointers(unresolved, all_nodes))
    raise ValueError("the chains contain a cycle")


def find_connected_components(edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Label each node of an undirected graph with the smallest node in its component.

    Each iteration links every node to its smallest neighbour and contracts the resulting trees
    to their roots. This repeats on the contracted graph until no edges remain.

    Args:
        edges: Two columns of the same type, without nulls.

    Returns:
        `node` and `label` for every node that has an edge to another node.
    """
    remaining_edges = initial_edges = scratch.materialize(_normalize_edges(edges))
    contractions = []
    while not remaining_edges.isEmpty():
        roots = _find_tree_roots(remaining_edges, scratch)
        contractions.append(roots)
        contracted_edges = _relabel(
            _relabel(remaining_edges, "high", roots), "low", roots
        )
        remaining_edges = scratch.materialize(_normalize_edges(contracted_edges))

    nodes = initial_edges.select(explode(array("high", "low")).alias("node")).distinct()
    labelled = nodes.withColumn("label", col("node"))
    for roots in contractions:
        labelled = _relabel(labelled, "label", roots)
    return labelled


def _jump_pointers(paths: DataFrame, all_nodes: DataFrame) -> DataFrame:
    successors = all_nodes.select(
        col("node").alias("_target"), struct("next", "value", "length").alias("_ahead")
    )
    has_next = col("next").isNotNull()
    added_length = when(has_next, col("_ahead.length")).otherwise(0)
    for _ in range(_JUMPS_PER_PASS):
        # Resolved paths join on their own node to avoid skew from null join keys.
        with_join_key = paths.withColumn("_target", coalesce("next", "node"))
        paths = join_per_key(with_join_key, successors, ["_target"], "left").select(
            "node",
            when(has_next, col("_ahead.next")).alias("next"),
            when(has_next, col("_ahead.value")).otherwise(col("value")).alias("value"),
            (col("length") + added_length).alias("length"),
        )
    return paths


def _normalize_edges(edges: DataFrame) -> DataFrame:
    high = greatest(*edges.columns)
    low = least(*edges.columns)
    return (
        edges.filter(high != low)
        .select(high.alias("high"), low.alias("low"))
        .distinct()
    )


def _find_tree_roots(edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return each `node` that has a smaller neighbour, with its tree root as `value`."""
    parents = edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("value"))
    non_roots = parents.select(col("node").alias("value"), col("node").alias("next"))
    return resolve_chains(join_per_key(parents, non_roots, ["value"], "left"), scratch)


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    lookup = roots.select(col("node").alias(column), col("value").alias("_root"))
    joined = join_per_key(df, lookup, [column], "left")
    return joined.withColumn(column, coalesce("_root", column)).drop("_root")
