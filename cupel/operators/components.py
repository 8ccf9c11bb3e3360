"""Connected components by iterative graph contraction.

Each node is merged into its minimum-hash neighbour (possibly itself), and the edges are relabelled
to connect these leaders (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). The graph shrinks geometrically until no edges remain, so even a long chain
takes only O(log n) iterations, and a high-degree node's neighbours are never collected in one task.
"""

from __future__ import annotations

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
    xxhash64,
)

from cupel.operators.skew import join_large_lookup
from cupel.storage import ScratchSpace, materialize


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter("a != b").distinct()


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to the ``leader`` it is contracted into in this iteration.

    The first iteration orders by node id, which resolves every star centred on its minimum node.
    Later ones reuse a hash seed for three iterations, contracting any star into its minimum leaf.
    """
    endpoints = (
        struct(
            (
                xxhash64(lit((iteration + 2) // 3), endpoint) if iteration else lit(0)
            ).alias("rank"),
            col(endpoint).alias("node"),
        )
        for endpoint in "ab"
    )
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*endpoints).alias("best")
        )
        .groupBy("node")
        .agg(F.min("best")["node"].alias("leader"))
    )


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    joined = join_large_lookup(df, leaders.toDF(column, "_leader"), [column])
    return joined.withColumn(column, coalesce("_leader", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node linked to another by undirected edges ``(a, b)``.

    Each component is identified by one of its nodes.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        edges = scratch.store(_normalize_edges(edges))
        contractions = []
        while not contractions or not edges.isEmpty():
            leaders = scratch.store(_select_leaders(edges, len(contractions)))
            contractions.append(leaders)
            contracted = _relabel(_relabel(edges, "a", leaders), "b", leaders)
            edges = scratch.store(_normalize_edges(contracted))

        components = contractions.pop()
        while contractions:
            components = _relabel(contractions.pop(), "leader", components)
            components = scratch.store(components) if contractions else components
        return materialize(components.toDF("node", "component"))
