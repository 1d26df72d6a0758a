"""Connected components of a large undirected graph given as an edge table.

Uses the alternating Large-Star / Small-Star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Each round is two
aggregations and two joins over the edge table; the number of rounds grows
with the logarithm of the component size, not with its diameter, so long
chains of near matches converge quickly. No node's neighbourhood is ever
collected into one task: every step is a keyed ``min`` or an equi-join.

The edge table is checkpointed to the session's shared checkpoint folder
after each round, so plans stay short and a lost executor only repeats the
current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.storage import cut_lineage


def _normalise(edges: DataFrame) -> DataFrame:
    """Undirected edges as ``(u, v)`` with ``u > v``, no self-loops, no repeats."""
    return (
        edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("m"))
    # Each node hangs its larger neighbours on the smallest node it sees.
    return _normalise(both.join(smallest, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    # ``edges`` is normalised (u > v): v lists the smaller neighbours of u.
    smallest = edges.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("m"))
    moved = edges.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _normalise(moved.unionByName(smallest.select("u", F.col("m").alias("v"))))


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h1"),
        F.sum(F.xxhash64(F.lit(7), "v", "u").cast("decimal(38,0)")).alias("h2"),
    ).collect()[0]
    return (row["n"], row["h1"], row["h2"])


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has one column ``node``; ``edges`` has columns ``u`` and ``v`` of
    the same type. Returns ``node, component, component_size``.
    """
    current = cut_lineage(_normalise(edges))
    previous = _fingerprint(current)
    for _ in range(max_rounds):
        nxt = cut_lineage(_small_star(_large_star(current)))
        fp = _fingerprint(nxt)
        current = nxt
        if fp == previous:
            break
        previous = fp
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # Converged: every edge joins a node to the smallest node of its component.
    root_of = current.groupBy("u").agg(F.min("v").alias("root"))
    labelled = nodes.join(root_of, nodes["node"] == root_of["u"], "left").select(
        "node", F.coalesce(F.col("root"), F.col("node")).alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select("node", "component", "component_size")
