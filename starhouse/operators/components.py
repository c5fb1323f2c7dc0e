"""Connected components of a large graph with the alternating large-star / small-star
method (Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, 2014).

Every round is two grouped aggregates and two joins over the edge list; the number of
rounds grows with the logarithm of the graph size, not with the length of chains. Each
round's edges are checkpointed to the session's checkpoint folder, so lineage stays short
and a lost executor costs one round at most. A node of very high degree is one join key;
adaptive execution splits such a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def _canonical(edges: DataFrame) -> DataFrame:
    """Edges as (hi, lo) with hi > lo, each once."""
    return edges.select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
    ).filter(F.col("hi") != F.col("lo")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the node's smallest neighbour-or-self."""
    both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    m = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    out = both.filter(F.col("v") > F.col("u")).join(m, "u").select(
        F.col("v").alias("src"), F.col("m").alias("dst")
    )
    return _canonical(out)


def _small_star(e: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    m = e.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
    linked = e.join(m, e["hi"] == m["u"]).select(F.col("lo").alias("src"), F.col("m").alias("dst"))
    selves = m.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    return _canonical(linked.unionByName(selves))


def _fingerprint(e: DataFrame) -> Row:
    """Equal for equal edge lists: their count and two sums of edge hashes."""
    return e.agg(
        F.count(F.lit(1)),
        *[F.sum(F.xxhash64("hi", "lo", F.lit(k)).cast("decimal(20,0)")) for k in (1, 2)],
    ).first()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component, component_size)`` where ``component`` is the smallest node of
    the node's component. ``nodes`` has a column ``node``; ``edges`` has ``src`` and
    ``dst``. Rounds go on until the edge list no longer changes."""
    e = _canonical(edges).checkpoint()
    before, now = None, _fingerprint(e)
    while now != before:
        e = _small_star(_large_star(e)).checkpoint()
        before, now = now, _fingerprint(e)
    # At convergence every edge joins a node to its component's root.
    roots = e.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("root"))
    labelled = nodes.select("node").distinct().join(roots, "node", "left").select(
        "node", F.coalesce("root", "node").alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component")
