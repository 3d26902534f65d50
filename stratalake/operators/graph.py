"""Connected components with the alternating large-star / small-star method
(Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014).

Every step is a grouped minimum and a join on the node id.  The smallest node of a large
component is soon linked to all its members.  Nodes with more than one edge in HOT_SHARE are
therefore joined by broadcast, of which there are fewer than twice HOT_SHARE, and no task
collects a component.  Each round's edges are checkpointed to cut lineage.
The loop runs O(log^2 n) rounds and stops when a round changes no edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

HOT_SHARE = 1000


def _normalize(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("src") != F.col("dst")).distinct()


def _with_minimum(edges: DataFrame, mins: DataFrame, total: int) -> DataFrame:
    """``edges`` with ``_m``, the smallest node that their ``src`` is linked to."""
    hot = F.col("_n") * HOT_SHARE > total
    spread = F.broadcast(mins.where(hot).drop("_n"))
    return edges.join(spread, "src").unionByName(edges.join(spread, "src", "left_anti").join(mins.where(~hot).drop("_n"), "src"))


def _minimums(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src").agg(F.min("dst").alias("_m"), F.count(F.lit(1)).alias("_n"))


def _large_star(edges: DataFrame, total: int) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    star = _with_minimum(both, _minimums(both), total).where(F.col("dst") > F.col("src"))
    return _normalize(star.select(F.col("dst").alias("src"), F.least("_m", "src").alias("dst")))


def _small_star(edges: DataFrame, total: int) -> DataFrame:
    down = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    mins = _minimums(down)
    linked = _with_minimum(down, mins, total).select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    own = mins.select(F.col("src"), F.col("_m").alias("dst"))
    return _normalize(linked.unionByName(own))


def _state(edges: DataFrame) -> tuple:
    """Number of edges and two checksums; equal for equal sets of edges, whatever their order."""
    sums = [F.bit_xor(F.xxhash64(F.lit(seed), "src", "dst")) for seed in (1, 2)]
    return tuple(edges.agg(F.count(F.lit(1)), *sums).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node in ``edges`` (columns src, dst).

    The component id is the smallest node of the component.
    """
    current = _normalize(edges.select("src", "dst")).checkpoint(eager=True)
    before, state = None, _state(current)
    while state != before:
        before = state
        stars = _large_star(current, before[0]).checkpoint(eager=True)
        current = _small_star(stars, before[0]).checkpoint(eager=True)
        state = _state(current)
    labels = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    return labels.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))
