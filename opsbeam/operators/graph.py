"""The service dependency graph.

Edges lead from ``upstream`` to ``downstream``: the downstream service calls
(depends on) the upstream one. Reachability is bounded by a hop count, so it
is computed by one equi-join per hop rather than a recursive search per
lookup, and reused by every incident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsbeam.session import checkpoint_dir


def distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("upstream").alias("src"), F.col("downstream").alias("dst")).distinct()


def graph_nodes(edges: DataFrame) -> DataFrame:
    e = edges.select("upstream", "downstream")
    return (e.select(F.col("upstream").alias("node"))
            .union(e.select(F.col("downstream").alias("node"))).distinct())


def upstream_pairs(edges: DataFrame, max_hops: int = 3) -> DataFrame:
    """(upstream, downstream, hops) for every directed path of at most ``max_hops`` edges.

    hops is the length of the shortest such path; every node pairs with itself at 0.
    """
    e = distinct_edges(edges).filter(F.col("src") != F.col("dst"))
    seen = graph_nodes(edges).select(F.col("node").alias("src"), F.col("node").alias("dst"),
                                     F.lit(0).alias("hops"))
    frontier = seen
    for hop in range(1, max_hops + 1):
        step = (frontier.select(F.col("src"), F.col("dst").alias("mid"))
                .join(e.select(F.col("src").alias("mid"), "dst"), "mid")
                .select("src", "dst").distinct())
        frontier = step.join(seen.select("src", "dst"), ["src", "dst"], "left_anti") \
            .withColumn("hops", F.lit(hop))
        seen = seen.unionByName(frontier)
    return seen.select(F.col("src").alias("upstream"), F.col("dst").alias("downstream"),
                       F.col("hops").cast("int").alias("hops"))


def related_pairs(edges: DataFrame, max_hops: int = 2, upstream: DataFrame | None = None) -> DataFrame:
    """Ordered pairs (a, b) where either reaches the other within ``max_hops``; symmetric.

    ``upstream`` may be an ``upstream_pairs`` table of at least ``max_hops``
    hops (shortest hop counts), which saves walking the graph again.
    """
    if upstream is None:
        upstream = upstream_pairs(edges, max_hops)
    up = upstream.filter(F.col("hops") <= max_hops).select(F.col("upstream").alias("a"),
                                                            F.col("downstream").alias("b"))
    return up.union(up.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def weak_components(edges: DataFrame) -> DataFrame:
    """(node, component) with component the smallest name of the node's weakly connected component.

    Minimum-label propagation: each round every node takes the smallest label
    among itself and its neighbours, and the label of its label (pointer
    jumping, which shortens long chains), until no label changes. Each round
    is checkpointed to the shared folder: the plan of the next round stays
    small and a lost executor recomputes at most one round.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    e = distinct_edges(edges).filter(F.col("src") != F.col("dst"))
    und = e.union(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().cache()
    labels = graph_nodes(edges).select("node", F.col("node").alias("label"))
    changed = 1
    while changed:
        offers = (und.join(labels.withColumnRenamed("node", "src"), "src")
                  .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("offer")))
        hop = labels.join(offers, "node", "left").select(
            "node", "label", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("new"))
        jump = hop.select(F.col("node").alias("lbl"), F.col("new").alias("jumped"))
        updated = (hop.join(jump, hop["new"] == jump["lbl"], "left")
                   .select("node", F.least(F.col("new"), F.coalesce(F.col("jumped"), F.col("new"))).alias("new"),
                           "label"))
        updated = updated.select("node", F.col("new").alias("label"), (F.col("new") < F.col("label")).alias("changed"))
        updated = updated.checkpoint()
        changed = updated.filter(F.col("changed")).count()
        labels = updated.select("node", "label")
    und.unpersist()
    return labels.withColumnRenamed("label", "component")


# DuckDB statements for the graph queries over the service_edges view.
UPSTREAM_PAIRS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT upstream AS s, downstream AS d FROM service_edges),
nodes AS (SELECT s AS n FROM e UNION SELECT d FROM e),
walk(s, d, hops) AS (
  SELECT n, n, 0 FROM nodes
  UNION
  SELECT walk.s, e.d, walk.hops + 1 FROM walk JOIN e ON walk.d = e.s WHERE walk.hops < 3
)
SELECT s AS upstream, d AS downstream, min(hops)::INTEGER AS hops FROM walk GROUP BY s, d
"""

RELATED_PAIRS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT upstream AS s, downstream AS d FROM service_edges),
nodes AS (SELECT s AS n FROM e UNION SELECT d FROM e),
walk(s, d, hops) AS (
  SELECT n, n, 0 FROM nodes
  UNION
  SELECT walk.s, e.d, walk.hops + 1 FROM walk JOIN e ON walk.d = e.s WHERE walk.hops < 2
)
SELECT DISTINCT s AS a, d AS b FROM walk UNION SELECT DISTINCT d AS a, s AS b FROM walk
"""
