"""Connected components of a large undirected graph with DataFrame operations.

Alternating *large-star* and *small-star* rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) shrink every component into a
star around its smallest node in O(log^2 n) rounds, whatever the chain
lengths.  Each round is a pair of ``min`` aggregates and joins, so no
component is ever gathered into one task, and the edge table is checkpointed
every round to keep the lineage short and to survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _oriented(edges: DataFrame) -> DataFrame:
    """Edges as (hi, lo) pairs with hi > lo; self-loops dropped."""
    return edges.select(F.greatest("u", "v").alias("hi"), F.least("u", "v").alias("lo")).where(
        F.col("hi") != F.col("lo")
    )


def _normalized(edges: DataFrame) -> DataFrame:
    """Distinct oriented edges."""
    return _oriented(edges).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("hi").alias("a"), F.col("lo").alias("b")).unionByName(
        e.select(F.col("lo").alias("a"), F.col("hi").alias("b"))
    )
    m = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    j = both.join(m, "a").where(F.col("b") > F.col("a"))
    return j.select(F.col("b").alias("u"), F.col("m").alias("v"))


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("hi").agg(F.min("lo").alias("m"))
    j = e.join(m, "hi")
    leaves = j.select(F.col("lo").alias("u"), F.col("m").alias("v"))
    centre = m.select(F.col("hi").alias("u"), F.col("m").alias("v"))
    return leaves.unionByName(centre)


def _is_star_forest(e: DataFrame) -> bool:
    """True when every hi has exactly one lo and no lo is itself a hi (one aggregate job)."""
    roles = e.select(F.col("hi").alias("x"), F.lit(1).alias("as_hi"), F.lit(0).alias("as_lo")).unionByName(
        e.select(F.col("lo").alias("x"), F.lit(0).alias("as_hi"), F.lit(1).alias("as_lo"))
    )
    per_node = roles.groupBy("x").agg(F.sum("as_hi").alias("n_hi"), F.max("as_lo").alias("is_lo"))
    bad = per_node.where((F.col("n_hi") > 1) | ((F.col("n_hi") > 0) & (F.col("is_lo") == 1)))
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame, u: str, v: str) -> DataFrame:
    """(node, component) for every node of ``edges``; the component is its smallest node.

    Edges are undirected and may repeat.  Requires a checkpoint folder on the
    Spark context (see :func:`tidemark.session.shared_dir`).
    """
    nodes = edges.select(F.col(u).alias("node")).unionByName(edges.select(F.col(v).alias("node"))).distinct()
    e = _normalized(edges.select(F.col(u).alias("u"), F.col(v).alias("v"))).checkpoint()
    while not _is_star_forest(e):
        e = _normalized(_small_star(_oriented(_large_star(e)))).checkpoint()
    parent = e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    j = nodes.join(parent, "node", "left")
    return j.select("node", F.coalesce("component", "node").alias("component"))
