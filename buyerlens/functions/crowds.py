"""Joins to one row per key where a few keys hold most of the rows, and connected components built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerlens.session import materialize

# A key is crowded if it holds more than this fraction of all rows, so there are fewer crowded keys than this.
CROWDED = 1000


def attach(rows: DataFrame, per_key: DataFrame, key: str, total: int) -> DataFrame:
    """Join each row to the one row that ``per_key`` holds for its ``key``; rows without one are left out.

    ``per_key`` counts the rows of its keys in a column ``rows``, and ``total``
    is the sum of these counts.  Crowded keys are fewer than ``CROWDED`` whatever
    the data, so they are sent to all tasks and their rows stay where they are;
    only the rows of other keys are shuffled.
    """
    crowded = F.broadcast(per_key.where(F.col("rows") * CROWDED > total).drop("rows"))
    others = per_key.where(F.col("rows") * CROWDED <= total).drop("rows")
    return rows.join(crowded, key).unionByName(rows.join(crowded.select(key), key, "left_anti").join(others, key))


def _with_least(edges: DataFrame) -> DataFrame:
    """Add to edges (a, b) the smallest of ``a`` and all its neighbours, as ``m``."""
    least = materialize(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("m"), F.count("*").alias("rows")))
    return attach(edges, least, "a", least.agg(F.sum("rows")).first()[0] or 0)


def components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected ``edges`` (a, b) with the smallest node that they lead to.

    In turns, larger and smaller neighbours of every node are hung on the
    smallest node around it, until all hang on their component's smallest.  The
    number of turns grows with the logarithm of the longest chain, edges never
    become more, and no task receives all edges of a node that has very many.

    Returns (node, component), one row per node with an edge to another one.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a != b").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = materialize(_with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                             .where("a != b").distinct())
        smaller = _with_least(larger)
        edges = materialize(smaller.select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .unionByName(smaller.select("a", F.col("m").alias("b"))).where("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
