"""Connected components and pairs within groups, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerlens.llm.storage import stored


def _hooked(edges: DataFrame) -> DataFrame:
    """Hang every node and its neighbours on the smallest of them; edges are (a, b) both ways."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return edges.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected ``edges`` (a, b) with their component's smallest node.

    Alternates hanging larger neighbours and smaller neighbours on the local
    minimum until every node hangs directly on its component's minimum.  The
    edge list never grows, and each step is an aggregation and a join.

    Returns (node, component), one row per node that has an edge to another.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_hooked(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a != b").distinct())
        small = _hooked(large)
        small = (small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(small.select("a", F.col("m").alias("b"))).where("a != b").distinct())
        edges = stored(small, "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now


def block_pairs(members: DataFrame, key: str, node: str, share: Column) -> DataFrame:
    """Deal each group's members out so that every two of them meet in some small group.

    ``share`` is the part of a block that a row fills.  A group is cut into as
    many blocks as its rows fill, and each pair of blocks (left <= right) becomes
    a group of its own, so a task holds about two blocks at most.  Adds
    the columns ``block``, ``left`` and ``right``.
    """
    return dealt_blocks(members.join(block_counts(members, key, share).drop("rows"), key), node)


def block_counts(members: DataFrame, key: str, share: Column) -> DataFrame:
    """The number of rows and of blocks of each group."""
    return members.groupBy(key).agg(F.count("*").alias("rows"), F.ceil(F.sum(share)).cast("int").alias("blocks"))


def dealt_blocks(members: DataFrame, node: str) -> DataFrame:
    """Deal members that know the number of ``blocks`` of their group, as :func:`block_pairs` does."""
    dealt = members.withColumn("block", F.pmod(F.xxhash64(node), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return (dealt.withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other"))
            .drop("other", "blocks"))
