"""Digest tree over the records of a dataset, with a proof for each record."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyerlens.llm.storage import stored

BRANCHES = 3
LEVELS = 5
BLOCK = BRANCHES**LEVELS  # nodes whose levels one row keeps
HEX = 64  # characters of a digest


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record's values: ``-`` for null, else byte count, colon and value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def proof_digest(path: Column) -> Column:
    """SHA-256 of all sibling digests on a record's way to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda p: F.concat(p["left"], p["right"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a record's digest leads to with its siblings; another than the root shows damage."""
    return F.aggregate(path, leaf, lambda node, p: F.sha2(F.concat(p["left"], node, p["right"]), 256))


def _at(level: Column, start: Column, count: Column) -> Column:
    """``count`` digests of a level's string, from the one numbered ``start``."""
    return F.substring(level, (start * HEX + 1).cast("int"), (count * HEX).cast("int"))


def _parents(level: Column) -> Column:
    """The level above: the digest of every three neighbours, or fewer at the end, in one string."""
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (BRANCHES * HEX)).cast("int"))
    return F.array_join(F.transform(runs, lambda run: F.sha2(_at(level, run * BRANCHES, F.lit(BRANCHES)), 256)), "")


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Number the nodes (tree, node, row) of each tree from 0 in ``order``, and add their count ``n``.

    Ranges of the order are sorted apart and counted, so a tree may span many tasks.
    """
    keys = ["tree", *order, "node"]
    placed = stored(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .select("tree", "node", "row", F.monotonically_increasing_id().alias("at"))
                    .withColumn("part", F.shiftright("at", 33)), "leaves")
    tree = Window.partitionBy("tree")
    counts = (placed.groupBy("tree", "part").agg(F.min("at").alias("start"), F.count("*").alias("rows"))
              .select(F.col("tree").alias("t"), F.col("part").alias("p"), F.sum("rows").over(tree).alias("n"),
                      (F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("start")).alias("shift")))
    return (placed.join(counts, F.col("tree").eqNullSafe(F.col("t")) & (F.col("part") == F.col("p")))
            .select("tree", "n", (F.col("at") + F.col("shift")).alias("position"), "node", "row"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Aligned blocks of numbered nodes with their levels, one string each, up to one digest."""
    members = F.sort_array(F.collect_list(F.struct("position", "node", "row")))

    def higher(levels: Column, _: Column) -> Column:
        top = F.element_at(levels, -1)
        # A tree within one block ends at its root; other blocks have the same height, whatever they hold.
        done = (F.col("n") <= BLOCK) & (F.length(top) == HEX)
        return F.when(done, levels).otherwise(F.concat(levels, F.array(_parents(top))))

    levels = F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), F.array(F.array_join(F.col("members.node"), "")), higher)
    return stored(nodes.groupBy("tree", "n", F.floor(F.col("position") / BLOCK).alias("block"))
                  .agg(members.alias("members"))
                  .select("tree", "n", "block", F.col("members.row").alias("rows"), levels.alias("levels"))
                  .withColumn("top", F.element_at("levels", -1)), "blocks")


def _opened(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """The nodes of ``blocks`` with the digests beside their way up; ``above`` goes on from the blocks' tops."""
    above = above.select(F.col("tree").alias("t"), F.col("position").alias("p"), "whole", F.col("path").alias("above"),
                         "subroot", "root")

    def siblings(level: Column, height: Column) -> Column:
        place = F.floor(F.col("i") / F.pow(F.lit(BRANCHES), height))
        start = F.floor(place / BRANCHES) * BRANCHES
        return F.struct(_at(level, start, place - start).alias("left"),
                        _at(level, place + 1, start + BRANCHES - 1 - place).alias("right"))

    own = F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), siblings)
    return (blocks.join(above, F.col("tree").eqNullSafe(F.col("t")) & (F.col("block") == F.col("p"))
                        & ((F.col("n") <= BLOCK) == F.col("whole")))
            .select("tree", "block", "levels", "above", "subroot", "root", F.posexplode("rows").alias("i", "row"))
            .select("tree", (F.col("block") * BLOCK + F.col("i")).alias("position"), "row",
                    _at(F.col("levels")[0], F.col("i"), F.lit(1)).alias("node"),
                    F.concat(own, "above").alias("path"), "subroot", "root"))


def _with_paths(nodes: DataFrame, crown) -> DataFrame:
    """Add to numbered nodes the digests beside their way up, and the roots that ``crown`` gives for whole trees.

    Blocks of a tree that needs several are the nodes of the next round.
    """
    largest = nodes.agg(F.max("n")).first()[0] or 0
    rounds = [_blocks(nodes)]
    while largest > BLOCK:
        largest = -(-largest // BLOCK)
        rounds.append(_blocks(rounds[-1].where(F.col("n") > BLOCK).select(
            "tree", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("position"), F.col("top").alias("node"),
            F.lit(None).cast("int").alias("row"))))
    roots = reduce(DataFrame.unionByName, (
        blocks.where(F.col("n") <= BLOCK).select("tree", F.col("top").alias("node")) for blocks in rounds))
    trees = above = crown(roots).withColumn("position", F.lit(0).cast("long")).withColumn("whole", F.lit(True))
    for blocks in reversed(rounds):
        found = _opened(blocks, above)
        above = trees.unionByName(found.drop("row", "node").withColumn("whole", F.lit(False)))
    return found


def manifest(records: DataFrame, leaf: Column, source: str = "source", order: str = "doc_id",
             keep: tuple[str, ...] = ()) -> DataFrame:
    """Digest tree over ``records``: one subtree for each source, and one tree over their roots.

    ``leaf`` is a record's digest (see ``record_digest``).  Within a source,
    records ascend by ``order``, null first and equal ones by their digest.
    While several nodes remain, every three neighbours become one.  The roots of
    the sources, null first, are joined in the same way.

    Returns one row per record, repeated ones too: ``order``, the columns in
    ``keep``, leaf, subroot (of its source), root, and path: the digests to the
    left and right at each step up, which ``folded_root`` and ``proof_digest``
    take.  No task holds more than a block of 243 records of a source.
    """
    nodes = records.select(F.col(source).alias("tree"), leaf.alias("node"), F.col(order).alias("first"),
                           F.struct(order, *keep).alias("row"))
    no_path = F.array().cast("array<struct<left: string, right: string>>")

    def sources(roots: DataFrame) -> DataFrame:
        named = roots.select(F.lit(0).alias("tree"), "node", F.col("tree").alias("name"),
                             F.struct(F.col("tree").alias("name")).alias("row"))
        joined = _with_paths(_numbered(named, "name"), lambda top: top.select(
            "tree", no_path.alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root")))
        return joined.select(F.col("row.name").alias("tree"), "path", F.col("node").alias("subroot"), "root")

    found = _with_paths(_numbered(nodes, "first"), sources)
    return found.select("row.*", F.col("node").alias("leaf"), "subroot", "root", "path")
