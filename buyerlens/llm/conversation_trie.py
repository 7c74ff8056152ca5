"""Prefix tree of conversations: which openings they share, and what sharing them saves."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerlens.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
CROWDED = 1000  # nodes with more than this fraction of all nodes as children are fewer than this
ID_SPAN = 1 << 16  # ids that one row of an end list can hold


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and number of first turns, from 0, known by a digest of all these turns.

    Conversations are read turn by turn, so the longest needs no more memory than others.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("later"), "turn",
        F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)).alias("content"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    starts = conversations.where("conv_id is not null").select(
        "conv_id", F.lit(0).alias("later"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
        F.lit(None).cast("binary").alias("content"), F.lit(0).cast("long").alias("words")).distinct()
    rows = said.unionByName(starts).repartition("conv_id").sortWithinPartitions("conv_id", "later", "turn", "content")

    def chain(batches):
        node, depth = b"", 0
        for batch in batches:
            nodes, parents, depths = [], [], []
            for content in batch.column(3).to_pylist():
                if content is None:
                    parent, node, depth = None, hashlib.sha256().digest(), 0
                else:
                    parent, node, depth = node, hashlib.sha256(node + content).digest(), depth + 1
                nodes.append(node)
                parents.append(parent)
                depths.append(depth)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(depths, pa.int64()), pa.array(nodes, pa.binary()),
                 pa.array(parents, pa.binary()), batch.column(4)], ["conv_id", "depth", "node", "parent", "words"])

    return rows.withColumn("conv_id", F.col("conv_id").cast("long")).mapInArrow(
        chain, "conv_id long, depth long, node binary, parent binary, words long")


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.

    Ids are joined in spans of bounded size, and one pass over a node's spans
    feeds them to its digest, so no list is ever held whole.
    """
    spans = (ends.groupBy("node", F.floor(F.col("conv_id") / ID_SPAN).alias("span"))
             .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
             .repartition("node").sortWithinPartitions("node", "span").select("node", "ids"))

    def digest(batches):
        node = running = None
        for batch in batches:
            done = []
            for following, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if following == node:
                    running.update(b",")
                else:
                    if node is not None:
                        done.append((node, running.hexdigest()))
                    node, running = following, hashlib.sha256()
                running.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()),
                                              pa.array([d[1] for d in done], pa.string())], ["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([running.hexdigest()])],
                                             ["node", "ends_sha256"])

    return spans.mapInArrow(digest, "node binary, ends_sha256 string")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add the smallest member of each node's parent.

    Parents of very many nodes are few, by their definition, and are sent to
    all tasks; the others are joined by their digest.
    """
    parents = nodes.select(F.col("node").alias("p"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    crowded = F.broadcast(parents.where(F.col("n_children") * CROWDED > nodes.count()).drop("n_children"))
    by_parent = F.col("parent") == F.col("p")
    rest = nodes.where("parent is not null").join(crowded, by_parent, "left_anti")
    return (nodes.join(crowded, by_parent).drop("p")
            .unionByName(rest.join(parents.drop("n_children"), by_parent).drop("p"))
            .unionByName(nodes.where("parent is null").withColumn("parent_conv_id", F.lit(None).cast("long"))))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Prefix tree over whole conversations.

    ``turns`` has conv_id, turn, role and text; turns follow one another by
    ``turn``, null first, equal ones by their content.  A null role or text is an empty
    one, and turns without conv_id belong to no conversation.  ``conversations``
    lists all conv_ids where some may have no turns.

    Equal conversations become one sequence with a weight and a list of ends.
    Sequences that no longer one starts with are the leaves of the tree, and its
    nodes are the sequences' prefixes with the sums of their weights.

    Returns one row per node, a distinct list of first turns: conv_id (smallest
    member), depth, parent_conv_id (the parent's smallest member, null at the
    root), n_convs (members), n_children, n_leaves, saved_tokens (words that
    storing every node of the subtree once saves) and ends_sha256 (digest of the
    ids of the conversations that end here).
    """
    conversations = turns if conversations is None else conversations
    prefixes = stored(_prefixes(turns, conversations.select("conv_id")), "prefixes")
    ends = prefixes.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    sequences = stored(ends.groupBy("node").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
                       .withColumnRenamed("node", "sequence"), "sequences")
    paths = prefixes.join(sequences, "conv_id")
    continued = paths.where("node != sequence").select(F.col("node").alias("sequence")).distinct()
    leaves = sequences.join(continued, "sequence", "left_anti").select("sequence", F.col("sequence").alias("leaf"))
    paths = stored(prefixes.join(sequences.join(leaves, "sequence", "left"), "conv_id"), "paths")

    nodes = stored(paths.groupBy("node").agg(
        F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"),
        F.sum("n").alias("n_convs"), F.count("leaf").alias("n_leaves"), F.min("leaf").alias("leaf"),
        ((F.sum("n") - 1) * F.first("words")).alias("saved")), "nodes")

    # Each node counts on the path to one of its leaves only, where sums from the end reach all nodes above it.
    below = Window.partitionBy("leaf").orderBy(F.desc("depth"))
    saved = (paths.where("leaf is not null").select("leaf", "node", "depth")
             .join(nodes.select("leaf", "node", "saved"), ["leaf", "node"], "left")
             .select("node", F.sum(F.coalesce("saved", F.lit(0))).over(below).alias("saved_tokens")))
    sums = (saved.withColumn("n_children", F.lit(0)).unionByName(
        nodes.where("parent is not null").select(F.col("parent").alias("node"), F.lit(0).alias("saved_tokens"),
                                                 F.lit(1).alias("n_children")))
        .groupBy("node").agg(F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_children").alias("n_children")))
    whole = stored(nodes.drop("saved", "leaf").join(sums, "node").join(_end_digests(ends), "node", "left"), "tree")
    return _with_parents(whole).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
