"""Near copies of documents: circulant MinHash signatures, banding and exact Jaccard similarity."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerlens.llm.graph import block_pairs, components
from buyerlens.llm.storage import stored
from buyerlens.llm.words import NOT_BLANK, mixed, text_words

# 26 bands of 5 coordinates: a pair at similarity 0.8 shares no band once in 28,000 times.
BANDS, BAND_ROWS = 26, 5
COORDINATES = BANDS * BAND_ROWS
# Documents and shingles of a large bucket that are compared with one another at a time.
BLOCK_ROWS, BLOCK_SHINGLES = 1000, 1_000_000


def _shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; fewer words make one shingle."""
    n = len(hashes)
    if not n:
        return hashes
    if n < size:
        folded = np.uint64(n)
        for h in hashes:
            folded = mixed(np.array([folded], np.uint64) * np.uint64(0x9E3779B97F4A7C15) + h)[0]
        return np.array([folded], np.uint64)
    out = hashes[:n - size + 1]
    for k in range(1, size):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + hashes[k:n - size + 1 + k])
    return np.unique(out)


def _permuted(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signature(shingles: np.ndarray) -> np.ndarray:
    """Circulant MinHash: the first permutation scatters the set over the 32-bit
    numbers, the second is shifted by one place for each coordinate, whose
    value is the least it gives to the set."""
    scattered = _permuted((shingles >> np.uint64(32)).astype(np.uint32) ^ np.uint32(0x2545F491))
    shifts = np.arange(1, COORDINATES + 1, dtype=np.uint32)[:, None]
    least = np.full(COORDINATES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(scattered), 1024):
        np.minimum(least, _permuted(scattered[None, at:at + 1024] + shifts).min(axis=1), out=least)
    return least


def _band_keys(values: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in values.reshape(BANDS, BAND_ROWS).T:
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _signed(docs: DataFrame, size: int) -> DataFrame:
    """Per document the number of shingles, a digest of the set and band keys."""

    def sign(batches):
        for batch in batches:
            ids = batch.column(0)
            for row, to, words in text_words(batch.column(1), NOT_BLANK):
                counts, digests, bands = [], [], []
                for i in range(to - row):
                    s = _shingles(words.hashes[words.first[i]:words.first[i + 1]], size)
                    counts.append(len(s))
                    digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                    bands.append(_band_keys(signature(s)) if len(s) else None)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(row, to - row), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                     pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_digest", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_digest binary, bands array<long>")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """The full shingle set of each document, as sorted 64-bit hashes."""

    def read(batches):
        for batch in batches:
            for row, to, words in text_words(batch.column(1), NOT_BLANK):
                sets = [_shingles(words.hashes[words.first[i]:words.first[i + 1]], size).tobytes()
                        for i in range(to - row)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, to - row), pa.array(sets, pa.binary())],
                                                 ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, shingles binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full sets have a Jaccard similarity of at least ``percent`` per cent."""

    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = 0
                if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
              .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b"))
    return joined.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def _joining_links(percent: int):
    """Links that join components within one pair of a bucket's blocks, found on full sets."""

    def join(group: pd.DataFrame) -> pd.DataFrame:
        ids, label, block = (group[c].to_numpy(copy=True) for c in ("doc_id", "component", "block"))
        apart = group["left"].iloc[0] != group["right"].iloc[0]
        sizes = group["shingles"].str.len().to_numpy() // 8
        first = np.cumsum(sizes) - sizes
        every, number = np.unique(np.frombuffer(b"".join(group["shingles"]), np.uint64), return_inverse=True)
        found = []
        for i in range(len(group) - 1):
            near = (label != label[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
            near[:i] = False
            if apart:
                near &= block != block[i]
            if not near.any():
                continue
            own = np.zeros(len(every), bool)
            own[number[first[i]:first[i] + sizes[i]]] = True
            both = np.add.reduceat(own[number], first, dtype=np.int64)
            for j in np.flatnonzero(near & (100 * both >= percent * (sizes + sizes[i] - both))):
                if label[j] != label[i]:
                    found.append((ids[i], ids[j]))
                    label[label == label[j]] = label[i]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return join


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``shingle_words``-word shingles are ``percent`` per cent alike.

    Words are separated by blanks and compared with A-Z lower-cased.  Documents
    with equal sets are one node from the start.  Nodes sharing a band of their
    signatures are candidates: each is first compared with the bucket's
    smallest document; where that leaves a bucket in several components, all
    pairs across them are compared too, and one link for each two components
    that they join is returned.  Links are confirmed on full sets, and no bucket
    is capped.

    ``docs`` needs doc_id (unique) and text; other columns are ignored.  A null
    or blank text has no shingles and links with nothing; one with fewer words
    than a shingle has its whole sequence as the only one.  Returns one row per
    document: doc_id, n_shingles, component_id (smallest doc_id reachable by
    links, itself included) and kept (doc_id = component_id).
    """
    signed = stored(_signed(docs, shingle_words), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("set_digest").agg(F.min("doc_id").alias("node"))
    nodes = signed.join(classes, (F.col("doc_id") == F.col("node"))
                        & (signed.set_digest == classes.set_digest)).select("doc_id", "n_shingles", "bands")
    buckets = nodes.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    hubs = buckets.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    members = stored(buckets.join(hubs, "band"), "buckets")

    candidates = members.select("doc_id").distinct()
    sets = stored(_sets(docs.join(candidates, "doc_id", "left_semi"), shingle_words), "sets")
    pairs = members.where("doc_id != hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = stored(_confirmed(pairs, sets, percent), "links")

    labels = components(links)
    larger = members.where("n > 2").join(labels, F.col("doc_id") == F.col("node"), "left").select(
        "band", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    split = larger.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    larger = larger.join(split, "band", "left_semi")
    share = F.lit(1 / BLOCK_ROWS) + F.col("n_shingles") / BLOCK_SHINGLES
    across = (block_pairs(larger, "band", "doc_id", share).join(sets, "doc_id").groupBy("band", "left", "right")
              .applyInPandas(_joining_links(percent), "a long, b long"))
    labels = components(links.unionByName(across))

    return (signed.select("doc_id", "n_shingles", "set_digest").join(classes, "set_digest", "left")
            .withColumn("node", F.coalesce("node", "doc_id"))
            .join(labels, "node", "left")
            .withColumn("component_id", F.coalesce("component", "node"))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))
