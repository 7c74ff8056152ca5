"""Benchmark passages in training documents, found through an FM-index of each shard."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerlens.llm.fm_index import FMIndex
from buyerlens.llm.words import LETTERS_AND_DIGITS, Words, find_words, text_pieces, text_words

# Benchmark text searched for in one pass over the documents, and document text indexed at a time.
BLOCK_BYTES = 16 << 20
SHARD_BYTES = 4 << 20


@dataclass
class Phrases:
    """Distinct phrases of benchmark items: word numbers from 1 on, one phrase a line, padded with 0."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    phrase: np.ndarray
    item: np.ndarray


def make_phrases(item_ids: list, texts: pa.Array, window: int) -> Phrases:
    """Every ``window`` consecutive words of each item; an item of fewer words, but not none, is one phrase."""
    lines, items = [], []
    for row, to, words in text_words(texts, LETTERS_AND_DIGITS):
        for i in range(to - row):
            h = words.hashes[words.first[i]:words.first[i + 1]]
            for at in range(max(1, len(h) - window + 1) if len(h) else 0):
                lines.append(h[at:at + window])
                items.append(item_ids[row + i])
    vocabulary = np.unique(np.concatenate([*lines, np.zeros(0, np.uint64)]))
    table = np.zeros((len(lines), window), np.int64)
    for line, h in zip(table, lines):
        line[:len(h)] = np.searchsorted(vocabulary, h) + 1
    distinct, phrase = np.unique(table, axis=0, return_inverse=True)
    return Phrases(vocabulary, distinct, (distinct > 0).sum(axis=1), phrase.ravel(), np.array(items, object))


def _blocks(benchmark: DataFrame, window: int) -> Iterator[Phrases]:
    """The benchmark in parts of bounded size, split by item."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES)
    for k in range(blocks):
        part = (benchmark.where("text is not null").where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k)
                .select(F.col("item_id").cast("string"), "text").toPandas())
        yield make_phrases(part["item_id"].tolist(), pa.array(part["text"], pa.string()), window)


def _hits(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, word after the last and phrase of every occurrence in a shard.

    A word that no benchmark item has ends a stretch, and only stretches as long
    as the shortest phrase can hold one, so only those enter the index.
    """
    none = np.zeros(0, np.int64)
    if not len(phrases.words) or not len(words.hashes):
        return none, none, none
    place = np.minimum(np.searchsorted(phrases.vocabulary, words.hashes), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[place] == words.hashes
    begins, ends = known.copy(), known.copy()
    begins[1:] &= ~known[:-1]
    ends[:-1] &= ~known[1:]
    first = words.first[(words.first > 0) & (words.first < len(known))]
    begins[first] |= known[first]
    ends[first - 1] |= known[first - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    long = ends - begins >= phrases.lengths.min()
    begins, sizes = begins[long], (ends - begins)[long]
    if not len(begins):
        return none, none, none
    # Each stretch follows a 0; ``word`` leads from a place in the indexed text back to the word.
    at = np.cumsum(sizes + 1) - sizes
    word = np.repeat(begins - at, sizes + 1) + np.arange(sizes.sum() + len(sizes))
    text = np.zeros(len(word) + 1, np.int64)
    text[:-1] = place[word] + 1
    text[at - 1] = 0
    index = FMIndex(text)
    low, high = index.ranges(phrases.words, phrases.lengths)
    count = np.maximum(high - low, 0)
    phrase = np.repeat(np.arange(len(count)), count)
    rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
    start = word[index.locate(rows)] if len(rows) else none
    return start, start + phrases.lengths[phrase], phrase


def _covered(n: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Which of ``n`` words lie in any of the spans."""
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, stops, -1)
    return np.cumsum(depth[:-1]) > 0


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Words of documents that lie in passages of ``benchmark`` (item_id, text), and the items they come from.

    A passage is any ``window`` consecutive words of an item; an item of fewer
    words is one passage.  Words are runs of letters, digits and characters
    beyond ASCII, with A-Z lower-cased.  The documents are indexed shard by
    shard; a benchmark larger than one block is searched for block by block.

    ``docs`` needs doc_id and text; null texts have no words, and repeated rows
    of one doc_id give one.  Items without item_id are searched for but not
    named.  Returns one row per document: doc_id, n_words, spans (array of the hit words'
    first number and the number after the last, merged) and items (sorted,
    distinct item_ids as strings).
    """

    def search(phrases: Phrases):
        def scan(batches):
            for batch in batches:
                for row, to, data, offsets in text_pieces(batch.column(1), SHARD_BYTES):
                    words = find_words(data, offsets, LETTERS_AND_DIGITS)
                    starts, stops, phrase = _hits(words, phrases)
                    hit = _covered(len(words.hashes), starts, stops)
                    doc = np.searchsorted(words.first, starts, "right") - 1
                    items: list[set] = [set() for _ in range(to - row)]
                    lines = np.argsort(phrases.phrase, kind="stable")
                    sizes = np.bincount(phrases.phrase, minlength=len(phrases.words))
                    until = np.cumsum(sizes)
                    for d, p in np.unique(np.stack([doc, phrase]), axis=1).T:
                        items[d].update(i for i in phrases.item[lines[until[p] - sizes[p]:until[p]]] if i is not None)
                    spans = []
                    for a, b in zip(words.first, words.first[1:]):
                        edge = np.flatnonzero(np.diff(np.concatenate([[0], hit[a:b], [0]])))
                        spans.append(edge.tolist())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(row, to - row), pa.array(np.diff(words.first), pa.int64()),
                         pa.array(spans, pa.list_(pa.int64())), pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
                        ["doc_id", "n_words", "edges", "items"])

        return scan

    kind = "doc_id long, n_words long, edges array<long>, items array<string>"
    empty = make_phrases([], pa.array([], pa.string()), window)
    found = None
    for phrases in _blocks(benchmark, window):
        part = docs.select("doc_id", "text").mapInArrow(search(phrases), kind)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.select("doc_id", "text").mapInArrow(search(empty), kind)
    merged = found.groupBy("doc_id").agg(F.first("n_words").alias("n_words"), F.collect_list("edges").alias("edges"),
                                         F.flatten(F.collect_list("items")).alias("items"))
    return merged.select("doc_id", "n_words", _united("edges").alias("spans"),
                         F.array_sort(F.array_distinct("items")).alias("items"))


def _united(edges: str):
    """Unite the spans of several lists [start, stop, start, stop, ...] into sorted, disjoint spans."""
    span = "struct<start: bigint, stop: bigint>"
    return F.expr(f"""aggregate(
        array_sort(flatten(transform({edges}, e -> transform(filter(e, (v, i) -> i % 2 = 0),
            (v, i) -> named_struct('start', v, 'stop', e[2 * i + 1]))))),
        cast(array() as array<{span}>),
        (done, s) -> if(size(done) > 0 and element_at(done, -1).stop >= s.start,
            concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start,
                'stop', greatest(element_at(done, -1).stop, s.stop)))),
            concat(done, array(s))))""")


def without_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents with every benchmark passage cut out of ``text``; a single blank takes its place.

    Passages are those of :func:`benchmark_hits`.  All columns and rows stay,
    and texts without a passage stay as they are, null included.  A benchmark of
    several blocks is searched for in the uncut texts; hits travel with their
    row, in a last column, to the last block's pass, which cuts them all.
    """
    columns = len(docs.columns)

    def cut(phrases: Phrases, last: bool):
        def scan(batches):
            for batch in batches:
                at = batch.schema.get_field_index("text")
                for row, to, data, offsets in text_pieces(batch.column(at), SHARD_BYTES):
                    words = find_words(data, offsets, LETTERS_AND_DIGITS)
                    starts, stops, _ = _hits(words, phrases)
                    part = batch.slice(row, to - row)
                    known = part.column(columns)
                    if len(known.flatten()):
                        edges = known.flatten().to_numpy() + np.repeat(
                            words.first[:-1], known.value_lengths().to_numpy())
                        starts, stops = np.concatenate([starts, edges[::2]]), np.concatenate([stops, edges[1::2]])
                    hit = _covered(len(words.hashes), starts, stops)
                    if not last:
                        spans = [np.flatnonzero(np.diff(np.concatenate([[0], hit[a:b], [0]])))
                                 for a, b in zip(words.first, words.first[1:])]
                        yield part.set_column(columns, part.schema.field(columns), pa.array(spans, known.type))
                        continue
                    part = part.select(range(columns))
                    if hit.any():
                        texts = part.column(at).to_pylist()
                        for i in np.unique(np.searchsorted(words.first, np.flatnonzero(hit), "right") - 1):
                            a, b = words.first[i], words.first[i + 1]
                            edge = np.flatnonzero(np.diff(np.concatenate([[0], hit[a:b], [0]])))
                            keep, done = [], offsets[i]
                            for s, e in edge.reshape(-1, 2):
                                keep.append(data[done:words.starts[a + s]].tobytes())
                                done = words.stops[a + e - 1]
                            keep.append(data[done:offsets[i + 1]].tobytes())
                            texts[i] = b" ".join(keep).decode()
                        part = part.set_column(at, "text", pa.array(texts, part.column(at).type))
                    yield part

        return scan

    blocks = list(_blocks(benchmark, window))
    if not blocks:
        return docs
    # Longer than any other column's name, so that it cannot clash.
    edges = max(docs.columns, key=len) + "_edges"
    marked = docs.withColumn(edges, F.array().cast("array<bigint>"))
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in marked.schema.fields]
    for phrases in blocks[:-1]:
        marked = marked.mapInArrow(cut(phrases, False), ", ".join(kinds))
    return marked.mapInArrow(cut(blocks[-1], True), ", ".join(kinds[:-1]))
