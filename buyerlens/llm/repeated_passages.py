"""Passages that occur earlier in the corpus, found by sorting sampled suffixes of all texts."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerlens.functions.crowds import attach
from buyerlens.llm.storage import stored
from buyerlens.llm.words import PIECE_BYTES, mixed, text_pieces

LEAD_BYTES = 32  # leading bytes by which suffixes are sorted into groups
_PLACE_BITS = 28
_BASE = 0x9E3779B97F4A7C15


class _Rolling:
    """Hashes of all strings of one length in a piece of bytes."""

    def __init__(self):
        self.power = self.inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.power) < n:
            for name, base in (("power", _BASE), ("inverse", pow(_BASE, -1, 1 << 64))):
                table = np.full(max(n, PIECE_BYTES), base, np.uint64)
                table[0] = 1
                setattr(self, name, np.cumprod(table, dtype=np.uint64))

    def sums(self, data: np.ndarray) -> np.ndarray:
        self._grow(len(data) + 1)
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.power[:len(data)], out=out[1:])
        return out

    def hashes(self, data: np.ndarray, length: int) -> np.ndarray:
        sums = self.sums(data)
        return mixed((sums[length:] - sums[:-length]) * self.inverse[:len(data) - length + 1])


def _sampled_suffixes(data: np.ndarray, stops: np.ndarray, length: int, rolling: _Rolling):
    """The suffix that stands for each string of ``length`` bytes, chosen by content alone.

    ``stops[i]`` is where the text of byte i ends.  Among the suffixes that
    start in a string and have their lead in it, the one with the least hash of
    its lead is sampled, so equal strings sample equal suffixes.  Returns the lead hash and place
    of each sampled suffix, and the first and last string that it stands for.
    """
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none.view(np.uint64), none, none, none
    leads = rolling.hashes(data, LEAD_BYTES)
    least = (leads >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | np.arange(len(leads), dtype=np.uint64)
    span, width = length - LEAD_BYTES + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:width - span], least[span - width:])
    starts = np.flatnonzero(np.arange(len(least)) + length <= stops[:len(least)])
    places = (least[starts] & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (places[1:] != places[:-1]) | (starts[1:] != starts[:-1] + 1)])
                         ) if len(starts) else none
    last = np.concatenate([new[1:], [len(starts)]]) - 1 if len(new) else none
    return leads[places[new]], places[new], starts[new], starts[last]


def _spread(leads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys to count leads by, and what each suffix counts for.

    A lead met several times in one piece is known to be repeated.  One suffix
    tells the others of the corpus so, by counting twice; the rest get keys of
    their own and count twice as well, so no lead gathers many rows in one task.
    """
    _, first, times = np.unique(leads, return_index=True, return_counts=True)
    rest = np.ones(len(leads), bool)
    rest[first] = False
    weights = rest + 1
    weights[first] = np.minimum(times, 2)
    own = mixed(leads + np.arange(1, len(leads) + 1, dtype=np.uint64) * np.uint64(_BASE))
    return np.where(rest, own, leads), weights


def _suffixes(docs: DataFrame, length: int) -> DataFrame:
    """Sampled suffixes of each text; ``place`` packs the first string, the suffix and the last string."""

    def read(batches):
        rolling = _Rolling()
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, to, data, offsets in text_pieces(batch.column(1)):
                for at in range(int(offsets[0]), int(offsets[-1]), PIECE_BYTES):
                    end = min(at + PIECE_BYTES + length - 1, int(offsets[-1]))
                    text = np.repeat(np.arange(to - row), np.diff(np.clip(offsets, at, end)))
                    lead, place, first, last = _sampled_suffixes(data[at:end], offsets[1:][text] - at, length, rolling)
                    own = text[first] if len(first) else np.zeros(0, np.int64)
                    begin = first + at - offsets[own]
                    packed = (begin << 16) | ((place - first) << 8) | (last - first)
                    key, weight = _spread(lead)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key.view(np.int64)), pa.array(weight.astype(np.int8)), pa.array(ids[row:to][own]),
                         pa.array(packed)], ["lead", "weight", "doc_id", "place"])

    return docs.select("doc_id", "text").mapInArrow(read, "lead long, weight byte, doc_id long, place long")


def _contexts(marked: DataFrame, length: int) -> DataFrame:
    """The bytes around each repeated suffix that hold all strings it stands for.

    Where one batch holds the same bytes again, only the earliest go on; the
    others are known repeats at once and come without bytes.
    """

    def read(batches):
        for batch in batches:
            seen, rows = {}, []
            order = np.argsort(batch.column("doc_id").to_numpy(), kind="stable")
            for i in order.tolist():
                doc = batch.column("doc_id")[i].as_py()
                text = batch.column("text")[i].as_buffer().to_pybytes()
                for place in sorted(batch.column("places")[i].as_py()):
                    first, suffix, last = place >> 16, (place >> 8) & 255, place & 255
                    context = text[first:first + last + length]
                    known = (suffix, context) in seen
                    seen[suffix, context] = True
                    rows.append((None if known else context[suffix:suffix + LEAD_BYTES], doc, first + suffix, first,
                                 None if known else context, first + last + length))
                if len(rows) >= 20_000:
                    yield _context_rows(rows)
                    rows = []
            yield _context_rows(rows)

    return marked.select("doc_id", "text", "places").mapInArrow(
        read, "lead binary, doc_id long, at long, start long, context binary, stop long")


def _context_rows(rows: list) -> pa.RecordBatch:
    kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
    columns = list(zip(*rows)) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      ["lead", "doc_id", "at", "start", "context", "stop"])


def _strings(batch: pa.RecordBatch, length: int, rolling: _Rolling):
    """Strings of ``length`` bytes in a batch of contexts, in runs of about a megabyte: hashes, rows and offsets."""
    context = batch.column("context")
    _, places, content = context.buffers()
    offsets = np.frombuffer(places, np.int32)[context.offset:][:batch.num_rows + 1].astype(np.int64)
    data, row = np.frombuffer(content, np.uint8), 0
    while row < batch.num_rows:
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1)
        edge = offsets[row:to + 1] - offsets[row]
        count = np.diff(edge) - length + 1
        of = np.repeat(np.arange(to - row), count)
        step = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
        yield rolling.hashes(data[offsets[row]:offsets[to]], length)[edge[of] + step], of + row, step
        row = to


def _found(doc_id, start, stop, string=None) -> pa.RecordBatch:
    string = pa.nulls(len(doc_id), pa.int64()) if string is None else pa.array(string.view(np.int64))
    return pa.RecordBatch.from_arrays([pa.array(doc_id), pa.array(start), pa.array(stop), string],
                                      ["doc_id", "start", "stop", "string"])


def _compare_buckets(length: int, bucket_strings: int):
    """Find strings that came before in a bucket of sorted contexts, and those to compare across its boundaries.

    A bucket is a partition, or a part of one with about ``bucket_strings``
    different strings of one lead.  Repeats in it come as spans.  Only its first and its last lead can also lie in other
    buckets; their strings come once per bucket, with their hash in ``string``.
    """

    def compare(batches):
        rolling, none = _Rolling(), np.zeros(0, np.uint64)
        # Leads are numbered as they come; that of number ``shared`` may have begun in an earlier bucket.
        lead, number, shared, seen, firsts = None, 0, 1, none, []
        for batch in batches:
            if not batch.num_rows:
                continue
            leads = batch.column("lead").to_pylist()
            numbers = number + np.cumsum([a != b for a, b in zip(leads, [lead, *leads])])
            docs, starts = batch.column("doc_id").to_numpy(), batch.column("start").to_numpy()
            for hashes, row, step in _strings(batch, length, rolling):
                group, doc, start = numbers[row], docs[row], starts[row] + step
                later = np.ones(len(hashes), bool)
                later[np.unique(hashes, return_index=True)[1]] = False
                if len(seen):
                    same = group == number
                    later[same] |= np.isin(hashes[same], seen)
                begins, ends = later.copy(), later.copy()
                begins[1:] &= ~(later[:-1] & (row[1:] == row[:-1]))
                ends[:-1] &= ~(later[1:] & (row[1:] == row[:-1]))
                yield _found(doc[begins], start[begins], start[ends] + length)
                if group[0] == shared:
                    new = ~later & (group == shared)
                    yield _found(doc[new], start[new], start[new] + length, hashes[new])
                if group[-1] != number:
                    number, seen, firsts = int(group[-1]), none, []
                new = ~later & (group == number)
                seen = np.union1d(seen, hashes[new])
                if number != shared:
                    firsts.append((doc[new], start[new], start[new] + length, hashes[new]))
                if len(seen) > bucket_strings:
                    yield from (_found(*part) for part in firsts)
                    shared, seen, firsts = number, none, []
            lead = leads[-1]
        yield from (_found(*part) for part in firsts)

    return compare


def _without(texts: DataFrame) -> DataFrame:
    """Cut the spans out of each text; returns what is left and how much went."""

    def cut(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                text = text.as_buffer()
                gone = np.zeros(text.size + 1, np.int32)
                edges = np.array([(s["start"], s["stop"]) for s in spans.as_py()], np.int64).reshape(-1, 2)
                np.add.at(gone, edges[:, 0], 1)
                np.add.at(gone, edges[:, 1], -1)
                gone = np.cumsum(gone[:-1]) > 0
                rest = np.frombuffer(text, np.uint8)[~gone].tobytes()
                rows.append((int(gone.sum()), int(np.diff(np.concatenate([[0], gone])).clip(0).sum()),
                             hashlib.sha256(rest).hexdigest()))
            removed, spans, digest = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(removed, pa.int64()),
                                              pa.array(spans, pa.int64()), pa.array(digest, pa.string())],
                                             ["doc_id", "n_removed", "n_spans", "kept_sha256"])

    return texts.select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_removed long, n_spans long, kept_sha256 string")


def _numbered(docs: DataFrame) -> tuple[DataFrame, int]:
    """Texts by doc_id, those without one numbered above all others; also returns the largest doc_id."""
    largest = docs.agg(F.max("doc_id")).first()[0]
    largest = -1 if largest is None else largest
    text = F.coalesce("text", F.lit("")).alias("text")
    number = (F.monotonically_increasing_id() + F.lit(largest + 1)).alias("doc_id")
    unnamed = stored(docs.where("doc_id is null").select(number, text), "unnamed")
    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), text).unionByName(unnamed), largest


def repeated_passages(docs: DataFrame, length: int = 100, bucket_strings: int = 4_000_000) -> DataFrame:
    """Find the bytes of each text that lie in a string of ``length`` bytes occurring earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or at an earlier start of
    the same one; overlaps count, and no match crosses documents.  Suffixes are
    sampled by content, so that equal strings sample equal suffixes, about one
    in 35 bytes.  Those whose lead occurs once are dropped.  The rest are
    range-partitioned at splitters that Spark samples, by their leading bytes and
    then by place, so a lead that very many texts share fills several buckets.
    Each bucket is sorted and compared over the strings around its suffixes;
    then strings of leads at its boundaries are compared with other buckets'.
    ``bucket_strings`` bounds what a task keeps in memory.

    ``docs`` needs doc_id and text; null counts as empty.  Rows without doc_id
    count as documents of their own after all others, and repeated rows of one
    doc_id count as one document.
    Returns a row per row: doc_id, n_bytes, n_removed, n_spans (maximal removed
    runs) and kept_sha256 (of the remaining bytes, concatenated).
    """
    if not LEAD_BYTES < length <= LEAD_BYTES + 255:
        raise ValueError(f"length must be {LEAD_BYTES + 1} to {LEAD_BYTES + 255} bytes")
    texts, largest = _numbered(docs)
    digests = stored(texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                                  F.sha2("text", 256).alias("digest")), "digests")
    originals = stored(digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows")), "originals")
    same = (attach(digests, originals, "digest", digests.count())
            .withColumn("copy", F.expr(f"doc_id != first and n_bytes >= {length}")))

    again = (_suffixes(texts, length).withColumn("n", F.sum("weight").over(Window.partitionBy("lead"))).where("n > 1")
             .groupBy("doc_id").agg(F.array_distinct(F.collect_list("place")).alias("places")))
    again = stored(again.join(same.where("not copy").select("doc_id"), "doc_id"), "places")
    marked = stored(texts.join(again, "doc_id").dropDuplicates(["doc_id"]), "marked")
    contexts = stored(_contexts(marked.withColumn("text", F.col("text").cast("binary")), length), "contexts")
    ordered = (contexts.where("lead is not null").select("lead", "doc_id", "at", "start", "context")
               .repartitionByRange("lead", "doc_id", "at").sortWithinPartitions("lead", "doc_id", "at"))
    found = stored(ordered.mapInArrow(_compare_buckets(length, bucket_strings),
                                      "doc_id long, start long, stop long, string long"), "found")
    # A string comes once per bucket here, so no window holds more rows than there are buckets.
    place = F.struct("doc_id", "start")
    across = (found.where("string is not null").withColumn("first", F.min(place).over(Window.partitionBy("string")))
              .where(place > F.col("first")))
    spans = (found.where("string is null").drop("string").unionByName(across.drop("string", "first"))
             .unionByName(contexts.where("lead is null").select("doc_id", "start", "stop"))
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    cut = _without(marked.select("doc_id", F.col("text").cast("binary").alias("text")).join(spans, "doc_id"))
    return same.join(cut, "doc_id", "left").select(
        F.when(F.col("doc_id") <= largest, F.col("doc_id")).alias("doc_id"), "n_bytes",
        F.when(F.col("copy"), F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("copy"), 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(F.col("copy"), F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "digest"))
        .alias("kept_sha256"))
