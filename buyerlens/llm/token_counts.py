"""Token counts of whole texts, kept in a cache by content digest."""

from __future__ import annotations

import hashlib
import json
import os
import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerlens.llm.storage import stored
from buyerlens.llm.words import text_pieces
from buyerlens.llm.worker import kept

# Text handed to the tokenizer at a time: its results take many times the memory of the text.
ENCODE_CHARS = 1 << 19
# Bytes of text whose words are looked up together, each distinct one once.
LOOKUP_BYTES = 1 << 21
# Words whose counts a worker process remembers, and the longest of them; longer ones hardly come again.
KNOWN_WORDS = 1 << 18
KNOWN_LENGTH = 100
WIDE_BLANKS = "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
BLANKS = rf"\t-\r {WIDE_BLANKS}"
CACHE_SCHEMA = "version string, digest string, n_tokens long"


def text_digest() -> Column:
    """What a text is known by; a null text is an empty one."""
    return F.sha2(F.coalesce("text", F.lit("")), 256)


def _classes() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes that are blanks, letters or marks, and pairs of bytes that may end a blank beyond ASCII."""
    blank, letter, mark = np.zeros((3, 256), bool)
    blank[list(b"\t\n\v\f\r ")] = True
    letter[list(string.ascii_letters.encode())] = True
    mark[list(string.punctuation.replace("'", "").encode())] = True
    wide = np.zeros(1 << 16, bool)
    wide[[int.from_bytes(c.encode()[-2:]) for c in WIDE_BLANKS]] = True
    return blank, letter, mark, wide


BLANK, LETTER, MARK, WIDE = _classes()


# Byte-level vocabularies write bytes that are no visible Latin-1 character as letters from U+0100 on.
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}
# Up to here, all versions of Unicode agree on what a letter is: Latin, Greek and Cyrillic.
PLAIN = "\u0530"


def _parts(word: str) -> list[str]:
    """What a word of letters, behind one other character or none, is split into; nothing for any other word."""
    first, rest = word[0], word[1:]
    if first == "'" or not rest.isalpha() or not (word.isascii() or max(word) < PLAIN):
        return []
    parts = [word] if first == " " or first.isalpha() else [first, rest]
    return [part.encode().decode("latin-1").translate(BYTE_LETTERS) for part in parts]


def _splits_at_blanks(definition: dict) -> bool:
    """Whether a text has the tokens of its words, each taken with the blanks before it."""
    split, added = definition.get("pre_tokenizer") or {}, definition.get("added_tokens") or []
    return (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space", True)
            and not definition.get("normalizer") and not definition["model"].get("dropout")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(f"[{BLANKS}]", t["content"])
                        for t in added))


def _words(data: np.ndarray, edges: np.ndarray, special: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Cut texts that lie between ``edges`` of ``data`` where no token can reach across.

    That is before blanks after a word, and before a mark after a letter unless
    one of the ``special`` strings goes on there.  An apostrophe is no such mark:
    it may begin a short form.  Returns the words and each text's first one.
    """
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = LETTER[data[:-1]] & MARK[data[1:]]
    if special:
        content = data.tobytes()
        for token in special:
            at = content.find(token)
            while at >= 0:
                begins[at + 1:at + len(token)] = False
                at = content.find(token, at + 1)
    blank = BLANK[data]
    gaps = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
    begins[gaps[~WIDE[data[gaps - 2].astype(np.uint16) << 8 | data[gaps - 1]]]] = True
    begins[edges] = True
    starts = np.flatnonzero(begins)
    words = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
    return words, np.searchsorted(starts, edges)


class TokenCounter:
    """Counts the tokens of texts; where the tokenizer allows it, from remembered counts of their words."""

    def __init__(self, tokenizer_json: str):
        # Threads of the tokenizer's own never give memory back.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        definition = json.loads(tokenizer_json)
        self.by_words = _splits_at_blanks(definition)
        special = [t["content"] for t in definition.get("added_tokens") or []]
        self.special = [token.encode() for token in special]
        # No special string hides in a word of letters.
        self.plain_words = all(token[1:] and not token[1:].isalpha() for token in special)
        self.known: dict[str, int] = {}

    def encoded(self, texts: list[str]) -> list[int]:
        counts, waiting, size = [], [], 0
        for i, text in enumerate(texts, 1):
            waiting.append(text)
            size += len(text)
            if size >= ENCODE_CHARS or i == len(texts):
                counts += map(len, self.tokenizer.encode_batch_fast(waiting, add_special_tokens=False))
                waiting, size = [], 0
        return counts

    def of_words(self, words: np.ndarray) -> np.ndarray:
        """Tokens of distinct words, encoding only those not remembered."""
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        counts, model = list(map(self.known.get, words)), self.tokenizer.model
        new, others = [], []
        for i in [i for i, n in enumerate(counts) if n is None]:
            if self.plain_words and (parts := _parts(words[i])):
                counts[i] = sum(len(model.tokenize(part)) for part in parts)
            else:
                others.append(i)
            new.append(i)
        for i, n in zip(others, self.encoded([words[i] for i in others])):
            counts[i] = n
        self.known.update((words[i], counts[i]) for i in new if len(words[i]) <= KNOWN_LENGTH)
        return np.array(counts, np.int64)

    def counts(self, texts: pa.Array | list[str]) -> list[int]:
        texts, totals = pa.array(texts, pa.string()) if isinstance(texts, list) else texts, []
        for row, to, data, offsets in text_pieces(texts, LOOKUP_BYTES):
            if not self.by_words:
                totals += self.encoded(texts[row:to].to_pylist())
            elif offsets[0] == offsets[-1]:
                totals += [0] * (to - row)
            else:
                words, first = _words(data[offsets[0]:offsets[-1]], offsets - offsets[0], self.special)
                found = words.dictionary_encode()
                tokens = self.of_words(found.dictionary.to_numpy(zero_copy_only=False))[found.indices.to_numpy()]
                totals += np.diff(np.concatenate([[0], np.cumsum(tokens)])[first]).tolist()
        return totals


def _encoded(texts: DataFrame, tokenizer_json: str) -> DataFrame:
    """Token counts of (digest, text) rows by the tokenizer that the JSON text describes.

    A worker process keeps one tokenizer: those that are built anew for each
    task never give memory back.
    """
    key = f"token counter {hashlib.sha256(tokenizer_json.encode()).hexdigest()}"

    def encode(batches):
        # Arrow keeps what earlier tasks of this process no longer use.
        pa.default_memory_pool().release_unused()
        counter = kept(key, lambda: TokenCounter(tokenizer_json))
        for batch in batches:
            counts = pa.array(counter.counts(batch.column(1)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts], ["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(encode, "digest string, n_tokens long")


def content_tokens(docs: DataFrame, tokenizer_json: str, cache_path: str) -> DataFrame:
    """Tokens of each distinct text, by digest, encoding only contents that the cache lacks."""
    spark = docs.sparkSession
    version = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    texts = docs.select(text_digest().alias("digest"), F.coalesce("text", F.lit("")).alias("text"))
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    known = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("version") == version).select("digest")
    misses = texts.join(known, "digest", "left_anti").dropDuplicates(["digest"])
    (_encoded(misses, tokenizer_json).select(F.lit(version).alias("version"), "digest", "n_tokens")
     .write.mode("append").parquet(cache_path))
    return (spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("version") == version)
            .groupBy("digest").agg(F.first("n_tokens").alias("n_tokens")))


def token_counts(docs: DataFrame, tokenizer_json: str, cache_path: str) -> DataFrame:
    """Count the tokens of every text, encoding only contents that the cache lacks.

    A content is known by the digest of its text and by that of the tokenizer's
    definition, so a changed tokenizer never meets old counts.  Each distinct
    content without a stored count is encoded once and appended to the Parquet
    table at ``cache_path``, which is created if there is none.  Runs that
    append the same content at the same time leave equal rows, which count once.

    ``docs`` needs doc_id and text; a null text counts as empty, special
    strings inside texts are read as the tokenizer does by default, and no text
    is cut or padded.  Returns one row per row of ``docs``: doc_id, n_bytes
    (UTF-8), n_tokens.
    """
    keys = stored(docs.select("doc_id", text_digest().alias("digest"),
                              F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")), "digests")
    return keys.join(content_tokens(docs, tokenizer_json, cache_path), "digest").select("doc_id", "n_bytes", "n_tokens")
