"""Hashed word features of whole texts for the classifiers, which numpy trains on bounded samples."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerlens.llm.words import LETTERS_AND_DIGITS, text_words

_SHIFT = np.uint64(64 - 22)


def sample_fraction(rows: int, wanted: int) -> Column:
    """True for about ``wanted`` of ``rows`` documents, chosen by a hash of doc_id."""
    share = min(1.0, wanted / max(rows, 1))
    return F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 62)) < int(share * (1 << 62))


def word_sets(docs: DataFrame, *keep: str) -> DataFrame:
    """The distinct hashed words of each text, as 32-bit numbers, beside the columns to keep."""

    def read(batches):
        for batch in batches:
            for row, to, words in text_words(batch.column("text"), LETTERS_AND_DIGITS):
                buckets = (words.hashes >> _SHIFT).astype(np.uint32)
                sets = [np.unique(buckets[words.first[i]:words.first[i + 1]]).tobytes() for i in range(to - row)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(row, to - row) for c in keep), pa.array(sets, pa.binary())],
                    [*keep, "words"])

    kinds = {f.name: f.dataType.simpleString() for f in docs.schema.fields}
    return docs.select(*keep, "text").mapInArrow(
        read, ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), "words binary"]))


def telling_words(sets: list[np.ndarray], group: np.ndarray, groups: int, most: int) -> np.ndarray:
    """Sorted buckets whose share of documents differs most between groups, by mutual information.

    Words in fewer than three documents tell one text, not a group.  Of the
    others, chance lets about one in exp(gain) reach a gain; the least gain
    asked for lets in about the square root of their number.
    """
    none = np.zeros(0, np.uint32)
    counts = [np.unique(np.concatenate([none, *(s for s, of in zip(sets, group) if of == g)]), return_counts=True)
              for g in range(groups)]
    every = np.unique(np.concatenate([found for found, _ in counts]))
    seen = np.full((groups, len(every)), 0.1)
    for of, (found, times) in zip(seen, counts):
        of[np.searchsorted(every, found)] += times
    often = seen.sum(axis=0) >= 3
    every, seen = every[often], seen[:, often]
    size = np.bincount(group, minlength=groups)[:, None] + 0.2
    total, n = seen.sum(axis=0), size.sum()
    gain = (seen * np.log(seen * n / (size * total)) + (size - seen) * np.log((size - seen) * n / (size * (n - total)))
            ).sum(axis=0)
    least = 0.5 * np.log(max(2, len(every)))
    return np.sort(every[np.argsort(-gain, kind="stable")[:min(most, int((gain >= least).sum()))]])


def matrix(sets: list[np.ndarray], chosen: np.ndarray) -> np.ndarray:
    """One row per document, true where it has the chosen word."""
    out = np.zeros((len(sets), len(chosen)), bool)
    for row, found in zip(out, sets):
        row[np.isin(chosen, found, assume_unique=True)] = True
    return out


class Entries:
    """The entries of a matrix that are not zero.

    A text has few of the chosen words, so products over these entries take a
    small part of the time and memory that the whole matrix in double precision would.
    """

    def __init__(self, x: np.ndarray):
        self.shape = x.shape
        self.row, self.column = np.nonzero(x)
        self.value = x[self.row, self.column].astype(float)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """The matrix times a vector with one number per column."""
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def summed(self, factors: np.ndarray) -> np.ndarray:
        """The sum of all rows, each times its factor."""
        return np.bincount(self.column, self.value * factors[self.row], self.shape[1])


def linear_scores(texts: pa.Array, chosen: np.ndarray, weights: np.ndarray):
    """Sums of the chosen words' weights, each word once a text, in runs of rows: first row, last, sums, words."""
    for row, to, words in text_words(texts, LETTERS_AND_DIGITS):
        buckets = (words.hashes >> _SHIFT).astype(np.uint32)
        sums = np.zeros((to - row, weights.shape[1]))
        if len(chosen):
            place = np.minimum(np.searchsorted(chosen, buckets), len(chosen) - 1)
            hit = np.flatnonzero(chosen[place] == buckets)
            text = np.searchsorted(words.first, hit, "right") - 1
            once = np.unique(text * len(chosen) + place[hit])
            np.add.at(sums, once // len(chosen), weights[once % len(chosen)])
        yield row, to, sums, np.diff(words.first)
