"""Toxicity scores learned from confirmed toxic texts and unlabelled text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from buyerlens.llm.word_features import Entries, linear_scores, matrix, sample_fraction, telling_words, word_sets

# Bounds of the training sample; everything else covers all rows.
TOXIC_ROWS, UNLABELLED_ROWS = 2000, 8000
WORDS = 1000


@dataclass
class ToxicityModel:
    """Weights of hashed words; ``prior`` is the assumed share of toxic texts."""

    words: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float


def fit_positive_unlabelled(x: np.ndarray, positive: np.ndarray, prior: float, steps: int = 400,
                            rate: float = 0.05, decay: float = 2e-4) -> tuple[np.ndarray, float]:
    """Non-negative positive-unlabelled learning of a linear classifier with logistic loss.

    The risk on negatives is estimated as that of the unlabelled rows less the
    positives' share of it.  Once that estimate falls below zero, the model has
    started to overfit, and the step goes up its gradient instead of down.
    """
    entries, ps, us = Entries(x), int(positive.sum()), int((~positive).sum())
    w, b = np.zeros(x.shape[1]), -1.0
    part = np.zeros(len(x))
    mean, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for t in range(1, steps + 1):
        f = entries.times(w) + b
        fp, fu = f[positive], f[~positive]
        sp, su = 1 / (1 + np.exp(-fp)), 1 / (1 + np.exp(-fu))
        as_negative = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        # What each row's score adds to the gradient.
        if as_negative < 0:
            part[positive], part[~positive] = prior * sp / ps, -su / us
        else:
            part[positive], part[~positive] = -prior / ps, su / us
        g = np.r_[entries.summed(part), part.sum()]
        g[:-1] += decay * w
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        step = rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.999 ** t)) + 1e-8)
        w, b = w - step[:-1], b - step[-1]
    return w, float(b)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on up to TOXIC_ROWS texts that ``labels`` (doc_id, toxic) confirms and about UNLABELLED_ROWS others.

    The share of toxic rows among the labelled ones is the class prior.
    Without any confirmed text, every score is the lowest; with some, but no other
    text to compare them with, there is nothing to learn from, which is an error.
    """
    rows, toxic = labels.agg(F.count("toxic"), F.count(F.when(F.col("toxic") == 1, 1))).first()
    prior = min(max(toxic / max(rows, 1), 1e-4), 0.9)
    confirmed = labels.where("toxic = 1 and doc_id is not null").select("doc_id").distinct()
    confirmed = confirmed.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TOXIC_ROWS)
    found = word_sets(docs.join(F.broadcast(confirmed), "doc_id", "left_semi")).toPandas()["words"]
    others = word_sets(docs.where(sample_fraction(docs.count(), UNLABELLED_ROWS))).toPandas()["words"]
    sets = [np.frombuffer(v, np.uint32) for v in [*found, *others]]
    positive = np.arange(len(sets)) < len(found)
    if len(found) and not len(others):
        raise ValueError("no unlabelled text was sampled to compare the toxic ones with")
    if not len(found):
        return ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), -20.0, prior)
    words = telling_words(sets, positive.astype(int), 2, WORDS)
    weights, bias = fit_positive_unlabelled(matrix(sets, words), positive, prior)
    return ToxicityModel(words, weights, bias, prior)


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to every row; a null or empty text has no words and gets the bias alone."""

    def score(batches):
        for batch in batches:
            for row, to, sums, _ in linear_scores(batch.column("text"), model.words, model.weights[:, None]):
                values = _probability(sums[:, 0] + model.bias)
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(row, to - row) for c in batch.columns), pa.array(values)],
                    [*batch.schema.names, "toxicity"])

    docs = docs.drop("toxicity")
    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("toxicity", DoubleType())]))


def without_toxic(docs: DataFrame, model: ToxicityModel, least: float = 0.5) -> DataFrame:
    """The rows whose text scores below ``least``, with all their columns as they are."""

    def screen(batches):
        for batch in batches:
            for row, to, sums, _ in linear_scores(batch.column("text"), model.words, model.weights[:, None]):
                yield batch.slice(row, to - row).filter(pa.array(_probability(sums[:, 0] + model.bias) < least))

    return docs.mapInArrow(screen, docs.schema)
