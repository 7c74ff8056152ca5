"""Mixing a corpus to target weights: rates per document from its soft membership in domains."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerlens.llm.storage import shared_path, stored
from buyerlens.llm.token_counts import content_tokens, text_digest
from buyerlens.llm.word_features import Entries, linear_scores, matrix, telling_words, word_sets

# Labelled texts that the domain classifier is fitted on at most; everything else covers all rows.
LABELLED_ROWS = 6000
WORDS = 1000


def fit_domains(x: np.ndarray, domain: np.ndarray, domains: int, steps: int = 300, rate: float = 0.05,
                decay: float = 1e-3) -> np.ndarray:
    """Multinomial logistic regression; the last row of the weights is the bias."""
    entries, truth = Entries(x), np.eye(domains)[domain]
    w, mean, square = (np.zeros((x.shape[1] + 1, domains)) for _ in range(3))
    for t in range(1, steps + 1):
        z = np.stack([entries.times(v) for v in w[:-1].T], axis=1) + w[-1]
        p = np.exp(z - z.max(axis=1, keepdims=True))
        off = p / p.sum(axis=1, keepdims=True) - truth
        g = np.r_[np.stack([entries.summed(v) for v in off.T], axis=1), off.sum(axis=0, keepdims=True)] / len(x)
        g[:-1] += decay * w[:-1]
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        w -= rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.999 ** t)) + 1e-8)
    return w


def memberships(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """Posterior of each domain for every text, learned from ``labelled`` (doc_id, domain).

    Returns doc_id, digest (of the text), n_tokens (words) and posteriors (array,
    in the order of ``domains``).  With no labelled text, all domains are equally likely.
    """
    known = (labelled.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull()).select("doc_id", "domain")
             .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS))
    sample = word_sets(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"), "domain").toPandas()
    sets = [np.frombuffer(v, np.uint32) for v in sample["words"]]
    domain = np.array([domains.index(d) for d in sample["domain"]], int)
    words = telling_words(sets, domain, len(domains), WORDS) if sets else np.zeros(0, np.uint32)
    weights = (fit_domains(matrix(sets, words), domain, len(domains)) if sets
               else np.zeros((1, len(domains))))

    def judge(batches):
        for batch in batches:
            for row, to, sums, tokens in linear_scores(batch.column(1), words, weights[:-1]):
                z = sums + weights[-1]
                p = np.exp(z - z.max(axis=1, keepdims=True))
                p /= p.sum(axis=1, keepdims=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, to - row), batch.column(2).slice(row, to - row),
                     pa.array(tokens, pa.int64()), pa.array(list(p), pa.list_(pa.float64()))],
                    ["doc_id", "digest", "n_tokens", "posteriors"])

    return docs.select("doc_id", "text", text_digest().alias("digest")).mapInArrow(
        judge, "doc_id long, digest string, n_tokens long, posteriors array<double>")


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], steps: int = 200,
                 tolerance: float = 1e-3, tokenizer_json: str | None = None) -> DataFrame:
    """Rates at which to repeat documents so that domains reach their target shares of the tokens.

    ``labelled`` (doc_id, domain) teaches a classifier the posterior of every
    domain for each text.  The expected tokens of a domain are the sum over
    documents of rate x tokens x posterior; projected-gradient least squares
    moves all rates from 1, none below 0, until these totals match ``targets``
    (shares of the present token total) to ``tolerance`` of that total.  The
    gradient is scaled by the inverse curvature between domains.  Each step sums
    over all documents in Spark, and only one number per domain returns.  Targets that no mixture of the documents can reach are met as
    closely as the steps allow.

    Tokens are those of the tokenizer that ``tokenizer_json`` describes.  Without
    one they are words, which says little of texts in scripts without blanks.

    ``docs`` needs doc_id and text.  Returns one row per row of ``docs``: doc_id,
    digest (of the text; it tells rows apart that share a doc_id or have none),
    n_tokens, posteriors (one field per domain), rate, and copies (the
    rate made whole by a hash of doc_id and digest, right on average).
    """
    domains = sorted(targets)
    rows = memberships(docs, labelled, domains)
    if tokenizer_json is not None:
        counts = content_tokens(docs, tokenizer_json, shared_path(docs.sparkSession, "token-counts"))
        rows = rows.drop("n_tokens").join(counts, "digest")
    rows = stored(rows, "memberships")
    p = [F.col("posteriors")[k] for k in range(len(domains))]
    pairs = [(i, j) for i in range(len(domains)) for j in range(i + 1)]
    sums = rows.agg(F.sum("n_tokens"), *(F.sum(F.col("n_tokens") * p[i] * p[j]) for i, j in pairs)).first()
    total = float(sums[0] or 0)
    wanted = np.array([targets[d] for d in domains], float)
    wanted *= total / wanted.sum()
    curve = np.zeros((len(domains), len(domains)))
    for (i, j), v in zip(pairs, sums[1:]):
        curve[i, j] = curve[j, i] = v or 0
    scale = np.linalg.pinv(curve, hermitian=True)

    state = rows.withColumn("rate", F.lit(1.0))
    for k in range(steps if total else 0):
        now = state.agg(*(F.sum(F.col("rate") * F.col("n_tokens") * x) for x in p)).first()
        off = np.array(now, float) - wanted
        if np.abs(off).max() <= tolerance * total:
            break
        change = sum((F.lit(float(v)) * x for v, x in zip(scale @ off, p)), F.lit(0.0))
        state = state.withColumn("rate", F.greatest(F.lit(0.0), F.col("rate") - change))
        if k % 20 == 19:
            state = stored(state, "rates")
    chance = F.pmod(F.xxhash64(F.lit("copies"), "doc_id", "digest"), F.lit(1 << 30)) / float(1 << 30)
    named = F.struct(*(x.alias(d) for x, d in zip(p, domains)))
    return state.select("doc_id", "digest", "n_tokens", named.alias("posteriors"), "rate",
                        F.floor(F.col("rate") + chance).alias("copies"))
