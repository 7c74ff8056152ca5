"""Named jobs over a data folder: each takes (spark, data_dir) and returns one row per document or vector."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.llm import (
    decontamination, licenses, mixing, near_copies, personal_data, piece_encoding, repeated_passages, secrets,
    token_counts, toxicity,
)
from buyerlens.llm.spans import span_list
from buyerlens.llm.storage import shared_path

CONTEXT_TOKENS = 1024  # tokens beyond which a document does not fit one training sequence
# Shares of the token total that a training mix is fitted to.
DOMAIN_TARGETS = {"good": 0.80, "poor": 0.15, "toxic": 0.05}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out to measure it."""
    docs, labels = (_table(spark, data_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(docs.where(~held_out), labels.where(~held_out))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def tokenizer_definition() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document by the byte-level vocabulary, starting from an empty cache."""
    counts = token_counts.token_counts(_table(spark, data_dir, "documents"), tokenizer_definition(),
                                       shared_path(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, and which items."""
    hits = decontamination.benchmark_hits(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    found = personal_data.personal_data(_table(spark, data_dir, "documents"))
    counts = [F.size(F.filter("confirmed", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
              for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("confirmed")), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans and how many look live."""
    found = secrets.leaked_secrets(_table(spark, data_dir, "documents"))
    counts = [F.size(F.filter("confirmed", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
              for k in secrets.KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("confirmed")), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"), F.size("live").cast("long").alias("n_live"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or quotes."""
    found = licenses.license_mentions(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                        F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
                        F.array_join("phrase_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_copies.near_copies(_table(spark, data_dir, "documents"), shingle_words=2)


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that repeat an earlier passage of 100 bytes or more."""
    return repeated_passages.repeated_passages(_table(spark, data_dir, "documents"))


def labelled_domains(labels: DataFrame) -> DataFrame:
    """The domain of each labelled document: toxic, or good or poor by its quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain"))


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate at which each document enters a training mix with set shares of good, poor and toxic text."""
    return mixing.mixing_rates(_table(spark, data_dir, "documents"),
                               labelled_domains(_table(spark, data_dir, "labels")), DOMAIN_TARGETS,
                               tokenizer_json=tokenizer_definition()).drop("digest")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they decode to."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    encoded = piece_encoding.encode_pieces(_table(spark, data_dir, "documents").select("doc_id", "text"), model)
    ids = F.array_join(F.col("tokens").cast("array<string>"), " ")
    digests = encoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                             F.sha2(ids, 256).alias("ids_sha256"), "tokens")
    return piece_encoding.decode_pieces(digests, model).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
