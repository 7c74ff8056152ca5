"""Turns raw documents into a training corpus, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.llm.decontamination import without_passages
from buyerlens.llm.mixing import mixing_rates
from buyerlens.llm.near_copies import near_copies
from buyerlens.llm.queries import labelled_domains, tokenizer_definition
from buyerlens.llm.secrets import without_secrets
from buyerlens.llm.storage import stored
from buyerlens.llm.token_counts import text_digest
from buyerlens.llm.toxicity import fit_toxicity, without_toxic

# Shares of good and poor text in the corpus; toxic documents have left it by then.
TARGETS = {"good": 0.85, "poor": 0.15}


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return without_toxic(docs, fit_toxicity(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group that shares most of its five-word shingles: that of the smallest doc_id.

    Rows are told apart by a stored number of their own, so those without a
    doc_id, or with one that other texts have too, go only if they are copies.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), "rows")
    groups = near_copies(rows.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text"))).select(
        F.col("doc_id").alias("number"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "number"))
    kept = (rows.select("number", "row.doc_id").join(groups, "number").groupBy("component_id")
            .agg(first.alias("first")).select("first.number"))
    return rows.join(kept, "number", "left_semi").select("row.*")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    cut = without_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets that are not widely copied examples."""
    masked = without_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the rate and the whole number of copies at which each document enters the corpus."""
    domains = labelled_domains(spark.read.parquet(f"{data_dir}/labels.parquet"))
    rates = mixing_rates(docs, domains.where("domain != 'toxic'"), TARGETS, tokenizer_json=tokenizer_definition())
    added = rates.select(F.col("doc_id").alias("id"), "digest", F.struct("n_tokens", "rate", "copies").alias("added")
                         ).dropDuplicates(["id", "digest"])
    # In one struct, the documents' columns cannot clash with those that are joined.
    rows = docs.select("doc_id", text_digest().alias("digest"),
                       F.struct(*docs.drop("n_tokens", "rate", "copies").columns).alias("row"))
    return (rows.join(added, F.col("doc_id").eqNullSafe(F.col("id")) & (rows.digest == added.digest))
            .select("row.*", "added.*"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", cut_benchmark_passages),
    ("secrets", mask_secrets),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus")
    return docs
