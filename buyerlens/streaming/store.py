"""Bucketed Parquet tables of which single buckets are replaced."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "_bucket"
# Choose the bucket count so one bucket of the store is about one file's
# worth of data (around 1 GB); each bucket is written by a single task.
DEFAULT_BUCKETS = 16


def bucket_of(*cols: str, buckets: int = DEFAULT_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame with ``schema`` before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str, touched: list[int],
                         sort_col: str | None = None) -> None:
    """Replace exactly the ``touched`` partitions with the rows of ``df``.

    Dynamic partition overwrite only replaces partitions that receive rows,
    so each touched partition also gets one marker row (all other columns
    null); readers drop rows whose key is null.  A partition whose rows all
    disappeared is thereby emptied instead of keeping stale rows.
    """
    spark = df.sparkSession
    markers = spark.createDataFrame([(b,) for b in touched], f"{partition_col} int")
    out = df.unionByName(markers, allowMissingColumns=True).repartition(partition_col)
    if sort_col:
        out = out.sortWithinPartitions(partition_col, sort_col)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
