"""Incremental maintenance of the stored cohort table from copies loaded after an instant.

Instead of rebuilding the cohort table from every copy, a merge touches only
what the new copies can change:

1. ``D`` = the customer-days the new copies point at, plus the days of the
   copies they supersede (the current copies as of the last merge).
2. Every line whose current copy could lie in ``D`` has some copy in ``D``,
   so the candidate lines are the keys of copies in ``D`` plus the new keys.
   Only the copies of those lines are deduplicated and re-aggregated.
3. The stored table is bucketed by customer; the buckets of the customers in
   ``D`` are rewritten with their kept days, the recomputed days of ``D`` and
   recomputed first purchase dates and cohort years.

Days are recomputed from lines, never patched by deltas, so a rerun with the
same instant, or a rerun after a stop part-way through, writes the same rows.
The highest ``loaded_at`` merged is recorded next to the table and is the
default starting instant of the next merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from buyerlens.operators.cohorts import COHORT_COLUMNS, attach_demographics, customer_days, with_first_purchase
from buyerlens.session import materialize
from buyerlens.sources import tables
from buyerlens.sources.ingest import LINE_KEY, clean_current, latest_copies
from buyerlens.streaming.store import BUCKET, DEFAULT_BUCKETS, bucket_of, overwrite_partitions, read_or_empty

DAY_KEY = ["customerkey", "orderdate"]
_STATE = StructType([StructField("merged_through", TimestampType())])


def _cohort_schema(spark: SparkSession) -> StructType:
    sample = spark.createDataFrame([], "customerkey bigint, orderdate date, total_net_revenue decimal(38,6), "
                                       "num_orders bigint, countryfull string, age int, givenname string, "
                                       "surname string, first_purchase_date date, cohort_year int, _bucket int")
    return sample.schema


def read_cohort_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored cohort table (cohort columns only)."""
    return (read_or_empty(spark, path, _cohort_schema(spark))
            .where(F.col("customerkey").isNotNull()).select(*COHORT_COLUMNS))


def write_cohort_store(cohort: DataFrame, path: str, merged_through: dt.datetime | None,
                       buckets: int = DEFAULT_BUCKETS) -> None:
    """Store a cohort table bucketed by customer, with the instant it covers."""
    stored = cohort.select(*COHORT_COLUMNS).withColumn(BUCKET, bucket_of("customerkey", buckets=buckets))
    overwrite_partitions(stored, path, BUCKET, list(range(buckets)), "customerkey")
    _record(cohort.sparkSession, path, merged_through)


def _record(spark: SparkSession, path: str, merged_through: dt.datetime | None) -> None:
    spark.createDataFrame([(merged_through,)], _STATE).coalesce(1).write.mode("overwrite").parquet(
        f"{path}_state")


def merged_through(spark: SparkSession, path: str) -> dt.datetime | None:
    """Highest ``loaded_at`` already merged into the stored table."""
    row = read_or_empty(spark, f"{path}_state", _STATE).first()
    return None if row is None else row[0]


def merge_copies(order_lines: DataFrame, shoppers: DataFrame, path: str, since: dt.datetime | None = None,
                 buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge copies loaded after ``since`` (default: the recorded instant) into the stored table."""
    spark = order_lines.sparkSession
    if since is None:
        since = merged_through(spark, path)
    new = order_lines if since is None else order_lines.where(F.col("loaded_at") > F.lit(since))
    new = materialize(new)
    top = new.agg(F.max("loaded_at")).first()[0]
    if top is None:
        return read_cohort_store(spark, path)
    new_keys = new.select(*LINE_KEY).distinct()
    before = order_lines.where(F.col("loaded_at") <= F.lit(since)) if since is not None else None

    day_sources = [new.select(*DAY_KEY)]
    if before is not None:
        superseded = latest_copies(before.join(new_keys, LINE_KEY, "left_semi"))
        day_sources.append(superseded.select(*DAY_KEY))
    days = day_sources[0]
    for extra in day_sources[1:]:
        days = days.unionByName(extra)
    days = materialize(days.where(F.col("customerkey").isNotNull() & F.col("orderdate").isNotNull()).distinct())

    candidates = (order_lines.join(days, DAY_KEY, "left_semi").select(*LINE_KEY)
                  .unionByName(new_keys).distinct())
    current = clean_current(latest_copies(order_lines.join(candidates, LINE_KEY, "left_semi")))
    fresh = customer_days(current).join(days, DAY_KEY, "left_semi")

    touched = [r[0] for r in days.select(bucket_of("customerkey", buckets=buckets).alias("b")).distinct().collect()]
    stored = (read_or_empty(spark, path, _cohort_schema(spark))
              .where(F.col("customerkey").isNotNull() & F.col(BUCKET).isin(touched)))
    kept = stored.join(days, DAY_KEY, "left_anti").select(*DAY_KEY, "total_net_revenue", "num_orders")
    rebuilt = attach_demographics(with_first_purchase(kept.unionByName(fresh)), shoppers).select(*COHORT_COLUMNS)
    rebuilt = materialize(rebuilt.withColumn(BUCKET, bucket_of("customerkey", buckets=buckets)))
    overwrite_partitions(rebuilt, path, BUCKET, touched, "customerkey")
    _record(spark, path, max(top, since) if since is not None else top)
    return read_cohort_store(spark, path)


def incremental_cohort_merge(spark: SparkSession, data_dir: str, store_path: str,
                             since: dt.datetime | None = None) -> DataFrame:
    """Merge the copies of ``order_lines`` loaded after ``since`` into the cohort table at ``store_path``."""
    return merge_copies(tables.order_lines(spark, data_dir), tables.shoppers(spark, data_dir), store_path, since)
