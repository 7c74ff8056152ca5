"""Training rows for customer models: what was known of each customer at every quarter's end, and what came next.

All features and the label look back or ahead by whole quarters, so purchase
days are first reduced to one row per customer and quarter, and windows by
customer hold at most as many rows as the history has quarters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyerlens.functions.money import USD
from buyerlens.session import materialize

SNAPSHOT_COLUMNS = ["customerkey", "snapshot", "days_since_last_purchase", "purchase_days", "revenue",
                    "revenue_last_year", "bought_next_6_months"]


def _quarter(day: Column) -> Column:
    """Quarters since year 0, so that consecutive quarters have consecutive numbers."""
    return F.year(day) * 4 + F.quarter(day) - 1


def _quarter_end(quarter: Column) -> Column:
    return F.last_day(F.make_date(F.floor(quarter / 4).cast("int"), quarter % 4 * 3 + 3, F.lit(1)))


def feature_snapshots(cohort: DataFrame) -> DataFrame:
    """One row per customer and quarter's end from their first purchase to the latest order day.

    Later purchases change nothing but the label, which is null while its six
    months are not over.
    """
    bought = materialize(cohort.groupBy("customerkey", _quarter(F.col("orderdate")).alias("quarter")).agg(
        F.max("orderdate").alias("last_day"), F.count(F.lit(1)).alias("days"),
        F.sum("total_net_revenue").alias("revenue")))
    latest = bought.agg(F.max("last_day")).scalar()
    over = _quarter(F.date_add(latest, 1)) - 1  # the last quarter that is over
    customer = Window.partitionBy("customerkey").orderBy("quarter")
    until = F.coalesce(F.lead("quarter").over(customer) - 1, over)
    # Quarters without a purchase follow the purchase before them.
    filled = (bought.where(F.col("quarter") <= over).withColumn("until", until)
              .withColumn("at", F.explode(F.sequence("quarter", "until")))
              .withColumn("new", F.col("at") == F.col("quarter")).drop("quarter").withColumnRenamed("at", "quarter"))
    so_far, year, ahead = customer.rowsBetween(Window.unboundedPreceding, 0), customer.rowsBetween(-3, 0), \
        customer.rowsBetween(1, 2)
    revenue = F.when(F.col("new"), F.col("revenue"))
    snapshot = _quarter_end(F.col("quarter"))

    def total(window) -> Column:
        return F.coalesce(F.sum(revenue).over(window), F.lit(0)).cast(USD)

    return filled.select(
        "customerkey", snapshot.alias("snapshot"), F.datediff(snapshot, "last_day").alias("days_since_last_purchase"),
        F.sum(F.when(F.col("new"), F.col("days"))).over(so_far).alias("purchase_days"),
        total(so_far).alias("revenue"), total(year).alias("revenue_last_year"),
        F.when(F.col("quarter") + 2 <= over, F.coalesce(F.max("new").over(ahead), F.lit(False)))
        .alias("bought_next_6_months"))
