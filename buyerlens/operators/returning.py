"""New versus returning customers per month.

A purchase day is ``New`` when it falls in the customer's first purchase
month (repeat days in that month included) and ``Returning`` otherwise, so
new + returning = all customers in every month.  The monthly report first
reduces to one row per customer-month, which replaces three distinct counts
(and the row expansion Spark would plan for them) with plain sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from buyerlens.functions.dates import month_start
from buyerlens.functions.money import div_round, round_half_up

NEW, RETURNING = "New", "Returning"


def purchase_types(cohort: DataFrame) -> DataFrame:
    """Label each customer-day New or Returning."""
    order_month = month_start(F.col("orderdate"))
    label = F.when(order_month == month_start(F.col("first_purchase_date")), F.lit(NEW)).otherwise(F.lit(RETURNING))
    return cohort.select("customerkey", "orderdate", order_month.alias("order_month"),
                         "total_net_revenue", label.alias("customer_type"))


def new_vs_returning(types: DataFrame) -> DataFrame:
    """Monthly new and returning customers and revenue, rounded half away from zero."""
    per_customer = types.groupBy(F.col("order_month").alias("month"), "customerkey").agg(
        F.max(F.col("customer_type") == NEW).alias("is_new"), F.sum("total_net_revenue").alias("revenue"))
    return split_report(per_customer.withColumn("customers", F.lit(1)))


def split_report(parts: DataFrame) -> DataFrame:
    """The monthly report from any partial counts: ``month``, ``is_new``, ``customers`` and ``revenue``."""
    new, revenue = F.col("is_new"), F.col("revenue")
    zero = F.lit(0).cast(parts.schema["revenue"].dataType)
    monthly = parts.groupBy("month").agg(
        F.sum(F.when(new, F.col("customers")).otherwise(0)).cast("bigint").alias("new_customers"),
        F.sum(F.when(new, 0).otherwise(F.col("customers"))).cast("bigint").alias("returning_customers"),
        F.sum("customers").cast("bigint").alias("total_customers"),
        F.sum(F.when(new, revenue).otherwise(zero)).alias("new_rev"),
        F.sum(F.when(new, zero).otherwise(revenue)).alias("ret_rev"),
        F.sum("revenue").alias("rev"),
    )
    return monthly.select(
        "month", "new_customers", "returning_customers", "total_customers",
        div_round(F.col("returning_customers") * 100, F.col("total_customers"), 1)
        .cast(DecimalType(4, 1)).alias("returning_pct"),
        round_half_up(F.col("new_rev"), 0).alias("new_revenue"),
        round_half_up(F.col("ret_rev"), 0).alias("returning_revenue"),
        round_half_up(F.col("rev"), 0).alias("total_revenue"),
    )
