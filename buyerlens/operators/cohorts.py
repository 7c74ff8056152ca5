"""The customer-day cohort table.

One row per customer and purchase day: USD revenue, number of lines, the
customer's demographics, first purchase date and cohort year.  Every customer
report reads it.

Lines are aggregated to customer-days *before* anything is partitioned by
customer: the partial aggregation runs map-side, and the shuffle key
``(customerkey, orderdate)`` spreads even a customer with a third of all lines
over every day they bought.  The per-customer window that finds the first
purchase then sees at most one row per day for any customer, and the join
with the (large, growing) shopper dimension reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEMOGRAPHICS = ["countryfull", "age", "givenname", "surname"]
DAILY_COLUMNS = ["customerkey", "orderdate", "total_net_revenue", "num_orders", *DEMOGRAPHICS]
COHORT_COLUMNS = [*DAILY_COLUMNS, "first_purchase_date", "cohort_year"]


def customer_days(current: DataFrame) -> DataFrame:
    """USD revenue (nulls ignored) and line count per ``(customerkey, orderdate)``."""
    return current.groupBy("customerkey", "orderdate").agg(
        F.sum("usd_amount").alias("total_net_revenue"),
        F.count(F.lit(1)).alias("num_orders"),
    )


def with_first_purchase(days: DataFrame) -> DataFrame:
    """Append each customer's earliest purchase day and its calendar year."""
    customer = Window.partitionBy("customerkey")
    return (days.withColumn("first_purchase_date", F.min("orderdate").over(customer))
            .withColumn("cohort_year", F.year("first_purchase_date")))


def attach_demographics(days: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Left join the shopper columns as stored; unknown customers get nulls."""
    dims = shoppers.select("customerkey", *DEMOGRAPHICS)
    return days.join(dims, "customerkey", "left")


def customer_daily_revenue(current: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Customer-days with demographics, without cohort columns."""
    return attach_demographics(customer_days(current), shoppers).select(*DAILY_COLUMNS)


def cohort_table(current: DataFrame, shoppers: DataFrame | None = None) -> DataFrame:
    """The cohort table; without ``shoppers`` the demographic join is skipped.

    Reports that never read demographics pass no shoppers, so they do not pay
    for a join whose columns would be pruned anyway.
    """
    days = with_first_purchase(customer_days(current))
    if shoppers is None:
        return days
    return attach_demographics(days, shoppers).select(*COHORT_COLUMNS)
