"""Monthly revenue and customer trends.

Distinct customers per month are counted by first reducing the cohort table to
one row per customer-month (a partial aggregate on both keys), then counting
rows per month, which avoids the row-multiplying expansion Spark uses for
several distinct aggregates.  The month-level frames that follow hold one row
per calendar month, so the un-partitioned windows over them are bounded by the
length of the history, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerlens.functions.dates import month_start
from buyerlens.functions.money import ratio


def monthly_trends(cohort: DataFrame) -> DataFrame:
    """Revenue, distinct customers and revenue per customer per month with sales."""
    per_customer = cohort.groupBy(month_start(F.col("orderdate")).alias("month_of_year"), "customerkey").agg(
        F.sum("total_net_revenue").alias("revenue"))
    monthly = per_customer.groupBy("month_of_year").agg(
        F.sum("revenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_number_of_customers"),
    )
    return monthly.withColumn(
        "avg_revenue_per_customer", ratio(F.col("total_revenue"), F.col("total_number_of_customers")))


def rolling_averages(monthly: DataFrame, preceding: int = 1, following: int = 1) -> DataFrame:
    """Centred moving averages over the months that exist (empty months are skipped).

    Revenue and customers average the frame's exact sum divided by its number of
    values (a month whose revenue is null has none); revenue per customer is the plain mean of the monthly ratios.
    """
    frame = Window.orderBy("month_of_year").rowsBetween(-preceding, following)
    rows, priced = (F.count(c).over(frame) for c in (F.lit(1), F.col("total_revenue")))
    return monthly.select(
        "month_of_year",
        "total_revenue",
        F.try_divide(F.sum("total_revenue").over(frame).cast("double"), priced).alias("rolling_avg_revenue"),
        (F.sum("total_number_of_customers").over(frame).cast("double") / rows).alias("rolling_avg_customers"),
        F.avg("avg_revenue_per_customer").over(frame).alias("rolling_avg_customer_revenue"),
    )


def year_over_year(monthly: DataFrame) -> DataFrame:
    """Each month against the same month one year earlier (null when that month had no sales)."""
    prev = monthly.select(
        F.add_months("month_of_year", 12).alias("month_of_year"),
        F.col("total_revenue").alias("prev_revenue"),
        F.col("total_number_of_customers").alias("prev_customers"),
    )
    joined = monthly.join(prev, "month_of_year", "left")

    def growth(cur: str, before: str):
        return F.when(F.col(before) != 0, F.col(cur).cast("double") / F.col(before).cast("double") - 1)

    return joined.select(
        "month_of_year", "total_revenue", "prev_revenue",
        growth("total_revenue", "prev_revenue").alias("revenue_growth"),
        "total_number_of_customers", "prev_customers",
        growth("total_number_of_customers", "prev_customers").alias("customer_growth"),
    )
