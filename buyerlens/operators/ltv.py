"""Lifetime value: per-customer revenue, exact quartiles, tiers and reports over them.

LTV is historical USD revenue, not profit and not a forecast.  Quartiles,
deciles and top shares are exact: they come from distributed order statistics
(:mod:`buyerlens.functions.ranking`), never from a single-task global sort.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from buyerlens.functions import ranking
from buyerlens.functions.money import USD, ratio

LOW, MID, HIGH = "1 - Low-Value", "2 - Mid-Value", "3 - High-Value"
QUARTILE = DecimalType(38, 8)


def customer_ltv(cohort: DataFrame) -> DataFrame:
    """Lifetime USD revenue per customer (null when all their revenue is null)."""
    return cohort.groupBy("customerkey").agg(F.sum("total_net_revenue").alias("total_ltv"))


def quartile_values(ltv: DataFrame, lower: float = 0.25, upper: float = 0.75,
                    rows_per_block: int = ranking.DEFAULT_ROWS_PER_BLOCK) -> tuple[Decimal | None, Decimal | None]:
    """Exact interpolated ``lower`` and ``upper`` percentiles of the non-null LTVs."""
    q1, q3 = ranking.percentile_cont(ltv, "total_ltv", [lower, upper], tiebreak="customerkey",
                                     rows_per_block=rows_per_block)
    return q1, q3


def ltv_quartiles(ltv: DataFrame, rows_per_block: int = ranking.DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """One row ``q1, q3``; both null when no customer has a non-null LTV."""
    q1, q3 = quartile_values(ltv, rows_per_block=rows_per_block)
    return ltv.sparkSession.createDataFrame([(q1, q3)], "q1 decimal(38,8), q3 decimal(38,8)")


def tier(total_ltv, q1, q3):
    """Low below q1, Mid from q1 to q3 (both included), High otherwise (null LTV included)."""
    # With as many decimals as the quartiles have: comparing two precisions would round them to the lower.
    total_ltv = total_ltv.cast(QUARTILE)
    return (F.when(total_ltv < q1, F.lit(LOW))
            .when(total_ltv.between(q1, q3), F.lit(MID))
            .otherwise(F.lit(HIGH)))


def ltv_tiers(ltv: DataFrame, q1: Decimal | None, q3: Decimal | None) -> DataFrame:
    """Each customer's LTV tier against the given quartiles."""
    lo = F.lit(q1).cast(QUARTILE)
    hi = F.lit(q3).cast(QUARTILE)
    return ltv.select("customerkey", "total_ltv", tier(F.col("total_ltv"), lo, hi).alias("customer_segment"))


def ltv_tier_summary(tiers: DataFrame) -> DataFrame:
    """Revenue, share of all revenue (a fraction), size and mean LTV per tier."""
    per_tier = tiers.groupBy("customer_segment").agg(
        F.sum("total_ltv").alias("total_ltv"),
        F.count(F.lit(1)).alias("customer_count"),
    )
    everyone = Window.partitionBy()  # at most three rows
    return per_tier.select(
        "customer_segment", "total_ltv",
        ratio(F.col("total_ltv"), F.sum("total_ltv").over(everyone)).alias("ltv_percentage"),
        "customer_count",
        ratio(F.col("total_ltv"), F.col("customer_count")).alias("avg_ltv"),
    )


def ltv_tier_by_cohort(tiers: DataFrame, cohort_years: DataFrame) -> DataFrame:
    """Customers, LTV and share of the cohort per (cohort year, tier)."""
    joined = tiers.join(cohort_years, "customerkey")
    grouped = joined.groupBy("cohort_year", "customer_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_ltv").alias("total_ltv"))
    cohort_total = F.sum("customers").over(Window.partitionBy("cohort_year"))  # three tiers per year
    return grouped.select("cohort_year", "customer_segment", "customers", "total_ltv",
                          ratio(F.col("customers"), cohort_total).alias("share_of_cohort"))


def ltv_deciles(ltv: DataFrame, rows_per_block: int = ranking.DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Ten equal-count LTV buckets (nulls last, ties by customer key) and their ranges."""
    zero = F.lit(0).cast(ltv.schema["total_ltv"].dataType)
    order = [*ranking.nulls_last(F.col("total_ltv"), zero), F.col("customerkey")]
    bucketed = ranking.add_ntile(ltv, 10, order, "decile", rows_per_block=rows_per_block)
    return bucketed.groupBy("decile").agg(
        F.count(F.lit(1)).alias("customers"),
        F.min("total_ltv").alias("min_ltv"),
        F.max("total_ltv").alias("max_ltv"),
        F.sum("total_ltv").alias("total_ltv"),
    )


def top_customers(ltv: DataFrame, shoppers: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` highest LTVs (ties by customer key) with the customer's country as stored.

    ``orderBy(...).limit(n)`` runs as a per-partition top-n and a merge of
    ``n`` rows per partition, so no task sorts the whole table.
    """
    top = (ltv.where(F.col("total_ltv").isNotNull())
           .orderBy(F.col("total_ltv").desc(), F.col("customerkey").asc())
           .limit(n))
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("total_ltv").desc(), F.col("customerkey").asc())).cast("int"))
    return (ranked.join(shoppers.select("customerkey", "countryfull"), "customerkey", "left")
            .select("rank", "customerkey", "total_ltv", "countryfull"))


def revenue_concentration(ltv: DataFrame, top_pcts: tuple[int, ...] = (1, 5, 10, 25, 50),
                          rows_per_block: int = ranking.DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Share of all revenue from the top p percent of customers by LTV.

    The k-th largest LTV ``v`` is an exact order statistic; the top-k sum is
    the sum of values above ``v`` plus ``v`` for each remaining place, which
    does not depend on how ties are ordered.  One aggregation pass computes
    all thresholds together.
    """
    present = ltv.where(F.col("total_ltv").isNotNull())
    n = present.count()
    spark = ltv.sparkSession
    schema = "top_pct int, customers bigint, top_revenue decimal(38,6), revenue_share double"
    if n == 0:
        return spark.createDataFrame([(p, 0, None, None) for p in top_pcts], schema)
    ks = {p: math.ceil(p * n / 100) for p in top_pcts}
    key = ranking.order_key(F.col("total_ltv"), F.col("customerkey"))
    stats = ranking.order_statistics(present, key, [n - k + 1 for k in ks.values()], total=n,
                                     rows_per_block=rows_per_block)
    value_type = ltv.schema["total_ltv"].dataType
    aggs = [F.sum("total_ltv").alias("all_revenue")]
    for p, k in ks.items():
        v = F.lit(stats[n - k + 1][0]).cast(value_type)
        above = F.col("total_ltv") > v
        aggs.append(F.sum(F.when(above, F.col("total_ltv"))).alias(f"above_{p}"))
        aggs.append(F.count(F.when(above, F.lit(1))).alias(f"n_above_{p}"))
    sums = present.agg(*aggs)
    rows = []
    for p, k in ks.items():
        v = F.lit(stats[n - k + 1][0]).cast(value_type)
        top = (F.coalesce(F.col(f"above_{p}"), F.lit(0).cast(value_type))
               + (F.lit(k) - F.col(f"n_above_{p}")).cast(DecimalType(20, 0)) * v).cast(DecimalType(38, 6))
        rows.append(F.struct(F.lit(p).alias("top_pct"), F.lit(k).cast("bigint").alias("customers"),
                             top.alias("top_revenue"),
                             ratio(top, F.col("all_revenue")).alias("revenue_share")))
    return sums.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


AGE_BANDS = [(None, 25, "under 25"), (25, 35, "25-34"), (35, 45, "35-44"),
             (45, 55, "45-54"), (55, 65, "55-64"), (65, None, "65+")]


def age_band(age) -> F.Column:
    """Age band label; 'unknown' for a null age or an unknown customer."""
    expr = None
    for lo, hi, label in AGE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (age >= lo)
        if hi is not None:
            cond = cond & (age < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(age.isNull(), F.lit("unknown")).otherwise(expr)


def age_band_revenue(ltv: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Buying customers, revenue and mean LTV per age band."""
    banded = (ltv.join(shoppers.select("customerkey", "age"), "customerkey", "left")
              .withColumn("age_band", age_band(F.col("age"))))
    grouped = banded.groupBy("age_band").agg(F.count(F.lit(1)).alias("customers"),
                                             F.sum("total_ltv").alias("revenue"))
    return grouped.withColumn("avg_ltv", ratio(F.col("revenue"), F.col("customers")))


def ltv_and_first_category(current: DataFrame, products: DataFrame) -> DataFrame:
    """Lifetime value of each customer and the category they spent most on during their first purchase day.

    Ties go to the smaller name; without a line of a known category on that day
    the category is null.  Lines become customer-day-categories first, whose
    least (day, has no category, -spent, name) is the first category.
    """
    spent = (current.join(products.select("productkey", "categoryname"), "productkey", "left")
             .groupBy("customerkey", "orderdate", "categoryname").agg(F.sum("usd_amount").alias("revenue")))
    least = F.min(F.struct("orderdate", F.isnull("categoryname").alias("unnamed"),
                           (-F.coalesce("revenue", F.lit(0))).alias("unspent"), "categoryname"))
    return spent.groupBy("customerkey").agg(
        F.sum("revenue").cast(USD).alias("total_ltv"), least["categoryname"].alias("first_category"))


def tiers_by_first_category(customers: DataFrame, q1: Decimal | None, q3: Decimal | None) -> DataFrame:
    """Customers, LTV and share of the category per (first category, LTV tier)."""
    label = tier(F.col("total_ltv"), F.lit(q1).cast(QUARTILE), F.lit(q3).cast(QUARTILE))
    grouped = customers.groupBy("first_category", label.alias("customer_segment")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_ltv").cast(USD).alias("total_ltv"))
    everyone = F.sum("customers").over(Window.partitionBy("first_category"))  # three tiers per category
    return grouped.withColumn("share_of_category", ratio(F.col("customers"), everyone))
