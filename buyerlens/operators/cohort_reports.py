"""Cohort and repeat-purchase reports over the customer-day cohort table.

Every per-customer step works on customer-days, so the largest group any
window sees is one customer's purchase days (bounded by the calendar), even
for an account that places a large share of all orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerlens.functions.dates import month_start, months_apart, shift_months
from buyerlens.functions.money import ratio


def with_cohort_month(cohort: DataFrame) -> DataFrame:
    """Add ``cohort_month`` (month of first purchase) and ``month_offset`` of each day."""
    cohort_month = month_start(F.col("first_purchase_date"))
    return (cohort.withColumn("cohort_month", cohort_month)
            .withColumn("month_offset", months_apart(F.col("cohort_month"), F.col("orderdate")).cast("int")))


def retention_matrix(cohort: DataFrame) -> DataFrame:
    """Share of each monthly cohort buying in each later month (offset 0 is always 1)."""
    active = (with_cohort_month(cohort).select("cohort_month", "month_offset", "customerkey").distinct()
              .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers")))
    # Every customer buys in their first month, so offset 0 counts the whole cohort.
    per_cohort = Window.partitionBy("cohort_month")  # one row per month offset
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(per_cohort)
    return (active.withColumn("cohort_size", size)
            .withColumn("retention", ratio(F.col("active_customers"), F.col("cohort_size"))))


def revenue_by_order_year(cohort: DataFrame) -> DataFrame:
    """Revenue and buying customers of each cohort year in each calendar year."""
    per_customer = cohort.groupBy("cohort_year", F.year("orderdate").alias("order_year"), "customerkey").agg(
        F.sum("total_net_revenue").alias("revenue"))
    return per_customer.groupBy("cohort_year", "order_year").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue"))


def cumulative_ltv(cohort: DataFrame) -> DataFrame:
    """Cumulative revenue per customer of each monthly cohort, by months since acquisition.

    Every cohort gets every offset up to the latest month with sales, with or
    without purchases, so the curves can be compared side by side.
    """
    days = with_cohort_month(cohort)
    latest = month_start(days.agg(F.max("orderdate")).scalar())
    sizes = days.groupBy("cohort_month").agg(F.count_distinct("customerkey").alias("cohort_size"))
    grid = sizes.select("cohort_month", "cohort_size", F.explode(
        F.sequence(F.lit(0), months_apart(F.col("cohort_month"), latest).cast("int"))).alias("month_offset"))
    revenue = days.groupBy("cohort_month", "month_offset").agg(F.sum("total_net_revenue").alias("revenue"))
    zero = F.lit(0).cast(cohort.schema["total_net_revenue"].dataType)
    running = (Window.partitionBy("cohort_month").orderBy("month_offset")  # one row per month offset
               .rowsBetween(Window.unboundedPreceding, 0))
    filled = grid.join(revenue, ["cohort_month", "month_offset"], "left")
    cumulative = F.coalesce(F.sum("revenue").over(running), zero)
    return filled.select(
        "cohort_month", "month_offset", "cohort_size",
        cumulative.cast(cohort.schema["total_net_revenue"].dataType).alias("cumulative_revenue"),
    ).withColumn("revenue_per_customer", ratio(F.col("cumulative_revenue"), F.col("cohort_size")))


def repeat_rate(cohort: DataFrame) -> DataFrame:
    """Share of each cohort year's customers with two or more purchase days."""
    per_customer = cohort.groupBy("customerkey", "cohort_year").agg(F.count(F.lit(1)).alias("days"))
    return per_customer.groupBy("cohort_year").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("days") >= 2, F.lit(1))).alias("repeat_customers"),
    ).withColumn("repeat_rate", ratio(F.col("repeat_customers"), F.col("customers")))


def second_purchase_gap(cohort: DataFrame) -> DataFrame:
    """Days from the first to the second purchase day, for customers who came back.

    The second day is the earliest day after the first one: a plain
    aggregate, so no per-customer sort is needed.
    """
    per_customer = cohort.groupBy("customerkey").agg(
        F.min("cohort_year").alias("cohort_year"),
        F.min("orderdate").alias("first_purchase_date"),
        F.min(F.when(F.col("orderdate") > F.col("first_purchase_date"), F.col("orderdate")))
        .alias("second_purchase_date"),
    )
    return (per_customer.where(F.col("second_purchase_date").isNotNull())
            .withColumn("gap_days", F.datediff("second_purchase_date", "first_purchase_date")))


def interpurchase_gaps(cohort: DataFrame) -> DataFrame:
    """Mean and longest gap between consecutive purchase days per returning customer."""
    by_day = Window.partitionBy("customerkey").orderBy("orderdate")  # one row per purchase day
    gaps = cohort.select("customerkey", "orderdate",
                         F.datediff("orderdate", F.lag("orderdate").over(by_day)).alias("gap"))
    per_customer = gaps.groupBy("customerkey").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.min("orderdate").alias("first_day"),
        F.max("orderdate").alias("last_day"),
        F.max("gap").alias("max_gap_days"),
    ).where(F.col("purchase_days") >= 2)
    mean = F.datediff("last_day", "first_day").cast("double") / (F.col("purchase_days") - 1).cast("double")
    return per_customer.select("customerkey", "purchase_days", mean.alias("mean_gap_days"), "max_gap_days")


def reactivations(cohort: DataFrame, months: int = 6) -> DataFrame:
    """Per month, customers buying again after ``months`` calendar months without a purchase."""
    by_day = Window.partitionBy("customerkey").orderBy("orderdate")  # one row per purchase day
    flagged = cohort.select(
        "customerkey", "orderdate", "total_net_revenue",
        F.lag("orderdate").over(by_day).alias("previous_day"))
    back = flagged.where(F.col("orderdate") >= shift_months(F.col("previous_day"), months))
    per_customer = back.groupBy(month_start(F.col("orderdate")).alias("month"), "customerkey").agg(
        F.count(F.lit(1)).alias("days"), F.sum("total_net_revenue").alias("revenue"))
    return per_customer.groupBy("month").agg(
        F.count(F.lit(1)).alias("reactivated_customers"),
        F.sum("days").alias("reactivation_days"),
        F.sum("revenue").alias("reactivation_revenue"),
    )


def revenue_by_country_month(cohort: DataFrame, countries: DataFrame) -> DataFrame:
    """Monthly revenue and buying customers per cleaned customer country.

    Days are reduced to customer-months before the join with the (large)
    customer dimension, so the join carries one row per customer and month.
    """
    per_customer = cohort.groupBy(month_start(F.col("orderdate")).alias("month"), "customerkey").agg(
        F.sum("total_net_revenue").alias("revenue"))
    joined = per_customer.join(countries, "customerkey", "left")
    return joined.groupBy("month", "country").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue"))


def new_customers_by_country_month(cohort: DataFrame, countries: DataFrame) -> DataFrame:
    """Newly acquired customers per first month and country, with their first-month revenue."""
    first_month = month_start(F.col("first_purchase_date"))
    in_first_month = cohort.where(month_start(F.col("orderdate")) == first_month)
    per_customer = in_first_month.groupBy("customerkey", first_month.alias("first_month")).agg(
        F.sum("total_net_revenue").alias("revenue"))
    joined = per_customer.join(countries, "customerkey", "left")
    return joined.groupBy("first_month", "country").agg(
        F.count(F.lit(1)).alias("new_customers"), F.sum("revenue").alias("first_month_revenue"))


def repeat_survival(cohort: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate, per cohort year, of not having bought again by days since the first purchase.

    Customers without a second purchase day are observed until the latest order
    day.  Customers are counted per cohort year and gap, or first day where
    there is no gap, so the windows hold a few rows per calendar day.
    """
    per_customer = cohort.groupBy("customerkey").agg(
        F.min("cohort_year").alias("cohort_year"), F.min("first_purchase_date").alias("first_day"),
        F.min(F.when(F.col("orderdate") > F.col("first_purchase_date"), F.col("orderdate"))).alias("second_day"),
        F.max("orderdate").alias("last_day"))
    gap = F.datediff("second_day", "first_day")
    counts = per_customer.groupBy(
        "cohort_year", gap.alias("gap"), F.when(gap.isNull(), F.col("first_day")).alias("waiting_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.max("last_day").alias("last_day"))
    latest = F.max("last_day").over(Window.partitionBy())
    by_days = (counts.withColumn("days", F.coalesce("gap", F.datediff(latest, "waiting_since")))
               .groupBy("cohort_year", "days").agg(
                   F.sum("customers").alias("customers"),
                   F.sum(F.when(F.col("gap").isNotNull(), F.col("customers"))).alias("returned")))
    year = Window.partitionBy("cohort_year")
    at_risk = by_days.withColumn("at_risk", F.sum("customers").over(year.orderBy(F.desc("days")))).where("returned > 0")
    stayed_away = F.product(1 - ratio(F.col("returned"), F.col("at_risk")))
    return at_risk.select("cohort_year", "days", "at_risk", "returned",
                          stayed_away.over(year.orderBy("days")).alias("not_returned_share"))
