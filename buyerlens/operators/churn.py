"""Churn: last purchases, Active/Churned status and reports over it.

The cutoff is the anchor date minus six *calendar* months, clamped to the end
of a shorter month.  The default anchor (latest order day) is a scalar
subquery, so no value is pulled to the driver and no join with a one-row
table is needed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyerlens.functions.dates import month_start, shift_months
from buyerlens.functions.money import div_round, ratio

ACTIVE, CHURNED = "Active", "Churned"


def last_purchase(cohort: DataFrame) -> DataFrame:
    """Latest purchase day per customer, with first purchase date and cohort year."""
    return cohort.groupBy("customerkey").agg(
        F.max("orderdate").alias("last_purchase_date"),
        F.min("first_purchase_date").alias("first_purchase_date"),
        F.min("cohort_year").alias("cohort_year"),
    )


def anchor(frame: DataFrame, column: str, as_of: date | None) -> Column:
    """``as_of`` as a literal, or the latest ``column`` of ``frame`` as a scalar subquery."""
    if as_of is not None:
        return F.lit(as_of).cast("date")
    return frame.agg(F.max(column)).scalar()


def churn_status(last: DataFrame, as_of: date | None = None, months: int = 6) -> DataFrame:
    """Active or Churned for customers whose first purchase is strictly before the cutoff."""
    cutoff = shift_months(anchor(last, "last_purchase_date", as_of), -months)
    judged = last.where(F.col("first_purchase_date") < cutoff)
    status = F.when(F.col("last_purchase_date") < cutoff, F.lit(CHURNED)).otherwise(F.lit(ACTIVE))
    return judged.select("customerkey", "last_purchase_date", "cohort_year", status.alias("customer_status"))


def churn_by_cohort(status: DataFrame) -> DataFrame:
    """Count and share (a fraction, 2 places) of each status per cohort year."""
    grouped = status.groupBy("cohort_year", "customer_status").agg(F.count(F.lit(1)).alias("num_customers"))
    total = F.sum("num_customers").over(Window.partitionBy("cohort_year"))  # two rows per year
    return (grouped.withColumn("total_customers", total)
            .withColumn("cohort_percentage",
                        div_round(F.col("num_customers"), F.col("total_customers"), 2).cast("decimal(5,2)")))


def churn_by_country(status: DataFrame, countries: DataFrame) -> DataFrame:
    """Active and churned customers per cleaned customer country, with shares."""
    joined = status.join(countries, "customerkey", "left")
    grouped = joined.groupBy("country", "customer_status").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy("country"))  # two rows per country
    return (grouped.withColumn("total", total)
            .withColumn("share", ratio(F.col("customers"), F.col("total"))))


def churn_rate_series(cohort: DataFrame, months: int = 6) -> DataFrame:
    """Churn rate as reported at the end of every month, from purchases up to that day.

    For each month-end ``as_of`` a customer is eligible when their first
    purchase is before ``cutoff = as_of - months`` and churned when their last
    purchase up to ``as_of`` is also before it.  Because the last purchase up
    to ``as_of`` is before the cutoff exactly when the customer has no purchase
    in ``[cutoff, as_of]``, each purchase day only has to mark the month-ends it
    keeps the customer active for: a bounded range of ``months + 1`` month-ends.
    Counts then come from aggregates, never from a per-customer loop.
    """
    days = cohort.select("customerkey", "orderdate", "first_purchase_date")
    span = days.agg(F.min("orderdate").alias("lo"), F.max("orderdate").alias("hi"))
    month_ends = span.select(F.explode(F.sequence(month_start(F.col("lo")), month_start(F.col("hi")),
                                                  F.expr("INTERVAL 1 MONTH"))).alias("m")) \
        .select(F.last_day("m").alias("as_of"))
    # Eligible customers per month-end: first purchase strictly before the cutoff.
    firsts = days.groupBy("customerkey").agg(F.min("first_purchase_date").alias("first"))
    # A customer is eligible from the first month-end whose cutoff is after `first`.
    eligible_from = firsts.select(
        _first_month_end_with_cutoff_after(F.col("first"), months).alias("as_of"))
    eligible_counts = eligible_from.groupBy("as_of").agg(F.count(F.lit(1)).alias("new_eligible"))
    # Active (non-churned) eligible customers per month-end: purchase day in [cutoff, as_of].
    actives = days.select(
        "customerkey", "first_purchase_date",
        F.explode(_month_ends_covered(F.col("orderdate"), months)).alias("as_of"))
    actives = actives.where(F.col("first_purchase_date") < shift_months(F.col("as_of"), -months))
    active_counts = (actives.select("as_of", "customerkey").distinct()
                     .groupBy("as_of").agg(F.count(F.lit(1)).alias("active")))
    series = (month_ends.join(eligible_counts, "as_of", "left")
              .join(active_counts, "as_of", "left")
              .na.fill(0, ["new_eligible", "active"]))
    running = Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)  # one row per month
    series = series.withColumn("eligible", F.sum("new_eligible").over(running))
    return (series.where(F.col("eligible") > 0)
            .select("as_of", "eligible",
                    (F.col("eligible") - F.col("active")).alias("churned"),
                    ratio(F.col("eligible") - F.col("active"), F.col("eligible")).alias("churn_rate")))


def _first_month_end_with_cutoff_after(first: Column, months: int) -> Column:
    """Earliest month-end ``e`` with ``e - months`` (clamped) strictly after ``first``."""
    candidate = F.last_day(shift_months(first, months))
    return F.when(shift_months(candidate, -months) > first, candidate).otherwise(
        F.last_day(shift_months(first, months + 1)))


def _month_ends_covered(day: Column, months: int) -> Column:
    """Month-ends ``e`` with ``e - months <= day <= e`` (the purchase keeps the customer active)."""
    ends = F.transform(F.sequence(F.lit(0), F.lit(months + 1)),
                       lambda i: F.last_day(F.add_months(day, i)))
    return F.filter(ends, lambda e: shift_months(e, -months) <= day)
