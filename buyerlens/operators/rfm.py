"""RFM: recency, frequency and monetary value, quintile scores and nine segments.

Scores are exact global quintiles (equal-count buckets, the first ``n mod 5``
one larger, ties ordered by customer key).  They are computed with the
distributed order statistics of :mod:`buyerlens.functions.ranking`, so no
task ever holds all customers.  ``monetary`` is scored unrounded and only
then rounded to cents.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from buyerlens.functions import ranking
from buyerlens.functions.dates import month_start
from buyerlens.functions.money import USD, div_round, round_half_up
from buyerlens.operators.churn import anchor
from buyerlens.session import materialize

# Segment rules, tested in this order; the first match wins.  Bounds are
# (minimum, maximum) per score, None meaning unbounded.
SEGMENT_RULES = [
    ("Champions", (4, None), (4, None), (4, None)),
    ("Loyal Customers", (3, None), (3, None), (4, None)),
    ("New Customers", (4, None), (None, 2), (None, None)),
    ("Potential Loyalists", (3, None), (3, None), (None, 3)),
    ("At Risk", (None, 2), (4, None), (4, None)),
    ("Needs Attention", (None, 2), (3, None), (3, None)),
    ("Can't Lose Them", (None, 2), (None, 2), (4, None)),
    ("Lost", (None, 2), (None, 2), (None, 2)),
]
FALLBACK_SEGMENT = "Hibernating"

SCORE_COLUMNS = ["customerkey", "last_purchase_date", "days_since_last_purchase", "frequency",
                 "monetary", "r_score", "f_score", "m_score"]


def rfm_metrics(cohort: DataFrame, as_of: date | None = None) -> DataFrame:
    """Days since last purchase, distinct purchase days and revenue per customer.

    ``as_of`` (default: the latest order day in the cohort table) moves the
    anchor only; it does not filter later sales.  The cohort table has one row
    per customer-day, so counting rows counts distinct purchase days.
    """
    per_customer = cohort.groupBy("customerkey").agg(
        F.max("orderdate").alias("last_purchase_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_net_revenue").alias("monetary"),
    )
    if as_of is None:
        # Read twice: for the latest day of all customers, then for the days since.
        per_customer = materialize(per_customer)
    ref = anchor(per_customer, "last_purchase_date", as_of)
    return per_customer.select(
        "customerkey", "last_purchase_date",
        F.datediff(ref, F.col("last_purchase_date")).alias("days_since_last_purchase"),
        "frequency", "monetary",
    )


def add_scores(metrics: DataFrame, group_by: tuple[str, ...] = (),
               rows_per_block: int = ranking.DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Append r, f and m quintile scores (within ``group_by`` groups when given)."""
    key = F.col("customerkey")
    zero = F.lit(0).cast(metrics.schema["monetary"].dataType)
    orders = {"_r": [F.col("days_since_last_purchase"), key], "f_score": [F.col("frequency"), key],
              "m_score": [*ranking.nulls_last(F.col("monetary"), zero), key]}
    if group_by:
        scored = ranking.add_group_ntiles(metrics, 5, orders, group_by, rows_per_block)
    else:
        scored = metrics
        for name, order_by in orders.items():
            scored = ranking.add_ntile(scored, 5, order_by, name, rows_per_block=rows_per_block)
    return scored.withColumn("r_score", (F.lit(6) - F.col("_r")).cast("int")).drop("_r")


def rfm_scores(metrics: DataFrame, rows_per_block: int = ranking.DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Metrics plus the three scores, with ``monetary`` then rounded to 2 places.

    ``metrics`` is read several times (counts, samples, boundary rows), so pass
    a materialized frame.
    """
    scored = add_scores(metrics, rows_per_block=rows_per_block)
    return scored.withColumn("monetary", round_half_up(F.col("monetary"), 2)).select(*SCORE_COLUMNS)


def _within(score: Column, bounds: tuple[int | None, int | None]) -> Column:
    lo, hi = bounds
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (score >= lo)
    if hi is not None:
        cond = cond & (score <= hi)
    return cond


def segment_of(r: Column, f: Column, m: Column) -> Column:
    """Named segment of a score triple: the first matching rule, else Hibernating."""
    expr = None
    for name, rb, fb, mb in SEGMENT_RULES:
        cond = _within(r, rb) & _within(f, fb) & _within(m, mb)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(FALLBACK_SEGMENT))


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Scores plus ``rfm_avg`` (mean score, 2 places) and the segment name."""
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return scores.withColumns({
        "rfm_avg": div_round(r + f + m, F.lit(3), 2).cast(DecimalType(4, 2)),
        "segment": segment_of(r, f, m),
    })


def rfm_summary(segments: DataFrame) -> DataFrame:
    """Size, share, revenue and averages per segment, rounded half away from zero."""
    grouped = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("monetary").alias("revenue"),
        F.count("monetary").alias("priced"),
        F.sum("days_since_last_purchase").alias("days"),
        F.sum("frequency").alias("purchases"),
    )
    everyone = F.sum("customer_count").over(Window.partitionBy())  # at most nine rows
    count = F.col("customer_count")
    return grouped.select(
        "segment", "customer_count",
        div_round(count * 100, everyone, 1).cast(DecimalType(4, 1)).alias("pct_of_customers"),
        round_half_up(F.col("revenue"), 0).alias("total_revenue"),
        F.when(F.col("priced") > 0, div_round(F.col("revenue"), F.col("priced"), 0)).alias("avg_ltv"),
        div_round(F.col("days"), count, 0).cast(DecimalType(10, 0)).alias("avg_days_since_purchase"),
        div_round(F.col("purchases"), count, 1).cast(DecimalType(10, 1)).alias("avg_purchase_frequency"),
    )


def score_grid(segments: DataFrame) -> DataFrame:
    """Customers and revenue per score triple, with the triple's segment."""
    grouped = segments.groupBy("r_score", "f_score", "m_score").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("revenue"))
    return grouped.withColumn("segment", segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score")))


def segment_by_country(segments: DataFrame, countries: DataFrame) -> DataFrame:
    """Segment sizes and revenue per cleaned customer country (scores over all customers)."""
    joined = segments.join(countries, "customerkey", "left")
    return joined.groupBy("country", "segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("revenue"))


def segment_months(days: DataFrame, segments: DataFrame) -> DataFrame:
    """Buying customers and their revenue per (month, segment), each customer having one segment for all time.

    Days are reduced to customer-months before the join.
    """
    months = days.groupBy(month_start(F.col("orderdate")).alias("month_of_year"), "customerkey").agg(
        F.sum("total_net_revenue").alias("revenue"))
    return months.join(segments.select("customerkey", "segment"), "customerkey").groupBy("month_of_year", "segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast(USD).alias("total_revenue"))
