"""RFM jobs: metrics, exact quintile scores, segments and the reports over them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from buyerlens.operators import rfm as ops
from buyerlens.operators.dimensions import customer_countries
from buyerlens.plans.churn import CLEAN_COUNTRY_CTE
from buyerlens.plans.common import COHORT_CTE, cohort, sql_div_round
from buyerlens.session import materialize
from buyerlens.sources import tables


def rfm_metrics(spark: SparkSession, data_dir: str, as_of: date | None = None) -> DataFrame:
    """Recency as of a day (default: the last order day), frequency and monetary value per buying customer."""
    return ops.rfm_metrics(cohort(spark, data_dir), as_of)


def _segments(spark: SparkSession, data_dir: str, as_of: date | None = None) -> DataFrame:
    metrics = materialize(ops.rfm_metrics(cohort(spark, data_dir), as_of))
    return ops.rfm_segments(ops.rfm_scores(metrics))


def rfm_scores(spark: SparkSession, data_dir: str, as_of: date | None = None) -> DataFrame:
    """Global quintile scores for recency, frequency and monetary value as of a day (default: the last order day)."""
    return ops.rfm_scores(materialize(ops.rfm_metrics(cohort(spark, data_dir), as_of)))


def rfm_segments(spark: SparkSession, data_dir: str, as_of: date | None = None) -> DataFrame:
    """Scores, mean score and one of nine named segments per customer."""
    return _segments(spark, data_dir, as_of)


def rfm_segment_summary(spark: SparkSession, data_dir: str, as_of: date | None = None) -> DataFrame:
    """Size, share, revenue and averages of each RFM segment."""
    return ops.rfm_summary(_segments(spark, data_dir, as_of)).orderBy("total_revenue", "segment", ascending=[False, True])


def rfm_score_grid(spark: SparkSession, data_dir: str, as_of: date | None = None) -> DataFrame:
    """Customers and revenue per (r, f, m) score combination."""
    return ops.score_grid(_segments(spark, data_dir, as_of)).orderBy("r_score", "f_score", "m_score")


def rfm_segment_by_country(spark: SparkSession, data_dir: str, as_of: date | None = None) -> DataFrame:
    """Segment sizes and revenue per cleaned customer country."""
    countries = customer_countries(tables.shoppers(spark, data_dir))
    return ops.segment_by_country(_segments(spark, data_dir, as_of), countries).orderBy("country", "segment")


def rfm_segment_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue of the customers in each segment, segments taken at the latest order day."""
    days = materialize(cohort(spark, data_dir).select("customerkey", "orderdate", "total_net_revenue"))
    segments = ops.rfm_segments(ops.rfm_scores(materialize(ops.rfm_metrics(days))))
    return ops.segment_months(days, segments).orderBy("month_of_year", "segment")


_SEGMENT_CASE = """
CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
     WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 4 THEN 'Loyal Customers'
     WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customers'
     WHEN r_score >= 3 AND f_score >= 3 AND m_score <= 3 THEN 'Potential Loyalists'
     WHEN r_score <= 2 AND f_score >= 4 AND m_score >= 4 THEN 'At Risk'
     WHEN r_score <= 2 AND f_score >= 3 AND m_score >= 3 THEN 'Needs Attention'
     WHEN r_score <= 2 AND f_score <= 2 AND m_score >= 4 THEN 'Can''t Lose Them'
     WHEN r_score <= 2 AND f_score <= 2 AND m_score <= 2 THEN 'Lost'
     ELSE 'Hibernating' END"""

_RFM_CTE = COHORT_CTE + f""",
metrics AS (
    SELECT customerkey, max(orderdate) AS last_purchase_date,
           CAST((SELECT max(orderdate) FROM cohort) - max(orderdate) AS INTEGER) AS days_since_last_purchase,
           count(DISTINCT orderdate) AS frequency, sum(total_net_revenue) AS monetary
    FROM cohort GROUP BY customerkey
),
scores AS (
    SELECT customerkey, last_purchase_date, days_since_last_purchase, frequency,
           CAST(round(monetary, 2) AS DECIMAL(38,2)) AS monetary,
           CAST(6 - ntile(5) OVER (ORDER BY days_since_last_purchase, customerkey) AS INTEGER) AS r_score,
           CAST(ntile(5) OVER (ORDER BY frequency, customerkey) AS INTEGER) AS f_score,
           CAST(ntile(5) OVER (ORDER BY monetary ASC NULLS LAST, customerkey) AS INTEGER) AS m_score
    FROM metrics
),
segments AS (
    SELECT *, CAST({sql_div_round("r_score + f_score + m_score", "3", 2)} AS DECIMAL(4,2)) AS rfm_avg,
           {_SEGMENT_CASE} AS segment
    FROM scores
)"""

RFM_METRICS_SQL = f"WITH {_RFM_CTE} SELECT * FROM metrics"

RFM_SCORES_SQL = f"WITH {_RFM_CTE} SELECT * FROM scores"

RFM_SEGMENTS_SQL = f"WITH {_RFM_CTE} SELECT * FROM segments"

RFM_SEGMENT_SUMMARY_SQL = f"""
WITH {_RFM_CTE},
grouped AS (
    SELECT segment, count(*) AS customer_count, sum(monetary) AS revenue, count(monetary) AS priced,
           sum(days_since_last_purchase) AS days, sum(frequency) AS purchases,
           sum(count(*)) OVER () AS everyone
    FROM segments GROUP BY segment
)
SELECT segment, customer_count,
       CAST({sql_div_round("customer_count * 100", "everyone", 1)} AS DECIMAL(4,1)) AS pct_of_customers,
       CAST(round(revenue, 0) AS DECIMAL(38,0)) AS total_revenue,
       CASE WHEN priced > 0 THEN {sql_div_round("revenue", "priced", 0)} END AS avg_ltv,
       CAST({sql_div_round("days", "customer_count", 0)} AS DECIMAL(10,0)) AS avg_days_since_purchase,
       CAST({sql_div_round("purchases", "customer_count", 1)} AS DECIMAL(10,1)) AS avg_purchase_frequency
FROM grouped ORDER BY total_revenue DESC, segment
"""

RFM_SCORE_GRID_SQL = f"""
WITH {_RFM_CTE}
SELECT r_score, f_score, m_score, count(*) AS customers, sum(monetary) AS revenue, {_SEGMENT_CASE} AS segment
FROM segments GROUP BY r_score, f_score, m_score ORDER BY 1, 2, 3
"""

RFM_SEGMENT_BY_COUNTRY_SQL = f"""
WITH {_RFM_CTE}, {CLEAN_COUNTRY_CTE}
SELECT c.country, s.segment, count(*) AS customers, sum(s.monetary) AS revenue
FROM segments s LEFT JOIN countries c USING (customerkey)
GROUP BY 1, 2 ORDER BY 1, 2
"""

RFM_SEGMENT_MONTHLY_REVENUE_SQL = f"""
WITH {_RFM_CTE}
SELECT CAST(date_trunc('month', c.orderdate) AS DATE) AS month_of_year, s.segment,
       count(DISTINCT c.customerkey) AS customers, sum(c.total_net_revenue) AS total_revenue
FROM cohort c JOIN segments s USING (customerkey) GROUP BY 1, 2 ORDER BY 1, 2
"""
