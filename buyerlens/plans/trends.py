"""Trend jobs: monthly revenue and customers, rolling averages, year-over-year growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerlens.operators import trends
from buyerlens.plans.common import COHORT_CTE, cohort


def monthly_revenue_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly USD revenue, distinct buying customers and revenue per customer."""
    return trends.monthly_trends(cohort(spark, data_dir)).orderBy("month_of_year")


def rolling_monthly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred three-month moving averages of the monthly trend."""
    return trends.rolling_averages(trends.monthly_trends(cohort(spark, data_dir))).orderBy("month_of_year")


def yoy_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue and customers against the same month a year earlier."""
    return trends.year_over_year(trends.monthly_trends(cohort(spark, data_dir))).orderBy("month_of_year")


_MONTHLY_CTE = COHORT_CTE + """,
monthly AS (
    SELECT date_trunc('month', orderdate)::DATE AS month_of_year,
           sum(total_net_revenue) AS total_revenue,
           count(DISTINCT customerkey) AS total_number_of_customers,
           CAST(sum(total_net_revenue) AS DOUBLE) / count(DISTINCT customerkey) AS avg_revenue_per_customer
    FROM cohort GROUP BY 1
)"""

MONTHLY_REVENUE_TRENDS_SQL = f"WITH {_MONTHLY_CTE} SELECT * FROM monthly ORDER BY month_of_year"

ROLLING_MONTHLY_AVERAGES_SQL = f"""
WITH {_MONTHLY_CTE},
framed AS (
    SELECT month_of_year, total_revenue, avg_revenue_per_customer,
           sum(total_revenue) OVER w AS frame_revenue,
           sum(total_number_of_customers) OVER w AS frame_customers,
           count(*) OVER w AS frame_rows,
           count(total_revenue) OVER w AS frame_priced,
           coalesce(lag(avg_revenue_per_customer) OVER o, 0) AS prev_ratio,
           coalesce(lead(avg_revenue_per_customer) OVER o, 0) AS next_ratio
    FROM monthly
    WINDOW w AS (ORDER BY month_of_year ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING),
           o AS (ORDER BY month_of_year)
)
SELECT month_of_year, total_revenue,
       CAST(frame_revenue AS DOUBLE) / nullif(frame_priced, 0) AS rolling_avg_revenue,
       CAST(frame_customers AS DOUBLE) / frame_rows AS rolling_avg_customers,
       (prev_ratio + coalesce(avg_revenue_per_customer, 0) + next_ratio) / nullif(frame_priced, 0) AS rolling_avg_customer_revenue
FROM framed ORDER BY month_of_year
"""

YOY_MONTHLY_GROWTH_SQL = f"""
WITH {_MONTHLY_CTE}
SELECT m.month_of_year, m.total_revenue, p.total_revenue AS prev_revenue,
       CASE WHEN p.total_revenue <> 0
            THEN CAST(m.total_revenue AS DOUBLE) / CAST(p.total_revenue AS DOUBLE) - 1 END AS revenue_growth,
       m.total_number_of_customers, p.total_number_of_customers AS prev_customers,
       CASE WHEN p.total_number_of_customers <> 0
            THEN CAST(m.total_number_of_customers AS DOUBLE) / p.total_number_of_customers - 1 END
           AS customer_growth
FROM monthly m LEFT JOIN monthly p ON p.month_of_year = m.month_of_year - INTERVAL 12 MONTH
ORDER BY m.month_of_year
"""
