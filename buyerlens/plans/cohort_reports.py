"""Cohort, repeat-purchase and country jobs over the cohort table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerlens.operators import cohort_reports as ops
from buyerlens.operators.dimensions import customer_countries
from buyerlens.plans.churn import CLEAN_COUNTRY_CTE
from buyerlens.plans.common import COHORT_CTE, cohort
from buyerlens.session import materialize
from buyerlens.sources import tables


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each monthly acquisition cohort buying in each later month."""
    return ops.retention_matrix(cohort(spark, data_dir)).orderBy("cohort_month", "month_offset")


def cohort_revenue_by_order_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and buying customers of each cohort year in each calendar year."""
    return ops.revenue_by_order_year(cohort(spark, data_dir)).orderBy("cohort_year", "order_year")


def cohort_cumulative_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative revenue per customer of each monthly cohort by months since acquisition."""
    return ops.cumulative_ltv(materialize(cohort(spark, data_dir))).orderBy("cohort_month", "month_offset")


def repeat_purchase_rate_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each cohort year's customers who bought on more than one day."""
    return ops.repeat_rate(cohort(spark, data_dir)).orderBy("cohort_year")


def second_purchase_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from first to second purchase day for each returning customer."""
    return ops.second_purchase_gap(cohort(spark, data_dir)).select(
        "customerkey", "cohort_year", "first_purchase_date", "second_purchase_date", "gap_days")


def interpurchase_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and longest gap between consecutive purchase days per returning customer."""
    return ops.interpurchase_gaps(cohort(spark, data_dir))


def reactivations_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers buying again after six calendar months without a purchase, per month."""
    return ops.reactivations(cohort(spark, data_dir)).orderBy("month")


def revenue_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly USD revenue and buying customers per cleaned customer country."""
    countries = customer_countries(tables.shoppers(spark, data_dir))
    return ops.revenue_by_country_month(cohort(spark, data_dir), countries).orderBy("month", "country")


def new_customers_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly acquired customers per month and country, with their first-month revenue."""
    countries = customer_countries(tables.shoppers(spark, data_dir))
    return ops.new_customers_by_country_month(cohort(spark, data_dir), countries).orderBy("first_month", "country")


def repeat_purchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each cohort year not yet back after a given time, counting recent customers only as long as observed."""
    return ops.repeat_survival(cohort(spark, data_dir)).orderBy("cohort_year", "days")


_MONTHS_CTE = COHORT_CTE + """,
dated AS (
    SELECT *, CAST(date_trunc('month', first_purchase_date) AS DATE) AS cohort_month,
           CAST(date_diff('month', date_trunc('month', first_purchase_date), date_trunc('month', orderdate))
                AS INTEGER) AS month_offset
    FROM cohort
)"""

COHORT_RETENTION_MATRIX_SQL = f"""
WITH {_MONTHS_CTE},
active AS (
    SELECT cohort_month, month_offset, count(DISTINCT customerkey) AS active_customers FROM dated GROUP BY 1, 2
),
sizes AS (SELECT cohort_month, count(DISTINCT customerkey) AS cohort_size FROM dated GROUP BY 1)
SELECT a.cohort_month, a.month_offset, a.active_customers, s.cohort_size,
       CAST(a.active_customers AS DOUBLE) / s.cohort_size AS retention
FROM active a JOIN sizes s USING (cohort_month) ORDER BY 1, 2
"""

COHORT_REVENUE_BY_ORDER_YEAR_SQL = f"""
WITH {COHORT_CTE}
SELECT cohort_year, CAST(year(orderdate) AS INTEGER) AS order_year, count(DISTINCT customerkey) AS customers,
       sum(total_net_revenue) AS revenue
FROM cohort GROUP BY 1, 2 ORDER BY 1, 2
"""

COHORT_CUMULATIVE_LTV_SQL = f"""
WITH {_MONTHS_CTE},
sizes AS (SELECT cohort_month, count(DISTINCT customerkey) AS cohort_size FROM dated GROUP BY 1),
latest AS (SELECT date_trunc('month', max(orderdate)) AS l FROM cohort),
grid AS (
    SELECT s.cohort_month, s.cohort_size,
           CAST(unnest(range(0, date_diff('month', s.cohort_month, (SELECT l FROM latest)) + 1)) AS INTEGER)
               AS month_offset
    FROM sizes s
),
revenue AS (SELECT cohort_month, month_offset, sum(total_net_revenue) AS revenue FROM dated GROUP BY 1, 2)
SELECT g.cohort_month, g.month_offset, g.cohort_size,
       CAST(coalesce((SELECT sum(r.revenue) FROM revenue r
                      WHERE r.cohort_month = g.cohort_month AND r.month_offset <= g.month_offset), 0)
            AS DECIMAL(38,6)) AS cumulative_revenue,
       CAST(coalesce((SELECT sum(r.revenue) FROM revenue r
                      WHERE r.cohort_month = g.cohort_month AND r.month_offset <= g.month_offset), 0) AS DOUBLE)
           / g.cohort_size AS revenue_per_customer
FROM grid g ORDER BY 1, 2
"""

REPEAT_PURCHASE_RATE_BY_COHORT_SQL = f"""
WITH {COHORT_CTE},
per_customer AS (SELECT customerkey, cohort_year, count(DISTINCT orderdate) AS days FROM cohort GROUP BY 1, 2)
SELECT cohort_year, count(*) AS customers, count(*) FILTER (WHERE days >= 2) AS repeat_customers,
       CAST(count(*) FILTER (WHERE days >= 2) AS DOUBLE) / count(*) AS repeat_rate
FROM per_customer GROUP BY cohort_year ORDER BY cohort_year
"""

SECOND_PURCHASE_GAP_SQL = f"""
WITH {COHORT_CTE},
ranked AS (
    SELECT customerkey, cohort_year, orderdate,
           row_number() OVER (PARTITION BY customerkey ORDER BY orderdate) AS pos
    FROM cohort
)
SELECT f.customerkey, f.cohort_year, f.orderdate AS first_purchase_date, s.orderdate AS second_purchase_date,
       CAST(s.orderdate - f.orderdate AS INTEGER) AS gap_days
FROM ranked f JOIN ranked s ON s.customerkey = f.customerkey AND f.pos = 1 AND s.pos = 2
"""

INTERPURCHASE_GAP_STATS_SQL = f"""
WITH {COHORT_CTE},
gaps AS (
    SELECT customerkey, orderdate,
           orderdate - lag(orderdate) OVER (PARTITION BY customerkey ORDER BY orderdate) AS gap
    FROM cohort
)
SELECT customerkey, count(*) AS purchase_days,
       CAST(max(orderdate) - min(orderdate) AS DOUBLE) / (count(*) - 1) AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM gaps GROUP BY customerkey HAVING count(*) >= 2
"""

REACTIVATIONS_MONTHLY_SQL = f"""
WITH {COHORT_CTE},
flagged AS (
    SELECT customerkey, orderdate, total_net_revenue,
           lag(orderdate) OVER (PARTITION BY customerkey ORDER BY orderdate) AS previous_day
    FROM cohort
)
SELECT CAST(date_trunc('month', orderdate) AS DATE) AS month, count(DISTINCT customerkey) AS reactivated_customers,
       count(*) AS reactivation_days, sum(total_net_revenue) AS reactivation_revenue
FROM flagged WHERE orderdate >= CAST(previous_day + INTERVAL 6 MONTH AS DATE)
GROUP BY 1 ORDER BY 1
"""

REVENUE_BY_COUNTRY_MONTH_SQL = f"""
WITH {COHORT_CTE}, {CLEAN_COUNTRY_CTE}
SELECT CAST(date_trunc('month', c.orderdate) AS DATE) AS month, n.country,
       count(DISTINCT c.customerkey) AS customers, sum(c.total_net_revenue) AS revenue
FROM cohort c LEFT JOIN countries n USING (customerkey)
GROUP BY 1, 2 ORDER BY 1, 2
"""

NEW_CUSTOMERS_BY_COUNTRY_MONTH_SQL = f"""
WITH {COHORT_CTE}, {CLEAN_COUNTRY_CTE}
SELECT CAST(date_trunc('month', c.first_purchase_date) AS DATE) AS first_month, n.country,
       count(DISTINCT c.customerkey) AS new_customers, sum(c.total_net_revenue) AS first_month_revenue
FROM cohort c LEFT JOIN countries n USING (customerkey)
WHERE date_trunc('month', c.orderdate) = date_trunc('month', c.first_purchase_date)
GROUP BY 1, 2 ORDER BY 1, 2
"""

REPEAT_PURCHASE_SURVIVAL_SQL = f"""
WITH {COHORT_CTE},
customers AS (
    SELECT customerkey, cohort_year, first_purchase_date AS first_day,
           min(orderdate) FILTER (WHERE orderdate > first_purchase_date) AS second_day
    FROM cohort GROUP BY 1, 2, 3
),
observed AS (
    SELECT cohort_year, second_day IS NOT NULL AS back,
           CAST(coalesce(second_day, (SELECT max(orderdate) FROM cohort)) - first_day AS INTEGER) AS days
    FROM customers
),
gaps AS (SELECT cohort_year, days, count(*) AS returned FROM observed WHERE back GROUP BY 1, 2),
risks AS (
    SELECT g.cohort_year, g.days, count(*) AS at_risk, any_value(g.returned) AS returned
    FROM gaps g JOIN observed o ON o.cohort_year = g.cohort_year AND o.days >= g.days GROUP BY 1, 2
)
SELECT *, product(1 - CAST(returned AS DOUBLE) / at_risk) OVER (PARTITION BY cohort_year ORDER BY days)
           AS not_returned_share
FROM risks ORDER BY cohort_year, days
"""
