"""Lifetime-value jobs: LTV, exact quartiles, tiers and the reports over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerlens.operators import ltv as ops
from buyerlens.plans.common import COHORT_CTE, clean_sales, cohort
from buyerlens.session import materialize
from buyerlens.sources import tables


def _ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    # Read by several jobs (count, sample, boundary rows, final pass): materialize once.
    return materialize(ops.customer_ltv(cohort(spark, data_dir)))


def customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime USD revenue per buying customer."""
    return ops.customer_ltv(cohort(spark, data_dir))


def ltv_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated first and third quartiles of customer LTV."""
    return ops.ltv_quartiles(_ltv(spark, data_dir))


def _tiers(ltv: DataFrame) -> DataFrame:
    return ops.ltv_tiers(ltv, *ops.quartile_values(ltv))


def ltv_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low, Mid or High value label per customer against the LTV quartiles."""
    return _tiers(_ltv(spark, data_dir))


def ltv_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, share, size and mean LTV per LTV tier."""
    return ops.ltv_tier_summary(_tiers(_ltv(spark, data_dir))).orderBy("total_ltv", ascending=False)


def ltv_tier_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and LTV of each tier within each cohort year."""
    days = materialize(cohort(spark, data_dir).select("customerkey", "cohort_year", "total_net_revenue"))
    years = days.select("customerkey", "cohort_year").distinct()
    return ops.ltv_tier_by_cohort(_tiers(materialize(ops.customer_ltv(days))), years).orderBy("cohort_year", "customer_segment")


def ltv_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-count LTV deciles and their ranges."""
    return ops.ltv_deciles(_ltv(spark, data_dir)).orderBy("decile")


def top_customers_by_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred customers with the highest lifetime value."""
    return ops.top_customers(ops.customer_ltv(cohort(spark, data_dir)),
                             tables.shoppers(spark, data_dir)).orderBy("rank")


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of revenue from the top 1, 5, 10, 25 and 50 percent of customers."""
    return ops.revenue_concentration(_ltv(spark, data_dir)).orderBy("top_pct")


def age_band_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buying customers, revenue and mean LTV per age band."""
    return ops.age_band_revenue(ops.customer_ltv(cohort(spark, data_dir)),
                                tables.shoppers(spark, data_dir)).orderBy("age_band")


def ltv_by_first_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """LTV tiers split by the category that customers spent most on during their first purchase day."""
    customers = materialize(ops.ltv_and_first_category(clean_sales(spark, data_dir), tables.products(spark, data_dir)))
    q1, q3 = ops.quartile_values(customers.select("customerkey", "total_ltv"))
    return ops.tiers_by_first_category(customers, q1, q3).orderBy("first_category", "customer_segment")


_LTV_CTE = COHORT_CTE + """,
ltv AS (SELECT customerkey, sum(total_net_revenue) AS total_ltv FROM cohort GROUP BY customerkey),
quartiles AS (
    SELECT CAST(quantile_cont(CAST(total_ltv AS DECIMAL(38,8)), 0.25) AS DECIMAL(38,8)) AS q1,
           CAST(quantile_cont(CAST(total_ltv AS DECIMAL(38,8)), 0.75) AS DECIMAL(38,8)) AS q3
    FROM ltv
),
tiers AS (
    SELECT l.customerkey, l.total_ltv,
           CASE WHEN l.total_ltv < q.q1 THEN '1 - Low-Value'
                WHEN l.total_ltv BETWEEN q.q1 AND q.q3 THEN '2 - Mid-Value'
                ELSE '3 - High-Value' END AS customer_segment
    FROM ltv l, quartiles q
)"""

CUSTOMER_LTV_SQL = f"WITH {_LTV_CTE} SELECT * FROM ltv"

LTV_QUARTILES_SQL = f"WITH {_LTV_CTE} SELECT * FROM quartiles"

LTV_TIERS_SQL = f"WITH {_LTV_CTE} SELECT * FROM tiers"

LTV_TIER_SUMMARY_SQL = f"""
WITH {_LTV_CTE}
SELECT customer_segment, sum(total_ltv) AS total_ltv,
       CAST(sum(total_ltv) AS DOUBLE) / CAST(sum(sum(total_ltv)) OVER () AS DOUBLE) AS ltv_percentage,
       count(*) AS customer_count,
       CAST(sum(total_ltv) AS DOUBLE) / count(*) AS avg_ltv
FROM tiers GROUP BY customer_segment ORDER BY total_ltv DESC
"""

LTV_TIER_BY_COHORT_SQL = f"""
WITH {_LTV_CTE},
years AS (SELECT DISTINCT customerkey, cohort_year FROM cohort),
grouped AS (
    SELECT y.cohort_year, t.customer_segment, count(*) AS customers, sum(t.total_ltv) AS total_ltv
    FROM tiers t JOIN years y USING (customerkey) GROUP BY 1, 2
)
SELECT cohort_year, customer_segment, customers, total_ltv,
       CAST(customers AS DOUBLE) / sum(customers) OVER (PARTITION BY cohort_year) AS share_of_cohort
FROM grouped ORDER BY cohort_year, customer_segment
"""

LTV_DECILES_SQL = f"""
WITH {_LTV_CTE},
bucketed AS (
    SELECT *, CAST(ntile(10) OVER (ORDER BY total_ltv ASC NULLS LAST, customerkey) AS INTEGER) AS decile
    FROM ltv
)
SELECT decile, count(*) AS customers, min(total_ltv) AS min_ltv, max(total_ltv) AS max_ltv,
       sum(total_ltv) AS total_ltv
FROM bucketed GROUP BY decile ORDER BY decile
"""

TOP_CUSTOMERS_BY_LTV_SQL = f"""
WITH {_LTV_CTE},
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY total_ltv DESC, customerkey) AS INTEGER) AS rank,
           customerkey, total_ltv
    FROM ltv WHERE total_ltv IS NOT NULL
)
SELECT r.rank, r.customerkey, r.total_ltv, s.countryfull
FROM ranked r LEFT JOIN shoppers s USING (customerkey)
WHERE r.rank <= 100 ORDER BY r.rank
"""

REVENUE_CONCENTRATION_SQL = f"""
WITH {_LTV_CTE},
present AS (SELECT customerkey, total_ltv FROM ltv WHERE total_ltv IS NOT NULL),
ranked AS (SELECT total_ltv, row_number() OVER (ORDER BY total_ltv DESC, customerkey) AS pos FROM present),
pcts AS (SELECT unnest([1, 5, 10, 25, 50]) AS top_pct),
sized AS (SELECT top_pct, CAST(ceil(top_pct * (SELECT count(*) FROM present) / 100.0) AS BIGINT) AS k FROM pcts)
SELECT CAST(z.top_pct AS INTEGER) AS top_pct, z.k AS customers,
       CAST((SELECT sum(total_ltv) FROM ranked WHERE pos <= z.k) AS DECIMAL(38,6)) AS top_revenue,
       CAST((SELECT sum(total_ltv) FROM ranked WHERE pos <= z.k) AS DOUBLE)
           / CAST((SELECT sum(total_ltv) FROM present) AS DOUBLE) AS revenue_share
FROM sized z ORDER BY top_pct
"""

AGE_BAND_REVENUE_SQL = f"""
WITH {_LTV_CTE},
banded AS (
    SELECT l.customerkey, l.total_ltv,
           CASE WHEN s.age IS NULL THEN 'unknown'
                WHEN s.age < 25 THEN 'under 25'
                WHEN s.age < 35 THEN '25-34'
                WHEN s.age < 45 THEN '35-44'
                WHEN s.age < 55 THEN '45-54'
                WHEN s.age < 65 THEN '55-64'
                ELSE '65+' END AS age_band
    FROM ltv l LEFT JOIN shoppers s USING (customerkey)
)
SELECT age_band, count(*) AS customers, sum(total_ltv) AS revenue,
       CAST(sum(total_ltv) AS DOUBLE) / count(*) AS avg_ltv
FROM banded GROUP BY age_band ORDER BY age_band
"""

LTV_BY_FIRST_CATEGORY_SQL = f"""
WITH {_LTV_CTE},
first_days AS (
    SELECT s.customerkey, p.categoryname, sum(coalesce(s.usd_amount, 0)) AS spent
    FROM sales s JOIN cohort c ON c.customerkey = s.customerkey AND c.orderdate = s.orderdate
         AND c.orderdate = c.first_purchase_date
    JOIN products p ON p.productkey = s.productkey
    WHERE p.categoryname IS NOT NULL GROUP BY 1, 2
),
firsts AS (
    SELECT customerkey, categoryname AS first_category,
           row_number() OVER (PARTITION BY customerkey ORDER BY spent DESC, categoryname) AS pos
    FROM first_days
)
SELECT f.first_category, t.customer_segment, count(*) AS customers, sum(t.total_ltv) AS total_ltv,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY f.first_category) AS share_of_category
FROM tiers t LEFT JOIN firsts f ON f.customerkey = t.customerkey AND f.pos = 1
GROUP BY 1, 2 ORDER BY 1, 2
"""
