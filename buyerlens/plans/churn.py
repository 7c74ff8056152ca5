"""Churn jobs: last purchase, status, cohort and country reports, monthly series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from buyerlens.operators import churn as ops
from buyerlens.operators.dimensions import customer_countries
from buyerlens.plans.common import COHORT_CTE, cohort, sql_div_round
from buyerlens.sources import tables


def _status(spark: SparkSession, data_dir: str, as_of: date | None = None) -> DataFrame:
    return ops.churn_status(ops.last_purchase(cohort(spark, data_dir)), as_of)


def last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest purchase day per customer with first purchase date and cohort year."""
    return ops.last_purchase(cohort(spark, data_dir))


def churn_status(spark: SparkSession, data_dir: str, as_of: date | None = None) -> DataFrame:
    """Active or Churned, six calendar months before ``as_of`` (default: the last order day)."""
    return _status(spark, data_dir, as_of)


def churn_by_cohort(spark: SparkSession, data_dir: str, as_of: date | None = None) -> DataFrame:
    """Active and churned customers per cohort year, with the share of the cohort."""
    return ops.churn_by_cohort(_status(spark, data_dir, as_of)).orderBy("cohort_year", "customer_status")


def churn_by_country(spark: SparkSession, data_dir: str, as_of: date | None = None) -> DataFrame:
    """Active and churned customers per cleaned customer country."""
    countries = customer_countries(tables.shoppers(spark, data_dir))
    return ops.churn_by_country(_status(spark, data_dir, as_of), countries).orderBy("country", "customer_status")


def churn_rate_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate as reported at every month end from purchases up to that day."""
    return ops.churn_rate_series(cohort(spark, data_dir)).orderBy("as_of")


_STATUS_CTE = COHORT_CTE + """,
last_purchase AS (
    SELECT customerkey, max(orderdate) AS last_purchase_date,
           min(first_purchase_date) AS first_purchase_date, min(cohort_year) AS cohort_year
    FROM cohort GROUP BY customerkey
),
cutoff AS (SELECT CAST((SELECT max(orderdate) FROM sales) - INTERVAL 6 MONTH AS DATE) AS c),
status AS (
    SELECT customerkey, last_purchase_date, cohort_year,
           CASE WHEN last_purchase_date < (SELECT c FROM cutoff) THEN 'Churned' ELSE 'Active' END
               AS customer_status
    FROM last_purchase WHERE first_purchase_date < (SELECT c FROM cutoff)
)"""

LAST_PURCHASE_SQL = f"WITH {_STATUS_CTE} SELECT * FROM last_purchase"

CHURN_STATUS_SQL = f"WITH {_STATUS_CTE} SELECT * FROM status"

CHURN_BY_COHORT_SQL = f"""
WITH {_STATUS_CTE},
grouped AS (
    SELECT cohort_year, customer_status, count(*) AS num_customers FROM status GROUP BY 1, 2
),
totals AS (
    SELECT *, CAST(sum(num_customers) OVER (PARTITION BY cohort_year) AS BIGINT) AS total_customers
    FROM grouped
)
SELECT cohort_year, customer_status, num_customers, total_customers,
       CAST({sql_div_round("num_customers", "total_customers", 2)} AS DECIMAL(5,2)) AS cohort_percentage
FROM totals ORDER BY cohort_year, customer_status
"""

CLEAN_COUNTRY_CTE = r"""
spellings AS (
    SELECT lower(regexp_replace(countryfull, '^\s+|\s+$', '', 'g')) AS folded,
           regexp_replace(countryfull, '^\s+|\s+$', '', 'g') AS spelling, count(*) AS uses
    FROM shoppers WHERE countryfull IS NOT NULL GROUP BY 1, 2
),
canonical AS (
    SELECT folded, spelling AS canonical FROM (
        SELECT *, row_number() OVER (PARTITION BY folded ORDER BY uses DESC, spelling) AS pos FROM spellings)
    WHERE pos = 1
),
countries AS (
    SELECT s.customerkey, c.canonical AS country
    FROM shoppers s LEFT JOIN canonical c
      ON c.folded = lower(regexp_replace(s.countryfull, '^\s+|\s+$', '', 'g'))
)"""

CHURN_BY_COUNTRY_SQL = f"""
WITH {_STATUS_CTE}, {CLEAN_COUNTRY_CTE},
grouped AS (
    SELECT c.country, s.customer_status, count(*) AS customers
    FROM status s LEFT JOIN countries c USING (customerkey) GROUP BY 1, 2
)
SELECT country, customer_status, customers,
       CAST(sum(customers) OVER (PARTITION BY country) AS BIGINT) AS total,
       CAST(customers AS DOUBLE) / sum(customers) OVER (PARTITION BY country) AS share
FROM grouped ORDER BY country, customer_status
"""

CHURN_RATE_MONTHLY_SERIES_SQL = f"""
WITH {COHORT_CTE},
month_ends AS (
    SELECT CAST(last_day(m) AS DATE) AS as_of
    FROM (SELECT unnest(generate_series(date_trunc('month', min(orderdate)),
                                        date_trunc('month', max(orderdate)), INTERVAL 1 MONTH)) AS m
          FROM cohort)
),
per_customer AS (
    SELECT e.as_of, c.customerkey, min(c.orderdate) AS first_day, max(c.orderdate) AS last_day
    FROM month_ends e JOIN cohort c ON c.orderdate <= e.as_of
    GROUP BY 1, 2
),
judged AS (
    SELECT as_of, customerkey, last_day < CAST(as_of - INTERVAL 6 MONTH AS DATE) AS churned
    FROM per_customer WHERE first_day < CAST(as_of - INTERVAL 6 MONTH AS DATE)
)
SELECT as_of, count(*) AS eligible, count(*) FILTER (WHERE churned) AS churned,
       CAST(count(*) FILTER (WHERE churned) AS DOUBLE) / count(*) AS churn_rate
FROM judged GROUP BY as_of ORDER BY as_of
"""
