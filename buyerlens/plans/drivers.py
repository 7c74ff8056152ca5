"""Jobs that explain changes in revenue: exchange rates, and what customers order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerlens.operators import drivers as ops
from buyerlens.plans.common import CLEAN_SALES_CTE, clean_sales, sql_div_round
from buyerlens.sources import tables


def currency_effect_on_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each month's USD revenue comes from exchange rates having moved within a year."""
    return ops.currency_effect(clean_sales(spark, data_dir), tables.fx_rates(spark, data_dir)).orderBy(
        "order_month", "currencycode")


def spend_per_customer_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why revenue per customer changed from year to year: number of orders, their size, or prices."""
    return ops.spend_drivers(clean_sales(spark, data_dir)).orderBy("year_end")


CURRENCY_EFFECT_ON_REVENUE_SQL = f"""
WITH {CLEAN_SALES_CTE},
sold AS (
    SELECT CAST(date_trunc('month', orderdate) AS DATE) AS order_month, currencycode,
           sum(usd_amount) AS usd_revenue, sum(quantity * netprice) AS local_revenue
    FROM sales WHERE usd_amount IS NOT NULL GROUP BY ALL
),
daily AS (
    SELECT DISTINCT upper(trim(tocurrency)) AS currencycode, ratedate, exchange
    FROM fx_rates WHERE upper(trim(fromcurrency)) = 'USD'
),
sums AS (
    SELECT currencycode, CAST(date_trunc('month', ratedate) + INTERVAL 1 YEAR AS DATE) AS order_month,
           sum(exchange) AS total, count(*) AS days
    FROM daily GROUP BY ALL
),
rates AS (
    SELECT currencycode, order_month, CAST({sql_div_round("total", "days", 6)} AS DECIMAL(12,6)) AS base_rate FROM sums
),
priced AS (
    SELECT order_month, currencycode, usd_revenue, base_rate,
           {sql_div_round("local_revenue", "nullif(base_rate, 0)", 6)} AS constant_revenue
    FROM sold LEFT JOIN rates USING (order_month, currencycode)
)
SELECT *, usd_revenue - constant_revenue AS currency_effect FROM priced
"""

SPEND_PER_CUSTOMER_DRIVERS_SQL = f"""
WITH {CLEAN_SALES_CTE},
priced AS (SELECT * FROM sales WHERE usd_amount IS NOT NULL),
days AS (SELECT max(orderdate) AS last_day, min(orderdate) AS first_day FROM priced),
years AS (
    SELECT back, CAST(last_day - to_months(CAST(12 * back AS INTEGER)) AS DATE) AS year_end,
           CAST(last_day - to_months(CAST(12 * back + 12 AS INTEGER)) AS DATE) AS previous_end, first_day
    FROM days, range(0, 200) r(back)
),
totals AS (
    SELECT back, year_end, count(DISTINCT customerkey) AS customers, count(DISTINCT orderkey) AS orders,
           sum(quantity) AS units, CAST(sum(usd_amount) AS DOUBLE) AS revenue
    FROM years JOIN priced ON orderdate > previous_end AND orderdate <= year_end
    WHERE previous_end + 1 >= first_day GROUP BY ALL
),
y AS (
    SELECT back, year_end, customers, revenue / customers AS spend, orders / customers AS o, units / orders AS u,
           revenue / nullif(units, 0) AS p
    FROM totals
),
c AS (
    SELECT y.*, y.spend - b.spend AS change,
           CASE WHEN least(y.o, y.u, y.p, b.o, b.u, b.p) > 0 AND y.p IS NOT NULL AND b.p IS NOT NULL THEN
               CASE WHEN y.spend = b.spend THEN y.spend ELSE (y.spend - b.spend) / ln(y.spend / b.spend) END END AS weight,
           y.o / b.o AS o_ratio, y.u / nullif(b.u, 0) AS u_ratio, y.p / nullif(b.p, 0) AS p_ratio
    FROM y LEFT JOIN y b ON b.back = y.back + 1
)
SELECT year_end, customers, spend AS revenue_per_customer, o AS orders_per_customer, u AS units_per_order,
       p AS revenue_per_unit, change,
       CASE WHEN weight IS NOT NULL THEN weight * ln(o_ratio) END AS orders_effect,
       CASE WHEN weight IS NOT NULL THEN weight * ln(u_ratio) END AS units_effect,
       CASE WHEN weight IS NOT NULL THEN weight * ln(p_ratio) END AS price_effect
FROM c
"""
