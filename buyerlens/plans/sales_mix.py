"""Order, basket, currency, channel, store and arrival jobs over the clean sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerlens.operators import sales_mix as ops
from buyerlens.plans.common import CLEAN_SALES_CTE, clean_sales, sql_div_round
from buyerlens.sources import tables


def revenue_by_currency_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales in each currency, in local and US dollar terms."""
    return ops.revenue_by_currency(clean_sales(spark, data_dir)).orderBy("order_month", "currencycode")


def monthly_orders_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly orders, lines, revenue and average order value."""
    return ops.monthly_orders(clean_sales(spark, data_dir)).orderBy("order_month")


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue and units by number of lines in the order."""
    return ops.basket_sizes(clean_sales(spark, data_dir)).orderBy("lines_in_order")


def store_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly customers, orders and revenue of the web shop, physical stores and unknown stores."""
    return ops.channel_revenue(clean_sales(spark, data_dir), tables.stores(spark, data_dir)).orderBy(
        "order_month", "channel")


def store_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD revenue per store and its rank within its country."""
    return ops.store_ranking(clean_sales(spark, data_dir), tables.stores(spark, data_dir)).orderBy(
        "countryname", "country_rank", "storekey")


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order month, lines loaded more than two days late and the longest delay."""
    return ops.late_arrivals(clean_sales(spark, data_dir)).orderBy("order_month")


def store_revenue_per_open_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD revenue of each store by month it was open, ranked within its country."""
    return ops.revenue_per_open_month(clean_sales(spark, data_dir), tables.stores(spark, data_dir)).orderBy(
        "countryname", "country_rank", "storekey")


_MONTH = "CAST(date_trunc('month', orderdate) AS DATE)"

REVENUE_BY_CURRENCY_MONTH_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT {_MONTH} AS order_month, currencycode, count(*) AS lines,
       CAST(sum(quantity * netprice) AS DECIMAL(38,6)) AS local_revenue, sum(usd_amount) AS usd_revenue
FROM sales GROUP BY 1, 2 ORDER BY 1, 2
"""

MONTHLY_ORDERS_AOV_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT {_MONTH} AS order_month, count(DISTINCT orderkey) AS orders, count(*) AS lines,
       sum(usd_amount) AS revenue, CAST(sum(usd_amount) AS DOUBLE) / count(DISTINCT orderkey) AS avg_order_value
FROM sales GROUP BY 1 ORDER BY 1
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {CLEAN_SALES_CTE},
orders AS (SELECT orderkey, count(*) AS n, sum(usd_amount) AS revenue, sum(quantity) AS units
           FROM sales GROUP BY orderkey)
SELECT n AS lines_in_order, count(*) AS orders, sum(revenue) AS revenue, CAST(sum(units) AS BIGINT) AS units
FROM orders GROUP BY n ORDER BY n
"""

STORE_CHANNEL_REVENUE_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT {_MONTH} AS order_month,
       CASE WHEN st.countryname = 'Online' THEN 'online'
            WHEN st.storekey IS NOT NULL THEN 'store' ELSE 'unknown' END AS channel,
       count(DISTINCT s.customerkey) AS customers, count(DISTINCT s.orderkey) AS orders,
       sum(s.usd_amount) AS revenue
FROM sales s LEFT JOIN stores st ON st.storekey = s.storekey
GROUP BY 1, 2 ORDER BY 1, 2
"""

STORE_REVENUE_RANKING_SQL = f"""
WITH {CLEAN_SALES_CTE},
per_store AS (
    SELECT s.storekey, st.countryname, coalesce(sum(s.usd_amount), 0) AS revenue,
           count(DISTINCT s.customerkey) AS customers
    FROM sales s JOIN stores st ON st.storekey = s.storekey GROUP BY 1, 2
)
SELECT storekey, countryname, CAST(revenue AS DECIMAL(38,6)) AS revenue, customers,
       CAST(rank() OVER (PARTITION BY countryname ORDER BY revenue DESC) AS INTEGER) AS country_rank
FROM per_store ORDER BY countryname, country_rank, storekey
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH {CLEAN_SALES_CTE},
delays AS (
    SELECT orderdate, CAST(CAST(timezone('UTC', loaded_at) AS DATE) - orderdate AS INTEGER) AS delay FROM sales
)
SELECT {_MONTH} AS order_month, count(*) AS lines, count(*) FILTER (WHERE delay > 2) AS late_lines,
       CAST(count(*) FILTER (WHERE delay > 2) AS DOUBLE) / count(*) AS late_share,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM delays GROUP BY 1 ORDER BY 1
"""

STORE_REVENUE_PER_OPEN_MONTH_SQL = f"""
WITH {CLEAN_SALES_CTE},
sold AS (SELECT storekey, sum(usd_amount) AS revenue FROM sales GROUP BY 1),
open_days AS (
    SELECT storekey, countryname, opendate, least(closedate, (SELECT max(orderdate) FROM sales)) AS until FROM stores
),
per_store AS (
    SELECT o.storekey, o.countryname, CAST(coalesce(s.revenue, 0) AS DECIMAL(38,6)) AS revenue,
           CAST(CASE WHEN until >= opendate THEN datediff('month', opendate, until) + 1 ELSE 0 END AS INTEGER)
               AS open_months
    FROM open_days o LEFT JOIN sold s ON s.storekey = o.storekey
),
rated AS (
    SELECT *, CASE WHEN open_months > 0 THEN {sql_div_round("revenue", "open_months", 6)} END AS revenue_per_open_month
    FROM per_store
)
SELECT *, CASE WHEN revenue_per_open_month IS NOT NULL THEN CAST(rank() OVER (
           PARTITION BY countryname ORDER BY revenue_per_open_month DESC NULLS LAST) AS INTEGER) END AS country_rank
FROM rated ORDER BY countryname, country_rank, storekey
"""
