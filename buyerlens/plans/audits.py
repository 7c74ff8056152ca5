"""Audit and repair jobs: orphan keys, duplicates, exchange rates, shopper cleanup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerlens.operators import audits as ops
from buyerlens.operators.dimensions import CLEAN_SHOPPER_COLUMNS, clean_shoppers
from buyerlens.operators.restatements import restatement_history
from buyerlens.plans.churn import CLEAN_COUNTRY_CTE
from buyerlens.plans.common import CLEAN_SALES_CTE, USD_AMOUNT_SQL, clean_sales, sql_div_round, table_folder
from buyerlens.sources import tables
from buyerlens.sources.sinks import read_by_order_month, write_by_order_month, write_table

FILLED_COLUMNS = ["orderkey", "linenumber", "orderdate", "currencycode", "exchangerate", "rate_source",
                  "usd_amount"]


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines, missing keys and revenue referring to absent customers, products or stores."""
    return ops.orphan_keys(clean_sales(spark, data_dir), tables.shoppers(spark, data_dir),
                           tables.products(spark, data_dir), tables.stores(spark, data_dir))


def duplicate_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines delivered more than once: copies, versions and whether content changed."""
    return ops.duplicate_lines(tables.order_lines(spark, data_dir))


def fx_rate_fill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill missing line rates from the daily rate table and write the repaired sales table.

    The repaired lines are written as a new version of the clean table
    (``sales_rates_filled``), leaving the ingested table untouched.
    """
    filled = ops.fill_rates(clean_sales(spark, data_dir), tables.fx_rates(spark, data_dir))
    path = table_folder(spark, data_dir, "sales_rates_filled", out_dir)
    write_by_order_month(filled, path)
    return read_by_order_month(spark, path).select(*FILLED_COLUMNS)


def fx_rate_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines whose stated rate departs from the daily table by more than 0.5%."""
    return ops.rate_mismatches(clean_sales(spark, data_dir), tables.fx_rates(spark, data_dir))


def shopper_dimension_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the customer dimension with one spelling per country and normalised e-mail."""
    path = table_folder(spark, data_dir, "shoppers_clean", out_dir)
    write_table(clean_shoppers(tables.shoppers(spark, data_dir)), path)
    return spark.read.parquet(path).select(*CLEAN_SHOPPER_COLUMNS)


def revenue_restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late, corrected and rejected lines restated each month's revenue, by the month they loaded in."""
    return restatement_history(tables.order_lines(spark, data_dir)).orderBy("order_month", "known_month")


# Books of every month from the copies loaded by its end, compared with those of the month before.
REVENUE_RESTATEMENT_HISTORY_SQL = f"""
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', loaded_at) AS DATE) AS known_month FROM order_lines),
known AS (
    SELECT m.known_month, l.*, row_number() OVER (
        PARTITION BY m.known_month, orderkey, linenumber ORDER BY loaded_at DESC) AS copy_rank
    FROM months m JOIN order_lines l ON CAST(date_trunc('month', l.loaded_at) AS DATE) <= m.known_month
),
books AS (
    SELECT CAST(date_trunc('month', orderdate) AS DATE) AS order_month, known_month, count(*) AS lines,
           coalesce(sum({USD_AMOUNT_SQL}), 0) AS revenue
    FROM known
    WHERE copy_rank = 1 AND customerkey IS NOT NULL AND orderdate IS NOT NULL
      AND (exchangerate IS NULL OR exchangerate > 0)
    GROUP BY ALL
),
filled AS (
    SELECT o.order_month, m.known_month, coalesce(b.lines, 0) AS lines, coalesce(b.revenue, 0) AS revenue
    FROM (SELECT DISTINCT order_month FROM books) o CROSS JOIN months m
    LEFT JOIN books b ON b.order_month = o.order_month AND b.known_month = m.known_month
),
changes AS (
    SELECT *, lines - coalesce(lag(lines) OVER w, 0) AS lines_change,
           revenue - coalesce(lag(revenue) OVER w, 0) AS revenue_change
    FROM filled WINDOW w AS (PARTITION BY order_month ORDER BY known_month)
)
SELECT * FROM changes WHERE lines_change <> 0 OR revenue_change <> 0
"""

ORPHAN_KEY_AUDIT_SQL = f"""
WITH {CLEAN_SALES_CTE},
checks AS (
    SELECT 'shoppers' AS dimension, customerkey AS k, usd_amount FROM sales
    WHERE customerkey NOT IN (SELECT customerkey FROM shoppers WHERE customerkey IS NOT NULL)
    UNION ALL
    SELECT 'products', productkey, usd_amount FROM sales
    WHERE productkey NOT IN (SELECT productkey FROM products WHERE productkey IS NOT NULL)
    UNION ALL
    SELECT 'stores', storekey, usd_amount FROM sales
    WHERE storekey NOT IN (SELECT storekey FROM stores WHERE storekey IS NOT NULL)
),
names AS (SELECT unnest(['shoppers', 'products', 'stores']) AS dimension)
SELECT n.dimension, count(c.k) AS orphan_lines, count(DISTINCT c.k) AS missing_keys,
       CAST(coalesce(sum(c.usd_amount), 0) AS DECIMAL(38,6)) AS orphan_revenue
FROM names n LEFT JOIN checks c USING (dimension) GROUP BY n.dimension
"""

DUPLICATE_LINE_AUDIT_SQL = """
SELECT orderkey, linenumber, count(*) AS copies, count(DISTINCT loaded_at) AS versions,
       count(DISTINCT (orderdate, deliverydate, customerkey, storekey, productkey, quantity, unitprice,
                       netprice, unitcost, currencycode, exchangerate, order_note)) > 1 AS changed
FROM order_lines GROUP BY orderkey, linenumber HAVING count(*) > 1
"""

_RATES_CTE = CLEAN_SALES_CTE + """,
usd_rates AS (
    SELECT DISTINCT upper(trim(tocurrency)) AS currencycode, ratedate, exchange
    FROM fx_rates WHERE upper(trim(fromcurrency)) = 'USD'
),
rated AS (
    SELECT s.*, (SELECT r.exchange FROM usd_rates r
                 WHERE r.currencycode = s.currencycode AND r.ratedate <= s.orderdate
                 ORDER BY r.ratedate DESC LIMIT 1) AS table_rate
    FROM sales s
)"""

FX_RATE_FILL_SQL = f"""
WITH {_RATES_CTE},
filled AS (
    SELECT orderkey, linenumber, orderdate, currencycode, quantity, netprice,
           CAST(coalesce(exchangerate, table_rate) AS DECIMAL(12,6)) AS exchangerate,
           CASE WHEN exchangerate IS NOT NULL THEN 'line'
                WHEN table_rate IS NOT NULL THEN 'table' ELSE 'none' END AS rate_source
    FROM rated
)
SELECT orderkey, linenumber, orderdate, currencycode, exchangerate, rate_source,
       {sql_div_round("quantity * netprice", "exchangerate", 6)} AS usd_amount
FROM filled
"""

FX_RATE_MISMATCH_AUDIT_SQL = f"""
WITH {_RATES_CTE}
SELECT orderkey, linenumber, orderdate, currencycode, exchangerate, table_rate,
       CAST(abs(exchangerate - table_rate) AS DOUBLE) / CAST(table_rate AS DOUBLE) AS rel_diff
FROM rated
WHERE exchangerate IS NOT NULL AND table_rate IS NOT NULL AND abs(exchangerate - table_rate) * 1000 > table_rate * 5
"""

SHOPPER_DIMENSION_CLEAN_SQL = f"""
WITH {CLEAN_COUNTRY_CTE}
SELECT s.customerkey, s.givenname, s.surname, s.age, c.country AS countryfull, s.country,
       lower(regexp_replace(s.email, '^\\s+|\\s+$', '', 'g')) AS email
FROM shoppers s JOIN countries c USING (customerkey)
"""
