"""Product jobs: line economics, category and subcategory profitability and more."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerlens.operators import products as ops
from buyerlens.operators.baskets import bought_together
from buyerlens.operators.share_shifts import share_levels
from buyerlens.plans.common import CLEAN_SALES_CTE, clean_sales, sql_div_round
from buyerlens.sources import tables


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.product_lines(clean_sales(spark, data_dir), tables.products(spark, data_dir))


def line_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD revenue, cost and unit margin of each current line of a known product."""
    return ops.line_economics(_lines(spark, data_dir))


def category_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, revenue, share, profit, weighted margin and revenue per customer per category."""
    return (ops.profitability(_lines(spark, data_dir), ["categoryname"])
            .orderBy(["total_revenue", "categoryname"], ascending=[False, True]))


def subcategory_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category report at subcategory grain."""
    return (ops.profitability(_lines(spark, data_dir), ["categoryname", "subcategoryname"])
            .orderBy(["total_revenue", "categoryname", "subcategoryname"], ascending=[False, True, True]))


def category_monthly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, gross profit and margin per category."""
    return ops.category_monthly_profit(_lines(spark, data_dir)).orderBy("month", "categoryname")


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling products by USD revenue within each category."""
    return ops.top_products(_lines(spark, data_dir)).orderBy("categoryname", "rank")


def category_cross_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers buying in both categories of each pair, with lift."""
    return ops.cross_purchase(_lines(spark, data_dir)).orderBy("category_a", "category_b")


def customer_primary_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's main category by USD revenue and its share of their spend."""
    return ops.primary_category(_lines(spark, data_dir))


def category_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each category's buyers who buy in it again on a later day, per cohort year."""
    return ops.repeat_buyers(clean_sales(spark, data_dir), tables.products(spark, data_dir)).orderBy(
        "cohort_year", "categoryname")


def frequently_bought_together(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` products that most orders hold together with each product, for recommendations in the shop."""
    return bought_together(clean_sales(spark, data_dir), tables.products(spark, data_dir), k).orderBy(
        "productkey", "position")


def category_share_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each category's share of monthly revenue moved to a new level, lasting shifts told from noise."""
    return share_levels(_lines(spark, data_dir)).orderBy("categoryname", "level_start")


FREQUENTLY_BOUGHT_TOGETHER_SQL = f"""
WITH {CLEAN_SALES_CTE},
held AS (SELECT DISTINCT orderkey, productkey FROM sales WHERE productkey IN (SELECT productkey FROM products)),
orders AS (SELECT productkey, count(*) AS n FROM held GROUP BY productkey),
shared AS (
    SELECT a.productkey, b.productkey AS other_productkey, count(*) AS shared_orders
    FROM held a JOIN held b ON a.orderkey = b.orderkey AND a.productkey <> b.productkey
    GROUP BY ALL
),
placed AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY productkey ORDER BY shared_orders DESC, other_productkey) AS INTEGER) AS position FROM shared
)
SELECT p.productkey, p.position, p.other_productkey, p.shared_orders, p.shared_orders / o.n AS confidence,
       (p.shared_orders / o.n) / (q.n / (SELECT count(DISTINCT orderkey) FROM held)) AS lift
FROM placed p JOIN orders o ON o.productkey = p.productkey JOIN orders q ON q.productkey = p.other_productkey
WHERE p.position <= 5
"""

_LINES_CTE = CLEAN_SALES_CTE + """,
lines AS (
    SELECT s.orderkey, s.linenumber, s.orderdate, s.productkey, s.quantity, p.categoryname,
           p.subcategoryname, s.customerkey, s.usd_amount AS line_revenue, s.usd_cost AS line_cost,
           CASE WHEN s.netprice <> 0
                THEN CAST(s.netprice - s.unitcost AS DOUBLE) / CAST(s.netprice AS DOUBLE) END AS line_margin
    FROM sales s JOIN products p ON p.productkey = s.productkey
)"""

LINE_ECONOMICS_SQL = f"""
WITH {_LINES_CTE}
SELECT orderkey, linenumber, categoryname, customerkey, line_revenue, line_cost, line_margin FROM lines
"""


def _profitability_sql(by: list[str]) -> str:
    cols = ", ".join(by)
    return f"""
WITH {_LINES_CTE},
grouped AS (
    SELECT {cols}, count(DISTINCT customerkey) AS unique_customers, sum(line_revenue) AS revenue,
           sum(line_revenue - line_cost) AS profit, sum(sum(line_revenue)) OVER () AS everything
    FROM lines GROUP BY {cols}
)
SELECT {cols}, unique_customers,
       CAST(round(revenue, 0) AS DECIMAL(38,0)) AS total_revenue,
       CAST({sql_div_round("revenue * 100", "everything", 1)} AS DECIMAL(4,1)) AS pct_of_revenue,
       CAST(round(profit, 0) AS DECIMAL(38,0)) AS gross_profit,
       CAST(CASE WHEN revenue <> 0 THEN {sql_div_round("profit * 100", "revenue", 1)} END
            AS DECIMAL(10,1)) AS avg_margin_pct,
       {sql_div_round("revenue", "unique_customers", 0)} AS revenue_per_customer
FROM grouped ORDER BY total_revenue DESC, {cols}
"""


CATEGORY_PROFITABILITY_SQL = _profitability_sql(["categoryname"])

SUBCATEGORY_PROFITABILITY_SQL = _profitability_sql(["categoryname", "subcategoryname"])

CATEGORY_MONTHLY_PROFIT_SQL = f"""
WITH {_LINES_CTE},
grouped AS (
    SELECT CAST(date_trunc('month', orderdate) AS DATE) AS month, categoryname,
           sum(line_revenue) AS revenue, sum(line_revenue - line_cost) AS gross_profit
    FROM lines GROUP BY 1, 2
)
SELECT month, categoryname, revenue, gross_profit,
       CASE WHEN revenue <> 0 THEN CAST(gross_profit * 100 AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_pct
FROM grouped ORDER BY month, categoryname
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {_LINES_CTE},
per_product AS (
    SELECT categoryname, productkey, sum(line_revenue) AS revenue, sum(quantity) AS units
    FROM lines GROUP BY 1, 2 HAVING sum(line_revenue) IS NOT NULL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY categoryname ORDER BY revenue DESC, productkey) AS INTEGER)
               AS rank
    FROM per_product
)
SELECT categoryname, rank, productkey, revenue, CAST(units AS BIGINT) AS units
FROM ranked WHERE rank <= 10 ORDER BY categoryname, rank
"""

CATEGORY_CROSS_PURCHASE_SQL = f"""
WITH {_LINES_CTE},
bought AS (SELECT DISTINCT customerkey, categoryname FROM lines WHERE categoryname IS NOT NULL),
sizes AS (SELECT categoryname, count(*) AS customers FROM bought GROUP BY 1),
pairs AS (
    SELECT a.categoryname AS category_a, b.categoryname AS category_b, count(*) AS both_customers
    FROM bought a JOIN bought b ON a.customerkey = b.customerkey AND a.categoryname < b.categoryname
    GROUP BY 1, 2
)
SELECT p.category_a, p.category_b, p.both_customers, sa.customers AS customers_a, sb.customers AS customers_b,
       CAST(p.both_customers AS DOUBLE) * (SELECT count(DISTINCT customerkey) FROM bought)
           / (CAST(sa.customers AS DOUBLE) * sb.customers) AS lift
FROM pairs p JOIN sizes sa ON sa.categoryname = p.category_a JOIN sizes sb ON sb.categoryname = p.category_b
ORDER BY 1, 2
"""

CUSTOMER_PRIMARY_CATEGORY_SQL = f"""
WITH {_LINES_CTE},
per_cat AS (
    SELECT customerkey, categoryname, sum(line_revenue) AS revenue
    FROM lines WHERE categoryname IS NOT NULL AND line_revenue IS NOT NULL GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customerkey ORDER BY revenue DESC, categoryname) AS pos,
           sum(revenue) OVER (PARTITION BY customerkey) AS spend,
           count(*) OVER (PARTITION BY customerkey) AS categories
    FROM per_cat
)
SELECT customerkey, categoryname AS primary_category, revenue AS category_revenue,
       CASE WHEN spend <> 0 THEN CAST(revenue AS DOUBLE) / CAST(spend AS DOUBLE) END AS share, categories
FROM ranked WHERE pos = 1
"""

CATEGORY_REPEAT_RATE_SQL = f"""
WITH {CLEAN_SALES_CTE},
years AS (SELECT customerkey, CAST(year(min(orderdate)) AS INTEGER) AS cohort_year FROM sales GROUP BY 1),
bought AS (
    SELECT s.customerkey, p.categoryname, count(DISTINCT s.orderdate) AS days
    FROM sales s JOIN products p ON p.productkey = s.productkey GROUP BY 1, 2
)
SELECT cohort_year, categoryname, count(*) AS buyers, count(*) FILTER (WHERE days > 1) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE days > 1) AS DOUBLE) / count(*) AS repeat_rate
FROM bought JOIN years USING (customerkey) GROUP BY 1, 2 ORDER BY 1, 2
"""
