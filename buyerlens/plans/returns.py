"""Jobs on returned goods: net sales, net revenue by category and the refund reserve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerlens.operators import returns as ops
from buyerlens.plans.common import CLEAN_SALES_CTE, clean_sales, sql_div_round, table_folder
from buyerlens.sources import tables
from buyerlens.sources.sinks import read_by_order_month, write_by_order_month, write_table


def net_sales_after_returns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every sales line net of its refunds, and the returns that fit no line; return the net lines.

    The net lines go to ``net_sales``, by order month, and returns with missing or
    negative values or without a sales line to ``returns_rejects`` with the reason.
    Both tables are replaced on every run.
    """
    returns = tables.returns(spark, data_dir)
    path = table_folder(spark, data_dir, "net_sales", out_dir)
    write_by_order_month(ops.net_sales(clean_sales(spark, data_dir), returns), path)
    net = read_by_order_month(spark, path)
    write_table(ops.rejected_returns(returns, net), table_folder(spark, data_dir, "returns_rejects", out_dir))
    return net.select(*ops.NET_SALES_COLUMNS)


def rejected_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns left out of the net sales, with the reason."""
    return ops.rejected_returns(tables.returns(spark, data_dir), clean_sales(spark, data_dir))


def net_revenue_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue net of returns per product category, and the share of revenue refunded."""
    net = ops.net_sales(clean_sales(spark, data_dir), tables.returns(spark, data_dir))
    return ops.net_category_months(net, tables.products(spark, data_dir)).orderBy("order_month", "categoryname")


def refund_reserve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds still to come on each month's sales, so that recent months can be reported net of returns."""
    return ops.refund_reserve(clean_sales(spark, data_dir), tables.returns(spark, data_dir)).orderBy("order_month")


_NET_CTE = f"""{CLEAN_SALES_CTE},
latest_returns AS (
    SELECT * FROM returns QUALIFY row_number() OVER (PARTITION BY returnkey ORDER BY loaded_at DESC) = 1
),
refunds AS (
    SELECT s.orderkey, s.linenumber, s.orderdate, r.returndate, r.quantity,
           {sql_div_round("r.refundamount", "s.exchangerate", 6)} AS refund
    FROM latest_returns r JOIN sales s ON s.orderkey = r.orderkey AND s.linenumber = r.linenumber
    WHERE r.quantity >= 0 AND r.refundamount >= 0
),
line_refunds AS (
    SELECT orderkey, linenumber, CAST(sum(quantity) AS BIGINT) AS returned_quantity, sum(refund) AS refund
    FROM refunds GROUP BY ALL
),
net AS (
    SELECT s.orderkey, s.linenumber, s.orderdate, s.customerkey, s.productkey, s.usd_amount,
           coalesce(f.returned_quantity, 0) AS returned_quantity,
           CASE WHEN f.orderkey IS NULL THEN 0 ELSE f.refund END AS refund_usd,
           s.usd_amount - CASE WHEN f.orderkey IS NULL THEN 0 ELSE f.refund END AS net_usd_amount
    FROM sales s LEFT JOIN line_refunds f ON f.orderkey = s.orderkey AND f.linenumber = s.linenumber
)"""

NET_SALES_AFTER_RETURNS_SQL = f"WITH {_NET_CTE} SELECT * FROM net"

REJECTED_RETURNS_SQL = f"""
WITH {_NET_CTE}
SELECT r.returnkey, r.orderkey, r.linenumber, r.returndate, r.quantity, r.refundamount, r.loaded_at,
       CASE WHEN r.quantity IS NULL OR r.quantity < 0 THEN 'bad quantity'
            WHEN r.refundamount IS NULL OR r.refundamount < 0 THEN 'bad refundamount'
            ELSE 'no such sales line' END AS quarantine_reason
FROM latest_returns r LEFT JOIN sales s ON s.orderkey = r.orderkey AND s.linenumber = r.linenumber
WHERE s.orderkey IS NULL OR r.quantity IS NULL OR r.quantity < 0 OR r.refundamount IS NULL OR r.refundamount < 0
"""

NET_REVENUE_BY_CATEGORY_MONTH_SQL = f"""
WITH {_NET_CTE},
summed AS (
    SELECT CAST(date_trunc('month', orderdate) AS DATE) AS order_month, p.categoryname,
           coalesce(sum(usd_amount), 0) AS gross_revenue, coalesce(sum(refund_usd), 0) AS refunds
    FROM net LEFT JOIN products p ON p.productkey = net.productkey
    GROUP BY ALL
)
SELECT *, gross_revenue - refunds AS net_revenue,
       CAST(refunds AS DOUBLE) / nullif(CAST(gross_revenue AS DOUBLE), 0) AS refunded_share
FROM summed
"""

# Refunds of every order month by age, each month's known ages only; then growth from age to age.
REFUND_RESERVE_SQL = f"""
WITH {_NET_CTE},
ending AS (
    SELECT CASE WHEN max(orderdate) = last_day(max(orderdate)) THEN max(orderdate)
                ELSE CAST(date_trunc('month', max(orderdate)) AS DATE) - 1 END AS last_day
    FROM sales
),
months AS (
    SELECT CAST(date_trunc('month', orderdate) AS DATE) AS order_month, coalesce(sum(usd_amount), 0) AS gross_revenue,
           date_diff('month', order_month, (SELECT last_day FROM ending)) AS observed
    FROM sales WHERE orderdate <= (SELECT last_day FROM ending) GROUP BY 1
),
aged AS (
    SELECT CAST(date_trunc('month', orderdate) AS DATE) AS order_month,
           greatest(date_diff('month', orderdate, returndate), 0) AS age, refund
    FROM refunds WHERE returndate <= (SELECT last_day FROM ending)
),
ladder AS (
    SELECT m.order_month, m.gross_revenue, m.observed, k.age,
           coalesce((SELECT sum(a.refund) FROM aged a WHERE a.order_month = m.order_month AND a.age <= k.age), 0) AS so_far
    FROM months m JOIN (SELECT unnest(range(0, 1000)) AS age) k ON k.age <= m.observed
),
growth AS (
    SELECT b.age, coalesce(CAST(sum(n.so_far) AS DOUBLE) / nullif(CAST(sum(b.so_far) AS DOUBLE), 0), 1) AS growth
    FROM ladder b JOIN ladder n ON n.order_month = b.order_month AND n.age = b.age + 1
    GROUP BY b.age
)
SELECT l.order_month, any_value(l.gross_revenue) AS gross_revenue, any_value(l.so_far) AS refunds_so_far,
       CAST(any_value(l.so_far) AS DOUBLE) * coalesce(product(g.growth), 1) AS expected_refunds,
       CAST(any_value(l.so_far) AS DOUBLE) * (coalesce(product(g.growth), 1) - 1) AS reserve
FROM ladder l LEFT JOIN growth g ON g.age >= l.observed
WHERE l.age = l.observed
GROUP BY l.order_month
"""
