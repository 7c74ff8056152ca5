"""Ingest jobs: the clean sales table, the quarantine and the cohort table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerlens.operators.cohorts import COHORT_COLUMNS, DAILY_COLUMNS, cohort_table, customer_daily_revenue
from buyerlens.plans.common import CLEAN_SALES_CTE, COHORT_CTE, clean_sales, table_folder
from buyerlens.sources import tables
from buyerlens.sources.ingest import CLEAN_COLUMNS, REJECT_COLUMNS, current_lines, rejected_lines
from buyerlens.sources.sinks import read_by_order_month, write_by_order_month, write_table


def sales_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean sales table partitioned by order month and return it.

    Reads ``order_lines`` with its declared schema, keeps the current copy of
    each line, leaves out bad current copies (see :func:`ingest_rejects`),
    normalises currency codes and adds exact USD amounts.  The table is
    replaced on every run, so a rerun or a restart never appends.
    """
    path = table_folder(spark, data_dir, "sales", out_dir)
    write_by_order_month(current_lines(tables.order_lines(spark, data_dir)), path)
    return read_by_order_month(spark, path).select(*CLEAN_COLUMNS)


def ingest_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantined current copies with their reason and return them."""
    path = table_folder(spark, data_dir, "sales_rejects", out_dir)
    write_table(rejected_lines(tables.order_lines(spark, data_dir)), path)
    return spark.read.parquet(path).select(*REJECT_COLUMNS)


def cohort_view_build(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      table: str | None = None) -> DataFrame:
    """Write the customer-day cohort table (with demographics) and return it.

    ``table`` also enters it in the catalog, replacing a view of that name.
    """
    current = current_lines(tables.order_lines(spark, data_dir))
    built = cohort_table(current, tables.shoppers(spark, data_dir))
    path = table_folder(spark, data_dir, "cohort", out_dir)
    write_table(built, path)
    stored = spark.read.parquet(path).select(*COHORT_COLUMNS)
    if table:
        stored.createOrReplaceTempView(table)
    return stored


def customer_daily_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD revenue and line count per customer-day, with demographics."""
    return customer_daily_revenue(clean_sales(spark, data_dir), tables.shoppers(spark, data_dir))


SALES_INGEST_SQL = f"WITH {CLEAN_SALES_CTE} SELECT * FROM sales"

INGEST_REJECTS_SQL = """
WITH ranked_copies AS (
    SELECT *, row_number() OVER (PARTITION BY orderkey, linenumber ORDER BY loaded_at DESC) AS copy_rank
    FROM order_lines
)
SELECT orderkey, linenumber, orderdate, customerkey, storekey, productkey, quantity, netprice,
       exchangerate, loaded_at,
       CASE WHEN customerkey IS NULL THEN 'null customerkey'
            WHEN orderdate IS NULL THEN 'null orderdate'
            ELSE 'bad exchangerate' END AS reason
FROM ranked_copies
WHERE copy_rank = 1 AND (customerkey IS NULL OR orderdate IS NULL OR exchangerate <= 0)
"""

_DEMOGRAPHICS_JOIN = """
FROM cohort c LEFT JOIN shoppers s ON s.customerkey = c.customerkey
"""

COHORT_VIEW_BUILD_SQL = f"""
WITH {COHORT_CTE}
SELECT c.customerkey, c.orderdate, c.total_net_revenue, c.num_orders,
       s.countryfull, s.age, s.givenname, s.surname, c.first_purchase_date, c.cohort_year
{_DEMOGRAPHICS_JOIN}"""

CUSTOMER_DAILY_REVENUE_SQL = f"""
WITH {COHORT_CTE}
SELECT c.customerkey, c.orderdate, c.total_net_revenue, c.num_orders,
       s.countryfull, s.age, s.givenname, s.surname
{_DEMOGRAPHICS_JOIN}"""

__all__ = [
    "sales_ingest", "ingest_rejects", "cohort_view_build", "customer_daily_revenue_report",
    "DAILY_COLUMNS",
]
