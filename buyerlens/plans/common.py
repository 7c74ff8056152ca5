"""Shared inputs of the named jobs, and the matching reference SQL fragments.

Each job reads the raw extracts from a data folder, or the stored sales and
cohort tables where the session names them.  The ``*_SQL`` constants restate, in DuckDB's dialect, what the jobs
compute; the test suite runs both and compares the rows.  Money in the SQL is
computed with integer arithmetic so both engines round identically.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from buyerlens.operators.cohorts import cohort_table
from buyerlens.session import output_root
from buyerlens.sources import tables
from buyerlens.sources.ingest import current_lines

# Session settings that name stored tables for the reports to read.
SALES_TABLE = "buyerlens.sales.table"
COHORT_TABLE = "buyerlens.cohort.table"


def table_folder(spark: SparkSession, data_dir: str, name: str, out_dir: str | None = None) -> str:
    """Folder of a written table: below ``out_dir``, else below a folder of the extract's own.

    The digest in that folder's name keeps the tables of different extracts apart.
    """
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{(out_dir or f'{output_root(spark)}/{digest}').rstrip('/')}/{name}"


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean sales table: the one named by SALES_TABLE, else current lines of ``order_lines`` in ``data_dir``."""
    if stored := spark.conf.get(SALES_TABLE, None):
        return spark.table(stored)
    return current_lines(tables.order_lines(spark, data_dir))


def cohort(spark: SparkSession, data_dir: str, demographics: bool = False) -> DataFrame:
    """The cohort table: the one named by COHORT_TABLE, else built with the shopper join if ``demographics`` is set."""
    if stored := spark.conf.get(COHORT_TABLE, None):
        return spark.table(stored)
    shoppers = tables.shoppers(spark, data_dir) if demographics else None
    return cohort_table(clean_sales(spark, data_dir), shoppers)


def sql_div_round(num: str, den: str, places: int) -> str:
    """DuckDB text for ``num / den`` rounded half away from zero to ``places``, exactly.

    Operands are exact numbers with at most six decimals; they are scaled to
    integers so the quotient is an integer division on HUGEINT.
    """
    x = f"(CAST(({num}) * 1000000 AS HUGEINT) * {10 ** places})"
    d = f"CAST(({den}) * 1000000 AS HUGEINT)"
    q = f"((2 * abs({x}) + abs({d})) // (2 * abs({d})) * sign({x}) * sign({d}))"
    if places == 0:
        return f"CAST({q} AS DECIMAL(38,0))"
    return f"(CAST({q} AS DECIMAL(38,0)) * CAST({10.0 ** -places:.{places}f} AS DECIMAL(38,{places})))"


USD_AMOUNT_SQL = sql_div_round("quantity * netprice", "exchangerate", 6)
USD_COST_SQL = sql_div_round("quantity * unitcost", "exchangerate", 6)

# Current copy per line; bad current copies are left out; USD amounts added.
CLEAN_SALES_CTE = f"""
ranked_copies AS (
    SELECT *, row_number() OVER (PARTITION BY orderkey, linenumber ORDER BY loaded_at DESC) AS copy_rank
    FROM order_lines
),
current_copies AS (
    SELECT * EXCLUDE (copy_rank) FROM ranked_copies WHERE copy_rank = 1
),
sales AS (
    SELECT orderkey, linenumber, orderdate, deliverydate, customerkey, storekey, productkey,
           quantity, unitprice, netprice, unitcost, upper(trim(currencycode)) AS currencycode,
           exchangerate, loaded_at, order_note,
           {USD_AMOUNT_SQL} AS usd_amount,
           {USD_COST_SQL} AS usd_cost
    FROM current_copies
    WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL
      AND (exchangerate IS NULL OR exchangerate > 0)
)"""

# The cohort table without demographics.
COHORT_CTE = CLEAN_SALES_CTE + """,
cohort_days AS (
    SELECT customerkey, orderdate, sum(usd_amount) AS total_net_revenue, count(*) AS num_orders
    FROM sales GROUP BY customerkey, orderdate
),
cohort AS (
    SELECT *, min(orderdate) OVER (PARTITION BY customerkey) AS first_purchase_date,
           CAST(year(min(orderdate) OVER (PARTITION BY customerkey)) AS INTEGER) AS cohort_year
    FROM cohort_days
)"""
