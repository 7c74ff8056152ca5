"""New-versus-returning jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerlens.operators import returning as ops
from buyerlens.plans.common import COHORT_CTE, cohort


def purchase_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """New or Returning label per customer purchase day."""
    return ops.purchase_types(cohort(spark, data_dir))


def new_vs_returning_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts and revenue of new versus returning customers."""
    return ops.new_vs_returning(ops.purchase_types(cohort(spark, data_dir))).orderBy("month")


_TYPES_CTE = COHORT_CTE + """,
types AS (
    SELECT customerkey, orderdate, CAST(date_trunc('month', orderdate) AS DATE) AS order_month,
           total_net_revenue,
           CASE WHEN date_trunc('month', orderdate) = date_trunc('month', first_purchase_date)
                THEN 'New' ELSE 'Returning' END AS customer_type
    FROM cohort
)"""

PURCHASE_TYPES_SQL = f"WITH {_TYPES_CTE} SELECT * FROM types"
