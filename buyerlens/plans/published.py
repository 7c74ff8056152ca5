"""The cohort table published under a name, and the customer reports that read it by that name alone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.operators import churn, ltv, returning, rfm, trends
from buyerlens.operators.cohorts import cohort_table
from buyerlens.functions.dates import shift_months
from buyerlens.plans.common import table_folder
from buyerlens.session import materialize
from buyerlens.sources import tables
from buyerlens.sources.ingest import current_lines
from buyerlens.sources.sinks import publish, publish_bucketed, write_table

NAME = "cohort_analysis"
BY_CUSTOMER = "cohort_by_customer"
ROWS_PER_BUCKET = 4_000_000


def customer_reports(cohort: DataFrame, as_of: date | None = None) -> dict[str, tuple[DataFrame, str]]:
    """The six customer reports over a cohort table, each with the column that its total is taken from.

    ``as_of`` moves the day to which churn and recency refer (default: the latest order day).
    """
    monthly = trends.monthly_trends(cohort)
    values = materialize(ltv.customer_ltv(cohort))
    metrics = materialize(rfm.rfm_metrics(cohort, as_of))
    return {
        "monthly_revenue_trends": (monthly, "total_revenue"),
        "rolling_monthly_averages": (trends.rolling_averages(monthly), "total_revenue"),
        "ltv_tier_summary": (ltv.ltv_tier_summary(ltv.ltv_tiers(values, *ltv.quartile_values(values))), "total_ltv"),
        "churn_by_cohort": (churn.churn_by_cohort(churn.churn_status(churn.last_purchase(cohort), as_of)),
                            "num_customers"),
        "rfm_segment_summary": (rfm.rfm_summary(rfm.rfm_segments(rfm.rfm_scores(metrics))), "total_revenue"),
        "new_vs_returning_monthly": (returning.new_vs_returning(returning.purchase_types(cohort)), "total_revenue"),
    }


def cohort_by_customer(spark: SparkSession, data_dir: str, name: str = BY_CUSTOMER, out_dir: str | None = None,
                       rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Publish the cohort table as ``name``, each customer's days together, and return it.

    Lifetime value, last purchases and RFM figures group by customer.  Over
    this table they read their rows where they lie instead of shuffling them; set
    ``buyerlens.cohort.table`` to ``name`` to let all reports do so.  Order lines
    are at least as many as customer-days, so a bucket holds about
    ``rows_per_bucket`` rows at most.
    """
    lines = tables.order_lines(spark, data_dir)
    built = cohort_table(current_lines(lines), tables.shoppers(spark, data_dir))
    publish_bucketed(built, table_folder(spark, data_dir, name, out_dir), name, "customerkey",
                     ["customerkey", "orderdate"], 1 + lines.count() // rows_per_bucket)
    return spark.table(name)


def named_cohort_reports(spark: SparkSession, data_dir: str, as_of: date | None = None, name: str = NAME,
                         out_dir: str | None = None) -> DataFrame:
    """Publish the cohort table as ``name``, write six reports read from it, and set their totals beside its own.

    Returns one row per report: its rows, its total, and the same figure taken
    straight from the cohort table.
    """
    built = cohort_table(current_lines(tables.order_lines(spark, data_dir)), tables.shoppers(spark, data_dir))
    publish(built, table_folder(spark, data_dir, name, out_dir), name)
    cohort = spark.table(name)

    money = "decimal(38,6)"
    latest, revenue = cohort.agg(F.max("orderdate"), F.coalesce(F.sum("total_net_revenue"), F.lit(0)).cast(money)).first()
    cutoff = shift_months(F.lit(as_of or latest).cast("date"), -6)
    judged = cohort.where(F.col("first_purchase_date") < cutoff).agg(F.countDistinct("customerkey").cast(money)).first()[0]
    totals = None
    for report, (rows, column) in customer_reports(cohort, as_of).items():
        path = table_folder(spark, data_dir, f"{name}_reports/{report}", out_dir)
        write_table(rows, path)
        line = spark.read.parquet(path).agg(
            F.lit(report).alias("report"), F.count("*").alias("report_rows"),
            F.coalesce(F.sum(column), F.lit(0)).cast(money).alias("report_total"),
            F.lit(judged if report == "churn_by_cohort" else revenue).cast(money).alias("table_total"))
        totals = line if totals is None else totals.unionByName(line)
    return totals
