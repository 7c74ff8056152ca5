"""Approximate dashboard jobs: distinct customers and quantiles from sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerlens.operators import approx as ops
from buyerlens.operators.ltv import customer_ltv
from buyerlens.operators.products import product_lines
from buyerlens.operators.rfm import rfm_metrics
from buyerlens.plans.common import clean_sales, cohort, table_folder
from buyerlens.sources import tables
from buyerlens.sources.sinks import write_table


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buying customers per month (within a few percent)."""
    return ops.monthly_customers(clean_sales(spark, data_dir)).orderBy("month_of_year")


def approx_ltv_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate first and third quartiles of customer LTV with bounded rank error."""
    return ops.ltv_quartiles(customer_ltv(cohort(spark, data_dir)))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM scores from approximate quintile cut points, keeping tied customers together."""
    return ops.rfm_scores(rfm_metrics(cohort(spark, data_dir)))


def approx_category_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers and exact revenue per product category."""
    lines = product_lines(clean_sales(spark, data_dir), tables.products(spark, data_dir))
    return ops.category_customers(lines).orderBy("categoryname")


def customer_reach_summaries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a sketch of the customers of each month and category, and tell from these who stayed and who left.

    ``operators.approx.reach`` answers for any other months and categories from
    the same table, without reading sales again.
    """
    path = table_folder(spark, data_dir, "customer_reach", out_dir)
    lines = product_lines(clean_sales(spark, data_dir), tables.products(spark, data_dir))
    write_table(ops.reach_summaries(lines), path)
    return ops.yearly_reach(spark.read.parquet(path)).orderBy("year", "categoryname")
