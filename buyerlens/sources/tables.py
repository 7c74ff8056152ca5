"""Readers for the raw extracts, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerlens.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shoppers")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stores")


def fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fx_rates")


def returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "returns")
