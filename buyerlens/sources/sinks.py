"""Writers for the tables the jobs publish.

Every write replaces the whole table (``overwrite``), so a rerun or a restart
after a stop never appends a second copy of the rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.functions.dates import month_start


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish(df: DataFrame, folder: str, name: str) -> None:
    """Write a new version of a table and let the catalog view ``name`` show it.

    The view changes over only once all files are written, so a reader sees the
    earlier version or the new one, never a part.  Files of earlier versions stay
    in ``folder`` for readers that still use them.
    """
    spark, path = df.sparkSession, f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")


def publish_bucketed(df: DataFrame, folder: str, name: str, key: str, order_by: list[str], buckets: int) -> None:
    """Like :func:`publish`, with rows laid out in ``buckets`` files by ``key``, each sorted by ``order_by``.

    Grouping, windows and joins by ``key`` over the view then need no shuffle.
    """
    version = uuid.uuid4().hex
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(*order_by)
     .option("path", f"{folder.rstrip('/')}/{version}").saveAsTable(f"{name}_{version}"))
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {name}_{version}")


def write_by_order_month(lines: DataFrame, path: str, date_col: str = "orderdate",
                         order_cols: tuple[str, ...] = ("orderkey", "linenumber")) -> None:
    """Write sales lines partitioned by ``order_month`` (first day of the order month).

    Lines are range-partitioned on (month, order key) first, so each task
    writes one or two month folders instead of one file per month per task,
    and no month lands whole in a single task.
    """
    monthly = lines.withColumn("order_month", month_start(F.col(date_col)))
    monthly = monthly.repartitionByRange("order_month", *order_cols)
    write_table(monthly, path, ["order_month"])


def read_by_order_month(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_by_order_month`, without the partition column."""
    return spark.read.parquet(path).drop("order_month")
