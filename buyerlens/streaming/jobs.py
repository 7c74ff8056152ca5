"""Structured Streaming jobs over a stream of order-line copies.

Each job reads copies with ``readStream`` (declared schema, file source) and
hands every micro-batch to a ``foreachBatch`` sink.  The sink appends the batch
to a log of copies and looks up which copies it supersedes, in the parts of the
log that hold the batch's own orders.  What the batch took away and added then
goes to a log of sums by customer, month or day, from which only the results of
changed keys are worked out anew.  All logs are partitioned by batch, so a batch
repeated after a stop replaces what its first attempt left, and Spark's
checkpoint makes a restart resume at the first uncommitted batch.

After any batch, results equal the batch job over all copies seen so far.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from buyerlens.functions.dates import month_start, utc_midnight_micros
from buyerlens.functions.money import converted
from buyerlens.operators.returning import split_report
from buyerlens.operators.trends import monthly_trends
from buyerlens.sources.ingest import clean_current, normalise_currency, reject_current
from buyerlens.sources.schemas import ORDER_LINES
from buyerlens.streaming.log import BATCH, PART, BatchLog, LineLog, ResultLog, SumLog

ON_TIME_DAYS = 8
# Parts of the sums by customer; a batch reads those that its customers fall in.
CUSTOMER_PARTS = 32


def line_copy_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of order-line copies landing as Parquet files in ``source_dir``; by default all that wait form one batch."""
    reader = spark.readStream.schema(ORDER_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def run_to_end(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Process everything available now, in micro-batches, then stop (resumable)."""
    query = (stream.writeStream.foreachBatch(sink)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query


def _customer_part() -> Column:
    return F.pmod(F.xxhash64("customerkey"), F.lit(CUSTOMER_PARTS)).cast("int")


class IngestSink:
    """Keeps the clean sales table and the quarantine current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lines = LineLog(spark, f"{self.root}/line_copies")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.lines.append(batch, batch_id)

    def changes(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Append a batch; return the clean sales lines that it takes away and those that it adds."""
        before, after = (clean_current(copies).withColumns({"month": month_start(F.col("orderdate")), PART: _customer_part()})
                         for copies in self.lines.add(batch, batch_id))
        return before, after

    def sales(self) -> DataFrame:
        return clean_current(self.lines.current())

    def rejects(self) -> DataFrame:
        return reject_current(self.lines.current())


class MonthlyRevenueSink(IngestSink):
    """Keeps monthly revenue, distinct customers and revenue per customer current."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.customers = SumLog(spark, f"{self.root}/customer_months", "month date, customerkey bigint", "month")
        self.months = ResultLog(
            spark, f"{self.root}/monthly_revenue",
            "month_of_year date, total_revenue decimal(38,6), total_number_of_customers bigint, "
            "avg_revenue_per_customer double", "month_of_year")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.customers.add(*self.changes(batch, batch_id), batch_id)
        touched = self.customers.written(batch_id).select(F.col("month").alias("month_of_year"))
        customer_months = self.customers.totals(self.customers.near(batch_id)).select(
            "customerkey", F.col("month").alias("orderdate"), F.col("revenue").alias("total_net_revenue"))
        self.months.replace(touched, monthly_trends(customer_months), batch_id)

    def result(self) -> DataFrame:
        return self.months.result()


class CustomerLtvSink(IngestSink):
    """Upserts lifetime value and latest load time of every customer a batch touched."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.loads = SumLog(spark, f"{self.root}/customer_loads",
                            f"customerkey bigint, loaded_at timestamp, {PART} int", PART)
        self.customers = ResultLog(spark, f"{self.root}/customer_ltv",
                                   "customerkey bigint, total_ltv decimal(38,6), last_loaded_at timestamp", "customerkey")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.loads.add(*self.changes(batch, batch_id), batch_id)
        touched = self.loads.written(batch_id).select("customerkey").distinct()
        loads = self.loads.totals(self.loads.near(batch_id).join(touched, "customerkey", "left_semi"))
        fresh = loads.groupBy("customerkey").agg(
            F.sum("revenue").alias("total_ltv"), F.max("loaded_at").alias("last_loaded_at"))
        self.customers.replace(touched, fresh, batch_id)

    def result(self) -> DataFrame:
        return self.customers.result()


class NewVsReturningSink(IngestSink):
    """Keeps the monthly split of new and returning customers current.

    A late line that becomes a customer's first purchase moves their first
    month: the old one turns Returning and the new one New.  Each batch compares
    its customers' months from before it and from after it, and logs by how much
    the split of each month changed.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.customers = SumLog(spark, f"{self.root}/customer_months",
                                f"customerkey bigint, month date, {PART} int", PART)
        self.split = SumLog(spark, f"{self.root}/monthly_split", "month date, is_new boolean")

    def _labelled(self, rows: DataFrame) -> DataFrame:
        """One row per customer and month, New in the customer's first month."""
        first = F.min("month").over(Window.partitionBy("customerkey"))
        return self.customers.totals(rows).select(
            "month", (F.col("month") == first).alias("is_new"), F.col("revenue").alias("usd_amount"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.customers.add(*self.changes(batch, batch_id), batch_id)
        touched = self.customers.written(batch_id).select("customerkey").distinct()
        after = self.customers.near(batch_id).join(touched, "customerkey", "left_semi")
        self.split.add(self._labelled(after.where(F.col(BATCH) < batch_id)), self._labelled(after), batch_id)

    def result(self) -> DataFrame:
        """Here a "line" of the log is a customer's month."""
        return split_report(self.split.totals().withColumnRenamed("lines", "customers"))


class DailyCurrencySink:
    """Daily revenue per currency from copies loaded at most seven days after the order day.

    A copy is on time when it loads before 00:00 UTC of the order day plus
    eight days; later copies go to a side table and are only counted, exact
    repeats each.  Once eight days have passed no on-time copy of a day can
    arrive, so its lines and revenue are final and no batch touches them again;
    its count of dropped copies can still grow.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lines = LineLog(spark, f"{self.root}/on_time_copies")
        self.dropped = BatchLog(spark, f"{self.root}/dropped_copies", ORDER_LINES)
        self.days = SumLog(spark, f"{self.root}/daily_currency_revenue", "orderdate date, currencycode string")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        dated = batch.where(F.col("orderdate").isNotNull())
        on_time: Column = F.unix_micros(F.col("loaded_at")) < utc_midnight_micros(F.col("orderdate"), ON_TIME_DAYS)
        self.dropped.write(dated.where(~on_time), batch_id)
        usd = F.when(F.col("exchangerate") > 0,
                     converted(F.col("netprice"), F.col("quantity"), F.col("exchangerate")))
        before, after = (copies.select("orderdate", normalise_currency(F.col("currencycode")).alias("currencycode"),
                                       usd.alias("usd_amount"))
                         for copies in self.lines.add(dated.where(on_time), batch_id))
        self.days.add(before, after, batch_id)

    def result(self) -> DataFrame:
        dropped = (self.dropped.read()
                   .groupBy("orderdate", normalise_currency(F.col("currencycode")).alias("currencycode"))
                   .agg(F.count(F.lit(1)).alias("late_copies")))
        return (self.days.totals().withColumnRenamed("revenue", "usd_revenue").join(dropped, ["orderdate", "currencycode"], "full")
                .select("orderdate", "currencycode", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                        "usd_revenue", F.coalesce("late_copies", F.lit(0)).cast("bigint").alias("late_copies")))
