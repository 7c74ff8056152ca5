"""Append-only Parquet tables in which every micro-batch owns one partition.

A micro-batch that Structured Streaming repeats after a stop replaces its own
partition and reads only those of its predecessors besides, so it writes the
same rows wherever the first attempt ended.  No batch rewrites history.

Tables that batches look things up in are split once more, by a coarse part of
their key.  A batch reads the parts that its own keys lie in and no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from buyerlens.functions.money import USD
from buyerlens.session import materialize
from buyerlens.sources.ingest import LINE_KEY, latest_copies
from buyerlens.sources.schemas import ORDER_LINES

BATCH = "_batch"
PART = "_part"
_LIVE = "_live"
# Order keys per part of a line log.  Keys rise with the order date, so a batch of recent lines needs few parts.
ORDERS_PER_PART = 1_000_000


class BatchLog:
    """Rows of a declared schema, partitioned by the micro-batch that wrote them and, within it, by column ``part``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, part: str | None = None):
        self.spark = spark
        self.path = path
        self.part = part
        self.columns = schema.fieldNames()
        self.schema = StructType([*schema.fields, StructField(BATCH, LongType())])
        empty = spark.createDataFrame([], schema).write.mode("ignore")
        (empty.partitionBy(part) if part else empty).parquet(f"{path}/{BATCH}=-1")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows = rows.select(*self.columns)
        if self.part:
            rows = rows.hint("rebalance", F.col(self.part))  # few files, and a large part still has several tasks
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        (writer.partitionBy(self.part) if self.part else writer).parquet(f"{self.path}/{BATCH}={batch_id}")

    def read(self, through: int | None = None) -> DataFrame:
        """Rows of all batches, or of those up to ``through``."""
        rows = self.spark.read.schema(self.schema).parquet(self.path)
        return rows if through is None else rows.where(F.col(BATCH) <= through)

    def written(self, batch_id: int) -> DataFrame:
        return self.read().where(F.col(BATCH) == batch_id)

    def near(self, batch_id: int) -> DataFrame:
        """Rows up to ``batch_id`` in the parts that this batch wrote to."""
        parts = [row[0] for row in self.written(batch_id).select(self.part).distinct().collect()]
        return self.read(batch_id).where(F.col(self.part).isin(parts))


class LineLog(BatchLog):
    """Copies of order lines; the current copy of a line is the one loaded last."""

    def __init__(self, spark: SparkSession, path: str, orders_per_part: int = ORDERS_PER_PART):
        super().__init__(spark, path, StructType([*ORDER_LINES.fields, StructField(PART, LongType())]), PART)
        self.orders_per_part = orders_per_part

    def append(self, batch: DataFrame, batch_id: int) -> None:
        part = F.floor(F.col("orderkey") / self.orders_per_part)
        self.write(latest_copies(batch.select(*ORDER_LINES.fieldNames())).withColumn(PART, part), batch_id)

    def add(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Append a batch; return its lines' current copies from before it and from after it."""
        self.append(batch, batch_id)
        keys = self.written(batch_id).select(*LINE_KEY)
        copies = materialize(self.near(batch_id).join(keys, LINE_KEY, "left_semi"))
        return latest_copies(copies.where(F.col(BATCH) < batch_id)), latest_copies(copies)

    def current(self) -> DataFrame:
        return latest_copies(self.read()).select(*ORDER_LINES.fieldNames())


class SumLog(BatchLog):
    """Number and revenue of sales lines by key, kept as what each micro-batch added and took away."""

    def __init__(self, spark: SparkSession, path: str, keys: str, part: str | None = None):
        fields = StructType.fromDDL(keys).fields
        self.keys = [f.name for f in fields if f.name != part]
        sums = StructType.fromDDL("lines bigint, priced bigint, revenue decimal(38,6)").fields
        super().__init__(spark, path, StructType([*fields, *sums]), part)

    def add(self, before: DataFrame, after: DataFrame, batch_id: int) -> None:
        """Take lines ``before`` away and add lines ``after``; both have the keys and ``usd_amount``."""
        def signed(lines: DataFrame, sign: int) -> DataFrame:
            usd = F.col("usd_amount")
            return lines.select(*self._grouping(), F.lit(sign).alias("lines"),
                                F.when(usd.isNull(), 0).otherwise(sign).alias("priced"),
                                F.coalesce(usd if sign > 0 else -usd, F.lit(0)).cast(USD).alias("revenue"))

        changes = self._summed(signed(before, -1).unionByName(signed(after, 1)))
        self.write(changes.where("lines <> 0 or priced <> 0 or revenue <> 0"), batch_id)

    def _grouping(self) -> list[str]:
        return [*self.keys, *([self.part] if self.part and self.part not in self.keys else [])]

    def _summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self._grouping()).agg(*[F.sum(c).alias(c) for c in ("lines", "priced", "revenue")])

    def totals(self, rows: DataFrame | None = None) -> DataFrame:
        """Keys that have lines, in all of the log or in ``rows`` of it; revenue is null where no line has an amount."""
        known: Column = F.when(F.col("priced") > 0, F.col("revenue"))
        return (self._summed(self.read() if rows is None else rows).where("lines > 0")
                .withColumn("revenue", known.cast(USD)).drop("priced"))


class ResultLog(BatchLog):
    """Result rows by key; a micro-batch replaces all rows of the keys that it names."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        fields = StructType.fromDDL(schema).fields
        super().__init__(spark, path, StructType([*fields, StructField(_LIVE, BooleanType())]))
        self.key = key

    def replace(self, keys: DataFrame, fresh: DataFrame, batch_id: int) -> None:
        """Put ``fresh`` in place of the rows of ``keys``; a key without fresh rows leaves the result."""
        self.write(keys.select(self.key).distinct().join(fresh.withColumn(_LIVE, F.lit(True)), self.key, "left"), batch_id)

    def result(self) -> DataFrame:
        rows = self.read()
        newest = rows.groupBy(self.key).agg(F.max(BATCH).alias(BATCH))
        return rows.join(newest, [self.key, BATCH]).where(_LIVE).select(*self.columns[:-1])
