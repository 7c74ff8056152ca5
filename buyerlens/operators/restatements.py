"""How each month's reported revenue changed as late, corrected and rejected lines came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerlens.functions.dates import month_start, utc_date
from buyerlens.sources.ingest import LINE_KEY, reject_reason, with_usd_amounts

FACTS = ["orderdate", "customerkey", "quantity", "netprice", "unitcost", "exchangerate"]


def restatement_history(order_lines: DataFrame) -> DataFrame:
    """Changes of each order month's lines and revenue, by the month in which they became known.

    A month's books take every line as its last copy loaded by then states it.
    That copy holds until a later month brings another, so each line turns into
    signed changes: the new state comes in, the one before goes out.  All copies
    are read once, and those of a line within one month become one row before
    the shuffle.
    """
    known = month_start(utc_date(F.col("loaded_at")))
    states = (order_lines.groupBy(*LINE_KEY, known.alias("known_month"))
              .agg(F.max(F.struct("loaded_at", *FACTS)).alias("copy")).select(*LINE_KEY, "known_month", "copy.*"))
    good = reject_reason().isNull()
    state = F.when(good, F.struct(month_start(F.col("orderdate")).alias("order_month"),
                                  F.coalesce("usd_amount", F.lit(0)).cast("decimal(38,6)").alias("revenue")))
    history = Window.partitionBy(*LINE_KEY).orderBy("known_month")
    changes = (with_usd_amounts(states).withColumn("now", state).withColumn("before", F.lag("now").over(history))
               .select("known_month", F.explode(F.array(
                   F.struct(F.lit(1).alias("sign"), F.col("now").alias("state")),
                   F.struct(F.lit(-1).alias("sign"), F.col("before").alias("state")))).alias("change"))
               .where("change.state is not null"))
    monthly = changes.groupBy(F.col("change.state.order_month").alias("order_month"), "known_month").agg(
        F.sum("change.sign").alias("lines_change"),
        F.sum(F.when(F.col("change.sign") > 0, F.col("change.state.revenue")).otherwise(-F.col("change.state.revenue")))
        .cast("decimal(38,6)").alias("revenue_change"))
    books = Window.partitionBy("order_month").orderBy("known_month")  # one row per month of change
    return (monthly.where("lines_change != 0 or revenue_change != 0")
            .select("order_month", "known_month", F.sum("lines_change").over(books).alias("lines"),
                    F.sum("revenue_change").over(books).cast("decimal(38,6)").alias("revenue"),
                    "lines_change", "revenue_change"))
