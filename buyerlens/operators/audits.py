"""Data-quality audits and exchange-rate repair.

The daily rate table is small and fixed in size (currencies x days).  Lines
find "the latest rate on or before the order day" through an equi-join on a
forward-filled calendar of rates, so the as-of lookup is an ordinary join
Spark can broadcast by size, not a range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerlens.functions.money import converted
from buyerlens.session import materialize
from buyerlens.sources.ingest import normalise_currency

USD_CODE = "USD"
CONTENT_COLUMNS = [
    "orderdate", "deliverydate", "customerkey", "storekey", "productkey", "quantity", "unitprice",
    "netprice", "unitcost", "currencycode", "exchangerate", "order_note",
]


def orphan_keys(lines: DataFrame, shoppers: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Current lines, distinct keys and USD revenue referring to rows a dimension lacks."""
    checks = [("shoppers", "customerkey", shoppers), ("products", "productkey", products),
              ("stores", "storekey", stores)]
    # One pass over the lines; only their keys are joined, so a key with very many lines is one row.
    counted = materialize(lines.groupBy(*(key for _, key, _ in checks)).agg(
        F.count(F.lit(1)).alias("n"), F.sum("usd_amount").alias("rev")))
    parts = []
    for name, key, dim in checks:
        per_key = counted.groupBy(key).agg(F.sum("n").alias("n"), F.sum("rev").cast("decimal(38,6)").alias("rev"))
        parts.append(per_key.join(dim.select(key), key, "left_anti").agg(
            F.lit(name).alias("dimension"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_lines"),
            F.count(F.lit(1)).alias("missing_keys"),
            F.coalesce(F.sum("rev").cast("decimal(38,6)"), F.lit(0).cast("decimal(38,6)")).alias("orphan_revenue"),
        ))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def duplicate_lines(order_lines: DataFrame) -> DataFrame:
    """Lines delivered more than once: copies, load versions and whether content changed.

    Content changed when the least and the greatest of a line's copies differ,
    nulls being equal.  Copies of one load are first collapsed in each map task,
    so even a line delivered very many times reaches the shuffle as few rows.
    """
    content = F.struct(*CONTENT_COLUMNS)
    loads = order_lines.groupBy("orderkey", "linenumber", "loaded_at").agg(
        F.count(F.lit(1)).alias("n"), F.min(content).alias("least"), F.max(content).alias("most"))
    per_line = loads.groupBy("orderkey", "linenumber").agg(
        F.sum("n").alias("copies"), F.count("loaded_at").alias("versions"),
        F.min("least").alias("least"), F.max("most").alias("most"))
    return (per_line.where(F.col("copies") > 1)
            .select("orderkey", "linenumber", "copies", "versions",
                    (~F.col("least").eqNullSafe(F.col("most"))).alias("changed")))


def filled_usd_rates(fx_rates: DataFrame) -> DataFrame:
    """``currencycode, rate_day, table_rate``: the latest USD rate on or before every day.

    Each currency's calendar runs from its first rate day to the last rate
    day in the table; gaps carry the previous rate forward.  The result has
    one row per currency and day, independent of the sales volume.
    """
    usd = (fx_rates.where(normalise_currency(F.col("fromcurrency")) == USD_CODE)
           .select(normalise_currency(F.col("tocurrency")).alias("currencycode"),
                   F.col("ratedate").alias("rate_day"), F.col("exchange").alias("rate"))
           .dropDuplicates(["currencycode", "rate_day"]))
    last_day = usd.agg(F.max("rate_day")).scalar()
    spans = usd.groupBy("currencycode").agg(F.min("rate_day").alias("first_day"))
    calendar = spans.select("currencycode", F.explode(F.sequence("first_day", last_day)).alias("rate_day"))
    # One row per day of one currency's calendar in each window partition.
    carry = (Window.partitionBy("currencycode").orderBy("rate_day")
             .rowsBetween(Window.unboundedPreceding, 0))
    return (calendar.join(usd, ["currencycode", "rate_day"], "left")
            .select("currencycode", "rate_day", F.last("rate", ignorenulls=True).over(carry).alias("table_rate")))


def with_table_rate(lines: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Lines with ``table_rate``: the USD rate of their currency as of the order day (or null)."""
    filled = filled_usd_rates(fx_rates)
    last_day = filled.agg(F.max("rate_day")).scalar()
    keyed = lines.withColumn("rate_day", F.least(F.col("orderdate"), last_day))
    return keyed.join(filled, ["currencycode", "rate_day"], "left").drop("rate_day")


def fill_rates(lines: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Fill missing line rates from the rate table and recompute USD amounts."""
    rated = with_table_rate(lines, fx_rates)
    source = (F.when(F.col("exchangerate").isNotNull(), F.lit("line"))
              .when(F.col("table_rate").isNotNull(), F.lit("table"))
              .otherwise(F.lit("none")))
    rate = F.coalesce(F.col("exchangerate"), F.col("table_rate")).cast("decimal(12,6)")
    filled = rated.withColumn("rate_source", source).withColumn("exchangerate", rate)
    return filled.withColumn("usd_amount", F.when(
        F.col("exchangerate") > 0, converted(F.col("netprice"), F.col("quantity"), F.col("exchangerate"))))


def rate_mismatches(lines: DataFrame, fx_rates: DataFrame, tolerance_per_mille: int = 5) -> DataFrame:
    """Lines whose own rate departs from the table rate by more than the tolerance.

    The threshold test is exact decimal arithmetic; ``rel_diff`` is reported
    as a double.
    """
    rated = with_table_rate(lines.where(F.col("exchangerate").isNotNull()), fx_rates)
    rated = rated.where(F.col("table_rate").isNotNull())
    diff = F.abs(F.col("exchangerate") - F.col("table_rate"))
    off = diff * F.lit(1000) > F.col("table_rate") * F.lit(tolerance_per_mille)
    return rated.where(off).select(
        "orderkey", "linenumber", "orderdate", "currencycode", "exchangerate", "table_rate",
        (diff.cast("double") / F.col("table_rate").cast("double")).alias("rel_diff"))
