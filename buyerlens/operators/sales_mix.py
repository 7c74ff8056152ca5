"""Order, basket, currency, channel and store views over the clean sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from buyerlens.functions.dates import month_start, months_apart, utc_date
from buyerlens.functions.money import div_round, ratio
from buyerlens.session import materialize

USD = DecimalType(38, 6)
ONLINE_COUNTRY = "Online"


def revenue_by_currency(lines: DataFrame) -> DataFrame:
    """Lines, local-currency and USD revenue per (order month, currency)."""
    local = F.col("quantity").cast(DecimalType(10, 0)) * F.col("netprice")
    grouped = lines.groupBy(month_start(F.col("orderdate")).alias("order_month"), "currencycode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(local).alias("local_revenue"),
        F.sum("usd_amount").alias("usd_revenue"),
    )
    return grouped.withColumn("local_revenue", F.col("local_revenue").cast(USD))


def monthly_orders(lines: DataFrame) -> DataFrame:
    """Distinct orders, lines, USD revenue and average order value per order month."""
    per_order = lines.groupBy(month_start(F.col("orderdate")).alias("order_month"), "orderkey").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("usd_amount").alias("revenue"))
    monthly = per_order.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").alias("lines"),
        F.sum("revenue").alias("revenue"),
    )
    return monthly.withColumn("avg_order_value", ratio(F.col("revenue"), F.col("orders")))


def basket_sizes(lines: DataFrame) -> DataFrame:
    """Orders, revenue and units by the number of current lines in the order."""
    per_order = lines.groupBy("orderkey").agg(
        F.count(F.lit(1)).alias("lines_in_order"),
        F.sum("usd_amount").alias("revenue"),
        F.sum("quantity").alias("units"),
    )
    return per_order.groupBy("lines_in_order").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
    )


def channel_of(countryname) -> F.Column:
    """'online' for the web shop, 'store' for a known store, 'unknown' otherwise."""
    return (F.when(countryname == ONLINE_COUNTRY, F.lit("online"))
            .when(countryname.isNotNull(), F.lit("store"))
            .otherwise(F.lit("unknown")))


def with_buyers_and_orders(orders: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Distinct customers, distinct orders and the totals of ``sums`` per group.

    ``orders`` holds sales already reduced to customers' orders and is read
    twice, once for each distinct count, so that no row is multiplied.
    """
    per_order = orders.groupBy(*keys, "orderkey").agg(*(F.sum(c).alias(c) for c in sums))
    counted = per_order.groupBy(*keys).agg(F.count(F.lit(1)).alias("orders"), *(F.sum(c).alias(c) for c in sums))
    buyers = orders.select(*keys, "customerkey").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("customers"))
    return counted.join(buyers, keys)


def channel_revenue(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Customers, orders and USD revenue per (order month, channel).

    The store dimension is tiny and fixed; the join is left to Spark's
    size-checked broadcast.  ``countryname`` is never null for a known store,
    so a missing match means an unknown store.
    """
    joined = lines.join(stores.select("storekey", "countryname"), "storekey", "left")
    orders = materialize(joined.groupBy(
        month_start(F.col("orderdate")).alias("order_month"), channel_of(F.col("countryname")).alias("channel"),
        "customerkey", "orderkey").agg(F.sum("usd_amount").alias("revenue")))
    return with_buyers_and_orders(orders, ["order_month", "channel"], ["revenue"]).select(
        "order_month", "channel", "customers", "orders", "revenue")


def store_ranking(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """USD revenue and customers per known store, ranked within its country (ties share a rank)."""
    joined = lines.join(stores.select("storekey", "countryname"), "storekey", "inner")
    per_customer = joined.groupBy("storekey", "countryname", "customerkey").agg(
        F.sum("usd_amount").alias("revenue"))
    per_store = per_customer.groupBy("storekey", "countryname").agg(
        F.coalesce(F.sum("revenue"), F.lit(0).cast(USD)).alias("revenue"),
        F.count(F.lit(1)).alias("customers"),
    )
    # One row per store: the store dimension bounds every country window.
    in_country = Window.partitionBy("countryname").orderBy(F.col("revenue").desc())
    return per_store.withColumn("country_rank", F.rank().over(in_country).cast("int")).select(
        "storekey", "countryname", "revenue", "customers", "country_rank")


def late_arrivals(lines: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per order month: lines, lines loaded more than ``late_after_days`` late, and the longest delay."""
    delay = F.datediff(utc_date(F.col("loaded_at")), F.col("orderdate"))
    grouped = lines.groupBy(month_start(F.col("orderdate")).alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(delay > late_after_days, F.lit(1))).alias("late_lines"),
        F.max(delay).alias("max_delay_days"),
    )
    return grouped.select("order_month", "lines", "late_lines",
                          ratio(F.col("late_lines"), F.col("lines")).alias("late_share"),
                          F.col("max_delay_days").cast("int").alias("max_delay_days"))


def revenue_per_open_month(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue of every store by calendar month with an open day, and its rank within the country.

    A store is open from ``opendate`` to ``closedate`` or the latest order day
    of all lines, whichever is earlier.  Lines are reduced to one row per store
    before the join, so the windows hold one row per store.
    """
    sold = lines.groupBy("storekey").agg(F.sum("usd_amount").alias("revenue"), F.max("orderdate").alias("last_day"))
    known = stores.select("storekey", "countryname", "opendate", "closedate", F.lit(True).alias("known"))
    until = F.least("closedate", F.max("last_day").over(Window.partitionBy()))
    months = F.when(until >= F.col("opendate"), months_apart(F.col("opendate"), until) + 1).otherwise(0)
    per_store = (sold.join(known, "storekey", "full").withColumn("open_months", months).where("known")
                 .withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(USD))
                 .withColumn("revenue_per_open_month",
                             div_round(F.col("revenue"), F.nullif("open_months", F.lit(0)), 6)))
    best_first = Window.partitionBy("countryname").orderBy(F.desc_nulls_last("revenue_per_open_month"))
    rank = F.when(F.col("revenue_per_open_month").isNotNull(), F.rank().over(best_first))
    return per_store.select("storekey", "countryname", "revenue", "open_months", "revenue_per_open_month",
                            rank.alias("country_rank"))
