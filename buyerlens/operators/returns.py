"""Returned goods: refunds by sales line, revenue net of them, and refunds still to come.

A return record can be delivered several times; the copy loaded last counts.
Returns are far fewer than sales lines and are matched by the lines' own key, on
which the clean sales table is partitioned already, so only returns move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyerlens.functions.dates import month_start, months_apart
from buyerlens.functions.money import USD, as_double, converted, ratio
from buyerlens.session import materialize
from buyerlens.sources.ingest import LINE_KEY

NET_SALES_COLUMNS = ["orderkey", "linenumber", "orderdate", "customerkey", "productkey", "usd_amount",
                     "returned_quantity", "refund_usd", "net_usd_amount"]
REJECTED_RETURN_COLUMNS = ["returnkey", "orderkey", "linenumber", "returndate", "quantity", "refundamount",
                           "loaded_at", "quarantine_reason"]

# Quarantine reasons, in the order they are tested.
BAD_QUANTITY = "bad quantity"
BAD_REFUND = "bad refundamount"
UNKNOWN_LINE = "no such sales line"


def latest_returns(returns: DataFrame) -> DataFrame:
    """One row per return: the copy loaded last."""
    newest_first = Window.partitionBy("returnkey").orderBy(F.col("loaded_at").desc())
    return returns.withColumn("_copy", F.row_number().over(newest_first)).where("_copy = 1").drop("_copy")


def _bad_values() -> Column:
    """Why a return's own values rule it out, or null."""
    def bad(name: str) -> Column:
        return F.col(name).isNull() | (F.col(name) < 0)

    return F.when(bad("quantity"), F.lit(BAD_QUANTITY)).when(bad("refundamount"), F.lit(BAD_REFUND))


def _usable(returns: DataFrame) -> DataFrame:
    """Latest copies with good values, named apart from the columns of sales lines."""
    return latest_returns(returns).where(_bad_values().isNull()).select(
        *LINE_KEY, "returnkey", "returndate", F.col("quantity").alias("units_back"), "refundamount")


def _refund_usd() -> Column:
    return converted(F.col("refundamount"), F.lit(1), F.col("exchangerate"))


def rejected_returns(returns: DataFrame, lines: DataFrame) -> DataFrame:
    """Returns with missing or negative values, or without a current sales line, and the reason."""
    known = lines.select(*LINE_KEY, F.lit(True).alias("_known"))
    reason = F.coalesce(_bad_values(), F.when(F.col("_known").isNull(), F.lit(UNKNOWN_LINE)))
    return (latest_returns(returns).join(known, LINE_KEY, "left").withColumn("quarantine_reason", reason)
            .where("quarantine_reason is not null").select(*REJECTED_RETURN_COLUMNS))


def net_sales(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Every sales line with the units brought back, their refund and the revenue left, all its returns included.

    A refund is unknown where the line has no exchange rate.  Nothing is capped:
    more may come back than was sold.
    """
    own = ["orderdate", "customerkey", "productkey", "usd_amount"]
    matched = lines.select(*LINE_KEY, *own, "exchangerate").join(_usable(returns), LINE_KEY, "left")
    refund = F.when(F.count("returnkey") == 0, F.lit(0)).otherwise(F.sum(_refund_usd())).cast(USD)
    summed = matched.groupBy(*LINE_KEY, *own).agg(
        F.coalesce(F.sum("units_back"), F.lit(0)).cast("bigint").alias("returned_quantity"), refund.alias("refund_usd"))
    return summed.withColumn("net_usd_amount", (F.col("usd_amount") - F.col("refund_usd")).cast(USD)) \
        .select(*NET_SALES_COLUMNS)


def _total(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).cast(USD)


def net_category_months(net_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, refunds and what is left by the month of the sale and the product's category.

    Lines are summed by product first, so the join with products sees few rows.
    Products without a category and unknown products share one null group.
    """
    by_product = net_lines.groupBy(month_start(F.col("orderdate")).alias("order_month"), "productkey").agg(
        F.sum("usd_amount").alias("usd_amount"), F.sum("refund_usd").alias("refund_usd"))
    named = by_product.join(products.select("productkey", "categoryname"), "productkey", "left")
    summed = named.groupBy("order_month", "categoryname").agg(
        _total("usd_amount").alias("gross_revenue"), _total("refund_usd").alias("refunds"))
    return summed.select(
        "order_month", "categoryname", "gross_revenue", "refunds",
        (F.col("gross_revenue") - F.col("refunds")).cast(USD).alias("net_revenue"),
        ratio(F.col("refunds"), F.col("gross_revenue")).alias("refunded_share"))


def sales_by_return_month(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Revenue and refunds by order month and month of return (null: not returned), with the latest order day of each.

    A line with several returns adds its revenue once.
    """
    matched = lines.select(*LINE_KEY, "orderdate", "usd_amount", "exchangerate").join(_usable(returns), LINE_KEY, "left")
    once = F.row_number().over(Window.partitionBy(*LINE_KEY).orderBy("returnkey")) == 1
    return (matched.select(
        month_start(F.col("orderdate")).alias("order_month"), month_start(F.col("returndate")).alias("return_month"),
        "orderdate", F.when(once, F.col("usd_amount")).alias("revenue"), _refund_usd().alias("refund"))
        .groupBy("order_month", "return_month")
        .agg(_total("revenue").alias("revenue"), _total("refund").alias("refund"), F.max("orderdate").alias("last_day")))


def refund_reserve(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Refunds still to come on each month's sales, by the chain-ladder method.

    How much the refunds of older months grew from one age (in months since the
    sale) to the next tells how much those of recent months will.  Only complete
    months count.  All but the first aggregation works on one row per order month
    and age, which grow with the length of the history alone.
    """
    sales = materialize(sales_by_return_month(lines, returns))
    last_day = sales.agg(F.max("last_day")).scalar()
    last_month = F.when(last_day == F.last_day(last_day), month_start(last_day)).otherwise(
        F.add_months(month_start(last_day), -1))
    sales = sales.where(F.col("order_month") <= last_month)

    age = F.greatest(months_apart(F.col("order_month"), F.col("return_month")), F.lit(0))
    refunds = (sales.where(F.col("return_month") <= last_month).groupBy("order_month", age.alias("age"))
               .agg(F.sum("refund").alias("refund")))
    months = (sales.groupBy("order_month").agg(_total("revenue").alias("gross_revenue"))
              .withColumn("observed", months_apart(F.col("order_month"), last_month)))

    by_age = Window.partitionBy("order_month").orderBy("age")
    ladder = (months.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("observed"))))
              .join(refunds, ["order_month", "age"], "left")
              .withColumn("so_far", F.coalesce(F.sum("refund").over(by_age), F.lit(0)).cast(USD))
              .withColumn("next", F.lead("so_far").over(by_age)))
    growth = ladder.groupBy("age").agg(F.coalesce(
        ratio(F.sum("next"), F.sum(F.when(F.col("next").isNotNull(), F.col("so_far")))), F.lit(1.0)).alias("growth"))
    # One row per age: growth from this age to the highest.
    growth = growth.select("age", F.product("growth").over(Window.orderBy(F.col("age").desc())).alias("to_come"))

    expected = as_double(F.col("so_far")) * F.col("to_come")
    return ladder.where(F.col("age") == F.col("observed")).join(growth, "age").select(
        "order_month", "gross_revenue", F.col("so_far").alias("refunds_so_far"), expected.alias("expected_refunds"),
        (expected - as_double(F.col("so_far"))).alias("reserve"))
