"""What moved revenue: exchange rates since last year, and how much, how often and at what price customers buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyerlens.functions.dates import month_start
from buyerlens.functions.money import USD, div_round, ratio
from buyerlens.operators.audits import USD_CODE
from buyerlens.operators.sales_mix import with_buyers_and_orders
from buyerlens.session import materialize
from buyerlens.sources.ingest import normalise_currency


def monthly_usd_rates(fx_rates: DataFrame) -> DataFrame:
    """Mean rate from US dollars to each currency over the days of a month that have one; repeated rows count once."""
    daily = (fx_rates.where(normalise_currency(F.col("fromcurrency")) == USD_CODE)
             .select(normalise_currency(F.col("tocurrency")).alias("currencycode"), "ratedate", "exchange")
             .dropDuplicates(["currencycode", "ratedate"]))
    return daily.groupBy("currencycode", month_start(F.col("ratedate")).alias("rate_month")).agg(
        div_round(F.sum("exchange"), F.count("exchange"), 6).cast("decimal(12,6)").alias("rate"))


def currency_effect(lines: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """USD revenue per month and currency, and what it would have been at the rates of a year earlier.

    Lines are summed per month and currency before rates are joined, so the
    join holds one row per pair.  Without a rate a year earlier, or where it is
    0, the effect is unknown and null.
    """
    sold = lines.where("usd_amount is not null").groupBy(
        month_start(F.col("orderdate")).alias("order_month"), "currencycode").agg(
        F.sum("usd_amount").cast(USD).alias("usd_revenue"),
        F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("netprice")).cast(USD).alias("local_revenue"))
    year_ago = monthly_usd_rates(fx_rates).select(
        "currencycode", F.add_months("rate_month", 12).alias("order_month"), F.col("rate").alias("base_rate"))
    constant = div_round(F.col("local_revenue"), F.nullif("base_rate", F.lit(0)), 6).cast(USD)
    return (sold.join(year_ago, ["order_month", "currencycode"], "left").withColumn("constant_revenue", constant)
            .select("order_month", "currencycode", "usd_revenue", "base_rate", "constant_revenue",
                    (F.col("usd_revenue") - F.col("constant_revenue")).cast(USD).alias("currency_effect")))


def _years_back(day: Column, last: Column) -> Column:
    """How many years before ``last`` the year that holds ``day`` ends; years end on calendar anniversaries of it."""
    calendar = F.year(last) - F.year(day)
    return F.when(day > F.add_months(last, -12 * calendar), calendar - 1).otherwise(calendar)


def spend_drivers(lines: DataFrame) -> DataFrame:
    """Revenue per customer by year, and how much orders, units and prices each added to its change.

    Years end on the latest order day and its anniversaries; a first year that
    the data do not cover whole is left out.  The change is split in proportion
    to the logarithms of its three factors, so the effects add up to it and do not
    depend on an order of the factors.
    """
    orders = materialize(lines.where("usd_amount is not null").groupBy("orderdate", "orderkey", "customerkey").agg(
        F.sum("usd_amount").alias("revenue"), F.sum("quantity").alias("units")))
    last, first = (orders.agg(f("orderdate")).scalar() for f in (F.max, F.min))
    dated = orders.withColumn("back", _years_back(F.col("orderdate"), last))
    whole = dated.where(F.date_add(F.add_months(last, -12 * (F.col("back") + 1)), 1) >= first)
    yearly = with_buyers_and_orders(whole, ["back"], ["revenue", "units"]).select(
        "back", F.add_months(last, -12 * F.col("back")).alias("year_end"), "customers",
        ratio(F.col("revenue"), F.col("customers")).alias("revenue_per_customer"),
        ratio(F.col("orders"), F.col("customers")).alias("orders_per_customer"),
        ratio(F.col("units"), F.col("orders")).alias("units_per_order"),
        ratio(F.col("revenue"), F.col("units")).alias("revenue_per_unit"))

    by_year = Window.orderBy(F.desc("back"))  # one row per year

    def before(column: str) -> Column:
        return F.when(F.lag("back").over(by_year) == F.col("back") + 1, F.lag(column).over(by_year))

    factors = {"orders_per_customer": "orders_effect", "units_per_order": "units_effect",
               "revenue_per_unit": "price_effect"}
    compared = yearly.select("*", *(before(c).alias(f"{c}_before") for c in ["revenue_per_customer", *factors]))
    spend, spend_before = F.col("revenue_per_customer"), F.col("revenue_per_customer_before")
    change = spend - spend_before
    positive = F.lit(True)
    for factor in factors:
        positive = positive & (F.col(factor) > 0) & (F.col(f"{factor}_before") > 0)
    # The logarithmic mean of both years' spend, by which each factor's logarithm is weighted.
    weight = F.when(change == 0, spend).otherwise(F.try_divide(change, F.ln(F.try_divide(spend, spend_before))))
    return compared.select(
        "year_end", "customers", "revenue_per_customer", *factors, change.alias("change"),
        *(F.when(positive, weight * F.ln(F.col(factor) / F.col(f"{factor}_before"))).alias(effect)
          for factor, effect in factors.items()))
