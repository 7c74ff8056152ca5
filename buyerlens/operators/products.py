"""Product and category economics over the clean sales lines.

The product dimension is small and fixed in size; the join to it is left to
Spark's size-checked broadcast (``autoBroadcastJoinThreshold`` and adaptive
execution), which falls back to a sort-merge join if it ever grows.
Distinct customer counts are taken by first reducing to one row per
(group, customer), so each shuffle carries partial aggregates, not lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from buyerlens.functions.dates import month_start
from buyerlens.functions.money import div_round, ratio, round_half_up

LINE_ECONOMICS_COLUMNS = ["orderkey", "linenumber", "categoryname", "customerkey",
                          "line_revenue", "line_cost", "line_margin"]


def product_lines(current: DataFrame, products: DataFrame) -> DataFrame:
    """Current lines of known products with their category, subcategory and USD economics."""
    dims = products.select("productkey", "categoryname", "subcategoryname")
    joined = current.join(dims, "productkey", "inner")
    return joined.select(
        "orderkey", "linenumber", "orderdate", "productkey", "quantity", "categoryname",
        "subcategoryname", "customerkey",
        F.col("usd_amount").alias("line_revenue"),
        F.col("usd_cost").alias("line_cost"),
        ratio(F.col("netprice") - F.col("unitcost"), F.col("netprice")).alias("line_margin"),
    )


def line_economics(lines: DataFrame) -> DataFrame:
    return lines.select(*LINE_ECONOMICS_COLUMNS)


def profitability(lines: DataFrame, by: list[str]) -> DataFrame:
    """Customers, revenue, share, profit, weighted margin and revenue per customer per group.

    Profit sums ``line_revenue - line_cost`` over lines where both are known.
    Shares and margins use unrounded sums; every output is rounded half away
    from zero.  A null group value is a group of its own.
    """
    per_customer = lines.groupBy(*by, "customerkey").agg(
        F.sum("line_revenue").alias("revenue"),
        F.sum(F.col("line_revenue") - F.col("line_cost")).alias("profit"),
    )
    grouped = per_customer.groupBy(*by).agg(
        F.count(F.lit(1)).alias("unique_customers"),
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
    )
    everything = F.sum("revenue").over(Window.partitionBy())  # one row per category or subcategory
    revenue, profit = F.col("revenue"), F.col("profit")
    return grouped.select(
        *by, "unique_customers",
        round_half_up(revenue, 0).alias("total_revenue"),
        div_round(revenue * 100, everything, 1).cast(DecimalType(4, 1)).alias("pct_of_revenue"),
        round_half_up(profit, 0).alias("gross_profit"),
        F.when(revenue != 0, div_round(profit * 100, revenue, 1)).cast(DecimalType(10, 1)).alias("avg_margin_pct"),
        div_round(revenue, F.col("unique_customers"), 0).alias("revenue_per_customer"),
    )


def category_monthly_profit(lines: DataFrame) -> DataFrame:
    """Unrounded revenue, gross profit and margin per (order month, category)."""
    grouped = lines.groupBy(month_start(F.col("orderdate")).alias("month"), "categoryname").agg(
        F.sum("line_revenue").alias("revenue"),
        F.sum(F.col("line_revenue") - F.col("line_cost")).alias("gross_profit"),
    )
    margin = F.when(F.col("revenue") != 0, ratio(F.col("gross_profit") * 100, F.col("revenue")))
    return grouped.withColumn("margin_pct", margin)


def top_products(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the most USD revenue in each category (ties by product key).

    Lines are first reduced to one row per product, so each category window
    holds at most the category's product count.
    """
    per_product = lines.groupBy("categoryname", "productkey").agg(
        F.sum("line_revenue").alias("revenue"),
        F.sum("quantity").alias("units"),
    ).where(F.col("revenue").isNotNull())
    best_first = Window.partitionBy("categoryname").orderBy(F.col("revenue").desc(), F.col("productkey"))
    ranked = per_product.withColumn("rank", F.row_number().over(best_first).cast("int"))
    return ranked.where(F.col("rank") <= n).select("categoryname", "rank", "productkey", "revenue", "units")


def cross_purchase(lines: DataFrame) -> DataFrame:
    """Customers buying in both categories of every pair, with lift.

    Each customer's categories become one sorted set; customers are counted
    per distinct set, and only those set counts (at most one per combination
    of categories that occurs) are expanded into category pairs.  No pair is
    ever emitted per customer.
    """
    bought = lines.where(F.col("categoryname").isNotNull()).select("customerkey", "categoryname").distinct()
    baskets = bought.groupBy("customerkey").agg(F.array_sort(F.collect_list("categoryname")).alias("cats"))
    sets = baskets.groupBy("cats").agg(F.count(F.lit(1)).alias("n"))
    singles = (sets.select(F.explode("cats").alias("category"), "n")
               .groupBy("category").agg(F.sum("n").alias("customers")))
    pairs = (sets.select("n", F.posexplode("cats").alias("i", "category_a"), "cats")
             .select("n", "i", "category_a", F.posexplode("cats").alias("j", "category_b"))
             .where(F.col("i") < F.col("j"))
             .groupBy("category_a", "category_b").agg(F.sum("n").alias("both_customers")))
    total = sets.agg(F.sum("n").alias("everyone"))
    a = singles.select(F.col("category").alias("category_a"), F.col("customers").alias("customers_a"))
    b = singles.select(F.col("category").alias("category_b"), F.col("customers").alias("customers_b"))
    joined = pairs.join(a, "category_a").join(b, "category_b")
    everyone = total.scalar()
    lift = (F.col("both_customers").cast("double") * everyone.cast("double")
            / (F.col("customers_a").cast("double") * F.col("customers_b").cast("double")))
    return joined.select("category_a", "category_b", "both_customers", "customers_a", "customers_b",
                         lift.alias("lift"))


def primary_category(lines: DataFrame) -> DataFrame:
    """Each customer's highest-revenue category (ties to the smaller name) and its share."""
    known = lines.where(F.col("categoryname").isNotNull() & F.col("line_revenue").isNotNull())
    per_cat = known.groupBy("customerkey", "categoryname").agg(F.sum("line_revenue").alias("revenue"))
    # One row per category the customer bought: bounded by the category count.
    customer = Window.partitionBy("customerkey")
    best_first = customer.orderBy(F.col("revenue").desc(), F.col("categoryname"))
    ranked = per_cat.select(
        "customerkey", "categoryname", "revenue",
        F.row_number().over(best_first).alias("pos"),
        F.sum("revenue").over(customer).alias("spend"),
        F.count(F.lit(1)).over(customer).alias("categories"),
    )
    return ranked.where(F.col("pos") == 1).select(
        "customerkey",
        F.col("categoryname").alias("primary_category"),
        F.col("revenue").alias("category_revenue"),
        F.when(F.col("spend") != 0, ratio(F.col("revenue"), F.col("spend"))).alias("share"),
        "categories",
    )


def repeat_buyers(current: DataFrame, products: DataFrame) -> DataFrame:
    """Buyers per (cohort year, category) and how many of them bought in it again on a later day.

    Lines become one row per customer and category, with the first and last
    day, before anything is compared.  Lines of unknown products count for the
    cohort year alone.
    """
    dims = products.select("productkey", "categoryname", F.lit(True).alias("known"))
    bought = current.join(dims, "productkey", "left").groupBy("customerkey", "known", "categoryname").agg(
        F.min("orderdate").alias("first_day"), F.max("orderdate").alias("last_day"))
    # One row per category the customer bought: bounded by the category count.
    first_purchase = F.min("first_day").over(Window.partitionBy("customerkey"))
    return (bought.withColumn("cohort_year", F.year(first_purchase)).where("known")
            .groupBy("cohort_year", "categoryname").agg(
                F.count(F.lit(1)).alias("buyers"),
                F.count(F.when(F.col("last_day") > F.col("first_day"), F.lit(1))).alias("repeat_buyers"))
            .withColumn("repeat_rate", ratio(F.col("repeat_buyers"), F.col("buyers"))))
