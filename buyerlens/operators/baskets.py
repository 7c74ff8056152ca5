"""Products that are bought in the same orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 256  # products of one order that are paired in one place


def _pairs(held: DataFrame) -> DataFrame:
    """Every two products (a < b) of each order, from distinct (orderkey, productkey) rows.

    The products of a large order are dealt to blocks, and each two blocks meet
    in a group of their own, so such an order is spread over many tasks.
    """
    order = Window.partitionBy("orderkey")
    dealt = held.withColumn("blocks", F.ceil(F.count("*").over(order) / BLOCK).cast("int"))
    small = dealt.where("blocks = 1").groupBy("orderkey").agg(F.collect_list("productkey").alias("ours")).select(
        "ours", F.col("ours").alias("theirs"))
    block = F.pmod(F.xxhash64("productkey"), F.col("blocks")).cast("int")
    large = (dealt.where("blocks > 1").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})
             .repartition("orderkey", "left", "right").groupBy("orderkey", "left", "right")
             .agg(F.collect_list(F.when(F.col("block") == F.col("left"), F.col("productkey"))).alias("ours"),
                  F.collect_list(F.when(F.col("block") == F.col("right"), F.col("productkey"))).alias("theirs"))
             .select("ours", "theirs", F.col("left") != F.col("right")))
    met = small.withColumn("apart", F.lit(False)).unionByName(large.toDF("ours", "theirs", "apart"))
    return (met.withColumn("a", F.explode("ours")).select("a", "apart", F.explode("theirs").alias("b"))
            .where("a < b or (apart and a != b)").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))


def bought_together(current: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products that share most orders with each product, ties going to the smallest key.

    Returns productkey, position, other_productkey, shared_orders, confidence
    (part of the product's orders that also hold the other) and lift
    (confidence against the part of all orders that hold the other).
    """
    held = current.join(products.select("productkey"), "productkey", "left_semi").select("orderkey", "productkey").distinct()
    shared = _pairs(held).groupBy("a", "b").agg(F.count("*").alias("shared_orders"))
    ways = [F.struct(F.col(one).alias("productkey"), F.col(two).alias("other_productkey"))
            for one, two in (("a", "b"), ("b", "a"))]
    both = shared.select(F.explode(F.array(*ways)).alias("pair"), "shared_orders").select("pair.*", "shared_orders")
    best = Window.partitionBy("productkey").orderBy(F.desc("shared_orders"), "other_productkey")
    top = both.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    orders = held.groupBy("productkey").agg(F.count("*").alias("orders"))
    total = held.select("orderkey").distinct().agg(F.count("*").alias("total"))
    others = orders.select(F.col("productkey").alias("other_productkey"), F.col("orders").alias("other_orders"))
    confidence = F.col("shared_orders") / F.col("orders")
    return (top.join(orders, "productkey").join(others, "other_productkey").crossJoin(F.broadcast(total))
            .select("productkey", "position", "other_productkey", "shared_orders", confidence.alias("confidence"),
                    (confidence / (F.col("other_orders") / F.col("total"))).alias("lift")))
