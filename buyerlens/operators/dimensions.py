"""Customer dimension cleanup: one spelling per country, normalised e-mail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CLEAN_SHOPPER_COLUMNS = ["customerkey", "givenname", "surname", "age", "countryfull", "country", "email"]


def strip_blanks(text: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def country_spellings(shoppers: DataFrame) -> DataFrame:
    """Map each case-folded country name to its canonical spelling.

    The canonical spelling is the trimmed form that occurs most often, ties
    going to the smallest in code-point order.  The mapping has one row per
    distinct country name, however many shoppers there are.
    """
    trimmed = shoppers.select(strip_blanks(F.col("countryfull")).alias("spelling")).where(
        F.col("spelling").isNotNull())
    counted = trimmed.groupBy(F.lower("spelling").alias("folded"), "spelling").agg(
        F.count(F.lit(1)).alias("uses"))
    best_first = Window.partitionBy("folded").orderBy(F.col("uses").desc(), F.col("spelling"))
    return (counted.withColumn("pos", F.row_number().over(best_first))
            .where(F.col("pos") == 1)
            .select("folded", F.col("spelling").alias("canonical")))


def clean_shoppers(shoppers: DataFrame) -> DataFrame:
    """Shoppers with canonical country names and trimmed, lower-case e-mail."""
    mapping = country_spellings(shoppers)
    folded = shoppers.withColumn("folded", F.lower(strip_blanks(F.col("countryfull"))))
    joined = folded.join(mapping, "folded", "left")
    return joined.select(
        "customerkey", "givenname", "surname", "age",
        F.col("canonical").alias("countryfull"),
        "country",
        F.lower(strip_blanks(F.col("email"))).alias("email"),
    )


def customer_countries(shoppers: DataFrame) -> DataFrame:
    """``customerkey, country``: the cleaned country name of every shopper."""
    return clean_shoppers(shoppers).select("customerkey", F.col("countryfull").alias("country"))
