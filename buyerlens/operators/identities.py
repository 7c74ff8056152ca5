"""People registered under several customer keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerlens.functions.crowds import attach, components
from buyerlens.session import materialize


def _comparable(text: str) -> Column:
    """Lower-case text without surrounding white space, null if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", "")), F.lit(""))


def identity_groups(shoppers: DataFrame) -> DataFrame:
    """Put accounts of one person together: ``customerkey``, ``person_key``, ``accounts``.

    Accounts are linked by an equal e-mail address, or by equal first name,
    surname and birthday; links carry over from account to account.  Every
    account is linked to the smallest one that shares a value with it, so a
    value shared by very many accounts makes one link for each of them.
    """
    given, last, email = (_comparable(c) for c in ("givenname", "surname", "email"))
    named = F.when(given.isNotNull() & last.isNotNull() & F.col("birthday").isNotNull(),
                   F.to_json(F.array(given, last, F.col("birthday").cast("string"))))
    values = shoppers.select("customerkey", F.explode(F.array(email, named)).alias("value")).where("value is not null")
    shared = materialize(values.groupBy("value").agg(F.min("customerkey").alias("first"), F.count("*").alias("rows"))
                         .where("rows > 1"))
    links = attach(values, shared, "value", shared.agg(F.sum("rows")).first()[0] or 0)
    members = components(links.select(F.col("customerkey").alias("a"), F.col("first").alias("b")))
    persons = materialize(members.groupBy("component").agg(F.count("*").alias("accounts"))
                          .withColumn("rows", F.col("accounts")))
    grouped = attach(members, persons, "component", members.count()).withColumnRenamed("node", "customerkey")
    return shoppers.select("customerkey").join(grouped, "customerkey", "left").select(
        "customerkey", F.coalesce("component", "customerkey").alias("person_key"),
        F.coalesce("accounts", F.lit(1).cast("long")).alias("accounts"))
