"""Ingest of raw order lines: current copy per line, quarantine and USD amounts.

The warehouse receives every order line possibly several times: exact
repeats, later re-deliveries and later corrections.  A copy is identified by
``(orderkey, linenumber, loaded_at)``; the *current* copy of a line is the one
loaded last.  A current copy is *bad* when it has no customer, no order date or
a non-positive exchange rate; bad lines are quarantined, good ones become the
clean sales table that every report reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyerlens.functions.money import converted

LINE_KEY = ["orderkey", "linenumber"]

CLEAN_COLUMNS = [
    "orderkey", "linenumber", "orderdate", "deliverydate", "customerkey", "storekey",
    "productkey", "quantity", "unitprice", "netprice", "unitcost", "currencycode",
    "exchangerate", "loaded_at", "order_note", "usd_amount", "usd_cost",
]

REJECT_COLUMNS = [
    "orderkey", "linenumber", "orderdate", "customerkey", "storekey", "productkey",
    "quantity", "netprice", "exchangerate", "loaded_at", "reason",
]

# Quarantine reasons, in the order they are tested.
NULL_CUSTOMER = "null customerkey"
NULL_ORDERDATE = "null orderdate"
BAD_RATE = "bad exchangerate"


def latest_copies(lines: DataFrame) -> DataFrame:
    """One row per ``(orderkey, linenumber)``: the copy with the latest ``loaded_at``.

    Copies with equal ``loaded_at`` are identical, so which of them survives
    does not matter.  The ``row_number() = 1`` filter lets Spark add a partial
    group limit before the shuffle: every map task keeps only its newest copy
    of each line, so even a line delivered millions of times reaches the
    shuffle as one row per map task, never as one oversized group.  Only the
    columns a caller reads flow through the window, so the scan stays pruned.
    """
    newest_first = Window.partitionBy(*LINE_KEY).orderBy(F.col("loaded_at").desc())
    return (lines.withColumn("_copy", F.row_number().over(newest_first))
            .where(F.col("_copy") == 1)
            .drop("_copy"))


def reject_reason() -> Column:
    """Why a current copy is quarantined, or null when it is good."""
    return (F.when(F.col("customerkey").isNull(), F.lit(NULL_CUSTOMER))
            .when(F.col("orderdate").isNull(), F.lit(NULL_ORDERDATE))
            .when(F.col("exchangerate") <= 0, F.lit(BAD_RATE)))


def normalise_currency(code: Column) -> Column:
    return F.upper(F.trim(code))


def with_usd_amounts(lines: DataFrame) -> DataFrame:
    """Add ``usd_amount`` and ``usd_cost``: quantity x price / rate, exact to 6 places."""
    rate_ok = F.col("exchangerate") > 0
    return lines.withColumns({
        "usd_amount": F.when(rate_ok, converted(F.col("netprice"), F.col("quantity"), F.col("exchangerate"))),
        "usd_cost": F.when(rate_ok, converted(F.col("unitcost"), F.col("quantity"), F.col("exchangerate"))),
    })


def clean_current(current: DataFrame) -> DataFrame:
    """Good current copies with normalised currency and USD amounts."""
    good = current.where(reject_reason().isNull())
    good = good.withColumn("currencycode", normalise_currency(F.col("currencycode")))
    return with_usd_amounts(good).select(*CLEAN_COLUMNS)


def reject_current(current: DataFrame) -> DataFrame:
    """Bad current copies, as stored, with the reason for quarantine."""
    flagged = current.withColumn("reason", reject_reason())
    return flagged.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def current_lines(order_lines: DataFrame) -> DataFrame:
    """The clean sales table: good current copies with normalised currency and USD amounts."""
    return clean_current(latest_copies(order_lines))


def rejected_lines(order_lines: DataFrame) -> DataFrame:
    """Current copies that are bad, as stored, with the reason for quarantine."""
    return reject_current(latest_copies(order_lines))
