"""RFM as it stood at past dates: snapshots, migrations, quarterly history, long-run mix.

A snapshot at date ``s`` scores every customer with a purchase on or before
``s`` using only those purchases, with ``s`` as the recency anchor.  All
snapshots are computed in one pass: each purchase day is assigned to the
first snapshot on or after it, increments are aggregated per
(customer, snapshot), and running totals per customer hold until the next
increment.  A customer's window therefore holds at most one row per snapshot,
never their purchases.  Quintiles are exact per snapshot via the grouped order
statistics of :mod:`buyerlens.functions.ranking`.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerlens.functions import ranking
from buyerlens.functions.dates import quarter_end
from buyerlens.functions.money import round_half_up
from buyerlens.operators.rfm import add_scores, segment_of
from buyerlens.session import materialize


def _first_snapshot_on_or_after(day, snapshots: list[date]):
    expr = None
    for s in snapshots:
        cond = day <= F.lit(s)
        expr = F.when(cond, F.lit(s)) if expr is None else expr.when(cond, F.lit(s))
    return expr


def snapshot_metrics(cohort: DataFrame, snapshots: list[date], quarterly: bool = False) -> DataFrame:
    """``as_of, customerkey, last_purchase_date, days_since_last_purchase, frequency, monetary``.

    One row per snapshot date and customer with a purchase on or before it.
    With ``quarterly`` the snapshots are consecutive quarter ends and a day's
    snapshot is simply its quarter's last day.
    """
    snaps = sorted(set(snapshots))
    if quarterly:
        bucket = F.when(F.col("orderdate") <= F.lit(snaps[-1]), quarter_end(F.col("orderdate")))
    else:
        bucket = _first_snapshot_on_or_after(F.col("orderdate"), snaps).cast("date")
    increments = (cohort.withColumn("as_of", bucket).where(F.col("as_of").isNotNull())
                  .groupBy("customerkey", "as_of").agg(
                      F.max("orderdate").alias("last_day"),
                      F.count(F.lit(1)).alias("days"),
                      F.sum("total_net_revenue").alias("revenue")))
    # One row per snapshot with purchases for each customer; it holds until the next one.
    by_date = Window.partitionBy("customerkey").orderBy("as_of")
    upto = by_date.rowsBetween(Window.unboundedPreceding, 0)
    states = increments.select(
        "customerkey", F.col("as_of").alias("since"), F.lead("as_of").over(by_date).alias("until"),
        F.max("last_day").over(upto).alias("last_purchase_date"),
        F.sum("days").over(upto).alias("frequency"), F.sum("revenue").over(upto).alias("monetary"))
    all_snaps = F.array(*[F.lit(s).cast("date") for s in snaps])
    held = F.filter(all_snaps, lambda s: (s >= F.col("since")) & (F.col("until").isNull() | (s < F.col("until"))))
    return states.withColumn("as_of", F.explode(held)).select(
        "as_of", "customerkey", "last_purchase_date",
        F.datediff("as_of", "last_purchase_date").alias("days_since_last_purchase"), "frequency", "monetary")


def snapshot_segments(cohort: DataFrame, snapshots: list[date], quarterly: bool = False,
                      rows_per_block: int = ranking.DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """RFM scores and segment of every customer at every snapshot date (scores per snapshot)."""
    metrics = materialize(snapshot_metrics(cohort, snapshots, quarterly))
    scored = add_scores(metrics, group_by=("as_of",), rows_per_block=rows_per_block)
    return (scored.withColumn("monetary", round_half_up(F.col("monetary"), 2))
            .withColumn("segment", segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score"))))


def quarter_ends(cohort: DataFrame) -> list[date]:
    """Last days of every calendar quarter from the first to the last with purchases."""
    row = cohort.agg(F.min("orderdate").alias("lo"), F.max("orderdate").alias("hi")).first()
    if row is None or row["lo"] is None:
        return []
    year, month = row["lo"].year, 3 * ((row["lo"].month - 1) // 3) + 3
    ends: list[date] = []
    while not ends or ends[-1] < row["hi"]:
        ends.append(_month_end(year, month))
        year, month = (year + 1, 3) if month == 12 else (year, month + 3)
    return ends


def _month_end(year: int, month: int) -> date:
    following = date(year + 1, 1, 1) if month == 12 else date(year, month + 1, 1)
    return date.fromordinal(following.toordinal() - 1)


def quarterly_history(segments: DataFrame) -> DataFrame:
    """Customers and mean 2-place monetary value per (quarter end, segment)."""
    grouped = segments.groupBy(F.col("as_of").alias("quarter_end"), "segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").alias("revenue"),
        F.count("monetary").alias("priced"),
    )
    return grouped.select("quarter_end", "segment", "customers",
                          F.try_divide(F.col("revenue").cast("double"), F.col("priced").cast("double"))
                          .alias("avg_monetary"))


def migration(segments: DataFrame, earlier: date, later: date) -> DataFrame:
    """Customers per (segment at ``earlier``, segment at ``later``); null before their first purchase."""
    a = segments.where(F.col("as_of") == F.lit(earlier)).select("customerkey", F.col("segment").alias("segment_a"))
    b = segments.where(F.col("as_of") == F.lit(later)).select("customerkey", F.col("segment").alias("segment_b"))
    return b.join(a, "customerkey", "left").groupBy("segment_a", "segment_b").agg(
        F.count(F.lit(1)).alias("customers"))


def transition_counts(segments: DataFrame) -> DataFrame:
    """``segment_from, segment_to, n``: moves between consecutive snapshot dates."""
    # One row per snapshot date for each customer.
    by_date = Window.partitionBy("customerkey").orderBy("as_of")
    moves = segments.select(
        "customerkey", "as_of", F.col("segment").alias("segment_from"),
        F.lead("segment").over(by_date).alias("segment_to"),
        F.lead("as_of").over(by_date).alias("next_as_of"))
    return (moves.where(F.col("segment_to").isNotNull())
            .groupBy("segment_from", "segment_to").agg(F.count(F.lit(1)).alias("n")))


def stationary_mix(counts: list[tuple[str, str, int]], tolerance: float = 1e-12,
                   max_steps: int = 1_000_000) -> list[tuple[str, float]]:
    """Long-run segment shares of the row-normalised transition matrix.

    Starts from the uniform distribution and multiplies by the matrix until
    no share moves by more than ``tolerance``.  A segment without outgoing
    moves stays in itself.  The matrix is at most nine by nine, so this runs
    on the driver over the aggregated counts only.
    """
    names = sorted({c[0] for c in counts} | {c[1] for c in counts})
    if not names:
        return []
    index = {s: i for i, s in enumerate(names)}
    m = np.zeros((len(names), len(names)))
    for a, b, n in counts:
        m[index[a], index[b]] += n
    for i in range(len(names)):
        total = m[i].sum()
        if total == 0:
            m[i, i] = 1.0
        else:
            m[i] /= total
    x = np.full(len(names), 1.0 / len(names))
    for _ in range(max_steps):
        nxt = x @ m
        if np.max(np.abs(nxt - x)) <= tolerance:
            return [(s, float(nxt[index[s]])) for s in names]
        x = nxt
    raise ArithmeticError(f"the segment shares have not settled after {max_steps} steps")
