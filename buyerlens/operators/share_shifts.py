"""Lasting shifts in each product category's share of monthly revenue.

Sales are reduced to one revenue per category and month in Spark; a category's
series then has one value per calendar month, so it fits a task whatever the
amount of sales.  Each series is cut into levels by exact dynamic programming:
of all ways to cut it, the one with the least squared distance from the levels'
means plus a charge per level, which grows with the noise between months.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerlens.functions.dates import month_start
from buyerlens.functions.money import ratio

MIN_MONTHS = 6
# Charge per level: this times ln(months) times the mean squared change between months.
LEVEL_CHARGE = 1.5


def monthly_shares(lines: DataFrame) -> DataFrame:
    """Share of each category in every complete month's revenue, 0 where a category sold nothing.

    The last month counts only if the latest order day ends it.
    """
    monthly = lines.groupBy("categoryname", month_start(F.col("orderdate")).alias("month")).agg(
        F.sum("line_revenue").alias("revenue"), F.max("orderdate").alias("last_day"))
    span = monthly.agg(F.min("month").alias("first"), F.max("last_day").alias("last"))
    end = F.when(F.col("last") == F.last_day("last"), month_start(F.col("last"))).otherwise(
        F.add_months(month_start(F.col("last")), -1))
    months = span.where(end >= F.col("first")).select(
        F.explode(F.sequence("first", end, F.expr("interval 1 month"))).alias("month"))
    # One row per category times one row per calendar month.
    grid = monthly.select("categoryname").distinct().join(F.broadcast(months))
    known = monthly.withColumnRenamed("categoryname", "_name").withColumnRenamed("month", "_month")
    filled = grid.join(known, F.col("categoryname").eqNullSafe(F.col("_name")) & (F.col("month") == F.col("_month")), "left")
    revenue = F.coalesce("revenue", F.lit(0).cast("decimal(38,6)"))
    whole = F.sum(revenue).over(Window.partitionBy("month"))
    return filled.select("categoryname", "month", F.coalesce(ratio(revenue, whole), F.lit(0.0)).alias("share"))


def level_starts(values: np.ndarray, min_months: int = MIN_MONTHS, charge: float = LEVEL_CHARGE) -> list[int]:
    """Where the levels of a series begin; of equally good ways to cut it, the one with the fewest levels, cut earliest."""
    n = len(values)
    if n < 2 * min_months:
        return [0]
    per_level = charge * math.log(n) * float(np.mean(np.diff(values) ** 2))
    # Rounding must not decide between equals.
    tie = 1e-12 * float(np.sum((values - values.mean()) ** 2) + per_level) + 1e-24 * float(np.sum(values ** 2))
    # best[i]: least total, number of levels and next cut for the months from i on.
    best: list[tuple[float, int, int]] = [(math.inf, 0, n)] * n + [(0.0, 0, n)]
    for i in range(n - min_months, -1, -1):
        for j in range(i + min_months, n + 1):
            level = values[i:j]
            total = float(np.sum((level - level.mean()) ** 2)) + per_level + best[j][0]
            levels = best[j][1] + 1
            if total < best[i][0] - tie or (total <= best[i][0] + tie and levels < best[i][1]):
                best[i] = (total, levels, j)
    starts = [0]
    while (cut := best[starts[-1]][2]) < n:
        starts.append(cut)
    return starts


def _levels(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("month")
    values = series["share"].to_numpy(float)
    starts = level_starts(values)
    ends = [*starts[1:], len(values)]
    return pd.DataFrame({
        "categoryname": series["categoryname"].iloc[0],
        "level_start": series["month"].to_numpy()[starts],
        "months": [end - start for start, end in zip(starts, ends)],
        "mean_share": [values[start:end].mean() for start, end in zip(starts, ends)],
    })


def share_levels(lines: DataFrame) -> DataFrame:
    """The levels of each category's share of monthly revenue: first month, length and mean share."""
    return monthly_shares(lines).groupBy("categoryname").applyInPandas(
        _levels, "categoryname string, level_start date, months int, mean_share double")
