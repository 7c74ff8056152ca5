"""How likely each customer is to be still active: the MBG/NBD model of repeat buying.

While active, a customer buys at random at a rate of their own; the rates follow
a gamma distribution (shape ``r``, rate ``alpha``).  Right after each purchase,
the first included, they leave for good with a probability of their own; these
follow a beta distribution (``a``, ``b``).  A history of ``x`` repeats, the last
``t`` days after the first purchase and observed for ``age`` days, then has the
log-likelihood

    S(x) - (r + x) ln(alpha + age) + ln(1 + e^u)
    u = ln a - ln(b + x) + (r + x) (ln(alpha + age) - ln(alpha + t))

where S(x) holds the terms that depend on ``x`` alone, and the customer is still
active with probability ``1 / (1 + e^u)``.

The four parameters are fitted by Newton's method.  Customers are first counted
by equal history; each step then is one pass over these counts, in which every
task reduces its rows to fifteen sums (value, gradient and curvature).  Only
those sums and the number of customers per ``x``, which no customer can raise
above the days of the history, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerlens.session import materialize

MAX_STEPS = 100
# Bounds of the parameters' logarithms; only data without a best fit reach them.
LOG_BOUND = 12.0
# The upper triangle of the 4 x 4 curvature, row by row.
_ROWS, _COLS = np.triu_indices(4)
_SUMS = ["value", *[f"g{i}" for i in range(4)], *[f"h{i}" for i in range(len(_ROWS))]]


class BuyingModel(NamedTuple):
    """Fitted parameters: purchase rates ~ Gamma(r, alpha) a day, leaving ~ Beta(a, b) a purchase."""

    r: float
    alpha: float
    a: float
    b: float


def purchase_histories(cohort: DataFrame) -> DataFrame:
    """Per buyer of the cohort table: repeats, days from first to last purchase and days from the first to the latest order day."""
    today = cohort.agg(F.max("orderdate")).scalar()
    first, last = F.min("orderdate"), F.max("orderdate")
    return cohort.groupBy("customerkey").agg(
        (F.count(F.lit(1)) - 1).alias("x"), F.datediff(last, first).alias("t"), first.alias("_first"),
    ).select("customerkey", "x", "t", F.datediff(today, "_first").alias("age"))


def _sums(value: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted sums over histories, in the order of ``_SUMS``; the inputs hold one column per history."""
    return np.concatenate([[value @ weight], gradient @ weight, curvature[_ROWS, _COLS] @ weight])


def timing_sums(theta: np.ndarray, x: np.ndarray, t: np.ndarray, age: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The terms of the log-likelihood that depend on days, with derivatives by the parameters' logarithms."""
    r, alpha, a, b = np.exp(theta)
    n, old, recent = r + x, alpha + age, alpha + t
    gap = np.log(old) - np.log(recent)
    u = np.log(a) - np.log(b + x) + n * gap
    gone = np.exp(-np.logaddexp(0.0, -u))  # probability of having left

    slope = alpha / old - alpha / recent
    du = np.stack([r * gap, n * slope, np.ones_like(gap), -b / (b + x)])
    d2u = np.zeros((4, 4, len(gap)))
    d2u[0, 0] = r * gap
    d2u[0, 1] = r * slope
    d2u[1, 1] = n * (alpha * age / old ** 2 - alpha * t / recent ** 2)
    d2u[3, 3] = -b * x / (b + x) ** 2

    value = np.logaddexp(0.0, u) - n * np.log(old)
    gradient = gone * du
    gradient[0] -= r * np.log(old)
    gradient[1] -= n * alpha / old
    curvature = gone * (1 - gone) * du[:, None] * du[None, :] + gone * d2u
    curvature[0, 0] -= r * np.log(old)
    curvature[0, 1] -= r * alpha / old
    curvature[1, 1] -= n * alpha * age / old ** 2
    return _sums(value, gradient, curvature, weight)


def count_sums(theta: np.ndarray, customers: np.ndarray) -> np.ndarray:
    """The terms S(x), with derivatives; ``customers[x]`` counts the customers with ``x`` repeats.

    S(x) = r ln alpha + sum of ln(r + i) for i < x + sum of ln((b + i) / (a + b + i)) for i <= x.
    """
    r, alpha, a, b = np.exp(theta)
    i = np.arange(len(customers), dtype=float)

    def through(terms: np.ndarray) -> np.ndarray:
        return np.cumsum(terms)

    def below(terms: np.ndarray) -> np.ndarray:
        return np.cumsum(terms) - terms

    both = a + b + i
    value = r * np.log(alpha) + below(np.log(r + i)) + through(np.log(b + i) - np.log(both))
    gradient = np.stack([r * np.log(alpha) + below(r / (r + i)), np.full_like(i, r),
                         through(-a / both), through(b / (b + i) - b / both)])
    curvature = np.zeros((4, 4, len(i)))
    curvature[0, 0] = r * np.log(alpha) + below(r * i / (r + i) ** 2)
    curvature[0, 1] = r
    curvature[2, 2] = through(-a * (b + i) / both ** 2)
    curvature[2, 3] = through(a * b / both ** 2)
    curvature[3, 3] = through(b * i / (b + i) ** 2 - b * (a + i) / both ** 2)
    return _sums(value, gradient, curvature, customers)


def fit_buying_model(histories: DataFrame) -> BuyingModel:
    """Parameters that make the histories of all customers together most likely."""
    counted = materialize(histories.groupBy("x", "t", "age").agg(F.count(F.lit(1)).alias("customers")))
    repeats = counted.groupBy("x").agg(F.sum("customers").alias("n")).collect()  # at most one row per day of the history
    if not repeats:
        raise ValueError("no purchase to learn from")
    customers = np.zeros(max(row.x for row in repeats) + 1)
    for row in repeats:
        customers[row.x] = row.n
    total = customers.sum()

    def evaluate(theta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def reduce_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = np.zeros(len(_SUMS))
            for batch in batches:
                sums += timing_sums(theta, *(batch[c].to_numpy(float) for c in ("x", "t", "age", "customers")))
            yield pd.DataFrame([sums], columns=_SUMS)

        parts = counted.mapInPandas(reduce_task, ", ".join(f"{c} double" for c in _SUMS))
        sums = np.array(parts.agg(*[F.sum(c) for c in _SUMS]).first(), dtype=float)
        sums = (sums + count_sums(theta, customers)) / total
        curvature = np.zeros((4, 4))
        curvature[_ROWS, _COLS] = curvature[_COLS, _ROWS] = sums[5:]
        return sums[0], sums[1:5], curvature

    theta = np.log([1.0, 100.0, 1.0, 2.0])
    value, gradient, curvature = evaluate(theta)
    for _ in range(MAX_STEPS):
        # Where the surface isn't curved downwards, its curvature's size still sets the length of the step.
        sizes, axes = np.linalg.eigh(curvature)
        step = axes @ ((axes.T @ gradient) / np.maximum(np.abs(sizes), 1e-9))
        step *= min(1.0, 2.0 / max(np.abs(step).max(), 1e-300))
        while np.abs(step).max() > 1e-9:
            tried = np.clip(theta + step, -LOG_BOUND, LOG_BOUND)
            result = evaluate(tried)
            if result[0] >= value:
                break
            step /= 4
        else:
            break
        theta, (value, gradient, curvature) = tried, result
    return BuyingModel(*(float(p) for p in np.exp(theta)))


def _still_active(model: BuyingModel) -> Column:
    x, t, age = F.col("x"), F.col("t"), F.col("age")
    gone = F.lit(model.a) / (x + model.b) * F.exp((x + model.r) * (F.log(age + model.alpha) - F.log(t + model.alpha)))
    return F.lit(1.0) / (gone + 1.0)


def activity(histories: DataFrame, model: BuyingModel, horizon_days: int = 180) -> DataFrame:
    """Probability of being active at the latest order day, and of buying in the ``horizon_days`` after it."""
    waited = F.col("age") + model.alpha
    buys = -F.expm1((F.col("x") + model.r) * (F.log(waited) - F.log(waited + horizon_days)))
    return histories.select(
        "customerkey", F.col("x").alias("repeats"), _still_active(model).alias("active_probability"),
        (_still_active(model) * buys).alias("repurchase_probability"))
