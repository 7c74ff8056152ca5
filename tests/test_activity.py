"""The repeat-buying model against plain formulas, and against customers simulated by its own rules."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from buyerlens.operators.activity import (
    BuyingModel, activity, count_sums, fit_buying_model, purchase_histories, timing_sums,
)


def log_likelihood(m: BuyingModel, x: int, t: float, age: float) -> float:
    def log_beta(p, q):
        return math.lgamma(p) + math.lgamma(q) - math.lgamma(p + q)

    stayed = math.exp(log_beta(m.a, m.b + x + 1) - log_beta(m.a, m.b)) / (m.alpha + age) ** (m.r + x)
    left = math.exp(log_beta(m.a + 1, m.b + x) - log_beta(m.a, m.b)) / (m.alpha + t) ** (m.r + x)
    return math.lgamma(m.r + x) - math.lgamma(m.r) + m.r * math.log(m.alpha) + math.log(stayed + left)


HISTORIES = [(0, 0, 0), (0, 0, 400), (1, 30, 500), (4, 90, 100), (7, 800, 800), (0, 0, 400)]


def fitted_terms(theta: np.ndarray) -> np.ndarray:
    x, t, age = (np.array(c, dtype=float) for c in zip(*HISTORIES))
    return timing_sums(theta, x, t, age, np.ones(len(x))) + count_sums(theta, np.bincount(x.astype(int)).astype(float))


def test_likelihood_and_its_derivatives():
    theta = np.log([0.7, 60.0, 0.4, 1.9])
    sums = fitted_terms(theta)
    assert sums[0] == pytest.approx(sum(log_likelihood(BuyingModel(*np.exp(theta)), *h) for h in HISTORIES))
    curvature = np.zeros((4, 4))
    curvature[np.triu_indices(4)] = sums[5:]
    for i in range(4):
        step = np.eye(4)[i] * 1e-5
        change = (fitted_terms(theta + step) - fitted_terms(theta - step)) / 2e-5
        assert change[0] == pytest.approx(sums[1 + i], rel=1e-6, abs=1e-6)
        assert change[1:5] == pytest.approx((curvature + np.triu(curvature, 1).T)[i], rel=1e-5, abs=1e-5)


def simulated_customers(truth: BuyingModel, n: int, days: int, horizon: int) -> list[tuple]:
    """Made-up customers that follow the model: (key, x, t, age, bought in the horizon)."""
    rng = np.random.default_rng(5)
    rows = []
    for key in range(n):
        rate, leave = rng.gamma(truth.r, 1 / truth.alpha), rng.beta(truth.a, truth.b)
        age = int(rng.integers(0, days))
        now, bought, x, t = 0.0, False, 0, 0.0
        while rng.random() >= leave:
            now += rng.exponential(1 / rate)
            if now > age:
                bought = now <= age + horizon
                break
            x, t = x + 1, now
        rows.append((key, x, int(round(t)), age, bought))
    return rows


def test_fit_is_best_and_calibrated_on_later_purchases(spark):
    truth = BuyingModel(0.9, 150.0, 0.8, 2.5)
    rows = simulated_customers(truth, 20_000, 1500, 180)
    frame = spark.createDataFrame(rows, "customerkey bigint, x bigint, t int, age int, bought boolean")
    model = fit_buying_model(frame)

    def total(m):
        return sum(log_likelihood(m, *row[1:4]) for row in rows)

    best = total(model)
    assert best >= total(truth)
    for i in range(4):
        for factor in (0.98, 1.02):
            assert total(BuyingModel(*(p * factor if i == j else p for j, p in enumerate(model)))) < best

    scores = {r.customerkey: r for r in activity(frame, model).collect()}
    ranked = sorted((scores[row[0]].repurchase_probability, row[4], row[3] - row[2]) for row in rows)
    for fifth in np.array_split(np.array(ranked, dtype=float), 5):
        assert fifth[:, 0].mean() == pytest.approx(fifth[:, 1].mean(), abs=0.03)
    assert all(0 <= s.repurchase_probability <= s.active_probability <= 1 for s in scores.values())

    def right_pairs(score: np.ndarray, bought: np.ndarray) -> float:
        """Share of (buyer, other) pairs that the score puts in the right order."""
        places = score.argsort(kind="stable").argsort(kind="stable") + 1
        hits = bought.sum()
        return (places[bought].sum() - hits * (hits + 1) / 2) / (hits * (len(score) - hits))

    table = np.array(ranked, dtype=float)
    bought = table[:, 1] == 1
    assert right_pairs(table[:, 0], bought) > right_pairs(-table[:, 2], bought) + 0.02  # better than recency alone


def test_histories_reach_to_the_latest_order(spark):
    day = dt.date(2024, 1, 1)
    cohort = spark.createDataFrame(
        [(1, day), (1, day + dt.timedelta(10)), (1, day + dt.timedelta(30)), (2, day + dt.timedelta(40))],
        "customerkey bigint, orderdate date")
    assert sorted(map(tuple, purchase_histories(cohort).collect())) == [(1, 2, 30, 40), (2, 0, 0, 0)]


def test_empty_table_has_nothing_to_learn_from(spark):
    with pytest.raises(ValueError, match="no purchase"):
        fit_buying_model(spark.createDataFrame([], "customerkey bigint, x bigint, t int, age int"))
