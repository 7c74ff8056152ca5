"""Levels of category shares: against every possible way to cut a series, and on made-up shifts and noise."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from buyerlens.operators.share_shifts import level_starts, monthly_shares, share_levels


def cheapest_cuts(values: np.ndarray, min_months: int, charge: float) -> list[int]:
    """Tries all cuts, fewest and earliest first."""
    n, best, found = len(values), np.inf, [0]
    per_level = charge * np.log(n) * np.mean(np.diff(values) ** 2)
    for count in range(n // min_months):
        for cuts in combinations(range(min_months, n), count):
            edges = [0, *cuts, n]
            if min(np.diff(edges)) < min_months:
                continue
            total = sum(values[i:j].var() * (j - i) + per_level for i, j in zip(edges, edges[1:]))
            if total < best - 1e-12:
                best, found = total, edges[:-1]
    return found


@pytest.mark.parametrize("seed", range(12))
def test_equals_trying_every_cut(seed):
    rng = np.random.default_rng(seed)
    values = rng.normal(0, 0.03, 20) + np.repeat(rng.random(5) * 0.3, 4)
    assert level_starts(values, 3, 1.5) == cheapest_cuts(values, 3, 1.5)


def test_finds_planted_shifts_and_none_in_noise():
    rng = np.random.default_rng(3)
    noise = rng.normal(0, 0.01, 96)
    assert level_starts(0.2 + noise) == [0]
    assert level_starts(0.2 + noise + 0.1 * (np.arange(96) >= 40) - 0.06 * (np.arange(96) >= 70)) == [0, 40, 70]


def test_flat_and_short_series_are_one_level():
    assert level_starts(np.full(50, 0.1)) == [0]
    assert level_starts(np.array([0.0] * 5 + [1.0] * 6)) == [0]


def line(category, day, revenue):
    return category, dt.date.fromisoformat(day), None if revenue is None else Decimal(revenue)


SCHEMA = "categoryname string, orderdate date, line_revenue decimal(38,6)"


def test_series_cover_all_complete_months(spark):
    lines = spark.createDataFrame([
        line("Audio", "2024-01-31", 30), line(None, "2024-01-02", 10), line(None, "2024-03-05", None),
        line("Games", "2024-04-29", 5),
    ], SCHEMA)
    shares = {(r.categoryname, r.month.month): r.share for r in monthly_shares(lines).collect()}
    assert shares == {("Audio", 1): 0.75, (None, 1): 0.25, ("Games", 1): 0.0,
                      **{(c, m): 0.0 for c in ("Audio", None, "Games") for m in (2, 3)}}
    levels = sorted(map(tuple, share_levels(lines).collect()), key=str)
    assert [(c, m) for c, _, m, _ in levels] == [("Audio", 3), ("Games", 3), (None, 3)]


def test_no_complete_month(spark):
    assert share_levels(spark.createDataFrame([line("Audio", "2024-01-30", 1)], SCHEMA)).count() == 0
    assert share_levels(spark.createDataFrame([], SCHEMA)).count() == 0
