"""Exact currency conversion and rounding against Python's decimal arithmetic."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from buyerlens.functions.money import converted, div_round


def _exact(q, amount, rate, places=6):
    with localcontext() as ctx:
        ctx.prec = 100
        return (Decimal(q) * amount / rate).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_conversion_is_exact_near_ties_and_for_large_values(spark):
    rnd = random.Random(7)
    rows = []
    for _ in range(3000):
        units = rnd.choice([rnd.randint(1, 10**12 - 1), rnd.randint(10**6, 10**7), rnd.randint(10**11, 10**12 - 1)])
        q = rnd.choice([1, 2, 3, 100, -2, rnd.randint(1, 2**31 - 1)])
        n = rnd.randint(-10**14 + 1, 10**14 - 1) if rnd.random() < 0.3 else rnd.randint(0, 10**9)
        rows.append((q, Decimal(n).scaleb(-6), Decimal(units).scaleb(-6)))
    # Quotients that land exactly on a half: amount / rate = k + 0.5 millionths.
    for _ in range(300):
        units = 2 * rnd.randint(1, 500_000)
        k = rnd.randint(0, 10**6)
        rows.append((1, Decimal((2 * k + 1) * units // 2).scaleb(-12).quantize(Decimal("0.000001")),
                     Decimal(units).scaleb(-6)))
    df = spark.createDataFrame(rows, "q int, amount decimal(14,6), rate decimal(12,6)")
    got = df.select("q", "amount", "rate",
                    converted(F.col("amount"), F.col("q"), F.col("rate")).alias("usd")).collect()
    for r in got:
        assert r.usd == _exact(r.q, r.amount, r.rate), r


def test_div_round_half_away_from_zero(spark):
    rows = [(1, 8, 2), (-1, 8, 2), (5, 2, 0), (-5, 2, 0), (2, 3, 1), (1, 3, 2), (200, 3, 1), (7, -2, 0)]
    df = spark.createDataFrame(rows, "a bigint, b bigint, p int")
    out = [df.where(F.col("p") == p).select(div_round(F.col("a"), F.col("b"), p)).collect() for p in (0, 1, 2)]
    got = sorted(str(r[0]) for part in out for r in part)
    assert got == sorted(["-3", "-4", "3", "0.7", "66.7", "0.13", "-0.13", "0.33"])


def test_conversion_is_null_when_a_factor_is_null(spark):
    df = spark.createDataFrame([(None, Decimal("1"), Decimal("1")), (1, None, Decimal("1")),
                                (1, Decimal("1"), None)], "q int, amount decimal(14,6), rate decimal(12,6)")
    assert [r[0] for r in df.select(converted(F.col("amount"), F.col("q"), F.col("rate"))).collect()] == [None] * 3
