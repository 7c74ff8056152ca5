"""Distributed exact ranking against single-partition Spark windows and Python sorts."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from buyerlens.functions import ranking


def _frame(spark, rows):
    return spark.createDataFrame(rows, "g int, customerkey bigint, v decimal(18,6)")


def _rows(n, groups=1, distinct_values=4, seed=0, null_share=0.0):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        v = None if rnd.random() < null_share else Decimal(rnd.randint(0, distinct_values)).scaleb(-2)
        out.append((rnd.randint(0, groups - 1), i * 7 + 3, v))
    return out


@pytest.mark.parametrize("n,k", [(0, 5), (1, 5), (3, 5), (7, 5), (23, 3), (60, 10), (250, 5)])
@pytest.mark.parametrize("rows_per_block", [5, 1_000_000])
def test_ntile_matches_window(spark, n, k, rows_per_block):
    df = _frame(spark, _rows(n, seed=n, null_share=0.2))
    zero = F.lit(0).cast("decimal(18,6)")
    order = [*ranking.nulls_last(F.col("v"), zero), F.col("customerkey")]
    got = ranking.add_ntile(df, k, order, "b", rows_per_block=rows_per_block)
    expected = df.withColumn("b", F.ntile(k).over(
        Window.orderBy(F.col("v").asc_nulls_last(), F.col("customerkey"))))
    assert sorted(got.select("customerkey", "b").collect()) == sorted(expected.select("customerkey", "b").collect())


@pytest.mark.parametrize("rows_per_block", [4, 1_000_000])
def test_grouped_ntile_matches_window(spark, rows_per_block):
    df = _frame(spark, _rows(300, groups=7, distinct_values=3, seed=11))
    zero = F.lit(0).cast("decimal(18,6)")
    order = [*ranking.nulls_last(F.col("v"), zero), F.col("customerkey")]
    got = ranking.add_ntile(df, 5, order, "b", group_by=("g",), rows_per_block=rows_per_block)
    expected = df.withColumn("b", F.ntile(5).over(
        Window.partitionBy("g").orderBy(F.col("v").asc_nulls_last(), F.col("customerkey"))))
    assert sorted(got.select("customerkey", "b").collect()) == sorted(expected.select("customerkey", "b").collect())


def test_bucket_sizes_differ_by_at_most_one(spark):
    df = _frame(spark, _rows(103, distinct_values=1, seed=3))
    got = ranking.add_ntile(df, 5, [F.col("v"), F.col("customerkey")], "b", rows_per_block=9)
    sizes = [r[1] for r in got.groupBy("b").count().orderBy("b").collect()]
    assert sizes == [21, 21, 21, 20, 20]


def test_order_statistics_across_blocks(spark):
    rows = _rows(500, distinct_values=30, seed=5)
    df = _frame(spark, rows)
    key = ranking.order_key(F.col("v"), F.col("customerkey"))
    ranks = [1, 2, 137, 250, 499, 500, 600]
    got = ranking.order_statistics(df, key, ranks, rows_per_block=17)
    ordered = sorted((v, c) for _, c, v in rows)
    assert got == {r: ordered[r - 1] for r in ranks if r <= len(rows)}


@pytest.mark.parametrize("n", [1, 2, 4, 5, 9, 40])
def test_percentile_cont_exact(spark, n):
    rows = _rows(n, distinct_values=1000, seed=n, null_share=0.1)
    df = _frame(spark, rows)
    values = sorted(v for _, _, v in rows if v is not None)
    got = ranking.percentile_cont(df, "v", [0.25, 0.75], tiebreak="customerkey", rows_per_block=3)
    for p, q in zip([0.25, 0.75], got):
        if not values:
            assert q is None
            continue
        pos = Fraction(str(p)) * (len(values) - 1)
        lo = int(pos)
        frac = pos - lo
        exact = values[lo] + (values[min(lo + 1, len(values) - 1)] - values[lo]) * Decimal(frac.numerator) / frac.denominator
        assert q == exact.quantize(Decimal("0.00000001"))


def test_quartiles_of_one_to_four(spark):
    df = spark.createDataFrame([(i, Decimal(i)) for i in range(1, 5)], "customerkey bigint, v decimal(18,6)")
    assert ranking.percentile_cont(df, "v", [0.25, 0.75], tiebreak="customerkey") == [Decimal("1.75"), Decimal("3.25")]


def test_few_rows_are_sorted_to_find_bounds_within_groups():
    """Blocks around the wanted ranks hold a small part of a large group's rows."""
    size, ranks = 1_000_000, ranking.bucket_starts(1_000_000, 5)
    sample = [(i,) for i in range(0, size, 500)]
    points = [p for p, in ranking._points_around(sample, size, ranks)]
    blocks = list(zip(points[::2], points[1::2]))
    assert all(low < rank <= high for rank, (low, high) in zip(ranks, blocks, strict=True))
    assert sum(high - low for low, high in blocks) < 0.3 * size
