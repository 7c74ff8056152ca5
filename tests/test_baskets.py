"""Products bought together in orders larger than one block."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

from buyerlens.operators import baskets


def test_large_orders_are_paired_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(baskets, "BLOCK", 4)
    orders = {1: range(1, 31), 2: range(5, 9), 3: [7, 7, 7], 4: [8, 20, 99], 5: [1, 30]}
    lines = spark.createDataFrame([(o, p) for o, held in orders.items() for p in held] + [(5, None)],
                                  "orderkey long, productkey long")
    known = spark.range(1, 40).withColumnRenamed("id", "productkey")
    together = Counter(pair for held in orders.values() for pair in permutations({p for p in held if p < 40}, 2))
    n = Counter(p for held in orders.values() for p in {*held} if p < 40)
    expected = {(a, b, c, c / n[a], c / n[a] / (n[b] / len(orders))) for (a, b), c in together.items()}
    found = baskets.bought_together(lines, known, k=40).collect()
    assert len(found) == len(expected)
    assert {(r[0], r[2], r[3], round(r[4], 9), round(r[5], 9)) for r in found} == {
        (*e[:3], round(e[3], 9), round(e[4], 9)) for e in expected}
    assert [r.other_productkey for r in sorted(found, key=lambda r: r.position) if r.productkey == 7][:4] == [5, 6, 8, 1]
