"""Approximate jobs against exact answers computed by the exact jobs."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from buyerlens.operators import approx as sketches
from buyerlens.operators.products import product_lines
from buyerlens.plans import approx, ltv, products, rfm, trends
from buyerlens.plans.common import clean_sales
from buyerlens.sources import tables
from reference_rows import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_customers_within_five_percent(spark, folder):
    exact = {r.month_of_year: r.total_number_of_customers
             for r in trends.monthly_revenue_trends(spark, data_dir(folder)).collect()}
    got = {r.month_of_year: r.approx_customers for r in approx.approx_monthly_customers(spark, data_dir(folder)).collect()}
    assert got.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_category_customers_within_five_percent(spark, folder):
    exact = {r.categoryname: r.unique_customers
             for r in products.category_profitability(spark, data_dir(folder)).collect()}
    rows = approx.approx_category_customers(spark, data_dir(folder)).collect()
    got = {r.categoryname: r.approx_customers for r in rows}
    assert got.keys() == exact.keys()
    for cat, n in exact.items():
        assert abs(got[cat] - n) <= 0.05 * n


def _rank_error_ok(values, answer, p, n):
    below = sum(v < answer for v in values)
    at_or_below = sum(v <= answer for v in values)
    return below <= (p + 0.01) * n and at_or_below >= (p - 0.01) * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ltv_quartiles_rank_error(spark, folder):
    values = [float(r.total_ltv) for r in ltv.customer_ltv(spark, data_dir(folder)).collect()
              if r.total_ltv is not None]
    q = approx.approx_ltv_quartiles(spark, data_dir(folder)).first()
    assert q.q1 in values and q.q3 in values
    assert _rank_error_ok(values, q.q1, 0.25, len(values))
    assert _rank_error_ok(values, q.q3, 0.75, len(values))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rfm_scores_monotone_and_tied(spark, folder):
    metrics = {r.customerkey: r for r in rfm.rfm_metrics(spark, data_dir(folder)).collect()}
    scores = {r.customerkey: r for r in approx.approx_rfm_scores(spark, data_dir(folder)).collect()}
    assert scores.keys() == metrics.keys()

    def check(metric, score, descending=False):
        pairs = sorted((getattr(metrics[k], metric), getattr(scores[k], score)) for k in metrics
                       if getattr(metrics[k], metric) is not None)
        for (v1, s1), (v2, s2) in zip(pairs, pairs[1:]):
            if v1 == v2:
                assert s1 == s2
            elif descending:
                assert s2 <= s1
            else:
                assert s2 >= s1

    check("days_since_last_purchase", "r_score", descending=True)
    check("frequency", "f_score")
    check("monetary", "m_score")
    assert all(scores[k].m_score == 5 for k in metrics if metrics[k].monetary is None)
    sizes = {}
    for s in scores.values():
        sizes[s.f_score] = sizes.get(s.f_score, 0) + 1
    assert set(sizes) <= {1, 2, 3, 4, 5}


@pytest.mark.parametrize("entries", [14, 9])
def test_reach_of_years_and_of_any_months_and_categories(spark, monkeypatch, tmp_path, entries):
    monkeypatch.setattr(sketches, "REACH_ENTRIES", entries)
    folder = data_dir("sf0.01")
    bought = defaultdict(set)
    lines = product_lines(clean_sales(spark, folder), tables.products(spark, folder))
    for r in lines.select("orderdate", "categoryname", "customerkey").distinct().collect():
        bought[r.orderdate.year, r.categoryname].add(r.customerkey)
    found = {(r.year, r.categoryname): tuple(r)[2:]
             for r in approx.customer_reach_summaries(spark, folder, str(tmp_path)).collect()}
    assert found.keys() == bought.keys() and (2020, None) in found
    for (year, category), now in bought.items():
        before = bought.get((year - 1, category), set())
        allowed = 0.05 * len(now | before) if entries == 14 else 0.2 * len(now | before)
        exact = len(now), len(now & before), len(before - now)
        assert all(abs(a - b) <= allowed for a, b in zip(found[year, category], exact))

    stored = spark.read.parquet(f"{tmp_path}/customer_reach")
    categories = sorted(c for _, c in bought if c)[:1] + sorted((c for _, c in bought if c), reverse=True)[:1]
    one, other = ({k for (y, c), keys in bought.items() if c == category and y >= 2020 for k in keys} for category in categories)
    since = F.year("order_month") >= 2020
    row = sketches.reach(stored, since & (F.col("categoryname") == categories[0]),
                         since & (F.col("categoryname") == categories[1])).first()
    exact = len(one), len(one & other), len(one - other), len(other - one)
    assert all(abs(a - b) <= (0.05 if entries == 14 else 0.2) * len(one | other) for a, b in zip(row, exact))
