"""A small hand-checked retail history run through the jobs end to end.

Five customers, ten current order lines and a few odd copies: a superseded
older copy, an exact repeat, and a line whose newest copy lost its customer
(so the whole line is quarantined although an older copy was good).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from buyerlens.plans import churn, ingest, ltv, products, returning, rfm, trends
from buyerlens.sources.schemas import FX_RATES, ORDER_LINES, PRODUCTS, SHOPPERS, STORES

D = dt.date
T0 = dt.datetime(2024, 5, 1, 8, 0, 0)


def _line(orderkey, line, customer, day, product, qty, price, cost, rate, loaded=T0):
    return (orderkey, line, D.fromisoformat(day), D.fromisoformat(day), customer, 999, product, qty,
            Decimal(price), Decimal(price), Decimal(cost), "usd", Decimal(rate), loaded, None)


LINES = [
    _line(1, 0, 1, "2023-01-10", 10, 2, 100, 60, 1),
    _line(1, 1, 1, "2023-01-10", 20, 1, 50, 20, 1),
    _line(2, 0, 1, "2023-01-25", 10, 1, 100, 60, 1),
    _line(3, 0, 1, "2024-04-20", 10, 4, 100, 60, "0.8"),
    _line(4, 0, 2, "2023-01-31", 20, 2, 50, 20, "1.25"),
    _line(5, 0, 2, "2023-10-20", 20, 1, 50, 20, 1),
    _line(6, 0, 3, "2023-02-01", 10, 3, 100, 60, 1),
    _line(7, 0, 3, "2023-10-19", 30, 1, 0, 5, 1),
    _line(8, 0, 4, "2023-10-20", 20, 1, 40, 20, 2),
    _line(9, 0, 5, "2022-12-31", 99, 1, 400, 100, 1),
    # Odd rows: an older copy of line (3, 0) with another quantity ...
    _line(3, 0, 1, "2024-04-20", 10, 9, 100, 60, "0.8", loaded=T0 - dt.timedelta(days=3)),
    # ... an exact repeat of line (6, 0) ...
    _line(6, 0, 3, "2023-02-01", 10, 3, 100, 60, 1),
    # ... and a line whose newest copy has no customer, so it is quarantined.
    _line(10, 0, 2, "2023-03-03", 10, 1, 100, 60, 1, loaded=T0 - dt.timedelta(days=1)),
    _line(10, 0, None, "2023-03-03", 10, 1, 100, 60, 1),
]


def _shopper(key):
    return (key, "Given", "Family", None, None, 40, None, "City", "Neverland", "NL", "Europe",
            D(2020, 1, 1), T0)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("worked")
    tables = {
        "order_lines": (LINES, ORDER_LINES),
        "shoppers": ([_shopper(k) for k in (1, 2, 3, 4, 6)], SHOPPERS),
        "products": ([(10, "P10", "Laptop", "B", "Red", None, Decimal(1), Decimal(2), 1, "Sub", 1, "Laptops"),
                      (20, "P20", "Speaker", "B", "Red", None, Decimal(1), Decimal(2), 2, "Sub", 2, "Audio"),
                      (30, "P30", "Sample", "B", "Red", None, Decimal(1), Decimal(2), 3, "Sub", 3, "Samples")],
                     PRODUCTS),
        "stores": ([(999, "WEB", "Online", None, None, D(2010, 1, 1), None, None)], STORES),
        "fx_rates": ([(D(2023, 1, 1), "USD", "USD", Decimal(1))], FX_RATES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_cohort_table(spark, folder):
    rows = ingest.cohort_view_build(spark, folder).collect()
    assert len(rows) == 9
    assert sum(r.total_net_revenue for r in rows) == Decimal(1700)
    day = [r for r in rows if r.customerkey == 1 and r.orderdate == D(2023, 1, 10)][0]
    assert (day.total_net_revenue, day.num_orders) == (Decimal(250), 2)
    unknown = [r for r in rows if r.customerkey == 5][0]
    assert unknown.countryfull is None and unknown.cohort_year == 2022


def test_quarantine(spark, folder):
    rejects = ingest.ingest_rejects(spark, folder).collect()
    assert [(r.orderkey, r.reason) for r in rejects] == [(10, "null customerkey")]


def test_monthly_and_rolling(spark, folder):
    monthly = [(r.month_of_year, r.total_revenue, r.total_number_of_customers)
               for r in trends.monthly_revenue_trends(spark, folder).collect()]
    assert monthly == [(D(2022, 12, 1), 400, 1), (D(2023, 1, 1), 430, 2), (D(2023, 2, 1), 300, 1),
                       (D(2023, 10, 1), 70, 3), (D(2024, 4, 1), 500, 1)]
    rolling = trends.rolling_monthly_averages(spark, folder).collect()
    expected = [(415, 1.5, 307.5), (376.6667, 1.3333, 305), (266.6667, 2, 179.4444),
                (290, 1.6667, 274.4444), (285, 2, 261.6667)]
    for r, (rev, cust, ratio) in zip(rolling, expected):
        assert r.rolling_avg_revenue == pytest.approx(rev, abs=1e-4)
        assert r.rolling_avg_customers == pytest.approx(cust, abs=1e-4)
        assert r.rolling_avg_customer_revenue == pytest.approx(ratio, abs=1e-4)


def test_new_vs_returning(spark, folder):
    got = [(r.month, r.new_customers, r.returning_customers, r.returning_pct, r.new_revenue, r.returning_revenue)
           for r in returning.new_vs_returning_monthly(spark, folder).collect()]
    assert got == [
        (D(2022, 12, 1), 1, 0, Decimal("0.0"), 400, 0),
        (D(2023, 1, 1), 2, 0, Decimal("0.0"), 430, 0),
        (D(2023, 2, 1), 1, 0, Decimal("0.0"), 300, 0),
        (D(2023, 10, 1), 1, 2, Decimal("66.7"), 20, 50),
        (D(2024, 4, 1), 0, 1, Decimal("100.0"), 0, 500),
    ]


def test_ltv_tiers_and_summary(spark, folder):
    q = ltv.ltv_quartiles(spark, folder).first()
    assert (q.q1, q.q3) == (Decimal(130), Decimal(400))
    tiers = {r.customerkey: r.customer_segment for r in ltv.ltv_tiers(spark, folder).collect()}
    assert tiers == {1: "3 - High-Value", 2: "2 - Mid-Value", 3: "2 - Mid-Value", 4: "1 - Low-Value",
                     5: "2 - Mid-Value"}
    summary = [(r.customer_segment, r.total_ltv, r.customer_count) for r in ltv.ltv_tier_summary(spark, folder).collect()]
    assert summary == [("3 - High-Value", 850, 1), ("2 - Mid-Value", 830, 3), ("1 - Low-Value", 20, 1)]


def test_churn(spark, folder):
    status = {r.customerkey: r.customer_status for r in churn.churn_status(spark, folder).collect()}
    assert status == {1: "Active", 2: "Active", 3: "Churned", 5: "Churned"}
    by_cohort = [tuple(r) for r in churn.churn_by_cohort(spark, folder).collect()]
    assert by_cohort == [(2022, "Churned", 1, 1, Decimal("1.00")), (2023, "Active", 2, 3, Decimal("0.67")),
                         (2023, "Churned", 1, 3, Decimal("0.33"))]


def test_rfm(spark, folder):
    seg = {r.customerkey: (r.days_since_last_purchase, r.frequency, r.r_score, r.f_score, r.m_score, r.segment)
           for r in rfm.rfm_segments(spark, folder).collect()}
    assert seg == {
        1: (0, 3, 5, 5, 5, "Champions"),
        2: (183, 2, 4, 3, 2, "Potential Loyalists"),
        3: (184, 2, 2, 4, 3, "Needs Attention"),
        4: (183, 1, 3, 1, 1, "Hibernating"),
        5: (476, 1, 1, 2, 4, "Can't Lose Them"),
    }
    summary = [(r.segment, r.customer_count, r.pct_of_customers) for r in rfm.rfm_segment_summary(spark, folder).collect()]
    assert summary == [("Champions", 1, Decimal("20.0")), ("Can't Lose Them", 1, Decimal("20.0")),
                       ("Needs Attention", 1, Decimal("20.0")), ("Potential Loyalists", 1, Decimal("20.0")),
                       ("Hibernating", 1, Decimal("20.0"))]


def test_category_profitability(spark, folder):
    got = [tuple(r) for r in products.category_profitability(spark, folder).collect()]
    assert got == [
        ("Laptops", 2, 1100, Decimal("84.6"), 440, Decimal("40.0"), 550),
        ("Audio", 3, 200, Decimal("15.4"), 118, Decimal("59.0"), 67),
        ("Samples", 1, 0, Decimal("0.0"), -5, None, 0),
    ]
