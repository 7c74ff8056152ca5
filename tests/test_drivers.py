"""Layout by customer, effects that add up, and training rows that later purchases leave alone."""

from __future__ import annotations

from datetime import date

import pytest

from buyerlens.operators import churn, ltv, rfm
from buyerlens.operators.drivers import spend_drivers
from buyerlens.operators.snapshots import feature_snapshots
from buyerlens.plans.published import cohort_by_customer
from reference_rows import data_dir


def test_reports_by_customer_need_no_shuffle_over_the_bucketed_table(spark, tmp_path):
    days = cohort_by_customer(spark, data_dir("sf0.01"), "days_by_customer", str(tmp_path), rows_per_bucket=5000)
    for report in (ltv.customer_ltv(days), churn.last_purchase(days), rfm.rfm_metrics(days, date(2024, 4, 20))):
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Bucketed: true" in plan


def test_effects_add_up_to_the_change_and_years_end_on_the_last_day(spark):
    lines = spark.createDataFrame([
        (date(2021, 2, 28), 1, 1, 10, 1), (date(2021, 3, 1), 2, 1, 90, 3), (date(2022, 2, 28), 3, 2, 30, 1),
        (date(2022, 3, 1), 4, 1, 50, 5), (date(2023, 2, 28), 5, 1, 70, 2), (date(2024, 2, 29), 6, 1, 70, 0),
        (date(2024, 2, 29), 7, 3, None, 9)], "d date, o long, c long, a int, q int").selectExpr(
        "d orderdate", "o orderkey", "c customerkey", "cast(a as decimal(38,6)) usd_amount", "q quantity")
    rows = {r.year_end: r for r in spend_drivers(lines).collect()}
    # The first day lies in a year that started before the data did.
    assert sorted(rows) == [date(2022, 2, 28), date(2023, 2, 28), date(2024, 2, 29)]
    second, third = rows[date(2023, 2, 28)], rows[date(2024, 2, 29)]
    assert (second.customers, second.revenue_per_customer, second.change) == (1, 120, 60)
    assert second.orders_effect + second.units_effect + second.price_effect == pytest.approx(60)
    assert (third.revenue_per_unit, third.change, third.orders_effect) == (None, -50, None)
    assert spend_drivers(lines.limit(0)).count() == 0


def test_later_purchases_change_only_the_label(spark):
    days = [(1, date(2022, 1, 5), 10), (1, date(2022, 12, 31), 20), (2, date(2022, 5, 1), None), (2, date(2023, 6, 30), 5)]
    cohort = spark.createDataFrame(days, "customerkey long, orderdate date, v int").selectExpr(
        "customerkey", "orderdate", "cast(v as decimal(38,6)) total_net_revenue")
    rows = {(r.customerkey, r.snapshot): tuple(r)[2:] for r in feature_snapshots(cohort).collect()}
    assert len(rows) == 6 + 5
    assert rows[1, date(2022, 3, 31)] == (85, 1, 10, 10, False)
    assert rows[1, date(2022, 9, 30)] == (268, 1, 10, 10, True)
    assert rows[1, date(2023, 3, 31)] == (90, 2, 30, 20, None)
    assert rows[2, date(2022, 12, 31)] == (244, 1, 0, 0, True)
    early = cohort.where("orderdate <= '2022-12-31'")
    for r in feature_snapshots(early).collect():
        assert rows[r.customerkey, r.snapshot][:4] == tuple(r)[2:6]
    assert feature_snapshots(cohort.limit(0)).count() == 0
