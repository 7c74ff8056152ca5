"""Values at the edges of definitions, stored tables, reference dates and shared folders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from reference_rows import data_dir

from buyerlens import session
from buyerlens.operators import ltv, rfm, rfm_history, trends
from buyerlens.plans import churn, common, ingest
from buyerlens.plans import rfm as rfm_jobs
from buyerlens.plans import rfm_history as history_jobs


def test_tiers_tell_values_a_millionth_apart(spark):
    rows = spark.createDataFrame([(1, Decimal("1.000000")), (2, Decimal("1.000001"))],
                                 "customerkey long, total_ltv decimal(38,6)")
    tiers = ltv.ltv_tiers(rows, Decimal("1.00000025"), Decimal("1.00000075"))
    assert [r.customer_segment for r in tiers.orderBy("customerkey").collect()] == [ltv.LOW, ltv.HIGH]


def test_a_month_without_revenue_does_not_lower_the_mean(spark):
    months = spark.createDataFrame(
        [(dt.date(2024, m, 1), v, 1, v and float(v)) for m, v in ((1, Decimal(10)), (2, None), (3, Decimal(30)))],
        "month_of_year date, total_revenue decimal(38,6), total_number_of_customers long, avg_revenue_per_customer double")
    assert [r.rolling_avg_revenue for r in trends.rolling_averages(months).collect()] == [10, 20, 30]


def test_shares_that_do_not_settle_are_an_error():
    with pytest.raises(ArithmeticError):
        rfm_history.stationary_mix([("a", "b", 1), ("b", "a", 3), ("b", "b", 1)], max_steps=2)
    assert dict(rfm_history.stationary_mix([("a", "b", 1), ("b", "a", 1), ("b", "b", 1)])) == pytest.approx(
        {"a": 1 / 3, "b": 2 / 3})


def test_every_score_combination_has_one_segment(spark):
    scores = spark.createDataFrame([(i, *s) for i, s in enumerate(product(range(1, 6), repeat=3))],
                                   "customerkey long, r_score int, f_score int, m_score int")
    counts = dict(map(tuple, scores.select(rfm.segment_of(*map(F.col, ("r_score", "f_score", "m_score"))).alias("s")).groupBy("s").count().collect()))
    assert sum(counts.values()) == 125 and len(counts) == 9
    assert counts["Champions"] == 8 and counts["New Customers"] == 20 and counts["Lost"] == 8


def test_reports_read_the_stored_cohort_table(spark, tmp_path):
    folder = data_dir("odd")
    raw = {r.customerkey: r for r in churn.churn_status(spark, folder).collect()}
    ingest.cohort_view_build(spark, folder, str(tmp_path), table="customer_days")
    spark.conf.set(common.COHORT_TABLE, "customer_days")
    try:
        report = churn.churn_status(spark, folder)
        assert all(str(tmp_path) in f for f in report.inputFiles())
        assert {r.customerkey: r for r in report.collect()} == raw
    finally:
        spark.conf.unset(common.COHORT_TABLE)


def test_jobs_take_reference_dates(spark):
    folder, day = data_dir("odd"), dt.date(2022, 6, 30)
    assert churn.churn_status(spark, folder, day).where("last_purchase_date < '2021-12-30'").select(
        "customer_status").distinct().collect() == [("Churned",)]
    assert rfm_jobs.rfm_metrics(spark, folder, day).where(
        "days_since_last_purchase != datediff(date'2022-06-30', last_purchase_date)").count() == 0
    moved = history_jobs.rfm_segment_migration(spark, folder, dt.date(2021, 6, 30), day)
    assert moved.groupBy().sum("customers").first()[0] == common.cohort(spark, folder).where(
        "orderdate <= '2022-06-30'").select("customerkey").distinct().count()


def test_a_cluster_needs_shared_folders():
    settings = {"spark.sql.warehouse.dir": "hdfs://store/warehouse/"}
    cluster = SimpleNamespace(sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
                              conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)))
    with pytest.raises(ValueError, match="all executors share"):
        session.checkpoint_dir(cluster)
    assert session.output_root(cluster) == "hdfs://store/warehouse/buyerlens"
