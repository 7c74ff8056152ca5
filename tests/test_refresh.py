"""The nightly refresh writes every step, matches the single jobs and resumes after a stop."""

from __future__ import annotations

import datetime as dt

import pytest

from buyerlens.plans import churn, ltv, products, refresh, returning, rfm, trends
from reference_rows import _norm, _same, _sort_key, data_dir

STEPS = ["sales", "cohort", "monthly_revenue_trends", "rolling_monthly_averages", "ltv_tier_summary",
         "churn_by_cohort", "rfm_segment_summary", "category_profitability", "new_vs_returning_monthly"]
SINGLE_JOBS = {
    "monthly_revenue_trends": trends.monthly_revenue_trends,
    "rolling_monthly_averages": trends.rolling_monthly_averages,
    "ltv_tier_summary": ltv.ltv_tier_summary,
    "churn_by_cohort": churn.churn_by_cohort,
    "rfm_segment_summary": rfm.rfm_segment_summary,
    "category_profitability": products.category_profitability,
    "new_vs_returning_monthly": returning.new_vs_returning_monthly,
}


def _rows(df):
    return sorted(([_norm(v) for v in r] for r in df.collect()), key=_sort_key)


def _status(result):
    return [(r.step, r.status) for r in result.collect()]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_refresh_matches_single_jobs(spark, tmp_path, folder):
    day = dt.date(2024, 5, 1)
    result = refresh.nightly_refresh(spark, data_dir(folder), str(tmp_path), day)
    assert _status(result) == [(s, refresh.WRITTEN) for s in STEPS]
    for step, job in SINGLE_JOBS.items():
        expected = job(spark, data_dir(folder))
        written = refresh.read_step(spark, data_dir(folder), step, day, str(tmp_path))
        assert written.columns == expected.columns, step
        got, want = _rows(written), _rows(expected)
        assert len(got) == len(want), step
        assert all(_same(a, b) for g, w in zip(got, want) for a, b in zip(g, w)), step
    sales = refresh.read_step(spark, data_dir(folder), "sales", day, str(tmp_path))
    assert sales.count() == dict((r.step, r.rows) for r in result.collect())["sales"]


def test_refresh_resumes_after_stop(spark, tmp_path, monkeypatch):
    day = dt.date(2024, 6, 1)
    folder = data_dir("sf0.001")
    real_write = refresh.write_table

    def stop_at_ltv(df, path, partition_by=None):
        if path.endswith("/ltv_tier_summary"):
            raise RuntimeError("job stopped")
        real_write(df, path, partition_by)

    monkeypatch.setattr(refresh, "write_table", stop_at_ltv)
    with pytest.raises(RuntimeError):
        refresh.nightly_refresh(spark, folder, str(tmp_path), day)
    monkeypatch.setattr(refresh, "write_table", real_write)

    resumed = refresh.nightly_refresh(spark, folder, str(tmp_path), day)
    assert _status(resumed) == [(s, refresh.KEPT if i < 4 else refresh.WRITTEN) for i, s in enumerate(STEPS)]
    again = refresh.nightly_refresh(spark, folder, str(tmp_path), day)
    assert _status(again) == [(s, refresh.KEPT) for s in STEPS]
    assert [r.rows for r in again.collect()] == [r.rows for r in resumed.collect()]
    other_day = refresh.nightly_refresh(spark, folder, str(tmp_path), day + dt.timedelta(days=1))
    assert _status(other_day) == [(s, refresh.WRITTEN) for s in STEPS]


def test_run_folder_keeps_extracts_apart(spark, tmp_path):
    day = dt.date(2024, 7, 1)
    a = refresh.run_folder(spark, "/data/a", day, str(tmp_path))
    assert a == refresh.run_folder(spark, "/data/a/", day, str(tmp_path))
    assert a != refresh.run_folder(spark, "/data/b", day, str(tmp_path))
    assert a.startswith(f"{tmp_path}/2024-07-01_")
