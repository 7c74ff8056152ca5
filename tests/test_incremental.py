"""Merging late copies into a stored cohort table equals rebuilding it."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from buyerlens.operators.cohorts import cohort_table
from buyerlens.plans import incremental
from buyerlens.sources.ingest import current_lines
from buyerlens.sources.schemas import ORDER_LINES, SHOPPERS

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)
T = T0 + dt.timedelta(days=10)


def _copy(orderkey, line, customer, day, qty, price, loaded_days, rate="1.25"):
    d = dt.date.fromisoformat(day)
    return (orderkey, line, d, d, customer, 1, 10, qty, Decimal(price), Decimal(price), Decimal("1"),
            "EUR", None if rate is None else Decimal(rate), T0 + dt.timedelta(days=loaded_days), None)


# Copies up to T build the stored table.  After T: a correction of line (1, 0),
# an earlier purchase of customer 2 (moves their cohort year), a late line on
# an existing day of customer 3, and a copy that turns customer 4's only line
# bad (its day must disappear).
EARLY = [_copy(1, 0, 1, "2024-01-01", 1, "10", 0), _copy(2, 0, 2, "2024-02-03", 2, "5", 0),
         _copy(3, 0, 3, "2024-02-10", 1, "7", 1), _copy(6, 0, 4, "2024-03-05", 1, "3", 2)]
LATE = [_copy(1, 0, 1, "2024-01-01", 3, "9", 40), _copy(4, 0, 2, "2023-12-30", 1, "4", 41),
        _copy(7, 0, 3, "2024-02-10", 2, "1", 42), _copy(6, 0, 4, "2024-03-05", 1, "3", 43, rate="0")]
SHOPPER_ROWS = [(k, f"Given{k}", f"Sur{k}", "x", None, 30 + k, None, None, "Nowhere", "NW", None, None, None)
                for k in (1, 2, 3)]


def _tables(spark):
    lines = spark.createDataFrame(EARLY + LATE, ORDER_LINES)
    shoppers = spark.createDataFrame(SHOPPER_ROWS, SHOPPERS)
    return lines, shoppers


def _store_as_of_t(spark, lines, shoppers, path):
    early = cohort_table(current_lines(lines.where(lines.loaded_at <= T)), shoppers)
    incremental.write_cohort_store(early, path, T, buckets=4)


def test_merge_equals_rebuild_and_reruns_change_nothing(spark, tmp_path):
    lines, shoppers = _tables(spark)
    path = str(tmp_path / "cohort")
    _store_as_of_t(spark, lines, shoppers, path)
    merged = sorted(incremental.merge_copies(lines, shoppers, path, buckets=4).collect())
    expected = sorted(cohort_table(current_lines(lines), shoppers).collect())
    assert merged == expected
    assert incremental.merged_through(spark, path) == T0 + dt.timedelta(days=43)
    # A second merge from the recorded instant finds nothing new; one from T again rewrites the same rows.
    assert sorted(incremental.merge_copies(lines, shoppers, path, buckets=4).collect()) == expected
    assert sorted(incremental.merge_copies(lines, shoppers, path, since=T, buckets=4).collect()) == expected


def test_merge_moves_cohorts_and_drops_bad_days(spark, tmp_path):
    lines, shoppers = _tables(spark)
    path = str(tmp_path / "cohort")
    _store_as_of_t(spark, lines, shoppers, path)
    rows = {(r.customerkey, r.orderdate): r for r in incremental.merge_copies(lines, shoppers, path, buckets=4).collect()}
    assert rows[(1, dt.date(2024, 1, 1))].total_net_revenue == Decimal("21.6")
    assert rows[(2, dt.date(2024, 2, 3))].cohort_year == 2023
    assert rows[(2, dt.date(2024, 2, 3))].first_purchase_date == dt.date(2023, 12, 30)
    assert rows[(3, dt.date(2024, 2, 10))].num_orders == 2
    assert all(k[0] != 4 for k in rows)
