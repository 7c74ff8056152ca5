"""Returns on small rows: which of them count, and a reserve worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from buyerlens.operators.returns import net_sales, refund_reserve, rejected_returns
from buyerlens.sources.schemas import RETURNS

LINES = ("orderkey bigint, linenumber int, orderdate date, customerkey bigint, productkey bigint, "
         "usd_amount decimal(38,6), exchangerate decimal(12,6)")


def line(order, day, amount="100", rate="1"):
    return (order, 0, dt.date.fromisoformat(day), 1, 1, None if rate is None else Decimal(amount),
            None if rate is None else Decimal(rate))


def back(key, order, day, refund="10", units=1, load=1):
    return (key, order, 0, dt.date.fromisoformat(day), units, None if refund is None else Decimal(refund), None,
            dt.datetime(2024, 12, load))


def test_latest_copies_of_good_returns_count(spark):
    lines = spark.createDataFrame(
        [line(1, "2024-01-05", rate="3"), line(2, "2024-01-05", rate=None), line(3, "2024-01-05")], LINES)
    returns = spark.createDataFrame([
        back(10, 1, "2024-02-01", "50"), back(10, 1, "2024-02-01", "10", load=2), back(10, 1, "2024-02-01", "10", load=2),
        back(11, 1, "2024-03-01", "400", units=9), back(12, 2, "2024-02-01"), back(13, 1, "2024-02-01", None),
        back(14, 1, "2024-02-01", units=-1), back(15, 99, "2024-02-01"), back(16, 1, "2024-02-01", "7"),
        back(16, 1, "2024-02-01", "-7", load=2),
    ], RETURNS)
    net = {r.orderkey: (r.returned_quantity, r.refund_usd, r.net_usd_amount) for r in net_sales(lines, returns).collect()}
    assert net == {1: (10, Decimal("136.666666"), Decimal("-36.666666")), 2: (1, None, None),
                   3: (0, Decimal(0), Decimal(100))}
    reasons = {r.returnkey: r.quarantine_reason for r in rejected_returns(returns, lines).collect()}
    assert reasons == {13: "bad refundamount", 14: "bad quantity", 15: "no such sales line", 16: "bad refundamount"}


def test_reserve_follows_how_older_months_grew(spark):
    lines = spark.createDataFrame(
        [line(1, "2024-01-05"), line(2, "2024-02-05"), line(3, "2024-03-31"), line(4, "2024-03-02")], LINES)
    returns = spark.createDataFrame([
        back(1, 1, "2024-01-20", "10"), back(2, 1, "2024-02-20", "10"), back(3, 1, "2024-03-20", "5"),
        back(4, 2, "2024-02-20", "30"), back(5, 2, "2024-03-20", "10"), back(6, 3, "2024-03-31", "8"),
        back(7, 3, "2024-04-02", "50"),
    ], RETURNS)
    # From age 0 to 1: (20 + 40) / (10 + 30); from 1 to 2: 25 / 20.
    rows = {r.order_month.month: r for r in refund_reserve(lines, returns).collect()}
    assert {m: (r.gross_revenue, r.refunds_so_far) for m, r in rows.items()} == {1: (100, 25), 2: (100, 40), 3: (200, 8)}
    assert [rows[m].expected_refunds for m in (1, 2, 3)] == pytest.approx([25, 40 * 1.25, 8 * 1.5 * 1.25])
    assert rows[3].reserve == pytest.approx(7)


def test_empty_tables(spark):
    lines, returns = spark.createDataFrame([], LINES), spark.createDataFrame([], RETURNS)
    assert net_sales(lines, returns).count() == refund_reserve(lines, returns).count() == 0
