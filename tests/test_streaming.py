"""Streaming sinks on a handmade stream: restarts, replays and late corrections."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from buyerlens.sources.ingest import current_lines
from buyerlens.sources.schemas import ORDER_LINES
from buyerlens.streaming import jobs
from buyerlens.streaming.log import BatchLog

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def _copy(orderkey, line, customer, day, qty, price, loaded_days, rate="1.25", currency="eur"):
    d = dt.date.fromisoformat(day)
    return (orderkey, line, d, d, customer, 1, 10, qty, Decimal(price), Decimal(price), Decimal("1"),
            currency, None if rate is None else Decimal(rate), T0 + dt.timedelta(days=loaded_days), None)


# Three landing files in load order.  The second corrects line (1, 0) and
# sends an earlier purchase of customer 2; the third turns line (2, 0) bad and
# repeats a copy exactly.
FILES = [
    [_copy(1, 0, 1, "2024-01-01", 1, "10", 0), _copy(2, 0, 2, "2024-02-03", 2, "5", 0),
     _copy(3, 0, 3, "2024-02-10", 1, "7", 1)],
    [_copy(1, 0, 1, "2024-01-01", 3, "9", 40), _copy(4, 0, 2, "2023-12-30", 1, "4", 41)],
    [_copy(2, 0, None, "2024-02-03", 2, "5", 50), _copy(3, 0, 3, "2024-02-10", 1, "7", 1),
     _copy(5, 0, 1, "2024-03-01", 1, "1", 51, rate=None)],
]


def _land(spark, landing, i):
    spark.createDataFrame(FILES[i], ORDER_LINES).coalesce(1).write.parquet(f"{landing}/file_{i}")


def _all_copies(spark):
    return spark.createDataFrame([c for f in FILES for c in f], ORDER_LINES)


def test_ingest_stream_with_restart_equals_batch(spark, tmp_path):
    landing, root, ckpt = str(tmp_path / "landing"), str(tmp_path / "tables"), str(tmp_path / "ckpt")
    sink = jobs.MonthlyRevenueSink(spark, root)
    _land(spark, landing, 0)
    _land(spark, landing, 1)
    jobs.run_to_end(jobs.line_copy_stream(spark, f"{landing}/*/*.parquet", 1), sink, ckpt)
    _land(spark, landing, 2)
    jobs.run_to_end(jobs.line_copy_stream(spark, f"{landing}/*/*.parquet", 1), sink, ckpt)
    expected = current_lines(_all_copies(spark))
    assert sorted(sink.sales().collect()) == sorted(expected.collect())
    assert [(r.orderkey, r.reason) for r in sink.rejects().collect()] == [(2, "null customerkey")]
    months = {r.month_of_year: (r.total_revenue, r.total_number_of_customers) for r in sink.result().collect()}
    assert months == {dt.date(2023, 12, 1): (Decimal("3.2"), 1), dt.date(2024, 1, 1): (Decimal("21.6"), 1),
                      dt.date(2024, 2, 1): (Decimal("5.6"), 1), dt.date(2024, 3, 1): (None, 1)}


def test_replayed_batch_changes_nothing(spark, tmp_path):
    sink = jobs.NewVsReturningSink(spark, str(tmp_path / "tables"))
    february = []
    for i, rows in enumerate(FILES):
        batch = spark.createDataFrame(rows, ORDER_LINES)
        sink(batch, i)
        first = sorted(sink.result().collect())
        sink(batch, i)
        assert sorted(sink.result().collect()) == first
        by_month = {r.month: (r.new_customers, r.returning_customers) for r in first}
        february.append(by_month[dt.date(2024, 2, 1)])
    # Customer 2's late December purchase turns their February day Returning;
    # the third file then makes that February line bad, removing it.
    assert february == [(2, 0), (1, 1), (1, 0)]
    assert by_month[dt.date(2023, 12, 1)] == (1, 0)


def test_customer_ltv_stream(spark, tmp_path):
    sink = jobs.CustomerLtvSink(spark, str(tmp_path / "tables"))
    for i, rows in enumerate(FILES):
        sink(spark.createDataFrame(rows, ORDER_LINES), i)
    got = {r.customerkey: (r.total_ltv, (r.last_loaded_at - T0).days) for r in sink.result().collect()}
    assert got == {1: (Decimal("21.6"), 51), 2: (Decimal("3.2"), 41), 3: (Decimal("5.6"), 1)}


def test_daily_currency_drops_late_copies(spark, tmp_path):
    sink = jobs.DailyCurrencySink(spark, str(tmp_path / "tables"))
    for i, rows in enumerate(FILES):
        sink(spark.createDataFrame(rows, ORDER_LINES), i)
    got = {(r.orderdate, r.currencycode): (r.lines, r.late_copies) for r in sink.result().collect()}
    # Line (1, 0): the correction loaded 40 days later is dropped, the first copy counts.
    assert got[(dt.date(2024, 1, 1), "EUR")] == (1, 1)
    assert got[(dt.date(2023, 12, 30), "EUR")] == (0, 1)
    # Line (2, 0) keeps its on-time copy; the late copy without a customer is only counted.
    assert got[(dt.date(2024, 2, 3), "EUR")] == (1, 1)
    total = sink.result().agg(F.sum("lines")).first()[0]
    assert total == 4


class Stopped(Exception):
    """A stop made up for the test."""


@pytest.mark.parametrize("sink_class", [
    jobs.IngestSink, jobs.MonthlyRevenueSink, jobs.CustomerLtvSink, jobs.NewVsReturningSink, jobs.DailyCurrencySink])
def test_a_stop_after_any_write_changes_nothing(spark, tmp_path, monkeypatch, sink_class):
    result = lambda sink: sorted((sink.sales() if sink_class is jobs.IngestSink else sink.result()).collect(), key=str)
    plain = sink_class(spark, str(tmp_path / "plain"))
    stopped = sink_class(spark, str(tmp_path / "stopped"))
    write = BatchLog.write
    # The last file's corrections take a line's order date and a customer's only line away.
    last = [_copy(4, 0, 2, "2023-12-30", 1, "4", 60)[:2] + (None, None, 2) + _copy(4, 0, 2, "2023-12-30", 1, "4", 60)[5:],
            _copy(3, 0, None, "2024-02-10", 1, "7", 61)]
    for i, rows in enumerate([*FILES, last]):
        batch = spark.createDataFrame(rows, ORDER_LINES)
        plain(batch, i)
        for stop_after in (1, 2, 3):
            done = []

            def counted(log, rows, batch_id):
                write(log, rows, batch_id)
                done.append(log)
                if len(done) == stop_after:
                    raise Stopped

            monkeypatch.setattr(BatchLog, "write", counted)
            try:
                stopped(batch, i)
            except Stopped:
                pass
            monkeypatch.setattr(BatchLog, "write", write)
        stopped(batch, i)
    assert result(stopped) == result(plain)
    if sink_class is jobs.CustomerLtvSink:
        assert [r.customerkey for r in result(plain)] == [1]
    if sink_class is jobs.MonthlyRevenueSink:
        assert [r.month_of_year.month for r in result(plain)] == [1, 3]
