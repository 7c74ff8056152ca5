"""The nightly refresh: ingest, the cohort table and the seven core reports, in order.

Each step writes one table under the run folder and, once that write has
committed, appends one row to the run's manifest table.  A run that stops
(a lost driver, a killed job) is resumed by calling :func:`nightly_refresh`
again with the same run date: steps already in the manifest are kept, and
the first unfinished step and everything after it are rewritten.  Every
table write replaces the whole folder, so a step cut off half-way leaves no
partial rows behind once it is redone.

Later steps read the tables written by earlier ones, not the raw extracts:
the cohort table is built from the written sales table, and the reports from
the written sales and cohort tables.  The raw order lines are therefore
scanned once per run, and a resumed run does not scan them again at all.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from buyerlens.operators import churn, ltv, products, returning, rfm, trends
from buyerlens.operators.cohorts import cohort_table
from buyerlens.session import materialize, output_root
from buyerlens.sources import tables
from buyerlens.sources.ingest import current_lines
from buyerlens.sources.sinks import read_by_order_month, write_by_order_month, write_table

MANIFEST = "_manifest"
MANIFEST_SCHEMA = StructType([
    StructField("step", StringType()),
    StructField("rows", LongType()),
    StructField("finished_at", TimestampType()),
])
RESULT_SCHEMA = StructType([
    StructField("position", IntegerType()),
    StructField("step", StringType()),
    StructField("path", StringType()),
    StructField("status", StringType()),
    StructField("rows", LongType()),
    StructField("finished_at", TimestampType()),
])
WRITTEN, KEPT = "written", "kept"


def run_folder(spark: SparkSession, data_dir: str, run_date: dt.date, out_dir: str | None = None) -> str:
    """Folder of one run: the run date plus a short digest of the data folder.

    The digest keeps runs over different extracts on the same day apart.
    """
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    root = (out_dir or output_root(spark) + "/nightly").rstrip("/")
    return f"{root}/{run_date.isoformat()}_{digest}"


def _finished_steps(spark: SparkSession, folder: str) -> dict[str, tuple[int, dt.datetime]]:
    try:
        rows = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/{MANIFEST}").collect()
    except AnalysisException:
        return {}
    # A step redone after a stop may be listed twice; the latest entry wins.
    done: dict[str, tuple[int, dt.datetime]] = {}
    for r in sorted(rows, key=lambda r: r.finished_at):
        done[r.step] = (r.rows, r.finished_at)
    return done


def _record(spark: SparkSession, folder: str, step: str, rows: int) -> dt.datetime:
    finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    entry = spark.createDataFrame([(step, rows, finished)], MANIFEST_SCHEMA).coalesce(1)
    entry.write.mode("append").parquet(f"{folder}/{MANIFEST}")
    return finished


def _steps(spark: SparkSession, data_dir: str, folder: str) -> list[tuple[str, Callable[[], None], bool]]:
    """(name, write action, whether the table is partitioned by order month), in run order."""
    def path(name: str) -> str:
        return f"{folder}/{name}"

    def sales() -> DataFrame:
        return read_by_order_month(spark, path("sales"))

    def cohort() -> DataFrame:
        return spark.read.parquet(path("cohort"))

    def report(name: str, build: Callable[[], DataFrame]) -> tuple[str, Callable[[], None], bool]:
        return name, lambda: write_table(build(), path(name)), False

    def ltv_tiers() -> DataFrame:
        values = materialize(ltv.customer_ltv(cohort()))
        q1, q3 = ltv.quartile_values(values)
        return ltv.ltv_tiers(values, q1, q3)

    def rfm_segments() -> DataFrame:
        metrics = materialize(rfm.rfm_metrics(cohort()))
        return rfm.rfm_segments(rfm.rfm_scores(metrics))

    return [
        ("sales", lambda: write_by_order_month(current_lines(tables.order_lines(spark, data_dir)),
                                               path("sales")), True),
        ("cohort", lambda: write_table(cohort_table(sales(), tables.shoppers(spark, data_dir)),
                                       path("cohort")), False),
        report("monthly_revenue_trends", lambda: trends.monthly_trends(cohort())),
        report("rolling_monthly_averages", lambda: trends.rolling_averages(trends.monthly_trends(cohort()))),
        report("ltv_tier_summary", lambda: ltv.ltv_tier_summary(ltv_tiers())),
        report("churn_by_cohort", lambda: churn.churn_by_cohort(churn.churn_status(churn.last_purchase(cohort())))),
        report("rfm_segment_summary", lambda: rfm.rfm_summary(rfm_segments())),
        report("category_profitability", lambda: products.profitability(
            products.product_lines(sales(), tables.products(spark, data_dir)), ["categoryname"])),
        report("new_vs_returning_monthly", lambda: returning.new_vs_returning(returning.purchase_types(cohort()))),
    ]


def nightly_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    run_date: dt.date | None = None) -> DataFrame:
    """Run (or resume) the nightly refresh and return one row per step.

    ``run_date`` defaults to today's UTC date.  Each returned row gives the
    step's position, name, table path, whether it was ``written`` by this
    call or ``kept`` from an earlier call of the same run, its row count and
    when it finished.  Once a step has to be redone, every later step is
    redone too, since it reads that step's table.
    """
    run_date = run_date or dt.datetime.now(dt.timezone.utc).date()
    folder = run_folder(spark, data_dir, run_date, out_dir)
    done = _finished_steps(spark, folder)
    results = []
    redo = False
    previous = dt.datetime.min
    for position, (name, write, by_month) in enumerate(_steps(spark, data_dir, folder), start=1):
        table = f"{folder}/{name}"
        # A step is kept only if it finished after the step it reads from.
        if not redo and name in done and done[name][1] >= previous:
            rows, previous = done[name]
            results.append((position, name, table, KEPT, rows, previous))
            continue
        redo = True
        write()
        written = read_by_order_month(spark, table) if by_month else spark.read.parquet(table)
        rows = written.count()
        finished = _record(spark, folder, name, rows)
        results.append((position, name, table, WRITTEN, rows, finished))
    return spark.createDataFrame(results, RESULT_SCHEMA).orderBy("position")


def read_step(spark: SparkSession, data_dir: str, step: str, run_date: dt.date,
              out_dir: str | None = None) -> DataFrame:
    """Read the table one step of a run wrote."""
    table = f"{run_folder(spark, data_dir, run_date, out_dir)}/{step}"
    return read_by_order_month(spark, table) if step == "sales" else spark.read.parquet(table)

