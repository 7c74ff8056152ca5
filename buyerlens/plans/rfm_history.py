"""Jobs over past RFM states: migration, quarterly history, long-run segment mix, profiles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.operators import rfm_history as ops
from buyerlens.operators.profile import PROFILE_COLUMNS, customer_profile as build_profile
from buyerlens.plans.common import COHORT_CTE, cohort, table_folder
from buyerlens.plans.rfm import _SEGMENT_CASE
from buyerlens.session import materialize
from buyerlens.sources import tables


def rfm_segment_migration(spark: SparkSession, data_dir: str, a: date | None = None,
                          b: date | None = None) -> DataFrame:
    """How customers moved between RFM segments from day ``a`` to day ``b``.

    By default ``b`` is the latest order day and ``a`` twelve calendar months
    before ``b``; each snapshot uses only purchases up to its date.
    """
    days = materialize(cohort(spark, data_dir))
    later = F.lit(b).cast("date") if b else F.max("orderdate")
    latest, b, earlier = days.agg(F.max("orderdate"), later, F.add_months(later, -12)).first()
    if latest is None:
        return spark.createDataFrame([], "segment_a string, segment_b string, customers bigint")
    a = a or earlier
    segments = ops.snapshot_segments(days, [a, b])
    return ops.migration(segments, a, b).orderBy("segment_a", "segment_b")


def _quarterly_segments(spark: SparkSession, data_dir: str) -> DataFrame | None:
    days = materialize(cohort(spark, data_dir))
    ends = ops.quarter_ends(days)
    if not ends:
        return None
    return ops.snapshot_segments(days, ends, quarterly=True)


def rfm_quarterly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM segment sizes and mean monetary value at the end of every calendar quarter."""
    segments = _quarterly_segments(spark, data_dir)
    if segments is None:
        return spark.createDataFrame([], "quarter_end date, segment string, customers bigint, avg_monetary double")
    return ops.quarterly_history(segments).orderBy("quarter_end", "segment")


def rfm_segment_stationary_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-run share of customers per segment implied by quarter-to-quarter transitions."""
    segments = _quarterly_segments(spark, data_dir)
    counts = [] if segments is None else [tuple(r) for r in ops.transition_counts(segments).collect()]
    return spark.createDataFrame(ops.stationary_mix(counts), "segment string, share double")


def customer_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one profile row per buying customer, keyed and sorted by customer, and return it.

    Range partitioning on the customer key gives each file a disjoint key
    range, so a lookup by customer reads one file's row groups.
    """
    profile = build_profile(cohort(spark, data_dir), tables.shoppers(spark, data_dir))
    path = table_folder(spark, data_dir, "customer_profile", out_dir)
    profile.repartitionByRange("customerkey").sortWithinPartitions("customerkey") \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*PROFILE_COLUMNS)


def _snapshot_sql(snapshots: str) -> str:
    """Segments per (as_of, customer) for the snapshot dates produced by ``snapshots``."""
    return COHORT_CTE + f""",
snaps AS ({snapshots}),
snap_metrics AS (
    SELECT s.as_of, c.customerkey, max(c.orderdate) AS last_purchase_date,
           CAST(s.as_of - max(c.orderdate) AS INTEGER) AS days_since_last_purchase,
           count(*) AS frequency, sum(c.total_net_revenue) AS monetary
    FROM snaps s JOIN cohort c ON c.orderdate <= s.as_of GROUP BY 1, 2
),
snap_scores AS (
    SELECT as_of, customerkey, CAST(round(monetary, 2) AS DECIMAL(38,2)) AS monetary,
           6 - ntile(5) OVER (PARTITION BY as_of ORDER BY days_since_last_purchase, customerkey) AS r_score,
           ntile(5) OVER (PARTITION BY as_of ORDER BY frequency, customerkey) AS f_score,
           ntile(5) OVER (PARTITION BY as_of ORDER BY monetary ASC NULLS LAST, customerkey) AS m_score
    FROM snap_metrics
),
snap_segments AS (SELECT *, {_SEGMENT_CASE} AS segment FROM snap_scores)"""


_QUARTER_ENDS = """
    SELECT CAST(last_day(q + INTERVAL 2 MONTH) AS DATE) AS as_of
    FROM (SELECT unnest(generate_series(date_trunc('quarter', min(orderdate)),
                                        date_trunc('quarter', max(orderdate)), INTERVAL 3 MONTH)) AS q
          FROM cohort)"""

_MIGRATION_DATES = """
    SELECT max(orderdate) AS as_of FROM cohort
    UNION ALL
    SELECT CAST(max(orderdate) - INTERVAL 12 MONTH AS DATE) FROM cohort"""

RFM_QUARTERLY_HISTORY_SQL = f"""
WITH {_snapshot_sql(_QUARTER_ENDS)}
SELECT as_of AS quarter_end, segment, count(*) AS customers, avg(CAST(monetary AS DOUBLE)) AS avg_monetary
FROM snap_segments GROUP BY 1, 2 ORDER BY 1, 2
"""

RFM_SEGMENT_MIGRATION_SQL = f"""
WITH {_snapshot_sql(_MIGRATION_DATES)},
later AS (SELECT customerkey, segment FROM snap_segments WHERE as_of = (SELECT max(as_of) FROM snaps)),
earlier AS (SELECT customerkey, segment FROM snap_segments WHERE as_of = (SELECT min(as_of) FROM snaps))
SELECT e.segment AS segment_a, l.segment AS segment_b, count(*) AS customers
FROM later l LEFT JOIN earlier e USING (customerkey)
GROUP BY 1, 2 ORDER BY 1, 2
"""

CUSTOMER_PROFILE_SQL = "WITH " + COHORT_CTE + f""",
facts AS (
    SELECT customerkey, min(first_purchase_date) AS first_purchase_date, min(cohort_year) AS cohort_year,
           max(orderdate) AS last_purchase_date, count(*) AS frequency, sum(total_net_revenue) AS monetary
    FROM cohort GROUP BY customerkey
),
quartiles AS (
    SELECT CAST(quantile_cont(CAST(monetary AS DECIMAL(38,8)), 0.25) AS DECIMAL(38,8)) AS q1,
           CAST(quantile_cont(CAST(monetary AS DECIMAL(38,8)), 0.75) AS DECIMAL(38,8)) AS q3
    FROM facts
),
cutoff AS (SELECT CAST(max(last_purchase_date) - INTERVAL 6 MONTH AS DATE) AS c FROM facts),
scored AS (
    SELECT *,
           6 - ntile(5) OVER (ORDER BY (SELECT max(last_purchase_date) FROM facts) - last_purchase_date,
                              customerkey) AS r_score,
           ntile(5) OVER (ORDER BY frequency, customerkey) AS f_score,
           ntile(5) OVER (ORDER BY monetary ASC NULLS LAST, customerkey) AS m_score
    FROM facts
)
SELECT f.customerkey, s.countryfull, s.age, f.cohort_year, f.first_purchase_date, f.last_purchase_date,
       f.frequency, f.monetary,
       CASE WHEN f.monetary < q.q1 THEN '1 - Low-Value'
            WHEN f.monetary BETWEEN q.q1 AND q.q3 THEN '2 - Mid-Value' ELSE '3 - High-Value' END
           AS customer_segment,
       CASE WHEN f.first_purchase_date < (SELECT c FROM cutoff)
            THEN CASE WHEN f.last_purchase_date < (SELECT c FROM cutoff) THEN 'Churned' ELSE 'Active' END
       END AS customer_status,
       {_SEGMENT_CASE} AS segment
FROM scored f CROSS JOIN quartiles q LEFT JOIN shoppers s USING (customerkey)
"""
