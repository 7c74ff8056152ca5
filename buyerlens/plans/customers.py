"""Jobs that hand customers on to other systems: identities, profile changes and win-back contacts."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buyerlens.operators import products as product_ops
from buyerlens.operators import rfm
from buyerlens.operators.cohorts import cohort_table
from buyerlens.operators.dimensions import clean_shoppers
from buyerlens.operators.identities import identity_groups
from buyerlens.operators.profile import customer_profile, profile_changes
from buyerlens.operators.snapshots import SNAPSHOT_COLUMNS, feature_snapshots
from buyerlens.plans.common import COHORT_CTE, clean_sales, cohort, table_folder
from buyerlens.session import materialize
from buyerlens.sources import tables
from buyerlens.sources.ingest import current_lines
from buyerlens.sources.sinks import write_table

WIN_BACK_SEGMENTS = ["At Risk", "Can't Lose Them"]


def shopper_identity_groups(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write which customer keys belong to one person, so that repeat purchases are not taken for new customers."""
    path = table_folder(spark, data_dir, "shopper_identities", out_dir)
    write_table(identity_groups(tables.shoppers(spark, data_dir)), path)
    return spark.read.parquet(path)


def crm_profile_changes(spark: SparkSession, data_dir: str, since: datetime | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Write the customer profiles that order lines loaded at or after ``since`` added, changed or removed.

    ``since`` is an instant in UTC, by default the start of the latest order
    day.  Its changes have a folder of their own, which a rerun replaces.
    """
    lines, shoppers = tables.order_lines(spark, data_dir), tables.shoppers(spark, data_dir)
    if since is None:
        latest = current_lines(lines).agg(F.max("orderdate")).first()[0]
        since = datetime(latest.year, latest.month, latest.day) if latest else datetime(1970, 1, 1)
    since = since.replace(tzinfo=since.tzinfo or timezone.utc)
    earlier = lines.where(F.col("loaded_at") < F.timestamp_micros(F.lit(round(since.timestamp() * 1_000_000))))
    before, after = (customer_profile(cohort_table(current_lines(copies)), shoppers) for copies in (earlier, lines))
    folder = since.astimezone(timezone.utc).strftime("crm_profile_changes/since_%Y%m%dT%H%M%S_%f")
    path = table_folder(spark, data_dir, folder, out_dir)
    write_table(profile_changes(before, after), path)
    return spark.read.parquet(path)


def win_back_contacts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one contact per e-mail address of valuable customers who stopped buying.

    Where several of them share an address, the one who spent most stands for it.
    """
    sales = materialize(clean_sales(spark, data_dir).select(
        "orderkey", "linenumber", "orderdate", "customerkey", "productkey", "quantity", "netprice", "unitcost",
        "usd_amount", "usd_cost"))
    segments = rfm.rfm_segments(rfm.rfm_scores(materialize(rfm.rfm_metrics(cohort_table(sales)))))
    shoppers = tables.shoppers(spark, data_dir)
    addresses = clean_shoppers(shoppers).select("customerkey", F.lower(F.trim("email")).alias("email"), "givenname")
    lapsed = segments.where(F.col("segment").isin(WIN_BACK_SEGMENTS)).join(
        addresses.where("email != ''"), "customerkey")
    first = Window.partitionBy("email").orderBy(F.col("monetary").desc_nulls_last(), "customerkey")
    chosen = lapsed.withColumn("place", F.row_number().over(first)).where("place = 1")
    lines = product_ops.product_lines(sales, tables.products(spark, data_dir))
    categories = product_ops.primary_category(lines).select("customerkey", "primary_category")
    path = table_folder(spark, data_dir, "win_back_contacts", out_dir)
    write_table(chosen.join(categories, "customerkey", "left").select(
        "email", "customerkey", "givenname", "segment", "monetary", "days_since_last_purchase", "primary_category"), path)
    return spark.read.parquet(path)


def customer_feature_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the training table of churn and value models, one folder per quarter's end.

    A reader that asks for one snapshot opens that folder alone.
    """
    path = table_folder(spark, data_dir, "feature_snapshots", out_dir)
    built = feature_snapshots(cohort(spark, data_dir))
    write_table(built.repartitionByRange("snapshot", "customerkey"), path, ["snapshot"])
    return spark.read.schema(built.schema).parquet(path).select(*SNAPSHOT_COLUMNS)


CUSTOMER_FEATURE_SNAPSHOTS_SQL = f"""
WITH {COHORT_CTE},
ends AS (SELECT max(orderdate) AS last_day, min(orderdate) AS first_day FROM cohort),
snapshots AS (
    SELECT last_day(CAST(q + INTERVAL 2 MONTH AS DATE)) AS snapshot, ends.last_day AS latest
    FROM ends, generate_series(date_trunc('quarter', first_day), CAST(ends.last_day AS TIMESTAMP), INTERVAL 3 MONTH) g(q)
    WHERE last_day(CAST(q + INTERVAL 2 MONTH AS DATE)) <= ends.last_day
),
known AS (
    SELECT customerkey, snapshot, latest, CAST(snapshot - max(orderdate) AS INTEGER) AS days_since_last_purchase,
           count(*) AS purchase_days, coalesce(sum(total_net_revenue), 0) AS revenue,
           coalesce(sum(total_net_revenue) FILTER (orderdate > last_day(CAST(snapshot - INTERVAL 12 MONTH AS DATE))), 0)
               AS revenue_last_year
    FROM snapshots JOIN cohort ON orderdate <= snapshot GROUP BY customerkey, snapshot, latest
),
later AS (
    SELECT DISTINCT customerkey, snapshot FROM snapshots JOIN cohort
    ON orderdate > snapshot AND orderdate <= last_day(CAST(snapshot + INTERVAL 6 MONTH AS DATE))
)
SELECT k.customerkey, k.snapshot, days_since_last_purchase, purchase_days, revenue, revenue_last_year,
       CASE WHEN last_day(CAST(k.snapshot + INTERVAL 6 MONTH AS DATE)) <= latest
            THEN l.customerkey IS NOT NULL END AS bought_next_6_months
FROM known k LEFT JOIN later l USING (customerkey, snapshot)
"""
