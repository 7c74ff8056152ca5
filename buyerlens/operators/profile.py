"""One profile row per buying customer: demographics, cohort, LTV tier, churn and RFM.

All per-customer facts come from a single aggregate of the cohort table
(first and last day, purchase days, revenue), which is checkpointed once and
then scored three ways; only the shopper columns need a join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerlens.functions import ranking
from buyerlens.functions.dates import shift_months
from buyerlens.operators.churn import ACTIVE, CHURNED, anchor
from buyerlens.operators.ltv import QUARTILE, quartile_values, tier
from buyerlens.operators.rfm import add_scores, segment_of
from buyerlens.session import materialize

PROFILE_COLUMNS = ["customerkey", "countryfull", "age", "cohort_year", "first_purchase_date",
                   "last_purchase_date", "frequency", "monetary", "customer_segment", "customer_status", "segment"]


def customer_facts(cohort: DataFrame) -> DataFrame:
    """First and last purchase day, cohort year, purchase days and revenue per customer."""
    return cohort.groupBy("customerkey").agg(
        F.min("first_purchase_date").alias("first_purchase_date"),
        F.min("cohort_year").alias("cohort_year"),
        F.max("orderdate").alias("last_purchase_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_net_revenue").alias("monetary"),
    )


def customer_profile(cohort: DataFrame, shoppers: DataFrame, as_of: date | None = None,
                     rows_per_block: int = ranking.DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Profile rows; ``customer_status`` is null for customers too new to judge."""
    facts = materialize(customer_facts(cohort))
    q1, q3 = quartile_values(facts.withColumnRenamed("monetary", "total_ltv"), rows_per_block=rows_per_block)
    ref = anchor(facts, "last_purchase_date", as_of)
    cutoff = shift_months(ref, -6)
    status = F.when(F.col("first_purchase_date") < cutoff,
                    F.when(F.col("last_purchase_date") < cutoff, F.lit(CHURNED)).otherwise(F.lit(ACTIVE)))
    metrics = facts.withColumn("days_since_last_purchase", F.datediff(ref, F.col("last_purchase_date")))
    scored = add_scores(metrics, rows_per_block=rows_per_block)
    profiled = scored.select(
        "*",
        tier(F.col("monetary"), F.lit(q1).cast(QUARTILE), F.lit(q3).cast(QUARTILE)).alias("customer_segment"),
        status.alias("customer_status"),
        segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("segment"),
    )
    dims = shoppers.select("customerkey", "countryfull", "age")
    return profiled.join(dims, "customerkey", "left").select(*PROFILE_COLUMNS)


def profile_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that turn the profiles ``before`` into those ``after``, by customer.

    ``change`` is ``added``, ``removed`` or ``changed``; the other columns hold the
    new profile and are null after a removal.  Two nulls are equal.
    """
    facts = [c for c in PROFILE_COLUMNS if c != "customerkey"]
    old = before.select("customerkey", F.struct(*facts).alias("old"))
    new = after.select("customerkey", F.struct(*facts).alias("new"))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    return (old.join(new, "customerkey", "full").withColumn("change", change).where("change is not null")
            .select("customerkey", "change", "new.*"))
