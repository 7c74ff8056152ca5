"""Approximate versions of the distinct counts and quantiles, for dashboards.

Distinct counts use Spark's HyperLogLog++ sketch (``approx_count_distinct``)
and quantiles its Greenwald-Khanna sketch (``percentile_approx``).  Both are
mergeable partial aggregates: every task sketches its rows and only the
fixed-size sketches are shuffled, whatever the data volume or skew.  A
sketch is idempotent, so repeated lines or copies never inflate a count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerlens.functions.dates import month_start

# Relative standard deviation of the distinct-count sketch (about 1%, so a 5%
# error bound holds with a wide margin).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / ACCURACY (0.01% of n).
ACCURACY = 10_000
# Entries of a stored sketch of customers, as a power of two: 128 kB at most, and a standard error of about 0.8%.
REACH_ENTRIES = 14
QUINTILE_CUTS = [0.2, 0.4, 0.6, 0.8]


def monthly_customers(lines: DataFrame) -> DataFrame:
    """Estimated distinct buying customers per order month."""
    return lines.groupBy(month_start(F.col("orderdate")).alias("month_of_year")).agg(
        F.approx_count_distinct("customerkey", DISTINCT_RSD).cast("double").alias("approx_customers"))


def category_customers(lines: DataFrame) -> DataFrame:
    """Estimated distinct customers and exact revenue per product category."""
    return lines.groupBy("categoryname").agg(
        F.approx_count_distinct("customerkey", DISTINCT_RSD).cast("double").alias("approx_customers"),
        F.sum("line_revenue").alias("exact_revenue"))


def ltv_quartiles(ltv: DataFrame) -> DataFrame:
    """One row of approximate first and third LTV quartiles (values taken from the data)."""
    q = F.percentile_approx(F.col("total_ltv").cast("double"), [0.25, 0.75], ACCURACY)
    return ltv.agg(q.alias("q")).select(F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))


def _bucket(value: Column, cuts: Column) -> Column:
    """1 plus the number of cut values strictly below ``value``."""
    below = F.lit(1)
    for i in range(len(QUINTILE_CUTS)):
        below = below + F.coalesce((cuts.getItem(i) < value).cast("int"), F.lit(0))
    return below.cast("int")


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Scores from approximate quintile cuts; equal metrics always share a score.

    The three sets of cut values are scalar subqueries over the metrics, so
    the plan stays one lazy query with no join.
    """
    days = F.col("days_since_last_purchase").cast("double")
    freq = F.col("frequency").cast("double")
    money = F.col("monetary").cast("double")
    cuts = metrics.agg(
        F.percentile_approx(days, QUINTILE_CUTS, ACCURACY).alias("r"),
        F.percentile_approx(freq, QUINTILE_CUTS, ACCURACY).alias("f"),
        F.percentile_approx(money, QUINTILE_CUTS, ACCURACY).alias("m"),
    )
    r_cuts = cuts.select("r").scalar()
    f_cuts = cuts.select("f").scalar()
    m_cuts = cuts.select("m").scalar()
    return metrics.select(
        "customerkey",
        (F.lit(6) - _bucket(days, r_cuts)).cast("int").alias("r_score"),
        _bucket(freq, f_cuts).alias("f_score"),
        F.when(money.isNull(), F.lit(5)).otherwise(_bucket(money, m_cuts)).cast("int").alias("m_score"),
    )


def reach_summaries(lines: DataFrame) -> DataFrame:
    """One sketch of the buying customers per order month and product category, of bounded size."""
    return lines.groupBy(month_start(F.col("orderdate")).alias("order_month"), "categoryname").agg(
        F.theta_sketch_agg("customerkey", REACH_ENTRIES).alias("buyers"))


def reach(summaries: DataFrame, one: Column, other: Column, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct customers of two sets of months and categories, told from their sketches alone.

    ``one`` and ``other`` are conditions on ``order_month`` and ``categoryname`` that
    pick each set.  Returns, for each group of ``by``: customers of ``one``, those
    ``shared`` with ``other``, those it alone ``gained`` and those that ``other`` alone has (``lacked``).
    """
    sets = summaries.groupBy(*by).agg(*(
        F.theta_union_agg(F.when(chosen, F.col("buyers")), REACH_ENTRIES).alias(name)
        for chosen, name in ((one, "one"), (other, "other"))))
    estimate = F.theta_sketch_estimate
    return sets.select(*by, estimate("one").alias("customers"),
                       estimate(F.theta_intersection("one", "other")).alias("shared"),
                       estimate(F.theta_difference("one", "other")).alias("gained"),
                       estimate(F.theta_difference("other", "one")).alias("lacked"))


def yearly_reach(summaries: DataFrame) -> DataFrame:
    """Customers of each category and calendar year, those kept from the year before and those lost since."""
    # A month counts for its own year and as the past of the next one.
    year = F.year("order_month")
    spread = summaries.select("*", F.explode(F.array(year, year + 1)).alias("year"))
    now = F.year("order_month") == F.col("year")
    found = reach(spread, now, ~now, ("year", "categoryname"))
    return found.where("customers > 0").select("year", "categoryname", "customers", F.col("shared").alias("kept_customers"),
                                               F.col("lacked").alias("lost_customers"))
