"""Customer-lifecycle analytics for retail sales, built on Spark DataFrames.

The package turns raw order-line extracts into a clean sales table and a
customer-day cohort table, and from those computes revenue trends, lifetime
value tiers, churn, RFM segments, category profitability, new-versus-returning
splits and a set of audits, cohort and country reports.

Layout:

* ``sources``   -- declared input schemas, readers, ingest of the raw order lines
                   (current copy per line, quarantine of bad copies) and writers.
* ``functions`` -- column helpers: exact money arithmetic, calendar helpers,
                   distributed exact ranking (NTILE, percentiles) and sketches.
* ``operators`` -- DataFrame-to-DataFrame analytics; no session, no paths.
* ``plans``     -- named jobs of ``(spark, data_dir)`` that read the tables and
                   chain operators; the nightly refresh and incremental merge.
* ``streaming`` -- Structured Streaming versions of ingest and the live reports.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
