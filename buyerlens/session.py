"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all date arithmetic on timestamps, and
# adaptive execution so shuffle partition counts, join strategies and skewed
# partitions are re-planned from runtime sizes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "buyerlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    The folder comes from the cluster's ``spark.checkpoint.dir``.  Where that is
    unset, a local session uses a folder under its SQL warehouse directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = _warehouse(spark) + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables when no path is given.

    ``buyerlens.output.dir`` names it; without it, jobs use a ``buyerlens``
    folder under the SQL warehouse directory, which a cluster's executors share
    for Spark's own tables too.
    """
    configured = spark.conf.get("buyerlens.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return _warehouse(spark) + "/buyerlens"


def materialize(df):
    """Checkpoint ``df`` to the shared checkpoint folder and return the reloaded frame.

    Used before a frame is read by several jobs (counting, sampling, ranking),
    so the pipeline behind it runs once and a lost executor is recovered from
    the checkpoint files rather than by re-reading the raw tables.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
