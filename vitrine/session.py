"""Spark session settings for the shop jobs, and the shared work folder for written tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans at each shuffle: it coalesces small
# shuffle partitions, turns a join into a broadcast only when the measured side is small, and splits
# skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "vitrine", **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf`` (keys with dots given as a dict)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables a job writes: the cluster's ``spark.checkpoint.dir``.

    On a local master without that setting, a fresh temporary folder is made and set as the
    checkpoint folder; on a cluster the setting is required, because a machine-local folder would
    not be seen by the other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="vitrine-work-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder
