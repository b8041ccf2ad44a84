"""Visits per hour and channel, kept current from a stream of visit rows.

Rows without a time go to a quarantine (exactly-once file sink). The others are de-duplicated by
visit id in the state store — a copy arriving days later is still recognised, and no row is dropped
for lateness — and counted per (hour, channel); each micro-batch logs the counts it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.calendar import hour_start
from vitrine.functions.channels import traffic_channel
from vitrine.operators.rollups import SESSION_ID
from vitrine.streaming.common import batch_logger, read_log, read_stream, start
from vitrine.tables import SESSIONS

LOG_SCHEMA = "hour_start timestamp_ntz, channel string, sessions long"


def start_hourly_channel_stream(
    spark: SparkSession, source: str, out_dir: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    rows = read_stream(spark, source, SESSIONS, max_files_per_trigger)
    quarantine = (
        rows.where(F.col("created_at").isNull())
        .withColumn("reason", F.lit("null_created_at"))
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/quarantine")
        .option("checkpointLocation", f"{out_dir}/_checkpoint_quarantine")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    counts = (
        rows.where(F.col("created_at").isNotNull())
        .dropDuplicates([SESSION_ID])
        .groupBy(hour_start("created_at").alias("hour_start"), traffic_channel().alias("channel"))
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    main = start(counts, batch_logger(f"{out_dir}/hourly_counts"), f"{out_dir}/_checkpoint", trigger=trigger)
    return main, quarantine


def hourly_channel_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current visits per (hour, channel): the latest logged count (counts only grow).
    Columns: hour_start, channel, sessions."""
    log = read_log(spark, f"{out_dir}/hourly_counts", LOG_SCHEMA)
    return log.groupBy("hour_start", "channel").agg(F.max("sessions").alias("sessions")).orderBy("hour_start", "channel")


STREAM_HOURLY_CHANNEL_SESSIONS_SQL = """
SELECT date_trunc('hour', created_at) AS hour_start,
       CASE WHEN lower(utm_source) = 'gsearch' THEN 'gsearch' WHEN lower(utm_source) = 'bsearch' THEN 'bsearch'
            WHEN utm_source IS NULL AND http_referer IS NOT NULL THEN 'organic'
            WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct' ELSE 'other' END AS channel,
       count(DISTINCT website_session_id) AS sessions
FROM website_sessions WHERE created_at IS NOT NULL GROUP BY 1, 2
"""
