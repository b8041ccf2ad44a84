"""Visits per landing page, kept current while page hits stream in, in any order.

The stream keeps, per visit, its smallest hit so far (Spark's checkpointed state store) and
emits the visits whose first hit changed to a change log. A late hit with a smaller id simply
replaces the visit's landing page; no hit is dropped for lateness (no watermark). The result is the
latest first hit per visit, counted per landing page for visits landing in the period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.period import ANALYSIS_PERIOD, Period
from vitrine.operators.rollups import PAGEVIEW_ID, SESSION_ID, keep_period
from vitrine.streaming.common import batch_logger, read_log, read_stream, start
from vitrine.tables import PAGEVIEWS

LOG_SCHEMA = "website_session_id long, first_hit_id long, landing_page string, first_hit_at timestamp_ntz"


def start_entry_page_stream(
    spark: SparkSession, source: str, out_dir: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    hits = read_stream(spark, source, PAGEVIEWS, max_files_per_trigger)
    first = hits.groupBy(SESSION_ID).agg(
        F.min(F.struct(F.col(PAGEVIEW_ID), F.col("pageview_url"), F.col("created_at"))).alias("_f")
    )
    changes = first.select(
        SESSION_ID,
        F.col(f"_f.{PAGEVIEW_ID}").alias("first_hit_id"),
        F.col("_f.pageview_url").alias("landing_page"),
        F.col("_f.created_at").alias("first_hit_at"),
    )
    return start(changes, batch_logger(f"{out_dir}/first_hits"), f"{out_dir}/_checkpoint", trigger=trigger)


def entry_page_counts(spark: SparkSession, out_dir: str, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Current visits per landing page from the change log. Columns: landing_page,
    sessions_hitting_this_lander."""
    log = read_log(spark, f"{out_dir}/first_hits", LOG_SCHEMA)
    current = log.groupBy(SESSION_ID).agg(
        F.min(F.struct("first_hit_id", "landing_page", "first_hit_at")).alias("_f")
    ).select(F.col("_f.landing_page").alias("landing_page"), F.col("_f.first_hit_at").alias("first_hit_at"))
    return (
        keep_period(current, period, "first_hit_at")
        .groupBy("landing_page")
        .agg(F.count(F.lit(1)).alias("sessions_hitting_this_lander"))
        .orderBy(F.col("sessions_hitting_this_lander").desc())
    )


# After the whole table has arrived the counts equal the batch entry-page report.
STREAM_ENTRY_PAGE_COUNTS_SQL = """
WITH f AS (SELECT website_session_id, arg_min(pageview_url, website_pageview_id) AS url,
                  arg_min(created_at, website_pageview_id) AS ts
           FROM website_pageviews GROUP BY 1)
SELECT url AS landing_page, count(*) AS sessions_hitting_this_lander
FROM f WHERE ts IS NOT NULL AND year(ts) <> 2015
GROUP BY 1 ORDER BY 2 DESC
"""
