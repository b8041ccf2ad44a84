"""Daily visits and hits per checkout page, kept current from the page-hit stream.

Checkout hits are de-duplicated by hit id in the state store and counted per (day, page, visit);
each micro-batch logs the per-visit counts it changed, and the result counts visits and sums hits
per (day, page).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.operators.rollups import PAGEVIEW_ID, SESSION_ID
from vitrine.streaming.common import batch_logger, read_log, read_stream, start
from vitrine.tables import PAGEVIEWS

# The checkout pages, in path order.
CHECKOUT_PAGES = ("/cart", "/shipping", "/billing", "/billing-2", "/thank-you-for-your-order")

LOG_SCHEMA = "hit_date date, pageview_url string, website_session_id long, hits long"


def start_checkout_stream(
    spark: SparkSession, source: str, out_dir: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    hits = read_stream(spark, source, PAGEVIEWS, max_files_per_trigger).where(F.col("pageview_url").isin(*CHECKOUT_PAGES))
    per_visit = (
        hits.dropDuplicates([PAGEVIEW_ID])
        .groupBy(F.to_date("created_at").alias("hit_date"), "pageview_url", SESSION_ID)
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    return start(per_visit, batch_logger(f"{out_dir}/visit_step_hits"), f"{out_dir}/_checkpoint", trigger=trigger)


def checkout_step_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Columns: hit_date, pageview_url, sessions, hits."""
    log = read_log(spark, f"{out_dir}/visit_step_hits", LOG_SCHEMA)
    current = log.groupBy("hit_date", "pageview_url", SESSION_ID).agg(F.max("hits").alias("hits"))
    return (
        current.groupBy("hit_date", "pageview_url")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("hits").alias("hits"))
        .orderBy("hit_date", "pageview_url")
    )


STREAM_CHECKOUT_STEP_COUNTS_SQL = """
SELECT CAST(created_at AS DATE) AS hit_date, pageview_url, count(DISTINCT website_session_id) AS sessions,
       count(DISTINCT website_pageview_id) AS hits
FROM website_pageviews
WHERE pageview_url IN ('/cart', '/shipping', '/billing', '/billing-2', '/thank-you-for-your-order')
GROUP BY 1, 2
"""
