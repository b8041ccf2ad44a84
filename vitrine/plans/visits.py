"""Re-cut recorded visits into real visits by the pauses between their hits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.rollups import PAGEVIEW_ID, SESSION_ID, is_distinct, visits
from vitrine.operators.sessionize import with_visit_numbers
from vitrine.tables import ShopTables


def sessionize_hits_by_gap(shop: ShopTables, gap_minutes: int = 30) -> DataFrame:
    """Split each recorded visit's hits into visits at pauses longer than ``gap_minutes``.

    Long-lived robot visits otherwise distort per-visit reports. One row per new visit:
    website_session_id, visit_no (1, 2, ... in time order), first_hit_id, started_at, ended_at, hits,
    landing_page (URL of the visit's first hit by time, then id).
    """
    return shop.shared("visits_by_gap", lambda: _visits_by_gap(shop, gap_minutes), gap_minutes)


def _visits_by_gap(shop: ShopTables, gap_minutes: int) -> DataFrame:
    copies = not is_distinct(shop.pageviews, PAGEVIEW_ID)
    hits = shop.pageviews.select(SESSION_ID, PAGEVIEW_ID, "created_at", "pageview_url")
    numbered = with_visit_numbers(
        hits, SESSION_ID, "created_at", PAGEVIEW_ID, gap_seconds=gap_minutes * 60, drop_copies=copies
    )
    agg = numbered.groupBy(SESSION_ID, "visit_no").agg(
        F.min(PAGEVIEW_ID).alias("first_hit_id"),
        F.min("created_at").alias("started_at"),
        F.max("created_at").alias("ended_at"),
        F.count(F.lit(1)).alias("hits"),
        F.min(F.struct(F.col("created_at"), F.col(PAGEVIEW_ID), F.col("pageview_url"))).alias("_first"),
    )
    return agg.select(
        SESSION_ID, "visit_no", "first_hit_id", "started_at", "ended_at", "hits", F.col("_first.pageview_url").alias("landing_page")
    )


SESSIONIZE_HITS_BY_GAP_SQL = """
WITH h AS (SELECT DISTINCT website_session_id, website_pageview_id, created_at, pageview_url FROM website_pageviews),
     s AS (SELECT *, CASE WHEN lag(created_at) OVER w IS NULL
                            OR created_at > lag(created_at) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st
           FROM h WINDOW w AS (PARTITION BY website_session_id ORDER BY created_at, website_pageview_id)),
     n AS (SELECT *, sum(st) OVER (PARTITION BY website_session_id ORDER BY created_at, website_pageview_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no FROM s)
SELECT website_session_id, CAST(visit_no AS INTEGER) AS visit_no, min(website_pageview_id) AS first_hit_id,
       min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS hits,
       arg_min(pageview_url, (created_at, website_pageview_id)) AS landing_page
FROM n GROUP BY 1, 2
"""


# Bands of time on site: (column, lower bound in minutes, upper bound in minutes or None).
DURATION_BANDS = (
    ("under_1_min", 0, 1),
    ("min_1_to_3", 1, 3),
    ("min_3_to_10", 3, 10),
    ("min_10_to_30", 10, 30),
    ("over_30_min", 30, None),
)


def session_duration_profile(shop: ShopTables, gap_minutes: int = 30) -> DataFrame:
    """Time on site per visit (last hit time minus first hit time) by device and landing page.

    Visits are first re-split at pauses longer than ``gap_minutes`` (:func:`sessionize_hits_by_gap`), so
    a monitoring robot that reuses one visit for years counts as many short visits, not one that lasts
    years. The split visits are summed per (recorded visit, landing page) before the visit's device is
    joined, which folds a robot's many split visits into a few rows ahead of the join.
    Bands are in whole-visit time on site: under 1 minute, 1-3, 3-10, 10-30, and 30 minutes or more.
    Columns: device_type, landing_page, visits, single_hit_visits, avg_seconds_on_site,
    max_seconds_on_site, under_1_min, min_1_to_3, min_3_to_10, min_10_to_30, over_30_min.
    """
    split = sessionize_hits_by_gap(shop, gap_minutes)
    us = F.expr("timestampdiff(MICROSECOND, started_at, ended_at)")
    bands = []
    for name, lo, hi in DURATION_BANDS:
        cond = us >= F.lit(lo * 60_000_000)
        if hi is not None:
            cond = cond & (us < F.lit(hi * 60_000_000))
        bands.append(F.count_if(cond).alias(name))
    per_visit = split.groupBy(SESSION_ID, "landing_page").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(F.col("hits") == 1).alias("single_hit_visits"),
        F.sum(us).alias("_us"),
        F.max(us).alias("_max_us"),
        *bands,
    )
    device = visits(shop.sessions, None, ["device_type"])
    names = ["visits", "single_hit_visits"] + [b[0] for b in DURATION_BANDS]
    agg = (
        per_visit.join(device, SESSION_ID, "left")
        .groupBy("device_type", "landing_page")
        .agg(*[F.sum(n).alias(n) for n in names], F.sum("_us").alias("_us"), F.max("_max_us").alias("_max_us"))
    )
    return agg.select(
        "device_type",
        "landing_page",
        "visits",
        "single_hit_visits",
        (F.col("_us").cast("double") / F.col("visits") / F.lit(1e6)).alias("avg_seconds_on_site"),
        (F.col("_max_us").cast("double") / F.lit(1e6)).alias("max_seconds_on_site"),
        *[b[0] for b in DURATION_BANDS],
    ).orderBy("device_type", "landing_page")


SESSION_DURATION_PROFILE_SQL = f"""
WITH split AS ({SESSIONIZE_HITS_BY_GAP_SQL}),
     t AS (SELECT website_session_id, landing_page, hits, epoch_us(ended_at) - epoch_us(started_at) AS us FROM split),
     d AS (SELECT DISTINCT website_session_id, device_type FROM website_sessions)
SELECT d.device_type, t.landing_page, count(*) AS visits, count(*) FILTER (WHERE t.hits = 1) AS single_hit_visits,
       CAST(sum(t.us) AS DOUBLE) / count(*) / 1e6 AS avg_seconds_on_site,
       CAST(max(t.us) AS DOUBLE) / 1e6 AS max_seconds_on_site,
       count(*) FILTER (WHERE t.us < 60000000) AS under_1_min,
       count(*) FILTER (WHERE t.us >= 60000000 AND t.us < 180000000) AS min_1_to_3,
       count(*) FILTER (WHERE t.us >= 180000000 AND t.us < 600000000) AS min_3_to_10,
       count(*) FILTER (WHERE t.us >= 600000000 AND t.us < 1800000000) AS min_10_to_30,
       count(*) FILTER (WHERE t.us >= 1800000000) AS over_30_min
FROM t LEFT JOIN d ON d.website_session_id = t.website_session_id
GROUP BY 1, 2
"""
