"""Website content: most viewed pages, landing and exit pages, bounce, depth and page-to-page paths.

A visit's landing page is the URL of its hit with the smallest hit id, whatever the hit times; it
is found with one aggregation per visit (``min`` of an ``(id, url, time)`` struct), so no join back to
the hits table is needed. Copied hit rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.calendar import week_start
from vitrine.functions.period import ANALYSIS_PERIOD, Period
from vitrine.functions.ratios import percent
from vitrine.operators.rollups import (
    PAGEVIEW_ID,
    SESSION_ID,
    count_records,
    distinct_by,
    keep_period,
    orders_per_session,
    visits,
)
from vitrine.operators.sequence import PLACE, id_bucket, in_buckets, with_neighbor
from vitrine.plans.funnels import visit_pages
from vitrine.tables import ShopTables


def session_first_touch(shop: ShopTables) -> DataFrame:
    """One row per visit with hits: landing page and time, exit page and id, and hit count.

    Columns: website_session_id, landing_page, first_hit_at, exit_page, last_hit_id, hits.
    """
    return visit_pages(shop).select(
        SESSION_ID, "landing_page", "first_hit_at", "exit_page", "last_hit_id", "hits"
    )


SESSION_FIRST_TOUCH_SQL = """
SELECT website_session_id,
       arg_min(pageview_url, website_pageview_id) AS landing_page,
       arg_min(created_at, website_pageview_id) AS first_hit_at,
       arg_max(pageview_url, website_pageview_id) AS exit_page,
       max(website_pageview_id) AS last_hit_id,
       count(DISTINCT website_pageview_id) AS hits
FROM website_pageviews GROUP BY 1
"""


def top_pages(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Distinct page hits per URL in the period, most viewed first. Columns: pageview_url, pageviews."""
    return (
        keep_period(shop.pageviews, period)
        .groupBy("pageview_url")
        .agg(count_records(shop.pageviews, PAGEVIEW_ID).alias("pageviews"))
        .orderBy(F.col("pageviews").desc())
    )


TOP_PAGES_SQL = """
SELECT pageview_url, count(DISTINCT website_pageview_id) AS pageviews
FROM website_pageviews
WHERE created_at IS NOT NULL AND year(created_at) <> 2015
GROUP BY 1 ORDER BY 2 DESC
"""


def entry_pages(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Visits per landing page, counting visits whose first hit falls in the period, largest first.

    Columns: landing_page, sessions_hitting_this_lander.
    """
    first = keep_period(visit_pages(shop), period, "first_hit_at")
    return (
        first.groupBy("landing_page")
        .agg(F.count(F.lit(1)).alias("sessions_hitting_this_lander"))
        .orderBy(F.col("sessions_hitting_this_lander").desc())
    )


ENTRY_PAGES_SQL = """
WITH f AS (SELECT website_session_id, arg_min(pageview_url, website_pageview_id) AS url,
                  arg_min(created_at, website_pageview_id) AS ts
           FROM website_pageviews GROUP BY 1)
SELECT url AS landing_page, count(*) AS sessions_hitting_this_lander
FROM f WHERE ts IS NOT NULL AND year(ts) <> 2015
GROUP BY 1 ORDER BY 2 DESC
"""


def exit_pages(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Visits per exit page (URL of the largest hit id) whose last hit falls in the period.

    Columns: exit_page, sessions.
    """
    return (
        keep_period(visit_pages(shop), period, "last_hit_at")
        .groupBy("exit_page")
        .agg(F.count(F.lit(1)).alias("sessions"))
        .orderBy(F.col("sessions").desc())
    )


EXIT_PAGES_SQL = """
WITH l AS (SELECT website_session_id, arg_max(pageview_url, website_pageview_id) AS url,
                  arg_max(created_at, website_pageview_id) AS ts
           FROM website_pageviews GROUP BY 1)
SELECT url AS exit_page, count(*) AS sessions
FROM l WHERE ts IS NOT NULL AND year(ts) <> 2015
GROUP BY 1 ORDER BY 2 DESC
"""


def _landed(shop: ShopTables, period: Period | None) -> DataFrame:
    return keep_period(visit_pages(shop), period, "first_hit_at")


def landing_bounce_rates(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Per landing page: visits, one-page visits and the bounce percentage, highest first.

    Columns: pageview_url, sessions, bounced_sessions, bounce_percentage.
    """
    return (
        _landed(shop, period)
        .groupBy(F.col("landing_page").alias("pageview_url"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("hits") == 1).alias("bounced_sessions"))
        .withColumn("bounce_percentage", percent("bounced_sessions", "sessions"))
        .orderBy(F.col("bounce_percentage").desc())
    )


LANDING_BOUNCE_RATES_SQL = """
WITH f AS (SELECT website_session_id, arg_min(pageview_url, website_pageview_id) AS url,
                  arg_min(created_at, website_pageview_id) AS ts,
                  count(DISTINCT website_pageview_id) AS n
           FROM website_pageviews GROUP BY 1)
SELECT url AS pageview_url, count(*) AS sessions,
       count(*) FILTER (WHERE n = 1) AS bounced_sessions,
       CAST(count(*) FILTER (WHERE n = 1) AS DOUBLE) / count(*) * 100 AS bounce_percentage
FROM f WHERE ts IS NOT NULL AND year(ts) <> 2015
GROUP BY 1 ORDER BY 4 DESC
"""


def landing_bounce_by_week(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Weekly (Monday-start) visits, bounced visits and bounce rate per landing page.

    Columns: week_start, landing_page, sessions, bounced_sessions, bounce_rate.
    """
    return (
        _landed(shop, period)
        .groupBy(week_start("first_hit_at").alias("week_start"), "landing_page")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("hits") == 1).alias("bounced_sessions"))
        .withColumn("bounce_rate", percent("bounced_sessions", "sessions"))
        .orderBy("week_start", "landing_page")
    )


LANDING_BOUNCE_BY_WEEK_SQL = """
WITH f AS (SELECT website_session_id, arg_min(pageview_url, website_pageview_id) AS url,
                  arg_min(created_at, website_pageview_id) AS ts,
                  count(DISTINCT website_pageview_id) AS n
           FROM website_pageviews GROUP BY 1)
SELECT CAST(date_trunc('week', ts) AS DATE) AS week_start, url AS landing_page, count(*) AS sessions,
       count(*) FILTER (WHERE n = 1) AS bounced_sessions,
       CAST(count(*) FILTER (WHERE n = 1) AS DOUBLE) / count(*) * 100 AS bounce_rate
FROM f WHERE ts IS NOT NULL AND year(ts) <> 2015
GROUP BY 1, 2
"""


def session_depth_histogram(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Visits per number of distinct hits, for visits starting in the period. Columns: hits, sessions."""
    return (
        _landed(shop, period)
        .groupBy("hits")
        .agg(F.count(F.lit(1)).alias("sessions"))
        .orderBy("hits")
    )


SESSION_DEPTH_HISTOGRAM_SQL = """
WITH f AS (SELECT website_session_id, arg_min(created_at, website_pageview_id) AS ts,
                  count(DISTINCT website_pageview_id) AS hits
           FROM website_pageviews GROUP BY 1)
SELECT hits, count(*) AS sessions FROM f WHERE ts IS NOT NULL AND year(ts) <> 2015 GROUP BY 1
"""


def landing_page_conversion(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Visits, orders (at any time) and conversion (× 100) per landing page of period visits.

    Columns: landing_page, sessions, orders, conv_rate.
    """
    landed = keep_period(visit_pages(shop), period, "first_hit_at")
    joined = landed.join(orders_per_session(shop.orders).select(SESSION_ID, "orders"), SESSION_ID, "left")
    return (
        joined.groupBy("landing_page")
        .agg(F.count(F.lit(1)).alias("sessions"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"))
        .withColumn("conv_rate", percent("orders", "sessions"))
        .orderBy(F.col("sessions").desc())
    )


LANDING_PAGE_CONVERSION_SQL = """
WITH f AS (SELECT website_session_id, arg_min(pageview_url, website_pageview_id) AS url,
                  arg_min(created_at, website_pageview_id) AS ts
           FROM website_pageviews GROUP BY 1),
     o AS (SELECT DISTINCT order_id, website_session_id FROM shop_orders)
SELECT f.url AS landing_page, count(DISTINCT f.website_session_id) AS sessions,
       count(DISTINCT o.order_id) AS orders,
       CAST(count(DISTINCT o.order_id) AS DOUBLE) / count(DISTINCT f.website_session_id) * 100 AS conv_rate
FROM f LEFT JOIN o ON o.website_session_id = f.website_session_id
WHERE f.ts IS NOT NULL AND year(f.ts) <> 2015
GROUP BY 1
"""


def page_transition_counts(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """How often a visit goes from one page straight to the next (in hit id order).

    A transition counts when its first hit is in the period. Columns: from_url, to_url, transitions.
    The next hit is found per (visit, id bucket) and repaired at bucket edges, so the robot visit
    that holds a large share of all hits is spread over many tasks. Copies of a hit share its visit and
    bucket and are dropped there.
    """
    placed = in_buckets(shop.pageviews, SESSION_ID, id_bucket(PAGEVIEW_ID))
    hits = distinct_by(placed, PAGEVIEW_ID, ["pageview_url", "created_at"], together=PLACE)
    nxt = with_neighbor(hits, key=SESSION_ID, order=[PAGEVIEW_ID], carry=["pageview_url"])
    counted = keep_period(nxt, period).where(F.col("next_" + PAGEVIEW_ID).isNotNull())
    return (
        counted.groupBy(F.col("pageview_url").alias("from_url"), F.col("next_pageview_url").alias("to_url"))
        .agg(F.count(F.lit(1)).alias("transitions"))
        .orderBy(F.col("transitions").desc())
    )


PAGE_TRANSITION_COUNTS_SQL = """
WITH h AS (SELECT DISTINCT website_session_id, website_pageview_id, pageview_url, created_at
           FROM website_pageviews),
     n AS (SELECT *, lead(pageview_url) OVER (PARTITION BY website_session_id ORDER BY website_pageview_id) AS nxt
           FROM h)
SELECT pageview_url AS from_url, nxt AS to_url, count(*) AS transitions
FROM n WHERE nxt IS NOT NULL AND created_at IS NOT NULL AND year(created_at) <> 2015
GROUP BY 1, 2
"""


def landing_test_visits(shop: ShopTables, page_a: str, page_b: str) -> DataFrame:
    """Visits landing on ``page_a`` or ``page_b`` from the first to the last landing on ``page_b``.

    The window bounds are one global aggregate, a single row, so they are broadcast and applied as a
    filter inside the same job instead of being fetched to the driver first.
    """
    landed = visit_pages(shop).select(SESSION_ID, "landing_page", "first_hit_at", "hits")
    bounds = landed.where(F.col("landing_page") == page_b).agg(
        F.min("first_hit_at").alias("_lo"), F.max("first_hit_at").alias("_hi")
    )
    arms = landed.where(F.col("landing_page").isin(page_a, page_b))
    inside = F.col("first_hit_at").between(F.col("_lo"), F.col("_hi"))
    return arms.join(F.broadcast(bounds), inside, "inner").drop("_lo", "_hi")


def landing_page_test_results(shop: ShopTables, page_a: str = "/home", page_b: str = "/lander-1") -> DataFrame:
    """A/B readout of two landing pages over the time both were live.

    The window runs from the first to the last landing on ``page_b``. Per page: visits landing there
    in the window, bounced visits, orders, bounce and conversion rates (× 100).
    Columns: landing_page, sessions, bounced_sessions, orders, bounce_rate, conv_rate.
    """
    tested = landing_test_visits(shop, page_a, page_b)
    joined = tested.join(orders_per_session(shop.orders).select(SESSION_ID, "orders"), SESSION_ID, "left")
    return (
        joined.groupBy("landing_page")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("hits") == 1).alias("bounced_sessions"),
            F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        )
        .withColumns(
            {"bounce_rate": percent("bounced_sessions", "sessions"), "conv_rate": percent("orders", "sessions")}
        )
        .orderBy("landing_page")
    )


LANDING_PAGE_TEST_RESULTS_SQL = """
WITH f AS (SELECT website_session_id, arg_min(pageview_url, website_pageview_id) AS url,
                  arg_min(created_at, website_pageview_id) AS ts,
                  count(DISTINCT website_pageview_id) AS n
           FROM website_pageviews GROUP BY 1),
     w AS (SELECT min(ts) AS lo, max(ts) AS hi FROM f WHERE url = '/lander-1'),
     t AS (SELECT f.* FROM f, w WHERE f.url IN ('/home', '/lander-1') AND f.ts BETWEEN w.lo AND w.hi),
     o AS (SELECT website_session_id, count(DISTINCT order_id) AS orders FROM shop_orders GROUP BY 1)
SELECT t.url AS landing_page, count(*) AS sessions, count(*) FILTER (WHERE t.n = 1) AS bounced_sessions,
       coalesce(sum(o.orders), 0) AS orders,
       CAST(count(*) FILTER (WHERE t.n = 1) AS DOUBLE) / count(*) * 100 AS bounce_rate,
       CAST(coalesce(sum(o.orders), 0) AS DOUBLE) / count(*) * 100 AS conv_rate
FROM t LEFT JOIN o ON o.website_session_id = t.website_session_id
GROUP BY 1
"""


def landing_page_test_by_device(shop: ShopTables, page_a: str = "/home", page_b: str = "/lander-1") -> DataFrame:
    """The two-landing-page readout split by device: desktop visits order about twice as often as
    mobile ones, so a different device mix in the two arms can move the overall result.

    Same window and measures as :func:`landing_page_test_results` (from the first to the last landing
    on ``page_b``); each visit's device comes from its visit row (null when it has none), so the
    per-device rows add up to the overall readout.
    Columns: device_type, landing_page, sessions, bounced_sessions, orders, bounce_rate, conv_rate.
    """
    tested = landing_test_visits(shop, page_a, page_b)
    device = visits(shop.sessions, None, ["device_type"])
    joined = tested.join(device, SESSION_ID, "left").join(
        orders_per_session(shop.orders).select(SESSION_ID, "orders"), SESSION_ID, "left"
    )
    return (
        joined.groupBy("device_type", "landing_page")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("hits") == 1).alias("bounced_sessions"),
            F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        )
        .withColumns(
            {"bounce_rate": percent("bounced_sessions", "sessions"), "conv_rate": percent("orders", "sessions")}
        )
        .orderBy("device_type", "landing_page")
    )


LANDING_PAGE_TEST_BY_DEVICE_SQL = """
WITH f AS (SELECT website_session_id, arg_min(pageview_url, website_pageview_id) AS url,
                  arg_min(created_at, website_pageview_id) AS ts,
                  count(DISTINCT website_pageview_id) AS n
           FROM website_pageviews GROUP BY 1),
     w AS (SELECT min(ts) AS lo, max(ts) AS hi FROM f WHERE url = '/lander-1'),
     t AS (SELECT f.* FROM f, w WHERE f.url IN ('/home', '/lander-1') AND f.ts BETWEEN w.lo AND w.hi),
     d AS (SELECT DISTINCT website_session_id, device_type FROM website_sessions),
     o AS (SELECT website_session_id, count(DISTINCT order_id) AS orders FROM shop_orders GROUP BY 1)
SELECT d.device_type, t.url AS landing_page, count(*) AS sessions,
       count(*) FILTER (WHERE t.n = 1) AS bounced_sessions, coalesce(sum(o.orders), 0) AS orders,
       CAST(count(*) FILTER (WHERE t.n = 1) AS DOUBLE) / count(*) * 100 AS bounce_rate,
       CAST(coalesce(sum(o.orders), 0) AS DOUBLE) / count(*) * 100 AS conv_rate
FROM t LEFT JOIN d ON d.website_session_id = t.website_session_id
       LEFT JOIN o ON o.website_session_id = t.website_session_id
GROUP BY 1, 2
"""
