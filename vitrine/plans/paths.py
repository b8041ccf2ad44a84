"""Ordered paths through the site: how many visits of a segment go on from page to page, and which paths end in an
order.

A visit's hits must be read in order, but one monitoring robot's visit holds a tenth of all hits. So no task reads such
a visit as a whole: the funnel reduces each piece of a visit to a small summary and chains the summaries, and the paths
put only visits that buy in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import channels as ch
from vitrine.functions.period import ANALYSIS_PERIOD, Period
from vitrine.functions.ratios import percent
from vitrine.operators.rollups import PAGEVIEW_ID, SESSION_ID, is_distinct, keep_period
from vitrine.operators.sequence import ID_BUCKET_WIDTH, id_bucket
from vitrine.operators.sessionize import with_visit_numbers
from vitrine.plans.funnels import CART, PRODUCTS_PAGE, SHIPPING, THANK_YOU
from vitrine.tables import ShopTables

#: Seconds without a hit after which a visitor's next hit starts a new visit.
PAUSE_SECONDS = 1800

#: The order path of the second landing page test: its landing page, the first product, the newer billing page.
LANDER_TEST_STEPS = (
    "/lander-2",
    PRODUCTS_PAGE,
    "/the-original-mr-fuzzy",
    CART,
    SHIPPING,
    "/billing-2",
    THANK_YOU,
)

URL = "pageview_url"


def _advance(state: Column, step: Column) -> Column:
    """The step reached after a hit on page number ``step`` (null: none of the path) by a visit at ``state``."""
    return F.when(step == state + 1, step).otherwise(state)


def steps_reached(pageviews: DataFrame, steps: Sequence[str], width: int = ID_BUCKET_WIDTH) -> DataFrame:
    """Per visit that begins on the first of ``steps``: how many of them it reached, one after the other.

    Columns: website_session_id, reached (1 to the number of steps). A step counts if the visit has a hit on it after
    the hit that reached the step before; hits in between on other pages do no harm. ``steps`` must be different pages.

    Within a bucket of ``width`` hit ids the hits of a visit act as a small state machine: for each step at which the
    visit may enter the bucket, the step at which it leaves. These summaries, of one number for each step, are then
    chained over the buckets of the visit.
    """
    if len(set(steps)) != len(steps):
        raise ValueError("the steps of a path must be different pages")
    position = F.create_map(*[F.lit(x) for pair in zip(steps, range(1, len(steps) + 1)) for x in pair])
    hits = pageviews.select(SESSION_ID, PAGEVIEW_ID, position[F.col(URL)].alias("_step"))
    hit = F.struct(PAGEVIEW_ID, "_step")
    # The first hit may lie on any page; after it only hits of the path count. A set drops copied rows.
    pieces = hits.groupBy(SESSION_ID, id_bucket(PAGEVIEW_ID, width).alias("_bucket")).agg(
        F.min(hit).alias("_first"), F.array_sort(F.collect_set(F.when(F.col("_step").isNotNull(), hit))).alias("_hits")
    )
    taken = F.transform("_hits", lambda h: h["_step"])
    leaves = F.array(*[F.aggregate(taken, F.lit(state), _advance) for state in range(len(steps) + 1)])
    visits = pieces.groupBy(SESSION_ID).agg(
        F.min("_first").alias("_first"), F.array_sort(F.collect_list(F.struct("_bucket", leaves.alias("leaves")))).alias("_pieces")
    )
    chained = F.aggregate("_pieces", F.lit(0), lambda state, piece: F.get(piece["leaves"], state))
    return visits.where(F.col("_first._step") == 1).select(SESSION_ID, chained.alias("reached"))


def segment_visit_funnel(
    shop: ShopTables,
    steps: Sequence[str] = LANDER_TEST_STEPS,
    source: str = "gsearch",
    campaign: str = "nonbrand",
    period: Period | None = None,
) -> DataFrame:
    """How many visits of one source and campaign go on from page to page of ``steps``, and how many drop off.

    Columns: step_no, pageview_url, sessions, continue_rate and dropoff_rate (percent of the step before; null at the
    first step and where no visit reached the step before). One row per step, also for steps that no visit reached.
    """
    segment = keep_period(shop.sessions, period).where((ch.source() == source) & (ch.campaign() == campaign))
    segment = segment.select(SESSION_ID).distinct()
    reached = steps_reached(shop.pageviews, steps).join(segment, SESSION_ID, "left_semi")
    sessions = [F.count_if(F.col("reached") >= i + 1) for i in range(len(steps))]
    totals = reached.agg(F.array(*sessions).alias("_sessions"))
    rows = totals.select("_sessions", F.posexplode(F.array(*map(F.lit, steps))).alias("_at", URL))
    before = F.when(F.col("_at") > 0, F.get("_sessions", F.col("_at") - 1))
    rows = rows.select(
        (F.col("_at") + 1).alias("step_no"), URL, F.get("_sessions", F.col("_at")).alias("sessions"), before.alias("_before")
    )
    rate = percent("sessions", "_before")
    return rows.select("step_no", URL, "sessions", rate.alias("continue_rate"), (100 - rate).alias("dropoff_rate"))


SEGMENT_VISIT_FUNNEL_SQL = """
WITH RECURSIVE steps(step_no, pageview_url) AS (
       VALUES (1, '/lander-2'), (2, '/products'), (3, '/the-original-mr-fuzzy'), (4, '/cart'), (5, '/shipping'),
              (6, '/billing-2'), (7, '/thank-you-for-your-order')),
     hits AS (SELECT DISTINCT website_session_id, website_pageview_id, pageview_url FROM website_pageviews
              WHERE website_session_id IN (SELECT website_session_id FROM website_sessions
                                           WHERE lower(utm_source) = 'gsearch' AND lower(utm_campaign) = 'nonbrand')),
     landings AS (SELECT website_session_id, min(website_pageview_id) AS id, arg_min(pageview_url, website_pageview_id) AS url
                  FROM hits GROUP BY 1),
     reached(step_no, website_session_id, id) AS (
       SELECT 1, website_session_id, id FROM landings WHERE url = '/lander-2'
       UNION ALL
       SELECT r.step_no + 1, r.website_session_id, (SELECT min(h.website_pageview_id) FROM hits h
                                                    WHERE h.website_session_id = r.website_session_id
                                                      AND h.website_pageview_id > r.id AND h.pageview_url = s.pageview_url)
       FROM reached r JOIN steps s ON s.step_no = r.step_no + 1 WHERE r.id IS NOT NULL),
     counted AS (SELECT s.step_no, s.pageview_url, count(r.id) AS sessions
                 FROM steps s LEFT JOIN reached r ON r.step_no = s.step_no GROUP BY 1, 2)
SELECT step_no, pageview_url, sessions,
       sessions / nullif(lag(sessions) OVER (ORDER BY step_no), 0) * 100 AS continue_rate,
       100 - sessions / nullif(lag(sessions) OVER (ORDER BY step_no), 0) * 100 AS dropoff_rate
FROM counted
"""


def paths_to_goal(
    pageviews: DataFrame, goal: str = THANK_YOU, period: Period = ANALYSIS_PERIOD, pause_seconds: int = PAUSE_SECONDS
) -> DataFrame:
    """Per visit that reaches the page ``goal``: the pages from its first hit to the first one on ``goal``.

    Columns: website_session_id, visit_no, path (an array of URLs). Visits are split at pauses first, so a recorded
    visit may hold several. The period applies to the time of the hit on ``goal``. Paths are never cut short.

    Only recorded visits with a hit on ``goal`` are split and put in order, which leaves out most hits, and robots that
    never buy.
    """
    hits = pageviews.select(SESSION_ID, PAGEVIEW_ID, "created_at", URL)
    hits = hits.join(hits.where(F.col(URL) == goal).select(SESSION_ID).distinct(), SESSION_ID, "left_semi")
    copies = not is_distinct(pageviews, PAGEVIEW_ID)
    numbered = with_visit_numbers(hits, SESSION_ID, "created_at", PAGEVIEW_ID, pause_seconds, drop_copies=copies)
    visit = [SESSION_ID, "visit_no"]
    hit = F.struct("created_at", PAGEVIEW_ID)
    goals = numbered.where(F.col(URL) == goal).groupBy(*visit).agg(F.min(hit).alias("_goal"))
    goals = keep_period(goals, period, "_goal.created_at")
    before = numbered.join(goals, visit).where(hit <= F.col("_goal"))
    pages = F.array_sort(F.collect_list(F.struct("created_at", PAGEVIEW_ID, URL)))
    return before.groupBy(*visit).agg(F.transform(pages, lambda p: p[URL]).alias("path"))


def purchase_paths(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """The page paths that visitors take before they buy, most common first.

    Columns: path (URLs joined by `` > ``), purchases, share_of_purchases.
    """
    paths = paths_to_goal(shop.pageviews, period=period).select(F.array_join("path", " > ").alias("path"))
    counted = paths.groupBy("path").agg(F.count(F.lit(1)).alias("purchases"))
    # One row, whatever the size of the shop.
    total = counted.agg(F.sum("purchases").alias("_all"))
    share = F.col("purchases").cast("double") / F.col("_all")
    found = counted.join(F.broadcast(total)).select("path", "purchases", share.alias("share_of_purchases"))
    return found.orderBy(F.desc("purchases"))


PURCHASE_PATHS_SQL = """
WITH hits AS (SELECT DISTINCT website_session_id, website_pageview_id, created_at, pageview_url FROM website_pageviews),
     gaps AS (SELECT *, created_at > lag(created_at) OVER w + INTERVAL 30 MINUTE AS pause
              FROM hits WINDOW w AS (PARTITION BY website_session_id ORDER BY created_at, website_pageview_id)),
     numbered AS (SELECT *, count(*) FILTER (WHERE pause) OVER w AS visit_no
                  FROM gaps WINDOW w AS (PARTITION BY website_session_id ORDER BY created_at, website_pageview_id
                                         ROWS UNBOUNDED PRECEDING)),
     upto AS (SELECT *, count(*) FILTER (WHERE pageview_url = '/thank-you-for-your-order') OVER w AS goals
              FROM numbered WINDOW w AS (PARTITION BY website_session_id, visit_no ORDER BY created_at, website_pageview_id
                                         ROWS UNBOUNDED PRECEDING)),
     paths AS (SELECT string_agg(pageview_url, ' > ' ORDER BY created_at, website_pageview_id) AS path
               FROM upto WHERE goals = 0 OR (goals = 1 AND pageview_url = '/thank-you-for-your-order')
               GROUP BY website_session_id, visit_no
               HAVING max(goals) = 1 AND year(max(created_at)) <> 2015)
SELECT path, count(*) AS purchases, count(*) / sum(count(*)) OVER () AS share_of_purchases FROM paths GROUP BY 1
"""
