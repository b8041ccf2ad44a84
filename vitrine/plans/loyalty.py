"""Repeat visitors: how often and how soon users come back, through which channel, what returning
visits are worth, and customer lifetime value.

A user's visits are ordered by visit id. The next visit of each visit is found with the bucketed
``with_neighbor`` operator, so even a user (or cookie shared by a robot) with a huge number of
visits is spread over many tasks. Only period visits exist for these jobs: a return that happens
outside the period is not seen.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import channels as ch
from vitrine.functions.calendar import month_start
from vitrine.functions.period import ANALYSIS_PERIOD, Period
from vitrine.functions.ratios import percent, ratio
from vitrine.operators.rollups import MONEY_SUM, ORDER_ID, SESSION_ID, distinct_by, keep_period, visits, visits_with_orders
from vitrine.operators.sequence import day_bucket, id_bucket, with_neighbor
from vitrine.tables import ShopTables

USER_ID = "user_id"

#: The end of the time in which users are watched for a return.
WATCHED_UNTIL = datetime(2015, 1, 1)


def _next_visits(shop: ShopTables, period: Period | None, carry: list[str], extra: list = ()) -> DataFrame:
    v = visits(shop.sessions, period, [USER_ID, "is_repeat_session", "created_at", *extra])
    return with_neighbor(v, key=USER_ID, order=[SESSION_ID], carry=carry, bucket=id_bucket(SESSION_ID))


def user_next_visit(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """One row per period visit with the same user's next period visit (by visit id) and the
    calendar days until it (may be negative for late-recorded visits).

    Columns: website_session_id, user_id, is_repeat_session, created_at, next_session_id,
    next_created_at, days_to_next.
    """
    return shop.shared("user_next_visit", lambda: _user_next_visit(shop, period), period)


def _user_next_visit(shop: ShopTables, period: Period) -> DataFrame:
    n = _next_visits(shop, period, ["created_at"])
    return n.select(
        SESSION_ID,
        USER_ID,
        "is_repeat_session",
        "created_at",
        F.col("next_" + SESSION_ID).alias("next_session_id"),
        F.col("next_created_at"),
        F.datediff(F.col("next_created_at"), F.col("created_at")).alias("days_to_next"),
    )


USER_NEXT_VISIT_SQL = """
WITH v AS (SELECT DISTINCT website_session_id, user_id, is_repeat_session, created_at FROM website_sessions
           WHERE created_at IS NOT NULL AND year(created_at) <> 2015),
     n AS (SELECT *, lead(website_session_id) OVER w AS next_session_id, lead(created_at) OVER w AS next_created_at
           FROM v WINDOW w AS (PARTITION BY user_id ORDER BY website_session_id))
SELECT website_session_id, user_id, is_repeat_session, created_at, next_session_id, next_created_at,
       CAST(date_diff('day', CAST(created_at AS DATE), CAST(next_created_at AS DATE)) AS INTEGER) AS days_to_next
FROM n
"""

# Pairs of a first visit and the user's next one, shared by the return-gap reports.
_PAIRS_SQL = """
WITH v AS (SELECT DISTINCT website_session_id, user_id, is_repeat_session, created_at FROM website_sessions
           WHERE created_at IS NOT NULL AND year(created_at) <> 2015),
     n AS (SELECT *, lead(created_at) OVER (PARTITION BY user_id ORDER BY website_session_id) AS nxt FROM v),
     pairs AS (SELECT user_id, date_diff('day', CAST(created_at AS DATE), CAST(nxt AS DATE)) AS gap
               FROM n WHERE is_repeat_session = 0 AND nxt IS NOT NULL)
"""


def return_pairs(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Per first visit (``is_repeat_session`` 0) that has a next period visit: user and gap in days."""
    n = user_next_visit(shop, period)
    return n.where((F.col("is_repeat_session") == 0) & F.col("next_session_id").isNotNull()).select(
        USER_ID, SESSION_ID, F.col("days_to_next").alias("gap")
    )


def first_return_gap(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Mean, shortest and longest days from a first visit to the user's next visit.

    Columns: avg_diff, min_diff, max_diff (all null when no user came back).
    """
    return return_pairs(shop, period).agg(
        F.avg("gap").alias("avg_diff"), F.min("gap").alias("min_diff"), F.max("gap").alias("max_diff")
    )


FIRST_RETURN_GAP_SQL = _PAIRS_SQL + """
SELECT avg(gap) AS avg_diff, CAST(min(gap) AS INTEGER) AS min_diff, CAST(max(gap) AS INTEGER) AS max_diff FROM pairs
"""


def return_gap_histogram(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Number of first-to-next visit pairs per gap in days. Columns: gap_days, pairs."""
    return (
        return_pairs(shop, period)
        .groupBy(F.col("gap").alias("gap_days"))
        .agg(F.count(F.lit(1)).alias("pairs"))
        .orderBy("gap_days")
    )


RETURN_GAP_HISTOGRAM_SQL = _PAIRS_SQL + """
SELECT CAST(gap AS INTEGER) AS gap_days, count(*) AS pairs FROM pairs GROUP BY 1
"""


def return_visit_curve(shop: ShopTables, as_of: datetime = WATCHED_UNTIL) -> DataFrame:
    """What share of new users has come back after how many days, counting fairly those who may still do so.

    Columns: gap_days, returned (users who came back after just so many days), at_risk (users who came back then or
    later, or were watched that long without coming back), share_returned.

    A user starts with their first visit flagged as such and returns with the next visit, in order of time. Users who
    have not returned by ``as_of`` leave the count after the days they were watched, instead of counting as lost. So
    the share is one minus the product, over all gaps so far, of the share of users at risk who stayed away.
    """
    known = visits(shop.sessions, Period(exclude_years=(), end=as_of), [USER_ID, "is_repeat_session", "created_at"])
    ordered = with_neighbor(known, USER_ID, ["created_at", SESSION_ID], [], day_bucket("created_at"))
    start = F.struct("created_at", SESSION_ID, "next_created_at")
    users = ordered.where("is_repeat_session = 0").groupBy(USER_ID).agg(F.min(start).alias("start"))
    began, back = F.to_date("start.created_at"), F.to_date("start.next_created_at")
    last_day = F.date_sub(F.lit(as_of.date()), 1)
    days = F.datediff(F.coalesce(back, last_day), began).alias("gap_days")
    per_day = users.groupBy(days).agg(F.count("start.next_created_at").alias("returned"), F.count(F.lit(1)).alias("leaving"))
    # One row per number of days, so these windows stay small however many users there are.
    at_risk = F.sum("leaving").over(Window.orderBy(F.desc("gap_days")))
    curve = per_day.withColumn("at_risk", at_risk).where("returned > 0")
    away = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("gap_days"))
    return curve.select("gap_days", "returned", "at_risk", (1 - away).alias("share_returned"))


RETURN_VISIT_CURVE_SQL = """
WITH v AS (SELECT DISTINCT website_session_id AS id, user_id, is_repeat_session, created_at FROM website_sessions
           WHERE created_at < TIMESTAMP '2015-01-01'),
     n AS (SELECT *, lead(created_at) OVER (PARTITION BY user_id ORDER BY created_at, id) AS nxt FROM v),
     u AS (SELECT user_id, arg_min({'s': created_at, 'n': nxt}, (created_at, id)) AS r
           FROM n WHERE is_repeat_session = 0 GROUP BY 1),
     g AS (SELECT r.n IS NOT NULL AS back,
                  date_diff('day', r.s::DATE, coalesce(r.n::DATE, DATE '2014-12-31')) AS days FROM u),
     c AS (SELECT days, count(*) AS returned, (SELECT count(*) FROM g h WHERE h.days >= g.days) AS at_risk
           FROM g WHERE back GROUP BY 1)
SELECT days::INTEGER AS gap_days, returned, at_risk,
       1 - product(1 - returned / at_risk) OVER (ORDER BY days) AS share_returned
FROM c
"""


def second_visit_channel(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Channel group of users' first visits against the channel group of their next visit.

    Columns: first_channel, next_channel, pairs.
    """
    v = visits(shop.sessions, period, [USER_ID, "is_repeat_session", ch.channel_group().alias("channel_group")])
    n = with_neighbor(v, key=USER_ID, order=[SESSION_ID], carry=["channel_group"], bucket=id_bucket(SESSION_ID))
    pairs = n.where((F.col("is_repeat_session") == 0) & F.col("next_" + SESSION_ID).isNotNull())
    return (
        pairs.groupBy(F.col("channel_group").alias("first_channel"), F.col("next_channel_group").alias("next_channel"))
        .agg(F.count(F.lit(1)).alias("pairs"))
        .orderBy(F.col("pairs").desc())
    )


CHANNEL_GROUP_SQL = """CASE WHEN utm_source IS NULL AND http_referer IN ('https://www.gsearch.com', 'https://www.bsearch.com')
                            THEN 'organic_search'
                       WHEN lower(utm_campaign) = 'nonbrand' THEN 'paid_nonbrand'
                       WHEN lower(utm_campaign) = 'brand' THEN 'paid_brand'
                       WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in'
                       WHEN lower(utm_source) = 'socialbook' THEN 'paid_social' END"""

SECOND_VISIT_CHANNEL_SQL = f"""
WITH v AS (SELECT DISTINCT website_session_id, user_id, is_repeat_session, {CHANNEL_GROUP_SQL} AS cg
           FROM website_sessions WHERE created_at IS NOT NULL AND year(created_at) <> 2015),
     n AS (SELECT *, lead(cg) OVER w AS next_cg, lead(website_session_id) OVER w AS next_id
           FROM v WINDOW w AS (PARTITION BY user_id ORDER BY website_session_id))
SELECT cg AS first_channel, next_cg AS next_channel, count(*) AS pairs
FROM n WHERE is_repeat_session = 0 AND next_id IS NOT NULL GROUP BY 1, 2
"""


def repeat_visit_histogram(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Users per number of returning visits, for users with a first visit in the period.

    Users seen only as returning visitors are left out. Columns: repeats, users.
    """
    v = visits(shop.sessions, period, [USER_ID, "is_repeat_session"])
    per_user = v.groupBy(USER_ID).agg(
        F.sum("is_repeat_session").cast("bigint").alias("repeats"), F.min("is_repeat_session").alias("_first")
    )
    return (
        per_user.where(F.col("_first") == 0)
        .groupBy("repeats")
        .agg(F.count(F.lit(1)).alias("users"))
        .orderBy("repeats")
    )


REPEAT_VISIT_HISTOGRAM_SQL = """
WITH v AS (SELECT DISTINCT website_session_id, user_id, is_repeat_session FROM website_sessions
           WHERE created_at IS NOT NULL AND year(created_at) <> 2015),
     u AS (SELECT user_id, sum(is_repeat_session) AS repeats, min(is_repeat_session) AS m FROM v GROUP BY 1)
SELECT CAST(repeats AS BIGINT) AS repeats, count(*) AS users FROM u WHERE m = 0 GROUP BY 1 ORDER BY 1
"""


def channel_new_vs_repeat(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """New and returning visits per channel group, most returning visits first.

    Columns: channel_group, new_sessions, repeat_sessions.
    """
    v = visits(shop.sessions, period, ["is_repeat_session", "utm_source", "utm_campaign", "http_referer"])
    return (
        v.groupBy(ch.channel_group().alias("channel_group"))
        .agg(
            F.count_if(F.col("is_repeat_session") == 0).alias("new_sessions"),
            F.count_if(F.col("is_repeat_session") == 1).alias("repeat_sessions"),
        )
        .orderBy(F.col("repeat_sessions").desc())
    )


CHANNEL_NEW_VS_REPEAT_SQL = f"""
WITH v AS (SELECT DISTINCT website_session_id, is_repeat_session, {CHANNEL_GROUP_SQL} AS channel_group
           FROM website_sessions WHERE created_at IS NOT NULL AND year(created_at) <> 2015)
SELECT channel_group, count(*) FILTER (WHERE is_repeat_session = 0) AS new_sessions,
       count(*) FILTER (WHERE is_repeat_session = 1) AS repeat_sessions
FROM v GROUP BY 1 ORDER BY 3 DESC
"""


def new_vs_repeat_value(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Conversion (a fraction) and revenue per visit of first against returning visits.

    Columns: is_repeat_session, sessions, conv_rate, revenue_per_session.
    """
    vo = visits_with_orders(shop.sessions, shop.orders, period, ["is_repeat_session"])
    return (
        vo.groupBy("is_repeat_session")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("orders").alias("_o"), F.sum("revenue_usd").alias("_r"))
        .select(
            "is_repeat_session",
            "sessions",
            ratio("_o", "sessions").alias("conv_rate"),
            ratio("_r", "sessions").alias("revenue_per_session"),
        )
        .orderBy("is_repeat_session")
    )


NEW_VS_REPEAT_VALUE_SQL = """
WITH v AS (SELECT DISTINCT website_session_id, is_repeat_session FROM website_sessions
           WHERE created_at IS NOT NULL AND year(created_at) <> 2015),
     o AS (SELECT DISTINCT order_id, website_session_id, price_usd FROM shop_orders)
SELECT v.is_repeat_session, count(DISTINCT v.website_session_id) AS sessions,
       CAST(count(DISTINCT o.order_id) AS DOUBLE) / count(DISTINCT v.website_session_id) AS conv_rate,
       CAST(coalesce(sum(o.price_usd), 0) AS DOUBLE) / count(DISTINCT v.website_session_id) AS revenue_per_session
FROM v LEFT JOIN o ON o.website_session_id = v.website_session_id
GROUP BY 1
"""


def repeat_channel_conversion(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Visits, orders and conversion (× 100) per channel group, for first and for returning visits.

    Columns: channel_group, is_repeat_session, sessions, orders, conv_rate.
    """
    vo = visits_with_orders(shop.sessions, shop.orders, period, ["is_repeat_session", "utm_source", "utm_campaign", "http_referer"])
    return (
        vo.groupBy(ch.channel_group().alias("channel_group"), "is_repeat_session")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("orders").alias("orders"))
        .withColumn("conv_rate", percent("orders", "sessions"))
        .orderBy("channel_group", "is_repeat_session")
    )


REPEAT_CHANNEL_CONVERSION_SQL = f"""
WITH v AS (SELECT DISTINCT website_session_id, is_repeat_session, {CHANNEL_GROUP_SQL} AS channel_group
           FROM website_sessions WHERE created_at IS NOT NULL AND year(created_at) <> 2015),
     o AS (SELECT DISTINCT order_id, website_session_id FROM shop_orders)
SELECT v.channel_group, v.is_repeat_session, count(DISTINCT v.website_session_id) AS sessions,
       count(DISTINCT o.order_id) AS orders,
       CAST(count(DISTINCT o.order_id) AS DOUBLE) / count(DISTINCT v.website_session_id) * 100 AS conv_rate
FROM v LEFT JOIN o ON o.website_session_id = v.website_session_id
GROUP BY 1, 2
"""


def _lifespans(shop: ShopTables, period: Period) -> DataFrame:
    return return_pairs(shop, period).groupBy(USER_ID).agg(F.avg("gap").alias("lifespan"))


def customer_lifetime_value(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Average customer lifetime value as traditionally defined for this shop: the value of the
    user's first order (items × price of the smallest order id) times the number of orders, times
    the user's mean first-to-next visit gap in days, averaged over users and halved.

    Orders count at any time; gaps come from period visits. Column: avg_cltv.
    """
    orders = distinct_by(shop.orders, ORDER_ID, [USER_ID, "items_purchased", "price_usd"])
    per_user = orders.groupBy(USER_ID).agg(
        F.min(F.struct(F.col(ORDER_ID), F.col("items_purchased"), F.col("price_usd"))).alias("_first"),
        F.count(F.lit(1)).alias("_n"),
    )
    value = per_user.select(
        USER_ID,
        (F.col("_first.items_purchased") * F.col("_first.price_usd") * F.col("_n")).cast("double").alias("value"),
    )
    cltv = value.join(_lifespans(shop, period), USER_ID, "inner").select((F.col("value") * F.col("lifespan")).alias("c"))
    return cltv.agg((F.avg("c") / F.lit(2.0)).alias("avg_cltv"))


CUSTOMER_LIFETIME_VALUE_SQL = _PAIRS_SQL + """,
     life AS (SELECT user_id, avg(gap) AS lifespan FROM pairs GROUP BY 1),
     o AS (SELECT DISTINCT order_id, user_id, items_purchased, price_usd FROM shop_orders),
     val AS (SELECT user_id, CAST(arg_min(items_purchased * price_usd, order_id) * count(*) AS DOUBLE) AS value
             FROM o GROUP BY 1)
SELECT avg(val.value * life.lifespan) / 2 AS avg_cltv FROM val JOIN life ON life.user_id = val.user_id
"""


def customer_lifetime_value_total_spend(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """As :func:`customer_lifetime_value`, valuing each user by total spend over all their orders.

    Columns: avg_cltv, users (users with both orders and a return gap).
    """
    orders = distinct_by(shop.orders, ORDER_ID, [USER_ID, "price_usd"])
    value = orders.groupBy(USER_ID).agg(F.sum("price_usd").cast("double").alias("value"))
    cltv = value.join(_lifespans(shop, period), USER_ID, "inner").select((F.col("value") * F.col("lifespan")).alias("c"))
    return cltv.agg((F.avg("c") / F.lit(2.0)).alias("avg_cltv"), F.count(F.lit(1)).alias("users"))


CUSTOMER_LIFETIME_VALUE_TOTAL_SPEND_SQL = _PAIRS_SQL + """,
     life AS (SELECT user_id, avg(gap) AS lifespan FROM pairs GROUP BY 1),
     o AS (SELECT DISTINCT order_id, user_id, price_usd FROM shop_orders),
     val AS (SELECT user_id, CAST(sum(price_usd) AS DOUBLE) AS value FROM o GROUP BY 1)
SELECT avg(val.value * life.lifespan) / 2 AS avg_cltv, count(*) AS users
FROM val JOIN life ON life.user_id = val.user_id
"""


def monthly_return_cohorts(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Users grouped by the month of their first visit in the period, and how many of them visited
    again 0, 1, 2, ... calendar months later, as counts and as a share of the group.

    Visits are first cut to distinct (user, month) pairs, which collapses a user with thousands of
    visits map-side to at most one row per month before anything is shuffled; the first month per
    user is then a window over those few rows. Columns: cohort_month, months_after, users,
    cohort_users, retained_share.
    """
    pairs = (
        keep_period(shop.sessions, period)
        .select(USER_ID, month_start("created_at").alias("_month"))
        .distinct()
    )
    first = F.min("_month").over(Window.partitionBy(USER_ID))
    offsets = pairs.select(
        first.alias("cohort_month"),
        F.months_between("_month", first).cast("int").alias("months_after"),
    )
    counts = offsets.groupBy("cohort_month", "months_after").agg(F.count(F.lit(1)).alias("users"))
    sizes = counts.where(F.col("months_after") == 0).select("cohort_month", F.col("users").alias("cohort_users"))
    return (
        counts.join(sizes, "cohort_month")
        .select("cohort_month", "months_after", "users", "cohort_users", ratio("users", "cohort_users").alias("retained_share"))
        .orderBy("cohort_month", "months_after")
    )


MONTHLY_RETURN_COHORTS_SQL = """
WITH p AS (SELECT DISTINCT user_id, CAST(date_trunc('month', created_at) AS DATE) AS m
           FROM website_sessions WHERE created_at IS NOT NULL AND year(created_at) <> 2015),
     f AS (SELECT user_id, min(m) AS cohort_month FROM p GROUP BY 1),
     c AS (SELECT f.cohort_month,
                  CAST((year(p.m) * 12 + month(p.m)) - (year(f.cohort_month) * 12 + month(f.cohort_month)) AS INTEGER) AS months_after,
                  count(*) AS users
           FROM p JOIN f USING (user_id) GROUP BY 1, 2),
     s AS (SELECT cohort_month, users AS cohort_users FROM c WHERE months_after = 0)
SELECT c.cohort_month, c.months_after, c.users, s.cohort_users, CAST(c.users AS DOUBLE) / s.cohort_users AS retained_share
FROM c JOIN s USING (cohort_month)
ORDER BY 1, 2
"""


def user_visit_summary(shop: ShopTables) -> DataFrame:
    """One row per visitor of the visits table (whole history): visits, returning visits, first and
    last visit time, orders and spend. Columns: user_id, sessions, repeat_sessions, first_visit_at,
    last_visit_at, orders, revenue_usd.
    """
    v = visits(shop.sessions, None, [USER_ID, "is_repeat_session", "created_at"])
    per_user = v.groupBy(USER_ID).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("is_repeat_session") == 1).alias("repeat_sessions"),
        F.min("created_at").alias("first_visit_at"),
        F.max("created_at").alias("last_visit_at"),
    )
    orders = distinct_by(shop.orders, ORDER_ID, [USER_ID, "price_usd"]).groupBy(USER_ID).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price_usd").cast(MONEY_SUM).alias("revenue_usd")
    )
    joined = per_user.join(orders, USER_ID, "left")
    return joined.select(
        USER_ID,
        "sessions",
        "repeat_sessions",
        "first_visit_at",
        "last_visit_at",
        F.coalesce(F.col("orders"), F.lit(0).cast("bigint")).alias("orders"),
        F.coalesce(F.col("revenue_usd"), F.lit(0).cast(MONEY_SUM)).alias("revenue_usd"),
    )


USER_VISIT_SUMMARY_SQL = """
WITH v AS (SELECT DISTINCT website_session_id, user_id, is_repeat_session, created_at FROM website_sessions),
     u AS (SELECT user_id, count(*) AS sessions, count(*) FILTER (WHERE is_repeat_session = 1) AS repeat_sessions,
                  min(created_at) AS first_visit_at, max(created_at) AS last_visit_at FROM v GROUP BY 1),
     o AS (SELECT user_id, count(*) AS orders, sum(price_usd) AS revenue
           FROM (SELECT DISTINCT order_id, user_id, price_usd FROM shop_orders) GROUP BY 1)
SELECT u.*, coalesce(o.orders, 0) AS orders, CAST(coalesce(o.revenue, 0) AS DECIMAL(22, 2)) AS revenue_usd
FROM u LEFT JOIN o ON o.user_id = u.user_id
"""
