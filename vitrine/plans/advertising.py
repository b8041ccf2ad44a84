"""What paid traffic costs and earns: return on ad spend per segment, the months until a campaign has paid for itself, the
best split of the next budget, the channels that led to an order, and the users worth winning back with an ad."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import channels as ch
from vitrine.functions.calendar import month_start
from vitrine.functions.period import ANALYSIS_PERIOD, Period
from vitrine.functions.ratios import ratio
from vitrine.operators.rollups import (
    MONEY_SUM,
    PAGEVIEW_ID,
    SESSION_ID,
    distinct_by,
    keep_period,
    visits_with_orders,
)
from vitrine.operators.sequence import id_bucket, running_sums, with_last_match
from vitrine.plans.funnels import BILLING_PAGES, CART, PRODUCT_PAGES, SHIPPING
from vitrine.tables import ShopTables

USER_ID = "user_id"

#: Campaigns are followed up to this time; later visits, orders and costs are not known to the payback report.
PAYBACK_UNTIL = datetime(2015, 1, 1)

#: The quarter that the next ad budget is based on.
BUDGET_BASIS = Period(exclude_years=(), start=datetime(2014, 10, 1), end=datetime(2015, 1, 1))

#: Carts count as abandoned at this time; later hits and orders are not known to the audience job.
AUDIENCE_AS_OF = datetime(2015, 1, 1)


def return_on_ad_spend(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Monthly cost per visit, cost per order and return on spend of each paid source, campaign and device.

    Columns: month_start, utm_source, utm_campaign, device_type, spend_usd, clicks, sessions, orders, revenue_usd,
    cost_per_session, cost_per_order, return_on_spend. A row exists where there is spend or a visit; what is missing
    counts as 0, and a ratio with divisor 0 is null. Orders count in the month of their visit. Texts are compared and
    reported in lower case.
    """
    keys = {"month_start": month_start("created_at"), **{c: F.lower(c) for c in ("utm_source", "utm_campaign", "device_type")}}
    texts = ["utm_source", "utm_campaign", "device_type"]
    measures = {"spend_usd": MONEY_SUM, "clicks": "bigint", "sessions": "bigint", "orders": "bigint", "revenue_usd": MONEY_SUM}

    paid = shop.sessions.where(F.col("utm_source").isNotNull())
    earned = visits_with_orders(paid, shop.orders, period, ["created_at", *texts]).withColumn("sessions", F.lit(1))
    spent = distinct_by(keep_period(shop.ad_spend, period), "ad_spend_id", ["created_at", *texts, "clicks", "spend_usd"])

    def summed(df: DataFrame) -> DataFrame:
        # Each table adds up by itself, with 0 for what it lacks. Grouping the two together then matches
        # missing texts with each other, which a join would not.
        found = [F.col(c) if c in df.columns else F.lit(0).alias(c) for c in measures]
        rows = df.select(*[key.alias(name) for name, key in keys.items()], *found)
        return rows.groupBy(*keys).agg(*[F.sum(c).cast(kind).alias(c) for c, kind in measures.items()])

    both = summed(earned).unionByName(summed(spent)).groupBy(*keys)
    return both.agg(*[F.sum(c).cast(kind).alias(c) for c, kind in measures.items()]).select(
        *keys,
        *measures,
        ratio("spend_usd", "sessions").alias("cost_per_session"),
        ratio("spend_usd", "orders").alias("cost_per_order"),
        ratio("revenue_usd", "spend_usd").alias("return_on_spend"),
    )


RETURN_ON_AD_SPEND_SQL = """
WITH v AS (SELECT website_session_id, date_trunc('month', any_value(created_at))::DATE AS month_start,
                  lower(any_value(utm_source)) AS utm_source, lower(any_value(utm_campaign)) AS utm_campaign,
                  lower(any_value(device_type)) AS device_type
           FROM website_sessions
           WHERE utm_source IS NOT NULL AND created_at IS NOT NULL AND year(created_at) <> 2015 GROUP BY 1),
     o AS (SELECT DISTINCT order_id, website_session_id, price_usd FROM shop_orders),
     s AS (SELECT DISTINCT ad_spend_id, created_at, lower(utm_source) AS utm_source, lower(utm_campaign) AS utm_campaign,
                  lower(device_type) AS device_type, clicks, spend_usd FROM ad_spend WHERE year(created_at) <> 2015),
     a AS (SELECT month_start, utm_source, utm_campaign, device_type, count(DISTINCT website_session_id) AS sessions,
                  count(DISTINCT order_id) AS orders, coalesce(sum(price_usd), 0) AS revenue
           FROM v LEFT JOIN o USING (website_session_id) GROUP BY ALL),
     b AS (SELECT date_trunc('month', created_at)::DATE AS month_start, utm_source, utm_campaign, device_type,
                  sum(spend_usd) AS spend, sum(clicks) AS clicks FROM s GROUP BY ALL),
     k AS (SELECT month_start, utm_source, utm_campaign, device_type FROM a
           UNION SELECT month_start, utm_source, utm_campaign, device_type FROM b)
SELECT k.*, coalesce(spend, 0)::DECIMAL(22, 2) AS spend_usd, coalesce(clicks, 0)::BIGINT AS clicks,
       coalesce(sessions, 0) AS sessions, coalesce(orders, 0) AS orders,
       coalesce(revenue, 0)::DECIMAL(22, 2) AS revenue_usd,
       coalesce(spend, 0)::DOUBLE / nullif(sessions, 0) AS cost_per_session,
       coalesce(spend, 0)::DOUBLE / nullif(orders, 0) AS cost_per_order,
       coalesce(revenue, 0)::DOUBLE / nullif(spend, 0)::DOUBLE AS return_on_spend
FROM k LEFT JOIN a ON k.month_start = a.month_start AND k.utm_source IS NOT DISTINCT FROM a.utm_source
           AND k.utm_campaign IS NOT DISTINCT FROM a.utm_campaign AND k.device_type IS NOT DISTINCT FROM a.device_type
       LEFT JOIN b ON k.month_start = b.month_start AND k.utm_source IS NOT DISTINCT FROM b.utm_source
           AND k.utm_campaign IS NOT DISTINCT FROM b.utm_campaign AND k.device_type IS NOT DISTINCT FROM b.device_type
"""


def order_channel_attribution(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Order revenue credited to the channels of the visits that led to it.

    An order's touches are its visit and the same user's earlier ones (by visit id) in the period. Columns:
    channel_group, first_touch_usd, last_touch_usd, and shared_usd, which splits each order equally over its touches.
    Each column sums to the revenue of all orders of period visits. Groups without a touch have no row.

    Visits and orders are never paired. A visit's number among its user's visits is the number of touches of its
    orders. Running backwards over the user's visits, the sum of revenue divided by that number is each visit's share.
    """
    rows = visits_with_orders(shop.sessions, shop.orders, period, [USER_ID, ch.channel_group().alias("channel_group")])
    counted = running_sums(rows, USER_ID, [SESSION_ID], {"touches": F.lit(1)}, id_bucket(SESSION_ID))
    backwards = counted.withColumn("_back", -F.col(SESSION_ID))
    later = {
        "shared": F.col("revenue_usd").cast("double") / F.col("touches"),
        "all_orders": F.col("orders"),
        "all_revenue": F.col("revenue_usd"),
    }
    touches = running_sums(backwards, USER_ID, ["_back"], later, id_bucket("_back")).where("all_orders > 0")
    of_first = F.when(F.col("touches") == 1, F.col("all_revenue")).otherwise(0)
    return touches.groupBy("channel_group").agg(
        F.sum(of_first).cast(MONEY_SUM).alias("first_touch_usd"),
        F.sum("revenue_usd").cast(MONEY_SUM).alias("last_touch_usd"),
        F.sum("shared").alias("shared_usd"),
    )


ORDER_CHANNEL_ATTRIBUTION_SQL = """
WITH v AS (SELECT DISTINCT website_session_id, user_id,
                  CASE WHEN utm_source IS NULL AND http_referer IN ('https://www.gsearch.com', 'https://www.bsearch.com')
                            THEN 'organic_search'
                       WHEN lower(utm_campaign) = 'nonbrand' THEN 'paid_nonbrand'
                       WHEN lower(utm_campaign) = 'brand' THEN 'paid_brand'
                       WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in'
                       WHEN lower(utm_source) = 'socialbook' THEN 'paid_social' END AS channel_group
           FROM website_sessions WHERE created_at IS NOT NULL AND year(created_at) <> 2015),
     o AS (SELECT DISTINCT order_id, website_session_id, price_usd FROM shop_orders),
     t AS (SELECT o.order_id, o.price_usd, w.channel_group, w.website_session_id AS touch,
                  count(*) OVER p AS n, min(w.website_session_id) OVER p AS first, max(w.website_session_id) OVER p AS last
           FROM o JOIN v ON v.website_session_id = o.website_session_id
                  JOIN v w ON w.user_id = v.user_id AND w.website_session_id <= v.website_session_id
           WINDOW p AS (PARTITION BY o.order_id))
SELECT channel_group, coalesce(sum(price_usd) FILTER (WHERE touch = first), 0)::DECIMAL(22, 2) AS first_touch_usd,
       coalesce(sum(price_usd) FILTER (WHERE touch = last), 0)::DECIMAL(22, 2) AS last_touch_usd,
       sum(price_usd::DOUBLE / n) AS shared_usd
FROM t GROUP BY 1
"""


def abandoned_carts(shop: ShopTables, as_of: datetime = AUDIENCE_AS_OF) -> DataFrame:
    """The users who left a cart and have not ordered since, as known just before ``as_of``.

    Columns: user_id, website_session_id and last_cart_at (the user's last cart hit), product_page (the last product
    page before it in the same visit; null if none), abandoned_step (``billing``, ``shipping`` or ``cart``: the furthest
    page of the same visit after the cart).
    """
    known = Period(exclude_years=(), end=as_of)
    url = F.col("pageview_url")
    pages = [CART, SHIPPING, *BILLING_PAGES, *PRODUCT_PAGES]
    hits = distinct_by(keep_period(shop.pageviews.where(url.isin(*pages)), known), PAGEVIEW_ID, [SESSION_ID, "created_at", "pageview_url"])
    hits = with_last_match(hits, SESSION_ID, [PAGEVIEW_ID], ["pageview_url"], url.isin(*PRODUCT_PAGES), id_bucket(PAGEVIEW_ID))
    cart = F.struct(PAGEVIEW_ID, "created_at", F.col("last_pageview_url").alias("product_page"))
    carts = hits.groupBy(SESSION_ID).agg(
        F.max(F.when(url == CART, cart)).alias("cart"),
        F.max(F.when(url == SHIPPING, F.col(PAGEVIEW_ID))).alias("shipping"),
        F.max(F.when(url.isin(*BILLING_PAGES), F.col(PAGEVIEW_ID))).alias("billing"),
    )
    after = lambda page: F.col(page) > F.col(f"cart.{PAGEVIEW_ID}")
    step = F.when(after("billing"), "billing").when(after("shipping"), "shipping").otherwise("cart")
    # The hit id comes first, so the largest struct of a user holds their last cart hit.
    left = F.struct(f"cart.{PAGEVIEW_ID}", SESSION_ID, F.col("cart.created_at").alias("last_cart_at"), "cart.product_page", step.alias("abandoned_step"))
    owned = carts.where("cart is not null").join(distinct_by(shop.sessions, SESSION_ID, [USER_ID]), SESSION_ID)
    last = owned.groupBy(USER_ID).agg(F.max(left).alias("last"))
    ordered = keep_period(shop.orders, known).groupBy(USER_ID).agg(F.max("created_at").alias("ordered_at"))
    waiting = last.join(ordered, USER_ID, "left").where("ordered_at is null or ordered_at < last.last_cart_at")
    return waiting.select(USER_ID, *[f"last.{c}" for c in (SESSION_ID, "last_cart_at", "product_page", "abandoned_step")])


ABANDONED_CART_AUDIENCE_SQL = """
WITH h AS (SELECT DISTINCT p.website_pageview_id AS id, p.created_at, p.website_session_id, p.pageview_url AS url, s.user_id
           FROM website_pageviews p JOIN (SELECT DISTINCT website_session_id, user_id FROM website_sessions) s
                ON s.website_session_id = p.website_session_id
           WHERE p.created_at < TIMESTAMP '2015-01-01'),
     c AS (SELECT user_id, max(id) AS id, arg_max(website_session_id, id) AS sid, arg_max(created_at, id) AS ts
           FROM h WHERE url = '/cart' GROUP BY 1)
SELECT user_id, sid AS website_session_id, ts AS last_cart_at,
       (SELECT arg_max(h.url, h.id) FROM h WHERE h.website_session_id = c.sid AND h.id < c.id
           AND h.url IN ('/the-original-mr-fuzzy', '/the-forever-love-bear', '/the-birthday-sugar-panda',
                         '/the-hudson-river-mini-bear')) AS product_page,
       CASE WHEN EXISTS (SELECT 1 FROM h WHERE h.website_session_id = c.sid AND h.id > c.id
                                           AND h.url IN ('/billing', '/billing-2')) THEN 'billing'
            WHEN EXISTS (SELECT 1 FROM h WHERE h.website_session_id = c.sid AND h.id > c.id AND h.url = '/shipping')
                 THEN 'shipping' ELSE 'cart' END AS abandoned_step
FROM c WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.user_id = c.user_id AND o.created_at >= c.ts
                                                       AND o.created_at < TIMESTAMP '2015-01-01')
"""


def _months(date: Column | str) -> Column:
    """Calendar months since year 0."""
    return 12 * F.year(date) + F.month(date)


def acquisition_payback(shop: ShopTables, until: datetime = PAYBACK_UNTIL) -> DataFrame:
    """After how many months the users won by each paid campaign have earned back what it cost, as known at ``until``.

    A user belongs to the month, source and campaign of their first visit, if that was a paid one. Columns: cohort_month,
    utm_source, utm_campaign (lower case), months_since (0 for the month itself, up to the last one before ``until``),
    users, spend_usd (the ad spend of that month), margin_usd (of the users' orders up to that month) and paid_back.
    """
    known = Period(exclude_years=(), end=until)
    cohort = ["cohort_month", "utm_source", "utm_campaign"]
    texts = [ch.source().alias("utm_source"), ch.campaign().alias("utm_campaign")]

    def users_won() -> DataFrame:
        first = keep_period(shop.sessions, known).where("is_repeat_session = 0").groupBy(USER_ID)
        first = first.agg(F.min(F.struct("created_at", SESSION_ID, *texts)).alias("first")).select(USER_ID, "first.*")
        return first.where("utm_source is not null").withColumn("cohort_month", month_start("created_at"))

    won = shop.shared("users_won", users_won, until)

    orders = distinct_by(keep_period(shop.orders, known), "order_id", [USER_ID, F.col("created_at").alias("ordered_at"), (F.col("price_usd") - F.col("cogs_usd")).alias("margin_usd")])
    earned = orders.join(won, USER_ID).where("ordered_at >= created_at")
    spent = distinct_by(keep_period(shop.ad_spend, known), "ad_spend_id", [month_start("created_at").alias("cohort_month"), *texts, "spend_usd"])
    measures = {"users": "bigint", "spend_usd": MONEY_SUM, "margin_usd": MONEY_SUM}

    def summed(df: DataFrame, measure: str, value: Column, months_since: Column = F.lit(0)) -> DataFrame:
        sums = df.groupBy(*cohort, months_since.alias("_from")).agg(F.sum(value).alias(measure))
        return sums.select(*cohort, "_from", *[(F.col(m) if m == measure else F.lit(0)).cast(kind).alias(m) for m, kind in measures.items()])

    known_from = (
        summed(won, "users", F.lit(1))
        .unionByName(summed(spent, "spend_usd", F.col("spend_usd")))
        .unionByName(summed(earned, "margin_usd", F.col("margin_usd"), _months("ordered_at") - _months("cohort_month")))
    )
    # What is known from one month on counts in every later month as well.
    last = _months(F.date_sub(F.lit(until.date()), 1)) - _months("cohort_month")
    monthly = known_from.withColumn("months_since", F.explode(F.sequence("_from", last))).groupBy(*cohort, "months_since")
    return monthly.agg(*[F.sum(m).cast(kind).alias(m) for m, kind in measures.items()]).withColumn(
        "paid_back", F.col("margin_usd") >= F.col("spend_usd")
    )


ACQUISITION_PAYBACK_SQL = """
WITH f AS (SELECT user_id, created_at, lower(utm_source) AS s, coalesce(lower(utm_campaign), '') AS c
           FROM website_sessions WHERE created_at < TIMESTAMP '2015-01-01' AND is_repeat_session = 0
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, website_session_id) = 1),
     w AS (SELECT *, date_trunc('month', created_at)::DATE AS m FROM f WHERE s IS NOT NULL),
     a AS (SELECT DISTINCT ad_spend_id, date_trunc('month', created_at)::DATE AS m, lower(utm_source) AS s,
                  coalesce(lower(utm_campaign), '') AS c, spend_usd FROM ad_spend WHERE created_at < TIMESTAMP '2015-01-01'),
     o AS (SELECT DISTINCT order_id, user_id, created_at AS t, price_usd - cogs_usd AS margin
           FROM shop_orders WHERE created_at < TIMESTAMP '2015-01-01'),
     e AS (SELECT m, s, c, date_diff('month', m, t) AS n, sum(margin) AS margin FROM o JOIN w USING (user_id)
           WHERE t >= created_at GROUP BY ALL),
     k AS (SELECT m, s, c, unnest(range(date_diff('month', m, DATE '2014-12-01') + 1)) AS n
           FROM (SELECT m, s, c FROM w UNION SELECT m, s, c FROM a)),
     r AS (SELECT k.*, coalesce((SELECT sum(margin) FROM e WHERE e.m = k.m AND e.s = k.s AND e.c = k.c AND e.n <= k.n), 0) AS margin,
                  coalesce((SELECT sum(spend_usd) FROM a WHERE a.m = k.m AND a.s = k.s AND a.c = k.c), 0) AS spend,
                  (SELECT count(*) FROM w WHERE w.m = k.m AND w.s = k.s AND w.c = k.c) AS users FROM k)
SELECT m AS cohort_month, s AS utm_source, nullif(c, '') AS utm_campaign, n::INTEGER AS months_since, users,
       spend::DECIMAL(22, 2) AS spend_usd, margin::DECIMAL(22, 2) AS margin_usd, margin >= spend AS paid_back
FROM r
"""


def ad_budget_plan(shop: ShopTables, basis: Period = BUDGET_BASIS) -> DataFrame:
    """The split of the next ad budget, as large as that of ``basis``, that earns most if returns stay as they were.

    Columns: utm_source, utm_campaign, device_type (lower case), spend_usd, margin_usd (of the orders of the segment's
    visits), return_rate and planned_usd. Each segment gets between half and one and a half times what it had. What is
    left after all have their half goes to the segments with the best return first.
    """
    segment = ["utm_source", "utm_campaign", "device_type"]
    texts = [F.lower(c).alias(c) for c in segment]
    none = F.lit(0).cast(MONEY_SUM)
    paid = shop.sessions.where(F.col("utm_source").isNotNull())
    earned = visits_with_orders(paid, shop.orders, basis, texts).select(*segment, none.alias("spend_usd"), "margin_usd")
    spent = distinct_by(keep_period(shop.ad_spend, basis), "ad_spend_id", [*texts, "spend_usd"])
    spent = spent.select(*segment, F.col("spend_usd").cast(MONEY_SUM), none.alias("margin_usd"))
    sums = [F.sum(c).cast(MONEY_SUM).alias(c) for c in ("spend_usd", "margin_usd")]
    # Grouping each table by itself first leaves a row for each segment; only those meet in the windows below.
    both = earned.groupBy(*segment).agg(*sums).unionByName(spent.groupBy(*segment).agg(*sums))
    segments = both.groupBy(*segment).agg(*sums).where("spend_usd > 0").withColumn("return_rate", ratio("margin_usd", "spend_usd"))

    best_first = Window.orderBy(F.desc("return_rate"), *segment)
    served = F.coalesce(F.sum("spend_usd").over(best_first.rowsBetween(Window.unboundedPreceding, -1)), none)
    # In halves of a cent, so that the amounts stay exact: the budget less what better segments took beyond their half.
    left = F.sum("spend_usd").over(Window.partitionBy()) - 2 * served
    extra = F.greatest(F.lit(0), F.least(2 * F.col("spend_usd"), left))
    return segments.select(*segment, "spend_usd", "margin_usd", "return_rate", ((F.col("spend_usd") + extra).cast("double") / 2).alias("planned_usd"))


AD_BUDGET_PLAN_SQL = """
WITH v AS (SELECT DISTINCT website_session_id, lower(utm_source) AS s, coalesce(lower(utm_campaign), '') AS c, lower(device_type) AS d
           FROM website_sessions WHERE created_at >= TIMESTAMP '2014-10-01' AND created_at < TIMESTAMP '2015-01-01'),
     o AS (SELECT DISTINCT order_id, website_session_id, price_usd - cogs_usd AS margin FROM shop_orders),
     m AS (SELECT s, c, d, sum(margin) AS margin FROM v JOIN o USING (website_session_id) GROUP BY ALL),
     a AS (SELECT DISTINCT ad_spend_id, lower(utm_source) AS s, coalesce(lower(utm_campaign), '') AS c, lower(device_type) AS d, spend_usd
           FROM ad_spend WHERE created_at >= TIMESTAMP '2014-10-01' AND created_at < TIMESTAMP '2015-01-01'),
     g AS (SELECT s, c, d, sum(spend_usd) AS spend FROM a GROUP BY ALL HAVING sum(spend_usd) > 0),
     r AS (SELECT g.*, coalesce(margin, 0) AS margin, coalesce(margin, 0)::DOUBLE / spend::DOUBLE AS rate
           FROM g LEFT JOIN m USING (s, c, d)),
     p AS (SELECT *, sum(spend) OVER () / 2 - coalesce(sum(spend) OVER (ORDER BY rate DESC, s, c, d
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS remaining FROM r)
SELECT s AS utm_source, nullif(c, '') AS utm_campaign, d AS device_type, spend::DECIMAL(22, 2) AS spend_usd,
       margin::DECIMAL(22, 2) AS margin_usd, rate AS return_rate,
       spend::DOUBLE / 2 + greatest(0, least(spend::DOUBLE, remaining)) AS planned_usd
FROM p
"""
