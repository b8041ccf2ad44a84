"""Where the shop loses orders and why: pages that visitors leave, days on which a page suddenly loses more of them, and
the segments behind a change of conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import channels as ch
from vitrine.functions.calendar import quarter_of, year_of
from vitrine.functions.period import ALL_TIMES, ANALYSIS_PERIOD, Period
from vitrine.functions.ratios import percent, ratio
from vitrine.operators.markov import chance_to_reach
from vitrine.operators.rollups import PAGEVIEW_ID, SESSION_ID, count_records, distinct_by, keep_period, visits_with_orders
from vitrine.operators.sequence import day_bucket, with_neighbor
from vitrine.plans.funnels import THANK_YOU
from vitrine.plans.loyalty import CHANNEL_GROUP_SQL
from vitrine.session import work_dir
from vitrine.tables import ShopTables


def orders_lost_by_page(shop: ShopTables, period: Period = ANALYSIS_PERIOD, gap_minutes: int = 30) -> DataFrame:
    """The orders lost because visitors leave on each page.

    Columns: pageview_url, hits, exits (hits that end a visit; a pause longer than ``gap_minutes`` ends one too),
    order_chance (the chance to order later in the visit, if each step depends only on the current page) and orders_lost
    (the orders of those who left, had they gone on like the others: 0 for the thank-you page, null for a page on which
    every visit ends).
    """
    hits = distinct_by(keep_period(shop.pageviews, period), PAGEVIEW_ID, [SESSION_ID, "created_at", "pageview_url"])
    hits = with_neighbor(hits, SESSION_ID, ["created_at", PAGEVIEW_ID], ["pageview_url"], day_bucket("created_at"))
    goes_on = F.col("next_created_at") <= F.col("created_at") + F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    moves = hits.groupBy("pageview_url", F.when(goes_on, F.col("next_pageview_url")).alias("next_url"))
    # One row for each pair of pages is left here. It is read several times, so it is kept.
    work_dir(shop.spark)
    moves = moves.agg(F.count("*").alias("moves")).checkpoint()

    pages = moves.groupBy("pageview_url").agg(
        F.sum("moves").alias("hits"), F.sum(F.when(F.col("next_url").isNull(), F.col("moves")).otherwise(0)).alias("exits")
    )
    steps = moves.where("next_url is not null").join(pages, "pageview_url")
    steps = steps.select(F.col("pageview_url").alias("node"), F.col("next_url").alias("next_node"), ratio("moves", "hits").alias("share"))
    chances = chance_to_reach(steps, THANK_YOU).withColumnRenamed("node", "pageview_url")
    lost = F.col("exits") * F.col("order_chance") * ratio("hits", F.col("hits") - F.col("exits"))
    return (
        pages.join(chances, "pageview_url", "left")
        .withColumn("order_chance", F.coalesce("chance", F.lit(0.0)))
        .withColumn("orders_lost", F.when(F.col("pageview_url") == THANK_YOU, 0.0).otherwise(lost))
        .select("pageview_url", "hits", "exits", "order_chance", "orders_lost")
    )


def page_exit_alerts(shop: ShopTables, period: Period = ALL_TIMES, days: int = 28, limit: float = 4.0) -> DataFrame:
    """Each page's exit rate per day against the ``days`` days before, with an alert where it is far above.

    Columns: visit_date, pageview_url, hits, exits (last hits of their visit), exit_rate and usual_rate (percent),
    deviation (their difference in standard errors; null without earlier hits or without any variation) and alert
    (``deviation`` is above ``limit``).

    Hits and exits are counted apart, each from one aggregation, so no visit's hits are gathered or joined.
    """
    hits = keep_period(shop.pageviews, period)
    page_day = ["visit_date", "pageview_url"]
    day = F.to_date("created_at").alias("visit_date")
    counted = hits.groupBy(day, "pageview_url").agg(count_records(hits, PAGEVIEW_ID).alias("hits"), F.lit(0).cast("long").alias("exits"))
    last = hits.groupBy(SESSION_ID).agg(F.max(F.struct(PAGEVIEW_ID, day, "pageview_url")).alias("last"))
    left = last.groupBy(*[F.col(f"last.{c}").alias(c) for c in page_day]).agg(F.lit(0).cast("long").alias("hits"), F.count("*").alias("exits"))
    daily = counted.unionByName(left).groupBy(*page_day).agg(F.sum("hits").alias("hits"), F.sum("exits").alias("exits"))

    before = Window.partitionBy("pageview_url").orderBy(F.unix_date("visit_date")).rangeBetween(-days, -1)
    daily = daily.withColumns({"_hits": F.sum("hits").over(before), "_exits": F.sum("exits").over(before)})
    pooled = percent(F.col("exits") + F.col("_exits"), F.col("hits") + F.col("_hits"))
    error = F.sqrt(pooled * (100 - pooled) * (1 / F.col("hits").cast("double") + ratio(F.lit(1), "_hits")))
    rates = daily.withColumns({"exit_rate": percent("exits", "hits"), "usual_rate": percent("_exits", "_hits")})
    rates = rates.withColumn("deviation", ratio(F.col("exit_rate") - F.col("usual_rate"), error))
    alert = F.coalesce(F.col("deviation") > limit, F.lit(False)).alias("alert")
    return rates.select(*page_day, "hits", "exits", "exit_rate", "usual_rate", "deviation", alert)


PAGE_EXIT_ALERTS_SQL = """
WITH h AS (SELECT DISTINCT website_pageview_id AS id, created_at::DATE AS d, website_session_id AS s, pageview_url AS u
           FROM website_pageviews),
     x AS (SELECT *, id = max(id) OVER (PARTITION BY s) AS is_exit FROM h),
     c AS (SELECT d, u, count(*) AS n, count(*) FILTER (WHERE is_exit) AS e FROM x GROUP BY 1, 2),
     b AS (SELECT c.*, (SELECT sum(n) FROM c p WHERE p.u = c.u AND p.d BETWEEN c.d - 28 AND c.d - 1) AS bn,
                  (SELECT sum(e) FROM c p WHERE p.u = c.u AND p.d BETWEEN c.d - 28 AND c.d - 1) AS be FROM c),
     r AS (SELECT *, e / n * 100 AS exit_rate, be / bn * 100 AS usual_rate, (e + be) / (n + bn) * 100 AS p FROM b),
     z AS (SELECT *, (exit_rate - usual_rate) / nullif(sqrt(p * (100 - p) * (1 / n + 1 / bn)), 0) AS deviation FROM r)
SELECT d AS visit_date, u AS pageview_url, n AS hits, e AS exits, exit_rate, usual_rate, deviation,
       coalesce(deviation > 4, false) AS alert
FROM z
"""


def conversion_change_drivers(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """How much each segment of channel and device changed the conversion from the quarter before.

    Columns: yr, qtr, channel_group, device_type, sessions, orders, rate_effect (the segment's own conversion changed)
    and mix_effect (its share of all visits did). Both are percentage points, and summed over a quarter's segments they
    give the change of conversion. Quarters whose preceding one has no visits are left out.
    """
    segment = ["channel_group", "device_type"]
    quarter = (4 * year_of("created_at") + quarter_of("created_at") - 1).alias("_quarter")
    cols = ["created_at", "device_type", ch.channel_group().alias("channel_group")]
    counted = visits_with_orders(shop.sessions, shop.orders, period, cols).groupBy(quarter, *segment)
    counted = counted.agg(F.count("*").alias("sessions"), F.sum("orders").alias("orders"))

    # Each quarter's counts are given once to the quarter itself and once, as the earlier ones, to the next.
    none = F.lit(0).cast("long")
    this = counted.withColumns({"_sessions": none, "_orders": none})
    earlier = counted.select(
        (F.col("_quarter") + 1).alias("_quarter"), *segment, none.alias("sessions"), none.alias("orders"),
        F.col("sessions").alias("_sessions"), F.col("orders").alias("_orders"),
    )
    counts = ["sessions", "orders", "_sessions", "_orders"]
    both = this.unionByName(earlier).groupBy("_quarter", *segment).agg(*[F.sum(c).alias(c) for c in counts])
    of_all = Window.partitionBy("_quarter")
    both = both.withColumns({f"all_{c}": F.sum(c).over(of_all) for c in counts}).where("all_sessions > 0 and all__sessions > 0")

    share, share_before = ratio("sessions", "all_sessions"), ratio("_sessions", "all__sessions")
    now, before = percent("orders", "sessions"), percent("_orders", "_sessions")
    now, before = F.coalesce(now, before), F.coalesce(before, now)
    overall = (percent("all_orders", "all_sessions") + percent("all__orders", "all__sessions")) / 2
    return both.select(
        F.floor(F.col("_quarter") / 4).cast("int").alias("yr"),
        (F.col("_quarter") % 4 + 1).cast("int").alias("qtr"),
        *segment,
        "sessions",
        "orders",
        ((share + share_before) / 2 * (now - before)).alias("rate_effect"),
        ((share - share_before) * ((now + before) / 2 - overall)).alias("mix_effect"),
    )


CONVERSION_CHANGE_DRIVERS_SQL = f"""
WITH v AS (SELECT DISTINCT website_session_id, 4 * year(created_at) + quarter(created_at) - 1 AS q, device_type AS d,
                  coalesce({CHANNEL_GROUP_SQL}, '') AS g
           FROM website_sessions WHERE created_at IS NOT NULL AND year(created_at) <> 2015),
     c AS (SELECT q, g, d, count(DISTINCT website_session_id) AS s, count(DISTINCT order_id) AS o
           FROM v LEFT JOIN shop_orders USING (website_session_id) GROUP BY 1, 2, 3),
     t AS (SELECT q, sum(s) AS s, sum(o) AS o FROM c GROUP BY 1),
     k AS (SELECT q, g, d FROM c UNION SELECT q + 1, g, d FROM c),
     r AS (SELECT k.*, coalesce(a.s, 0) AS s, coalesce(a.o, 0) AS o, coalesce(a.s, 0) / t.s AS w, coalesce(b.s, 0) / u.s AS pw,
                  coalesce(a.o / a.s, b.o / b.s) * 100 AS cr, coalesce(b.o / b.s, a.o / a.s) * 100 AS pcr,
                  (t.o / t.s + u.o / u.s) * 50 AS overall
           FROM k JOIN t ON t.q = k.q JOIN t u ON u.q = k.q - 1
                  LEFT JOIN c a ON a.q = k.q AND a.g = k.g AND a.d = k.d
                  LEFT JOIN c b ON b.q = k.q - 1 AND b.g = k.g AND b.d = k.d)
SELECT (q // 4)::INTEGER AS yr, (q % 4 + 1)::INTEGER AS qtr, nullif(g, '') AS channel_group, d AS device_type, s AS sessions,
       o AS orders, (w + pw) / 2 * (cr - pcr) AS rate_effect, (w - pw) * ((cr + pcr) / 2 - overall) AS mix_effect
FROM r
"""
