"""How certain the outcome of a landing page test is."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.ratios import ratio
from vitrine.operators.rollups import SESSION_ID, distinct_by, orders_per_session
from vitrine.plans.content import landing_test_visits
from vitrine.tables import ShopTables

#: Standard errors on each side of a difference that hold it with a chance of 95 %.
ERRORS_95 = 1.96


def landing_page_test_certainty(shop: ShopTables, page_a: str = "/home", page_b: str = "/lander-1") -> DataFrame:
    """The difference of two landing pages in bounces and orders per visit, with 95 % confidence limits.

    Columns: metric (``bounce_rate``, ``conv_rate``), rate_a, rate_b, difference, low, high, all in percent of visits.
    Everything but the metric is null if one of the pages has no visits.

    A user's visits resemble each other, so users are the independent units: the variance of the difference is the sum
    over users of the square of what each adds to it. Those squares are polynomials in the rates, so the sums of
    products of the users' counts are all that is needed, and one pass over the visits gives them together with the
    rates. Visits without a row in the visits table count as users of their own.
    """
    tested = landing_test_visits(shop, page_a, page_b)
    tested = tested.join(orders_per_session(shop.orders).select(SESSION_ID, "orders"), SESSION_ID, "left")
    tested = tested.join(distinct_by(shop.sessions, SESSION_ID, ["user_id"]), SESSION_ID, "left")
    nobody = F.when(F.col("user_id").isNull(), F.col(SESSION_ID)).alias("visit_of_nobody")
    counts = {"n": F.lit(1), "bounces": (F.col("hits") == 1).cast("int"), "orders": F.coalesce("orders", F.lit(0))}
    names = [f"{count}_{arm}" for count in counts for arm in "ab"]
    users = tested.groupBy("user_id", nobody).agg(*[
        F.sum(F.when(F.col("landing_page") == page, value).otherwise(0)).cast("double").alias(f"{count}_{arm}")
        for count, value in counts.items()
        for arm, page in (("a", page_a), ("b", page_b))
    ])
    totals = users.agg(
        *[F.sum(name).alias(name) for name in names],
        *[F.sum(F.col(x) * F.col(y)).alias(f"{x}*{y}") for x, y in combinations_with_replacement(names, 2)],
    )

    def product(x: str, y: str) -> Column:
        return F.col("`{}*{}`".format(*sorted((x, y), key=names.index)))

    def metric(name: str, count: str) -> Column:
        rate = {arm: ratio(f"{count}_{arm}", f"n_{arm}") for arm in "ab"}
        # What a user adds to the difference, as factors of their counts.
        adds = {
            f"{count}_b": ratio(F.lit(1), "n_b"),
            "n_b": -ratio(rate["b"], "n_b"),
            f"{count}_a": -ratio(F.lit(1), "n_a"),
            "n_a": ratio(rate["a"], "n_a"),
        }
        variance = sum((fx * fy * product(x, y) for x, fx in adds.items() for y, fy in adds.items()), F.lit(0.0))
        error = ERRORS_95 * F.sqrt(F.greatest(variance, F.lit(0.0)))
        difference = rate["b"] - rate["a"]
        known = difference.isNotNull()
        values = {
            "rate_a": rate["a"], "rate_b": rate["b"], "difference": difference,
            "low": difference - error, "high": difference + error,
        }
        return F.struct(F.lit(name).alias("metric"), *[F.when(known, 100 * v).alias(c) for c, v in values.items()])

    return totals.select(F.inline(F.array(metric("bounce_rate", "bounces"), metric("conv_rate", "orders"))))


LANDING_PAGE_TEST_CERTAINTY_SQL = """
WITH f AS (SELECT website_session_id, arg_min(pageview_url, website_pageview_id) AS url,
                  arg_min(created_at, website_pageview_id) AS ts, count(DISTINCT website_pageview_id) AS hits
           FROM website_pageviews GROUP BY 1),
     w AS (SELECT min(ts) AS lo, max(ts) AS hi FROM f WHERE url = '/lander-1'),
     o AS (SELECT website_session_id, count(DISTINCT order_id) AS orders FROM shop_orders GROUP BY 1),
     s AS (SELECT DISTINCT website_session_id, user_id FROM website_sessions),
     v AS (SELECT coalesce('u' || user_id, 'v' || f.website_session_id) AS who, url, hits = 1 AS bounced,
                  coalesce(orders, 0) AS orders
           FROM f CROSS JOIN w LEFT JOIN o USING (website_session_id) LEFT JOIN s USING (website_session_id)
           WHERE url IN ('/home', '/lander-1') AND ts BETWEEN lo AND hi),
     m AS (SELECT 'bounce_rate' AS metric, who, url, 100.0::DOUBLE * bounced::INT AS y FROM v
           UNION ALL SELECT 'conv_rate', who, url, 100.0::DOUBLE * orders FROM v),
     r AS (SELECT metric, avg(y) FILTER (WHERE url = '/home') AS rate_a, avg(y) FILTER (WHERE url = '/lander-1') AS rate_b,
                  count(*) FILTER (WHERE url = '/home') AS n_a, count(*) FILTER (WHERE url = '/lander-1') AS n_b
           FROM m GROUP BY 1),
     u AS (SELECT metric, who, sum(CASE WHEN url = '/home' THEN -(y - rate_a) / n_a ELSE (y - rate_b) / n_b END) AS adds
           FROM m JOIN r USING (metric) GROUP BY 1, 2),
     e AS (SELECT metric, 1.96 * sqrt(sum(adds * adds)) AS error FROM u GROUP BY 1)
SELECT metric, rate_a, rate_b, rate_b - rate_a AS difference, rate_b - rate_a - error AS low, rate_b - rate_a + error AS high
FROM r JOIN e USING (metric)
"""
