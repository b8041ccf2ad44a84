"""Orders, products and refunds: unit economics, product sales and cross-sell, refund rates, and the
wide per-order and per-visit base tables the other order reports start from.

Money is summed exactly as decimals and divided only at the end, as doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import channels as ch
from vitrine.functions.calendar import month_start, quarter_of, year_of
from vitrine.functions.period import ALL_TIMES, ANALYSIS_PERIOD, Period
from vitrine.functions.ratios import percent, ratio
from vitrine.operators.rollups import (
    MONEY_SUM,
    ORDER_ID,
    SESSION_ID,
    distinct_by,
    keep_period,
    visits,
    visits_with_orders,
)
from vitrine.tables import ShopTables

ITEM_ID = "order_item_id"
PRODUCT_IDS = (1, 2, 3, 4)


def session_order_rollup(shop: ShopTables) -> DataFrame:
    """One row per visit (all of them, also those without a time) with its orders, revenue and margin.

    Columns: website_session_id, created_at, user_id, is_repeat_session, device_type, orders,
    revenue_usd, margin_usd. Orders of unknown visits are left out.
    """
    return visits_with_orders(shop.sessions, shop.orders, None, ["created_at", "user_id", "is_repeat_session", "device_type"])


SESSION_ORDER_ROLLUP_SQL = """
WITH v AS (SELECT DISTINCT website_session_id, created_at, user_id, is_repeat_session, device_type
           FROM website_sessions),
     o AS (SELECT DISTINCT order_id, website_session_id, price_usd, cogs_usd FROM shop_orders),
     s AS (SELECT website_session_id, count(*) AS orders, sum(price_usd) AS revenue,
                  sum(price_usd - cogs_usd) AS margin FROM o GROUP BY 1)
SELECT v.*, coalesce(s.orders, 0) AS orders,
       CAST(coalesce(s.revenue, 0) AS DECIMAL(22, 2)) AS revenue_usd,
       CAST(coalesce(s.margin, 0) AS DECIMAL(22, 2)) AS margin_usd
FROM v LEFT JOIN s ON s.website_session_id = v.website_session_id
"""


def quarterly_unit_economics(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Per (year, quarter) of the visit: conversion, revenue and margin per order and per visit.

    Columns: yr, qtr, session_to_order_conv_rate, revenue_per_order, revenue_per_session,
    margin_per_order, margin_per_session (fractions and dollars; null on a zero divisor).
    """
    vo = visits_with_orders(shop.sessions, shop.orders, period, ["created_at"])
    agg = vo.groupBy(year_of("created_at").alias("yr"), quarter_of("created_at").alias("qtr")).agg(
        F.count(F.lit(1)).alias("_s"),
        F.sum("orders").alias("_o"),
        F.sum("revenue_usd").alias("_r"),
        F.sum("margin_usd").alias("_m"),
    )
    return agg.select(
        "yr",
        "qtr",
        ratio("_o", "_s").alias("session_to_order_conv_rate"),
        ratio("_r", "_o").alias("revenue_per_order"),
        ratio("_r", "_s").alias("revenue_per_session"),
        ratio("_m", "_o").alias("margin_per_order"),
        ratio("_m", "_s").alias("margin_per_session"),
    ).orderBy("yr", "qtr")


QUARTERLY_UNIT_ECONOMICS_SQL = """
WITH v AS (SELECT DISTINCT website_session_id, created_at FROM website_sessions
           WHERE created_at IS NOT NULL AND year(created_at) <> 2015),
     o AS (SELECT DISTINCT order_id, website_session_id, price_usd, cogs_usd FROM shop_orders),
     a AS (SELECT year(v.created_at) AS yr, quarter(v.created_at) AS qtr,
                  count(DISTINCT v.website_session_id) AS s, count(DISTINCT o.order_id) AS o,
                  CAST(coalesce(sum(o.price_usd), 0) AS DOUBLE) AS r,
                  CAST(coalesce(sum(o.price_usd - o.cogs_usd), 0) AS DOUBLE) AS m
           FROM v LEFT JOIN o ON o.website_session_id = v.website_session_id GROUP BY 1, 2)
SELECT yr, qtr, CAST(o AS DOUBLE) / nullif(s, 0) AS session_to_order_conv_rate,
       r / nullif(o, 0) AS revenue_per_order, r / nullif(s, 0) AS revenue_per_session,
       m / nullif(o, 0) AS margin_per_order, m / nullif(s, 0) AS margin_per_session
FROM a ORDER BY yr, qtr
"""


def _refunds_per_item(refunds: DataFrame) -> DataFrame:
    """Per refunded item: number of refund payments and the money paid back (copies once)."""
    r = distinct_by(refunds, "order_item_refund_id", [ITEM_ID, "refund_amount_usd"])
    return r.groupBy(ITEM_ID).agg(
        F.count(F.lit(1)).alias("refund_rows"), F.sum("refund_amount_usd").cast(MONEY_SUM).alias("refund_usd")
    )


def _period_items(shop: ShopTables, period: Period | None) -> DataFrame:
    items = distinct_by(
        keep_period(shop.items, period), ITEM_ID, ["created_at", ORDER_ID, "product_id", "is_primary_item", "price_usd", "cogs_usd"]
    )
    return items.join(_refunds_per_item(shop.refunds), ITEM_ID, "left")


def quarterly_refund_rates(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Per (year, quarter) of the sale: items sold and refund rate (× 100) of each of the four
    products, side by side. Columns: yr, qtr, p1_orders, p1_refund_rt, ..., p4_orders, p4_refund_rt.
    """
    items = _period_items(shop, period)
    refunded = F.col("refund_rows").isNotNull()
    aggs = []
    for n in PRODUCT_IDS:
        is_n = F.col("product_id") == n
        aggs += [F.count_if(is_n).alias(f"p{n}_orders"), F.count_if(is_n & refunded).alias(f"_p{n}_ref")]
    agg = items.groupBy(year_of("created_at").alias("yr"), quarter_of("created_at").alias("qtr")).agg(*aggs)
    cols = ["yr", "qtr"]
    for n in PRODUCT_IDS:
        cols += [F.col(f"p{n}_orders"), percent(f"_p{n}_ref", f"p{n}_orders").alias(f"p{n}_refund_rt")]
    return agg.select(*cols).orderBy("yr", "qtr")


def refund_amounts_by_product_quarter(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Per (year, quarter, product) of the sale: items, revenue, refunded items, money paid back
    (whenever paid) and the refunded share of revenue.

    Columns: yr, qtr, product_id, items_sold, revenue_usd, refunded_items, refund_usd, refund_share.
    """
    items = _period_items(shop, period)
    agg = items.groupBy(
        year_of("created_at").alias("yr"), quarter_of("created_at").alias("qtr"), "product_id"
    ).agg(
        F.count(F.lit(1)).alias("items_sold"),
        F.sum("price_usd").cast(MONEY_SUM).alias("revenue_usd"),
        F.count_if(F.col("refund_rows").isNotNull()).alias("refunded_items"),
        F.coalesce(F.sum("refund_usd"), F.lit(0)).cast(MONEY_SUM).alias("refund_usd"),
    )
    return agg.withColumn("refund_share", ratio("refund_usd", "revenue_usd")).orderBy("yr", "qtr", "product_id")


REFUND_AMOUNTS_BY_PRODUCT_QUARTER_SQL = """
WITH i AS (SELECT order_item_id, created_at, product_id, price_usd FROM order_items
           WHERE created_at IS NOT NULL AND year(created_at) <> 2015),
     r AS (SELECT order_item_id, sum(refund_amount_usd) AS amt
           FROM (SELECT DISTINCT * FROM order_item_refunds) GROUP BY 1)
SELECT year(i.created_at) AS yr, quarter(i.created_at) AS qtr, i.product_id,
       count(*) AS items_sold, CAST(sum(i.price_usd) AS DECIMAL(22, 2)) AS revenue_usd,
       count(r.order_item_id) AS refunded_items,
       CAST(coalesce(sum(r.amt), 0) AS DECIMAL(22, 2)) AS refund_usd,
       CAST(coalesce(sum(r.amt), 0) AS DOUBLE) / nullif(CAST(sum(i.price_usd) AS DOUBLE), 0) AS refund_share
FROM i LEFT JOIN r ON r.order_item_id = i.order_item_id
GROUP BY 1, 2, 3
"""


def monthly_product_sales(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Per (month, product): units, revenue, margin and the product's share of the month's units.

    Columns: month_start, product_id, product_name, units, revenue_usd, margin_usd, share_of_month_units.
    """
    items = distinct_by(keep_period(shop.items, period), ITEM_ID, ["created_at", "product_id", "price_usd", "cogs_usd"])
    agg = items.groupBy(month_start("created_at").alias("month_start"), "product_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("price_usd").cast(MONEY_SUM).alias("revenue_usd"),
        F.sum(F.col("price_usd") - F.col("cogs_usd")).cast(MONEY_SUM).alias("margin_usd"),
    )
    # The window runs over the aggregated rows: at most one row per product in each month.
    month_units = F.sum("units").over(Window.partitionBy("month_start"))
    names = shop.products.select("product_id", "product_name").dropDuplicates(["product_id"])
    return (
        agg.join(names, "product_id", "left")
        .select(
            "month_start",
            "product_id",
            "product_name",
            "units",
            "revenue_usd",
            "margin_usd",
            ratio(F.col("units"), month_units).alias("share_of_month_units"),
        )
        .orderBy("month_start", "product_id")
    )


MONTHLY_PRODUCT_SALES_SQL = """
WITH i AS (SELECT DISTINCT order_item_id, created_at, product_id, price_usd, cogs_usd FROM order_items
           WHERE created_at IS NOT NULL AND year(created_at) <> 2015),
     a AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month_start, product_id, count(*) AS units,
                  CAST(sum(price_usd) AS DECIMAL(22, 2)) AS revenue_usd,
                  CAST(sum(price_usd - cogs_usd) AS DECIMAL(22, 2)) AS margin_usd
           FROM i GROUP BY 1, 2)
SELECT a.month_start, a.product_id, p.product_name, a.units, a.revenue_usd, a.margin_usd,
       CAST(a.units AS DOUBLE) / sum(a.units) OVER (PARTITION BY a.month_start) AS share_of_month_units
FROM a LEFT JOIN products p ON p.product_id = a.product_id
"""


def product_cross_sell(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """For each primary product: how many of its orders also carried each other product as a
    cross-sold (non-primary) item. Columns: primary_product_id, cross_product_id, primary_orders,
    cross_orders, cross_sell_rate.
    """
    orders = distinct_by(keep_period(shop.orders, period), ORDER_ID, ["primary_product_id"])
    primary = orders.groupBy("primary_product_id").agg(F.count(F.lit(1)).alias("primary_orders"))
    cross_items = (
        shop.items.where(F.col("is_primary_item") == 0)
        .select(ORDER_ID, F.col("product_id").alias("cross_product_id"))
        .distinct()
    )
    pairs = (
        orders.join(cross_items, ORDER_ID, "inner")
        .groupBy("primary_product_id", "cross_product_id")
        .agg(F.count(F.lit(1)).alias("cross_orders"))
    )
    return (
        pairs.join(primary, "primary_product_id", "inner")
        .select(
            "primary_product_id",
            "cross_product_id",
            "primary_orders",
            "cross_orders",
            ratio("cross_orders", "primary_orders").alias("cross_sell_rate"),
        )
        .orderBy("primary_product_id", "cross_product_id")
    )


PRODUCT_CROSS_SELL_SQL = """
WITH o AS (SELECT DISTINCT order_id, primary_product_id FROM shop_orders
           WHERE created_at IS NOT NULL AND year(created_at) <> 2015),
     p AS (SELECT primary_product_id, count(*) AS primary_orders FROM o GROUP BY 1),
     x AS (SELECT o.primary_product_id, i.product_id AS cross_product_id, count(DISTINCT o.order_id) AS cross_orders
           FROM o JOIN order_items i ON i.order_id = o.order_id AND i.is_primary_item = 0 GROUP BY 1, 2)
SELECT x.primary_product_id, x.cross_product_id, p.primary_orders, x.cross_orders,
       CAST(x.cross_orders AS DOUBLE) / p.primary_orders AS cross_sell_rate
FROM x JOIN p ON p.primary_product_id = x.primary_product_id
"""


def order_facts(shop: ShopTables) -> DataFrame:
    """One wide row per order (all times) with its item rows, refunds and net revenue.

    Columns: order_id, created_at, website_session_id, user_id, primary_product_id, items_purchased,
    price_usd, cogs_usd, item_rows, refunded_items, refund_usd, net_revenue_usd, items_match.
    """
    cols = ["created_at", SESSION_ID, "user_id", "primary_product_id", "items_purchased", "price_usd", "cogs_usd"]
    orders = distinct_by(shop.orders, ORDER_ID, cols)
    items = distinct_by(shop.items, ITEM_ID, [ORDER_ID]).join(_refunds_per_item(shop.refunds), ITEM_ID, "left")
    per_order = items.groupBy(ORDER_ID).agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.count_if(F.col("refund_rows").isNotNull()).alias("refunded_items"),
        F.sum("refund_usd").cast(MONEY_SUM).alias("refund_usd"),
    )
    joined = orders.join(per_order, ORDER_ID, "left")
    refund = F.coalesce(F.col("refund_usd"), F.lit(0).cast(MONEY_SUM))
    item_rows = F.coalesce(F.col("item_rows"), F.lit(0).cast("bigint"))
    return joined.select(
        ORDER_ID,
        *cols,
        item_rows.alias("item_rows"),
        F.coalesce(F.col("refunded_items"), F.lit(0).cast("bigint")).alias("refunded_items"),
        refund.alias("refund_usd"),
        (F.col("price_usd") - refund).alias("net_revenue_usd"),
        (item_rows == F.col("items_purchased")).alias("items_match"),
    )


ORDER_FACTS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     r AS (SELECT order_item_id, sum(refund_amount_usd) AS amt
           FROM (SELECT DISTINCT * FROM order_item_refunds) GROUP BY 1),
     i AS (SELECT i.order_id, count(*) AS item_rows, count(r.order_item_id) AS refunded_items,
                  sum(r.amt) AS amt
           FROM order_items i LEFT JOIN r ON r.order_item_id = i.order_item_id GROUP BY 1)
SELECT o.order_id, o.created_at, o.website_session_id, o.user_id, o.primary_product_id, o.items_purchased,
       o.price_usd, o.cogs_usd, coalesce(i.item_rows, 0) AS item_rows,
       coalesce(i.refunded_items, 0) AS refunded_items,
       CAST(coalesce(i.amt, 0) AS DECIMAL(22, 2)) AS refund_usd,
       CAST(o.price_usd - coalesce(i.amt, 0) AS DECIMAL(23, 2)) AS net_revenue_usd,
       coalesce(i.item_rows, 0) = o.items_purchased AS items_match
FROM o LEFT JOIN i ON i.order_id = o.order_id
"""


def top_customers_by_revenue(shop: ShopTables, top: int = 100) -> DataFrame:
    """The ``top`` users by total spend (ties: smaller user id first), with rank, orders and spend.

    Uses a distributed top-k (each partition keeps its best ``top`` rows), so no task ever sees more
    than ``top`` rows per partition. Columns: spend_rank, user_id, orders, revenue_usd.
    """
    orders = distinct_by(shop.orders, ORDER_ID, ["user_id", "price_usd"])
    per_user = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price_usd").cast(MONEY_SUM).alias("revenue_usd")
    )
    best = per_user.orderBy(F.col("revenue_usd").desc(), F.col("user_id").asc()).limit(top)
    # Ranks are assigned over the ``top`` rows only.
    rank = F.row_number().over(Window.orderBy(F.col("revenue_usd").desc(), F.col("user_id").asc()))
    return best.select(rank.alias("spend_rank"), "user_id", "orders", "revenue_usd").orderBy("spend_rank")


TOP_CUSTOMERS_BY_REVENUE_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, price_usd FROM shop_orders),
     u AS (SELECT user_id, count(*) AS orders, CAST(sum(price_usd) AS DECIMAL(22, 2)) AS revenue_usd
           FROM o GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue_usd DESC, user_id) AS INTEGER) AS spend_rank,
       user_id, orders, revenue_usd
FROM u ORDER BY spend_rank LIMIT 100
"""


def revenue_by_channel_quarter(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Per (year, quarter, channel group): visits, orders, revenue and revenue per visit.

    Columns: yr, qtr, channel_group, sessions, orders, revenue_usd, revenue_per_session.
    """
    vo = visits_with_orders(shop.sessions, shop.orders, period, ["created_at", "utm_source", "utm_campaign", "http_referer"])
    return (
        vo.groupBy(
            year_of("created_at").alias("yr"), quarter_of("created_at").alias("qtr"), ch.channel_group().alias("channel_group")
        )
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("orders").alias("orders"),
            F.sum("revenue_usd").cast(MONEY_SUM).alias("revenue_usd"),
        )
        .withColumn("revenue_per_session", ratio("revenue_usd", "sessions"))
        .orderBy("yr", "qtr", "channel_group")
    )


REVENUE_BY_CHANNEL_QUARTER_SQL = """
WITH v AS (SELECT DISTINCT website_session_id, created_at,
                  CASE WHEN utm_source IS NULL AND http_referer IN ('https://www.gsearch.com', 'https://www.bsearch.com')
                            THEN 'organic_search'
                       WHEN lower(utm_campaign) = 'nonbrand' THEN 'paid_nonbrand'
                       WHEN lower(utm_campaign) = 'brand' THEN 'paid_brand'
                       WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in'
                       WHEN lower(utm_source) = 'socialbook' THEN 'paid_social' END AS channel_group
           FROM website_sessions WHERE created_at IS NOT NULL AND year(created_at) <> 2015),
     o AS (SELECT DISTINCT order_id, website_session_id, price_usd FROM shop_orders)
SELECT year(v.created_at) AS yr, quarter(v.created_at) AS qtr, v.channel_group,
       count(DISTINCT v.website_session_id) AS sessions, count(DISTINCT o.order_id) AS orders,
       CAST(coalesce(sum(o.price_usd), 0) AS DECIMAL(22, 2)) AS revenue_usd,
       CAST(coalesce(sum(o.price_usd), 0) AS DOUBLE) / count(DISTINCT v.website_session_id) AS revenue_per_session
FROM v LEFT JOIN o ON o.website_session_id = v.website_session_id
GROUP BY 1, 2, 3
"""


def refund_lag_days(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Per product and (year, quarter) of the sale: items sold, items refunded, and how many calendar
    days after the sale the first refund of an item came (median, 90th percentile, longest).

    Shows how long refund exposure lasts after a sale. Percentiles are nearest-rank: the smallest lag
    that at least that share of the refunded items (those with a known refund time) do not exceed.
    Refunds come within weeks, so lags take few values: items are counted per (product, quarter, lag)
    with map-side partial aggregation and the percentiles are read off that small histogram, so the
    lags of a group are never gathered into one task.
    Columns: product_id, yr, qtr, items_sold, refunded_items, refund_rate (× 100),
    median_lag_days, p90_lag_days, max_lag_days.
    """
    items = distinct_by(keep_period(shop.items, period), ITEM_ID, ["created_at", "product_id"])
    refunds = distinct_by(shop.refunds, "order_item_refund_id", [ITEM_ID, F.col("created_at").alias("refunded_at")])
    first_refund = refunds.groupBy(ITEM_ID).agg(F.min("refunded_at").alias("refunded_at"), F.lit(True).alias("_refunded"))
    lag = F.datediff(F.to_date("refunded_at"), F.to_date("created_at"))
    group = ["product_id", "yr", "qtr"]
    hist = (
        items.join(first_refund, ITEM_ID, "left")
        .groupBy("product_id", year_of("created_at").alias("yr"), quarter_of("created_at").alias("qtr"), lag.alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_refunded").isNotNull()).alias("_refunded"))
    )
    timed = F.when(F.col("lag_days").isNotNull(), F.col("_n")).otherwise(F.lit(0))
    w = Window.partitionBy(*group).orderBy("lag_days")
    hist = hist.withColumns(
        {
            "_cum": F.sum(timed).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "_timed": F.sum(timed).over(Window.partitionBy(*group)),
        }
    )

    def nearest_rank(num: int, den: int):
        # Smallest lag whose running count reaches ceil(timed * num / den), in integer arithmetic.
        need = F.floor((F.col("_timed") * num + (den - 1)) / den)
        return F.min(F.when(F.col("lag_days").isNotNull() & (F.col("_cum") >= need), F.col("lag_days")))

    agg = hist.groupBy(*group).agg(
        F.sum("_n").alias("items_sold"),
        F.sum("_refunded").alias("refunded_items"),
        nearest_rank(1, 2).alias("median_lag_days"),
        nearest_rank(9, 10).alias("p90_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
    )
    return agg.select(
        *group,
        "items_sold",
        "refunded_items",
        percent("refunded_items", "items_sold").alias("refund_rate"),
        "median_lag_days",
        "p90_lag_days",
        "max_lag_days",
    ).orderBy(*group)


REFUND_LAG_DAYS_SQL = """
WITH i AS (SELECT DISTINCT order_item_id, created_at, product_id FROM order_items
           WHERE created_at IS NOT NULL AND year(created_at) <> 2015),
     r AS (SELECT order_item_id, min(created_at) AS refunded_at FROM order_item_refunds GROUP BY 1),
     l AS (SELECT i.product_id, year(i.created_at) AS yr, quarter(i.created_at) AS qtr, i.order_item_id,
                  r.order_item_id IS NOT NULL AS refunded,
                  date_diff('day', CAST(i.created_at AS DATE), CAST(r.refunded_at AS DATE)) AS lag
           FROM i LEFT JOIN r ON r.order_item_id = i.order_item_id),
     g AS (SELECT product_id, yr, qtr, count(*) AS items_sold, count(*) FILTER (WHERE refunded) AS refunded_items
           FROM l GROUP BY 1, 2, 3),
     k AS (SELECT product_id, yr, qtr, lag,
                  row_number() OVER (PARTITION BY product_id, yr, qtr ORDER BY lag) AS rn,
                  count(*) OVER (PARTITION BY product_id, yr, qtr) AS timed
           FROM l WHERE lag IS NOT NULL),
     s AS (SELECT product_id, yr, qtr, min(lag) FILTER (WHERE rn >= (timed + 1) // 2) AS median_lag_days,
                  min(lag) FILTER (WHERE rn >= (9 * timed + 9) // 10) AS p90_lag_days, max(lag) AS max_lag_days
           FROM k GROUP BY 1, 2, 3)
SELECT g.product_id, g.yr, g.qtr, g.items_sold, g.refunded_items,
       CAST(g.refunded_items AS DOUBLE) / g.items_sold * 100 AS refund_rate,
       s.median_lag_days, s.p90_lag_days, s.max_lag_days
FROM g LEFT JOIN s ON s.product_id IS NOT DISTINCT FROM g.product_id AND s.yr = g.yr AND s.qtr = g.qtr
"""


def order_basket_size_by_channel(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Per (year, quarter) of the order and channel group of its visit: orders, items bought, items per
    order, and orders with two or more items (count and share × 100), to follow cross-selling by channel.

    Orders are summed per visit before the visit's channel is joined, so the join pairs unique keys.
    Orders of unknown visits are left out.
    Columns: yr, qtr, channel_group, orders, items, items_per_order, multi_item_orders, multi_item_rate.
    """
    o = distinct_by(keep_period(shop.orders, period), ORDER_ID, [SESSION_ID, "created_at", "items_purchased"])
    per_visit = o.groupBy(SESSION_ID, year_of("created_at").alias("yr"), quarter_of("created_at").alias("qtr")).agg(
        F.count(F.lit(1)).alias("_o"),
        F.sum("items_purchased").alias("_i"),
        F.count_if(F.col("items_purchased") >= 2).alias("_m"),
    )
    v = visits(shop.sessions, None, [ch.channel_group().alias("channel_group")])
    agg = (
        per_visit.join(v, SESSION_ID, "inner")
        .groupBy("yr", "qtr", "channel_group")
        .agg(F.sum("_o").alias("orders"), F.sum("_i").alias("items"), F.sum("_m").alias("multi_item_orders"))
    )
    return agg.select(
        "yr",
        "qtr",
        "channel_group",
        "orders",
        "items",
        ratio("items", "orders").alias("items_per_order"),
        "multi_item_orders",
        percent("multi_item_orders", "orders").alias("multi_item_rate"),
    ).orderBy("yr", "qtr", "channel_group")


ORDER_BASKET_SIZE_BY_CHANNEL_SQL = """
WITH o AS (SELECT DISTINCT order_id, website_session_id, created_at, items_purchased FROM shop_orders
           WHERE created_at IS NOT NULL AND year(created_at) <> 2015),
     v AS (SELECT DISTINCT website_session_id,
                  CASE WHEN utm_source IS NULL AND http_referer IN ('https://www.gsearch.com', 'https://www.bsearch.com')
                            THEN 'organic_search'
                       WHEN lower(utm_campaign) = 'nonbrand' THEN 'paid_nonbrand'
                       WHEN lower(utm_campaign) = 'brand' THEN 'paid_brand'
                       WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in'
                       WHEN lower(utm_source) = 'socialbook' THEN 'paid_social' END AS channel_group
           FROM website_sessions)
SELECT year(o.created_at) AS yr, quarter(o.created_at) AS qtr, v.channel_group, count(*) AS orders,
       sum(o.items_purchased) AS items, CAST(sum(o.items_purchased) AS DOUBLE) / count(*) AS items_per_order,
       count(*) FILTER (WHERE o.items_purchased >= 2) AS multi_item_orders,
       CAST(count(*) FILTER (WHERE o.items_purchased >= 2) AS DOUBLE) / count(*) * 100 AS multi_item_rate
FROM o JOIN v ON v.website_session_id = o.website_session_id
GROUP BY 1, 2, 3
"""


def product_launch_months(shop: ShopTables, months_before: int = 3, months_after: int = 3) -> DataFrame:
    """Traffic and orders in the calendar months around each product launch, to read a launch's effect
    on conversion and how fast the new product takes a share of orders.

    Months run from ``months_before`` before to ``months_after`` after the launch month (0). Visits and
    their orders count in the month of the visit, over all years (launches near the end of the data
    need the months after them). Visit-level figures are reduced to one row per month and product
    before they meet the product list, which is expanded to one row per (product, month) and joined
    on the month, so nothing larger than a monthly summary is ever paired.
    ``product_orders`` are orders whose primary (first) product is the launched one, so a product sold
    mostly as a cross-sold second item shows a small share here.
    Columns: product_id, product_name, months_from_launch, month, sessions, orders, conv_rate,
    revenue_per_session, product_orders, product_order_share (fractions).
    """
    v = visits(shop.sessions, ALL_TIMES, [month_start("created_at").alias("month")])
    o = distinct_by(shop.orders, ORDER_ID, [SESSION_ID, "primary_product_id", "price_usd"])
    per_visit_product = o.groupBy(SESSION_ID, "primary_product_id").agg(
        F.count(F.lit(1)).alias("_o"), F.sum("price_usd").alias("_r")
    )
    by_month_product = (
        per_visit_product.join(v, SESSION_ID, "inner")
        .groupBy("month", F.col("primary_product_id").alias("product_id"))
        .agg(F.sum("_o").alias("product_orders"))
    )
    by_month = (
        visits_with_orders(shop.sessions, shop.orders, ALL_TIMES, [month_start("created_at").alias("month")])
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("orders").alias("orders"),
            F.sum("revenue_usd").cast(MONEY_SUM).alias("_revenue"),
        )
    )
    launches = distinct_by(shop.products, "product_id", ["product_name", month_start("created_at").alias("_launch")]).where(
        F.col("_launch").isNotNull()
    )
    offsets = F.sequence(F.lit(-int(months_before)), F.lit(int(months_after)))
    around = launches.select(
        "product_id", "product_name", F.explode(offsets).alias("months_from_launch"), "_launch"
    ).select("product_id", "product_name", "months_from_launch", F.add_months("_launch", F.col("months_from_launch")).alias("month"))
    joined = around.join(by_month, "month", "inner").join(by_month_product, ["month", "product_id"], "left")
    product_orders = F.coalesce(F.col("product_orders"), F.lit(0).cast("bigint"))
    return joined.select(
        "product_id",
        "product_name",
        "months_from_launch",
        "month",
        "sessions",
        "orders",
        ratio("orders", "sessions").alias("conv_rate"),
        ratio("_revenue", "sessions").alias("revenue_per_session"),
        product_orders.alias("product_orders"),
        ratio(product_orders, "orders").alias("product_order_share"),
    ).orderBy("product_id", "months_from_launch")


PRODUCT_LAUNCH_MONTHS_SQL = """
WITH v AS (SELECT DISTINCT website_session_id, date_trunc('month', created_at)::DATE AS month
           FROM website_sessions WHERE created_at IS NOT NULL),
     o AS (SELECT DISTINCT order_id, website_session_id, primary_product_id, price_usd FROM shop_orders),
     m AS (SELECT v.month, count(DISTINCT v.website_session_id) AS sessions, count(o.order_id) AS orders,
                  coalesce(sum(o.price_usd), 0) AS revenue
           FROM v LEFT JOIN o ON o.website_session_id = v.website_session_id GROUP BY 1),
     mp AS (SELECT v.month, o.primary_product_id AS product_id, count(*) AS product_orders
            FROM o JOIN v ON v.website_session_id = o.website_session_id GROUP BY 1, 2),
     p AS (SELECT DISTINCT product_id, product_name, date_trunc('month', created_at)::DATE AS launch
           FROM products WHERE created_at IS NOT NULL),
     a AS (SELECT p.product_id, p.product_name, k AS months_from_launch,
                  (p.launch + to_months(k))::DATE AS month
           FROM p, range(-3, 4) r(k))
SELECT a.product_id, a.product_name, CAST(a.months_from_launch AS INTEGER) AS months_from_launch, a.month,
       m.sessions, m.orders, CAST(m.orders AS DOUBLE) / m.sessions AS conv_rate,
       CAST(m.revenue AS DOUBLE) / m.sessions AS revenue_per_session,
       coalesce(mp.product_orders, 0) AS product_orders,
       CAST(coalesce(mp.product_orders, 0) AS DOUBLE) / nullif(m.orders, 0) AS product_order_share
FROM a JOIN m ON m.month = a.month
LEFT JOIN mp ON mp.month = a.month AND mp.product_id = a.product_id
"""


def monthly_contribution_statement(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """What each month earned after cost of goods, refunds and ad spend.

    Columns: month_start, revenue_usd, cogs_usd, refunds_usd, ad_spend_usd, contribution_usd, contribution_rate (of the
    revenue; null without revenue). Every amount belongs to the month it was booked in, so a refund counts when it was
    paid. A month has a row if any of the tables does.
    """
    amounts = {"price_usd": "revenue_usd", "cogs_usd": "cogs_usd", "refund_amount_usd": "refunds_usd", "spend_usd": "ad_spend_usd"}

    def booked(table: DataFrame, key: str, *columns: str) -> DataFrame:
        rows = distinct_by(keep_period(table, period), key, ["created_at", *columns])
        month = month_start("created_at").alias("month_start")
        return rows.groupBy(month).agg(*[F.sum(c if c in columns else F.lit(0)).cast(MONEY_SUM).alias(name) for c, name in amounts.items()])

    # Each table adds up by itself first, so what meets here is one row per month.
    months = (
        booked(shop.orders, "order_id", "price_usd", "cogs_usd")
        .unionByName(booked(shop.refunds, "order_item_refund_id", "refund_amount_usd"))
        .unionByName(booked(shop.ad_spend, "ad_spend_id", "spend_usd"))
        .groupBy("month_start")
        .agg(*[F.sum(name).cast(MONEY_SUM).alias(name) for name in amounts.values()])
    )
    left = F.col("revenue_usd") - F.col("cogs_usd") - F.col("refunds_usd") - F.col("ad_spend_usd")
    months = months.withColumn("contribution_usd", left.cast("decimal(25,2)"))
    return months.withColumn("contribution_rate", ratio("contribution_usd", "revenue_usd")).orderBy("month_start")


MONTHLY_CONTRIBUTION_STATEMENT_SQL = """
WITH b AS (SELECT created_at, price_usd AS r, cogs_usd AS c, 0 AS f, 0 AS a
           FROM (SELECT DISTINCT order_id, created_at, price_usd, cogs_usd FROM shop_orders)
           UNION ALL SELECT created_at, 0, 0, refund_amount_usd, 0
           FROM (SELECT DISTINCT order_item_refund_id, created_at, refund_amount_usd FROM order_item_refunds)
           UNION ALL SELECT created_at, 0, 0, 0, spend_usd
           FROM (SELECT DISTINCT ad_spend_id, created_at, spend_usd FROM ad_spend))
SELECT date_trunc('month', created_at)::DATE AS month_start, sum(r)::DECIMAL(22, 2) AS revenue_usd,
       sum(c)::DECIMAL(22, 2) AS cogs_usd, sum(f)::DECIMAL(22, 2) AS refunds_usd, sum(a)::DECIMAL(22, 2) AS ad_spend_usd,
       sum(r - c - f - a)::DECIMAL(25, 2) AS contribution_usd,
       sum(r - c - f - a)::DOUBLE / nullif(sum(r), 0)::DOUBLE AS contribution_rate
FROM b WHERE year(created_at) <> 2015 GROUP BY 1
"""


def launch_cross_sell_matrix(shop: ShopTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Per quarter since items were first cross-sold: how often orders of each primary product carry each other one.

    Columns: yr, qtr, primary_product_id, cross_product_id, primary_orders, cross_orders, cross_sell_rate. Pairs that
    were never sold have a row with 0. Without any cross-sold item there are no rows.
    """
    added = shop.items.where("is_primary_item = 0")
    launch = added.agg(F.min("created_at").alias("launch"))  # one row
    since = distinct_by(keep_period(shop.orders, period), "order_id", ["created_at", "primary_product_id"])
    since = since.join(F.broadcast(launch), F.col("created_at") >= F.col("launch"))
    quarter = [year_of("created_at").alias("yr"), quarter_of("created_at").alias("qtr")]
    since = since.select("order_id", *quarter, "primary_product_id")
    keys = ["yr", "qtr", "primary_product_id"]
    bought = since.join(added.select("order_id", F.col("product_id").alias("cross_product_id")).distinct(), "order_id")
    bought = bought.groupBy(*keys, "cross_product_id").agg(F.count("*").alias("_bought"))
    # Quarters and products are few; only their totals meet every product.
    others = shop.products.select(F.col("product_id").alias("cross_product_id")).distinct()
    pairs = since.groupBy(*keys).agg(F.count("*").alias("primary_orders")).crossJoin(others)
    found = pairs.where("cross_product_id != primary_product_id").join(bought, [*keys, "cross_product_id"], "left")
    found = found.withColumn("cross_orders", F.coalesce("_bought", F.lit(0))).drop("_bought")
    return found.withColumn("cross_sell_rate", ratio("cross_orders", "primary_orders"))


LAUNCH_CROSS_SELL_MATRIX_SQL = """
WITH l AS (SELECT min(created_at) AS launch FROM order_items WHERE is_primary_item = 0),
     o AS (SELECT DISTINCT order_id, year(created_at)::INTEGER AS yr, quarter(created_at)::INTEGER AS qtr, primary_product_id
           FROM shop_orders, l WHERE created_at >= launch AND year(created_at) <> 2015)
SELECT yr, qtr, primary_product_id, p.product_id AS cross_product_id, count(*) AS primary_orders,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id AND i.is_primary_item = 0
                                                                    AND i.product_id = p.product_id)) AS cross_orders,
       cross_orders / primary_orders AS cross_sell_rate
FROM o JOIN (SELECT DISTINCT product_id FROM products) p ON p.product_id <> o.primary_product_id GROUP BY 1, 2, 3, 4
"""
