"""Approximate distinct counts and quantiles: sketch-based, one pass, cheap at any scale.

Distinct users are counted with HyperLogLog sketches (``hll_sketch_agg``): a sketch per group of at
most a few kilobytes whatever the number of users, merged map-side before the shuffle. Small groups
stay in the sketch's exact list/set modes, so days with few visitors are not over- or under-counted
by register collisions. ``percentile_approx`` keeps a bounded quantile summary. Neither needs the
distinct values of a group to meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import channels as ch
from vitrine.functions.calendar import month_start
from vitrine.functions.period import ALL_TIMES, ANALYSIS_PERIOD, Period
from vitrine.operators.rollups import SESSION_ID, count_records, keep_period
from vitrine.plans.loyalty import return_pairs
from vitrine.tables import ShopTables

# log2 of the number of sketch registers: 2^14 registers give a relative standard error of about
# 0.8 %, so a 5 % error is more than six standard errors away.
SKETCH_LG_K = 14

def _distinct_estimate(col: str, lg_k: int) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


# Quantile summary accuracy: rank error at most 1 / accuracy of the number of values.
QUANTILE_ACCURACY = 10_000


def approx_daily_unique_visitors(shop: ShopTables, period: Period = ALL_TIMES, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per day with visits: approximate distinct users and exact distinct visits.

    Columns: visit_date, approx_users, sessions.
    """
    s = keep_period(shop.sessions, period)
    return (
        s.groupBy(F.to_date("created_at").alias("visit_date"))
        .agg(
            _distinct_estimate("user_id", lg_k).alias("approx_users"),
            count_records(s, SESSION_ID).alias("sessions"),
        )
        .orderBy("visit_date")
    )


def approx_distinct_users_by_channel_month(
    shop: ShopTables, period: Period = ALL_TIMES, lg_k: int = SKETCH_LG_K
) -> DataFrame:
    """Approximate distinct visitors per (month, channel): gsearch, bsearch, organic, direct, other.

    Columns: month_start, channel, approx_users.
    """
    s = keep_period(shop.sessions, period)
    return (
        s.groupBy(month_start("created_at").alias("month_start"), ch.traffic_channel().alias("channel"))
        .agg(_distinct_estimate("user_id", lg_k).alias("approx_users"))
        .orderBy("month_start", "channel")
    )


def approx_return_gap_quantiles(
    shop: ShopTables, period: Period = ANALYSIS_PERIOD, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of first-to-next visit gaps, with the exact
    number of pairs. Columns: p50, p90, p99, pairs.
    """
    q = F.percentile_approx("gap", [0.5, 0.9, 0.99], accuracy)
    out = return_pairs(shop, period).agg(q.alias("_q"), F.count(F.lit(1)).alias("pairs"))
    return out.select(
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
        "pairs",
    )


# Exact counterparts, for checking the estimates.
EXACT_DAILY_UNIQUE_VISITORS_SQL = """
SELECT CAST(created_at AS DATE) AS visit_date, count(DISTINCT user_id) AS users,
       count(DISTINCT website_session_id) AS sessions
FROM website_sessions WHERE created_at IS NOT NULL GROUP BY 1
"""

EXACT_DISTINCT_USERS_BY_CHANNEL_MONTH_SQL = """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month_start,
       CASE WHEN lower(utm_source) = 'gsearch' THEN 'gsearch' WHEN lower(utm_source) = 'bsearch' THEN 'bsearch'
            WHEN utm_source IS NULL AND http_referer IS NOT NULL THEN 'organic'
            WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct' ELSE 'other' END AS channel,
       count(DISTINCT user_id) AS users
FROM website_sessions WHERE created_at IS NOT NULL GROUP BY 1, 2
"""
