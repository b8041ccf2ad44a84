"""Data quality of the six shop tables: count each kind of dirt so a load can be accepted or held.

Every check is one aggregation over the raw rows; the report has one row per check, zero counts
included. :func:`enforce_limits` turns the report into a pass/fail decision.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.tables import ShopTables

CHECKS = (
    "sessions_null_created_at",
    "sessions_repeated_rows",
    "sessions_case_variants",
    "sessions_without_first_visit",
    "pageviews_repeated_rows",
    "pageviews_orphan_hits",
    "orders_repeated_rows",
    "orders_without_session",
    "orders_item_count_mismatch",
    "refunds_unknown_item",
    "items_refunded_twice",
)


class DataQualityError(RuntimeError):
    """Raised when a check fails more rows than its limit allows."""


def _one(name: str, value: F.Column, frame: DataFrame) -> DataFrame:
    return frame.agg(value.cast("bigint").alias("failing")).select(F.lit(name).alias("check_name"), "failing")


def _differs_from_lower(c: str) -> F.Column:
    return F.col(c).isNotNull() & (F.col(c) != F.lower(F.col(c)))


def _repeated(name: str, df: DataFrame) -> DataFrame:
    total = df.select(F.count(F.lit(1))).scalar()
    return _one(name, total - F.count(F.lit(1)), df.distinct())


def data_quality_report(shop: ShopTables) -> DataFrame:
    """One row per check: check_name, failing (the count of offending rows, orders, users or items)."""
    s, pv, o, i, r = shop.sessions, shop.pageviews, shop.orders, shop.items, shop.refunds
    session_ids = s.select("website_session_id").distinct()
    users = s.groupBy("user_id").agg(F.count_if(F.col("is_repeat_session") == 0).alias("_first"))
    orders = o.select("order_id", "website_session_id", "items_purchased").dropDuplicates(["order_id"])
    item_rows = i.groupBy("order_id").agg(F.count(F.lit(1)).alias("_rows"))
    refunds_per_item = r.groupBy("order_item_id").agg(F.count(F.lit(1)).alias("_n"))
    parts = [
        _one("sessions_null_created_at", F.count_if(F.col("created_at").isNull()), s),
        _repeated("sessions_repeated_rows", s),
        _one("sessions_case_variants", F.count_if(_differs_from_lower("utm_source") | _differs_from_lower("utm_campaign")), s),
        _one("sessions_without_first_visit", F.count_if(F.col("_first") == 0), users),
        _repeated("pageviews_repeated_rows", pv),
        _one(
            "pageviews_orphan_hits",
            F.count_distinct("website_pageview_id"),
            pv.join(session_ids, "website_session_id", "left_anti"),
        ),
        _repeated("orders_repeated_rows", o),
        _one("orders_without_session", F.count(F.lit(1)), orders.join(session_ids, "website_session_id", "left_anti")),
        _one(
            "orders_item_count_mismatch",
            F.count_if(F.coalesce(F.col("_rows"), F.lit(0)) != F.col("items_purchased")),
            orders.join(item_rows, "order_id", "left"),
        ),
        _one(
            "refunds_unknown_item",
            F.count(F.lit(1)),
            r.join(i.select("order_item_id").distinct(), "order_item_id", "left_anti"),
        ),
        _one("items_refunded_twice", F.count_if(F.col("_n") >= 2), refunds_per_item),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DATA_QUALITY_REPORT_SQL = """
SELECT 'sessions_null_created_at' AS check_name, count(*) FILTER (WHERE created_at IS NULL) AS failing
FROM website_sessions
UNION ALL SELECT 'sessions_repeated_rows', (SELECT count(*) FROM website_sessions)
                                           - (SELECT count(*) FROM (SELECT DISTINCT * FROM website_sessions))
UNION ALL SELECT 'sessions_case_variants', count(*) FILTER (WHERE utm_source <> lower(utm_source)
                                                           OR utm_campaign <> lower(utm_campaign))
FROM website_sessions
UNION ALL SELECT 'sessions_without_first_visit', count(*) FROM
    (SELECT user_id FROM website_sessions GROUP BY 1 HAVING count(*) FILTER (WHERE is_repeat_session = 0) = 0)
UNION ALL SELECT 'pageviews_repeated_rows', (SELECT count(*) FROM website_pageviews)
                                            - (SELECT count(*) FROM (SELECT DISTINCT * FROM website_pageviews))
UNION ALL SELECT 'pageviews_orphan_hits', count(DISTINCT website_pageview_id) FROM website_pageviews p
    WHERE NOT EXISTS (SELECT 1 FROM website_sessions s WHERE s.website_session_id = p.website_session_id)
UNION ALL SELECT 'orders_repeated_rows', (SELECT count(*) FROM shop_orders)
                                         - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders))
UNION ALL SELECT 'orders_without_session', count(DISTINCT order_id) FROM shop_orders o
    WHERE NOT EXISTS (SELECT 1 FROM website_sessions s WHERE s.website_session_id = o.website_session_id)
UNION ALL SELECT 'orders_item_count_mismatch', count(*) FROM
    (SELECT DISTINCT order_id, items_purchased FROM shop_orders) o
    LEFT JOIN (SELECT order_id, count(*) AS n FROM order_items GROUP BY 1) i ON i.order_id = o.order_id
    WHERE coalesce(i.n, 0) <> o.items_purchased
UNION ALL SELECT 'refunds_unknown_item', count(*) FROM order_item_refunds r
    WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_item_id = r.order_item_id)
UNION ALL SELECT 'items_refunded_twice', count(*) FROM
    (SELECT order_item_id FROM order_item_refunds GROUP BY 1 HAVING count(*) >= 2)
"""


def enforce_limits(report: DataFrame, limits: Mapping[str, int]) -> None:
    """Raise :class:`DataQualityError` naming every check whose count exceeds its limit.

    Checks without a limit never fail. The report has one row per check, so collecting it is safe.
    """
    over = [
        (r.check_name, r.failing, limits[r.check_name])
        for r in report.collect()
        if r.check_name in limits and r.failing > limits[r.check_name]
    ]
    if over:
        detail = ", ".join(f"{name}: {n} > {limit}" for name, n, limit in over)
        raise DataQualityError(f"data quality limits exceeded: {detail}")
