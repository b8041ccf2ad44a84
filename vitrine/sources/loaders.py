"""Loaders: raw shop files in, one clean row per key out, bad rows set aside with a reason.

Common rules: rows repeated exactly count once; a key whose distinct rows differ is bad as a whole
(every version is set aside, none is guessed); bad rows never reach the clean table. Checks run as
column expressions, and the per-key version count is one aggregation joined back on the key, so a
key with many versions does not need its rows in one task.

Each loader checks its rows once and writes them as parquet below ``out_dir/rows``, parted into
``part=clean`` and ``part=quarantine``, and its reports beside them. It returns the tables as read back
from storage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.tables import ITEMS, ORDERS, PAGEVIEWS, REFUNDS, SCHEMAS, SESSIONS

REASONS = "reasons"
REASON = "reason"
CONFLICT = "conflicting_rows"


@dataclass
class LoadResult:
    clean: DataFrame
    quarantine: DataFrame
    reports: dict[str, DataFrame]


def _checks(rules: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names of the failed rules (empty when the row is good)."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())


def _null_checks(cols: Sequence[str]) -> list[tuple[str, Column]]:
    return [(f"null_{c}", F.col(c).isNull()) for c in cols]


def _versions_joined(raw: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct rows of ``raw`` with ``_versions``, how many of them share the key."""
    distinct = raw.distinct()
    versions = distinct.groupBy(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]).agg(
        F.count(F.lit(1)).alias("_versions")
    )
    cond = None
    for i, k in enumerate(keys):
        c = distinct[k].eqNullSafe(versions[f"_key{i}"])
        cond = c if cond is None else cond & c
    return distinct.join(versions, cond, "left").select(*[distinct[c] for c in raw.columns], F.col("_versions"))


def _versions_side_by_side(raw: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The same from one shuffle by key: sorted by every column, the copies of a row are neighbours."""
    ordered = Window.partitionBy(*keys).orderBy(*[c for c in raw.columns if c not in keys])
    follows = F.lag(F.lit(True)).over(ordered).isNotNull()
    copy = reduce(and_, [F.lag(c).over(ordered).eqNullSafe(F.col(c)) for c in raw.columns], follows)
    distinct = raw.withColumn("_copy", copy).where("not _copy").drop("_copy")
    return distinct.withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy(*keys)))


def checked_rows(
    raw: DataFrame, key: str | Sequence[str], rules: Sequence[tuple[str, Column]], few_per_key: bool = False
) -> DataFrame:
    """Distinct rows of ``raw`` with the ``reason`` why a row is bad, null for good ones (one per key).

    ``few_per_key`` says that no key has many rows, as an id within a daily batch: then all rows of a key go to one
    task, which saves shuffling every row a second time to join the number of versions.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = raw.columns
    checked = _versions_side_by_side(raw, keys) if few_per_key else _versions_joined(raw, keys)
    reasons = F.concat(
        _checks(rules), F.when(F.col("_versions") > 1, F.array(F.lit(CONFLICT))).otherwise(F.array().cast("array<string>"))
    )
    checked = checked.withColumn(REASONS, reasons)
    return checked.select(*cols, F.when(F.size(REASONS) > 0, F.array_join(REASONS, ",")).alias(REASON))


def _split(
    raw: DataFrame, key: str, rules: Sequence[tuple[str, Column]], out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Check ``raw`` and write it in two parts; the good rows and the bad ones with their reasons."""
    part = F.when(F.col(REASON).isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    checked = checked_rows(raw, key, rules).withColumn("part", part)
    checked.write.mode("errorifexists").partitionBy("part").parquet(f"{out_dir}/rows")
    rows = raw.sparkSession.read.schema(checked.schema).parquet(f"{out_dir}/rows")
    return rows.where("part = 'clean'").drop("part", REASON), rows.where("part = 'quarantine'").drop("part")


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def session_rules() -> list[tuple[str, Column]]:
    """Row checks of visits: ids, user and time present; flag 0/1; a known device."""
    return [
        *_null_checks(["website_session_id", "user_id", "created_at"]),
        ("bad_is_repeat_session", ~F.coalesce(F.col("is_repeat_session").isin(0, 1), F.lit(False))),
        ("bad_device_type", ~F.coalesce(F.lower(F.col("device_type")).isin("desktop", "mobile"), F.lit(False))),
    ]


def normalise_sessions(good: DataFrame) -> DataFrame:
    """Lower-case the UTM fields and the device; everything else is kept exactly."""
    return good.withColumns({c: F.lower(F.col(c)) for c in ("utm_source", "utm_campaign", "utm_content", "device_type")})


def load_sessions(raw: DataFrame, out_dir: str) -> LoadResult:
    """Clean visits: one row per website_session_id.

    Bad: null id, user or time; is_repeat_session not 0/1; device_type (lower-cased) not desktop or
    mobile. Good rows keep their values, with utm_source, utm_campaign, utm_content and device_type
    lower-cased; http_referer is kept exactly.
    """
    good, bad = _split(raw.select(*SCHEMAS[SESSIONS].fieldNames()), "website_session_id", session_rules(), out_dir)
    return LoadResult(normalise_sessions(good), bad, {})


def load_pageviews(raw: DataFrame, sessions: DataFrame, out_dir: str) -> LoadResult:
    """Clean hits: one row per website_pageview_id; bad when a column is null or the URL does not
    start with '/'. Hits of visits missing from ``sessions`` are kept and reported (``orphans``:
    hits per unknown visit id)."""
    cols = SCHEMAS[PAGEVIEWS].fieldNames()
    rules = [*_null_checks(cols), ("bad_url", ~F.coalesce(F.col("pageview_url").startswith("/"), F.lit(False)))]
    clean, bad = _split(raw.select(*cols), "website_pageview_id", rules, out_dir)
    known = sessions.select("website_session_id").where(F.col("website_session_id").isNotNull()).distinct()
    # Counted per visit first, so a visit with very many hits is one row in the join.
    hits = clean.groupBy("website_session_id").agg(F.count(F.lit(1)).alias("hits"))
    orphans = hits.join(known, "website_session_id", "left_anti")
    return LoadResult(clean, bad, {"orphans": _write(orphans, f"{out_dir}/orphans")})


def load_orders(raw: DataFrame, items: DataFrame, out_dir: str) -> LoadResult:
    """Clean orders: one row per order_id; bad when a column is null, a price or cost is negative,
    or the cost exceeds the price. Good orders whose item rows do not match (count against
    items_purchased, or item prices against price_usd) are kept and listed in ``mismatch``."""
    cols = SCHEMAS[ORDERS].fieldNames()
    rules = [
        *_null_checks(cols),
        ("negative_price", F.col("price_usd") < 0),
        ("negative_cogs", F.col("cogs_usd") < 0),
        ("cogs_above_price", F.col("cogs_usd") > F.col("price_usd")),
    ]
    clean, bad = _split(raw.select(*cols), "order_id", rules, out_dir)
    per_order = (
        items.select("order_item_id", "order_id", "price_usd")
        .dropDuplicates(["order_item_id"])
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("item_rows"), F.sum("price_usd").alias("item_price_usd"))
    )
    checked = clean.select("order_id", "items_purchased", "price_usd").join(per_order, "order_id", "left")
    item_rows = F.coalesce(F.col("item_rows"), F.lit(0).cast("bigint"))
    mismatch = checked.where(
        (item_rows != F.col("items_purchased")) | ~F.col("item_price_usd").eqNullSafe(F.col("price_usd"))
    ).select(
        "order_id",
        "items_purchased",
        item_rows.alias("item_rows"),
        "price_usd",
        F.col("item_price_usd").cast("decimal(22,2)").alias("item_price_usd"),
    )
    return LoadResult(clean, bad, {"mismatch": _write(mismatch, f"{out_dir}/mismatch")})


def load_refunds(raw: DataFrame, items: DataFrame, out_dir: str) -> LoadResult:
    """Clean refund payments: one row per order_item_refund_id, with ``over_refunded`` true when
    the item's good refunds together exceed its price.

    Bad: a null column, differing rows, an unknown item, an order id that is not the item's, an
    amount that is not positive, or a refund earlier than the sale.
    """
    cols = SCHEMAS[REFUNDS].fieldNames()
    known = items.select(
        "order_item_id",
        F.col("order_id").alias("_item_order_id"),
        F.col("created_at").alias("_sold_at"),
        F.col("price_usd").alias("_item_price"),
    ).dropDuplicates(["order_item_id"])
    r = raw.select(*cols).join(known, "order_item_id", "left").select(*cols, "_item_order_id", "_sold_at", "_item_price")
    rules = [
        *_null_checks(cols),
        ("unknown_item", F.col("_item_order_id").isNull() & F.col("order_item_id").isNotNull()),
        ("order_mismatch", F.col("_item_order_id").isNotNull() & (F.col("order_id") != F.col("_item_order_id"))),
        ("amount_not_positive", F.col("refund_amount_usd") <= 0),
        ("before_sale", F.col("created_at") < F.col("_sold_at")),
    ]
    good, bad = _split(r, "order_item_refund_id", rules, out_dir)
    per_item = good.groupBy("order_item_id").agg(F.sum("refund_amount_usd").alias("_refunded"))
    clean = good.join(per_item, "order_item_id", "left").select(
        *cols, (F.col("_refunded") > F.col("_item_price")).alias("over_refunded")
    )
    return LoadResult(
        _write(clean, f"{out_dir}/clean"), bad.drop("_item_order_id", "_sold_at", "_item_price"), {}
    )


# Clean tables as SQL over the raw tables, for checking the loaders.
LOAD_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM website_sessions),
     v AS (SELECT website_session_id, count(*) AS n FROM d GROUP BY 1)
SELECT d.website_session_id, d.created_at, d.user_id, d.is_repeat_session, lower(d.utm_source) AS utm_source,
       lower(d.utm_campaign) AS utm_campaign, lower(d.utm_content) AS utm_content,
       lower(d.device_type) AS device_type, d.http_referer
FROM d JOIN v ON v.website_session_id = d.website_session_id
WHERE v.n = 1 AND d.user_id IS NOT NULL AND d.created_at IS NOT NULL AND d.is_repeat_session IN (0, 1)
  AND lower(d.device_type) IN ('desktop', 'mobile')
"""

LOAD_PAGEVIEWS_SQL = """
WITH d AS (SELECT DISTINCT * FROM website_pageviews),
     v AS (SELECT website_pageview_id, count(*) AS n FROM d GROUP BY 1)
SELECT d.* FROM d JOIN v ON v.website_pageview_id = d.website_pageview_id
WHERE v.n = 1 AND d.created_at IS NOT NULL AND d.website_session_id IS NOT NULL
  AND d.pageview_url IS NOT NULL AND starts_with(d.pageview_url, '/')
"""

LOAD_ORDERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_orders),
     v AS (SELECT order_id, count(*) AS n FROM d GROUP BY 1)
SELECT d.* FROM d JOIN v ON v.order_id = d.order_id
WHERE v.n = 1 AND d.created_at IS NOT NULL AND d.website_session_id IS NOT NULL AND d.user_id IS NOT NULL
  AND d.primary_product_id IS NOT NULL AND d.items_purchased IS NOT NULL AND d.price_usd IS NOT NULL
  AND d.cogs_usd IS NOT NULL AND d.price_usd >= 0 AND d.cogs_usd >= 0 AND d.cogs_usd <= d.price_usd
"""

LOAD_REFUNDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_item_refunds),
     v AS (SELECT order_item_refund_id, count(*) AS n FROM d GROUP BY 1),
     g AS (SELECT d.* FROM d JOIN v ON v.order_item_refund_id = d.order_item_refund_id
           JOIN order_items i ON i.order_item_id = d.order_item_id
           WHERE v.n = 1 AND d.created_at IS NOT NULL AND d.order_id IS NOT NULL
             AND d.refund_amount_usd IS NOT NULL AND d.order_id = i.order_id AND d.refund_amount_usd > 0
             AND d.created_at >= i.created_at),
     t AS (SELECT order_item_id, sum(refund_amount_usd) AS total FROM g GROUP BY 1)
SELECT g.*, t.total > i.price_usd AS over_refunded
FROM g JOIN t ON t.order_item_id = g.order_item_id JOIN order_items i ON i.order_item_id = g.order_item_id
"""
