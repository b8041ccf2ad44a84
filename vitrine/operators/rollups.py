"""Per-visit and per-order building blocks shared by the reports.

Every report reduces the big fact tables to one row per visit (or per order) *before* joining them,
so each join pairs unique keys and no hot key can pile up in a join task. Aggregations run with
map-side partial aggregation, which also collapses copied rows and hot keys before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.period import Period

SESSION_ID = "website_session_id"
PAGEVIEW_ID = "website_pageview_id"
ORDER_ID = "order_id"

# Money sums keep the exact decimal type of Spark's sum of decimal(12,2).
MONEY_SUM = "decimal(22,2)"

# What a visit's orders add up to.
ORDER_TOTALS = ("orders", "revenue_usd", "margin_usd")

# Metadata of a key column whose table holds each key once.
_DISTINCT = "distinct"


def keep_period(df: DataFrame, period: Period | None, ts: str = "created_at") -> DataFrame:
    """Rows of ``df`` whose ``ts`` the period keeps; all rows when ``period`` is None."""
    return df if period is None else df.where(period.keeps(ts))


def mark_distinct(df: DataFrame, key: str) -> DataFrame:
    """``df``, known to hold each ``key`` once: what follows does not look for copies again."""
    return df.withMetadata(key, {_DISTINCT: True})


def is_distinct(df: DataFrame, key: str) -> bool:
    """Whether ``df`` was marked as holding each ``key`` once. Its rows may have been filtered since, but not joined."""
    return _DISTINCT in df.schema[key].metadata


def distinct_by(
    df: DataFrame, key: str, cols: Sequence[str | Column] = (), together: Sequence[str] = ()
) -> DataFrame:
    """One row per ``key`` with ``cols``; rows equal in ``key`` are copies of one record.

    ``together`` names columns in which copies agree too. The rows are then shuffled by these instead of ``key`` and
    keep them, so a later step by the same columns needs no shuffle of its own.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in (*cols, *together)]
    if is_distinct(df, key):
        return df.select(F.col(key).alias(key, metadata={}), *cols)
    rows = df.select(F.col(key), *cols)
    if not together:
        return rows.dropDuplicates([key])
    # Copies are neighbours in the order of the key, in which a later step can read the rows as they lie.
    rest = [c for c in rows.columns if c not in (key, *together)]
    w = Window.partitionBy(*together).orderBy(key, *rest)
    first = F.lag(F.lit(True)).over(w).isNull() | ~F.lag(key).over(w).eqNullSafe(F.col(key))
    return rows.withColumn("_first", first).where("_first").drop("_first")


def count_records(df: DataFrame, key: str) -> Column:
    """The number of records of ``df``, which ``key`` identifies, in each group of an aggregation."""
    return F.count(key) if is_distinct(df, key) else F.count_distinct(key)


def visits(sessions: DataFrame, period: Period | None, cols: Sequence[str | Column] = ()) -> DataFrame:
    """Distinct visits in the period, with ``cols``."""
    return distinct_by(keep_period(sessions, period), SESSION_ID, cols)


def distinct_orders(orders: DataFrame, cols: Sequence[str] = ("website_session_id", "price_usd", "cogs_usd")) -> DataFrame:
    """One row per order id."""
    return distinct_by(orders, ORDER_ID, cols)


def orders_per_session(orders: DataFrame) -> DataFrame:
    """Per visit that placed orders: ``orders`` (distinct), ``revenue_usd``, ``margin_usd``."""
    o = distinct_orders(orders)
    return o.groupBy(SESSION_ID).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("price_usd").cast(MONEY_SUM).alias("revenue_usd"),
        F.sum(F.col("price_usd") - F.col("cogs_usd")).cast(MONEY_SUM).alias("margin_usd"),
    )


def visits_with_orders(
    sessions: DataFrame, orders: DataFrame, period: Period | None, cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Distinct visits in the period with ``cols`` and their order count, revenue and margin (0 if none).

    ``sessions`` may hold those three already; then ``orders`` is not read.
    """
    if set(ORDER_TOTALS) <= set(sessions.columns):
        return visits(sessions, period, [*cols, *ORDER_TOTALS])
    per = orders_per_session(orders)
    joined = visits(sessions, period, cols).join(per, SESSION_ID, "left")
    return joined.withColumns(
        {
            "orders": F.coalesce(F.col("orders"), F.lit(0).cast("bigint")),
            "revenue_usd": F.coalesce(F.col("revenue_usd"), F.lit(0).cast(MONEY_SUM)),
            "margin_usd": F.coalesce(F.col("margin_usd"), F.lit(0).cast(MONEY_SUM)),
        }
    )


def first_touch(pageviews: DataFrame, more: Mapping[str, Column] | None = None) -> DataFrame:
    """Per visit with hits: landing page and time (smallest hit id), exit page, id and time (largest),
    the number of distinct hits, and ``more`` aggregates by name. Spark leaves out what is not used."""
    more = more or {}
    first = F.min(F.struct(F.col(PAGEVIEW_ID), F.col("pageview_url"), F.col("created_at")))
    last = F.max(F.struct(F.col(PAGEVIEW_ID), F.col("pageview_url"), F.col("created_at")))
    agg = pageviews.groupBy(SESSION_ID).agg(
        first.alias("_first"),
        last.alias("_last"),
        count_records(pageviews, PAGEVIEW_ID).alias("hits"),
        *[value.alias(name) for name, value in more.items()],
    )
    return agg.select(
        SESSION_ID,
        F.col("_first.pageview_url").alias("landing_page"),
        F.col("_first.created_at").alias("first_hit_at"),
        F.col(f"_first.{PAGEVIEW_ID}").alias("first_hit_id"),
        F.col("_last.pageview_url").alias("exit_page"),
        F.col(f"_last.{PAGEVIEW_ID}").alias("last_hit_id"),
        F.col("_last.created_at").alias("last_hit_at"),
        "hits",
        *more,
    )


def first_hits(pageviews: DataFrame) -> DataFrame:
    """Per visit with hits: landing page, landing time and id of its first hit only (no hit count)."""
    first = F.min(F.struct(F.col(PAGEVIEW_ID), F.col("pageview_url"), F.col("created_at")))
    agg = pageviews.groupBy(SESSION_ID).agg(first.alias("_first"))
    return agg.select(
        SESSION_ID,
        F.col("_first.pageview_url").alias("landing_page"),
        F.col("_first.created_at").alias("first_hit_at"),
        F.col(f"_first.{PAGEVIEW_ID}").alias("first_hit_id"),
    )
