"""Loaders and the visits upsert on small dirty inputs built here (all rows are made up)."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from vitrine.sources import loaders, upserts
from vitrine.tables import ITEMS, ORDERS, REFUNDS, SCHEMAS, SESSIONS

T = dt.datetime(2013, 5, 1, 10, 0)
G = "https://www.gsearch.com"


def _sessions(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS[SESSIONS])


def test_load_sessions_rules(spark):
    rows = [
        (1, T, 10, 0, "GSearch", "NonBrand", "G_Ad_1", "Desktop", G),  # good, lower-cased
        (1, T, 10, 0, "GSearch", "NonBrand", "G_Ad_1", "Desktop", G),  # exact copy
        (2, T, 11, 0, None, None, None, "mobile", None),  # good, direct
        (3, T, 12, 2, None, None, None, "mobile", None),  # bad flag
        (4, None, 13, 0, None, None, None, "mobile", None),  # no time
        (5, T, 14, 0, None, None, None, "tablet", None),  # unknown device
        (6, T, 15, 0, "bsearch", "brand", None, "mobile", None),  # two versions of one id
        (6, T, 15, 1, "bsearch", "brand", None, "mobile", None),
        (7, T, 16, 0, None, None, None, "mobile", " https://www.Gsearch.com "),  # referrer kept exactly
    ]
    out = tempfile.mkdtemp(prefix="run-load-")
    res = loaders.load_sessions(_sessions(spark, rows), out + "/sessions")
    clean = {r.website_session_id: r for r in res.clean.collect()}
    assert sorted(clean) == [1, 2, 7]
    assert (clean[1].utm_source, clean[1].utm_campaign, clean[1].utm_content, clean[1].device_type) == (
        "gsearch",
        "nonbrand",
        "g_ad_1",
        "desktop",
    )
    assert clean[7].http_referer == " https://www.Gsearch.com "
    reasons = {(r.website_session_id, r.reason) for r in res.quarantine.collect()}
    assert (3, "bad_is_repeat_session") in reasons
    assert (4, "null_created_at") in reasons
    assert (5, "bad_device_type") in reasons
    assert {r for r in reasons if r[0] == 6} == {(6, "conflicting_rows")}
    # A rerun on the same input gives the same table.
    again = loaders.load_sessions(_sessions(spark, rows), out + "/again").clean
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, res.clean.collect()))


def test_load_orders_and_refunds(spark):
    d = Decimal
    orders = spark.createDataFrame(
        [
            (1, T, 100, 10, 1, 1, d("49.99"), d("19.49")),
            (2, T, 101, 11, 1, 2, d("99.98"), d("38.98")),  # one item row only: mismatch
            (3, T, 102, 12, 1, 1, d("10.00"), d("12.00")),  # cost above price
            (4, T, 103, 13, 1, 1, d("-1.00"), d("0.00")),  # negative price
        ],
        SCHEMAS[ORDERS],
    )
    items = spark.createDataFrame(
        [(11, T, 1, 1, 1, d("49.99"), d("19.49")), (21, T, 2, 1, 1, d("49.99"), d("19.49"))], SCHEMAS[ITEMS]
    )
    out = tempfile.mkdtemp(prefix="run-load-")
    res = loaders.load_orders(orders, items, out + "/orders")
    assert sorted(r.order_id for r in res.clean.collect()) == [1, 2]
    assert [r.order_id for r in res.reports["mismatch"].collect()] == [2]

    later = T + dt.timedelta(days=3)
    refunds = spark.createDataFrame(
        [
            (1, later, 11, 1, d("30.00")),
            (2, later, 11, 1, d("30.00")),  # second instalment: item over-refunded
            (3, later, 99, 1, d("5.00")),  # unknown item
            (4, later, 21, 1, d("5.00")),  # order id is not the item's
            (5, T - dt.timedelta(days=1), 21, 2, d("5.00")),  # before the sale
            (6, later, 21, 2, d("0.00")),  # nothing paid back
            (7, later, 21, 2, d("20.00")),
        ],
        SCHEMAS[REFUNDS],
    )
    res = loaders.load_refunds(refunds, items, out + "/refunds")
    clean = {r.order_item_refund_id: r.over_refunded for r in res.clean.collect()}
    assert clean == {1: True, 2: True, 7: False}
    reasons = dict((r.order_item_refund_id, r.reason) for r in res.quarantine.collect())
    assert reasons == {3: "unknown_item", 4: "order_mismatch", 5: "before_sale", 6: "amount_not_positive"}


def test_rows_of_small_keys_are_checked_in_one_shuffle(spark):
    rows = [
        (1, T, 10, 0, "gsearch", None, None, "mobile", G),  # three copies
        (1, T, 10, 0, "gsearch", None, None, "mobile", G),
        (1, T, 10, 0, "gsearch", None, None, "mobile", G),
        (2, T, 11, 0, None, None, None, "mobile", None),  # two versions, one of them twice
        (2, T, 11, 1, None, None, None, "mobile", None),
        (2, T, 11, 0, None, None, None, "mobile", None),
        (3, None, 12, 0, None, None, None, "desktop", None),
        (None, T, 13, 0, None, None, None, "desktop", None),  # no id, two versions
        (None, None, None, None, None, None, None, None, None),
        (None, None, None, None, None, None, None, None, None),
    ]
    raw = _sessions(spark, rows)
    for keys in ("website_session_id", ["website_session_id", "created_at"]):
        joined = loaders.checked_rows(raw, keys, loaders.session_rules())
        near = loaders.checked_rows(raw, keys, loaders.session_rules(), few_per_key=True)
        assert sorted(map(repr, near.collect())) == sorted(map(repr, joined.collect()))
        assert near.count() == 6
        near = loaders.checked_rows(raw, keys, loaders.session_rules(), few_per_key=True)
        assert near._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_upsert_batches_resume_and_rerun(spark):
    def day(n):
        return T + dt.timedelta(days=n)

    rows = [
        (1, day(0), 10, 0, "gsearch", "nonbrand", None, "desktop", G),
        (2, day(0), 11, 0, None, None, None, "mobile", None),
        (2, day(0), 11, 0, None, None, None, "mobile", None),  # copy within the batch
        (3, day(1), 12, 0, None, None, None, "tablet", None),  # bad device: set aside
        (1, day(2), 10, 0, "GSEARCH", "brand", None, "desktop", G),  # id 1 again, in a later batch
        (4, day(3), 13, 1, None, None, None, "mobile", None),
        (5, None, 14, 0, None, None, None, "mobile", None),  # no date: last batch, bad
    ]
    batches = _sessions(spark, rows).withColumn("batch_date", F.to_date("created_at"))
    table = tempfile.mkdtemp(prefix="run-upsert-") + "/visits"
    assert upserts.upsert_batches(spark, batches, "batch_date", table, stop_after_commits=2) == 2
    upserts.upsert_batches(spark, batches, "batch_date", table)
    first = {r.website_session_id: tuple(r) for r in upserts.read_visits_table(spark, table).collect()}
    assert sorted(first) == [1, 2, 4]
    assert first[1][5] == "brand"  # the later batch won
    # Re-applying the first day's batch after the later one changes nothing.
    upserts.upsert_batches(spark, batches.where(F.col("batch_date") == day(0).date()), "batch_date", table, rerun=True)
    again = {r.website_session_id: tuple(r) for r in upserts.read_visits_table(spark, table).collect()}
    assert again == first
    # Neither do the bad rows stand twice after a rerun of their batch.
    bad = sorted(r.website_session_id for r in upserts.read_quarantine(spark, table).collect())
    assert bad == [3, 5]
    upserts.upsert_batches(spark, batches.where(F.col("batch_date") == day(1).date()), "batch_date", table, rerun=True)
    assert sorted(r.website_session_id for r in upserts.read_quarantine(spark, table).collect()) == bad

    # Several batches in a commit give the same table, also after a stop that left a folder without a log entry.
    grouped = table + "-grouped"
    batches.write.parquet(f"{grouped}/data/00000001-stopped")
    assert upserts.upsert_batches(spark, batches, "batch_date", grouped, batches_per_commit=3) == 2
    assert {r.website_session_id: tuple(r) for r in upserts.read_visits_table(spark, grouped).collect()} == first
    upserts.compact_visits_table(spark, grouped)
    upserts.upsert_batches(spark, batches.where(F.col("batch_date") == day(0).date()), "batch_date", grouped, rerun=True)
    assert {r.website_session_id: tuple(r) for r in upserts.read_visits_table(spark, grouped).collect()} == first
    assert sorted(r.website_session_id for r in upserts.read_quarantine(spark, grouped).collect()) == bad
