"""Hand-checked answers on a seven-visit shop, covering the traps of the reports: visits of 2015
and without hits, a 23:59 to 00:01 return, a repeated product view, a user seen only as returning."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from vitrine.plans import advertising, commerce, content, loyalty
from vitrine.tables import ITEMS, ORDERS, PAGEVIEWS, REFUNDS, SCHEMAS, SESSIONS, ShopTables

G = "https://www.gsearch.com"
B = "https://www.bsearch.com"
S = "https://www.socialbook.com"


def _t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


SESSION_ROWS = [
    (1, _t("2012-03-05 09:10"), 10, 0, "gsearch", "nonbrand", "g_ad_1", "desktop", G),
    (2, _t("2012-03-05 09:40"), 11, 0, None, None, None, "mobile", None),
    (3, _t("2012-03-12 09:05"), 10, 1, None, None, None, "desktop", G),
    (4, _t("2012-06-01 23:59"), 12, 0, "bsearch", "brand", "b_ad_2", "mobile", B),
    (5, _t("2012-06-02 00:01"), 12, 1, None, None, None, "mobile", None),
    (6, _t("2014-12-31 23:00"), 13, 1, "socialbook", "pilot", "social_ad_1", "desktop", S),
    (7, _t("2015-01-01 00:00"), 11, 1, "GSearch", "nonbrand", "g_ad_1", "desktop", G),
    (1, _t("2012-03-05 09:10"), 10, 0, "gsearch", "nonbrand", "g_ad_1", "desktop", G),  # a copied row
]

_HITS = {
    1: ["/lander-2", "/products", "/the-original-mr-fuzzy", "/cart", "/the-forever-love-bear", "/cart", "/shipping"],
    2: ["/home"],
    3: ["/home", "/products"],
    4: ["/lander-2"],
    7: ["/lander-2"],
}


def _pageview_rows():
    starts = {r[0]: r[1] for r in SESSION_ROWS}
    rows, pid = [], 0
    for sid, urls in _HITS.items():
        for url in urls:
            pid += 1
            rows.append((pid, starts[sid], sid, url))
    return rows


ORDER_ROWS = [
    (100, _t("2012-03-05 09:30"), 1, 10, 1, 1, Decimal("49.99"), Decimal("19.49")),
    (101, _t("2012-03-12 09:20"), 3, 10, 1, 2, Decimal("99.98"), Decimal("38.98")),
]


@pytest.fixture(scope="module")
def shop(spark):
    return ShopTables.from_frames(
        spark,
        **{
            SESSIONS: spark.createDataFrame(SESSION_ROWS, SCHEMAS[SESSIONS]),
            PAGEVIEWS: spark.createDataFrame(_pageview_rows(), SCHEMAS[PAGEVIEWS]),
            ORDERS: spark.createDataFrame(ORDER_ROWS, SCHEMAS[ORDERS]),
        },
    )


def _set(df):
    return {tuple(r) for r in df.collect()}


def test_entry_pages_and_bounce(shop):
    assert _set(content.entry_pages(shop)) == {("/home", 2), ("/lander-2", 2)}
    assert _set(content.landing_bounce_rates(shop)) == {("/home", 2, 1, 50.0), ("/lander-2", 2, 1, 50.0)}


def test_return_gap_and_repeat_histogram(shop):
    (gap,) = loyalty.first_return_gap(shop).collect()
    assert (gap.avg_diff, gap.min_diff, gap.max_diff) == (4.0, 1, 7)
    assert _set(loyalty.repeat_visit_histogram(shop)) == {(0, 1), (1, 2)}


def test_lifetime_value(shop):
    (row,) = loyalty.customer_lifetime_value(shop).collect()
    assert row.avg_cltv == pytest.approx(349.93)
    (total,) = loyalty.customer_lifetime_value_total_spend(shop).collect()
    assert total.users == 1 and total.avg_cltv == pytest.approx(149.97 * 7 / 2)


def test_unit_economics(shop):
    got = {(r.yr, r.qtr): r for r in commerce.quarterly_unit_economics(shop).collect()}
    q1 = got[(2012, 1)]
    assert q1.session_to_order_conv_rate == pytest.approx(2 / 3)
    assert (q1.revenue_per_order, q1.revenue_per_session) == (pytest.approx(74.985), pytest.approx(49.99))
    assert (q1.margin_per_order, q1.margin_per_session) == (pytest.approx(45.75), pytest.approx(30.5))
    assert got[(2014, 4)].revenue_per_order is None


def test_top_pages_leave_out_2015(shop):
    pages = ["/lander-2", "/products", "/cart", "/home"]
    once = ["/the-original-mr-fuzzy", "/the-forever-love-bear", "/shipping"]
    assert _set(content.top_pages(shop)) == {(p, 2) for p in pages} | {(p, 1) for p in once}


def test_new_against_returning_visits(shop):
    assert _set(loyalty.channel_new_vs_repeat(shop)) == {
        ("paid_nonbrand", 1, 0),
        ("direct_type_in", 1, 1),
        ("organic_search", 0, 1),
        ("paid_brand", 1, 0),
        ("paid_social", 0, 1),
    }
    assert _set(loyalty.new_vs_repeat_value(shop)) == {(0, 3, 1 / 3, 49.99 / 3), (1, 3, 1 / 3, 99.98 / 3)}


def test_orders_are_credited_to_all_visits_before_them(shop):
    # User 10 ordered on the first visit, and again on the second one.
    found = {r.channel_group: (r.first_touch_usd, r.last_touch_usd, r.shared_usd) for r in advertising.order_channel_attribution(shop).collect()}
    assert found == {
        "paid_nonbrand": (Decimal("149.97"), Decimal("49.99"), pytest.approx(99.98)),
        "organic_search": (Decimal("0.00"), Decimal("99.98"), pytest.approx(49.99)),
    }


def test_users_who_may_still_return_are_not_lost(shop):
    curve = lambda *until: [tuple(r) for r in loyalty.return_visit_curve(shop, *until).orderBy("gap_days").collect()]
    assert curve() == [(1, 1, 3, pytest.approx(1 / 3)), (7, 1, 2, pytest.approx(2 / 3))]
    # User 12 came the day before and was watched for no day at all.
    assert curve(dt.datetime(2012, 6, 2)) == [(7, 1, 2, 0.5)]
    assert curve(dt.datetime(2012, 3, 8)) == []


def test_refund_rate_counts_an_item_once(spark):
    price, cost = Decimal("49.99"), Decimal("19.49")
    items = [(i, _t("2012-03-05 10:00"), 100 + i, product, 1, price, cost) for i, product in ((1, 1), (2, 1), (3, 2))]
    refunds = [(i, _t("2012-04-05 10:00"), 1, 101, Decimal("20.00")) for i in (1, 2)]  # one item, two payments
    frames = {ITEMS: spark.createDataFrame(items, SCHEMAS[ITEMS]), REFUNDS: spark.createDataFrame(refunds, SCHEMAS[REFUNDS])}
    found = commerce.quarterly_refund_rates(ShopTables.from_frames(spark, **frames))
    assert _set(found) == {(2012, 1, 2, 50.0, 1, 0.0, 0, None, 0, None)}
