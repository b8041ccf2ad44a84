"""Ad spend, abandoned carts and landing page tests, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from compare import shop_of
from vitrine.plans import advertising, commerce, experiments
from vitrine.tables import AD_SPEND, ORDERS, PAGEVIEWS, REFUNDS, SESSIONS

MAY = dt.datetime(2014, 5, 1)


def visit(number: int, user: int, source=None, campaign=None, at: dt.datetime = MAY, device="desktop") -> tuple:
    return (number, at, user, 0, source, campaign, None, device, None)


def order(number: int, visit_id: int, user: int, price: str, at: dt.datetime = MAY) -> tuple:
    return (number, at, visit_id, user, 1, 1, Decimal(price), Decimal("1.00"))


def hit(number: int, visit_id: int, url: str, at: dt.datetime = MAY) -> tuple:
    return (number, at, visit_id, url)


def test_spend_and_visits_match_without_texts_too(spark):
    june = MAY + dt.timedelta(days=31)
    spend = lambda i, source, campaign, usd, at=MAY: (i, at, 7, source, campaign, "desktop", 10, Decimal(usd))
    shop = shop_of(
        spark,
        **{
            SESSIONS: [visit(1, 1, "gsearch", "nonbrand"), visit(1, 1, "gsearch", "nonbrand"), visit(2, 2, "GSearch", "NonBrand"),
                       visit(3, 3, "bsearch", None), visit(4, 4), visit(5, 5, "gsearch", "nonbrand", dt.datetime(2015, 1, 1))],
            ORDERS: [order(1, 1, 1, "30.00"), order(1, 1, 1, "30.00"), order(2, 4, 4, "99.00")],
            AD_SPEND: [spend(1, "gsearch", "nonbrand", "4.00"), spend(1, "gsearch", "nonbrand", "4.00"), spend(2, "gsearch", "nonbrand", "6.00"),
                       spend(3, "bsearch", None, "5.00"), spend(4, "gsearch", "brand", "1.00", june), spend(5, "gsearch", "brand", "9.00", dt.datetime(2015, 1, 1))],
        },
    )
    money = Decimal
    assert {tuple(r) for r in advertising.return_on_ad_spend(shop).collect()} == {
        (dt.date(2014, 5, 1), "gsearch", "nonbrand", "desktop", money("10.00"), 20, 2, 1, money("30.00"), 5.0, 10.0, 3.0),
        (dt.date(2014, 5, 1), "bsearch", None, "desktop", money("5.00"), 10, 1, 0, money("0.00"), 5.0, None, 0.0),
        (dt.date(2014, 6, 1), "gsearch", "brand", "desktop", money("1.00"), 10, 0, 0, money("0.00"), None, None, 0.0),
    }


def test_months_count_what_was_booked_in_them(spark):
    june = MAY + dt.timedelta(days=31)
    shop = shop_of(
        spark,
        **{
            ORDERS: [order(1, 1, 1, "30.00"), order(1, 1, 1, "30.00"), order(2, 4, 4, "99.00", dt.datetime(2015, 1, 1))],
            REFUNDS: [(1, june, 1, 1, Decimal("10.00"))],
            AD_SPEND: [(1, MAY, 7, "gsearch", "brand", "mobile", 1, Decimal("4.00"))],
        },
    )
    money = lambda *amounts: tuple(map(Decimal, amounts))
    assert [tuple(r) for r in commerce.monthly_contribution_statement(shop).collect()] == [
        (MAY.date(), *money("30.00", "1.00", "0.00", "4.00", "25.00"), pytest.approx(25 / 30)),
        (june.date(), *money("0.00", "0.00", "10.00", "0.00", "-10.00"), None),
    ]


def test_carts_without_a_later_order(spark):
    hour = lambda h: MAY + dt.timedelta(hours=h)
    bear, fuzzy = "/the-forever-love-bear", "/the-original-mr-fuzzy"
    shop = shop_of(
        spark,
        **{
            SESSIONS: [visit(1, 1), visit(2, 1), visit(3, 2), visit(4, 3), visit(5, 4, at=None), visit(6, 5)],
            PAGEVIEWS: [
                # User 1 left a second cart at billing, after looking at two products, and saw a third one later.
                hit(1, 1, fuzzy), hit(2, 1, "/cart"), hit(3, 2, fuzzy), hit(4, 2, bear), hit(5, 2, "/cart", hour(2)),
                hit(5, 2, "/cart", hour(2)), hit(6, 2, "/shipping"), hit(7, 2, "/billing-2"), hit(8, 2, fuzzy),
                # User 2 ordered after the cart, user 3 before it and user 4 at once in the next year.
                hit(10, 3, "/cart", hour(1)), hit(20, 4, "/shipping", hour(3)), hit(21, 4, "/cart", hour(3)),
                hit(30, 5, "/cart", dt.datetime(2014, 12, 31)), hit(31, 5, "/cart", dt.datetime(2015, 1, 1)),
                hit(40, 6, "/home"), hit(50, 99, "/cart"),
            ],
            ORDERS: [order(1, 3, 2, "1.00", hour(1)), order(2, 4, 3, "1.00", hour(2)), order(3, 5, 4, "1.00", dt.datetime(2015, 1, 2))],
        },
    )
    assert {tuple(r) for r in advertising.abandoned_carts(shop).collect()} == {
        (1, 2, hour(2), bear, "billing"),
        (3, 4, hour(3), None, "cart"),
        (4, 5, dt.datetime(2014, 12, 31), None, "cart"),
    }


def landing_test(spark, visits_of_a_user: int):
    """Twelve users land on each page and 3 and 6 of them leave at once, each as often as given."""
    sessions, hits = [], []
    for user in range(24):
        page, leaves = ("/home", user < 3) if user < 12 else ("/lander-1", user < 18)
        for _ in range(visits_of_a_user):
            number = len(sessions) + 1
            sessions.append(visit(number, user))
            hits += [hit(2 * number, number, page), *([] if leaves else [hit(2 * number + 1, number, "/products")])]
    return shop_of(spark, **{SESSIONS: sessions, PAGEVIEWS: hits, ORDERS: [order(1, len(sessions), 23, "1.00")]})


@pytest.mark.parametrize("visits_of_a_user", [1, 3])
def test_limits_follow_users_not_visits(spark, visits_of_a_user):
    # With users as units, coming back more often makes nothing more certain.
    found = {r.metric: r for r in experiments.landing_page_test_certainty(landing_test(spark, visits_of_a_user)).collect()}
    error = 196 * (0.25 * 0.75 / 12 + 0.5 * 0.5 / 12) ** 0.5
    assert tuple(found["bounce_rate"])[1:] == pytest.approx((25.0, 50.0, 25.0, 25 - error, 25 + error))
    assert found["conv_rate"].rate_b == pytest.approx(100 / 12 / visits_of_a_user)


def test_no_limits_without_visits_on_both_pages(spark):
    found = experiments.landing_page_test_certainty(landing_test(spark, 1), page_b="/lander-5").collect()
    assert {tuple(r) for r in found} == {("bounce_rate", *[None] * 5), ("conv_rate", *[None] * 5)}


def test_campaigns_earn_back_their_cost_over_months(spark):
    spend = lambda i, source, campaign, usd, at: (i, at, 7, source, campaign, "desktop", 10, Decimal(usd))
    july, august = dt.datetime(2014, 7, 31, 23), dt.datetime(2014, 8, 2)
    shop = shop_of(
        spark,
        **{
            SESSIONS: [visit(1, 1, "GSearch", "nonbrand", MAY + dt.timedelta(hours=1)), visit(1, 1, "GSearch", "nonbrand", MAY + dt.timedelta(hours=1)),
                       visit(2, 1, "bsearch", "brand", july), visit(3, 2, at=MAY), visit(4, 2, "gsearch", "nonbrand", july)],
            # The first order comes before the first visit; the last two belong to a user who came free and to September.
            ORDERS: [order(1, 1, 1, "99.00", MAY), order(2, 1, 1, "7.00", MAY + dt.timedelta(hours=1)), order(3, 2, 1, "5.00", july),
                     order(3, 2, 1, "5.00", july), order(4, 3, 2, "50.00", july), order(5, 1, 1, "70.00", dt.datetime(2014, 9, 1))],
            AD_SPEND: [spend(1, "gsearch", "NonBrand", "10.00", MAY), spend(1, "gsearch", "NonBrand", "10.00", MAY), spend(2, "bsearch", None, "3.00", august)],
        },
    )
    won = (dt.date(2014, 5, 1), "gsearch", "nonbrand")
    cost = Decimal("10.00")
    assert {tuple(r) for r in advertising.acquisition_payback(shop, until=dt.datetime(2014, 9, 1)).collect()} == {
        (*won, 0, 1, cost, Decimal("6.00"), False),
        (*won, 1, 1, cost, Decimal("6.00"), False),
        (*won, 2, 1, cost, Decimal("10.00"), True),
        (*won, 3, 1, cost, Decimal("10.00"), True),
        (dt.date(2014, 8, 1), "bsearch", None, 0, 0, Decimal("3.00"), Decimal("0.00"), False),
    }


def test_budget_goes_to_the_best_segments_first(spark):
    november = dt.datetime(2014, 11, 1)
    spend = lambda i, source, campaign, usd, at=november: (i, at, 7, source, campaign, "desktop", 10, Decimal(usd))
    shop = shop_of(
        spark,
        **{
            SESSIONS: [visit(1, 1, "GSearch", "brand", november), visit(2, 2, "bsearch", None, november), visit(3, 3, "gsearch", "nonbrand", MAY)],
            # Orders count whenever they were placed, but only those of visits of the quarter.
            ORDERS: [order(1, 1, 1, "31.00", dt.datetime(2015, 2, 1)), order(2, 2, 2, "31.00", november), order(3, 3, 3, "900.00", november)],
            AD_SPEND: [spend(1, "gsearch", "brand", "10.00"), spend(2, "bsearch", None, "30.00"), spend(3, "gsearch", "nonbrand", "10.00"),
                       spend(3, "gsearch", "nonbrand", "10.00"), spend(4, "gsearch", "nonbrand", "500.00", MAY), spend(5, "free", "trial", "0.00")],
        },
    )
    assert [tuple(r) for r in advertising.ad_budget_plan(shop).orderBy("planned_usd").collect()] == [
        ("gsearch", "nonbrand", "desktop", Decimal("10.00"), Decimal("0.00"), 0.0, 5.0),
        ("gsearch", "brand", "desktop", Decimal("10.00"), Decimal("30.00"), 3.0, 15.0),
        ("bsearch", None, "desktop", Decimal("30.00"), Decimal("30.00"), 1.0, 30.0),
    ]
