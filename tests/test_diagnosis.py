"""Pages that lose orders, alerts on page exits and drivers of conversion, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from compare import assert_same_rows, rows_of_spark, shop_of
from vitrine.operators.markov import chance_to_reach
from vitrine.plans import diagnosis
from vitrine.tables import ORDERS, PAGEVIEWS, SESSIONS

MAY = dt.datetime(2014, 5, 1)
THANKS = "/thank-you-for-your-order"


def test_orders_lost_on_each_page(spark):
    seen = [
        (1, "/home", 0), (1, "/cart", 30), (1, THANKS, 31),
        (2, "/home", 0), (2, "/cart", 1),
        (3, "/home", 0), (3, "/home", 1),
        (4, "/home", 0), (4, "/cart", 31), (4, THANKS, 32),  # the pause starts a new visit at the cart
        (5, "/blog", 0),
    ]
    hits = [(i, MAY + dt.timedelta(minutes=minute), visit, url) for i, (visit, url, minute) in enumerate(seen)]
    shop = shop_of(spark, **{PAGEVIEWS: [*hits, hits[0], (99, dt.datetime(2015, 1, 1), 6, "/cart")]})
    assert_same_rows(
        rows_of_spark(diagnosis.orders_lost_by_page(shop)),
        [
            ("/home", 5, 2, 1 / 3, 10 / 9),
            ("/cart", 3, 1, 2 / 3, 1.0),
            (THANKS, 2, 2, 1.0, 0.0),
            ("/blog", 1, 1, 0.0, None),
        ],
    )


def test_no_orders_are_lost_without_a_thank_you_page(spark):
    shop = shop_of(spark, **{PAGEVIEWS: [(1, MAY, 1, "/a"), (2, MAY, 1, "/b"), (3, MAY, 1, "/a")]})
    assert_same_rows(rows_of_spark(diagnosis.orders_lost_by_page(shop)), [("/a", 2, 1, 0.0, 0.0), ("/b", 1, 0, 0.0, 0.0)])
    empty = shop_of(spark, **{PAGEVIEWS: []})
    assert diagnosis.orders_lost_by_page(empty).count() == 0


def test_chances_solve_the_equations_of_the_walk(spark):
    rng = random.Random(5)
    size = 12
    weights = np.array([[rng.random() if rng.random() < 0.4 else 0.0 for _ in range(size)] for _ in range(size)])
    # Nearly all walks stay on node 3 for a very long time.
    weights[3, 3] = 1e6
    shares = weights / (weights.sum(1, keepdims=True) + 0.05)
    steps = [(str(i), str(j), float(shares[i, j])) for i in range(size) for j in range(size) if shares[i, j]]
    found = dict(map(tuple, chance_to_reach(spark.createDataFrame(steps, "node string, next_node string, share double"), "0").collect()))
    rest = shares[1:, 1:]
    expected = np.linalg.solve(np.eye(size - 1) - rest, shares[1:, 0])
    assert found.pop("0") == 1.0
    assert [found.get(str(i), 0.0) for i in range(1, size)] == pytest.approx(list(expected), rel=1e-8)


def test_alert_on_a_day_with_far_more_exits(spark):
    day = dt.timedelta(days=1)
    hits = []
    for visit in range(20):
        hits += [(len(hits), MAY, visit, "/a"), (len(hits) + 1, MAY, visit, "/b")]
    hits += [(100 + visit, MAY + day, 100 + visit, "/a") for visit in range(20)]
    hits += [(200, MAY + 30 * day, 200, "/a"), (200, MAY + 30 * day, 200, "/a")]
    found = diagnosis.page_exit_alerts(shop_of(spark, **{PAGEVIEWS: hits}))
    assert_same_rows(
        rows_of_spark(found),
        [
            (MAY.date(), "/a", 20, 0, 0.0, None, None, False),
            (MAY.date(), "/b", 20, 20, 100.0, None, None, False),
            ((MAY + day).date(), "/a", 20, 20, 100.0, 0.0, 40**0.5, True),
            ((MAY + 30 * day).date(), "/a", 1, 1, 100.0, None, None, False),
        ],
    )


def test_effects_add_up_to_the_change_of_conversion(spark):
    visit = lambda i, month, device: (i, dt.datetime(2014, month, 1), i, 0, None, None, None, device, None)
    order = lambda i, visit_id: (i, MAY, visit_id, 1, 1, 1, Decimal("9.00"), Decimal("1.00"))
    shop = shop_of(
        spark,
        **{
            SESSIONS: [visit(1, 1, "desktop"), visit(2, 2, "desktop"), visit(3, 4, "desktop"), visit(4, 5, "mobile"), visit(5, 12, "mobile")],
            ORDERS: [order(1, 1), order(2, 3), order(2, 3)],
        },
    )
    assert_same_rows(
        rows_of_spark(diagnosis.conversion_change_drivers(shop)),
        [
            (2014, 2, "direct_type_in", "desktop", 1, 1, 37.5, -12.5),
            (2014, 2, "direct_type_in", "mobile", 1, 0, 0.0, -25.0),
        ],
    )
