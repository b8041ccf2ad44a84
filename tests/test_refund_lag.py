"""Refund lag percentiles against a brute-force nearest-rank answer on built rows, including a copied
refund, an item refunded twice, a refund without a time, a sale of 2015 and a refund just after midnight."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

from vitrine.plans import commerce
from vitrine.tables import ITEMS, REFUNDS, SCHEMAS, ShopTables


def _rows(seed: int = 7):
    rnd = random.Random(seed)
    items, refunds, rid = [], [], 0
    start = dt.datetime(2013, 1, 1, 8, 0)
    for item_id in range(1, 301):
        sold = start + dt.timedelta(days=rnd.randrange(0, 270), minutes=rnd.randrange(0, 1440))
        product = rnd.choice([1, 2, 3])
        items.append((item_id, sold, item_id, product, 1, Decimal("49.99"), Decimal("19.49")))
        if rnd.random() < 0.3:
            rid += 1
            refunds.append((rid, sold + dt.timedelta(days=rnd.randrange(0, 41)), item_id, item_id, Decimal("49.99")))
    # Odd rows.
    items.append(items[0])  # a copied item row
    refunds.append(refunds[0])  # a copied refund row
    items.append((901, dt.datetime(2013, 5, 1, 23, 59), 901, 1, 1, Decimal("49.99"), Decimal("19.49")))
    refunds.append((9001, dt.datetime(2013, 5, 2, 0, 1), 901, 901, Decimal("49.99")))  # one day later
    refunds.append((9002, dt.datetime(2013, 5, 20, 0, 0), 901, 901, Decimal("10.00")))  # second refund, later
    items.append((902, dt.datetime(2013, 6, 1, 12, 0), 902, 2, 1, Decimal("49.99"), Decimal("19.49")))
    refunds.append((9003, None, 902, 902, Decimal("49.99")))  # refunded, time unknown
    items.append((903, dt.datetime(2015, 1, 5, 12, 0), 903, 1, 1, Decimal("49.99"), Decimal("19.49")))  # 2015: left out
    refunds.append((9004, dt.datetime(2015, 1, 9, 12, 0), 903, 903, Decimal("49.99")))
    return items, refunds


def _brute(items, refunds):
    first: dict[int, dt.datetime | None] = {}
    for _, at, item_id, _, _ in set(refunds):
        if item_id not in first:
            first[item_id] = at
        elif at is not None and (first[item_id] is None or at < first[item_id]):
            first[item_id] = at
    groups = defaultdict(lambda: [0, 0, []])
    for item_id, sold, _, product, _, _, _ in set(items):
        if sold.year == 2015:
            continue
        g = groups[(product, sold.year, (sold.month - 1) // 3 + 1)]
        g[0] += 1
        if item_id in first:
            g[1] += 1
            if first[item_id] is not None:
                g[2].append((first[item_id].date() - sold.date()).days)

    def rank(lags, p):
        return sorted(lags)[math.ceil(p * len(lags)) - 1] if lags else None

    return {
        k: (sold, ref, rank(lags, Fraction(1, 2)), rank(lags, Fraction(9, 10)), max(lags) if lags else None)
        for k, (sold, ref, lags) in groups.items()
    }


def test_refund_lag_matches_brute_force(spark):
    items, refunds = _rows()
    shop = ShopTables.from_frames(
        spark,
        **{ITEMS: spark.createDataFrame(items, SCHEMAS[ITEMS]), REFUNDS: spark.createDataFrame(refunds, SCHEMAS[REFUNDS])},
    )
    got = {
        (r.product_id, r.yr, r.qtr): (r.items_sold, r.refunded_items, r.median_lag_days, r.p90_lag_days, r.max_lag_days)
        for r in commerce.refund_lag_days(shop).collect()
    }
    assert got == _brute(items, refunds)


def test_lag_is_calendar_days_to_the_first_refund(spark):
    # Sold at 23:59, refunded at 00:01 the next day and again weeks later: one day, one refunded item.
    items = [(1, dt.datetime(2013, 5, 1, 23, 59), 1, 1, 1, Decimal("49.99"), Decimal("19.49"))]
    refunds = [
        (1, dt.datetime(2013, 5, 2, 0, 1), 1, 1, Decimal("49.99")),
        (2, dt.datetime(2013, 5, 20, 0, 0), 1, 1, Decimal("10.00")),
    ]
    shop = ShopTables.from_frames(
        spark,
        **{ITEMS: spark.createDataFrame(items, SCHEMAS[ITEMS]), REFUNDS: spark.createDataFrame(refunds, SCHEMAS[REFUNDS])},
    )
    [row] = commerce.refund_lag_days(shop).collect()
    assert tuple(row) == (1, 2013, 2, 1, 1, 100.0, 1, 1, 1)
