"""The forecast of what users will spend, on the generated shop and on small rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import shop_at, shop_of
from vitrine.plans.customer_value import FORECAST_FROM, customer_value_forecast
from vitrine.tables import ORDERS, SESSIONS


def visit(number: int, user: int, at: dt.datetime) -> tuple:
    return (number, at, user, 0, None, None, None, "desktop", None)


def order(number: int, user: int, price: str, at: dt.datetime) -> tuple:
    return (number, at, 1, user, 1, 1, Decimal(price), Decimal("1.00"))


def test_best_users_hold_most_spending_and_the_quarter_stays_unseen(spark, data_root):
    shop = shop_at(spark, os.path.join(data_root, "sf0.1"))
    found = customer_value_forecast(shop).toPandas()
    found["actual_usd"] = found["actual_usd"].astype(float)
    assert found["user_id"].is_unique and (found["predicted_usd"] >= 0).all()
    best = found.sort_values(["predicted_usd", "user_id"], ascending=[False, True])[: len(found) // 10]
    assert best["actual_usd"].sum() >= 0.6 * found["actual_usd"].sum()
    assert found["predicted_usd"].sum() == pytest.approx(found["actual_usd"].sum(), rel=0.3)

    before = {name: shop.table(name).where(F.col("created_at") < F.lit(FORECAST_FROM)) for name in (SESSIONS, ORDERS)}
    blind = customer_value_forecast(shop.replace(**before)).toPandas()
    both = found.merge(blind, on="user_id", validate="one_to_one")
    assert len(both) == len(found) == len(blind)
    assert list(both["predicted_usd_x"]) == pytest.approx(list(both["predicted_usd_y"]), rel=1e-9)


def test_without_earlier_spending_nothing_is_expected(spark):
    shop = shop_of(
        spark,
        **{
            SESSIONS: [visit(1, 1, dt.datetime(2014, 12, 31)), visit(1, 1, dt.datetime(2014, 12, 31)), visit(2, 2, dt.datetime(2015, 1, 1))],
            ORDERS: [order(1, 1, "5.00", dt.datetime(2015, 3, 31)), order(1, 1, "5.00", dt.datetime(2015, 3, 31)), order(2, 1, "7.00", dt.datetime(2015, 4, 1))],
        },
    )
    assert [tuple(r) for r in customer_value_forecast(shop).collect()] == [(1, 0.0, Decimal("5.00"))]
