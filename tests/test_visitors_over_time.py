"""The visit forecast and the rolling number of visitors, against the exact counts."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from compare import duck, shop_at, shop_of
from vitrine import jobs
from vitrine.plans import forecast, unique_visitors
from vitrine.tables import SESSIONS, ShopTables

ROLLING_SQL = """
WITH v AS (SELECT DISTINCT created_at::DATE AS d, user_id FROM website_sessions WHERE created_at IS NOT NULL),
     c AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM v)
SELECT c.d, (SELECT count(DISTINCT user_id) FROM v WHERE v.d BETWEEN c.d - 6 AND c.d),
       (SELECT count(DISTINCT user_id) FROM v WHERE v.d BETWEEN c.d - 27 AND c.d) FROM c
"""


def test_forecast_is_close_and_blind_to_its_quarter(spark, data_root):
    shop = shop_at(spark, os.path.join(data_root, "sf0.1"))
    rows = forecast.daily_visit_forecast(shop).orderBy("visit_date").collect()
    assert [r.visit_date for r in rows] == [dt.date(2015, 1, 1) + dt.timedelta(days=i) for i in range(90)]
    last = max(i for i, r in enumerate(rows) if r.actual_sessions)
    known = rows[: last + 1]
    wrong = sum(abs(r.predicted_sessions - r.actual_sessions) for r in known)
    assert wrong <= 0.2 * sum(r.actual_sessions for r in known)
    before = ShopTables.from_frames(spark, **{SESSIONS: shop.sessions.where("created_at < '2015-01-01'")})
    blind = forecast.daily_visit_forecast(before).orderBy("visit_date").collect()
    assert [r.predicted_sessions for r in blind] == pytest.approx([r.predicted_sessions for r in rows])
    assert not any(r.actual_sessions for r in blind)


def test_forecast_with_little_or_no_history(spark):
    visit = (1, dt.datetime(2014, 12, 30, 9), 1, 0, None, None, None, "desktop", None)
    for rows in ([], [visit], [(1, None, *visit[2:])]):
        found = forecast.daily_visit_forecast(shop_of(spark, **{SESSIONS: rows})).collect()
        assert len(found) == 90 and all(0 <= r.predicted_sessions < 1000 for r in found)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_rolling_visitors_are_within_five_percent(spark, data_root, tables):
    path = os.path.join(data_root, tables)
    exact = {r[0]: r[1:] for r in duck(path).execute(ROLLING_SQL).fetchall()}
    found = {r[0]: r[1:] for r in jobs.rolling_unique_visitors(spark, path).collect()}
    assert found.keys() == exact.keys()
    assert all(a == pytest.approx(b, rel=0.05) for d in exact for a, b in zip(found[d], exact[d]))


def test_days_are_added_without_reading_others(spark, tmp_path):
    day = lambda n: dt.datetime(2014, 1, n, 10)
    visits = [(i, day(n), user, 0, None, None, None, "desktop", None) for i, (n, user) in enumerate([(1, 1), (1, 2), (2, 1), (12, 3), (13, 3), (13, 4)])]
    sessions = shop_of(spark, **{SESSIONS: visits}).sessions
    store = str(tmp_path / "days")
    unique_visitors.update_store(sessions.where("created_at < '2014-01-12'"), store, None)
    # The next runs see all visits, and add only those since the last day, some of them once more.
    for last in (dt.date(2014, 1, 2), dt.date(2014, 1, 13)):
        unique_visitors.update_store(sessions, store, last, late_days=1)
    found = {r.visit_date.day: (r.users_7d, r.users_28d) for r in unique_visitors.rolling_unique_visitors(unique_visitors.stored_days(spark, store)).collect()}
    assert found == {n: (2.0, 2.0) if n < 8 else (1.0, 2.0) if n == 8 else (0.0, 2.0) for n in range(1, 12)} | {12: (1.0, 3.0), 13: (2.0, 4.0)}
