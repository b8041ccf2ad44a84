"""Approximate reports stay inside their error bounds against exact answers."""

from __future__ import annotations

import os

import pytest

from compare import duck, shop_at
from vitrine.plans import approx
from vitrine.plans.loyalty import _PAIRS_SQL


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    path = os.path.join(data_root, request.param)
    return shop_at(spark, path), duck(path)


def test_daily_unique_visitors_within_five_percent(case):
    shop, con = case
    exact = {r[0]: (r[1], r[2]) for r in con.execute(approx.EXACT_DAILY_UNIQUE_VISITORS_SQL).fetchall()}
    got = approx.approx_daily_unique_visitors(shop).collect()
    assert len(got) == len(exact)
    for r in got:
        users, sessions = exact[r.visit_date]
        assert abs(r.approx_users - users) <= 0.05 * users
        assert r.sessions == sessions


def test_users_by_channel_month_within_five_percent(case):
    shop, con = case
    exact = {(r[0], r[1]): r[2] for r in con.execute(approx.EXACT_DISTINCT_USERS_BY_CHANNEL_MONTH_SQL).fetchall()}
    got = approx.approx_distinct_users_by_channel_month(shop).collect()
    assert {(r.month_start, r.channel) for r in got} == set(exact)
    for r in got:
        assert abs(r.approx_users - exact[(r.month_start, r.channel)]) <= 0.05 * exact[(r.month_start, r.channel)]


def test_return_gap_quantiles_are_gaps_of_the_right_rank(case):
    shop, con = case
    gaps = sorted(r[0] for r in con.execute(_PAIRS_SQL + " SELECT gap FROM pairs").fetchall())
    (row,) = approx.approx_return_gap_quantiles(shop).collect()
    n = len(gaps)
    assert row.pairs == n
    for frac, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert value in gaps
        lo = sum(1 for g in gaps if g < value)
        hi = sum(1 for g in gaps if g <= value)
        target = frac * n
        # Some occurrence of the value has a rank within 1 % of the pairs from the target rank.
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
