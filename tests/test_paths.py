"""Funnels and paths that follow a visit's hits in order, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from compare import shop_of
from vitrine.plans import paths
from vitrine.tables import PAGEVIEWS

NOON = dt.datetime(2014, 5, 1, 12)


def hits(visit: int, *urls: str, first_id: int = 1, start: dt.datetime = NOON) -> list[tuple]:
    return [(first_id + i, start + dt.timedelta(minutes=i), visit, url) for i, url in enumerate(urls)]


def visit(number: int, source: str | None = "gsearch", campaign: str | None = "nonbrand") -> tuple:
    return (number, NOON, number, 0, source, campaign, None, "desktop", None)


def test_steps_are_the_same_however_a_visit_is_cut(spark):
    rng, steps = random.Random(3), ["/a", "/b", "/c", "/d"]
    rows, expected = [], {}
    for number in range(60):
        urls = ["/a", *rng.choices([*steps, "/x"], k=rng.randint(0, 30))]
        rows += hits(number, *urls, first_id=100 * number)
        reached = 0
        for url in urls:
            reached += reached < len(steps) and url == steps[reached]
        expected[number] = reached
    pageviews = shop_of(spark, **{PAGEVIEWS: rows}).pageviews
    for width in (3, 1 << 22):
        assert {r[0]: r[1] for r in paths.steps_reached(pageviews, steps, width).collect()} == expected
    with pytest.raises(ValueError):
        paths.steps_reached(pageviews, ["/a", "/b", "/a"])
