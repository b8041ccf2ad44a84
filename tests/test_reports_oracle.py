"""Every report with a SQL statement of its result matches DuckDB running that SQL on the same
tables: the regular tables at scale 0.01 and the odd tables (nulls, copied rows, repeated keys)."""

from __future__ import annotations

import importlib
import os

import pytest

from compare import assert_matches_sql, duck, shop_at

MODULES = ["traffic", "content", "funnels", "seasonality", "commerce", "loyalty", "visits", "paths", "advertising", "experiments", "diagnosis"]


def _cases():
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(f"vitrine.plans.{mod_name}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_") and not attr.startswith("EXACT_"):
                name = attr[: -len("_SQL")].lower()
                if hasattr(mod, name):
                    out.append((mod_name, name, attr))
    return out


CASES = _cases()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    path = os.path.join(data_root, request.param)
    return shop_at(spark, path), duck(path)


@pytest.mark.parametrize("mod_name,name,sql_attr", CASES, ids=[c[1] for c in CASES])
def test_report_matches_sql(tables, mod_name, name, sql_attr):
    shop, con = tables
    mod = importlib.import_module(f"vitrine.plans.{mod_name}")
    df = getattr(mod, name)(shop)
    assert_matches_sql(df, con, getattr(mod, sql_attr), name)


def test_every_report_is_covered():
    assert len(CASES) >= 50
