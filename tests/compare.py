"""Order-insensitive comparison of a Spark result with expected rows, which DuckDB can work out from the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from vitrine.tables import SCHEMAS, TABLE_NAMES, ShopTables, table_path

REL_TOL = 1e-9


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=1e-9)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"{label}: row width {len(ra)} vs {len(re_)}"
        for j, (x, y) in enumerate(zip(ra, re_)):
            assert _close(x, y), f"{label}: row {i} col {j}: {ra} != {re_}"


def assert_matches_sql(df, con, sql: str, label: str = "") -> None:
    cols, expected = rows_of_duck(con, sql)
    assert df.columns == cols, f"{label}: columns {df.columns} != {cols}"
    assert_same_rows(rows_of_spark(df), expected, label)


def shop_at(spark, path: str) -> ShopTables:
    return ShopTables.from_path(spark, path)


def shop_of(spark, **rows: list[tuple]) -> ShopTables:
    """Shop tables with the given rows, by table name."""
    return ShopTables.from_frames(spark, **{name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()})


def duck(path: str):
    """A DuckDB connection with the shop tables of ``path`` as views under their names."""
    import duckdb

    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(path, name)}')")
    return con
