"""Order-dependent operators (next row, previous row, running sums) that stay balanced under skew.

A window ``partitionBy(key).orderBy(...)`` sends every row of one key to one task. In the shop data
one monitoring robot reuses a single visit for years and holds a tenth of all page hits; a key like
that would make one task as large as a third of the table. These operators cut each key into
*buckets* of the ordering (``order div width`` for ids, a calendar day for times), run the window
per ``(key, bucket)``, and repair the rows at bucket edges from a per-bucket summary, which has one
row per bucket and so stays small even for the hottest key. The answer is the same as the plain
window's; only the work is spread.

The bucket expression must never decrease when the order increases, and the order columns must be
unique within a key (collapse copies first).

The key enters the windows as two columns, its value (or 0) and whether it is null, so the summary joins
back with plain equality on exactly the columns the rows are already partitioned by: the rows are shuffled
once, and only the small summary moves again. A null key is a key of its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_BUCKET = "_seq_bucket"
_EDGE = "_seq_edge"
_END = "_seq_end"
_MATCH = "_seq_match"
_BEFORE = "_seq_before"
_KV = "_seq_kv"
_KN = "_seq_kn"
# Where a row lies: in which bucket of which key.
PLACE = [_KV, _KN, _BUCKET]

# Default bucket width for integer ids: 2^22 consecutive ids per bucket.
ID_BUCKET_WIDTH = 1 << 22


def id_bucket(order: str, width: int = ID_BUCKET_WIDTH) -> Column:
    """Bucket of an integer id: ``id div width`` (exact long arithmetic)."""
    return F.expr(f"`{order}` div {int(width)}")


def day_bucket(ts: str) -> Column:
    """Bucket of a wall-clock timestamp: its calendar day, as days since 1970-01-01."""
    return F.datediff(F.to_date(F.col(ts)), F.lit("1970-01-01").cast("date"))


def in_buckets(df: DataFrame, key: str, bucket: Column) -> DataFrame:
    """``df`` with :data:`PLACE`, the partition columns of the bucketed windows: key value or 0, key is null, bucket."""
    return df.withColumns({_KV: F.coalesce(F.col(key), F.lit(0)), _KN: F.col(key).isNull(), _BUCKET: bucket})


def _in_bucket(df: DataFrame, order: Sequence[str]) -> WindowSpec:
    """The window over one bucket of a key.

    ``order`` alone puts the rows in order. The other columns follow only so that every plan over this window needs the
    very same columns: Spark then shuffles the rows once, and a row and the edges of its bucket read that shuffle. For
    the same reason both select all columns first and what they need afterwards.
    """
    return Window.partitionBy(*PLACE).orderBy(*[c for c in _unique([*order, *df.columns]) if c not in PLACE])


def _unique(names: Sequence[str]) -> list[str]:
    seen: list[str] = []
    for n in names:
        if n not in seen:
            seen.append(n)
    return seen


def with_neighbor(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column | None = None,
    direction: str = "next",
    prefix: str | None = None,
) -> DataFrame:
    """Add the next (or previous) row's ``order`` and ``carry`` columns within each ``key``.

    New columns are named ``prefix + column`` (prefix ``next_`` or ``prev_`` by default) and are
    null for the last (first) row of a key. Without ``bucket``, ``df`` has the :data:`PLACE` that
    :func:`in_buckets` gave its rows, and need not hold ``key``.
    """
    if direction not in ("next", "prev"):
        raise ValueError("direction must be 'next' or 'prev'")
    prefix = prefix if prefix is not None else f"{direction}_"
    fields = _unique([*order, *carry])
    towards, away = (F.lead, F.lag) if direction == "next" else (F.lag, F.lead)

    d = df if bucket is None else in_buckets(df, key, bucket)
    w = _in_bucket(df, order)
    inner = d.select("*", *[towards(F.col(c)).over(w).alias(prefix + c) for c in fields])

    # One row per bucket: its first row (for "next") or last row (for "prev"), handed to the
    # neighbouring non-empty bucket of the same key.
    edges = d.select("*", away(F.col(order[0])).over(w).isNull().alias(_END)).where(_END)
    wb = Window.partitionBy(_KV, _KN).orderBy(_BUCKET)
    target = F.lag(_BUCKET).over(wb) if direction == "next" else F.lead(_BUCKET).over(wb)
    edges = edges.select(_KV, _KN, target.alias(_BUCKET), F.struct(*fields).alias(_EDGE)).where(F.col(_BUCKET).isNotNull())

    joined = inner.join(edges, PLACE, "left")
    at_edge = F.col(prefix + order[0]).isNull()
    filled = [
        F.when(at_edge, F.col(_EDGE).getField(c)).otherwise(F.col(prefix + c)).alias(prefix + c) for c in fields
    ]
    return joined.select(*[F.col(c) for c in df.columns], *filled)


def with_last_match(
    df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str], matches: Column, bucket: Column, prefix: str = "last_"
) -> DataFrame:
    """Add the ``carry`` columns of the last earlier row of the same ``key`` for which ``matches`` holds (an as-of
    lookup within one table). They are null where there is none.

    A bucket hands on its last match, or the one it got, so a key's rows are never read by one task.
    """
    d = in_buckets(df, key, bucket).withColumn(_MATCH, F.when(matches, F.struct(*[F.col(c) for c in carry])))
    w = _in_bucket(df, order)
    before = F.last(_MATCH, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    inner = d.select("*", before.alias(_BEFORE))
    # The last row of a bucket knows the last match of the bucket.
    ends = d.select("*", F.coalesce(_MATCH, before).alias(_EDGE), F.lead(order[0]).over(w).isNull().alias(_END)).where(_END)
    earlier = Window.partitionBy(_KV, _KN).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    handed = ends.select(*PLACE, F.last(_EDGE, ignorenulls=True).over(earlier).alias(_EDGE)).where(F.col(_EDGE).isNotNull())
    found = F.coalesce(_BEFORE, _EDGE)
    joined = inner.join(handed, PLACE, "left")
    return joined.select(*[F.col(c) for c in df.columns], *[found.getField(c).alias(prefix + c) for c in carry])


def running_sums(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    values: Mapping[str, Column],
    bucket: Column,
) -> DataFrame:
    """Add, per name in ``values``, the sum of that value over all rows of the key up to and
    including this one in ``order``. Null values count as 0."""
    tmp = {name: f"_seq_v_{i}" for i, name in enumerate(values)}
    d = in_buckets(df, key, bucket).select("*", *[F.coalesce(values[name], F.lit(0)).alias(tmp[name]) for name in values])
    w = _in_bucket(df, order)
    so_far = [F.sum(tmp[n]).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) for n in values]
    inner = d.select("*", *[total.alias(f"_seq_in_{i}") for i, total in enumerate(so_far)])
    # The sums at the last row of a bucket are the bucket's totals.
    totals = [total.alias(f"_seq_t_{i}") for i, total in enumerate(so_far)]
    totals = d.select("*", *totals, F.lead(order[0]).over(w).isNull().alias(_END)).where(_END)
    wk = Window.partitionBy(_KV, _KN).orderBy(_BUCKET)
    wb = wk.rowsBetween(Window.unboundedPreceding, -1)
    # The first bucket of a key starts from 0 and is left out, so the summary holds only keys that span
    # several buckets and usually stays small enough to be broadcast.
    offsets = totals.select(
        *PLACE,
        F.lag(_BUCKET).over(wk).isNotNull().alias("_seq_later"),
        *[F.coalesce(F.sum(f"_seq_t_{i}").over(wb), F.lit(0)).alias(f"_seq_o_{i}") for i in range(len(values))],
    ).where(F.col("_seq_later")).drop("_seq_later")
    joined = inner.join(offsets, PLACE, "left")
    sums = [
        (F.coalesce(F.col(f"_seq_in_{i}"), F.lit(0)) + F.coalesce(F.col(f"_seq_o_{i}"), F.lit(0))).alias(name)
        for i, name in enumerate(values)
    ]
    return joined.select(*[F.col(c) for c in df.columns], *sums)


def with_neighbor_plain(
    df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str], direction: str = "next", prefix: str | None = None
) -> DataFrame:
    """The single-window form of :func:`with_neighbor`; same answer, one task per key."""
    prefix = prefix if prefix is not None else f"{direction}_"
    shift = F.lead if direction == "next" else F.lag
    w = Window.partitionBy(key).orderBy(*order)
    return df.select("*", *[shift(F.col(c)).over(w).alias(prefix + c) for c in _unique([*order, *carry])])


def running_sums_plain(df: DataFrame, key: str, order: Sequence[str], values: Mapping[str, Column]) -> DataFrame:
    """The single-window form of :func:`running_sums`."""
    w = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select("*", *[F.sum(F.coalesce(v, F.lit(0))).over(w).alias(n) for n, v in values.items()])
