"""Split recorded visits into real visits at long pauses between hits.

Hits of a key are ordered by (time, id); a new visit starts at the first hit and at every hit that
comes more than ``gap`` after the previous one. The visit number is a running count of starts, which
is computed per (key, day) and completed from a per-day summary, so a key that holds years of hits
(a monitoring robot reusing one visit) is processed as many day-sized pieces, not one task.

The hits are shuffled once, by (key, day). The per-day summary is aggregated on that partitioning
and joined back on the same columns, so only the summary moves again; it keeps only days after a key's
first, which makes it small for data where most keys live within one day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.sequence import day_bucket


def _after_gap(later, earlier, gap_seconds: int):
    return later > earlier + F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")


def with_visit_numbers(
    hits: DataFrame,
    key: str,
    ts: str,
    order_id: str,
    gap_seconds: int = 1800,
    out: str = "visit_no",
    drop_copies: bool = False,
) -> DataFrame:
    """Add ``out`` = 1, 2, ... numbering the gap-separated visits of each ``key`` in time order.

    ``ts`` must not be null and ``(ts, order_id)`` must be unique within a key, except that with
    ``drop_copies`` exact copies of a row are allowed and dropped: ordered by every column they sit
    next to each other inside their (key, day) window, so removing them costs no shuffle of its own.
    A null key is a key of its own.
    """
    cols = hits.columns
    kv, kn, b = "_gs_kv", "_gs_kn", "_gs_b"
    part = [kv, kn, b]
    # The key enters as (value or 0, is null) so the join back below is a plain equi-join on the
    # very columns the hits are partitioned by, which keeps that join from shuffling the hits again.
    # The two stand for the key until the end, so the hits do not carry it twice through the shuffle.
    rest = [c for c in cols if c != key]
    place = [F.coalesce(F.col(key), F.lit(0)).alias(kv), F.col(key).isNull().alias(kn), day_bucket(ts).alias(b)]
    d = hits.select(*rest, *place)
    order = [F.col(ts), F.col(order_id)]
    if drop_copies:
        order += [F.col(c) for c in rest if c not in (ts, order_id)]
    w = Window.partitionBy(*part).orderBy(*order)
    if drop_copies:
        # Before the first hit stands a row of nulls, so a hit without any value, not even a key, is dropped.
        no_key = F.lag(kn, 1, True).over(w).eqNullSafe(F.col(kn))
        same = reduce(lambda x, y: x & y, [F.lag(F.col(c)).over(w).eqNullSafe(F.col(c)) for c in rest], no_key)
        d = d.withColumn("_gs_copy", same).where(~F.col("_gs_copy")).drop("_gs_copy")
    prev = F.lag(F.col(ts)).over(w)
    d = d.withColumn("_gs_start", (prev.isNull() | _after_gap(F.col(ts), prev, gap_seconds)).cast("long"))
    d = d.withColumn("_gs_c", F.sum("_gs_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    # Per (key, day): first and last hit time and tentative starts (the first hit always counts one).
    days = d.groupBy(*part).agg(F.min(ts).alias("_gs_first"), F.max(ts).alias("_gs_last"), F.sum("_gs_start").alias("_gs_n"))
    wd = Window.partitionBy(kv, kn).orderBy(b)
    prev_last = F.lag("_gs_last").over(wd)
    days = days.withColumns(
        {
            "_gs_first_start": (prev_last.isNull() | _after_gap(F.col("_gs_first"), prev_last, gap_seconds)).cast("long"),
            "_gs_later": prev_last.isNotNull(),
        }
    )
    days = days.withColumn("_gs_real", F.col("_gs_n") - 1 + F.col("_gs_first_start"))
    days = days.withColumn(
        "_gs_off", F.coalesce(F.sum("_gs_real").over(wd.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    # A key's first day always starts a visit and has no offset; it is left out, so the summary holds
    # only keys seen on several days (visits across midnight, robots) and usually stays small enough
    # to be broadcast.
    days = days.where(F.col("_gs_later")).select(*part, "_gs_first_start", "_gs_off")

    joined = d.join(days, part, "left")
    first_start = F.coalesce(F.col("_gs_first_start"), F.lit(1))
    number = (F.col("_gs_c") - 1 + first_start + F.coalesce(F.col("_gs_off"), F.lit(0))).cast("int")
    value = F.when(~F.col(kn), F.col(kv)).cast(hits.schema[key].dataType)
    return joined.select(*[value.alias(key) if c == key else F.col(c) for c in cols], number.alias(out))
