"""How many different people visited in the last days, kept current from one small summary per day.

Counts of different people cannot be added up over days. A sketch of each day's users can: merging the sketches of
seven days estimates how many different users those days had, without their visits. Sketches are appended to a table,
and merging one twice changes nothing, so a day may be added again after a failed run or when late visits arrive.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.period import ALL_TIMES, Period
from vitrine.operators.rollups import keep_period

#: Sketches keep 2 to this power registers, for a standard error of 0.8 %. One takes at most 16 KB.
SKETCH_BITS = 14

#: Visits may be recorded this many days late, so that many days are added again with each run.
LATE_DAYS = 3

STORED = "visit_date date, users binary"


def add_visits(visits: DataFrame, store: str) -> None:
    """Append a sketch of the users of each day in ``visits`` (``created_at``, ``user_id``) to the table ``store``."""
    known = keep_period(visits, ALL_TIMES).groupBy(F.to_date("created_at").alias("visit_date"))
    known.agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users")).write.mode("append").parquet(store)


def stored_days(spark: SparkSession, store: str) -> DataFrame:
    """The sketches in ``store``; a day may have several."""
    return spark.read.schema(STORED).parquet(store)


def update_store(sessions: DataFrame, store: str, last_day: date | None, late_days: int = LATE_DAYS) -> None:
    """Add the visits since ``last_day``, and those that may have arrived late before it; all visits if it is None."""
    if last_day is None:
        return add_visits(sessions, store)
    start = datetime.combine(last_day - timedelta(days=late_days), datetime.min.time())
    return add_visits(keep_period(sessions, Period(exclude_years=(), start=start)), store)


def rolling_unique_visitors(days: DataFrame) -> DataFrame:
    """Different users on each day and the 6 or 27 days before it, from the first to the last day with visits.

    Columns: visit_date, users_7d, users_28d. Reads only sketches. The windows run over one row per calendar date,
    which no number of visits makes more.
    """
    merged = days.groupBy("visit_date").agg(F.hll_union_agg("users").alias("users"))
    ends = merged.agg(F.min("visit_date").alias("first"), F.max("visit_date").alias("last")).where("first is not null")
    calendar = ends.select(F.explode(F.sequence("first", "last")).alias("visit_date"))
    by_date = Window.orderBy("visit_date")

    def users_in(length: int):
        recent = by_date.rowsBetween(1 - length, 0)
        any_visit = F.count("users").over(recent) > 0
        return F.when(any_visit, F.hll_sketch_estimate(F.hll_union_agg("users").over(recent))).otherwise(0).cast("double")

    found = calendar.join(merged, "visit_date", "left")
    return found.select("visit_date", users_in(7).alias("users_7d"), users_in(28).alias("users_28d"))
