"""Calendar keys of wall-clock timestamps (``timestamp_ntz``: no time zone shift anywhere)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_of(ts: Column | str) -> Column:
    return F.year(_col(ts))


def quarter_of(ts: Column | str) -> Column:
    return F.quarter(_col(ts))


def month_start(ts: Column | str) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def week_start(ts: Column | str) -> Column:
    """The Monday on or before the date, as a date."""
    c = _col(ts)
    return F.date_sub(F.to_date(c), F.weekday(c))


def weekday_of(ts: Column | str) -> Column:
    """0 = Monday ... 6 = Sunday."""
    return F.weekday(_col(ts))


def hour_start(ts: Column | str) -> Column:
    """The timestamp cut to the hour, as ``timestamp_ntz``."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
