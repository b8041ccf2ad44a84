"""Ratios of aggregates: null on a zero or null denominator, as a double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str, scale: float | None = None) -> Column:
    """``num / den`` (then ``* scale``), null when ``den`` is 0 or null.

    Both sides are cast to double first, so money sums (decimals) are divided after being summed
    exactly, and counts do not become decimals.
    """
    out = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return out * F.lit(float(scale)) if scale is not None else out


def percent(num: Column | str, den: Column | str) -> Column:
    """``num / den * 100``, null on a zero denominator."""
    return ratio(num, den, 100.0)


def scaled_percent(num: Column | str, den: Column | str) -> Column:
    """``num * 100 / den`` (multiplication first), null on a zero denominator."""
    return F.try_divide(_col(num).cast("double") * F.lit(100.0), _col(den).cast("double"))
