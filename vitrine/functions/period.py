"""Which rows an analysis keeps, by their timestamp.

The shop reports drop calendar year 2015, which the data covers only in part, and rows with no time.
The test is written as timestamp ranges rather than ``year(ts) != 2015`` so that Spark pushes it into
the parquet scan (``PushedFilters``) and skips row groups; ``year()`` would not be pushed.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: datetime) -> Column:
    """A ``timestamp_ntz`` literal (wall clock, no time zone), folded to a constant by Catalyst."""
    return F.expr(f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'")


@dataclass(frozen=True)
class Period:
    """Rows whose time is not null, not in any of ``exclude_years`` and inside ``[start, end)``."""

    exclude_years: tuple[int, ...] = (2015,)
    start: datetime | None = None
    end: datetime | None = None

    def keeps(self, ts: Column | str) -> Column:
        ts = F.col(ts) if isinstance(ts, str) else ts
        cond = ts.isNotNull()
        for year in self.exclude_years:
            cond = cond & ((ts < ntz(datetime(year, 1, 1))) | (ts >= ntz(datetime(year + 1, 1, 1))))
        if self.start is not None:
            cond = cond & (ts >= ntz(self.start))
        if self.end is not None:
            cond = cond & (ts < ntz(self.end))
        return cond


# The period of the shop reports: everything but 2015 and rows without a time.
ANALYSIS_PERIOD = Period()

# Every row with a time, all years.
ALL_TIMES = Period(exclude_years=())
