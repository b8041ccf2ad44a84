"""Column-level building blocks: periods, ratios, calendar keys and channel rules."""

from vitrine.functions.calendar import hour_start, month_start, quarter_of, week_start, weekday_of, year_of
from vitrine.functions.channels import channel_group, classify, search_type, source_channel, traffic_channel
from vitrine.functions.period import ALL_TIMES, ANALYSIS_PERIOD, Period, ntz
from vitrine.functions.ratios import percent, ratio, scaled_percent

__all__ = [
    "ALL_TIMES",
    "ANALYSIS_PERIOD",
    "Period",
    "channel_group",
    "classify",
    "hour_start",
    "month_start",
    "ntz",
    "percent",
    "quarter_of",
    "ratio",
    "scaled_percent",
    "search_type",
    "source_channel",
    "traffic_channel",
    "week_start",
    "weekday_of",
    "year_of",
]
