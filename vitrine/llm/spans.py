"""Columns over arrays of spans: structs with ``kind``, ``start`` and ``end``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def span_list(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
