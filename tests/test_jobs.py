"""Jobs that go on from an earlier run, the report suite, and limits that fail a run."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from vitrine import jobs
from vitrine.plans import quality


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_jobs_go_on_from_their_state(spark, data_root):
    shop = os.path.join(data_root, "sf0.001")
    state = tempfile.mkdtemp(prefix="run-state-")
    direct = jobs.quarterly_unit_economics(spark, shop)
    for _ in range(2):
        assert _rows(jobs.backfill_quarterly_reports(spark, shop, f"{state}/backfill").select(direct.columns)) == _rows(direct)
    first = _rows(jobs.stream_session_revenue_upsert(spark, shop, f"{state}/revenue"))
    assert first and _rows(jobs.stream_session_revenue_upsert(spark, shop, f"{state}/revenue")) == first
    counts = _rows(jobs.stream_entry_page_counts(spark, shop, f"{state}/pages"))
    assert counts and _rows(jobs.stream_entry_page_counts(spark, shop, f"{state}/pages")) == counts


def test_limits_fail_the_quality_report(spark):
    report = spark.createDataFrame([("orders_repeated_rows", 3), ("items_refunded_twice", 1)], "check_name string, failing long")
    quality.enforce_limits(report, {"orders_repeated_rows": 3})
    with pytest.raises(quality.DataQualityError, match="orders_repeated_rows: 3 > 2"):
        quality.enforce_limits(report, {"orders_repeated_rows": 2})
