"""Streaming jobs survive a stop and a replayed micro-batch: input arrives as several files in
shuffled row order (late and out-of-order hits), the stream is stopped half-way and restarted, and
the last batch is replayed as after a crash; the result still equals the batch answer."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from compare import assert_matches_sql, duck
from vitrine.streaming import checkout_steps, common, entry_pages, hourly_channels, session_revenue
from vitrine.tables import ORDERS, PAGEVIEWS, SESSIONS, table_path

PARTS = 6


def _split(src_dir: str, table: str, dest: str, parts: int = PARTS) -> list[str]:
    """Write the table's rows, shuffled, as ``parts`` files; returns the file paths in write order."""
    t = pq.read_table(table_path(src_dir, table))
    df = t.to_pandas().sample(frac=1.0, random_state=11)
    # Every row also arrives a second time in a later file, as a repeated delivery.
    df = df._append(df.sample(frac=0.1, random_state=5))
    import pyarrow as pa

    paths = []
    step = (len(df) + parts - 1) // parts
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(df.iloc[i * step : (i + 1) * step], schema=t.schema, preserve_index=False), path)
        paths.append(path)
    return paths


def _stage(paths: list[str], incoming: str, upto: int) -> None:
    for p in paths[:upto]:
        target = os.path.join(incoming, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def _replay_last_batch(checkpoint: str) -> None:
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    # Forget that the last batch finished, as if the run had stopped inside its sink.
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


CASES = {
    "entry_pages": (PAGEVIEWS, entry_pages.start_entry_page_stream, entry_pages.entry_page_counts, entry_pages.STREAM_ENTRY_PAGE_COUNTS_SQL, "_checkpoint"),
    "hourly_channels": (
        SESSIONS,
        hourly_channels.start_hourly_channel_stream,
        hourly_channels.hourly_channel_sessions,
        hourly_channels.STREAM_HOURLY_CHANNEL_SESSIONS_SQL,
        "_checkpoint",
    ),
    "checkout_steps": (PAGEVIEWS, checkout_steps.start_checkout_stream, checkout_steps.checkout_step_counts, checkout_steps.STREAM_CHECKOUT_STEP_COUNTS_SQL, "_checkpoint"),
    "session_revenue": (
        ORDERS,
        session_revenue.start_session_revenue_stream,
        session_revenue.session_revenue_table,
        session_revenue.STREAM_SESSION_REVENUE_UPSERT_SQL,
        "_checkpoint",
    ),
}


def _run(start_fn, spark, incoming, out):
    q = start_fn(spark, incoming + "/*.parquet", out, max_files_per_trigger=1)
    common.run_to_end(*(q if isinstance(q, tuple) else (q,)))


@pytest.mark.parametrize("case", sorted(CASES))
def test_stream_restart_and_replay(spark, data_root, case):
    table, start_fn, result_fn, sql, ck = CASES[case]
    src = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="run-stream-")
    files, incoming, out = os.path.join(work, "files"), os.path.join(work, "incoming"), os.path.join(work, "out")
    os.makedirs(files)
    os.makedirs(incoming)
    paths = _split(src, table, files)

    _stage(paths, incoming, PARTS // 2)
    _run(start_fn, spark, incoming, out)
    _stage(paths, incoming, PARTS)
    _run(start_fn, spark, incoming, out)
    _replay_last_batch(os.path.join(out, ck))
    _run(start_fn, spark, incoming, out)

    assert_matches_sql(result_fn(spark, out), duck(src), sql, case)
