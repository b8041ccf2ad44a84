"""Merging batches of visit rows into the clean visits table by visit id.

A commit checks the rows of its batches, writes them to a new folder and then adds the batches to the commit log.
Nothing is ever replaced, so a stop at any moment loses nothing: a folder that the log does not name is never read,
and the next run goes on with the first batch that is not in the log.

Reading merges the commits. Of each visit id the row of the latest batch counts (by key, the batch without one
last), so applying a batch again, or an older one after newer ones, changes nothing. A daily batch costs in
proportion to that day; :func:`compact_visits_table` merges the days so far into one folder to keep reads cheap.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.sources.loaders import REASON, checked_rows, normalise_sessions, session_rules
from vitrine.tables import SCHEMAS, SESSIONS

KEY = "website_session_id"
BATCH = "_batch"
COMMIT = "_commit"
COLUMNS = SCHEMAS[SESSIONS].fieldNames()
# A log row without a batch stands for a folder that holds all commits before it.
LOG_SCHEMA = "commit long, batch string, folder string, committed_at timestamp_ntz"


def _log(spark: SparkSession, table_dir: str) -> list[Row]:
    """The commit log, which has one row for each batch applied."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{table_dir}/_commits").collect()
    except AnalysisException:
        return []


def _commit(rows: DataFrame, table_dir: str, number: int, batches: list[str | None]) -> None:
    """Write ``rows`` to a new folder and record it; the log entry is one file, so it appears as a whole."""
    folder = f"data/{number:08d}-{uuid.uuid4().hex}"
    rows.write.parquet(f"{table_dir}/{folder}")
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    entries = rows.sparkSession.createDataFrame([(number, batch, folder, stamp) for batch in batches], LOG_SCHEMA)
    entries.coalesce(1).write.mode("append").parquet(f"{table_dir}/_commits")


def _next_number(log: list[Row]) -> int:
    return max((entry.commit for entry in log), default=0) + 1


def _committed_rows(spark: SparkSession, table_dir: str, log: list[Row]) -> DataFrame:
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[SESSIONS])
    folders = sorted({f"{table_dir}/{entry.folder}" for entry in log})
    schema += f", {BATCH} string, {REASON} string, {COMMIT} long"
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _merged(spark: SparkSession, table_dir: str, log: list[Row]) -> DataFrame:
    """The winning row of each visit id, with its batch and commit."""
    base = max((entry.commit for entry in log if entry.batch is None), default=0)
    rows = _committed_rows(spark, table_dir, [entry for entry in log if entry.commit >= base]).where(f"{REASON} is null")
    latest = Window.partitionBy(KEY).orderBy(F.desc_nulls_first(BATCH), F.desc(COMMIT))
    return rows.withColumn("_nth", F.row_number().over(latest)).where("_nth = 1").drop("_nth")


def read_visits_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged visits table, one row per id, in the column order of the visits schema."""
    return normalise_sessions(_merged(spark, table_dir, _log(spark, table_dir)).select(*COLUMNS))


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """The bad rows of each batch with their ``reason``, as of the batch's latest commit."""
    log = [entry for entry in _log(spark, table_dir) if entry.batch is not None]
    latest = spark.createDataFrame(log, LOG_SCHEMA).groupBy("batch").agg(F.max("commit").alias(COMMIT))
    bad = _committed_rows(spark, table_dir, log).where(f"{REASON} is not null").withColumn("batch", _batch_key(F.col(BATCH)))
    return bad.join(latest, ["batch", COMMIT], "left_semi").select(*COLUMNS, REASON)


def compact_visits_table(spark: SparkSession, table_dir: str) -> None:
    """Merge all commits into one folder, from which later reads start. Earlier folders stay for the quarantine."""
    log = _log(spark, table_dir)
    _commit(_merged(spark, table_dir, log), table_dir, _next_number(log), [None])


def _batch_key(batch: Column) -> Column:
    return F.coalesce(batch.cast("string"), F.lit("~null"))


def upsert_batches(
    spark: SparkSession,
    batches: DataFrame,
    batch_col: str,
    table_dir: str,
    batches_per_commit: int = 1,
    stop_after_commits: int | None = None,
    rerun: bool = False,
) -> int:
    """Merge the batches of ``batches`` (rows grouped by ``batch_col``) into the table at ``table_dir`` in batch
    order, skipping batches already committed unless ``rerun``.

    To catch up on many batches, ``batches_per_commit`` writes several at once; as each row keeps its batch, the
    result is that of one at a time. If ``batches`` is partitioned by ``batch_col``, a commit reads only its own
    batches. ``stop_after_commits`` ends the run early. Returns the number of commits made.
    """
    key = _batch_key(F.col(batch_col))
    keys = sorted(row[0] for row in batches.select(key).distinct().collect())
    log = _log(spark, table_dir)
    if not rerun:
        done = {entry.batch for entry in log}
        keys = [k for k in keys if k not in done]
    number = _next_number(log)
    groups = [keys[i : i + batches_per_commit] for i in range(0, len(keys), batches_per_commit)][:stop_after_commits]
    for commit, group in enumerate(groups, number):
        incoming = batches.where(key.isin(group)).select(*COLUMNS, F.col(batch_col).cast("string").alias(BATCH))
        rows = checked_rows(incoming, [KEY, BATCH], session_rules(), few_per_key=True)
        _commit(rows.withColumn(COMMIT, F.lit(commit).cast("long")), table_dir, commit, group)
    return len(groups)
