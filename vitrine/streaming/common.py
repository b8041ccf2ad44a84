"""Shared pieces of the streaming jobs: reading a shop table as a file stream, idempotent
micro-batch sinks, and running a query to the end of the available input.

Sinks are written with ``foreachBatch``. A micro-batch that is replayed after a failure has the same
batch id and the same rows (the source offsets and the state store are checkpointed), so each sink
either replaces that batch's own output (a change log partitioned by batch id) or guards its merge
with the batch id; neither loses nor doubles rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.tables import SCHEMAS, table_path

BATCH_ID = "batch_id"

# Keeps the state of visits, hits and orders on the executors' disks instead of in their memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_path(folder: str, table: str) -> str:
    """A path pattern the file stream source accepts for a table stored as ``<folder>/<table>.parquet``
    (a single file or a folder of files)."""
    return table_path(folder, table) + "*"


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``table`` rows arriving as parquet files at ``path``, read with the declared schema. Streams of this
    session keep their state in :data:`STATE_STORE`."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def write_batch_log(batch: DataFrame, batch_id: int, log_dir: str) -> None:
    """Append one micro-batch's rows to a change log partitioned by batch id; a replayed batch
    replaces its own partition."""
    (
        batch.withColumn(BATCH_ID, F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_ID)
        .parquet(log_dir)
    )


def batch_logger(log_dir: str) -> Callable[[DataFrame, int], None]:
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_log(batch, batch_id, log_dir)

    return sink


def start(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` into a ``foreachBatch`` sink with its checkpoint; by default it processes
    what is available and stops (``availableNow``)."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait until each query has processed its available input (or raise its error)."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def read_log(spark: SparkSession, log_dir: str, schema: str) -> DataFrame:
    """The change log, or an empty frame of ``schema`` when no batch wrote rows yet."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(log_dir)
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, {BATCH_ID} long")
