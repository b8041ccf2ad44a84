"""Per-visit order totals kept current as orders stream in.

Orders are de-duplicated by order id in the state store, so an order that arrives again is not counted again. Each
micro-batch writes the totals of its new orders per visit to a log of its own; a batch replayed after a failure
replaces its log. The table merges the logs by visit, so it neither loses nor doubles an order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.operators.rollups import MONEY_SUM, ORDER_ID, SESSION_ID
from vitrine.streaming.common import read_log, read_stream, start, write_batch_log
from vitrine.tables import ORDERS

LOG_SCHEMA = (
    "website_session_id long, orders long, revenue_usd decimal(22,2), margin_usd decimal(22,2), "
    "last_order_at timestamp_ntz"
)


def start_session_revenue_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    orders = read_stream(spark, source, ORDERS, max_files_per_trigger).dropDuplicates([ORDER_ID])

    def sink(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy(SESSION_ID).agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("price_usd").cast(MONEY_SUM).alias("revenue_usd"),
            F.sum(F.col("price_usd") - F.col("cogs_usd")).cast(MONEY_SUM).alias("margin_usd"),
            F.max("created_at").alias("last_order_at"),
        )
        write_batch_log(totals, batch_id, f"{table_dir}/visit_totals")

    return start(orders, sink, f"{table_dir}/_checkpoint", output_mode="append", trigger=trigger)


def session_revenue_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Columns: website_session_id, orders, revenue_usd, margin_usd, last_order_at."""
    return read_log(spark, f"{table_dir}/visit_totals", LOG_SCHEMA).groupBy(SESSION_ID).agg(
        F.sum("orders").alias("orders"),
        F.sum("revenue_usd").cast(MONEY_SUM).alias("revenue_usd"),
        F.sum("margin_usd").cast(MONEY_SUM).alias("margin_usd"),
        F.max("last_order_at").alias("last_order_at"),
    )


STREAM_SESSION_REVENUE_UPSERT_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT website_session_id, count(DISTINCT order_id) AS orders,
       CAST(sum(price_usd) AS DECIMAL(22, 2)) AS revenue_usd,
       CAST(sum(price_usd - cogs_usd) AS DECIMAL(22, 2)) AS margin_usd, max(created_at) AS last_order_at
FROM o GROUP BY 1
"""
