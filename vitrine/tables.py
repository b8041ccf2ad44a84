"""The shop tables: names, declared schemas and a lazy reader.

Every analysis takes a :class:`ShopTables`, so the same code runs on parquet folders, on tables a
loader has just cleaned, or on small frames built in a test.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SESSIONS = "website_sessions"
PAGEVIEWS = "website_pageviews"
ORDERS = "shop_orders"
ITEMS = "order_items"
REFUNDS = "order_item_refunds"
PRODUCTS = "products"
AD_SPEND = "ad_spend"

TABLE_NAMES = (SESSIONS, PAGEVIEWS, ORDERS, ITEMS, REFUNDS, PRODUCTS, AD_SPEND)

_MONEY = T.DecimalType(12, 2)
_TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    SESSIONS: T.StructType(
        [
            T.StructField("website_session_id", T.LongType()),
            T.StructField("created_at", _TS),
            T.StructField("user_id", T.LongType()),
            T.StructField("is_repeat_session", T.IntegerType()),
            T.StructField("utm_source", T.StringType()),
            T.StructField("utm_campaign", T.StringType()),
            T.StructField("utm_content", T.StringType()),
            T.StructField("device_type", T.StringType()),
            T.StructField("http_referer", T.StringType()),
        ]
    ),
    PAGEVIEWS: T.StructType(
        [
            T.StructField("website_pageview_id", T.LongType()),
            T.StructField("created_at", _TS),
            T.StructField("website_session_id", T.LongType()),
            T.StructField("pageview_url", T.StringType()),
        ]
    ),
    ORDERS: T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("created_at", _TS),
            T.StructField("website_session_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("primary_product_id", T.IntegerType()),
            T.StructField("items_purchased", T.IntegerType()),
            T.StructField("price_usd", _MONEY),
            T.StructField("cogs_usd", _MONEY),
        ]
    ),
    ITEMS: T.StructType(
        [
            T.StructField("order_item_id", T.LongType()),
            T.StructField("created_at", _TS),
            T.StructField("order_id", T.LongType()),
            T.StructField("product_id", T.IntegerType()),
            T.StructField("is_primary_item", T.IntegerType()),
            T.StructField("price_usd", _MONEY),
            T.StructField("cogs_usd", _MONEY),
        ]
    ),
    REFUNDS: T.StructType(
        [
            T.StructField("order_item_refund_id", T.LongType()),
            T.StructField("created_at", _TS),
            T.StructField("order_item_id", T.LongType()),
            T.StructField("order_id", T.LongType()),
            T.StructField("refund_amount_usd", _MONEY),
        ]
    ),
    PRODUCTS: T.StructType(
        [
            T.StructField("product_id", T.IntegerType()),
            T.StructField("created_at", _TS),
            T.StructField("product_name", T.StringType()),
        ]
    ),
    AD_SPEND: T.StructType(
        [
            T.StructField("ad_spend_id", T.LongType()),
            T.StructField("created_at", _TS),
            T.StructField("ad_group_id", T.LongType()),
            T.StructField("utm_source", T.StringType()),
            T.StructField("utm_campaign", T.StringType()),
            T.StructField("device_type", T.StringType()),
            T.StructField("clicks", T.IntegerType()),
            T.StructField("spend_usd", _MONEY),
        ]
    ),
}

# The column that identifies a row of each table; rows equal in it are copies of one record.
KEYS = {
    SESSIONS: "website_session_id",
    PAGEVIEWS: "website_pageview_id",
    ORDERS: "order_id",
    ITEMS: "order_item_id",
    REFUNDS: "order_item_refund_id",
    PRODUCTS: "product_id",
    AD_SPEND: "ad_spend_id",
}


def table_path(path: str, name: str) -> str:
    """Location of one table below a folder of tables (``<path>/<name>.parquet``)."""
    return f"{path.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one shop table with its declared schema (no inference, no footer sampling)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(path, name))


@dataclass
class ShopTables:
    """The shop tables as DataFrames; read on first use when built from a path."""

    spark: SparkSession
    path: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_path(cls, spark: SparkSession, path: str) -> ShopTables:
        return cls(spark=spark, path=path)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> ShopTables:
        """Build from DataFrames keyed by table name (``website_sessions=...``)."""
        unknown = set(frames) - set(TABLE_NAMES)
        if unknown:
            raise ValueError(f"unknown shop tables: {sorted(unknown)}")
        return cls(spark=spark, frames=dict(frames))

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.path is None:
                raise KeyError(f"table {name} was not given")
            self.frames[name] = read_table(self.spark, self.path, name)
        return self.frames[name]

    def has(self, name: str) -> bool:
        return self.path is not None or name in self.frames

    def replace(self, **frames: DataFrame) -> ShopTables:
        """A copy with some tables swapped, e.g. for the cleaned output of a loader."""
        merged = {n: f for n, f in self.frames.items()}
        merged.update(frames)
        return ShopTables(spark=self.spark, path=self.path, frames=merged)

    def shared(self, step: str, build: Callable[[], DataFrame], *settings: Hashable) -> DataFrame:
        """The rows of ``build``, a step that several reports start from. Here each report computes it for itself;
        :class:`~vitrine.kept_tables.KeptTables` does so once for each of the ``settings`` it depends on."""
        return build()

    @property
    def sessions(self) -> DataFrame:
        return self.table(SESSIONS)

    @property
    def pageviews(self) -> DataFrame:
        return self.table(PAGEVIEWS)

    @property
    def orders(self) -> DataFrame:
        return self.table(ORDERS)

    @property
    def items(self) -> DataFrame:
        return self.table(ITEMS)

    @property
    def refunds(self) -> DataFrame:
        return self.table(REFUNDS)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS)

    @property
    def ad_spend(self) -> DataFrame:
        return self.table(AD_SPEND)
