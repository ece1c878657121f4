"""The nine raw marketplace tables and a lazy loader for them.

Column names follow the marketplace exports. Each table is read only when a
job first touches it, and Catalyst prunes the columns a job does not use, so
loading "all tables" costs nothing until an action runs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The raw exports and their columns, in file order.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "order_header": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "order_customers": (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "order_payments": (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "order_reviews": (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    "products": (
        "product_id",
        "product_category_name",
        "product_name_length",
        "product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "geolocation": ("zip_prefix", "lat", "lng", "city", "state"),
    "category_translation": ("product_category_name", "product_category_name_english"),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_COLUMNS)


def text_schema(table: str) -> T.StructType:
    """All-text schema of a raw table, for reading exports without type guessing."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]])


@dataclass
class RawTables:
    """Lazily loaded raw tables of one export.

    `loader(name)` returns the DataFrame of a table; results are memoised so
    every job sees one DataFrame per table and Spark can reuse its scan.
    """

    loader: object
    _frames: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "RawTables":
        """Tables stored as `<folder>/<name>.parquet`."""
        root = folder.rstrip("/")
        return cls(lambda name: spark.read.parquet(f"{root}/{name}.parquet"))

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> "RawTables":
        """Tables given as DataFrames, e.g. read from CSV or built in a test."""
        return cls(lambda name: frames[name])

    def table(self, name: str) -> DataFrame:
        if name not in RAW_COLUMNS:
            raise KeyError(f"unknown raw table {name!r}")
        if name not in self._frames:
            self._frames[name] = self.loader(name)
        return self._frames[name]

    @property
    def order_header(self) -> DataFrame:
        return self.table("order_header")

    @property
    def order_customers(self) -> DataFrame:
        return self.table("order_customers")

    @property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def order_payments(self) -> DataFrame:
        return self.table("order_payments")

    @property
    def order_reviews(self) -> DataFrame:
        return self.table("order_reviews")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @property
    def geolocation(self) -> DataFrame:
        return self.table("geolocation")

    @property
    def category_translation(self) -> DataFrame:
        return self.table("category_translation")
