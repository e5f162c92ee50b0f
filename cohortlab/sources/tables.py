"""Raw marketplace tables: their declared schemas and a lazy loader.

Every table is read with a declared schema so that Spark neither infers types nor
merges file footers, and so that a later projection prunes the Parquet scan down to
the columns a query actually touches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "shop_orders": _schema(
        ("order_id", StringType()),
        ("customer_id", StringType()),
        ("order_status", StringType()),
        ("order_purchase_timestamp", StringType()),
        ("order_approved_at", StringType()),
        ("order_delivered_carrier_date", StringType()),
        ("order_delivered_customer_date", StringType()),
        ("order_estimated_delivery_date", StringType()),
    ),
    "customers": _schema(
        ("customer_id", StringType()),
        ("customer_unique_id", StringType()),
        ("customer_zip_code_prefix", IntegerType()),
        ("customer_city", StringType()),
        ("customer_state", StringType()),
    ),
    "order_items": _schema(
        ("order_id", StringType()),
        ("order_item_id", IntegerType()),
        ("product_id", StringType()),
        ("seller_id", StringType()),
        ("shipping_limit_date", StringType()),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "order_payments": _schema(
        ("order_id", StringType()),
        ("payment_sequential", IntegerType()),
        ("payment_type", StringType()),
        ("payment_installments", IntegerType()),
        ("payment_value", MONEY),
    ),
    "order_reviews": _schema(
        ("review_id", StringType()),
        ("order_id", StringType()),
        ("review_score", IntegerType()),
        ("review_comment_title", StringType()),
        ("review_comment_message", StringType()),
        ("review_creation_date", StringType()),
        ("review_answer_timestamp", StringType()),
    ),
    "products": _schema(
        ("product_id", StringType()),
        ("product_category_name", StringType()),
        ("product_name_length", IntegerType()),
        ("product_description_length", IntegerType()),
        ("product_photos_qty", IntegerType()),
        ("product_weight_g", IntegerType()),
        ("product_length_cm", IntegerType()),
        ("product_height_cm", IntegerType()),
        ("product_width_cm", IntegerType()),
    ),
    "sellers": _schema(
        ("seller_id", StringType()),
        ("seller_zip_code_prefix", IntegerType()),
        ("seller_city", StringType()),
        ("seller_state", StringType()),
    ),
    "category_translation": _schema(
        ("product_category_name", StringType()),
        ("product_category_name_english", StringType()),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Tables the order fact is consolidated from.
ORDER_TABLES: tuple[str, ...] = (
    "shop_orders",
    "customers",
    "order_items",
    "order_payments",
    "order_reviews",
)


def table_path(folder: str, name: str) -> str:
    """Location of a raw table stored as Parquet under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass(frozen=True)
class OrderTables:
    """The five raw tables the order fact is built from, as lazy DataFrames."""

    shop_orders: DataFrame
    customers: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame


def read_order_tables(spark: SparkSession, folder: str) -> OrderTables:
    """Lazily read the five order tables stored under ``folder``."""
    return OrderTables(*(read_table(spark, folder, name) for name in ORDER_TABLES))
