"""Declared schemas and scans of the raw shop tables.

Tables are read with explicit schemas, never inferred. Several operators depend on the
row order of the source files (the first review row wins, an order's first line names
its seller), so scans can attach ``_ord``: a struct of the file path and the row index
inside that file. It comes from Parquet's hidden ``_metadata`` columns, so it is exact,
costs no shuffle and survives any later repartitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
B = T.BooleanType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "category_names": _schema(
        ("product_category_name", S), ("product_category_name_english", S)),
    "shop_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S)),
    "shop_sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S)),
    "shop_products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
        ("product_description_lenght", I), ("product_photos_qty", I), ("product_weight_g", I),
        ("product_length_cm", I), ("product_height_cm", I), ("product_width_cm", I)),
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS)),
    "order_lines": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY)),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", MONEY)),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", TS),
        ("review_answer_timestamp", TS)),
    "broker_messages": _schema(
        ("topic", S), ("partition", I), ("offset", L), ("key", S), ("value", S),
        ("timestamp", TS)),
    "text_vectors": _schema(
        ("source", S), ("source_id", S), ("model", S),
        ("vector", T.ArrayType(T.FloatType(), True)), ("created_at", TS)),
    "access_keys": _schema(
        ("id", S), ("key_hash", S), ("name", S), ("team", S), ("is_active", B),
        ("created_at", TS)),
    "gateway_calls": _schema(
        ("request_id", S), ("presented_key", S), ("endpoint", S), ("query_text", S),
        ("agent_type", S), ("session_id", S), ("cache_hit", B), ("latency_ms", I),
        ("status", S), ("generated_sql", S), ("rows_returned", I), ("model", S),
        ("created_at", TS)),
    "gateway_results": _schema(("request_id", S), ("row_no", L), ("row_json", S)),
    "model_calls": _schema(
        ("call_id", L), ("request_id", S), ("provider", S), ("model", S), ("created_at", TS),
        ("prompt_tokens", I), ("completion_tokens", I)),
    "model_prices": _schema(
        ("model", S), ("valid_from", TS), ("prompt_usd_per_million", MONEY),
        ("completion_usd_per_million", MONEY)),
}

# The eight raw exports of the shop, in load order.
RAW_TABLES = (
    "category_names", "shop_customers", "shop_sellers", "shop_products",
    "shop_orders", "order_lines", "order_payments", "order_reviews",
)

ORD = "_ord"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, ordered: bool = False) -> DataFrame:
    """Scan one table with its declared schema; ``ordered`` adds the file-order column."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    return with_file_order(df) if ordered else df


def with_file_order(df: DataFrame) -> DataFrame:
    """Attach ``_ord`` = (file path, row index in file); must be applied right at the scan."""
    return df.withColumn(
        ORD,
        F.struct(F.col("_metadata.file_path").alias("file"),
                 F.col("_metadata.row_index").alias("row")),
    )


def ord_col() -> Column:
    return F.col(ORD)


class Tables:
    """Lazy accessors for the raw tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __call__(self, name: str, ordered: bool = False) -> DataFrame:
        return read_table(self.spark, self.base_dir, name, ordered)
