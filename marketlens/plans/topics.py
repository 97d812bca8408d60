"""Topic jobs over the broker's message table (batch views of the topics)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import topics as T
from ..operators.metrics import product_categories
from ..sources import store
from ..sources.tables import Tables

DLQ_TOPIC = "review_created.dlq"


def review_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir)("broker_messages").where(F.col("topic") == "review_created")


def order_delivery_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: order lines never delivered on the order topic, deliveries with no line,
    repeated deliveries and deliveries whose price or freight differs from the line."""
    t = Tables(spark, tables_dir)
    return T.order_delivery_check(t("order_lines", ordered=True), t("shop_sellers"), t("broker_messages"),
                                  product_categories(t("shop_products"), t("category_names")))


def review_dead_letters_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters of the review topic with their reason (not written)."""
    return T.dead_letters(T.parse_review_messages(review_messages(spark, tables_dir)))


def review_dead_letters(spark: SparkSession, tables_dir: str, dlq_dir: str | None = None) -> DataFrame:
    """Dead letters of the review topic with their reason; also written to the DLQ folder."""
    dlq_dir = dlq_dir or store.new_run_dir(spark, DLQ_TOPIC)
    dead = review_dead_letters_frame(spark, tables_dir)
    (dead.select(F.lit(DLQ_TOPIC).alias("topic"), "key", "value", "reason",
                 F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))
     .write.mode("errorifexists").parquet(dlq_dir))
    return spark.read.parquet(dlq_dir).select(
        F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"),
        "key", "value", "reason")


def topic_head_sample(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return T.head_sample(Tables(spark, tables_dir)("broker_messages"), n)


def topic_retention(spark: SparkSession, tables_dir: str, as_of: str = "2026-06-08 00:00:00") -> DataFrame:
    return T.apply_retention(Tables(spark, tables_dir)("broker_messages"), as_of)


def event_amplify(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return T.amplify(Tables(spark, tables_dir)("broker_messages"), k)
