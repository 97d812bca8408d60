"""Filling gaps of a stream's review table from the batch source of the same reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics as M
from ..sources import store
from .consumers import (MetricRefresher, PipelinePaths, by_month, metric_months, review_month, review_months,
                        store_in_index)
from .pipeline import ANALYSIS_SCHEMA

BACKFILLED = -1  # the batch number of reviews that no message brought


def add_missing_reviews(reviews: DataFrame, paths: PipelinePaths, lines: DataFrame, products: DataFrame,
                        categories: DataFrame, shift_days: int) -> int:
    """Add the labelled ``reviews`` that the stored table lacks, and recompute the KPIs of their dates.

    Returns how many were added; a second run adds none. Should the stream deliver such a review
    later, its message updates the row as it would any other. Months are replaced behind their
    pointer, the KPIs only if they pass the quality gate. Run it between micro-batches. If a run
    breaks off after the reviews are added, ``plans.streams.repair_metrics`` brings the KPIs up to date.
    """
    spark = reviews.sparkSession
    table = review_months(spark, paths)
    stored = table.read()
    if stored is not None:
        reviews = reviews.join(stored.select("review_id"), "review_id", "left_anti")
    never = F.struct(F.lit(BACKFILLED).cast("long").alias("batch"), F.lit(None).cast("timestamp_ntz").alias("ts"),
                     F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"))
    date = F.date_add(F.to_date("review_creation_date"), shift_days)
    missing = store.stage(reviews.select(
        "review_id", "order_id", F.lit(None).cast("string").alias("product_id"), "review_score", "sentiment", "voc_category",
        "confidence", store.utc_now_literal().alias("analyzed_at"), date.alias("sim_review_date"),
        never.alias("_first"), never.alias("_last"), review_month(date).alias("date_month")))
    added = missing.count()
    if not added:
        return 0
    months = store.partition_values(missing, "date_month")
    old = table.read(months)
    table.replace(missing if old is None else old.unionByName(missing.select(*old.columns)), months, None if table.exists() else 0)
    store_in_index(missing, paths)
    dates = store.stage(missing.select(F.col("sim_review_date").alias("metric_date")).where("metric_date is not null").distinct())
    months = [m for m in months if m != "none"]
    fresh = MetricRefresher(paths, lines, products, categories).recompute(dates, months)
    M.enforce_gate(fresh)
    kpis = metric_months(spark, paths)
    old, rows = kpis.read(months), by_month(fresh)
    if old is not None:
        rows = old.join(F.broadcast(dates), "metric_date", "left_anti").unionByName(rows)  # dates of a calendar
    kpis.replace(rows, months, None if kpis.exists() else 0)
    return added


def reviews_with_origin(spark: SparkSession, paths: PipelinePaths) -> DataFrame:
    """The stored reviews, each marked as brought by the ``stream`` or added by a ``batch``."""
    table = review_months(spark, paths).read()
    if table is None:
        return spark.createDataFrame([], ANALYSIS_SCHEMA).drop("analyzed_at").withColumn("origin", F.lit("stream"))
    origin = F.when(F.col("_last.batch") == BACKFILLED, "batch").otherwise("stream")
    return table.select("review_id", "order_id", "product_id", "review_score", "sentiment", "voc_category", "confidence",
                        "sim_review_date", origin.alias("origin"))
