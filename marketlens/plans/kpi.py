"""Review labelling, the daily KPI recompute and the KPI table maintenance jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dedupe, metrics, reviews
from ..sources import store
from ..sources.tables import ORD, Tables

KPI_PARTITION = "metric_month"


def first_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The de-duplicated, labelled reviews every KPI job starts from."""
    return reviews.labelled_first_reviews(Tables(spark, tables_dir)("order_reviews", ordered=True))


def review_labels_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment and complaint topic for every distinct review."""
    return reviews.review_labels(Tables(spark, tables_dir)("order_reviews", ordered=True))


def review_dedupe_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First row per review_id in file order."""
    return dedupe.dedupe_first(Tables(spark, tables_dir)("order_reviews", ordered=True)).drop(ORD)


def review_dedupe_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest row per review_id by creation date; NULL dates last, ties by file order."""
    return dedupe.dedupe_latest(Tables(spark, tables_dir)("order_reviews", ordered=True)).drop(ORD)


def review_line_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled reviews joined to every line of their order and its product category."""
    t = Tables(spark, tables_dir)
    return metrics.review_line_facts(first_reviews(spark, tables_dir), t("order_lines"),
                                     t("shop_products"), t("category_names"))


def compute_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven daily measures per (review date, category), not yet stored."""
    t = Tables(spark, tables_dir)
    return metrics.daily_category_metrics(metrics.kpi_facts(
        first_reviews(spark, tables_dir), t("order_lines"), t("shop_products"), t("category_names")))


def with_load_stamp(df: DataFrame, loaded_at: _dt.datetime | None = None) -> DataFrame:
    return df.select(
        *metrics.METRIC_COLUMNS,
        store.utc_now_literal(loaded_at).alias("loaded_at"),
        F.date_format("metric_date", "yyyy-MM").alias(KPI_PARTITION),
    )


def read_kpi_table(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a stored KPI table."""
    df = store.latest_batch(spark, path)
    if df is None:
        raise FileNotFoundError(f"no KPI table under {path}")
    return df.select(*metrics.METRIC_COLUMNS, "loaded_at")


def upsert_metrics(spark: SparkSession, table_path: str, rows: DataFrame,
                   loaded_at: _dt.datetime | None = None) -> None:
    """Upsert ``rows`` on (metric_date, category) as a new version of the KPI table.

    The table is an aggregate (days x categories), so each publish writes it whole as a
    new numbered version, partitioned by month; older versions are left in place.
    """
    stamped = with_load_stamp(rows, loaded_at)
    old = store.latest_batch(spark, table_path)
    merged = stamped if old is None else metrics.upsert_rows(old.select(*stamped.columns), stamped)
    store.write_next_batch(merged, table_path, KPI_PARTITION)


def publish_metrics(spark: SparkSession, new_rows: DataFrame, table_path: str,
                    loaded_at: _dt.datetime | None = None) -> dict:
    """Gate, then upsert ``new_rows`` into the KPI table on (metric_date, category).

    The rows are staged first so the gate and the write see the same data and the
    expensive join runs once.
    """
    staged = store.stage(new_rows)
    gate = metrics.enforce_gate(staged)
    upsert_metrics(spark, table_path, staged, loaded_at)
    return gate


def daily_kpi_recompute(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                        loaded_at: _dt.datetime | None = None) -> DataFrame:
    """The flagship daily batch: recompute, gate, upsert, and return the stored rows."""
    table_path = table_path or store.new_run_dir(spark, "daily_category_metrics")
    publish_metrics(spark, compute_daily_metrics(spark, tables_dir), table_path, loaded_at)
    return read_kpi_table(spark, table_path).select(*metrics.METRIC_COLUMNS)


def kpi_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate's one-row report over a fresh recompute."""
    return metrics.quality_gate(compute_daily_metrics(spark, tables_dir))


def kpi_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day quality rules over a fresh recompute: what a KPI load should be checked for
    beyond the one-row gate (sudden GMV swings, row-count drops, impossible counts)."""
    return metrics.quality_rules(compute_daily_metrics(spark, tables_dir))


def daily_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-side sales per purchase date and category, beside the review-dated KPIs."""
    t = Tables(spark, tables_dir)
    return metrics.daily_category_sales(t("order_lines"), t("shop_orders"), t("shop_products"),
                                        t("category_names"))


def _first_half_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ceil(n/2) review rows in file order."""
    r = Tables(spark, tables_dir)("order_reviews", ordered=True)
    # Rank rows by (file, row) without a global sort: per-file row counts give offsets.
    per_file = r.groupBy(F.col(ORD)["file"].alias("_f")).agg(F.count(F.lit(1)).alias("_n"))
    from pyspark.sql import Window
    w = Window.orderBy("_f").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("_f", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_base"),
                              F.sum("_n").over(Window.partitionBy()).alias("_total"))
    pos = (r.join(offsets, F.col(ORD)["file"] == F.col("_f"))
           .withColumn("_pos", F.col("_base") + F.col(ORD)["row"]))
    half = pos.where(F.col("_pos") < F.ceil(F.col("_total") / 2)).drop("_f", "_base", "_total", "_pos")
    return half


def kpi_merge(spark: SparkSession, tables_dir: str, since: str = "2023-01-01",
              loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Upsert a newer computation into a stored KPI table.

    The stored table is the KPI recompute over the first half of the review rows; the
    newer rows are the recompute over all rows from ``since`` on. Matched keys take
    every new measure; stored keys without a new row keep their values.
    """
    t = Tables(spark, tables_dir)
    lines, products, cats = t("order_lines"), t("shop_products"), t("category_names")
    old_reviews = reviews.labelled_first_reviews(_first_half_reviews(spark, tables_dir))
    old = metrics.daily_category_metrics(metrics.kpi_facts(old_reviews, lines, products, cats))
    path = store.new_run_dir(spark, "kpi_merge")
    publish_metrics(spark, old, path, loaded_at)
    new = compute_daily_metrics(spark, tables_dir).where(F.col("metric_date") >= F.lit(since).cast("date"))
    upsert_metrics(spark, path, store.stage(new), loaded_at)
    return read_kpi_table(spark, path).select(*metrics.METRIC_COLUMNS)
