"""Question jobs: each reads the raw tables under ``tables_dir`` and answers one question.

Questions about categories work on the daily KPI recompute; questions about products,
buyers or review text work on the raw lines, orders and de-duplicated reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import bundles, delivery, payments, sellers
from ..operators import questions as Q
from ..sources import store
from ..sources.tables import RAW_TABLES, Tables
from .kpi import compute_daily_metrics, first_reviews, read_kpi_table


def _metrics(spark: SparkSession, tables_dir: str, metrics_path: str | None) -> DataFrame:
    """The stored KPI table when a path is given (the daily job keeps it current), else a recompute."""
    if metrics_path:
        return read_kpi_table(spark, metrics_path)
    return compute_daily_metrics(spark, tables_dir)


def _metrics_read_twice(spark: SparkSession, tables_dir: str, metrics_path: str | None) -> DataFrame:
    """For questions that first take a date or a median from the KPIs: a recompute is stored once."""
    metrics = _metrics(spark, tables_dir, metrics_path)
    return metrics if metrics_path else store.stage(metrics)


def top_categories_by_gmv(spark: SparkSession, tables_dir: str, k: int = 5,
                          metrics_path: str | None = None) -> DataFrame:
    return Q.top_categories_by_gmv(_metrics(spark, tables_dir, metrics_path), k)


def top_categories_by_volume(spark: SparkSession, tables_dir: str, measure: str = "units_sold",
                             k: int = 5, metrics_path: str | None = None) -> DataFrame:
    return Q.top_categories_by_volume(_metrics(spark, tables_dir, metrics_path), measure, k)


def category_rating(spark: SparkSession, tables_dir: str, k: int = 5,
                    metrics_path: str | None = None) -> DataFrame:
    return Q.category_rating(_metrics(spark, tables_dir, metrics_path), k)


def category_sales(spark: SparkSession, tables_dir: str, category: str = "furniture_home",
                   metrics_path: str | None = None) -> DataFrame:
    return Q.category_sales(_metrics(spark, tables_dir, metrics_path), category)


def recent_negative_categories(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7,
                               k: int = 5, metrics_path: str | None = None) -> DataFrame:
    return Q.recent_negative_categories(_metrics_read_twice(spark, tables_dir, metrics_path), as_of, days, k)


def voc_breakdown(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    return Q.voc_breakdown(first_reviews(spark, tables_dir), as_of, days)


def kpi_summary(spark: SparkSession, tables_dir: str, metrics_path: str | None = None) -> DataFrame:
    return Q.kpi_summary(_metrics(spark, tables_dir, metrics_path))


def gmv_change_drivers(spark: SparkSession, tables_dir: str, as_of=None,
                       metrics_path: str | None = None) -> DataFrame:
    return Q.gmv_change_drivers(_metrics_read_twice(spark, tables_dir, metrics_path), as_of)


def negative_vs_gmv(spark: SparkSession, tables_dir: str,
                    metrics_path: str | None = None) -> DataFrame:
    return Q.negative_vs_gmv(_metrics(spark, tables_dir, metrics_path))


def category_trend(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30,
                   metrics_path: str | None = None) -> DataFrame:
    return Q.category_trend(_metrics_read_twice(spark, tables_dir, metrics_path), as_of, days)


def declining_products(spark: SparkSession, tables_dir: str, as_of=None, k: int = 10) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.declining_products(t("order_lines"), t("shop_orders"), as_of, k)


def rising_negative_products(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30,
                             k: int = 10) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.rising_negative_products(first_reviews(spark, tables_dir), t("order_lines"), as_of, days, k)


def repurchase_rate(spark: SparkSession, tables_dir: str, min_buyers: int = 5) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.repurchase_rate(t("order_lines"), t("shop_orders"), t("shop_customers"), min_buyers)


def promotion_candidates(spark: SparkSession, tables_dir: str,
                         metrics_path: str | None = None) -> DataFrame:
    return Q.promotion_candidates(_metrics_read_twice(spark, tables_dir, metrics_path))


def customer_churn(spark: SparkSession, tables_dir: str, as_of=None, days: int = 180) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.customer_churn(t("shop_orders"), t("shop_customers"), as_of, days)


def voc_review_text(spark: SparkSession, tables_dir: str, topic: str = "delivery",
                    sentiment: str = "negative", n: int = 20) -> DataFrame:
    return Q.voc_review_text(first_reviews(spark, tables_dir), topic, sentiment, n)


def first_commented_reviews(spark: SparkSession, tables_dir: str, n: int = 500) -> DataFrame:
    return Q.first_commented_reviews(first_reviews(spark, tables_dir), n)


def reviewed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.reviewed_orders(Tables(spark, tables_dir)("order_lines"), first_reviews(spark, tables_dir))


# A trusted example question for the ad-hoc runner: GMV and orders per order status.
DEFAULT_ADHOC_SQL = """
SELECT o.order_status, count(DISTINCT o.order_id) AS orders, sum(l.price) AS gmv
FROM shop_orders o JOIN order_lines l ON l.order_id = o.order_id
GROUP BY o.order_status
ORDER BY gmv DESC, o.order_status
"""


def adhoc_sql(spark: SparkSession, tables_dir: str, sql: str = DEFAULT_ADHOC_SQL,
              max_rows: int = 50, extra_views: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run a trusted Spark SQL SELECT over the analytic tables, at most ``max_rows`` rows.

    The raw tables, the de-duplicated labelled reviews (``review_analysis``) and the KPI
    recompute (``daily_category_metrics``) are registered as temporary views. This is a
    runner for trusted statements, not a security boundary: Spark executes DDL eagerly.
    """
    t = Tables(spark, tables_dir)
    for name in RAW_TABLES:
        t(name).createOrReplaceTempView(name)
    first_reviews(spark, tables_dir).createOrReplaceTempView("review_analysis")
    compute_daily_metrics(spark, tables_dir).createOrReplaceTempView("daily_category_metrics")
    for name, df in (extra_views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql).limit(max_rows)


def payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How orders are paid: per purchase month and payment type."""
    t = Tables(spark, tables_dir)
    return payments.payment_mix(t("order_payments"), t("shop_orders"))


def delivery_delay_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders delivered after their estimate, per customer state and purchase month."""
    t = Tables(spark, tables_dir)
    return delivery.delivery_delay_by_state(t("shop_orders"), t("shop_customers"))


def seller_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and review standing per seller."""
    return sellers.seller_scorecard(Tables(spark, tables_dir)("order_lines"), first_reviews(spark, tables_dir))


def bundle_candidates(spark: SparkSession, tables_dir: str, min_orders: int = 2) -> DataFrame:
    """Pairs of products that share more orders than chance would give them."""
    return bundles.bundle_candidates(Tables(spark, tables_dir)("order_lines"), min_orders)
