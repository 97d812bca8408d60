"""Loading jobs: the raw snapshot, the CSV round trip, the referential sample and the
review-analysis merge."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit, dedupe, questions, reviews
from ..sources import csvio, store
from ..sources.tables import ORD, RAW_TABLES, Tables
from ..sources.versions import VersionHistory


def raw_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The eight tables as loaded: declared schemas, reviews de-duplicated (first row)."""
    t = Tables(spark, tables_dir)
    out = {name: t(name) for name in RAW_TABLES if name != "order_reviews"}
    out["order_reviews"] = dedupe.dedupe_first(t("order_reviews", ordered=True)).drop(ORD)
    return {name: out[name] for name in RAW_TABLES}


def row_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """One row per stored table: table_name, row_count (a single job)."""
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), F.col("row_count").cast("long"))
             for name, path in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def raw_snapshot_load(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Replace every stored raw table whole and report the stored row counts.

    Each load writes every table as a new numbered version under ``store_dir/<table>``;
    readers take the latest (``store.latest_batch``), so a load replaces the tables
    whole without deleting what an earlier load wrote.
    """
    store_dir = store_dir or store.new_run_dir(spark, "raw_snapshot")
    paths = {}
    for name, df in raw_tables(spark, tables_dir).items():
        version = store.write_next_batch(df, f"{store_dir}/{name}")
        paths[name] = store.batch_dir(f"{store_dir}/{name}", version)
    return row_counts(spark, paths)


def csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the eight tables as headed CSV, rows in table order; return order_reviews read back."""
    out_dir = out_dir or store.new_run_dir(spark, "csv_export")
    t = Tables(spark, tables_dir)
    for name in RAW_TABLES:
        csvio.write_csv(t(name, ordered=True).orderBy(ORD).drop(ORD), f"{out_dir}/{name}")
    # Only empty fields are missing here, so text such as 'NA' round-trips unchanged.
    return csvio.read_table_csv(spark, f"{out_dir}/order_reviews", "order_reviews", null_tokens=("",), ordered=True)


class EmptySampleError(ValueError):
    """Raised when no reviewed order is available to sample."""


def referential_sample(spark: SparkSession, tables_dir: str, n: int = 5000,
                       out_dir: str | None = None) -> DataFrame:
    """Cut the raw tables down to the first ``n`` reviewed orders and what they refer to."""
    out_dir = out_dir or store.new_run_dir(spark, "referential_sample")
    raw = raw_tables(spark, tables_dir)
    chosen = (questions.reviewed_orders(raw["order_lines"], raw["order_reviews"])
              .orderBy("order_id").limit(n))
    chosen = store.stage(chosen)
    if chosen.isEmpty():
        raise EmptySampleError("no reviewed orders to sample")
    pick = chosen
    orders = raw["shop_orders"].join(pick, "order_id", "left_semi")
    lines = raw["order_lines"].join(pick, "order_id", "left_semi")
    kept = {
        "category_names": raw["category_names"],
        "shop_customers": raw["shop_customers"].join(orders.select("customer_id"), "customer_id", "left_semi"),
        "shop_sellers": raw["shop_sellers"].join(lines.select("seller_id"), "seller_id", "left_semi"),
        "shop_products": raw["shop_products"].join(lines.select("product_id"), "product_id", "left_semi"),
        "shop_orders": orders,
        "order_lines": lines,
        "order_payments": raw["order_payments"].join(pick, "order_id", "left_semi"),
        "order_reviews": raw["order_reviews"].join(pick, "order_id", "left_semi"),
    }
    paths = {}
    for name, df in kept.items():
        paths[name] = f"{out_dir}/{name}"
        df.write.mode("errorifexists").parquet(paths[name])
    return row_counts(spark, paths)


def review_analysis_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fold every review row, in file order, into the keyed review-analysis table."""
    rows = reviews.label_reviews(Tables(spark, tables_dir)("order_reviews", ordered=True))
    rows = rows.withColumn("review_date", F.to_date("review_creation_date"))
    merged = reviews.merge_review_analysis(rows, ORD, "review_date")
    out_dir = out_dir or store.new_run_dir(spark, "review_analysis")
    merged.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def raw_reference_audit(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Count broken references and impossible scores per rule, and copy the offending rows to a quarantine.

    The quarantine at ``quarantine_path`` is a new numbered version per run: (rule, row as JSON).
    """
    table = Tables(spark, tables_dir)
    values = store.stage(audit.checked_values(table))
    store.write_next_batch(audit.offending_rows(table, values), quarantine_path or store.new_run_dir(spark, "quarantine"), "rule")
    return audit.reference_report(values)


def order_history(spark: SparkSession, tables_dir: str) -> VersionHistory:
    """The orders as known at the end of every quarter with purchases, a version each; undated ones are in all."""
    orders = Tables(spark, tables_dir)("shop_orders")
    last_day = F.last_day(F.add_months(F.trunc("order_purchase_timestamp", "quarter"), 2))
    history = VersionHistory(spark, "order_versions")
    dated = orders.withColumn("quarter_end", last_day)
    quarters = sorted(r[0] for r in dated.select("quarter_end").where("quarter_end is not null").distinct().collect())
    staged = history.stage(dated, "quarters", set(range(1, len(quarters) + 1)))
    for end in quarters:
        history.add(staged.where(F.col("quarter_end").isNull() | (F.col("quarter_end") <= F.lit(end))).drop("quarter_end"), end)
    return history


def stored_version_cleanup(spark: SparkSession, tables_dir: str, as_of=None, retention_days: int = 180,
                           in_use: frozenset[int] = frozenset({1})) -> DataFrame:
    """Store the order table's quarterly versions, delete those past their retention, and list what is left."""
    history = order_history(spark, tables_dir)
    history.clean_up(retention_days, as_of, in_use)
    return history.listing()
