"""Daily per-category KPIs: the fact join, the seven measures and the quality gate.

Plan shape: order lines are first folded map-side into one row per (order, product)
with their price sum and unit count, so repeated units, and any order whose lines are
mostly copies, shrink before they are shuffled. Reviews and these line groups then meet
in one shuffle on order_id; products and category names are dimensions the planner
broadcasts when their size allows. The measures are computed in two aggregation
levels. Level one groups by (date, category, order, review) and needs no new shuffle
when the join output is already hash-partitioned on order_id. Since a review belongs to
one order and one date, the three "distinct reviews with flag X" measures become plain
sums at level two, leaving a single distinct count (orders) that Spark plans without
row expansion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.store import stage

METRIC_COLUMNS = (
    "metric_date", "category_name_en", "gmv", "order_count", "units_sold",
    "avg_review_score", "negative_review_count", "voc_quality_count", "voc_delivery_count",
)
METRIC_KEY = ("metric_date", "category_name_en")
MEASURES = METRIC_COLUMNS[2:]


def category_names(products: DataFrame, categories: DataFrame) -> DataFrame:
    """product_id -> English category, else Portuguese, else 'unknown'."""
    cats = categories.select("product_category_name", "product_category_name_english")
    return (products.select("product_id", "product_category_name")
            .join(cats, "product_category_name", "left")
            .select("product_id",
                    F.coalesce("product_category_name_english", "product_category_name",
                               F.lit("unknown")).alias("category_name_en")))


def daily_category_sales(lines: DataFrame, orders: DataFrame, products: DataFrame,
                         categories: DataFrame) -> DataFrame:
    """Per purchase date and category: order lines, distinct orders, GMV and freight.

    Every line counts: lines of an order with no recorded purchase time fall on a NULL
    date, and lines of an unknown product on the 'unknown' category. An order's date is
    its earliest recorded purchase time, and a product takes one category even where the
    product table repeats it. Lines are folded per (order, product) before the join, so
    an order with very many lines moves as a few rows.
    """
    folded = lines.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("gmv"), F.sum("freight_value").alias("freight"))
    dates = orders.groupBy("order_id").agg(F.to_date(F.min("order_purchase_timestamp")).alias("sale_date"))
    j = folded.join(dates, "order_id", "left").join(product_categories(products, categories), "product_id", "left")
    return j.groupBy("sale_date", F.coalesce("category_name_en", F.lit("unknown")).alias("category_name_en")).agg(
        F.sum("items").cast("long").alias("order_items"),
        F.count_distinct("order_id").cast("long").alias("orders"),
        F.sum("gmv").cast("decimal(18,2)").alias("gmv"),
        F.sum("freight").cast("decimal(18,2)").alias("freight"))


def product_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """One category per product (the least, where the product table repeats an id)."""
    return (category_names(products, categories).groupBy("product_id")
            .agg(F.min("category_name_en").alias("category_name_en")))


def review_line_facts(reviews: DataFrame, lines: DataFrame, products: DataFrame,
                      categories: DataFrame) -> DataFrame:
    """One row per (labelled review, line of its order) whose product is known."""
    r = reviews.select("review_id", "order_id", "review_date", "review_score",
                       "sentiment", "voc_category")
    li = lines.select("order_id", "order_item_id", "product_id", "seller_id", "price")
    facts = r.join(li, "order_id").join(category_names(products, categories), "product_id")
    return facts.select("review_id", "order_id", "order_item_id", "product_id", "seller_id",
                        "price", "category_name_en", "review_date", "review_score",
                        "sentiment", "voc_category")


def kpi_facts(reviews: DataFrame, lines: DataFrame, products: DataFrame,
              categories: DataFrame) -> DataFrame:
    """The KPI fact rows with lines folded per (order, product): price_sum and units."""
    groups = lines.groupBy("order_id", "product_id").agg(
        F.sum("price").alias("price_sum"), F.count(F.lit(1)).alias("units"))
    r = reviews.select("review_id", "order_id", "review_date", "review_score", "sentiment", "voc_category")
    facts = r.join(groups, "order_id").join(category_names(products, categories), "product_id")
    return facts.select("review_id", "order_id", "category_name_en", "review_date", "review_score",
                        "sentiment", "voc_category", "price_sum", "units")


def exact_mean_3dp(total: Column, n: Column) -> Column:
    """sum/n rounded once, half up, to 3 decimals; NULL when n is 0.

    Uses integer arithmetic: floor((2000*sum + n) / (2n)) thousandths.
    """
    a = F.lit(2000) * total.cast("long") + n
    b = F.lit(2) * n
    q = (a - F.pmod(a, b)).cast("long") / b  # exact: a - pmod(a, b) is a multiple of b
    thousandths = q.cast("decimal(20,0)")
    return F.when(n > 0, (thousandths / F.lit(1000)).cast("decimal(4,3)"))


def daily_category_metrics(facts: DataFrame, date_col: str = "review_date") -> DataFrame:
    """Seven measures per (metric_date, category_name_en); NULL dates are left out.

    ``facts`` holds either one row per (review, line) with ``price``, or line groups
    with ``price_sum`` and ``units`` (see ``kpi_facts``); both give the same measures.
    """
    f = facts.where(F.col(date_col).isNotNull())
    if "units" not in f.columns:
        f = f.withColumn("price_sum", F.col("price")).withColumn("units", F.lit(1).cast("long"))
    scored = F.col("review_score").isNotNull()
    lvl1 = f.groupBy(F.col(date_col).alias("metric_date"), "category_name_en",
                     "order_id", "review_id").agg(
        F.sum("price_sum").alias("gmv"),
        F.sum("units").alias("units"),
        F.sum(F.col("review_score").cast("long") * F.col("units")).alias("score_sum"),
        F.sum(F.when(scored, F.col("units")).otherwise(F.lit(0))).alias("score_n"),
        F.max((F.col("sentiment") == "negative").cast("int")).alias("neg"),
        F.max((F.col("voc_category") == "quality").cast("int")).alias("q"),
        F.max((F.col("voc_category") == "delivery").cast("int")).alias("d"),
    )
    lvl2 = lvl1.groupBy("metric_date", "category_name_en").agg(
        F.sum("gmv").alias("gmv"),
        F.countDistinct("order_id").alias("order_count"),
        F.sum("units").alias("units_sold"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_n").alias("score_n"),
        F.sum("neg").cast("long").alias("negative_review_count"),
        F.sum("q").cast("long").alias("voc_quality_count"),
        F.sum("d").cast("long").alias("voc_delivery_count"),
    )
    return lvl2.select(
        "metric_date", "category_name_en",
        F.col("gmv").cast("decimal(16,2)").alias("gmv"),
        F.col("order_count").cast("long").alias("order_count"),
        F.col("units_sold").cast("long").alias("units_sold"),
        exact_mean_3dp(F.col("score_sum"), F.col("score_n")).alias("avg_review_score"),
        "negative_review_count", "voc_quality_count", "voc_delivery_count",
    )


def quality_gate(metrics: DataFrame) -> DataFrame:
    """One row: row_count, days, min_gmv, min_orders, passed."""
    g = metrics.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("metric_date").alias("days"),
        F.min("gmv").alias("min_gmv"),
        F.min("order_count").alias("min_orders"),
    )
    passed = ((F.col("row_count") > 0)
              & F.coalesce(F.col("min_gmv") >= 0, F.lit(True))
              & F.coalesce(F.col("min_orders") >= 0, F.lit(True)))
    return g.select(F.col("row_count").cast("long"), F.col("days").cast("long"),
                    F.col("min_gmv").cast("decimal(16,2)"), F.col("min_orders").cast("long"),
                    passed.alias("passed"))


# Per-day rule thresholds: the largest day-over-day GMV change, and how far a day's row
# count may stray from the mean of the days before it (warn, fail) over how many days.
MAX_GMV_CHANGE = 0.8
ROW_COUNT_WARN = 0.5
ROW_COUNT_FAIL = 0.9
TRAILING_DAYS = 7
REQUIRED_COLUMNS = ("metric_date", "category_name_en", "gmv", "order_count", "units_sold")


def _rows_where(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def quality_rules(metrics: DataFrame) -> DataFrame:
    """Per metric date: rule counts over the KPI rows and a pass/warn/fail status.

    Row rules count offending rows: negative GMV, no orders, more negative reviews than
    orders, a required column NULL. Day rules compare the day with earlier calendar days:
    total GMV against the day before (only when that day has a non-zero GMV), and the row
    count against the mean row count of the ``TRAILING_DAYS`` days before it, days without
    rows counting as 0 (only when that mean is above 0). Earlier days are brought in by
    moving each day's totals forward and joining on the date, so no window spans the table
    and the day table (one row per date) is the largest thing any step holds.

    Fail: any negative GMV, negatives above orders, required NULL, a GMV change of at least
    ``MAX_GMV_CHANGE`` or a row count off its mean by more than ``ROW_COUNT_FAIL``. Warn: a
    row without orders or a row count off by more than ``ROW_COUNT_WARN``.
    """
    null_required = F.lit(False)
    for c in REQUIRED_COLUMNS:
        null_required = null_required | F.col(c).isNull()
    days = metrics.groupBy("metric_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("gmv").cast("decimal(18,2)").alias("gmv"),
        _rows_where(F.col("gmv") < 0).alias("negative_gmv_rows"),
        _rows_where(F.col("order_count") <= 0).alias("zero_order_rows"),
        _rows_where(F.col("negative_review_count") > F.col("order_count")).alias("negatives_over_orders_rows"),
        _rows_where(null_required).alias("null_required_rows"))
    # Written once: the three uses below then read one row per date instead of each
    # repeating the recompute.
    days = stage(days)
    prev = days.select(F.date_add("metric_date", 1).alias("metric_date"), F.col("gmv").alias("prev_gmv"))
    trailing = (days.select(F.explode(F.sequence(F.lit(1), F.lit(TRAILING_DAYS))).alias("_k"),
                            "metric_date", "row_count")
                .groupBy(F.date_add("metric_date", F.col("_k")).alias("metric_date"))
                .agg(F.sum("row_count").alias("_trailing_rows")))
    r = days.join(prev, "metric_date", "left").join(trailing, "metric_date", "left")
    p = F.col("prev_gmv").cast("double")
    change = F.when(p != 0, (F.col("gmv").cast("double") - p) / p)
    mean = F.coalesce(F.col("_trailing_rows"), F.lit(0)).cast("double") / F.lit(float(TRAILING_DAYS))
    off = F.when(F.col("row_count_mean") > 0,
                 F.abs(F.col("row_count") - F.col("row_count_mean")) / F.col("row_count_mean"))
    r = r.select("metric_date", F.col("row_count").cast("long"), "gmv", "negative_gmv_rows", "zero_order_rows",
                 "negatives_over_orders_rows", "null_required_rows", "prev_gmv", change.alias("gmv_change"),
                 mean.alias("row_count_mean")).withColumn("_off", off)
    fail = ((F.col("negative_gmv_rows") > 0) | (F.col("negatives_over_orders_rows") > 0)
            | (F.col("null_required_rows") > 0)
            | F.coalesce(F.abs(F.col("gmv_change")) >= MAX_GMV_CHANGE, F.lit(False))
            | F.coalesce(F.col("_off") > ROW_COUNT_FAIL, F.lit(False)))
    warn = (F.col("zero_order_rows") > 0) | F.coalesce(F.col("_off") > ROW_COUNT_WARN, F.lit(False))
    status = F.when(fail, F.lit("fail")).when(warn, F.lit("warn")).otherwise(F.lit("pass"))
    return r.withColumn("status", status).drop("_off")


class QualityGateError(ValueError):
    """Raised when a KPI table fails its gate; nothing is published."""


def enforce_gate(metrics: DataFrame) -> dict:
    """Evaluate the gate (a one-row aggregate) and raise when it fails."""
    row = quality_gate(metrics).first().asDict()
    if not row["passed"]:
        raise QualityGateError(f"KPI quality gate failed: {row}")
    return row


def upsert_rows(old: DataFrame, new: DataFrame, key=METRIC_KEY) -> DataFrame:
    """Every new row, plus each old row whose key has no new row."""
    keys = list(key)
    kept = old.join(new.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(new.select(*old.columns))
