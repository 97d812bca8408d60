"""Merchandising and customer-service questions as named DataFrame operators.

Most questions read the daily KPI table (``metrics``), an aggregate whose size follows
days x categories rather than the order volume, so the final rankings and windows run
on small inputs. Defaults such as "the latest date" are scalar subqueries, evaluated
inside the plan; nothing is collected to the driver. Every ranking breaks ties on the
group key so results are total and repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import in_last_days, month_periods
from ..functions.text import rtrim_spaces
from ..sources import store


def _date_param(value, default: Column) -> Column:
    return F.lit(value).cast("date") if value is not None else default


def _ranked(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Top ``k`` rows by ``order`` (a distributed top-k), numbered 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _rating_parts(metrics: DataFrame) -> DataFrame:
    rated = F.col("avg_review_score").isNotNull()
    return metrics.groupBy("category_name_en").agg(
        F.sum("gmv").alias("gmv"),
        F.sum(F.when(rated, F.col("avg_review_score") * F.col("units_sold"))).alias("_wsum"),
        F.sum(F.when(rated, F.col("units_sold"))).alias("_w"),
        F.max(rated.cast("int")).alias("_has_rating"),
    ).withColumn("rating", F.when(F.col("_has_rating") == 1,
                                  F.col("_wsum").cast("double") / F.col("_w").cast("double")))


def top_categories_by_gmv(metrics: DataFrame, k: int = 5) -> DataFrame:
    per = metrics.groupBy("category_name_en").agg(F.sum("gmv").alias("gmv"))
    out = _ranked(per, [F.desc("gmv"), F.asc_nulls_last("category_name_en")], k)
    return out.select("rank", "category_name_en", "gmv")


def top_categories_by_volume(metrics: DataFrame, measure: str = "units_sold", k: int = 5) -> DataFrame:
    if measure not in ("units_sold", "order_count"):
        raise ValueError("measure must be 'units_sold' or 'order_count'")
    per = metrics.groupBy("category_name_en").agg(F.sum(measure).cast("long").alias("total"))
    out = _ranked(per, [F.desc("total"), F.asc_nulls_last("category_name_en")], k)
    return out.select("rank", "category_name_en", "total")


def category_rating(metrics: DataFrame, k: int = 5) -> DataFrame:
    per = _rating_parts(metrics).where(F.col("rating").isNotNull())
    out = _ranked(per, [F.asc("rating"), F.asc_nulls_last("category_name_en")], k)
    return out.select("rank", "category_name_en", "rating")


def category_sales(metrics: DataFrame, category: str = "furniture_home") -> DataFrame:
    one = metrics.where(F.col("category_name_en") == F.lit(category)).agg(
        F.sum("gmv").alias("gmv"), F.sum("order_count").alias("order_count"),
        F.sum("units_sold").alias("units_sold"))
    return one.select(
        F.lit(category).alias("category_name_en"),
        F.coalesce("gmv", F.lit(0)).cast("decimal(26,2)").alias("gmv"),
        F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
        F.coalesce("units_sold", F.lit(0)).cast("long").alias("units_sold"))


def latest(df: DataFrame, col: str) -> Column:
    return df.select(F.max(col)).scalar()


def recent_negative_categories(metrics: DataFrame, as_of=None, days: int = 7, k: int = 5) -> DataFrame:
    """Inclusive window: metric_date >= as_of - days, no upper bound."""
    a = _date_param(as_of, latest(metrics, "metric_date"))
    per = (metrics.where(in_last_days(F.col("metric_date"), a, days))
           .groupBy("category_name_en")
           .agg(F.sum("negative_review_count").cast("long").alias("negatives"))
           .where(F.col("negatives") > 0))
    out = _ranked(per, [F.desc("negatives"), F.asc_nulls_last("category_name_en")], k)
    return out.select("rank", "category_name_en", "negatives")


def voc_breakdown(labelled_reviews: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    r = labelled_reviews.where(F.col("review_date").isNotNull())
    a = _date_param(as_of, latest(r, "review_date"))
    per = (r.where(in_last_days(F.col("review_date"), a, days))
           .groupBy("voc_category", "sentiment").agg(F.count(F.lit(1)).alias("reviews")))
    total = F.sum("reviews").over(Window.partitionBy())
    return per.select("voc_category", "sentiment", F.col("reviews").cast("long"),
                      (F.col("reviews") / total).cast("double").alias("share"))


def kpi_summary(metrics: DataFrame) -> DataFrame:
    rated = F.col("avg_review_score").isNotNull()
    wsum = F.sum(F.when(rated, F.col("avg_review_score") * F.col("units_sold")))
    w = F.sum(F.when(rated, F.col("units_sold")))
    return metrics.agg(
        F.coalesce(F.sum("gmv"), F.lit(0)).cast("decimal(26,2)").alias("gmv"),
        F.coalesce(F.sum("order_count"), F.lit(0)).cast("long").alias("order_count"),
        F.coalesce(F.sum("units_sold"), F.lit(0)).cast("long").alias("units_sold"),
        F.coalesce(F.sum("negative_review_count"), F.lit(0)).cast("long").alias("negative_review_count"),
        F.when(w > 0, wsum.cast("double") / w.cast("double")).alias("rating"),
        F.countDistinct("metric_date").alias("days"),
        F.countDistinct("category_name_en").alias("categories"),
    )


def gmv_change_drivers(metrics: DataFrame, as_of=None) -> DataFrame:
    a = _date_param(as_of, latest(metrics, "metric_date"))
    cur_start, prev_start, prev_end = month_periods(a)
    d = F.col("metric_date")
    in_cur = (d >= cur_start) & (d <= a)
    in_prev = (d >= prev_start) & (d <= prev_end)
    per = (metrics.where(in_cur | in_prev).groupBy("category_name_en").agg(
        F.sum(F.when(in_cur, F.col("gmv")).otherwise(F.lit(0))).alias("current_gmv"),
        F.sum(F.when(in_prev, F.col("gmv")).otherwise(F.lit(0))).alias("prior_gmv")))
    change = (F.col("current_gmv") - F.col("prior_gmv")).cast("decimal(27,2)")
    per = per.select("category_name_en", F.col("current_gmv").cast("decimal(26,2)"),
                     F.col("prior_gmv").cast("decimal(26,2)"), change.alias("change"))
    total = F.sum("change").over(Window.partitionBy())
    return per.withColumn("share", F.when(total != 0, (F.col("change") / total).cast("double")))


def negative_vs_gmv(metrics: DataFrame) -> DataFrame:
    """Pearson r over a category's days; NULL for fewer than 2 days or a constant series."""
    both = F.col("negative_review_count").isNotNull() & F.col("gmv").isNotNull()
    x = F.when(both, F.col("negative_review_count").cast("double"))
    y = F.when(both, F.col("gmv").cast("double"))
    per = metrics.groupBy("category_name_en").agg(
        F.count(F.lit(1)).alias("days"),
        F.covar_pop(x, y).alias("_cov"),
        F.stddev_pop(x).alias("_sx"),
        F.stddev_pop(y).alias("_sy"),
    )
    ok = (F.col("days") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    return per.select("category_name_en", F.col("days").cast("long"),
                      F.when(ok, F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy"))).alias("r"))


def category_trend(metrics: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Daily GMV with a trailing 7-calendar-day sum (earlier rows count)."""
    a = _date_param(as_of, latest(metrics, "metric_date"))
    w = (Window.partitionBy("category_name_en").orderBy(F.unix_date("metric_date"))
         .rangeBetween(-6, 0))
    # Rows before the window still feed the trailing sums of its first days.
    lo = F.date_sub(a, days)
    feed = metrics.where((F.col("metric_date") >= F.date_sub(lo, 6)) & (F.col("metric_date") <= a))
    out = feed.select("metric_date", "category_name_en", "gmv",
                      F.sum("gmv").over(w).cast("decimal(26,2)").alias("gmv_7d"))
    return out.where(F.col("metric_date") >= lo)


def declining_products(lines: DataFrame, orders: DataFrame, as_of=None, k: int = 10) -> DataFrame:
    o = (orders.where(F.col("order_purchase_timestamp").isNotNull())
         .select("order_id", F.to_date("order_purchase_timestamp").alias("d")))
    a = _date_param(as_of, latest(o, "d"))
    cur_start, prev_start, prev_end = month_periods(a)
    u = lines.select("order_id", "product_id").join(o, "order_id")
    in_cur = (F.col("d") >= cur_start) & (F.col("d") <= a)
    in_prev = (F.col("d") >= prev_start) & (F.col("d") <= prev_end)
    per = (u.where(in_cur | in_prev).groupBy("product_id").agg(
        F.sum(in_prev.cast("long")).alias("prior_units"),
        F.sum(in_cur.cast("long")).alias("current_units"))
        .where(F.col("prior_units") > F.col("current_units"))
        .withColumn("drop", F.col("prior_units") - F.col("current_units")))
    out = _ranked(per, [F.desc("drop"), F.asc_nulls_last("product_id")], k)
    return out.select("rank", "product_id", "prior_units", "current_units", "drop")


def rising_negative_products(labelled_reviews: DataFrame, lines: DataFrame, as_of=None,
                             days: int = 30, k: int = 10) -> DataFrame:
    r = labelled_reviews
    a = _date_param(as_of, latest(r, "review_date"))
    neg = r.where((F.col("sentiment") == "negative") & F.col("review_date").isNotNull()).select(
        "review_id", "order_id", "review_date")
    recent = in_last_days(F.col("review_date"), a, days)
    prev = (F.col("review_date") >= F.date_sub(a, 2 * days)) & (F.col("review_date") < F.date_sub(a, days))
    pairs = (neg.where(recent | prev)
             .join(lines.select("order_id", "product_id").distinct(), "order_id")
             .select("product_id", "review_id", recent.alias("is_recent"), prev.alias("is_prev"))
             .distinct())
    per = (pairs.groupBy("product_id").agg(
        F.sum(F.col("is_recent").cast("long")).alias("recent"),
        F.sum(F.col("is_prev").cast("long")).alias("previous"))
        .where(F.col("recent") > F.col("previous"))
        .withColumn("increase", F.col("recent") - F.col("previous")))
    out = _ranked(per, [F.desc("increase"), F.asc_nulls_last("product_id")], k)
    return out.select("rank", "product_id", "recent", "previous", "increase")


def repurchase_rate(lines: DataFrame, orders: DataFrame, customers: DataFrame,
                    min_buyers: int = 5) -> DataFrame:
    buyer_orders = (lines.select("order_id", "product_id")
                    .join(orders.select("order_id", "customer_id"), "order_id")
                    .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
                    .where(F.col("customer_unique_id").isNotNull()))
    per_buyer = (buyer_orders.groupBy("product_id", "customer_unique_id")
                 .agg(F.countDistinct("order_id").alias("n_orders")))
    per = per_buyer.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum((F.col("n_orders") >= 2).cast("long")).alias("repeat_buyers"))
    return (per.where(F.col("buyers") >= min_buyers)
            .select("product_id", F.col("buyers").cast("long"), F.col("repeat_buyers").cast("long"),
                    (F.col("repeat_buyers") / F.col("buyers")).cast("double").alias("rate")))


def promotion_candidates(metrics: DataFrame) -> DataFrame:
    per = _rating_parts(metrics).select("category_name_en", "gmv", "rating")
    med_rating = per.select(F.median("rating")).scalar()
    med_gmv = per.select(F.median(F.col("gmv").cast("double"))).scalar()
    return per.where((F.col("rating") >= med_rating) & (F.col("gmv").cast("double") < med_gmv)).select(
        "category_name_en", F.col("gmv").cast("decimal(26,2)"), "rating")


def customer_churn(orders: DataFrame, customers: DataFrame, as_of=None, days: int = 180) -> DataFrame:
    o = (orders.where(F.col("order_purchase_timestamp").isNotNull())
         .select("customer_id", "order_purchase_timestamp")
         .join(customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id"))
    # Latest order per buyer; ties go to the smallest customer_id. Staged, as the latest date of all is read from it too.
    buyers = store.stage(o.groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last_ts"),
        F.min_by(F.col("customer_state"),
                 F.struct(F.expr("timestampdiff(MICROSECOND, order_purchase_timestamp, "
                                 "TIMESTAMP_NTZ'9999-01-01 00:00:00')").alias("to_end"),
                          F.col("customer_id"))).alias("customer_state")))
    a = _date_param(as_of, F.to_date(latest(buyers, "last_ts")))
    churned = F.datediff(a, F.to_date("last_ts")) > days
    return buyers.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum(churned.cast("long")).alias("churned")
    ).select("customer_state", F.col("buyers").cast("long"), F.col("churned").cast("long"),
             (F.col("churned") / F.col("buyers")).cast("double").alias("churn_rate"))


def voc_review_text(labelled_reviews: DataFrame, topic: str = "delivery",
                    sentiment: str = "negative", n: int = 20) -> DataFrame:
    return (labelled_reviews
            .where((F.col("voc_category") == topic) & (F.col("sentiment") == sentiment))
            .select("review_id", "review_score", "review_comment_title", "review_comment_message")
            .orderBy("review_id").limit(n))


def commented(reviews: DataFrame) -> DataFrame:
    """Reviews whose message is not NULL and not empty after trailing spaces go."""
    m = F.col("review_comment_message")
    return reviews.where(m.isNotNull() & (rtrim_spaces(m) != ""))


def first_commented_reviews(first_reviews: DataFrame, n: int = 500) -> DataFrame:
    return (commented(first_reviews)
            .select("review_id", "order_id", "review_score", "review_comment_title",
                    "review_comment_message")
            .orderBy("review_id").limit(n))


def reviewed_orders(lines: DataFrame, first_reviews: DataFrame) -> DataFrame:
    """Distinct order ids present both in the lines and in the de-duplicated reviews."""
    return lines.select("order_id").intersect(first_reviews.select("order_id"))
