"""Seller scorecard: sales and review standing per seller."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def seller_scorecard(lines: DataFrame, labelled_reviews: DataFrame) -> DataFrame:
    """Per seller: GMV, orders, units, reviews of its orders, mean score and negatives.

    Sales come from every order line. A review counts once for each seller with a line
    in its order; its score counts once per seller, not per line. Sales and review
    sides are aggregated separately (each with one distinct count) and then joined on
    the seller, so no row expansion is needed for several distinct counts.
    """
    sales = lines.groupBy("seller_id").agg(
        F.sum("price").cast("decimal(26,2)").alias("gmv"),
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("units"))
    pairs = (lines.select("order_id", "seller_id").distinct()
             .join(labelled_reviews.select("review_id", "order_id", "review_score", "sentiment"), "order_id"))
    reviews = pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("review_score").alias("avg_review_score"),
        F.sum((F.col("sentiment") == "negative").cast("long")).alias("negative_reviews"))
    # Null-safe: lines without a seller form their own group on both sides.
    joined = sales.join(reviews.withColumnRenamed("seller_id", "_s"),
                        sales["seller_id"].eqNullSafe(F.col("_s")), "left")
    return joined.select(
        "seller_id", "gmv", F.col("orders").cast("long"), F.col("units").cast("long"),
        F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"), "avg_review_score",
        F.coalesce("negative_reviews", F.lit(0)).cast("long").alias("negative_reviews"))
