"""Review labelling and the review-level merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import labels as L
from ..sources.tables import ORD
from .dedupe import dedupe_first


def label_reviews(reviews: DataFrame, lexicon=L.VOC_LEXICON) -> DataFrame:
    """Add sentiment, confidence and voc_category from score, title and message."""
    score = F.col("review_score")
    return reviews.select(
        "*",
        L.sentiment(score).alias("sentiment"),
        L.sentiment_confidence(score).alias("confidence"),
        L.voc_category(F.col("review_comment_title"), F.col("review_comment_message"),
                       lexicon).alias("voc_category"),
    )


def labelled_first_reviews(reviews_ordered: DataFrame) -> DataFrame:
    """First row per review_id in file order, labelled, with review_date."""
    first = dedupe_first(reviews_ordered, "review_id").drop(ORD)
    return label_reviews(first).withColumn(
        "review_date", F.to_date(F.col("review_creation_date")))


def review_labels(reviews_ordered: DataFrame) -> DataFrame:
    """review_id, review_score, sentiment, confidence, voc_category per distinct review."""
    return labelled_first_reviews(reviews_ordered).select(
        "review_id", "review_score", "sentiment", "confidence", "voc_category")


def merge_review_analysis(updates: DataFrame, order_col: str = ORD,
                          date_col: str = "review_date") -> DataFrame:
    """Fold keyed upserts in arrival order into one row per review_id.

    ``updates`` carries review_id, order_id, review_score, sentiment, voc_category,
    confidence, ``date_col`` and an orderable arrival column. order_id keeps its first
    write; scores, labels and the date take the last write, NULLs included. Replaying
    rows already merged changes nothing, because first and last are order statistics.
    """
    o = F.col(order_col)
    last = F.struct("review_score", "sentiment", "voc_category", "confidence", date_col)
    agg = updates.groupBy("review_id").agg(
        F.min_by(F.col("order_id"), o).alias("order_id"),
        F.max_by(last, o).alias("_last"),
    )
    return agg.select(
        "review_id", "order_id", F.lit(None).cast("string").alias("product_id"),
        F.col("_last.review_score").alias("review_score"),
        F.col("_last.sentiment").alias("sentiment"),
        F.col("_last.voc_category").alias("voc_category"),
        F.col("_last.confidence").alias("confidence"),
        F.col(f"_last.{date_col}").alias(date_col),
    )
