"""Questions on rows written by hand: ties, month ends, NULL groups, empty periods."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import questions as Q

from .tables import ts

METRICS = ("metric_date string, category_name_en string, gmv decimal(26,2), order_count long, units_sold long, "
           "avg_review_score decimal(3,2), negative_review_count long")


@pytest.fixture(scope="module")
def metrics(spark):
    rows = [("2024-03-31", "a", 100, 2, 4, 4, 1), ("2024-03-01", "a", 50, 1, 1, None, 0), ("2024-02-29", "a", 80, 1, 2, 2, 3),
            ("2024-02-01", "b", 60, 3, 3, 5, 0), ("2024-01-31", "b", 999, 1, 1, 1, 9), ("2024-03-24", "b", 230, 3, 3, 3, 2),
            ("2024-03-31", None, 10, 1, 4, 1, 0)]
    return _metrics(spark, rows)


def _metrics(spark, rows):
    typed = [(d, c, Decimal(g), o, u, None if s is None else Decimal(s), n) for d, c, g, o, u, s, n in rows]
    return spark.createDataFrame(typed, METRICS).withColumn("metric_date", F.to_date("metric_date"))


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_categories_with_a_tie(metrics):
    assert _rows(Q.top_categories_by_volume(metrics)) == [(1, "a", 7), (2, "b", 7), (3, None, 4)]
    assert _rows(Q.top_categories_by_gmv(metrics, 2)) == [(1, "b", 1289), (2, "a", 230)]


def test_rating_weighs_rated_days_by_units(metrics):
    assert _rows(Q.category_rating(metrics)) == [(1, None, 1.0), (2, "a", pytest.approx(20 / 6)), (3, "b", pytest.approx(25 / 7))]


def test_category_sales_of_a_known_and_an_unknown_category(metrics):
    assert _rows(Q.category_sales(metrics, "b")) == [("b", 1289, 7, 7)]
    assert _rows(Q.category_sales(metrics, "none such")) == [("none such", 0, 0, 0)]


def test_recent_negatives_include_the_first_day(metrics):
    assert _rows(Q.recent_negative_categories(metrics)) == [(1, "b", 2), (2, "a", 1)]
    assert _rows(Q.recent_negative_categories(metrics, "2024-02-05")) == [(1, "b", 11), (2, "a", 4)]


def test_change_drivers_split_at_month_ends(metrics):
    got = {r[0]: r[1:] for r in _rows(Q.gmv_change_drivers(metrics))}
    assert got == {"a": (150, 80, 70, 0.28), "b": (230, 60, 170, 0.68), None: (10, 0, 10, 0.04)}
    assert _rows(Q.gmv_change_drivers(metrics, "2020-01-01")) == []


def test_correlation_needs_two_days(metrics):
    got = {r[0]: r[1:] for r in _rows(Q.negative_vs_gmv(metrics))}
    assert got[None] == (1, None)
    assert got["a"] == (3, pytest.approx(np.corrcoef([1, 0, 3], [100, 50, 80])[0, 1]))


def test_trend_counts_days_before_its_window(metrics):
    got = {(str(r[0]), r[1]): r[2:] for r in _rows(Q.category_trend(metrics))}
    assert got == {("2024-03-01", "a"): (50, 130), ("2024-03-31", "a"): (100, 100), ("2024-03-24", "b"): (230, 230),
                   ("2024-03-31", None): (10, 10)}


def test_promotion_candidates_sell_little_and_rate_well(spark, metrics):
    assert _rows(Q.promotion_candidates(metrics)) == []
    more = metrics.unionByName(_metrics(spark, [("2024-03-30", "c", 5, 1, 1, 5, 0)]))
    assert _rows(Q.promotion_candidates(more)) == [("c", 5, 5.0)]


def test_summary_of_some_and_of_no_days(metrics):
    assert _rows(Q.kpi_summary(metrics)) == [(1529, 12, 18, 15, pytest.approx(49 / 17), 6, 2)]
    assert _rows(Q.kpi_summary(metrics.limit(0))) == [(0, 0, 0, 0, None, 0, 0)]


def test_voc_breakdown_and_texts(spark):
    # Made-up reviews.
    rows = [("r3", "delivery", "negative", "2024-03-31"), ("r1", "delivery", "negative", "2024-03-01"), ("r2", "quality", "positive", "2024-03-15"),
            ("r4", "delivery", "negative", "2024-02-29"), ("r5", "quality", "negative", None)]
    reviews = (spark.createDataFrame(rows, "review_id string, voc_category string, sentiment string, d string")
               .select("*", F.to_date("d").alias("review_date"), F.lit(1).alias("review_score"),
                       F.lit(None).cast("string").alias("review_comment_title"), F.lit("m").alias("review_comment_message")))
    assert {r[:2]: r[2:] for r in _rows(Q.voc_breakdown(reviews))} == {
        ("delivery", "negative"): (2, pytest.approx(2 / 3)), ("quality", "positive"): (1, pytest.approx(1 / 3))}
    assert [r[0] for r in _rows(Q.voc_review_text(reviews, n=2))] == ["r1", "r3"]


def test_commented_reviews_ignore_trailing_spaces_only(spark):
    rows = [("r5", "o", 1, None, "ok"), ("r4", "o", 1, "t", None), ("r3", "o", 1, "t", ""), ("r2", "o", 1, "t", "   "), ("r1", "o", 1, None, "\t")]
    reviews = spark.createDataFrame(rows, "review_id string, order_id string, review_score int, review_comment_title string, "
                                          "review_comment_message string")
    assert [r[0] for r in _rows(Q.first_commented_reviews(reviews))] == ["r1", "r5"]
    lines = spark.createDataFrame([("o",), ("o",), ("other",)], "order_id string")
    assert _rows(Q.reviewed_orders(lines, reviews)) == [("o",)]


def test_declining_products_over_a_leap_day(spark):
    orders = spark.createDataFrame([("feb", ts("2024-02-29 23:59")), ("mar", ts("2024-03-01")), ("jan", ts("2024-01-31")),
                                    ("unknown", None), ("last", ts("2024-03-31"))], "order_id string, order_purchase_timestamp timestamp_ntz")
    lines = spark.createDataFrame([("feb", "p1"), ("feb", "p1"), ("feb", "p2"), ("feb", "p3"), ("mar", "p1"), ("mar", "p3"),
                                   ("jan", "p4"), ("unknown", "p1")], "order_id string, product_id string")
    assert _rows(Q.declining_products(lines, orders)) == [(1, "p1", 2, 1, 1), (2, "p2", 1, 0, 1)]


def test_rising_negative_products_count_a_review_once(spark):
    day = dt.date.fromisoformat
    reviews = spark.createDataFrame([("r1", "o1", "negative", day("2024-03-01")), ("r2", "o2", "negative", day("2024-03-31")),
                                     ("r3", "o3", "negative", day("2024-02-29")), ("r4", "o4", "negative", day("2024-01-30")),
                                     ("r5", "o3", "positive", day("2024-03-30"))],
                                    "review_id string, order_id string, sentiment string, review_date date")
    lines = spark.createDataFrame([("o1", "pA"), ("o1", "pA"), ("o1", "pB"), ("o2", "pA"), ("o3", "pB"), ("o4", "pB")],
                                  "order_id string, product_id string")
    assert _rows(Q.rising_negative_products(reviews, lines)) == [(1, "pA", 2, 0, 2)]


def test_repurchase_counts_people_not_customer_ids(spark):
    lines = spark.createDataFrame([("o1", "p"), ("o1", "p"), ("o2", "p"), ("o3", "p"), ("o4", "q")], "order_id string, product_id string")
    orders = spark.createDataFrame([("o1", "c1"), ("o2", "c2"), ("o3", "c3"), ("o4", "c4")], "order_id string, customer_id string")
    people = spark.createDataFrame([("c1", "u1"), ("c2", "u1"), ("c3", "u2"), ("c4", None)], "customer_id string, customer_unique_id string")
    assert _rows(Q.repurchase_rate(lines, orders, people, 2)) == [("p", 2, 1, 0.5)]


def test_churn_starts_after_the_last_day_and_ties_go_to_the_smallest_id(spark):
    orders = spark.createDataFrame([("c2", ts("2024-01-01")), ("c1", ts("2024-01-01")), ("c3", ts("2024-06-29 10:00")),
                                    ("c4", ts("2023-12-31")), ("c3", None)], "customer_id string, order_purchase_timestamp timestamp_ntz")
    people = spark.createDataFrame([("c1", "u1", "SP"), ("c2", "u1", "RJ"), ("c3", "u2", "RJ"), ("c4", "u3", None)],
                                   "customer_id string, customer_unique_id string, customer_state string")
    assert {r[0]: r[1:] for r in _rows(Q.customer_churn(orders, people))} == {"SP": (1, 0, 0.0), "RJ": (1, 0, 0.0), None: (1, 1, 1.0)}
