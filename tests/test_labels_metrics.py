"""Labels, the KPI measures and the quality gate on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.functions import labels as L
from marketlens.operators import metrics as M
from marketlens.operators.reviews import label_reviews

from .tables import ts


def _label(spark, rows):
    df = spark.createDataFrame(rows, "review_score int, review_comment_title string, review_comment_message string")
    return [tuple(r) for r in label_reviews(df).select("sentiment", "confidence", "voc_category").collect()]


def test_sentiment_from_score(spark):
    out = _label(spark, [(5, None, None), (3, None, None), (1, None, None), (None, None, None)])
    assert out == [("positive", Decimal("0.900"), "other"), ("neutral", Decimal("0.600"), "other"),
                   ("negative", Decimal("0.900"), "other"), ("neutral", Decimal("0.400"), "other")]


@pytest.mark.parametrize("title,message,topic", [
    (None, "Chegou com atraso", "delivery"),
    ("Ruim", "produto quebrado", "quality"),
    (None, "muito caro", "price"),
    (None, "gostei do produto", "other"),
    (None, "Chegou quebrado", "delivery"),
    (None, "PÉSSIMO", "quality"),
    ("vendedor", None, "service"),
    (None, "entregue", "other"),
    ("", "", "other"),
])
def test_topic_keywords(spark, title, message, topic):
    assert _label(spark, [(4, title, message)])[0][2] == topic


def test_question_intent(spark):
    df = spark.createDataFrame([("voc", "kpi 요약"), ("bogus", "배송 불만"), (None, "전월 대비 원인"),
                                (None, None), ("VOC", "top sellers")], "agent_type string, query_text string")
    got = [r[0] for r in df.select(L.question_intent(F.col("agent_type"), F.col("query_text"))).collect()]
    assert got == ["voc", "voc", "insight", "md", "md"]


FACT = "review_id string, order_id string, price decimal(12,2), category_name_en string, review_date date, " \
       "review_score int, sentiment string, voc_category string"
D = dt.date(2024, 1, 1)


def _metrics(spark, rows):
    return M.daily_category_metrics(spark.createDataFrame(rows, FACT)).collect()


def test_kpi_measures_one_day(spark):
    rows = [("rx", "X", Decimal("10"), "c", D, 5, "positive", "other"),
            ("rx", "X", Decimal("20"), "c", D, 5, "positive", "other"),
            ("ry", "Y", Decimal("30"), "c", D, 1, "negative", "quality")]
    (r,) = _metrics(spark, rows)
    assert (r.gmv, r.order_count, r.units_sold, r.avg_review_score, r.negative_review_count,
            r.voc_quality_count) == (Decimal("60.00"), 2, 3, Decimal("3.667"), 1, 1)


def test_second_review_counts_lines_twice(spark):
    rows = [("rx", "X", Decimal("10"), "c", D, 5, "positive", "other"),
            ("rx", "X", Decimal("20"), "c", D, 5, "positive", "other"),
            ("ry", "Y", Decimal("30"), "c", D, 1, "negative", "other"),
            ("rz", "X", Decimal("10"), "c", D, 2, "negative", "delivery"),
            ("rz", "X", Decimal("20"), "c", D, 2, "negative", "delivery")]
    (r,) = _metrics(spark, rows)
    assert (r.gmv, r.order_count, r.units_sold, r.avg_review_score, r.negative_review_count,
            r.voc_delivery_count) == (Decimal("90.00"), 2, 5, Decimal("3.000"), 2, 1)


def test_mean_is_rounded_once_half_up(spark):
    rows = [(f"a{i}", f"o{i}", Decimal("1"), "c", D, 5, "positive", "other") for i in range(6)]
    rows += [(f"b{i}", f"p{i}", Decimal("1"), "c", D, 4, "positive", "other") for i in range(5)]
    assert _metrics(spark, rows)[0].avg_review_score == Decimal("4.545")


def test_null_scores_and_dates(spark):
    rows = [("a", "o", Decimal("1"), "c", D, None, "neutral", "other"),
            ("b", "p", Decimal("1"), "c", None, 5, "positive", "other")]
    (r,) = _metrics(spark, rows)
    assert r.avg_review_score is None and r.units_sold == 1


def _gate(spark, rows):
    schema = "metric_date date, category_name_en string, gmv decimal(16,2), order_count bigint"
    return M.quality_gate(spark.createDataFrame(rows, schema)).first()


def test_quality_gate(spark):
    assert _gate(spark, []).passed is False
    assert _gate(spark, [(D, "c", Decimal("-1"), 1)]).passed is False
    assert _gate(spark, [(D, "c", Decimal("0"), 0)]).passed is True
    assert _gate(spark, [(D, "c", None, None)]).passed is True
    with pytest.raises(M.QualityGateError):
        M.enforce_gate(spark.createDataFrame([], "metric_date date, gmv decimal(16,2), order_count bigint"))


def test_upsert_rows_overwrites_matched_keys(spark):
    schema = "metric_date date, category_name_en string, gmv decimal(16,2)"
    old = spark.createDataFrame([(D, "a", Decimal("1")), (D, "b", Decimal("2"))], schema)
    new = spark.createDataFrame([(D, "b", Decimal("5")), (D, "c", Decimal("7"))], schema)
    got = sorted(tuple(r) for r in M.upsert_rows(old, new).collect())
    assert got == [(D, "a", Decimal("1.00")), (D, "b", Decimal("5.00")), (D, "c", Decimal("7.00"))]


def test_questions_read_the_stored_kpi_table(spark, small_dir, tmp_path):
    from marketlens.plans import kpi, questions

    from .compare import norm_rows
    path = str(tmp_path / "kpi")
    kpi.daily_kpi_recompute(spark, small_dir, table_path=path)
    for job in (questions.top_categories_by_gmv, questions.kpi_summary, questions.category_trend):
        stored = norm_rows(job(spark, small_dir, metrics_path=path).collect())
        assert stored == norm_rows(job(spark, small_dir).collect())


def _rules_by_hand(rows):
    """The per-day rules computed row by row, for comparison."""
    days = {}
    for d, cat, gmv, orders, units, neg in rows:
        day = days.setdefault(d, dict(rows=0, gmv=Decimal(0), neg_gmv=0, zero=0, over=0, nulls=0))
        day["rows"] += 1
        day["gmv"] += gmv or 0
        day["neg_gmv"] += gmv is not None and gmv < 0
        day["zero"] += orders is not None and orders <= 0
        day["over"] += neg is not None and orders is not None and neg > orders
        day["nulls"] += any(v is None for v in (d, cat, gmv, orders, units))
    out = {}
    for d, day in days.items():
        prev = days.get(d - dt.timedelta(days=1))
        change = None
        if prev is not None and prev["gmv"] != 0:
            change = (float(day["gmv"]) - float(prev["gmv"])) / float(prev["gmv"])
        mean = sum(days[d - dt.timedelta(days=k)]["rows"] for k in range(1, 8)
                   if d - dt.timedelta(days=k) in days) / 7.0
        off = abs(day["rows"] - mean) / mean if mean > 0 else None
        fail = (day["neg_gmv"] or day["over"] or day["nulls"] or (change is not None and abs(change) >= 0.8)
                or (off is not None and off > 0.9))
        warn = day["zero"] or (off is not None and off > 0.5)
        out[d] = (day["rows"], day["neg_gmv"], day["zero"], day["over"], day["nulls"],
                  None if change is None else round(change, 9), round(mean, 9),
                  "fail" if fail else "warn" if warn else "pass")
    return out


def test_quality_rules_per_day(spark):
    def day(k):
        return dt.date(2024, 3, 1) + dt.timedelta(days=k)

    rows = [
        (day(0), "a", Decimal("100.00"), 2, 2, 0),
        (day(0), "b", Decimal("50.00"), 1, 1, 0),
        (day(1), "a", Decimal("160.00"), 1, 1, 0),      # +6.7% on the day before
        (day(2), "a", Decimal("-5.00"), 1, 1, 0),       # negative GMV
        (day(3), "a", Decimal("10.00"), 0, 1, 0),       # no orders
        (day(3), None, Decimal("10.00"), 1, 1, 0),      # category missing
        (day(4), "a", Decimal("10.00"), 1, 1, 3),       # more negatives than orders
        (day(12), "a", Decimal("10.00"), 1, 1, 0),      # after a gap: no previous day
        (day(12), "a", Decimal("10.00"), 1, 1, 0),      # repeated row
        (day(13), "b", Decimal("0.00"), 1, 1, 0),
        (day(14), "b", Decimal("7.00"), 1, 1, 0),       # previous day's GMV is 0
    ]
    schema = ("metric_date date, category_name_en string, gmv decimal(16,2), order_count long, "
              "units_sold long, negative_review_count long")
    got = {r.metric_date: (r.row_count, r.negative_gmv_rows, r.zero_order_rows, r.negatives_over_orders_rows,
                           r.null_required_rows, None if r.gmv_change is None else round(r.gmv_change, 9),
                           round(r.row_count_mean, 9), r.status)
           for r in M.quality_rules(spark.createDataFrame(rows, schema)).collect()}
    assert got == _rules_by_hand(rows)
    assert got[day(1)][5] == round(10 / 150, 9)
    assert got[day(12)][5] is None and got[day(14)][5] is None
    assert got[day(2)][-1] == got[day(4)][-1] == got[day(3)][-1] == "fail"


def test_daily_category_sales_keeps_every_line(spark):
    lines = spark.createDataFrame([
        ("o1", 1, "p1", Decimal("10.00"), Decimal("1.00")),
        ("o1", 2, "p1", Decimal("10.00"), Decimal("1.00")),
        ("o1", 3, "p2", Decimal("5.00"), None),
        ("o2", 1, "p9", Decimal("7.50"), Decimal("2.00")),   # product not in the product table
        ("o3", 1, "p1", Decimal("1.00"), Decimal("0.50")),   # order not in the order table
    ], "order_id string, order_item_id int, product_id string, price decimal(12,2), freight_value decimal(12,2)")
    orders = spark.createDataFrame([
        ("o1", ts("2024-01-02 10:00:00")), ("o1", ts("2024-01-01 23:00:00")),   # repeated order: earliest wins
        ("o2", ts("2024-01-02 00:00:00")),
    ], "order_id string, order_purchase_timestamp timestamp_ntz")
    products = spark.createDataFrame([("p1", "brinquedos"), ("p2", None), ("p2", "livros")],
                                     "product_id string, product_category_name string")
    cats = spark.createDataFrame([("brinquedos", "toys")],
                                 "product_category_name string, product_category_name_english string")
    got = {(r.sale_date, r.category_name_en): (r.order_items, r.orders, r.gmv, r.freight)
           for r in M.daily_category_sales(lines, orders, products, cats).collect()}
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    assert got == {
        (d1, "toys"): (2, 1, Decimal("20.00"), Decimal("2.00")),
        (d1, "livros"): (1, 1, Decimal("5.00"), None),
        (d2, "unknown"): (1, 1, Decimal("7.50"), Decimal("2.00")),
        (None, "toys"): (1, 1, Decimal("1.00"), Decimal("0.50")),
    }
