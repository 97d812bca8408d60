"""Gateway audits and language-model label handling on hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens.operators import gateway as G
from marketlens.operators import model_labels as ML

from .tables import ts


@pytest.mark.parametrize("sql,verdict", [
    ("SELECT category_name_en, SUM(gmv) FROM shop_ops.daily_category_metrics GROUP BY 1", "no_limit"),
    ("SELECT o.order_id FROM shop_raw.orders o JOIN shop_raw.order_items i ON i.order_id = o.order_id LIMIT 5", "ok"),
    ("DROP TABLE shop_raw.orders", "banned"),
    ("UPDATE shop_raw.orders SET order_status = 'x'", "banned"),
    ("DELETE FROM shop_raw.orders", "banned"),
    ("SELECT * FROM information_schema.tables LIMIT 1", "banned"),
    ("SELECT * FROM shop_raw.unknown_table LIMIT 1", "table"),
    ("SELECT * FROM orders LIMIT 1", "table"),
    ("   \n\t ", "empty"),
    ("WITH x AS (SELECT 1) SELECT * FROM x", "not_select"),
    ("select 'updated' from shop_raw.orders limit 1", "ok"),
])
def test_sql_verdicts(spark, sql, verdict):
    df = spark.createDataFrame([(sql,)], "s string")
    assert df.select(G.sql_verdict(F.col("s"))).first()[0] == verdict


def test_key_attribution(spark):
    import hashlib
    def h(k):
        return hashlib.sha256(k.encode()).hexdigest()
    keys = spark.createDataFrame([("k1", h("good"), True), ("k2", h("old"), False)],
                                 "id string, key_hash string, is_active boolean")
    # Made-up keys for the test.
    calls = spark.createDataFrame([("r1", "good"), ("r2", "old"), ("r3", None), ("r4", ""), ("r5", " good")],
                                  "request_id string, presented_key string")
    got = {r.request_id: (r.outcome, r.api_key_id) for r in G.attribute_keys(calls, keys).collect()}
    assert got == {"r1": ("ok", "k1"), "r2": ("invalid", None), "r3": ("missing", None),
                   "r4": ("missing", None), "r5": ("invalid", None)}


def test_usage_rounding(spark):
    calls = spark.createDataFrame([("a", 1), ("b", 2), ("c", None)], "request_id string, latency_ms int")
    r = G.usage_summary(calls, G.model_usage_log(calls.withColumn("model", F.lit("m")))).first()
    assert (r.total_requests, r.avg_latency_ms, r.model_log_rows) == (3, 1.5, 3)
    empty = calls.where("false")
    assert G.usage_summary(empty, empty.withColumn("model", F.lit("m"))).first().avg_latency_ms == 0.0


@pytest.mark.parametrize("reply,expected", [
    ("no json at all", ("neutral", "other", 0.7)),
    ('Sure: {"sentiment": "negative", "voc_category": "price|service", "confidence": 0.8}', ("negative", "price", 0.8)),
    ('{"sentiment": "Positive", "voc_category": " delivery ", "confidence": "high"}', ("neutral", "delivery", 0.7)),
    ('{"sentiment": "positive", "confidence": "0.95"}', ("positive", "other", 0.95)),
    ('{"sentiment": "positive", "confidence": 1.5}', ("positive", "other", 1.5)),
    ('{"sentiment": "positive", "voc_category": "quality"', ("neutral", "other", 0.7)),
    (None, ("neutral", "other", 0.7)),
])
def test_model_reply_normalisation(spark, reply, expected):
    # Made-up model replies for the test.
    df = spark.createDataFrame([(reply,)], "reply string")
    r = ML.parse_model_replies(df).first()
    assert (r.sentiment, r.voc_category, r.confidence) == expected


def test_model_failure_falls_back_to_rules(spark):
    reviews = spark.createDataFrame([("r1", 1, None, "produto quebrado"), ("r2", 5, None, "ok")],
                                    "review_id string, review_score int, review_comment_title string, "
                                    "review_comment_message string")

    def model(score, title, message):
        if "quebrado" in (message or ""):
            raise RuntimeError("made-up model failure")
        return '{"sentiment": "positive", "voc_category": "other", "confidence": 0.9}'

    got = {r.review_id: (r.sentiment, r.voc_category, r.source) for r in ML.model_labels(reviews, model).collect()}
    assert got == {"r1": ("negative", "quality", "rules"), "r2": ("positive", "other", "model")}


def test_request_logs_once_per_request_on_rerun(spark, small_dir, tmp_path):
    from marketlens.plans import gateway as jobs
    out = str(tmp_path / "logs")
    jobs.write_request_logs(spark, small_dir, out)
    jobs.write_request_logs(spark, small_dir, out)
    calls = spark.read.parquet(f"{small_dir}/gateway_calls.parquet").select("request_id").distinct().count()
    for log in ("agent_requests", "agent_executions", "model_usage_logs"):
        df = spark.read.parquet(f"{out}/{log}")
        assert df.count() == df.select("request_id").distinct().count() == calls


def test_insert_if_absent_is_idempotent(spark, small_dir):
    from marketlens.operators import gateway as ops
    keys = spark.read.parquet(f"{small_dir}/access_keys.parquet")
    calls = spark.read.parquet(f"{small_dir}/gateway_calls.parquet")
    once = ops.register_unknown_keys(keys, calls)
    twice = ops.register_unknown_keys(once, calls)
    assert once.count() == twice.count() == once.select("key_hash").distinct().count()
    assert once.where("not is_active").count() >= keys.where("not is_active").count()


def test_usage_by_period_weeks_and_bounds(spark):
    # Made-up gateway calls for the test.
    calls = spark.createDataFrame([
        ("r1", "/v1/chat", True, 100, "success", ts("2026-06-01 09:00:00")),    # Monday
        ("r2", "/v1/chat", False, 101, None, ts("2026-06-07 23:59:59")),        # Sunday, same week; no status
        ("r3", "/v1/chat", None, None, "error", ts("2026-06-08 00:00:00")),     # next Monday; no latency
        ("r4", "/v1/sql/generate", False, 5, "rejected", ts("2026-06-02 12:00:00")),
        ("r5", "/v1/chat", True, 7, "success", ts("2026-05-31 23:00:00")),      # before the start
    ], "request_id string, endpoint string, cache_hit boolean, latency_ms int, status string, "
       "created_at timestamp_ntz")
    got = {(r.period_start.isoformat(), r.endpoint): tuple(r)[2:]
           for r in G.usage_by_period(calls, "week", start="2026-06-01 00:00:00").collect()}
    assert got == {
        ("2026-06-01", "/v1/chat"): (2, 0, 0, 1, 0.5, 100.5),
        ("2026-06-01", "/v1/sql/generate"): (1, 0, 1, 0, 0.0, 5.0),
        ("2026-06-08", "/v1/chat"): (1, 1, 0, 0, 0.0, None),
    }
    months = G.usage_by_period(calls, "month", end="2026-06-08 00:00:00").collect()
    assert sorted((r.period_start.isoformat(), r.endpoint, r.requests) for r in months) == [
        ("2026-05-01", "/v1/chat", 1), ("2026-06-01", "/v1/chat", 2), ("2026-06-01", "/v1/sql/generate", 1)]
    with pytest.raises(ValueError):
        G.usage_by_period(calls, "hour")


def _nearest_rank(values, per_mille):
    ordered = sorted(values)
    need = -(-per_mille * len(ordered) // 1000)
    return ordered[need - 1]


def test_latency_percentiles_match_nearest_rank(spark):
    chat = [120, 5, 5, 5, 900, 37, 37, 12000, 64, 64, 64, 64, 3, 250, 250, 18, 7, 7, 1, 4400, 88]
    rows = [(f"c{i}", "/v1/chat", v) for i, v in enumerate(chat)]
    rows += [("s1", "/v1/sql/generate", 42), ("s2", "/v1/sql/generate", None), ("n1", None, 9)]
    calls = spark.createDataFrame(rows, "request_id string, endpoint string, latency_ms int")
    got = {r.endpoint: tuple(r)[1:] for r in G.latency_percentiles(calls).collect()}
    assert got["/v1/chat"] == (len(chat), _nearest_rank(chat, 500), _nearest_rank(chat, 950),
                               _nearest_rank(chat, 990), max(chat))
    assert got["/v1/sql/generate"] == (1, 42, 42, 42, 42)
    assert got[None] == (1, 9, 9, 9, 9)


def test_repeated_questions_fold_case_and_spaces(spark):
    # Made-up questions for the test.
    calls = spark.createDataFrame([
        ("a", "Top  categories\tby GMV ", "s1", True, ts("2026-06-02 10:00:00")),
        ("b", "top categories by gmv", "s2", False, ts("2026-06-01 10:00:00")),
        ("c", "TOP CATEGORIES\nBY GMV", None, True, ts("2026-06-03 10:00:00")),
        ("d", "asked once", "s1", False, ts("2026-06-01 11:00:00")),
        ("e", "   ", "s1", False, ts("2026-06-01 12:00:00")),
        ("f", "  ", "s2", False, ts("2026-06-01 13:00:00")),
        ("g", None, "s3", False, ts("2026-06-01 14:00:00")),
        ("h", None, "s3", False, ts("2026-06-01 15:00:00")),
    ], "request_id string, query_text string, session_id string, cache_hit boolean, created_at timestamp_ntz")
    rows = G.repeated_questions(calls).collect()
    assert [(r.query_text, r.requests, r.sessions, r.cache_hits) for r in rows] == [
        ("top categories by gmv", 3, 2, 2)]
    assert rows[0].first_at == ts("2026-06-01 10:00:00") and rows[0].last_at == ts("2026-06-03 10:00:00")
    assert len(rows[0].query_hash) == 64
