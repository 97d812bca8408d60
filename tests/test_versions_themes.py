"""Stored versions, review themes, calendar views, and search with many questions."""

from __future__ import annotations

import datetime as dt
import os
import time

import numpy as np
from pyspark.sql import functions as F
from marketlens.operators.vectors import exact_top_k
from marketlens.plans import events, loading
from marketlens.sources.tables import Tables

from .tables import ts, write_tables

VECTORS = "source string, source_id string, model string, vector array<float>, created_at timestamp_ntz"


def test_clean_up_keeps_what_is_current_read_or_young(spark, tmp_path):
    days = ["2021-01-05", "2021-03-31 23:59", "2021-08-01", "2022-02-01", "2022-04-01", None]
    folder = write_tables(str(tmp_path / "t"), {"shop_orders": [
        (f"o{i}", "c", "created", day and ts(day), *[None] * 4) for i, day in enumerate(days)]})
    history = loading.order_history(spark, folder)
    rows = {v.number: {r.order_id for r in history.read(v).collect()} for v in history.versions}
    assert [str(v.date) for v in history.versions] == ["2021-03-31", "2021-09-30", "2022-03-31", "2022-06-30"]
    assert rows[1] == {"o0", "o1", "o5"} and len(rows[4]) == 6
    paths = {v.number: v.path for v in history.versions}
    assert [v.number for v in history.clean_up(91, in_use=frozenset({1}))] == [2]
    assert {n for n, path in paths.items() if os.path.isdir(path)} == {1, 3, 4}
    assert not [f for f in os.listdir(history.root) if f.startswith("staged")]
    assert {v.number: {r.order_id for r in history.read(v).collect()} for v in history.versions} == {n: rows[n] for n in (1, 3, 4)}
    assert history.clean_up(91, in_use=frozenset({1})) == []
    assert [tuple(r) for r in history.listing().orderBy("version").collect()] == [
        (1, dt.date(2021, 3, 31), 3, False), (3, dt.date(2022, 3, 31), 5, False), (4, dt.date(2022, 6, 30), 6, True)]


def _lloyd(x, k, rng):
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(60):
        near = np.argmin((x ** 2).sum(1)[:, None] - 2 * x @ centres.T + (centres ** 2).sum(1), axis=1)
        centres = np.stack([x[near == i].mean(0) if (near == i).any() else centres[i] for i in range(k)])
    return ((x - centres[near]) ** 2).sum()


def test_calendar_views_agree_with_the_event_log(spark, small_dir):
    views = {(r.kind, r.id): r for r in events.event_calendar_views(spark, small_dir).collect()}
    logged = events.derive_events(spark, small_dir).where("event_type = 'review_created'").collect()
    assert logged and all(views["review", r.natural_id].sim_ts == r.occurred_at for r in logged)
    t = Tables(spark, small_dir)
    assert len(views) == t("shop_orders").count() + t("order_reviews").select("review_id").distinct().count()
    for r in views.values():
        if r.original_ts is None:
            assert (r.sim_ts, r.sim_date, r.sim_days_ago) == (None, None, None)
        else:
            assert r.sim_ts - r.original_ts == dt.timedelta(days=logged[0].shift_days)
            assert r.sim_days_ago == (dt.date(2026, 5, 31) - r.sim_date).days


def test_blocks_of_questions_find_the_same(spark):
    rng = np.random.default_rng(9)
    frame = lambda key, n: spark.createDataFrame(
        [(f"{key}{i}", rng.integers(-2, 3, 6).astype(float).tolist()) for i in range(n)], f"{key}id string, vec array<double>").where(
        F.exists("vec", lambda x: x != 0))
    questions, reviews = frame("q", 90), frame("c", 200)
    order = lambda hits: sorted((r.qid, r["rank"], r.cid, r.sim) for r in hits.collect())
    whole = order(exact_top_k(questions, reviews, 4))
    assert len(whole) == 4 * questions.count() and order(exact_top_k(questions, reviews, 4, query_rows=25)) == whole
