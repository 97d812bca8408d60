"""The event log on a tiny shop with a busy city, an order of two sellers and a late, repeated review."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

import pytest

from marketlens.operators import events as E
from marketlens.plans import events as jobs
from marketlens.sources import eventlog

from .tables import ts, write_tables

LAST_DAY = "2021-07-09"
SHIFT = (dt.date(2026, 5, 31) - dt.date.fromisoformat(LAST_DAY)).days


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    line = lambda order, item, product, seller, day: (order, item, product, seller, ts(day), Decimal("19.90"), Decimal("0"))
    return write_tables(folder, {
        "shop_sellers": [("north", "24020", "niteroi", "RJ"), ("harbour", "24030", "niteroi", "RJ"),
                         ("hill", "95670", "gramado", " RS ")],
        "shop_orders": [(o, f"buyer-{o}", "delivered", ts(day), None, None, None, None)
                        for o, day in (("o10", "2021-05-03 08:15"), ("o11", "2021-05-04 12:00"), ("o12", "2021-06-01 07:45"))],
        "order_lines": [line("o10", 2, "chair", "hill", "2021-05-06"), line("o10", 1, "lamp", "north", "2021-05-06"),
                        line("o11", 1, "lamp", "harbour", "2021-05-07"), line("o11", 2, "lamp", "harbour", "2021-05-07"),
                        line("o12", 1, "rug", "north", "2021-06-04")],
        "order_reviews": [("late", "o12", 4, None, None, ts(LAST_DAY), None), ("early", "o10", 1, None, "torto", ts("2021-05-20"), None),
                          ("late", "o12", 4, None, None, ts(LAST_DAY), None)],
    })


def test_hot_node_and_shift(spark, shop):
    """One city holds most events; a review belongs to the seller of its order's first line in the file."""
    ev = jobs.derive_events(spark, shop).collect()
    assert Counter((r.node_key, r.kind) for r in ev) == {
        ("RJ|niteroi", "order"): 4, ("RJ|niteroi", "review"): 1, ("RS|gramado", "order"): 1, ("RS|gramado", "review"): 1}
    assert {r.shift_days for r in ev} == {SHIFT}
    late = next(r for r in ev if r.natural_id == "late")
    assert late.occurred_at == dt.datetime(2026, 5, 31)
    payload = json.loads(late.line)["value"]["payload"]
    assert (payload["sim_review_date"], payload["seller_id"]) == ("2026-05-31", "north")


def test_summary_by_kind_and_seller(spark, shop):
    reviews = jobs.event_log_summary(spark, shop, kind="review").first()
    assert (reviews.nodes, reviews.order_items, reviews.reviews, reviews.shift_days) == (2, 0, 2, SHIFT)
    assert jobs.event_log_summary(spark, shop, granularity="seller").first().nodes == 3


def test_write_scan_and_filter(spark, shop, tmp_path):
    out, _ = jobs.write_event_log(spark, shop, str(tmp_path / "log1"))
    rows = eventlog.scan_log(spark, f"{out}/log").orderBy("node_key", "seq").collect()
    city = [(r.seq, r.event_type) for r in rows if r.node_key == "RJ|niteroi"]
    assert len(rows) == 7 and city == [*((i, "order_item") for i in (1, 2, 3, 4)), (5, "review_created")]
    reviews = eventlog.scan_log(spark, f"{out}/log", "review").collect()
    assert {r.kind for r in reviews} == {"review"} and len(reviews) == 2
    assert {(r.event_id, r.seq) for r in reviews} <= {(r.event_id, r.seq) for r in rows}
    manifest = spark.read.json(f"{out}/manifest").orderBy("node_key").collect()
    assert [(m.node_key, m.file_name, m.events) for m in manifest] == [
        ("RJ|niteroi", "rj_niteroi", 5), ("RS|gramado", "rs_gramado", 2)]
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError):
        eventlog.read_log(spark, str(tmp_path / "empty"))
    with pytest.raises(FileNotFoundError):
        eventlog.scan_log(spark, str(tmp_path / "missing"))


def test_second_build_becomes_current(spark, shop, tmp_path):
    root = str(tmp_path / "log")
    jobs.event_log_build(spark, shop, out_dir=root)
    (tmp_path / "log" / "batch-000000002").mkdir()  # left by a build that broke off
    jobs.event_log_build(spark, shop, granularity="seller", out_dir=root)
    current = jobs.current_event_log(spark, root)
    assert current.endswith("batch-000000003")
    assert eventlog.scan_log(spark, f"{current}/log").select("node_key").distinct().count() == 3


def test_topics_hold_every_logged_event_once(spark, shop):
    logged = {r.event_id: json.loads(r.line)["value"]
              for r in jobs.derive_events(spark, shop).withColumn("line", E.log_line()).collect()}
    sent = jobs.topic_publish(spark, shop).collect()
    assert len(sent) == len(logged) == 7
    assert {m.event_id: json.loads(m.value_json) for m in sent} == logged
    assert Counter((m.topic, m.event_type) for m in sent) == {
        ("order_events", "order_item"): 5, ("review_created", "review_created"): 2}
    assert {m.key for m in sent if m.topic == "review_created"} == {"north", "hill"}
    late = next(json.loads(m.value_json)["payload"] for m in sent if '"late"' in m.value_json)
    assert late["review_comment_message"] is None and "review_comment_title" in late


def test_time_fallbacks_and_unknown_sellers(spark, tmp_path):
    folder = write_tables(str(tmp_path / "t"), {
        "shop_sellers": [("s1", "1", "x", "SP")],
        "shop_orders": [("o2", "c", "created", None, None, None, None, None)],
        "order_lines": [("o1", 1, "p", "s1", ts("2019-05-05 05:05"), Decimal("1"), Decimal("0")),
                        ("o2", 1, "p", "s1", ts("2019-06-06"), Decimal("1"), Decimal("0")),
                        ("o3", 1, "p", "nobody", ts("2019-07-07"), Decimal("1"), Decimal("0"))],
        "order_reviews": [],
    })
    ev = {r.natural_id: r.ts for r in jobs.derive_events(spark, folder).collect()}
    assert ev == {"o1:1": dt.datetime(2019, 5, 5, 5, 5), "o2:1": dt.datetime(2017, 1, 1)}


def test_node_keys_and_file_name_clashes(spark):
    sellers = spark.createDataFrame([("a", " SP ", " São Paulo "), ("b", "SP", "sao-paulo"),
                                     ("c", "SP", "sao paulo"), ("d", None, "x")],
                                    "seller_id string, seller_state string, seller_city string")
    nodes = {r.seller_id: r.node_key for r in E.seller_nodes(sellers).collect()}
    assert nodes == {"a": "SP|são paulo", "b": "SP|sao-paulo", "c": "SP|sao paulo", "d": "nan|x"}
    names = {r.node_key: r.file_name for r in E.node_file_names(E.seller_nodes(sellers)).collect()}
    assert names["SP|sao paulo"] == "sp_sao_paulo" and names["SP|sao-paulo"] == "sp_sao_paulo_1"


def test_node_daily_load(spark, shop):
    rows = {(r.node_key, str(r.day)): (r.events, r.order_items, r.reviews)
            for r in jobs.seller_node_load(spark, shop).collect()}
    assert sum(v[0] for v in rows.values()) == 7
    assert rows[("RJ|niteroi", "2026-05-31")] == (1, 0, 1)
