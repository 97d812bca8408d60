"""The review-topic consumers: batch splits, replays and the batch recompute all agree."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from marketlens.sources.tables import table_path
from .tables import ts

FIXED = ["review_id", "order_id", "product_id", "review_score", "sentiment", "voc_category", "confidence",
         "sim_review_date"]


@pytest.fixture(scope="module")
def split_messages(small_dir, tmp_path_factory):
    """The message table cut into four files in produce order, one micro-batch each."""
    folder = tmp_path_factory.mktemp("split")
    tbl = pq.read_table(table_path(small_dir, "broker_messages")).sort_by([("timestamp", "ascending")])
    step = -(-tbl.num_rows // 4)
    for i in range(4):
        pq.write_table(tbl.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))
        os.utime(os.path.join(folder, f"part-{i}.parquet"), (1_000_000 + i, 1_000_000 + i))
    return str(folder)


def _msg(offset, review_id, score, date, title=None):
    # Made-up review_created message for the test.
    import json
    value = json.dumps({"event_id": f"e-{review_id}", "event_type": "review_created",
                        "occurred_at": f"{date}T00:00:00+00:00",
                        "payload": {"review_id": review_id, "order_id": "o1", "review_score": score,
                                    "review_comment_title": title, "review_comment_message": None,
                                    "seller_id": "s1", "sim_review_date": date}})
    return ("review_created", 0, offset, "s1", value, ts(f"2026-06-01 00:00:{offset:02d}"))


def store_ids(spark, root):
    from marketlens.sources import store
    return store.committed_batches(spark, root)


def _order_files(small_dir, folder):
    """The order messages in three files, one micro-batch each. The last file delivers the
    first two events again, the second with a made-up price, at later offsets."""
    import json

    import pyarrow as pa
    import pyarrow.compute as pc
    tbl = pq.read_table(table_path(small_dir, "broker_messages"))
    orders = tbl.filter(pc.equal(tbl["topic"], "order_events")).sort_by([("timestamp", "ascending")])
    again = orders.slice(0, 2).to_pylist()
    changed = json.loads(again[1]["value"])
    changed["payload"]["price"] = 999.99
    again[1]["value"] = json.dumps(changed)
    top = max(orders["offset"].to_pylist())
    for i, row in enumerate(again):
        row["offset"] = top + 1 + i
    step = -(-orders.num_rows // 3)
    parts = [orders.slice(i * step, step) for i in range(3)]
    parts[2] = pa.concat_tables([parts[2], pa.Table.from_pylist(again, schema=orders.schema)])
    for i, part in enumerate(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return [os.path.join(folder, f"part-{i}.parquet") for i in range(3)]


def _order_msg(offset, order_id, item, product, price, freight=1.0):
    # Made-up order_events message for the test.
    import json
    value = json.dumps({"event_id": f"e-{order_id}-{item}-{offset}", "event_type": "order_item",
                        "occurred_at": "2026-06-01T00:00:00+00:00",
                        "payload": {"order_id": order_id, "order_item_id": item, "seller_id": "s1",
                                    "product_id": product, "price": price, "freight_value": freight}})
    return ("order_events", 0, offset, "s1", value, ts(f"2026-06-01 00:00:{offset:02d}"))


def test_order_delivery_check_counts_each_case(spark, tmp_path):
    from decimal import Decimal

    from marketlens.plans import topics

    from .tables import write_tables
    m = Decimal
    folder = write_tables(str(tmp_path / "t"), {
        "order_lines": [
            ("o1", 1, "p1", "s1", ts("2024-01-01"), m("10.00"), m("1.00")),   # delivered twice
            ("o1", 2, "p1", "s1", ts("2024-01-01"), m("20.00"), m("1.00")),   # delivered at another price
            ("o2", 1, "p2", "s1", ts("2024-01-01"), m("5.00"), m("1.00")),    # never delivered
            ("o2", 1, "p2", "s1", ts("2024-01-01"), m("6.00"), m("1.00")),    # repeated key: first row stands
            ("o3", 1, "p2", "s9", ts("2024-01-01"), m("7.00"), m("1.00")),    # unknown seller: not expected
        ],
        "shop_sellers": [("s1", "01000", "sao paulo", "SP")],
        "shop_products": [("p1", "moveis", None, None, None, None, None, None, None),
                          ("p2", None, None, None, None, None, None, None, None)],
        "category_names": [("moveis", "furniture")],
        "broker_messages": [
            _order_msg(0, "o1", 1, "p1", 10.0), _order_msg(1, "o1", 1, "p1", 10.0),
            _order_msg(2, "o1", 2, "p1", 25.0), _order_msg(3, "o9", 1, "p1", 3.0),
            ("order_events", 0, 4, "s1", "{not json", ts("2026-06-01 00:00:04")),   # made-up broken message
        ],
    })
    got = {r.category_name_en: tuple(r)[1:] for r in topics.order_delivery_check(spark, folder).collect()}
    assert got == {"furniture": (2, 3, 0, 1, 1, 1), "unknown": (1, 0, 1, 0, 0, 0)}
