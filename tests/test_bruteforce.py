"""Jobs without SQL statements, checked against small pandas/numpy computations."""

from __future__ import annotations

import datetime as dt
import uuid

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from marketlens.plans import events

EVENT_NS = uuid.UUID("0b3e6a52-2f7a-4c9b-9b1e-2a1d3c4f5e6a")
DEFAULT = pd.Timestamp("2017-01-01")


def _read(folder: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{folder}/{name}.parquet").to_pandas()


def _strip(x):
    return None if x is None or (isinstance(x, float) and np.isnan(x)) else str(x).strip()


def expected_events(folder: str, as_of: str = "2026-05-31") -> pd.DataFrame:
    """Row-by-row derivation of the event log, in plain Python over the files' row order."""
    sellers = _read(folder, "shop_sellers")
    orders = _read(folder, "shop_orders")
    lines = _read(folder, "order_lines")
    reviews = _read(folder, "order_reviews")
    node = {}
    for r in sellers.itertuples(index=False):
        state, city = _strip(r.seller_state), _strip(r.seller_city)
        node[r.seller_id] = f"{state if state is not None else 'nan'}|{city.lower() if city is not None else 'nan'}"
    purchase = {o.order_id: o.order_purchase_timestamp for o in orders.itertuples(index=False)}
    first_seller = {}
    for r in lines.itertuples(index=False):
        first_seller.setdefault(r.order_id, r.seller_id)
    rows = []
    for r in lines.itertuples(index=False):
        if r.seller_id not in node:
            continue
        ts = purchase[r.order_id] if r.order_id in purchase else r.shipping_limit_date
        ts = DEFAULT if pd.isna(ts) else ts
        rows.append(("order_item", f"{r.order_id}:{r.order_item_id}", node[r.seller_id], r.seller_id, ts))
    seen = set()
    for r in reviews.itertuples(index=False):
        if r.review_id in seen:
            continue
        seen.add(r.review_id)
        seller = first_seller.get(r.order_id)
        if seller is None or seller not in node:
            continue
        ts = DEFAULT if pd.isna(r.review_creation_date) else r.review_creation_date
        rows.append(("review_created", r.review_id, node[seller], seller, ts))
    df = pd.DataFrame(rows, columns=["event_type", "natural_id", "node_key", "seller_id", "ts"])
    latest = max([pd.Timestamp("2016-01-01"), *df["ts"]])
    shift = (pd.Timestamp(as_of).date() - latest.date()).days
    df["shift_days"] = shift
    df["occurred_at"] = df["ts"] + pd.Timedelta(days=shift)
    df["event_id"] = [str(uuid.uuid5(EVENT_NS, f"{t}:{n}")) for t, n in zip(df.event_type, df.natural_id)]
    return df


@pytest.mark.parametrize("which", ["small", "odd"])
def test_event_log_matches_row_by_row_derivation(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    want = expected_events(folder)
    got = events.event_log_build(spark, folder).toPandas()
    cols = ["event_id", "event_type", "node_key", "seller_id", "natural_id", "ts", "occurred_at", "shift_days"]
    def key(df):
        return sorted((r.event_id, r.event_type, r.node_key, r.seller_id, r.natural_id, pd.Timestamp(r.ts),
                       pd.Timestamp(r.occurred_at), int(r.shift_days)) for r in df[cols].itertuples(index=False))
    assert key(got) == key(want)


def test_manifest_matches_events(spark, small_dir):
    want = expected_events(small_dir).groupby("node_key").agg(
        events=("event_id", "size"), sellers=("seller_id", "nunique"),
        ts_start=("ts", "min"), ts_end=("ts", "max"))
    got = events.event_node_manifest(spark, small_dir).toPandas().set_index("node_key")
    assert set(got.index) == set(want.index)
    for node, row in want.iterrows():
        assert (got.loc[node, "events"], got.loc[node, "sellers"]) == (row.events, row.sellers)
        assert pd.Timestamp(got.loc[node, "ts_start"]) == row.ts_start
    assert got["file_name"].is_unique


def test_dates_are_whole_days(spark, small_dir):
    s = events.event_log_summary(spark, small_dir).first()
    assert s.as_of == dt.date(2026, 5, 31) and s.total_events == s.order_items + s.reviews
