"""Bundle candidates, model-call costs and the reference audit on hand-written rows."""

from __future__ import annotations

import json
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest

from marketlens.operators.bundles import bundle_candidates
from marketlens.plans import gateway, loading
from marketlens.sources import store

from .tables import ts, write_tables


@pytest.mark.parametrize("block", [500, 7])
def test_bundles_with_wholesale_orders(spark, block):
    """Two orders hold 60 products each; cut into blocks they give the same pairs."""
    baskets = {"wholesale": {f"p{i:02}" for i in range(60)}, "restock": {f"p{i:02}" for i in range(30, 90)},
               "gift": {"p01", "p02"}, "gift again": {"p01", "p02", "p77"}, "service": set(), "single": {"p05"}}
    rows = [(o, p) for o, own in baskets.items() for p in own or [None] for _ in range(1 + (p == "p01"))]
    found = bundle_candidates(spark.createDataFrame(rows, "order_id string, product_id string"), 2, block)
    count = Counter(p for own in baskets.values() for p in own)
    both = Counter(pair for own in baskets.values() for pair in combinations(sorted(own), 2))
    wanted = {(a, b): (n, count[a], count[b], n * 6 / (count[a] * count[b])) for (a, b), n in both.items()
              if n >= 2 and n * 6 > count[a] * count[b]}
    assert {(r.product_a, r.product_b): tuple(r)[2:] for r in found.collect()} == wanted and len(wanted) > 400


def test_calls_cost_what_was_valid_when_made(spark, tmp_path):
    call = lambda n, request, model, day, prompt, completion: (n, request, "hosted", model, ts(day), prompt, completion)
    folder = write_tables(str(tmp_path / "t"), {
        "model_prices": [("small", ts("2026-06-01"), Decimal("1.25"), Decimal("2.00")),
                         ("small", ts("2026-06-03 12:00"), Decimal("4.00"), Decimal("8.00"))],
        "model_calls": [call(1, "r1", "small", "2026-06-03 11:59", 2, 0), call(1, "r1", "small", "2026-06-03 11:59", 2, 0),
                        call(2, "r1", "small", "2026-06-03 12:00", 1000, None), call(3, "r2", "small", "2026-05-31", 5, 5),
                        call(4, "lost", "large", "2026-06-03", 7, 7), call(5, "r1", None, "2026-06-03", 1, 1)],
        # A made-up key for the test and its SHA-256.
        "access_keys": [("k1", "2c70e12b7a0646f92279f427c7b38e7334d8e5389cff167a1dc30e73f826b683", "n", "shop", True, ts("2026-01-01"))],
        "gateway_calls": [("r1", "key", "ask", "q", None, None, False, 1, "success", None, 0, "small", ts("2026-06-03")),
                          ("r2", "other", "ask", "q", None, None, False, 1, "success", None, 0, "small", ts("2026-05-31"))]})
    log = str(tmp_path / "log")
    for _ in range(2):
        found = {(str(r.usage_date), r.team, r.model): tuple(r)[3:] for r in gateway.model_cost_report(spark, folder, log).collect()}
    assert spark.read.parquet(log).count() == 5
    assert found == {("2026-06-03", "shop", "small"): (2, 0, 1002, 0, Decimal("0.004003")),  # 0.0000025 rounds up
                     ("2026-05-31", None, "small"): (1, 1, 5, 5, Decimal(0)),
                     ("2026-06-03", None, "large"): (1, 1, 7, 7, Decimal(0)),
                     ("2026-06-03", "shop", None): (1, 1, 1, 1, Decimal(0))}


def test_audit_sets_offending_rows_aside(spark, tmp_path):
    line = lambda order, product, seller: (order, 1, product, seller, None, Decimal("1.00"), None)
    folder = write_tables(str(tmp_path / "t"), {
        "shop_customers": [("c1", None, None, None, None)], "shop_sellers": [("s1", None, None, None)],
        "shop_products": [("p1", *[None] * 8)], "order_payments": [],
        "shop_orders": [("o1", "c1", *[None] * 6), ("o2", "C1", *[None] * 6)],
        "order_lines": [line("o1", "p1", "s1"), line("o9", None, "s1 "), line("o9", "p1", "s1")],
        "order_reviews": [("r1", "o1", 0, None, None, None, None), ("r1", "o1", 0, None, None, None, None),
                          ("r2", None, None, None, None, None, None)]})
    path = str(tmp_path / "quarantine")
    found = {r.rule: tuple(r)[1:] for r in loading.raw_reference_audit(spark, folder, path).collect()}
    assert found == {"order_lines.order_id": (3, 0, 2, 1), "order_payments.order_id": (0, 0, 0, 0),
                     "order_reviews.order_id": (2, 1, 0, 0), "order_lines.product_id": (2, 1, 0, 0),
                     "order_lines.seller_id": (3, 0, 1, 1), "shop_orders.customer_id": (2, 0, 1, 1),
                     "order_reviews.review_score": (2, 1, 2, 1)}
    aside = store.latest_batch(spark, path).collect()
    assert Counter(r.rule for r in aside) == {rule: n[2] for rule, n in found.items() if n[2]}
    assert json.loads(next(r.row for r in aside if r.rule == "order_lines.seller_id"))["product_id"] is None
