"""Repair of conversations against a search over all edits, on small invented chats."""

import hashlib
import heapq
import random

from pyspark.sql import functions as F

from marketlens.llm import conversations

SCHEMA = "conv_id string, turn int, role string, text string, codes string"
SPACE = " \t\n\x0b\x0c\r"
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}


def _cheapest(rows):
    """(gaps, blank, duplicate, truncated, illegal, cost, edits, digest) by uniform-cost search."""
    seen, faults = set(), []
    for _, role, text in rows:
        stripped = text.strip(SPACE)
        faults.append("blank" if not stripped else "duplicate" if (role, text) in seen
                      else "truncated" if stripped[-1] not in ".!?" else None)
        seen.add((role, text))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, last, out = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits,
                    hashlib.sha256("\n".join(out).encode()).hexdigest())
        if (i, last) in done:
            continue
        done.add((i, last))
        for role in ("user", "assistant"):
            if role[0] in FOLLOWERS[last]:
                heapq.heappush(heap, (cost + 5, edits + "I", i, role[0], (*out, f"{role}:")))
        if i < len(rows):
            _, own, text = rows[i]
            heapq.heappush(heap, (cost + 2, edits + "D", i + 1, last, out))
            if faults[i] not in ("blank", "duplicate"):
                more = 5 if faults[i] else 0
                for edit, role, price in (("K", own, 0), ("R", "user", 1), ("R", "assistant", 1)):
                    if role[0] in FOLLOWERS[last]:
                        heapq.heappush(heap, (cost + more + price, edits + edit, i + 1, role[0], (*out, f"{role}:{text}")))


def _chats(seed):
    """Made-up chats: wrong roles, missing turns and ends, copies, blanks, nulls; one is long."""
    rng = random.Random(seed)
    rows = []
    for conv in [None, "long", *map(str, range(60))]:
        for turn in range(120 if conv == "long" else rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant", ("user", "assistant")[turn % 2], "system" if turn == 0 else "tool", None])
            text = rng.choice([None, "", " \n", "Hello there", f"Turn {turn}. ", f"What is {turn}?", "Yes!", "Yes!"])
            if rng.random() < 0.9:
                rows += [(conv, None if turn == 0 and rng.random() < 0.2 else turn, role, text, "x")] * rng.choice([1, 1, 1, 2])
    return rows


def test_cheapest_repair(spark, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK", 3)
    rows = _chats(1)
    found = {r[0]: tuple(r)[1:] for r in
             conversations.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    chats = {}
    for conv, turn, role, text, _ in rows:
        chats.setdefault(conv, []).append((turn, role or " ", text or ""))
    assert set(found) == set(chats)
    for conv, own in chats.items():
        assert found[conv] == _cheapest(sorted(own, key=lambda m: (m[0] is not None, m[0]))), conv


def test_repaired_messages_match_the_report(spark):
    chats = spark.createDataFrame(_chats(2), SCHEMA)
    lines = conversations.repaired_messages(chats).groupBy("conv_id").agg(F.sha2(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("place", "role", "text"))),
        lambda m: F.concat(m["role"], F.lit(":"), m["text"])), "\n"), 256).alias("digest"))
    report = conversations.repair_report(chats).where("audit rlike '[IKR]'").select("conv_id", "repaired_sha256")
    assert report.count() > 20 and sorted(lines.collect(), key=str) == sorted(report.collect(), key=str)


def test_no_messages(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversations.repair_report(none).isEmpty() and conversations.repaired_messages(none).isEmpty()
