"""Vector search against a brute-force numpy answer, and the text recipes."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.operators import vectors as V


def _frames(spark, q, c):
    qs = spark.createDataFrame([(f"q{i}", v.tolist()) for i, v in enumerate(q)], "qid string, vec array<float>")
    cs = spark.createDataFrame([(f"c{i:03d}", v.tolist()) for i, v in enumerate(c)], "cid string, vec array<float>")
    return qs, cs


def _brute(q, c, k):
    qn = q.astype(np.float64) / np.linalg.norm(q.astype(np.float64), axis=1, keepdims=True)
    cn = c.astype(np.float64) / np.linalg.norm(c.astype(np.float64), axis=1, keepdims=True)
    sims = qn @ cn.T
    out = {}
    for i, row in enumerate(sims):
        ids = [f"c{j:03d}" for j in range(len(row))]
        order = sorted(range(len(row)), key=lambda j: (-row[j], ids[j]))[:k]
        out[f"q{i}"] = [ids[j] for j in order]
    return out


def test_exact_top_k_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(1)
    c = rng.normal(size=(60, 16)).astype(np.float32)
    c[10] = c[3]  # an exact tie, broken by id
    c[11] = c[3] * 2  # same direction, same cosine
    q = np.vstack([c[3], rng.normal(size=(7, 16))]).astype(np.float32)
    qs, cs = _frames(spark, q, c)
    for block in (1000, 7):
        got = V.exact_top_k(qs, cs, 5, block_rows=block).collect()
        by_q = {}
        for r in sorted(got, key=lambda r: (r.qid, r.rank)):
            by_q.setdefault(r.qid, []).append(r.cid)
        assert by_q == _brute(q, c, 5)


def test_fewer_candidates_than_k(spark):
    qs, cs = _frames(spark, np.ones((2, 4), np.float32), np.eye(4, dtype=np.float32)[:3])
    assert V.exact_top_k(qs, cs, 5).count() == 6


def test_ivf_recall(spark):
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(12, 32))
    c = np.vstack([ctr + 0.3 * rng.normal(size=(40, 32)) for ctr in centers]).astype(np.float32)
    q = (centers[rng.integers(0, 12, 30)] + 0.3 * rng.normal(size=(30, 32))).astype(np.float32)
    qs, cs = _frames(spark, q, c)
    got = V.ivf_top_k(qs, cs, 5, block_rows=50).collect()
    truth = _brute(q, c, 5)
    hits = sum(r.cid in truth[r.qid] for r in got)
    assert hits / (5 * len(truth)) >= 0.9
    counts = {}
    for r in got:
        counts[r.qid] = counts.get(r.qid, 0) + 1
    assert set(counts.values()) == {5} and len(counts) == 30


@pytest.mark.parametrize("style,expected", [
    ("stream", ["Bom. Produto ok", "Só título", "(평점 4)", "(평점 None)"]),
    ("rebuild", ["Bom. Produto ok", "Só título", "", ""]),
    ("batch", ["Bom.. Produto ok", "Só título. ", "", ""]),
])
def test_embedding_text_recipes(spark, style, expected):
    df = spark.createDataFrame([(" Bom. ", "Produto ok\n", 5), ("Só título", "   ", 3), (None, None, 4),
                                ("", "\t", None)], "t string, m string, s int")
    got = [r[0] for r in df.select(V.embedding_text(F.col("t"), F.col("m"), F.col("s"), style)).collect()]
    assert got == expected


def test_default_encoder_shape(spark):
    df = spark.createDataFrame([("a b c",), ("",), ("a b c",)], "text string")
    rows = V.hashed_words_encoder()(df, "text", "vector").collect()
    assert all(len(r.vector) == V.DIM for r in rows)
    assert rows[0].vector == rows[2].vector


def test_dimension_check(spark):
    df = spark.createDataFrame([([0.0, 1.0],)], "vector array<float>")
    with pytest.raises(Exception):
        V.check_dim(df).collect()


def test_many_equal_vectors_rank_by_id_for_any_cut(spark):
    rng = np.random.default_rng(5)
    same = rng.normal(size=384).astype(np.float32)
    c = np.vstack([same if i % 2 else rng.normal(size=384) for i in range(200)]).astype(np.float32)
    q = (same + 0.3 * rng.normal(size=(9, 384))).astype(np.float32)
    qs, cs = _frames(spark, q, c)
    for parts, block, query_rows in ((1, 64, 100), (7, 11, 4), (3, 1000, 2)):
        got = V.exact_top_k(qs, cs.orderBy(F.rand(parts)).repartition(parts), 5, block, query_rows).collect()
        for i in range(9):
            assert [r.cid for r in sorted(got, key=lambda r: r.rank) if r.qid == f"q{i}"] == ["c001", "c003", "c005", "c007", "c009"]


def test_search_without_questions_or_reviews(spark):
    qs, cs = _frames(spark, np.ones((2, 4), np.float32), np.eye(4, dtype=np.float32)[:3])
    assert V.exact_top_k(qs.limit(0), cs).count() == 0 and V.exact_top_k(qs, cs.limit(0)).count() == 0


def test_text_search_with_a_callers_encoder(spark):
    words = ["entrega", "cor", "tamanho"]
    encode = V.pandas_encoder(lambda texts: texts.map(lambda t: [float(t.split().count(w)) for w in words]))
    # Made-up reviews and questions.
    index = encode(spark.createDataFrame([("r1", 1, "entrega entrega cor"), ("r2", 2, "tamanho"), ("r3", 5, "entrega"),
                                          ("r4", 4, "nada")], "review_id string, score int, text string"), "text", "vector")
    asked = spark.createDataFrame([("entrega",), ("entrega",), ("outra coisa",), (None,)], "question string")
    got = V.search_text(index, asked, encode, 2).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [("entrega", 1, "r3", 5, 1.0, "entrega"), ("entrega", 2, "r1", 1, 0.894, "entrega entrega cor")]


def _peak_mb(run):
    tracemalloc.start()
    try:
        return run(), tracemalloc.get_traced_memory()[1] / 2 ** 20
    finally:
        tracemalloc.stop()


def test_candidates_stream_past_a_block_of_questions():
    rng = np.random.default_rng(8)
    q, c = rng.normal(size=(40, 384)).astype(np.float32), rng.normal(size=(40_000, 384)).astype(np.float32)

    def batches():
        for side, key, rows in ((False, "q", q), (True, "c", c)):
            for at in range(0, len(rows), 2000):
                own = rows[at:at + 2000].copy()
                yield pd.DataFrame({"pair": 3, "is_candidate": side, "id": [f"{key}{i:05d}" for i in range(at, at + len(own))], "vec": list(own)})

    hits, peak = _peak_mb(lambda: pd.concat(V._best_in_pairs(5, 1000)(batches())))
    best = np.argsort(-(q @ (c / np.linalg.norm(c, axis=1, keepdims=True)).T), axis=1)[:, :5]
    assert {i: set(own) for i, own in hits.groupby("qid")["cid"]} == {f"q{i:05d}": {f"c{j:05d}" for j in row} for i, row in enumerate(best)}
    assert peak < 40  # the candidates take 59 MB


def test_memory_of_a_product_does_not_follow_the_questions():
    rng = np.random.default_rng(4)
    frame = lambda key, n: pd.DataFrame({key: [f"{key}{i}" for i in range(n)], "vec": list(rng.normal(size=(n, 384)).astype(np.float32))})
    reviews, peaks = frame("cid", 4096), []
    for n in (256, 4096):
        questions = frame("qid", n)
        peaks.append(_peak_mb(lambda: V._topk_block(5)(questions, reviews))[1])
    assert peaks[1] < peaks[0] + 10  # the longer questions alone take 12 MB in double precision
