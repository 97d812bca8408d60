"""Links between vectors against all pairs."""

import numpy as np

from marketlens.llm.near_vectors import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, links int"


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("marketlens.llm.near_vectors.LEAF", 60)
    monkeypatch.setattr("marketlens.llm.near_vectors.BLOCK", 40)
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((60, 16))
    vectors = [(centres[i % 60] + 0.08 * rng.standard_normal(16)).astype(np.float32) for i in range(300)]
    vectors += [(centres[0] * 2 + 0.05 * rng.standard_normal(16)).astype(np.float32) for _ in range(120)] + [vectors[5]] * 3
    odd = [None, [0.0] * 16, [1.0] * 15 + [None], [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0] * 3, []]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(1000 + i, v, 1) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    unit = np.array(vectors, float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    label = np.arange(len(unit))
    for _ in label:
        label = np.where(close, label, len(unit)).min(axis=1)
    assert len(found) == len(rows)
    counts = close.sum(axis=1) - 1
    assert sum(found[i].n_links for i in range(len(unit))) >= 0.98 * counts.sum()
    assert all(found[i].n_links <= counts[i] for i in range(len(unit)))
    assert np.mean([found[i].component_id == label[i] for i in range(len(unit))]) >= 0.98
    assert all((found[1000 + i].n_links, found[1000 + i].kept) == (0, True) for i in range(len(odd)))


def test_vectors_of_several_lengths(spark):
    """As from two models: each length has links of its own, whichever is more frequent."""
    vectors = [[1.0, 2.0]] * 5 + [[1.0, 2.0, 3.0]] * 2 + [[3.0, 2.0, 1.0], [2.0, 4.1, 6.0], [7.0]]
    found = near_duplicate_vectors(spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], SCHEMA)).collect()
    assert [(r.n_links, r.component_id) for r in sorted(found)] == [(4, 0)] * 5 + [(2, 5)] * 2 + [(0, 7), (2, 5), (0, 9)]


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
