"""Hard-negative mining against a comparison of all anchors with all rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label string, embedding array<double>, score long, id string"


def _mined(rows, percent, scale=256):
    usable = [r for r in rows if r[1] is not None and r[2] is not None
              and all(x is not None and math.isfinite(x) for x in r[2])]
    vectors = [np.array([math.floor(x * scale) for x in r[2]], object) for r in usable]
    out = []
    for a, q in zip(usable, vectors):
        if a[0] % 100:
            continue
        scored = sorted((-(q @ v if len(q) else 0), r[0], r[1]) for r, v in zip(usable, vectors) if len(v) == len(q))
        for p, key, label in [s for s in scored if s[2] == a[1] and s[1] != a[0]][:5]:
            near = [(n, other) for n, other, own in scored if own != a[1] and 100 * -n >= percent * -p and n >= p]
            out += [(a[0], key, i + 1, other, -p, -n) for i, (n, other) in enumerate(near[:5])]
    return sorted(out)


def _compare(spark, rows, percent):
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(4)
    found = sorted(map(tuple, mine_hard_negatives(frame, F.col("vec_id") % 100 == 0, percent=percent).collect()))
    assert found == _mined(rows, percent)
    return found


@pytest.mark.parametrize("percent", [80, 99])
def test_all_rows_of_several_buckets(spark, percent):
    """Few coordinates and close scores, so that ranges of coordinates leave few candidates."""
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(9000, 3))
    vectors *= (1 + 0.01 * rng.random((9000, 1))) / np.linalg.norm(vectors, axis=1)[:, None]
    assert len(_compare(spark, [(i, "ab"[i % 2], v.tolist()) for i, v in enumerate(vectors)], percent)) > 1000


def test_odd_rows(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", None]), [rng.choice([0.0, 0.5, -0.25, 1.0]) for _ in range(2)]) for i in range(300)]
    rows += [(300, "a", None), (400, "a", []), (401, "b", []), (402, "a", []), (500, "a", [0.0, 0.0]), (501, "b", [None, 1.0]),
             (502, "b", [math.nan, 1.0]), (503, "b", [math.inf, 1.0]), (600, "b", [1.0, 1.0, 1.0]), (601, "b", [1.0, 1.0, 0.5]),
             (602, "a", [1.0, 0.9, 0.5]), (700, "a", [3e5, 2e5]), (701, "a", [3e5, 1e5]), (702, "b", [3e5, 0.9e5])]
    assert any(r[0] == 700 for r in _compare(spark, rows, 80))


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(none, F.col("vec_id") % 100 == 0).isEmpty()
