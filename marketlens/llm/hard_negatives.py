"""Hard negatives for contrastive training: rows nearly as close to an anchor as its positives.

All scores are exact inner products of whole numbers. The search prunes as follows:

* Rows are read from the longest to the shortest, in buckets of similar length. A bucket
  whose longest row cannot reach the score that an anchor still needs is passed over.
* In the remaining buckets, every coordinate has a sorted list of the rows' directions. A row can
  only reach the needed score if its value in the anchor's largest coordinates lies in a
  certain range. The rows in all these ranges are the candidates; only they are scored.
* Where the ranges hold most of a bucket, which they do at low scores, the whole bucket
  is scored in one matrix product.

Anchors and rows are cut into parts, and each pair of parts is searched by its own task.
Anchors are a stated set of queries, so this compares anchors with rows, never rows with rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .workspace import Workspace, parts

BUCKET = 2048
ANCHORS_IN_PART, ROWS_IN_PART = 1 << 15, 1 << 13
FOCUS = 3  # coordinates whose ranges are intersected
_TOGETHER = 256  # anchors scored at once
_NONE = -(1 << 62)


class _Search:
    """The best rows found so far for every window of the anchors of one part.

    A window belongs to an anchor and takes scores from ``low`` to ``high``.
    """

    def __init__(self, anchors: list[tuple], k: int, same: bool):
        self.k, self.same = k, same
        self.ids, self.labels = (np.array([a[i] for a in anchors], np.int64) for i in (0, 1))
        self.vectors = np.array([a[2] for a in anchors], np.int64).reshape(len(anchors), -1)
        self.length = np.linalg.norm(self.vectors.astype(float), axis=1)
        unit = self.vectors / np.maximum(self.length, 1)[:, None]
        self.focus = np.argsort(-np.abs(unit), axis=1)[:, :FOCUS]
        self.angles = np.arccos(np.clip(np.take_along_axis(unit, self.focus, 1), -1, 1))
        self.first = np.concatenate([[0], np.cumsum([len(a[3]) for a in anchors])])
        self.low = np.concatenate([np.asarray(a[3], np.int64) for a in anchors])
        self.high = np.concatenate([np.asarray(a[4], np.int64) for a in anchors])
        self.needed = self.low.copy()
        self.found = np.zeros((3, 0), np.int64)  # window, score, row id

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Compare one bucket of rows of similar length."""
        length = np.linalg.norm(vectors.astype(float), axis=1)
        unit = vectors / np.maximum(length, 1)[:, None]
        least = np.minimum.reduceat(self.needed, self.first[:-1])
        reach = self.length * length.max(initial=0)
        open_ = np.flatnonzero(least <= reach * (1 + 1e-9))
        exact = reach.max(initial=0) < 1 << 52
        whole, hits = [], []
        lists = {f: np.argsort(unit[:, f], kind="stable") for f in np.unique(self.focus[open_])}
        values = {f: unit[order, f] for f, order in lists.items()}
        for a in open_.tolist():
            if least[a] <= 0:
                whole.append(a)
                continue
            angle = math.acos(min(1.0, least[a] / reach[a] * (1 - 1e-9)))
            lower = np.cos(np.minimum(np.pi, self.angles[a] + angle)) - 1e-9
            upper = np.cos(np.maximum(0, self.angles[a] - angle)) + 1e-9
            ranges = [(np.searchsorted(values[f], lo), np.searchsorted(values[f], hi, "right"), f)
                      for f, lo, hi in zip(self.focus[a].tolist(), lower, upper)]
            start, end, f = min(ranges, key=lambda r: r[1] - r[0])
            if (end - start) * 4 > len(ids):
                whole.append(a)
                continue
            rows = lists[f][start:end]
            inside = (unit[np.ix_(rows, self.focus[a])] >= lower) & (unit[np.ix_(rows, self.focus[a])] <= upper)
            rows = rows[inside.all(1)]
            score = vectors[rows] @ self.vectors[a]
            good = score >= least[a]
            hits.append((np.full(good.sum(), a), rows[good], score[good]))
        number = np.float64 if exact else np.int64  # a product of doubles is exact up to 2 ** 53
        right = vectors.T.astype(number)
        for i in range(0, len(whole), _TOGETHER):
            some = np.array(whole[i:i + _TOGETHER])
            score = self.vectors[some].astype(number) @ right
            fits = score >= least[some, None]
            fits &= (self.labels[some, None] == labels) == self.same
            a, rows = np.nonzero(fits)
            hits.append((some[a], rows, score[a, rows].astype(np.int64)))
            if len(hits) > 8:
                self._merge(hits, ids, labels)
                hits = []
        self._merge(hits, ids, labels)

    def _merge(self, hits: list[tuple], ids: np.ndarray, labels: np.ndarray) -> None:
        if not hits:
            return
        a, row, score = (np.concatenate(c) for c in zip(*hits))
        own = ((self.labels[a] == labels[row]) == self.same) & (self.ids[a] != ids[row])
        a, row, score = a[own], row[own], score[own]
        count = np.diff(self.first)[a]
        window = np.repeat(self.first[a] - np.cumsum(count) + count, count) + np.arange(count.sum())
        row, score = np.repeat(ids[row], count), np.repeat(score, count)
        own = (score >= self.needed[window]) & (score <= self.high[window])
        found = np.concatenate([self.found, np.stack([window[own], score[own], row[own]])], axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.found = found[:, place < self.k]
        full = found[:, place == self.k - 1]
        self.needed[full[0]] = full[1]

    def result(self) -> pa.RecordBatch:
        window, score, row = self.found
        anchor = np.searchsorted(self.first, window, "right") - 1
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (self.ids[anchor], window - self.first[anchor], row, score)], _FOUND)


_FOUND = ["anchor", "window", "row", "score"]


def _search_batches(k: int, same: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, anchors, state, held = None, [], None, []

        def compare() -> None:
            if held and state:
                ids, labels, vectors = zip(*held)
                state.add(np.array(ids), np.array(labels), np.array(vectors, np.int64).reshape(len(ids), -1))
            held.clear()

        for batch in batches:
            vectors = batch["vector"]
            size = np.diff(vectors.offsets.to_numpy())
            flat, at = vectors.flatten().to_numpy(), np.concatenate([[0], np.cumsum(size)])
            for i, (p, s, key, label, low, high) in enumerate(zip(*(batch[c].to_pylist() for c in (
                    "part", "slice", "id", "label", "low", "high")))):
                if group != (p, s, size[i]):
                    compare()
                    if state:
                        yield state.result()
                    group, anchors, state = (p, s, size[i]), [], None
                vector = flat[at[i]:at[i + 1]]
                if low is not None:
                    anchors.append((key, label, vector, low, high))
                    continue
                if anchors:
                    state, anchors = _Search(anchors, k, same), []
                held.append((key, label, vector))
                if len(held) == BUCKET:
                    compare()
        compare()
        if state:
            yield state.result()
    return search


def _best_rows(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], k: int, same: bool) -> DataFrame:
    """The ``k`` best rows (anchor, window, row, score, rank) for each of the anchors' windows."""
    blocks = max(1, math.ceil(sizes[0] / ANCHORS_IN_PART))
    slices = max(1, min(math.ceil(sizes[1] / ROWS_IN_PART), math.ceil(4 * parts(rows.sparkSession) / blocks)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    one_of = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    both = (anchors.withColumn("part", one_of(blocks)).withColumn("slice", every(slices))
            .unionByName(rows.withColumn("slice", one_of(slices)).withColumn("part", every(blocks)), allowMissingColumns=True))
    found = (both.repartition(min(blocks * slices, 4 * parts(rows.sparkSession)), "part", "slice")
             .sortWithinPartitions("part", "slice", F.size("vector"), F.col("low").isNull(), F.desc("squares"), "id")
             .select("part", "slice", "id", "label", "low", "high", "vector")
             .mapInArrow(_search_batches(k, same), "anchor long, window long, row long, score long"))
    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "row")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, anchors: Column, id_col: str = "vec_id", label_col: str = "label",
                        vector_col: str = "embedding", positives: int = 5, negatives: int = 5, percent: int = 80,
                        scale: int = 256) -> DataFrame:
    """One row (anchor_id, positive_id, rank, negative_id, positive_score, negative_score) per hard negative.

    Components are multiplied by ``scale`` and rounded down; a score is the inner product of the
    results. An anchor's positives are its best ``positives`` other rows of its label. Each gets the best
    ``negatives`` rows of other labels that score at least ``percent`` hundredths of it and no more
    than it; equal scores go by the smaller id. ``anchors`` is a condition on ``rows``.

    Ids are integers; labels can have any type. Rows take no part if their id, label or vector is null, if a
    component is null or not finite, or if their squared length exceeds 2**62, so that scores fit in
    64 bits. Vectors are compared with those of their own dimension. Rows that repeat an id are
    candidates each for itself, but never for an anchor of that id, which counts once.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    work = Workspace(rows.sparkSession, "hard-negatives")
    valid = work.keep(
        rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
        .select(F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"), whole.alias("vector"),
                F.coalesce(anchors, F.lit(False)).alias("asked"))
        .withColumn("squares", squares).where(F.col("squares") < float(1 << 62)))
    asked = (valid.where("asked").groupBy("id").agg(F.min(F.struct("label", "vector", "squares")).alias("a"))
             .select("id", "a.*"))
    sizes = valid.agg(F.count_if("asked"), F.count("*")).first()
    valid = valid.drop("asked")
    everything = asked.select("*", F.array(F.lit(_NONE)).alias("low"), F.array(F.lit(-_NONE)).alias("high"))
    close = work.keep(_best_rows(everything, valid, sizes, positives, same=True).where("score >= 0"))
    own = F.array_sort(F.collect_list(F.struct("rank", "score", "row")))
    least = f"transform(own, p -> p.score div 100 * {percent} + (p.score % 100 * {percent} + 99) div 100) as low"
    limits = close.groupBy("anchor").agg(own.alias("own")).selectExpr("anchor as id", least, "own.score as high")
    found = _best_rows(asked.join(limits, "id"), valid, sizes, negatives, same=False)
    return found.join(close.select("anchor", (F.col("rank") - 1).cast("long").alias("window"), F.col("row").alias("positive_id"),
                                   F.col("score").alias("positive_score")), ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("row").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
