"""Quality classifier trained by two views of a document that teach each other.

The text view sees words that tell the classes apart and the text's shape (shares of capitals,
digits, symbols and repeated words, word length). The metadata view sees the other columns:
language, source, length. Both start from labelled documents. In each round either view
scores all unlabelled documents, and those it is sure of join the other view's training
set. Each view's score is then calibrated on labelled documents kept aside, and a last small
model on the same documents weighs the two. Scoring covers every document.

The models are fitted on the driver, on at most ``LABELLED`` labelled documents and ``TAUGHT`` of
those that the other view is sure of: the ones with the smallest hash of their id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textarrays import mix, runs, text_buffers, word_hashes
from .workspace import Workspace

LABELLED, TAUGHT = 12_000, 8_000
ROUNDS, SURE = 3, 0.98
WORD_BITS, MAX_WORDS = 18, 400
CODE_BUCKETS = 64
_CLASSES = ("capitals", "digits", "marks", "symbols", "wide")
_KIND = np.full(256, 4, np.uint8)
_KIND[:128] = 3
_KIND[[*range(97, 123), 32, 9, 10, 13]] = 5
_KIND[65:91], _KIND[48:58] = 0, 1
_KIND[[ord(c) for c in ".,;:'\"!?()-"]] = 2


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shape features per row; then row and bucket of each row's distinct words."""
    rows, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
    words, first = word_hashes(data, offsets)
    owner = np.repeat(np.arange(rows), np.diff(first))
    bucket = (words >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    pairs = np.unique((owner << WORD_BITS) | bucket)
    row, bucket = pairs >> WORD_BITS, pairs & ((1 << WORD_BITS) - 1)
    count = np.maximum(np.diff(first), 1)
    shape = np.empty((rows, len(_CLASSES) + 4), np.float32)
    kind = _KIND[data]
    for i in range(len(_CLASSES)):
        total = np.concatenate([[0], np.cumsum(kind == i)])
        shape[:, i] = np.diff(total[offsets]) / size
    shape[:, -4] = np.minimum(size / count, 50) / 10
    shape[:, -3] = np.bincount(row, minlength=rows) / count
    shape[:, -2] = np.log1p(count) / 10
    shape[:, -1] = count < 5
    return shape, row, bucket


def metadata_features(columns: list[pa.Array]) -> np.ndarray:
    """Numbers as logarithms, strings as one of a fixed number of hashed codes."""
    out = []
    for column in columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            words, at = text_buffers(column)
            code = np.array([hash_code(bytes(words[a:b])) for a, b in zip(at[:-1], at[1:])], np.int64)
            out.append(np.eye(CODE_BUCKETS, dtype=np.float32)[code])
        else:
            number = np.nan_to_num(np.array(column.cast(pa.float64()).fill_null(0).to_pylist(), float).reshape(-1, 1))
            out.append((np.log1p(np.abs(number)) / 10).astype(np.float32))
    return np.concatenate(out, axis=1)


def hash_code(value: bytes) -> int:
    seed = int.from_bytes(value[:8], "little") ^ (len(value) << 56) ^ int.from_bytes(value[-8:], "big")
    return int(mix(np.array([seed & (2**64 - 1)], np.uint64))[0] % np.uint64(CODE_BUCKETS))


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-9, 1 - 1e-9)
    return np.log(p / (1 - p))


@dataclass
class Logistic:
    """Ridge logistic regression by Newton steps, for a few hundred features."""
    ridge: float = 1.0
    weights: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def fit(self, x: np.ndarray, y: np.ndarray) -> Logistic:
        self.weights, penalty = np.zeros(x.shape[1] + 1), np.full(x.shape[1] + 1, self.ridge)
        penalty[-1] = 1e-6
        for _ in range(25):
            slope, curve = -penalty * self.weights, np.diag(penalty)
            for at in range(0, len(x), 1024):  # bounds the copies in double precision
                part = np.append(x[at:at + 1024], np.ones((len(x[at:at + 1024]), 1)), axis=1).astype(float)
                p = 1 / (1 + np.exp(-np.clip(part @ self.weights, -30, 30)))
                slope += part.T @ (y[at:at + 1024] - p)
                curve += (part * (p * (1 - p) + 1e-9)[:, None]).T @ part
            step = np.linalg.solve(curve, slope)
            self.weights += step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
            if np.abs(step).max() < 1e-4:
                break
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)


def telling_words(words: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """Buckets of the words whose share of documents differs clearly between the classes."""
    seen = np.zeros((2, 1 << WORD_BITS))
    for label in (0, 1):
        own = [w for w, k in zip(words, y) if k == label]
        if own:
            seen[label] = np.bincount(np.concatenate(own), minlength=1 << WORD_BITS)
    n0, n1 = max((y == 0).sum(), 1), max((y == 1).sum(), 1)
    share = seen.sum(0) / (n0 + n1)
    z = (seen[1] / n1 - seen[0] / n0) / np.sqrt(share * (1 - share) * (1 / n0 + 1 / n1) + 1e-12)
    z[seen.sum(0) < 5] = 0
    best = np.argsort(-np.abs(z), kind="stable")[:MAX_WORDS]
    return np.sort(best[np.abs(z[best]) >= 4])


@dataclass
class Classifier:
    """The fitted views, their calibrations and the model that weighs them."""
    chosen: np.ndarray
    text: Logistic
    meta: Logistic
    calibrations: tuple[Logistic, Logistic]
    weigh: Logistic

    def word_matrix(self, rows: int, row: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return presence(self.chosen, rows, row, bucket)

    def combine(self, text: np.ndarray, meta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Calibrated probabilities of both views and of the whole."""
        a, b = (c.score(s[:, None]) for c, s in zip(self.calibrations, (text, meta)))
        return tuple(1 / (1 + np.exp(-s)) for s in (a, b, self.weigh.score(np.stack([a, b], axis=1))))


def presence(chosen: np.ndarray, rows: int, row: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    out = np.zeros((rows, len(chosen)), np.float32)
    if len(chosen):
        at = np.minimum(np.searchsorted(chosen, bucket), len(chosen) - 1)
        hit = chosen[at] == bucket
        out[row[hit], at[hit]] = 1
    return out


View = tuple[np.ndarray, np.ndarray, np.ndarray]  # text features, metadata features, label of some documents


def co_train(chosen: np.ndarray, known: View, sure_of: Callable[[int, Logistic, Logistic], View]) -> Classifier | None:
    """Fit on ``known`` documents and what the views teach each other; None without enough of both classes.

    ``sure_of(view, model, calibration)`` returns unlabelled documents that view 0 (text) or 1
    (metadata) is sure of, with its verdict.
    """
    label = known[2]
    aside, seeds = np.arange(0, len(label), 5), np.flatnonzero(np.arange(len(label)) % 5)
    if any(len(np.unique(label[s])) < 2 for s in (aside, seeds)):
        return None
    taught: list[View | None] = [None, None]
    for turn in range(ROUNDS + 1):
        models, calibrations = [], []
        for i, more in enumerate(taught):
            x, y = known[i][seeds], label[seeds]
            if more is not None:
                x, y = np.concatenate([x, more[i]]), np.concatenate([y, more[2]])
            models.append(Logistic().fit(x, y))
            calibrations.append(Logistic(0.01).fit(models[-1].score(known[i][aside])[:, None], label[aside]))
        if turn < ROUNDS:
            taught = [sure_of(i, models[i], calibrations[i]) for i in (1, 0)]
    scores = np.stack([c.score(m.score(known[i][aside])[:, None])
                       for i, (c, m) in enumerate(zip(calibrations, models))], axis=1)
    return Classifier(chosen, models[0], models[1], tuple(calibrations), Logistic(0.1).fit(scores, label[aside]))


def _features(docs: DataFrame, metadata: tuple[str, ...], chosen: np.ndarray | None = None) -> DataFrame:
    """``docs`` (id, label, text, metadata) with the text's shape and its words, or those ``chosen``, in its place."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch["text"])
            for start, end, part, at in runs(data, offsets):
                shape, row, bucket = text_features(part, at)
                if chosen is not None:
                    told = np.isin(bucket, chosen)
                    row, bucket = row[told], bucket[told]
                first = np.searchsorted(row, np.arange(end - start + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].slice(start, end - start) for c in kept), pa.array(list(shape), pa.list_(pa.float32())),
                     pa.ListArray.from_arrays(pa.array(first), pa.array(bucket.astype(np.int32)))],
                    [*kept, "shape", "words"])

    kept = ["id", "label", *metadata]
    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.select(*kept, "text").mapInArrow(read, f"{fields}, shape array<float>, words array<int>")


def _view(rows: pa.Table | pa.RecordBatch, metadata: tuple[str, ...], chosen: np.ndarray, view: int) -> np.ndarray:
    """Features of stored rows as view 0 (text) or 1 (metadata) takes them."""
    if view:
        return metadata_features([rows[c] for c in metadata])
    words = rows["words"]
    row = np.repeat(np.arange(len(words)), np.diff(words.offsets.to_numpy()))
    shape = rows["shape"].flatten().to_numpy().reshape(len(words), -1)
    return np.concatenate([shape, presence(chosen, len(words), row, words.flatten().to_numpy())], axis=1)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        metadata: tuple[str, ...] = ("lang", "source", "n_chars"), label_col: str = "good") -> Classifier | None:
    """Train on labelled ``docs`` and all others; ``labels`` has id_col and a boolean.

    Where an id is labelled several times, one false makes it false.
    """
    known = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
             .groupBy(F.col(id_col).alias("id")).agg(F.min(F.col(label_col).cast("int")).alias("label")))
    order, names = F.xxhash64("id"), tuple(f"m{i}" for i in range(len(metadata)))
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), *[F.col(c).alias(n) for c, n in zip(metadata, names)])

    def fetched(frame: DataFrame) -> pa.RecordBatch | None:
        table = frame.toArrow().sort_by("id").combine_chunks()
        return table.to_batches()[0] if len(table) else None

    labelled = fetched(_features(rows.join(F.broadcast(known.orderBy(order, "id").limit(LABELLED)), "id"), names))
    if labelled is None:
        return None
    label = labelled["label"].to_numpy().astype(float)
    seeds = np.flatnonzero(np.arange(len(label)) % 5)
    words = labelled["words"].to_numpy(zero_copy_only=False)
    chosen = telling_words([words[i] for i in seeds], label[seeds])
    work = Workspace(docs.sparkSession, "quality")
    others = work.keep(_features(rows.withColumn("label", F.lit(-1)), names, chosen).join(known, "id", "left_anti"))

    def sure_of(view: int, model: Logistic, calibration: Logistic) -> View:
        def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                p = 1 / (1 + np.exp(-calibration.score(model.score(_view(batch, names, chosen, view))[:, None])))
                verdict = batch.set_column(1, "label", pa.array((p >= 0.5).astype(np.int32)))
                yield verdict.filter(pa.array((p >= SURE) | (p <= 1 - SURE)))

        sure = fetched(others.mapInArrow(judge, others.schema).orderBy(order, "id").limit(TAUGHT))
        if sure is None:
            return tuple(v[:0] for v in views)
        return (*(_view(sure, names, chosen, i) for i in (0, 1)), sure["label"].to_numpy().astype(float))

    views = (*(_view(labelled, names, chosen, i) for i in (0, 1)), label)
    return co_train(chosen, views, sure_of)


def score(docs: DataFrame, model: Classifier | None, id_col: str = "doc_id", text_col: str = "text",
          metadata: tuple[str, ...] = ("lang", "source", "n_chars")) -> DataFrame:
    """``docs`` with p_text, p_meta and p_good (probabilities of being good) and ``accepted``.

    Null texts and metadata count as empty. Without a model the scores are null and every
    document is accepted. Columns of ``docs`` with these names are replaced.
    """
    added = ("p_text", "p_meta", "p_good", "accepted")
    kept = docs.drop(*added)
    if model is None:
        return kept.select("*", *[F.lit(None).cast("double").alias(c) for c in added[:3]], F.lit(True).alias("accepted"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = kept.columns

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            data, offsets = text_buffers(batch[text_col])
            text = np.empty(batch.num_rows)
            for start, end, part, at in runs(data, offsets):
                shape, row, bucket = text_features(part, at)
                text[start:end] = fitted.text.score(
                    np.concatenate([shape, fitted.word_matrix(end - start, row, bucket)], axis=1))
            found = fitted.combine(text, fitted.meta.score(metadata_features([batch[c] for c in metadata])))
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found), pa.array(found[2] >= 0.5)],
                                             [*names, *added])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(judge, f"{fields}, p_text double, p_meta double, p_good double, accepted boolean")
