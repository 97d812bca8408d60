"""Near-duplicate documents by mergeable set sketches.

A document is its set of word shingles. Its sketch has one register per hash function:
the smallest hash of the set, truncated to a power of a base just above 1. Registers of
two documents agree about as often as their sets overlap, and the sketch of a union is
the register-wise maximum.

1. Documents with equal shingle sets are folded into one, its smallest id.
2. Bands of five registers are hashed; all documents of a band's bucket are joined to
   the bucket's smallest id. The components of these candidate links hold every pair
   that can be linked, and most are tiny.
3. The full sets of each component's documents come together. The registers give the
   most likely similarity of each pair; pairs that can matter are confirmed on the full
   sets, unless their documents are connected already. A large component is cut into
   blocks, and every pair of blocks is compared by its own task.
4. The components of the confirmed links are the near-duplicate groups.

With 32 bands of 5 registers a pair at similarity 0.8 is missed with probability 3e-6,
a more similar one less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .textarrays import mix, odd_multipliers, runs, shingle_sets, text_buffers
from .workspace import Workspace, parts

BANDS, ROWS = 32, 5
LOG_BASE = np.log(1.001)
BLOCK_ROWS, BLOCK_SHINGLES = 2048, 8_000_000
STRIP_ROWS, RUN_SHINGLES = 64, 1 << 18  # compared, and sketched, at once
_HASHES = odd_multipliers(BANDS * ROWS, 3)
_BAND_FACTORS = odd_multipliers(ROWS, 4)


def registers(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of registers for each non-empty set; ``starts`` are the sets' first places."""
    out = np.empty((len(_HASHES), len(starts)), np.uint16)
    for i, factor in enumerate(_HASHES):
        least = np.minimum.reduceat(sets * factor, starts).astype(np.float64)
        out[i] = np.floor((64 * np.log(2) - np.log(least + 1)) / LOG_BASE)
    return out.T


def _sketch_batches(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch["text"])
            for row, end, part, at in runs(data, offsets):
                sets, first = shingle_sets(part, at, width)
                size = np.diff(first)
                full = np.flatnonzero(size)
                keys = np.zeros((2, end - row), np.uint64)
                bands = np.zeros((len(full), BANDS), np.uint64)
                if len(full):
                    starts = first[:-1][full]
                    keys[0, full] = np.add.reduceat(sets, starts)
                    keys[1, full] = np.add.reduceat(mix(sets ^ np.uint64(0x5BD1E995)), starts)
                    values = registers(sets, starts).astype(np.uint64).reshape(len(full), BANDS, ROWS)
                    bands = mix((values * _BAND_FACTORS).sum(2, dtype=np.uint64)
                                + np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                lists = np.concatenate([[0], np.cumsum(np.where(size > 0, BANDS, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch["id"].slice(row, end - row), pa.array(size), pa.array(keys[0].view(np.int64)),
                    pa.array(keys[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(lists), pa.array(bands.view(np.int64).ravel()))],
                    ["id", "n_shingles", "key1", "key2", "bands"])
    return sketch


def _set_batches(width: int):
    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch["text"])
            for row, end, part, at in runs(data, offsets):
                sets, first = shingle_sets(part, at, width)
                raw = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), end - row, [None, pa.py_buffer(first * 8), pa.py_buffer(sets)])
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(row, end - row), batch["grp"].slice(row, end - row),
                     batch["blocks"].slice(row, end - row), raw.cast(pa.binary())], ["id", "grp", "blocks", "shingles"])
    return full_sets


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Registers of all ``sets``, taken in runs so that no second copy of them is made."""
    out, run, size = [], [], 0
    for i, own in enumerate(sets):
        run.append(own)
        size += len(own)
        if size >= RUN_SHINGLES or i == len(sets) - 1:
            out.append(registers(np.concatenate(run), np.concatenate([[0], np.cumsum([len(s) for s in run])[:-1]])))
            run, size = [], 0
    return np.concatenate(out)


def _likely(a: np.ndarray, b: np.ndarray, na: np.ndarray, nb: np.ndarray, cutoff: float) -> np.ndarray:
    """For each row of ``a`` and of ``b``, whether their most likely similarity is at least ``cutoff``.

    With shares u and v of the two set sizes, a register is larger in a set with
    probability u - vJ or v - uJ and equal with probability J. The likelihood has one
    peak, so it lies above the cutoff where the slope there is not negative.
    """
    more = np.zeros((len(a), len(b)), np.int16)
    less = np.zeros_like(more)
    for x, y in zip(a.T, b.T):
        more += x[:, None] > y
        less += x[:, None] < y
    u = na[:, None] / (na[:, None] + nb)
    only_a, only_b = u - (1 - u) * cutoff, (1 - u) - u * cutoff
    with np.errstate(divide="ignore", invalid="ignore"):
        slope = (len(_HASHES) - more - less) / cutoff - more * (1 - u) / only_a - less * u / only_b
    return (only_a > 0) & (only_b > 0) & (slope >= 0)


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(both) - shared)


def confirm(sets: list[np.ndarray], sketch: np.ndarray, left: np.ndarray, right: np.ndarray,
            percent: int) -> np.ndarray:
    """For every set, the first set of its group, when all similar sets of ``left`` and ``right`` are linked.

    Likely pairs are compared on the full sets, unless earlier links connect them. They are
    found for a few rows of ``left`` at a time: a group of thousands of copies has millions of pairs, but
    its members are connected after the first rows.
    """
    size = np.array([len(s) for s in sets], float)
    group = np.arange(len(sets))
    cutoff = max(percent / 100 - 4.5 * (percent / 100 * (1 - percent / 100) / len(_HASHES)) ** 0.5, 0.01)
    other = np.ascontiguousarray(sketch[right].T).T
    for at in range(0, len(left), STRIP_ROWS):
        strip = left[at:at + STRIP_ROWS]
        likely = _likely(sketch[strip], other, size[strip], size[right], cutoff)
        for a, row in zip(strip.tolist(), likely):
            open_ = right[row & (group[right] != group[a])]
            for b in (open_[open_ > a] if left is right else open_).tolist():
                if group[a] != group[b] and _similar(sets[a], sets[b], percent):
                    first, last = sorted((group[a], group[b]))
                    group[group == last] = first
    return group


_LINKS = pa.schema([("id", pa.int64()), ("component", pa.int64()), ("whole", pa.bool_())])


def _confirm_batches(percent: int):
    def linked(rows: list[tuple], found: list[tuple]) -> None:
        _, i, j, _, _, _, blocks = rows[0]
        sets = [np.frombuffer(r[5], np.uint64) for r in rows]
        block = np.array([r[4] for r in rows])
        left = np.flatnonzero(block == i)
        right = left if i == j else np.flatnonzero(block == j)
        group = confirm(sets, sketches(sets), left, right, percent)
        for row, first in zip(rows, group.tolist()):  # rows come by id, so the first of a group has its smallest
            found.append((row[3], rows[first][3], blocks == 1))

    def confirm_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        found: list[tuple] = []
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("grp", "i", "j", "id", "block", "shingles", "blocks"))):
                if rows and row[:3] != rows[0][:3]:
                    linked(rows, found)
                    rows = []
                rows.append(row)
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*found), _LINKS)]
                                             if found else [pa.array([], f.type) for f in _LINKS], schema=_LINKS)
            found = []
        if rows:
            linked(rows, found)
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*found), _LINKS)], schema=_LINKS)
    return confirm_all


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row (id_col, n_shingles, component_id, kept) per row of ``docs``.

    Documents whose sets of ``width``-word shingles share at least ``percent`` hundredths
    of their union are linked; ``component_id`` is the smallest id reachable by links and
    ``kept`` marks the document that carries it. Ids are integers. Null, empty and
    white-space texts have no shingles and stay alone; a text with fewer words than
    ``width`` is one shingle. Rows that repeat an id are each reported, and count as one
    document where they link. A row without an id belongs to its copies' component, or to
    none (null) where there are no others. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "near-text")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = work.keep(texts.mapInArrow(
        _sketch_batches(width), "id long, n_shingles long, key1 long, key2 long, bands array<long>"))
    distinct = (sketches.where("n_shingles > 0").groupBy("key1", "key2")
                .agg(F.min("id").alias("rep"), F.first("bands").alias("bands"),
                                             F.first("n_shingles").alias("n_shingles")).where("rep is not null"))
    banded = distinct.select("rep", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("rep").alias("a"), F.max("rep").alias("z")).where("a < z")
    candidates = banded.join(shared, "band").where("rep <> a").select("a", F.col("rep").alias("b"))
    groups = work.keep(connected_components(candidates, work).join(
        distinct.select(F.col("rep").alias("id"), "n_shingles"), "id"))
    blocks = groups.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = work.keep(groups.join(blocks, "component").select("id", F.col("component").alias("grp"), "blocks"))
    sets = (texts.join(work.broadcast(members), "id").mapInArrow(
        _set_batches(width), "id long, grp long, blocks int, shingles binary").where("length(shingles) > 0"))
    tasks = (sets.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("grp", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                     "id", "block", "shingles", "blocks"))
    found = work.keep(tasks.repartition(parts(spark), "grp", "i", "j").sortWithinPartitions("grp", "i", "j", "id")
                      .mapInArrow(_confirm_batches(percent), "id long, component long, whole boolean"))
    linked = found.where("whole").select("id", "component").distinct()
    across = found.where("not whole and id <> component").select(F.col("id").alias("a"), F.col("component").alias("b"))
    if not across.isEmpty():
        linked = linked.unionByName(connected_components(across, work))
    merged = distinct.select("key1", "key2", "rep").join(linked, F.col("rep") == F.col("id"), "left").select(
        "key1", "key2", F.coalesce("component", "rep").alias("group_id"))
    return (sketches.drop("bands").join(merged, ["key1", "key2"], "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("group_id")).otherwise(F.col("id")).alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
