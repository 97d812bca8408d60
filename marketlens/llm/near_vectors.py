"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the space again and again by a random direction. Vectors close to a split
go to both sides, so close pairs seldom part, and a pair that one tree parts meets in
another. The splits are fitted on a bounded sample; every vector is then sent down every
tree. Splits that would copy too many vectors, as inside a tight cluster, are not made:
such a leaf stays large and is compared in blocks by several tasks.

Inside a leaf all cosines come from matrix products in single precision; those too near the
threshold for it are computed again in double precision. A pair that shares several leaves
is counted only in the first. Tasks return a count of links for each linked vector and a
spanning forest of the links, never the pairs themselves.

A vector travels once for each leaf it reaches. Few trees with narrow margins and large
leaves keep that number low: a margin makes copies at every level of every tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .workspace import Workspace, content_key, parts

SAMPLE = 20_000
TREES, LEAF, MARGIN, MOST_COPIED = 3, 12_000, 0.02, 0.3
BLOCK = 12_288
ROWS = 256  # of a block compared at once


class Tree:
    """Nodes by number: direction, threshold and children; a node without children is a leaf."""

    def __init__(self, sample: np.ndarray, vectors_each: float, seed: int):
        self.rng = np.random.default_rng(seed)
        self.directions: list[np.ndarray | None] = []
        self.splits: list[tuple[float, int, int]] = []
        self._grow(sample, vectors_each)

    def _grow(self, own: np.ndarray, vectors_each: float) -> int:
        node = len(self.directions)
        self.directions.append(None)
        self.splits.append((0.0, -1, -1))
        if len(own) * vectors_each > LEAF and len(own) > 16:
            tries = self.rng.standard_normal((8, own.shape[1]))
            tries /= np.linalg.norm(tries, axis=1, keepdims=True)
            best = (MOST_COPIED, 0, 0.0)
            for i, at in enumerate(own @ t for t in tries):
                for cut in np.quantile(at, (0.5, 0.4, 0.6)):
                    copied = np.mean(np.abs(at - cut) < MARGIN)
                    if copied < best[0] and 0.2 < np.mean(at < cut) < 0.8:
                        best = (copied, i, cut)
            if best[0] < MOST_COPIED:
                at = own @ tries[best[1]]
                self.directions[node] = tries[best[1]]
                left = self._grow(own[at < best[2] + MARGIN], vectors_each)
                self.splits[node] = (best[2], left, self._grow(own[at >= best[2] - MARGIN], vectors_each))
        return node

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf that each vector reaches."""
        rows, leaves, open_nodes = [], [], [(0, np.arange(len(vectors)))]
        while open_nodes:
            node, own = open_nodes.pop()
            if self.directions[node] is None:
                rows.append(own)
                leaves.append(np.full(len(own), node))
            elif len(own):
                cut, left, right = self.splits[node]
                at = vectors[own] @ self.directions[node]
                open_nodes += [(left, own[at < cut + MARGIN]), (right, own[at >= cut - MARGIN])]
        return np.concatenate(rows), np.concatenate(leaves)


def in_common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` shares a number with each row of ``b``; negative ones are padding."""
    names = np.unique(a[a >= 0])
    if not len(names):
        return np.zeros((len(a), len(b)), bool)

    def marks(rows: np.ndarray) -> np.ndarray:
        at = np.searchsorted(names, rows).clip(max=len(names) - 1)
        row, column = np.nonzero(names[at] == rows)
        found = np.zeros((len(rows), len(names)), np.float32)
        found[row, at[row, column]] = 1
        return found
    return marks(a) @ marks(b).T > 0


def join_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the trees of ``root`` that the links (i, j) connect; each ends at its smallest position."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]


def compare(unit: np.ndarray, a: np.ndarray, b: np.ndarray, earlier: np.ndarray, copies: np.ndarray,
            least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between the vectors at positions ``a`` and ``b``, or within ``a`` if both are the same.

    Returns for every vector the copies of others it is linked with, without those of pairs
    that share one of the ``earlier`` leaves, and the smallest position it is connected to.
    """
    same = a is b
    links, root = np.zeros(len(unit)), np.arange(len(unit))
    single, doubt = unit.astype(np.float32), max(1e-5, 2e-7 * unit.shape[1])
    for start in range(0, len(a), ROWS):
        rows, columns = a[start:start + ROWS], b[start:] if same else b
        cosines = single[rows] @ single[columns].T
        close = cosines >= least - doubt
        if same:
            close[:, :len(rows)] &= np.triu(np.ones((len(rows), len(rows)), bool), 1)
        i, j = np.nonzero(close)
        unsure = np.flatnonzero(cosines[i, j] < least + doubt)
        for part in np.array_split(unsure, len(unsure) // 100_000 + 1):
            exact = np.einsum("ij,ij->i", unit[rows[i[part]]], unit[columns[j[part]]])
            close[i[part], j[part]] = exact >= least
        i, j = np.nonzero(close)
        if len(i):
            root = join_roots(root, rows[i], columns[j])
            own, other = np.unique(i), np.flatnonzero(close.any(axis=0))
            fresh = close[np.ix_(own, other)] & ~in_common(earlier[rows[own]], earlier[columns[other]])
            links[rows[own]] += fresh @ copies[columns[other]]
            links[columns[other]] += copies[rows[own]] @ fresh
    return links, root


_FOUND = pa.schema([("k1", pa.int64()), ("k2", pa.int64()), ("id", pa.int64()), ("links", pa.int64()), ("least", pa.int64())])


def _compare_batches(least: float, dtype: str):
    def leaf(rows: pa.Table) -> pa.RecordBatch:
        own, i, j = (rows[c][0].as_py() for c in ("leaf", "i", "j"))
        unit = _unit(np.frombuffer(b"".join(rows["vector"].to_pylist()), dtype).reshape(len(rows), -1))
        paths = rows["leaves"].combine_chunks()
        width = np.diff(paths.offsets.to_numpy())
        earlier = np.full((len(rows), width.max()), -1)
        earlier[np.arange(width.max()) < width[:, None]] = paths.flatten().to_numpy()
        earlier[earlier >= own] = -1
        block = rows["block"].to_numpy()
        a = np.flatnonzero(block == i)
        links, root = compare(unit, a, a if i == j else np.flatnonzero(block == j), earlier,
                              rows["copies"].to_numpy().astype(float), least)
        ids = rows["id"].to_numpy()
        linked = np.flatnonzero((links > 0) | (root != np.arange(len(root))))
        return pa.RecordBatch.from_arrays([pa.array(x[linked].astype(np.int64)) for x in (
            rows["k1"].to_numpy(), rows["k2"].to_numpy(), ids, links, ids[root])], schema=_FOUND)

    def compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        key = None
        for batch in batches:
            keys = list(zip(*(batch[c].to_pylist() for c in ("leaf", "i", "j"))))
            start = 0
            for at in [k for k in range(1, len(keys)) if keys[k] != keys[k - 1]] + [len(keys)]:
                if held and key != keys[start]:
                    yield leaf(pa.Table.from_batches(held))
                    held = []
                key = keys[start] if len(keys) else key
                held.append(batch.slice(start, at - start))
                start = at
        if held:
            yield leaf(pa.Table.from_batches(held))
    return compare_all


def _unit(values: np.ndarray) -> np.ndarray:
    """Unit vectors in double precision."""
    values = values.astype(float)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _distinct_vectors(rows: DataFrame, work: Workspace) -> DataFrame:
    """One row (k1, k2, id, copies, v) per different vector, with its smallest id.

    Only vectors that occur more than once are shuffled.
    """
    keys = ["k1", "k2"]
    repeated = work.broadcast(work.keep(rows.groupBy(*keys).count().where("count > 1").select(*keys)))
    once = rows.join(repeated, keys, "left_anti").select(*keys, "id", F.lit(1).cast("long").alias("copies"), "v")
    more = rows.join(repeated, keys, "left_semi").groupBy(*keys).agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v"))
    return work.keep(once.unionByName(more))


def near_duplicate_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           least: float = 0.95) -> DataFrame:
    """One row (id_col, n_links, component_id, kept) per row of ``table``.

    Vectors with a cosine of at least ``least`` are linked. ``n_links`` counts the other
    rows linked directly, ``component_id`` is the smallest integer id reachable and ``kept``
    marks the row that carries it. Vectors that are null, zero, or hold a null or a non-finite
    number link with nothing, and others only with those of their own length. Rows that repeat an id count as
    rows of their own with one common id. Other columns are not read.
    """
    spark = table.sparkSession
    work = Workspace(spark, "near-vectors")
    single = table.schema[vector_col].dataType.elementType.typeName() == "float"
    kind, dtype = ("float", "<f4") if single else ("double", "<f8")
    size = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(f"array<{kind}>").alias("v")).select(
        "id", F.when((size > 0) & (size < float("inf")) & ~F.isnan(size), F.col("v")).alias("v"))
    k1, k2 = content_key(F.col("v"))
    # Rows without a usable vector match nothing; their ids spread them over the tasks of the last join.
    rows = rows.select("id", "v", F.when(F.col("v").isNull(), F.xxhash64("id")).otherwise(k1).alias("k1"),
                       F.when(F.col("v").isNotNull(), k2).alias("k2"))
    distinct = _distinct_vectors(rows.where("id is not null and v is not null"), work)
    # Trees for every length of vectors; one with few vectors is a single leaf.
    forest_of: dict[int, list[tuple[int, Tree]]] = {}
    number = 0
    for length, total in sorted(distinct.groupBy(F.size("v")).count().collect()):
        sample = np.zeros((0, length))
        if total > LEAF:
            own = distinct.where(F.size("v") == length).orderBy("k1", "k2").limit(SAMPLE).select("v")
            sample = _unit(np.array([r[0] for r in own.toLocalIterator()]))
        forest_of[length] = [(number + seed, Tree(sample, total / max(len(sample), 1), seed))
                             for seed in range(TREES if len(sample) else 1)]
        number += len(forest_of[length])
    forest = spark.sparkContext.broadcast(forest_of)

    def leaves_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All values with the offsets of the rows, and (row, leaf) for every leaf that a row reaches."""
        at = batch["v"].offsets.to_numpy().astype(np.int64)
        values, at = batch["v"].flatten().to_numpy(zero_copy_only=False).astype(dtype), at - at[0]
        found = []
        for length in np.unique(np.diff(at)).tolist():
            own = np.flatnonzero(np.diff(at) == length)
            unit = _unit(values[at[own][:, None] + np.arange(length)])
            for tree_number, tree in forest.value[length]:
                row, leaf = tree.leaves(unit)
                found.append((own[row], leaf + (tree_number << 24)))
        row, leaf = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((leaf, row))
        return values, at, row[order], leaf[order]

    def count_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                names, counts = np.unique(leaves_of(batch)[3], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(counts)], ["leaf", "n"])

    # As many rows as the trees have leaves, which the size of the sample bounds.
    sizes = distinct.select("v").mapInArrow(count_leaves, "leaf long, n long").groupBy("leaf").agg(F.sum("n")).collect()
    blocks = spark.sparkContext.broadcast({leaf: -(-n // BLOCK) for leaf, n in sizes})

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values, at, row, leaf = leaves_of(batch)
            offsets = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.asarray(x, np.int64)))
                     for x in (leaf, [blocks.value[x] for x in leaf.tolist()])]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("k1", "k2", "id", "copies")),
                                              pa.array([values[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary()), *lists],
                                             ["k1", "k2", "id", "copies", "vector", "leaves", "blocks"])

    # A leaf of several blocks is compared block by block, each pair of blocks in a task of its own.
    tasks = (distinct.select("k1", "k2", "id", "copies", "v")
             .mapInArrow(assign, "k1 long, k2 long, id long, copies long, vector binary, leaves array<long>, blocks array<long>")
             .select("k1", "k2", "id", "copies", "vector", "leaves", F.explode(F.arrays_zip("leaves", "blocks")).alias("x"))
             .select("k1", "k2", "id", "copies", "vector", "leaves", F.col("x.leaves").alias("leaf"), F.col("x.blocks").alias("n"))
             .withColumn("block", F.pmod("k1", "n").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
             .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")).drop("other", "n"))
    found = work.keep(tasks.repartition(parts(spark), "leaf", "i", "j").sortWithinPartitions("leaf", "i", "j")
                      .mapInArrow(_compare_batches(least, dtype), "k1 long, k2 long, id long, links long, least long"))
    counts = found.groupBy("k1", "k2").agg(F.sum("links").alias("links"))
    linked = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b")), work)
    each = (distinct.select("k1", "k2", "copies", "id").join(counts, ["k1", "k2"], "left")
            .join(linked, "id", "left")
            .select("k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                    F.coalesce("component", "id").alias("component")))
    return (rows.select("id", "k1", "k2").join(each, ["k1", "k2"], "left").select(
        F.col("id").alias(id_col), F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
