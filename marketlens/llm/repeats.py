"""Removal of long byte strings that occur more than once, by a sparse suffix array.

Sorting every suffix of a corpus costs many times its size. Here a rule that looks only at
the bytes picks one suffix in about ninety: the start of the smallest hashed 216-byte string
in each 400-byte window. Equal windows pick the same place, so two copies of a repeated
string always have picked suffixes that begin alike, and only those are sorted:

1. each picked suffix is one row: where it is, the windows that picked it, its leading bytes,
   and hashes of its first 216 bytes and of everything its windows cover. Where all that the
   windows cover occurs twice in one batch of texts, all of them are repeats, and a single
   suffix stands for these from here on, so a passage of very many documents stays small;
2. Spark samples splitters and range-partitions the suffixes by leading bytes; buckets sort
   locally, so suffixes that begin alike lie side by side, and a bucket border never parts
   them. Here, too, equal covered bytes are repeats as a whole. Texts with very many copies
   are counted beforehand, and a single one stands for each of them;
3. for suffixes that begin alike but differ further out, the covered bytes are fetched once
   per different stretch, and the windows are compared one by one;
4. the repeated windows of a document are merged into spans and cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textarrays import mix, odd_multipliers, prefix_hashes, runs, span_hashes, text_buffers
from .workspace import Workspace, content_key, parts

LENGTH = 400
PLACE_BITS = np.uint64(28)
OFTEN_ROWS = 1_000  # a text with more copies than this is frequent
_FACTORS = odd_multipliers(4, 6)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def picked_suffixes(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(row, first window, windows, place, hash of the start, hash of all covered bytes)."""
    stem = length * 27 // 50
    size = np.maximum(np.diff(offsets) - length + 1, 0)
    first = np.concatenate([[0], np.cumsum(size)])
    if not first[-1]:
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + tuple(np.zeros(0, np.uint64) for _ in range(2))
    row = np.repeat(np.arange(len(size)), size)
    window = np.arange(first[-1]) + np.repeat(offsets[:-1] - first[:-1], size)
    prefix = prefix_hashes(data)
    at = np.arange(len(data) - stem + 1)
    ranked = (span_hashes(prefix, at, at + stem) >> PLACE_BITS << PLACE_BITS) | at.astype(np.uint64)
    least = sliding_least(ranked, length - stem + 1)[window]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
    begin = np.flatnonzero(new)
    count = np.diff(np.append(begin, len(least)))
    start, place = window[begin], (least[begin] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    return (row[begin], start, count, place, span_hashes(prefix, place, place + stem),
            span_hashes(prefix, start, start + count - 1 + length))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, least_bytes: int = 8 << 20) -> Iterator[pa.Table]:
    """Join sorted batches into tables that never part rows of equal ``key``."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.nbytes
        if size >= least_bytes:
            values = batch[key].to_numpy()
            border = np.flatnonzero(values[1:] != values[:-1])
            if len(border):
                cut = int(border[-1]) + 1
                yield pa.Table.from_batches([*held[:-1], batch.slice(0, cut)])
                held, size = [batch.slice(cut)], 0
    if held:
        yield pa.Table.from_batches(held)


def _combined(picked: pa.Table) -> pa.Table:
    """Tell which stretches are repeated within ``picked``, and which row stands for each different one."""
    _, first, inverse, count = np.unique(
        picked["cover"].to_numpy(), return_index=True, return_inverse=True, return_counts=True)
    one = np.zeros(picked.num_rows, bool)
    one[first] = True
    return picked.append_column("repeated", pa.array(count[inverse] > 1)).append_column("one", pa.array(one))


def _pick_batches(length: int):
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch["raw"])
            keys = batch["key"].to_numpy()
            picked = []
            for begin, end, part, at in runs(data, offsets):
                row, start, count, place, stem, cover = picked_suffixes(part, at, length)
                lead = np.zeros(len(row), np.uint64)
                for i in range(8):
                    lead = (lead << np.uint64(8)) | part[place + i].astype(np.uint64)
                alike = mix(cover * _FACTORS[0] + (place - start).astype(np.uint64) * _FACTORS[1] + count.astype(np.uint64))
                picked.append(pa.RecordBatch.from_arrays(
                    [pa.array(keys[begin:end][row]), pa.array((start - at[row]).astype(np.int32)), pa.array(count.astype(np.int32)),
                     pa.array((lead >> np.uint64(1)).astype(np.int64)), pa.array(stem.view(np.int64)), pa.array(alike.view(np.int64))],
                    ["key", "start", "windows", "lead", "stem", "cover"]))
            if picked:
                yield from _combined(pa.Table.from_batches(picked)).combine_chunks().to_batches()
    return pick


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of suffixes that begin alike: those repeated as a whole, and one of each stretch to compare."""
    for table in whole_groups(batches, "stem"):
        stem, cover = table["stem"].to_numpy(), table["cover"].to_numpy()
        _, first, inverse, count = np.unique(cover, return_index=True, return_inverse=True, return_counts=True)
        repeated = count[inverse] > 1
        _, group, stretches = np.unique(stem[first], return_inverse=True, return_counts=True)
        open_ = np.zeros(len(stem), bool)
        open_[first] = stretches[group] > 1
        found = table.select(["key", "start", "windows", "stem"])
        found = found.append_column("repeated", pa.array(repeated)).append_column("open", pa.array(open_))
        yield from found.filter(pa.array(repeated | open_)).combine_chunks().to_batches()


def _fetch_batches(length: int):
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch["raw"])
            lists = batch["places"]
            row = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            start, windows, stem = (f.to_numpy() for f in lists.flatten().flatten())
            raw, at = data.tobytes(), offsets[row] + start
            for a in range(0, len(row), 10_000):
                own = slice(a, a + 10_000)
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].take(pa.array(row[own])), pa.array(start[own]), pa.array(stem[own]),
                     pa.array([raw[x:x + n - 1 + length] for x, n in zip(at[own].tolist(), windows[own].tolist())], pa.binary())],
                    ["key", "start", "stem", "covered"])
    return fetch


def _window_batches(length: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "stem"):
            data, offsets = text_buffers(table["covered"])
            count = np.diff(offsets) - length + 1
            row = np.repeat(np.arange(len(count)), count)
            first = np.concatenate([[0], np.cumsum(count)])
            at = np.arange(first[-1]) - first[row] + offsets[row]
            _, inverse, seen = np.unique(span_hashes(prefix_hashes(data), at, at + length), return_inverse=True, return_counts=True)
            hit = np.flatnonzero(seen[inverse] > 1)
            if len(hit):
                new = np.ones(len(hit), bool)
                new[1:] = (hit[1:] != hit[:-1] + 1) | (row[hit[1:]] != row[hit[:-1]])
                begin = np.flatnonzero(new)
                last = hit[np.append(begin[1:], len(hit)) - 1]
                own = row[hit[begin]]
                start = table["start"].to_numpy()[own] + hit[begin] - first[own]
                yield pa.RecordBatch.from_arrays(
                    [table["key"].combine_chunks().take(pa.array(own)), pa.array(start.astype(np.int64)),
                     pa.array((start + last - hit[begin] + length).astype(np.int64))], ["key", "start", "end"])
    return compare


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping and touching spans of each document, merged."""
    for batch in batches:
        merged = []
        for spans in batch["spans"].to_pylist():
            own: list[dict] = []
            for s in sorted(spans, key=lambda s: s["start"]):
                if own and s["start"] <= own[-1]["end"]:
                    own[-1]["end"] = max(own[-1]["end"], s["end"])
                else:
                    own.append(dict(s))
            merged.append(own)
        yield pa.RecordBatch.from_arrays([batch["key"], pa.array(merged, batch["spans"].type)], ["key", "spans"])


def _without_copies(docs: DataFrame, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """``docs`` with one of the copies of each frequent text, and (key, start, end) of all copies of those.

    A copied text repeats from its first byte to its last, so one copy is enough to compare with other texts.
    """
    same = ["h1", "h2"]
    rows = docs.select("key", "raw", *(k.alias(n) for k, n in zip(content_key(F.col("raw")), same)))
    texts = work.keep(rows.select("key", *same, F.octet_length("raw").cast("long").alias("end")))
    frequent = texts.groupBy(*same).agg(F.min("key").alias("one"), F.count("*").alias("copies")).where(F.col("copies") > OFTEN_ROWS)
    few = work.broadcast(work.keep(frequent.select(*same, "one")))
    once = rows.join(few, same, "left").where("one is null or key = one").select("key", "raw")
    return once, texts.join(few, same).select("key", F.lit(0).cast("long").alias("start"), "end")


def repeated_spans(docs: DataFrame, length: int, work: Workspace) -> DataFrame:
    """(key, spans) for each row of ``docs`` (key, raw) with repeats; spans are sorted (start, end)."""
    n = parts(docs.sparkSession)
    long_ones = docs.where(F.octet_length("raw") >= length)
    once, copies = _without_copies(long_ones, work)
    picked = work.keep(once.mapInArrow(
        _pick_batches(length), "key long, start int, windows int, lead long, stem long, cover long, repeated boolean, one boolean"))
    different = picked.where("one").select("key", "start", "windows", "lead", "stem", "cover")
    marks = work.keep(different.repartitionByRange(n, "lead", "stem").sortWithinPartitions("lead", "stem").mapInArrow(
        _neighbours, "key long, start int, windows int, stem long, repeated boolean, open boolean"))
    places = work.keep(marks.where("open").groupBy("key").agg(F.collect_list(F.struct("start", "windows", "stem")).alias("places")))
    covered = long_ones.join(work.broadcast(places), "key").mapInArrow(
        _fetch_batches(length), "key long, start int, stem long, covered binary")
    compared = covered.repartition(n, "stem").sortWithinPartitions("stem").mapInArrow(
        _window_batches(length), "key long, start long, end long")
    whole = picked.where("repeated").select("key", "start", "windows").unionByName(
        marks.where("repeated").select("key", "start", "windows")).select(
        "key", F.col("start").cast("long").alias("start"), (F.col("start") + F.col("windows") - 1 + length).cast("long").alias("end"))
    found = whole.unionByName(compared).unionByName(copies)
    return work.keep(found.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
                          .mapInArrow(_merge_batches, "key long, spans array<struct<start:long,end:long>>"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """One row (id_col, n_bytes, n_removed, spans, kept) per row of ``docs``.

    A byte goes when a string of ``length`` bytes that covers it starts at another place too,
    in the same text or another; overlapping places count, and all is judged on the input.
    ``spans`` are the removed runs as (start, end) and ``kept`` the other bytes, which may
    part a character. Texts are UTF-8, null is empty, and matches never run across rows.
    Repeated rows are copies of each other. Other columns are not read.
    """
    work = Workspace(docs.sparkSession, "repeats")
    raw = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), raw.alias("raw")).withColumn("key", F.xxhash64("id", "raw"))
    found = work.broadcast(repeated_spans(rows.select("key", "raw"), length, work))
    size = F.octet_length("raw").cast("long")
    spans = F.coalesce("spans", F.array().cast("array<struct<start:long,end:long>>"))
    gone = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(b"").alias("out"))
    cut = F.aggregate("spans", start, lambda k, s: F.struct(s["end"].alias("at"), F.concat(k["out"], F.substring(
        F.col("raw"), (k["at"] + 1).cast("int"), (s["start"] - k["at"]).cast("int"))).alias("out")),
        lambda k: F.concat(k["out"], F.substring(F.col("raw"), (k["at"] + 1).cast("int"), F.octet_length("raw"))))
    return rows.join(found, "key", "left").withColumn("spans", spans).select(
        F.col("id").alias(id_col), size.alias("n_bytes"), gone.alias("n_removed"), "spans",
        F.when(F.size("spans") == 0, F.col("raw")).otherwise(cut).alias("kept"))
