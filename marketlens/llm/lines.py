"""Removal of lines that several documents share, with built-in functions only.

Lines are compared by a key: trimmed of ASCII white space, A-Z lower-cased. Only hashes,
ids and positions move between tasks, never text:

1. each line gives (hash of key, document, position);
2. the hashes are range-partitioned on splitters that Spark samples and sorted inside each
   partition by document and position. Equal keys then stream past in order: the first row is
   the first occurrence, and rows of later documents are to be dropped;
3. a key with very many lines would fill one partition. There are few such keys, so they and
   their first documents are sent to the lines, which then stay where they are;
4. the lines to drop return to their documents as runs of positions, a compressed bitmap;
5. the text is filtered by the bitmap where it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .workspace import Workspace, content_key, parts

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPACE = " \t\n\x0b\x0c\r"
# A key is frequent with more lines than this, and than this share of all lines; so frequent keys are few.
OFTEN_ROWS, OFTEN_KEYS = 1_000, 100_000


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z lower-cased and other letters as they are."""
    bare = F.btrim(line, F.lit(SPACE))
    ascii_only = F.char_length(bare) == F.octet_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def later_occurrences(lines: DataFrame, work: Workspace) -> DataFrame:
    """The rows (id, pos) of ``lines`` whose key already occurs in a document with a smaller id."""
    often = max(OFTEN_ROWS, lines.count() // OFTEN_KEYS)
    counted = lines.groupBy("k1", "k2").agg(F.count("*").alias("n"), F.min("id").alias("keeper"))
    frequent = work.broadcast(work.keep(counted.where(F.col("n") > often).drop("n")))
    spread = lines.join(frequent, ["k1", "k2"]).where("id <> keeper")
    in_order = Window.partitionBy("k1", "k2").orderBy("id", "pos")
    ordered = (lines.join(frequent, ["k1", "k2"], "left_anti").repartitionByRange(parts(lines.sparkSession), "k1", "k2")
               .withColumn("keeper", F.first("id").over(in_order)).where("id <> keeper"))
    return spread.select("id", "pos").unionByName(ordered.select("id", "pos"))


def keep_bitmaps(docs: DataFrame, work: Workspace, id_col: str = "doc_id", text_col: str = "text",
                 min_chars: int = 10) -> DataFrame:
    """One row (id, dropped) for every document that loses lines.

    ``dropped`` is the compressed form of the keep bitmap: the sorted runs (first, last) of
    line positions, from 0, whose bit is off. All other bits are on.
    """
    split = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.posexplode(F.split(F.col(text_col), "\n")).alias("pos", "line"))
    key = line_key(F.col("line"))
    k1, k2 = content_key(F.col("key"))
    lines = work.keep(split.select("id", "pos", key.alias("key")).where(F.char_length("key") >= min_chars)
                      .where("id is not null").select("id", "pos", k1.alias("k1"), k2.alias("k2")))
    positions = later_occurrences(lines, work).groupBy("id").agg(F.sort_array(F.collect_set("pos")).alias("at"))
    first = F.filter("at", lambda p, i: (i == 0) | (F.get("at", i - 1) != p - 1))
    last = F.filter("at", lambda p, i: (i == F.size("at") - 1) | (F.get("at", i + 1) != p + 1))
    return work.keep(positions.select("id", F.arrays_zip(first.alias("first"), last.alias("last")).alias("dropped")))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 10) -> DataFrame:
    """``docs`` with shared lines removed from ``text_col``, plus n_lines and n_dropped.

    A key of at least ``min_chars`` code points found in two or more documents keeps its
    lines only in the document with the smallest id, there all of them. Texts are split at
    newlines; a null or empty text is one empty line and becomes an empty text. Rows that
    repeat an id count as one document for the choice of keeper, and a position is dropped
    from all of them if it is dropped from one. Rows without an id keep all lines. A column
    of ``docs`` named n_lines or n_dropped is replaced.
    """
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    work = Workspace(docs.sparkSession, "lines")
    bitmaps = work.broadcast(keep_bitmaps(docs, work, id_col, text_col, min_chars)).select(
        F.col("id").alias("__id"), F.col("dropped").alias("__dropped"))
    joined = docs.select(*kept).join(bitmaps, F.col(id_col) == F.col("__id"), "left")
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.split(text, "\n")
    alive = F.flatten(F.transform(
        F.sequence(F.lit(0), F.size("__dropped")),
        lambda r: F.slice(lines, F.when(r == 0, 1).otherwise(F.get("__dropped", r - 1)["last"] + 2),
                          F.greatest(F.lit(0), F.when(r == F.size("__dropped"), F.size(lines))
                                     .otherwise(F.get("__dropped", r)["first"])
                                     - F.when(r == 0, 0).otherwise(F.get("__dropped", r - 1)["last"] + 1)))))
    gone = F.aggregate("__dropped", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"] + 1)
    return joined.select(
        *[F.when(F.col("__dropped").isNull(), text).otherwise(F.array_join(alive, "\n")).alias(text_col)
          if c == text_col else F.col(c) for c in kept],
        F.size(lines).cast("long").alias("n_lines"), F.coalesce(gone, F.lit(0).cast("long")).alias("n_dropped"))
