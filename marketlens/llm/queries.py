"""The operators applied to whole tables; each function takes (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import new_run_dir
from . import decontaminate, lines, near_text, near_vectors, packing, personal_data, quality, repeats, token_counts, warc
from .workspace import Workspace


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words."""
    return near_text.near_duplicates(_table(spark, sf_dir, "documents"), width=4, percent=80)


def documents_without_shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of each document, those dropped because an earlier document has them, and the
    SHA-256 of the text that stays."""
    cleaned = lines.drop_shared_lines(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write training sequences of 1024 tokens and report where each piece of each document lies in them."""
    packed = packing.pack_documents(_table(spark, sf_dir, "documents"), vocabulary("byte_bpe_50k.json"))
    return Workspace(spark, "packed-documents").keep(packed).drop("ids")


def good_documents(labels: DataFrame) -> DataFrame:
    """Labels as the classifier takes them: good is of high quality and not toxic."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's probability of being good by text, by metadata and by both, and the verdict."""
    docs = _table(spark, sf_dir, "documents")
    model = quality.fit(docs, good_documents(_table(spark, sf_dir, "labels")))
    return quality.score(docs, model).select("doc_id", "p_text", "p_meta", "p_good", "accepted")


def documents_with_benchmark_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark question, as it is or with other values."""
    return decontaminate.contaminated(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of personal data by kind in each document, a digest of the known formats, and all spans."""
    found = personal_data.find_personal_data(_table(spark, sf_dir, "documents"))
    kinds = personal_data.KINDS[:4]
    every = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(every) - F.size(F.array_remove(every, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(kinds)]
    known = F.filter("spans", lambda s: s["kind"] < len(kinds))
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(known), 256).alias("base_sha256"),
                        personal_data.listed(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to dictionary-compressed archives and report the records read back."""
    path = new_run_dir(spark, "page-archives")
    warc.write_archives(_table(spark, sf_dir, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than 4096 tokens."""
    return token_counts.count_tokens(_table(spark, sf_dir, "documents"), vocabulary("piece_bpe_32k.model"), limit=4096)


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored vectors, at a cosine of 0.95 or more."""
    return near_vectors.near_duplicate_vectors(_table(spark, sf_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes of each document that repeat elsewhere in strings of 400 bytes, and the SHA-256 of the rest."""
    found = repeats.remove_repeats(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
