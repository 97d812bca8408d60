"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of tables) and works on everything the stage before
it kept. Its result is written to the cluster's shared folder and read again, so a lost
executor repeats at most one stage. All stages but the last return the columns of
``documents``.

    corpus_pipeline.run(spark, "/data/tables")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import decontaminate, lines, near_text, packing, quality, queries
from marketlens.llm.workspace import Workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier holds for low quality or toxic."""
    labels = queries.good_documents(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score(docs, quality.fit(docs, labels)).where("accepted").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a line that several documents share only in the first; n_chars follows the text."""
    size = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return lines.drop_shared_lines(docs).withColumn("n_chars", size).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, once."""
    work = Workspace(spark, "pipeline")
    found = near_text.near_duplicates(docs, width=5, percent=80).where("doc_id is not null").groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("n"))
    odd = work.keep(found.where("not kept or n > 1"))
    gone, repeated = (work.broadcast(work.keep(odd.where(c).select("doc_id"))) for c in ("not kept", "kept"))
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(gone, "doc_id", "left_anti").join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark question, also with other values."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    work = Workspace(spark, "pipeline")
    found = work.keep(decontaminate.contaminated(docs, items).select("doc_id").distinct())
    return docs.join(work.broadcast(found), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in pieces, placed in sequences of 1024 tokens."""
    return packing.pack_documents(docs, queries.vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    work = Workspace(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = work.keep(stage(spark, docs, sf_dir))
    return docs
