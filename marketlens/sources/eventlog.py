"""The event log on disk: JSON lines, one folder per seller node, plus a manifest.

Lines are range-partitioned on (node, ts, event_type, event_id) before writing, so a
node that carries a large share of all events is written by many tasks in sorted
slices instead of one. Reading back uses a declared schema and fails loudly when the
folder holds no log files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.events import log_line, node_file_names
from ..operators.ranking import row_number_within

_PAYLOAD = T.StructType([T.StructField(n, t) for n, t in [
    ("order_id", T.StringType()), ("order_item_id", T.IntegerType()),
    ("review_id", T.StringType()), ("review_score", T.IntegerType()),
    ("review_comment_title", T.StringType()), ("review_comment_message", T.StringType()),
    ("seller_id", T.StringType()), ("product_id", T.StringType()),
    ("price", T.DoubleType()), ("freight_value", T.DoubleType()),
    ("seller_state", T.StringType()), ("seller_city", T.StringType()),
    ("source", T.StringType()), ("sim_review_date", T.StringType())]])

LINE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("value", T.StructType([
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("occurred_at", T.StringType()),
        T.StructField("payload", _PAYLOAD)])),
    T.StructField("node_key", T.StringType()),
])


def write_log(events: DataFrame, log_dir: str, slices: int | None = None,
              names: DataFrame | None = None) -> None:
    """Write each event's JSON line under ``log_dir/file_name=<node>/``.

    The JSON text is built after the range exchange, so the sampling pass that picks
    the slice bounds reads only the sort keys and the line is rendered once.
    """
    spark = events.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    named = events.join(names if names is not None else node_file_names(events), "node_key")
    keys = ["file_name", "ts", "event_type", "event_id"]
    ranged = named.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    line = F.col("line") if "line" in events.columns else log_line()
    (ranged.select("file_name", line.alias("line"))
     .write.mode("errorifexists").partitionBy("file_name").text(log_dir))


def parse_ts(text) -> F.Column:
    """ISO text ending in +00:00 -> zone-less UTC timestamp."""
    return F.to_timestamp_ntz(F.regexp_replace(text, r"(Z|[+-]00:?00)$", ""))


def read_log(spark: SparkSession, log_dir: str, kind: str = "all") -> DataFrame:
    """Log lines with node name and parsed time; ``kind`` is all, order or review."""
    try:
        df = spark.read.schema(LINE_SCHEMA).json(log_dir)
        files = df.inputFiles()
    except AnalysisException as exc:
        raise FileNotFoundError(f"no event-log folder {log_dir}") from exc
    if not files:
        raise FileNotFoundError(f"no event-log files under {log_dir}")
    if kind != "all":
        df = df.where(F.col("kind") == kind)
    return df.select("node_key", "kind", F.col("key").alias("seller_id"),
                     F.col("value.event_id").alias("event_id"),
                     F.col("value.event_type").alias("event_type"),
                     parse_ts(F.col("ts")).alias("ts"), "value")


def scan_log(spark: SparkSession, log_dir: str, kind: str = "all") -> DataFrame:
    """The log in its stable order: ``seq`` numbers lines within a node by ts, type, id.

    Positions are those of the whole log, so asking for one kind changes no value.
    """
    df = read_log(spark, log_dir).drop("value")
    numbered = row_number_within(df, ["node_key"], ["ts", "event_type", "event_id"], out="seq")
    return numbered if kind == "all" else numbered.where(F.col("kind") == kind)


def read_raw_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """The lines as text, for publishing them byte for byte."""
    try:
        df = spark.read.text(log_dir)
        files = df.inputFiles()
    except AnalysisException as exc:
        raise FileNotFoundError(f"no event-log folder {log_dir}") from exc
    if not files:
        raise FileNotFoundError(f"no event-log files under {log_dir}")
    return df.select(F.col("value").alias("line"))
