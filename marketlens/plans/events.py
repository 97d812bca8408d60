"""Event-log jobs: derive and write the log, read it back, summarise and publish it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import VECTOR_NAMESPACE, uuid5
from ..operators import events as E
from ..operators.dedupe import dedupe_first
from ..operators.topics import publish_frame, published_events
from ..sources import eventlog, store
from ..sources.tables import ORD, Tables
from ..streaming.sources import publish


def derive_events(spark: SparkSession, tables_dir: str, as_of=E.DEFAULT_AS_OF,
                  granularity: str = "state_city", kind: str = "all") -> DataFrame:
    t = Tables(spark, tables_dir)
    return E.build_events(t("order_lines", ordered=True), t("order_reviews", ordered=True),
                          t("shop_sellers"), t("shop_orders"), as_of, granularity, kind)


def _base_events(spark: SparkSession, tables_dir: str, granularity: str, kind: str = "all") -> DataFrame:
    t = Tables(spark, tables_dir)
    return E.base_events(t("order_lines", ordered=True), t("order_reviews", ordered=True),
                         t("shop_sellers"), t("shop_orders"), granularity, kind)


def write_event_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    as_of=E.DEFAULT_AS_OF, granularity: str = "state_city",
                    kind: str = "all") -> tuple[str, DataFrame]:
    """Write the log, its node manifest and its summary; return (folder, events).

    Each build is a new numbered version under ``out_dir`` and replaces the one before it
    once it is complete (``current_event_log``). The unshifted events are staged once; the
    lines and the per-node manifest are computed from the staged files, and the shift and
    the summary from the manifest.
    """
    root = out_dir or store.new_run_dir(spark, "event_log")
    version = store.next_batch(spark, root)
    out_dir = store.batch_dir(root, version)
    base = store.stage(_base_events(spark, tables_dir, granularity, kind))
    # One row per node: small, and the source of file names, shift and summary.
    manifest = store.stage(E.manifest_from_stats(E.node_stats(base)))
    shift = E.log_shift(manifest.select(F.col("ts_end").alias("ts")), as_of)
    ev = E.shift_events(base, as_of, shift, with_line=False)
    eventlog.write_log(ev, f"{out_dir}/log", names=manifest.select("node_key", "file_name"))
    manifest.write.mode("errorifexists").json(f"{out_dir}/manifest")
    (E.summary_from_manifest(manifest, F.lit(shift), as_of, granularity)
     .write.mode("errorifexists").json(f"{out_dir}/summary"))
    store.commit_batch(spark, root, version)
    return out_dir, ev


def current_event_log(spark: SparkSession, root: str) -> str:
    """Folder of the newest complete log under ``root``."""
    versions = store.committed_batches(spark, root)
    if not versions:
        raise ValueError(f"no complete event log under {root}")
    return store.batch_dir(root, versions[-1])


def event_log_build(spark: SparkSession, tables_dir: str, as_of=E.DEFAULT_AS_OF,
                    granularity: str = "state_city", out_dir: str | None = None) -> DataFrame:
    """Build the log and make it the current one under ``out_dir``; return one row per event."""
    _, ev = write_event_log(spark, tables_dir, out_dir, as_of, granularity)
    return ev.select("event_id", "event_type", "node_key", "seller_id", "natural_id", "ts",
                     "occurred_at", "shift_days")


def event_log_scan(spark: SparkSession, tables_dir: str, kind: str = "all") -> DataFrame:
    """Write the default log, then read it back in its stable order."""
    out_dir, _ = write_event_log(spark, tables_dir)
    return eventlog.scan_log(spark, f"{out_dir}/log", kind)


def event_node_manifest(spark: SparkSession, tables_dir: str, as_of=E.DEFAULT_AS_OF,
                        granularity: str = "state_city") -> DataFrame:
    stats = store.stage(E.node_stats(_base_events(spark, tables_dir, granularity)))
    return E.manifest_from_stats(stats)  # its times are not shifted


def event_log_summary(spark: SparkSession, tables_dir: str, as_of=E.DEFAULT_AS_OF,
                      granularity: str = "state_city", kind: str = "all") -> DataFrame:
    """Totals of the log that a build would write, from one pass over the events."""
    stats = store.stage(E.node_stats(_base_events(spark, tables_dir, granularity, kind)))
    shift = E.log_shift(stats.select(F.col("ts_end").alias("ts")), as_of)
    return E.summary_from_manifest(stats, F.lit(shift), as_of, granularity)


def topic_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every logged event to its topic, one folder per topic; return what the topics then hold."""
    out_dir, _ = write_event_log(spark, tables_dir)
    messages = publish_frame(eventlog.read_raw_lines(spark, f"{out_dir}/log"))
    publish(messages, f"{out_dir}/topics")
    return published_events(spark.read.schema(messages.schema).parquet(f"{out_dir}/topics"))


def seller_node_keys(spark: SparkSession, tables_dir: str, granularity: str = "state_city") -> DataFrame:
    return E.seller_nodes(Tables(spark, tables_dir)("shop_sellers"), granularity).select("seller_id", "node_key")


def order_primary_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.primary_seller(Tables(spark, tables_dir)("order_lines", ordered=True))


def stable_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UUIDv5 ids for every order line, review event and review vector."""
    t = Tables(spark, tables_dir)
    lines = t("order_lines").select(
        F.lit("event").alias("kind"),
        F.concat(F.lit("order_item:"), F.col("order_id"), F.lit(":"),
                 F.col("order_item_id").cast("string")).alias("name")).distinct()
    ids = t("order_reviews").select("review_id").distinct()
    reviews = ids.select(F.explode(F.array(
        F.struct(F.lit("event").alias("kind"), F.concat(F.lit("review_created:"), "review_id").alias("name")),
        F.struct(F.lit("event").alias("kind"), F.concat(F.lit("review_analyzed:"), "review_id").alias("name")),
        F.struct(F.lit("vector").alias("kind"), F.col("review_id").alias("name")),
    )).alias("n")).select("n.kind", "n.name")
    allnames = lines.unionByName(reviews)
    return allnames.withColumn("id", F.when(F.col("kind") == "vector", uuid5(F.col("name"), VECTOR_NAMESPACE))
                               .otherwise(uuid5(F.col("name"))))


def purchase_time_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = Tables(spark, tables_dir)("shop_orders")
    return o.select("order_id", E.repair_ts(F.col("order_purchase_timestamp")).alias("event_ts"),
                    F.col("order_purchase_timestamp").isNull().alias("repaired"))


def seller_node_load(spark: SparkSession, tables_dir: str, as_of=E.DEFAULT_AS_OF,
                     granularity: str = "state_city") -> DataFrame:
    """Events per node and shifted day of the event log, to size a replay before publishing."""
    load = store.stage(E.node_daily_load(_base_events(spark, tables_dir, granularity)))
    shift = E.log_shift(load.select(F.col("day").cast("timestamp_ntz").alias("ts")), as_of)
    return load.withColumn("day", F.date_add("day", shift))


ORDER_TIMES = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
               "order_delivered_customer_date", "order_estimated_delivery_date")
REVIEW_TIMES = ("review_creation_date", "review_answer_timestamp")


def calendar_shift(spark: SparkSession, tables_dir: str, as_of=E.DEFAULT_AS_OF) -> int:
    """Whole days that an event log built for ``as_of`` moves its events by; 0 without events."""
    stats = store.stage(E.node_stats(_base_events(spark, tables_dir, "state_city")))
    return 0 if stats.isEmpty() else E.log_shift(stats.select(F.col("ts_end").alias("ts")), as_of)


def order_calendar_view(spark: SparkSession, tables_dir: str, shift: int) -> DataFrame:
    """All orders, their five times moved by ``shift`` days."""
    return E.moved(Tables(spark, tables_dir)("shop_orders"), ORDER_TIMES, shift)


def review_calendar_view(spark: SparkSession, tables_dir: str, shift: int) -> DataFrame:
    """The first row of every review, its two times moved by ``shift`` days."""
    first = dedupe_first(Tables(spark, tables_dir)("order_reviews", ordered=True)).drop(ORD)
    return E.moved(first, REVIEW_TIMES, shift)


def event_calendar_views(spark: SparkSession, tables_dir: str, as_of=E.DEFAULT_AS_OF) -> DataFrame:
    """When each order was placed and each review written, on the event log's calendar.

    With these dates "the last seven days" selects the same events from tables and topics.
    """
    shift = calendar_shift(spark, tables_dir, as_of)
    views = (("order", "order_id", order_calendar_view, ORDER_TIMES[0]), ("review", "review_id", review_calendar_view, REVIEW_TIMES[0]))
    both = [view(spark, tables_dir, shift).select(
        F.lit(kind).alias("kind"), F.col(key).alias("id"), (F.col(time) - F.make_dt_interval(F.lit(shift))).alias("original_ts"),
        F.col(time).alias("sim_ts")) for kind, key, view, time in views]
    day = F.to_date("sim_ts")
    return both[0].unionByName(both[1]).select(
        "*", day.alias("sim_date"), F.datediff(F.lit(str(as_of)).cast("date"), day).alias("sim_days_ago"))
