"""The calendar-shifted event log derived from the raw tables.

One event per order line sold by a known seller and one per de-duplicated review whose
order's first line names a known seller. Each event belongs to a seller node (state and
city, or the seller itself). All times move by the same whole number of days so the
latest emitted event falls on ``as_of``; the shift is a scalar subquery inside the plan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ids import event_id
from ..functions.text import slug, ustrip
from ..sources.tables import ORD
from .dedupe import dedupe_first

DEFAULT_TS = "2017-01-01 00:00:00"
SHIFT_FLOOR = "2016-01-01 00:00:00"
DEFAULT_AS_OF = "2026-05-31"
GRANULARITIES = ("state_city", "seller")
KINDS = ("all", "order", "review")
ORDER_TOPIC = "order_events"
REVIEW_TOPIC = "review_created"


def _ntz(text: str) -> Column:
    return F.to_timestamp_ntz(F.lit(text))


def repair_ts(c: Column) -> Column:
    """A usable event time: the value, or 2017-01-01 00:00 when it is missing."""
    return F.coalesce(c, _ntz(DEFAULT_TS))


def repair_ts_text(c: Column) -> Column:
    """Parse text as a UTC time; empty or invalid text gives 2017-01-01 00:00."""
    return repair_ts(F.try_to_timestamp(F.regexp_replace(c, r"(Z|[+-]00:?00)$", ""))
                     .cast("timestamp_ntz"))


def iso_utc(c: Column) -> Column:
    """ISO-8601 text with a +00:00 offset; fractions only when non-zero."""
    frac = F.date_format(c, "SSSSSS")
    return F.concat(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss"),
                    F.when(frac != "000000", F.concat(F.lit("."), frac)).otherwise(F.lit("")),
                    F.lit("+00:00"))


def seller_nodes(sellers: DataFrame, granularity: str = "state_city") -> DataFrame:
    """seller_id, node_key and the normalised state and city carried in payloads."""
    if granularity not in GRANULARITIES:
        raise ValueError(f"granularity must be one of {GRANULARITIES}")
    state = ustrip(F.col("seller_state"))
    city = F.lower(ustrip(F.col("seller_city")))
    node = (F.col("seller_id") if granularity == "seller"
            else F.concat(F.coalesce(state, F.lit("nan")), F.lit("|"), F.coalesce(city, F.lit("nan"))))
    return sellers.select("seller_id", node.alias("node_key"), state.alias("seller_state"),
                          city.alias("seller_city"))


def primary_seller(lines_ordered: DataFrame) -> DataFrame:
    """Seller of each order's first line in file order."""
    return lines_ordered.groupBy("order_id").agg(F.min_by("seller_id", F.col(ORD)).alias("seller_id"))


def order_events(lines: DataFrame, nodes: DataFrame, orders: DataFrame) -> DataFrame:
    o = orders.select("order_id", F.col("order_purchase_timestamp").alias("_purchase"),
                      F.lit(True).alias("_has_order"))
    j = lines.join(nodes, "seller_id").join(o, "order_id", "left")
    ts = F.when(F.col("_has_order"), repair_ts(F.col("_purchase"))).otherwise(
        repair_ts(F.col("shipping_limit_date")))
    return j.select(
        F.lit("order").alias("kind"), F.lit("order_item").alias("event_type"),
        "seller_id", "node_key",
        F.concat_ws(":", "order_id", F.col("order_item_id").cast("string")).alias("natural_id"),
        ts.alias("ts"),
        F.struct("order_id", "order_item_id", "seller_id", "product_id",
                 F.col("price").cast("double").alias("price"),
                 F.col("freight_value").cast("double").alias("freight_value"),
                 "seller_state", "seller_city").alias("order_payload"),
    )


def review_events(reviews_ordered: DataFrame, first_seller: DataFrame, nodes: DataFrame) -> DataFrame:
    first = dedupe_first(reviews_ordered).drop(ORD)
    j = first.join(first_seller, "order_id").join(nodes, "seller_id")
    return j.select(
        F.lit("review").alias("kind"), F.lit("review_created").alias("event_type"),
        "seller_id", "node_key", F.col("review_id").alias("natural_id"),
        repair_ts(F.col("review_creation_date")).alias("ts"),
        F.struct("review_id", "order_id", "review_score", "review_comment_title",
                 "review_comment_message", "seller_id", "seller_state", "seller_city",
                 F.lit("simulator").alias("source")).alias("review_payload"),
    )


def base_events(lines_ordered: DataFrame, reviews_ordered: DataFrame, sellers: DataFrame,
                orders: DataFrame, granularity: str = "state_city", kind: str = "all") -> DataFrame:
    """Unshifted events: one row per order line and per first review with a known seller."""
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}")
    nodes = seller_nodes(sellers, granularity)
    parts = []
    if kind in ("all", "order"):
        parts.append(order_events(lines_ordered.drop(ORD), nodes, orders))
    if kind in ("all", "review"):
        parts.append(review_events(reviews_ordered, primary_seller(lines_ordered), nodes))
    ev = parts[0]
    for p in parts[1:]:
        ev = ev.unionByName(p, allowMissingColumns=True)
    for col in ("order_payload", "review_payload"):
        if col not in ev.columns:
            ev = ev.withColumn(col, F.lit(None))
    return ev


def log_shift(base: DataFrame, as_of: str | _dt.date = DEFAULT_AS_OF) -> int:
    """Whole days from the latest event (floored at 2016-01-01) to ``as_of``.

    One number for the whole log, computed by one aggregate over ``base``.
    """
    latest = F.greatest(F.max("ts"), _ntz(SHIFT_FLOOR))
    return base.select(F.datediff(F.lit(str(as_of)).cast("date"), F.to_date(latest))).first()[0]


def shift_events(base: DataFrame, as_of: str | _dt.date = DEFAULT_AS_OF, shift: int | None = None,
                 with_line: bool = True) -> DataFrame:
    """Move every event by whole days so the latest one falls on ``as_of``; add ids and lines.

    The shift is one aggregate over ``base``; stage ``base`` first when it is the
    result of joins, so that pass reads files instead of repeating them.
    """
    shift = log_shift(base, as_of) if shift is None else shift
    ev = base.withColumn("shift_days", F.lit(shift).cast("int"))
    ev = ev.withColumn("occurred_at", F.col("ts") + F.make_dt_interval(F.col("shift_days")))
    ev = ev.withColumn("event_id", event_id(F.col("event_type"), F.col("natural_id")))
    return ev.withColumn("line", log_line()) if with_line else ev


def moved(rows: DataFrame, times: tuple[str, ...], days: int) -> DataFrame:
    """``rows`` with the columns ``times`` moved by whole days, their time of day kept."""
    return rows.withColumns({t: F.col(t) + F.make_dt_interval(F.lit(days)) for t in times})


def build_events(lines_ordered: DataFrame, reviews_ordered: DataFrame, sellers: DataFrame,
                 orders: DataFrame, as_of: str | _dt.date = DEFAULT_AS_OF,
                 granularity: str = "state_city", kind: str = "all") -> DataFrame:
    """The shifted event table: one row per event, with its log line as JSON text."""
    return shift_events(base_events(lines_ordered, reviews_ordered, sellers, orders, granularity, kind), as_of)


def _value(payload: Column) -> Column:
    return F.struct("event_id", "event_type", iso_utc(F.col("occurred_at")).alias("occurred_at"),
                    payload.alias("payload"))


def log_line() -> Column:
    """{key, kind, ts, value, node_key} as JSON text, nulls kept, non-ASCII kept."""
    opts = {"ignoreNullFields": "false"}
    review_payload = F.col("review_payload").withField(
        "sim_review_date", F.date_format(F.to_date("occurred_at"), "yyyy-MM-dd"))
    head = [F.col("seller_id").alias("key"), "kind", iso_utc(F.col("ts")).alias("ts")]
    order_line = F.to_json(F.struct(*head, _value(F.col("order_payload")).alias("value"),
                                    "node_key"), opts)
    review_line = F.to_json(F.struct(*head, _value(review_payload).alias("value"), "node_key"), opts)
    return F.when(F.col("kind") == "order", order_line).otherwise(review_line)


def value_json(line: Column) -> Column:
    """The ``value`` object of a log line, as JSON text."""
    return F.get_json_object(line, "$.value")


def node_file_names(events: DataFrame) -> DataFrame:
    """node_key -> file_name; clashing names get _1, _2... in node_key order."""
    nodes = events.select("node_key").distinct().withColumn(
        "_base", slug(F.regexp_replace("node_key", r"\|", "__")))
    n = F.row_number().over(Window.partitionBy("_base").orderBy("node_key")) - 1
    return nodes.select("node_key", F.when(n == 0, F.col("_base"))
                        .otherwise(F.concat(F.col("_base"), F.lit("_"), n.cast("string"))).alias("file_name"))


def node_stats(events: DataFrame) -> DataFrame:
    """Per node: events, distinct sellers, counts by kind, first and last unshifted ts."""
    return events.groupBy("node_key").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.countDistinct("seller_id").cast("long").alias("sellers"),
        F.coalesce(F.sum((F.col("kind") == "order").cast("long")), F.lit(0)).alias("order_items"),
        F.coalesce(F.sum((F.col("kind") == "review").cast("long")), F.lit(0)).alias("reviews"),
        F.min("ts").alias("ts_start"), F.max("ts").alias("ts_end"))


def manifest_from_stats(stats: DataFrame) -> DataFrame:
    """The node manifest: node statistics with each node's file name."""
    return stats.join(node_file_names(stats), "node_key").select(
        "node_key", "file_name", "events", "sellers", "order_items", "reviews", "ts_start", "ts_end")


def node_manifest(events: DataFrame) -> DataFrame:
    """Per node: file name, events, distinct sellers, counts by kind, first and last ts."""
    return manifest_from_stats(node_stats(events))


def summary_from_manifest(manifest: DataFrame, shift_days: Column, as_of, granularity: str) -> DataFrame:
    """The one-row build summary, from the per-node manifest (one row per node)."""
    return manifest.agg(
        F.count(F.lit(1)).alias("nodes"),
        F.coalesce(F.sum("events"), F.lit(0)).alias("total_events"),
        F.coalesce(F.sum("order_items"), F.lit(0)).alias("order_items"),
        F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"),
    ).select(F.col("nodes").cast("long"), F.col("total_events").cast("long"),
             F.col("order_items").cast("long"), F.col("reviews").cast("long"),
             shift_days.cast("int").alias("shift_days"), F.lit(str(as_of)).cast("date").alias("as_of"),
             F.lit(granularity).alias("granularity"))


def topic_for_kind(kind: Column) -> Column:
    """Order events go to the order topic; every other kind to the review topic."""
    return F.when(kind == "order", F.lit(ORDER_TOPIC)).otherwise(F.lit(REVIEW_TOPIC))


def node_daily_load(events: DataFrame) -> DataFrame:
    """Events per seller node and unshifted day, by kind: where a replay will be busiest."""
    return events.groupBy("node_key", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.sum((F.col("kind") == "order").cast("long")).alias("order_items"),
        F.sum((F.col("kind") == "review").cast("long")).alias("reviews"))
