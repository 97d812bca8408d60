"""Question-gateway operators: request logs, key attribution, usage and SQL audits.

Calls repeated with the same request_id are identical copies, so one row per
request_id is kept with a plain distinct aggregation. Keys are matched by the SHA-256
of the presented text against active key hashes; the key table is a dimension whose
join the planner may broadcast when its size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ids import sha256_hex, uuid5
from ..functions.labels import question_intent

REQUEST_COLUMNS = ("request_id", "api_key_id", "endpoint", "query_text", "agent_type", "session_id",
                   "cache_hit", "latency_ms", "created_at")

# Words a logged statement must not contain (whole words, any case).
BANNED_SQL_WORDS = (
    "insert", "update", "delete", "drop", "truncate", "alter", "create", "grant", "revoke",
    "replace", "merge", "call", "information_schema", "performance_schema", "mysql", "sys",
    "sleep", "benchmark", "load_file", "outfile",
)
# Tables a statement may read, written schema-qualified.
ALLOWED_SQL_TABLES = (
    "shop_raw.category_translation", "shop_raw.customers", "shop_raw.sellers",
    "shop_raw.products", "shop_raw.orders", "shop_raw.order_items", "shop_raw.payments",
    "shop_raw.reviews", "shop_ops.review_analysis", "shop_ops.daily_category_metrics",
)


def distinct_calls(calls: DataFrame) -> DataFrame:
    """One row per request_id (repeats are identical rows)."""
    return calls.dropDuplicates(["request_id"])


def attribute_keys(calls: DataFrame, keys: DataFrame) -> DataFrame:
    """Adds outcome (ok, missing, invalid) and api_key_id of the matching active key."""
    # The smallest id stands for a hash that several keys share, so the join adds at most one row per call.
    active = keys.where(F.col("is_active")).groupBy(F.col("key_hash").alias("_hash")).agg(F.min("id").alias("api_key_id"))
    c = calls.withColumn("_hash", F.when(F.col("presented_key").isNotNull() & (F.col("presented_key") != ""),
                                         sha256_hex(F.col("presented_key"))))
    # Calls without a key stay out of the join, where their NULLs would all meet in one task.
    j = c.where("_hash is not null").join(active, "_hash", "left").unionByName(
        c.where("_hash is null"), allowMissingColumns=True)
    outcome = (F.when(F.col("_hash").isNull(), F.lit("missing"))
               .when(F.col("api_key_id").isNotNull(), F.lit("ok"))
               .otherwise(F.lit("invalid")))
    return j.withColumn("outcome", outcome).drop("_hash")


def request_log(attributed: DataFrame) -> DataFrame:
    return attributed.select(*REQUEST_COLUMNS)


def execution_log(calls: DataFrame) -> DataFrame:
    return calls.select("request_id", F.coalesce("status", F.lit("success")).alias("status"),
                        "generated_sql", "rows_returned", "latency_ms")


def model_usage_log(calls: DataFrame) -> DataFrame:
    return calls.select("request_id", "model",
                        F.lit(None).cast("int").alias("prompt_tokens"),
                        F.lit(None).cast("int").alias("completion_tokens"),
                        F.lit(None).cast("decimal(10,6)").alias("estimated_cost_usd"))


def mean_half_up_1dp(total: Column, n: Column) -> Column:
    """total / n rounded half up to one decimal, exactly; NULL when n is 0.

    Integer tenths: floor((20*total + n) / (2n)), then divided by 10.
    """
    a = F.lit(20) * total + n
    b = F.lit(2) * n
    return F.when(n > 0, ((a - F.pmod(a, b)) / b) / F.lit(10.0))


def usage_summary(requests: DataFrame, model_logs: DataFrame) -> DataFrame:
    """Requests, mean latency (half up to 1 decimal, 0.0 if none), model-log rows."""
    model_rows = model_logs.select(F.count(F.lit(1))).scalar()
    r = requests.agg(F.count(F.lit(1)).alias("total_requests"),
                     F.sum("latency_ms").alias("_s"), F.count("latency_ms").alias("_n"))
    mean = mean_half_up_1dp(F.col("_s"), F.col("_n"))
    return r.select(F.col("total_requests").cast("long"),
                    F.coalesce(mean.cast("double"), F.lit(0.0)).alias("avg_latency_ms"),
                    model_rows.cast("long").alias("model_log_rows"))


PERIODS = ("day", "week", "month")


def usage_by_period(calls: DataFrame, period: str = "day", start: str | None = None,
                    end: str | None = None) -> DataFrame:
    """Per period and endpoint: requests, errors, rejections, cache hits and their share,
    and the mean latency (half up to 1 decimal; NULL when no call has one).

    A period is the day, the week from Monday or the month of created_at; ``start``
    (inclusive) and ``end`` (exclusive) bound created_at when given. A call without a
    status counts as a success.
    """
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}")
    created = F.col("created_at")
    if start is not None:
        calls = calls.where(created >= F.to_timestamp_ntz(F.lit(start)))
    if end is not None:
        calls = calls.where(created < F.to_timestamp_ntz(F.lit(end)))

    def n_where(cond: Column) -> Column:
        return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")

    g = calls.groupBy(F.date_trunc(period, created).cast("date").alias("period_start"), "endpoint").agg(
        F.count(F.lit(1)).cast("long").alias("requests"),
        n_where(F.col("status") == "error").alias("errors"),
        n_where(F.col("status") == "rejected").alias("rejected"),
        n_where(F.col("cache_hit")).alias("cache_hits"),
        F.sum("latency_ms").alias("_s"), F.count("latency_ms").alias("_n"))
    return g.select("period_start", "endpoint", "requests", "errors", "rejected", "cache_hits",
                    (F.col("cache_hits") / F.col("requests")).cast("double").alias("cache_hit_rate"),
                    mean_half_up_1dp(F.col("_s"), F.col("_n")).cast("double").alias("avg_latency_ms"))


# Latency percentiles reported per endpoint, in thousandths (50th, 95th, 99th).
PERCENTILES_PER_MILLE = (500, 950, 990)


def latency_percentiles(calls: DataFrame, per_mille=PERCENTILES_PER_MILLE) -> DataFrame:
    """Per endpoint: calls with a latency, nearest-rank latency percentiles and the maximum.

    The percentile p (in thousandths) is the smallest latency at or below which at least
    ceil(p * n / 1000) of the endpoint's n latencies lie; it is exact. The work runs on
    per-(endpoint, latency) counts, so what one endpoint's window holds is bounded by its
    distinct latency values, not by its number of calls.
    """
    hist = (calls.where(F.col("latency_ms").isNotNull()).groupBy("endpoint", "latency_ms")
            .agg(F.count(F.lit(1)).alias("_n")))
    running = Window.partitionBy("endpoint").orderBy("latency_ms").rowsBetween(Window.unboundedPreceding, 0)
    cum = (hist.withColumn("_cum", F.sum("_n").over(running))
           .withColumn("_total", F.sum("_n").over(Window.partitionBy("endpoint"))))

    def rank_needed(pm: int) -> Column:
        a = F.lit(pm) * F.col("_total") + F.lit(999)
        return (a - F.pmod(a, F.lit(1000))) / F.lit(1000)

    cols = [F.min(F.when(F.col("_cum") >= rank_needed(pm), F.col("latency_ms"))).alias(f"p{pm // 10}_ms")
            for pm in per_mille]
    return cum.groupBy("endpoint").agg(F.max("_total").cast("long").alias("calls"), *cols,
                                       F.max("latency_ms").alias("max_latency_ms"))


def normalized_question(text: Column) -> Column:
    """Lower case, runs of ASCII whitespace as one space, no leading or trailing space."""
    return F.trim(F.regexp_replace(F.lower(text), r"[ \t\n\r\f]+", " "))


def repeated_questions(calls: DataFrame) -> DataFrame:
    """Questions asked more than once, by normalized text: the load a query cache can serve.

    Per text: its SHA-256 key, requests, distinct sessions, requests served from the
    cache, and the first and last time it was asked. Empty texts are left out.
    """
    q = normalized_question(F.col("query_text"))
    asked = calls.select(q.alias("query_text"), "session_id", "cache_hit", "created_at").where(
        F.col("query_text").isNotNull() & (F.col("query_text") != ""))
    g = asked.groupBy("query_text").agg(
        F.count(F.lit(1)).cast("long").alias("requests"),
        F.count_distinct("session_id").cast("long").alias("sessions"),
        F.sum(F.when(F.col("cache_hit"), F.lit(1)).otherwise(F.lit(0))).cast("long").alias("cache_hits"),
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
    return g.where(F.col("requests") > 1).select(
        sha256_hex(F.col("query_text")).alias("query_hash"), "query_text", "requests", "sessions",
        "cache_hits", "first_at", "last_at")


def usage_by_endpoint(requests: DataFrame) -> DataFrame:
    return requests.groupBy("endpoint").agg(F.count(F.lit(1)).cast("long").alias("requests"))


def intents(calls: DataFrame) -> DataFrame:
    return calls.select("request_id", question_intent(F.col("agent_type"), F.col("query_text")).alias("intent"))


def sql_verdict(sql: F.Column) -> F.Column:
    """First failing audit check of a logged statement, or 'ok'. A report, not a guard."""
    banned = r"(?i)\b(" + "|".join(BANNED_SQL_WORDS) + r")\b"
    tables = F.regexp_extract_all(sql, F.lit(r"(?i)\b(?:from|join)\s+([A-Za-z0-9_.`\"]+)"), 1)
    norm = F.transform(tables, lambda t: F.lower(F.regexp_replace(t, r"[`\"]", "")))
    off_list = F.size(F.array_except(norm, F.array(*[F.lit(t) for t in ALLOWED_SQL_TABLES]))) > 0
    return (F.when(F.trim(F.regexp_replace(sql, r"(?U)\s+", " ")) == "", F.lit("empty"))
            .when(sql.rlike(banned), F.lit("banned"))
            .when(~sql.rlike(r"(?i)^\s*select\b"), F.lit("not_select"))
            .when(off_list, F.lit("table"))
            .when(~sql.rlike(r"(?i)\blimit\b"), F.lit("no_limit"))
            .otherwise(F.lit("ok")))


def screen_sql(calls: DataFrame) -> DataFrame:
    return calls.where(F.col("generated_sql").isNotNull()).select(
        "request_id", sql_verdict(F.col("generated_sql")).alias("verdict"))


def register_unknown_keys(keys: DataFrame, calls: DataFrame) -> DataFrame:
    """The key table plus one inactive row per presented key whose hash is new."""
    presented = calls.where(F.col("presented_key").isNotNull() & (F.col("presented_key") != ""))
    cands = presented.groupBy("presented_key").agg(F.min("created_at").alias("created_at")).select(
        sha256_hex(F.col("presented_key")).alias("key_hash"), "created_at")
    new = cands.join(keys.select("key_hash"), "key_hash", "left_anti")
    # A name-based UUID of the hash: unique per new key and the same on every rerun.
    added = new.select("key_hash", uuid5(F.concat(F.lit("access_key:"), F.col("key_hash"))).alias("id"),
                       F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("team"),
                       F.lit(False).alias("is_active"), "created_at")
    return keys.select("key_hash", "id", "name", "team", "is_active", "created_at").unionByName(added)
