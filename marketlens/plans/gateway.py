"""Gateway jobs: the three request logs, usage reports, key registration and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import gateway as G
from ..operators import model_costs
from ..sources import store
from ..sources.tables import Tables


def _calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.distinct_calls(Tables(spark, tables_dir)("gateway_calls"))


def _append_new(spark: SparkSession, rows: DataFrame, path: str, key: str = "request_id") -> None:
    """Append only rows whose key the log at ``path`` does not hold yet."""
    old = store.try_read_parquet(spark, path)
    if old is not None:
        rows = rows.join(old.select(key), key, "left_anti")
    rows.write.mode("append").parquet(path)


def write_request_logs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> str:
    """Write the request, execution and model-usage logs, one row per request each.

    The calls are de-duplicated and staged once, so the three logs share request ids;
    a request already in a log is not written again, so reruns add nothing.
    """
    out_dir = out_dir or store.new_run_dir(spark, "gateway_logs")
    calls = store.stage(_calls(spark, tables_dir))
    keys = Tables(spark, tables_dir)("access_keys")
    _append_new(spark, G.request_log(G.attribute_keys(calls, keys)), f"{out_dir}/agent_requests")
    _append_new(spark, G.execution_log(calls), f"{out_dir}/agent_executions")
    _append_new(spark, G.model_usage_log(calls), f"{out_dir}/model_usage_logs")
    return out_dir


def gateway_request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    out_dir = write_request_logs(spark, tables_dir)
    return spark.read.parquet(f"{out_dir}/agent_requests")


def usage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls = _calls(spark, tables_dir)
    return G.usage_summary(calls, G.model_usage_log(calls))


def usage_by_endpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.usage_by_endpoint(_calls(spark, tables_dir))


def usage_by_period(spark: SparkSession, tables_dir: str, period: str = "day", start: str | None = None,
                    end: str | None = None) -> DataFrame:
    """Gateway usage per day (or week, or month) and endpoint, optionally within [start, end)."""
    return G.usage_by_period(_calls(spark, tables_dir), period, start, end)


def latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact p50, p95 and p99 latency per gateway endpoint, against the latency targets."""
    return G.latency_percentiles(_calls(spark, tables_dir))


def repeated_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions asked more than once, with their cache hits, to size a query cache."""
    return G.repeated_questions(_calls(spark, tables_dir))


def request_key_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    att = G.attribute_keys(_calls(spark, tables_dir), Tables(spark, tables_dir)("access_keys"))
    return att.select("request_id", "outcome", "api_key_id")


def question_intent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.intents(_calls(spark, tables_dir))


def sql_log_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.screen_sql(_calls(spark, tables_dir))


def insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return G.register_unknown_keys(t("access_keys"), t("gateway_calls"))


def model_cost_report(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """Log every language-model call with its cost, and report tokens and cost per day, team and model.

    The log at ``log_path`` has one row per call; a call that it already holds keeps the cost it had.
    """
    t = Tables(spark, tables_dir)
    path = log_path or store.new_run_dir(spark, "model_call_log")
    _append_new(spark, model_costs.call_costs(t("model_calls"), t("model_prices")), path, "call_id")
    keys = t("access_keys")
    return model_costs.cost_report(spark.read.parquet(path), G.attribute_keys(_calls(spark, tables_dir), keys), keys)
