"""Cost of language-model calls at the price that was valid when each was made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_periods(prices: DataFrame) -> DataFrame:
    """Each price with the time ``valid_until`` at which the model's next one replaces it (null: still valid)."""
    following = F.lead("valid_from").over(Window.partitionBy("model").orderBy("valid_from"))
    return prices.dropDuplicates(["model", "valid_from"]).withColumn("valid_until", following)


def call_costs(calls: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per call id with its tokens (null as 0) and ``estimated_cost_usd``.

    The cost is rounded once, to six decimals, half away from zero; it is null where the model has
    no price, or none yet at the time of the call.
    """
    own = calls.dropDuplicates(["call_id"]).select(
        "call_id", "request_id", "model", "created_at",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("prompt_tokens", "completion_tokens")])
    period = price_periods(prices).withColumnRenamed("model", "priced_model")
    valid = ((F.col("model") == F.col("priced_model")) & (F.col("created_at") >= F.col("valid_from"))
             & (F.col("valid_until").isNull() | (F.col("created_at") < F.col("valid_until"))))
    dollars = (F.col("prompt_tokens").cast("decimal(10,0)") * F.col("prompt_usd_per_million")
               + F.col("completion_tokens").cast("decimal(10,0)") * F.col("completion_usd_per_million"))
    return own.join(period, valid, "left").select(
        *own.columns, F.round(dollars * F.expr("0.000001BD"), 6).cast("decimal(20,6)").alias("estimated_cost_usd"))


def cost_report(log: DataFrame, attributed: DataFrame, keys: DataFrame) -> DataFrame:
    """Calls, tokens and cost per day, team and model from a log of ``call_costs``.

    ``attributed`` are gateway calls with the key that each presented; a call of an unknown request,
    or of one without an active key, belongs to no team (null).
    """
    teams = attributed.where("api_key_id is not null").select("request_id", F.col("api_key_id").alias("id")).join(
        keys.select("id", "team"), "id").select("request_id", "team")
    cost = F.coalesce(F.sum("estimated_cost_usd"), F.lit(0)).cast("decimal(28,6)")
    return log.join(teams, "request_id", "left").groupBy(F.to_date("created_at").alias("usage_date"), "team", "model").agg(
        F.count("*").alias("calls"), F.count_if(F.col("estimated_cost_usd").isNull()).alias("unpriced_calls"),
        F.sum("prompt_tokens").alias("prompt_tokens"), F.sum("completion_tokens").alias("completion_tokens"),
        cost.alias("cost_usd"))
