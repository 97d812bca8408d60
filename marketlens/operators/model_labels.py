"""Labels from a language model: reply normalisation and the per-review model hook.

The model call itself is the caller's function; it runs inside ``mapInPandas`` over
Arrow batches, so a client or model is created once per Python worker. Everything
after the call (parsing the reply, validating labels, falling back to the score and
keyword rules when a call failed) stays in JVM expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import labels as L
from ..functions.text import ustrip

VOC_CATEGORIES = ("quality", "delivery", "price", "service", "other")
DEFAULT_CONFIDENCE = 0.7
_NUMERIC = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def reply_object(reply: Column) -> Column:
    """The reply's text from the first '{' to the last '}', parsed; NULL when unusable."""
    start = F.instr(reply, "{")
    end = F.length(reply) - F.instr(F.reverse(reply), "}") + 1
    body = F.when((start > 0) & (F.instr(reply, "}") > 0) & (end > start),
                  F.substring(reply, start, end - start + 1))
    v = F.try_parse_json(body)
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def normalize_reply(reply: Column) -> tuple[Column, Column, Column]:
    """(sentiment, voc_category, confidence) from a free-text model reply.

    Unknown sentiment -> neutral (case-sensitive); topic = stripped text before the
    first '|', unknown -> other; confidence = the number (text parsed as a number),
    else 0.7, never clamped.
    """
    v = reply_object(reply)
    sent = F.try_variant_get(v, "$.sentiment", "string")
    sentiment = F.when(sent.isin(*L.SENTIMENT_LABELS), sent).otherwise(F.lit("neutral"))
    topic_raw = ustrip(F.split_part(F.coalesce(F.try_variant_get(v, "$.voc_category", "string"), F.lit("")),
                                    F.lit("|"), F.lit(1)))
    topic = F.when(topic_raw.isin(*VOC_CATEGORIES), topic_raw).otherwise(F.lit("other"))
    c_type = F.schema_of_variant(F.try_variant_get(v, "$.confidence", "variant"))
    c_num = (F.when(c_type.isin(*_NUMERIC) | c_type.startswith("DECIMAL"),
                    F.try_variant_get(v, "$.confidence", "double"))
             .when(c_type == "STRING", F.try_variant_get(v, "$.confidence", "string").try_cast("double"))
             .when(c_type == "BOOLEAN", F.try_variant_get(v, "$.confidence", "boolean").cast("double")))
    confidence = F.coalesce(c_num, F.lit(DEFAULT_CONFIDENCE))
    return sentiment, topic, confidence


def parse_model_replies(replies: DataFrame, reply_col: str = "reply") -> DataFrame:
    s, t, c = normalize_reply(F.col(reply_col))
    return replies.select("*", s.alias("sentiment"), t.alias("voc_category"), c.alias("confidence"))


ReviewModel = Callable[[object, object, object], str]


def call_model(reviews: DataFrame, model: ReviewModel) -> DataFrame:
    """Adds ``reply`` and ``error`` (one of them NULL) by calling ``model`` per review."""
    out_schema = T.StructType(list(reviews.schema.fields)
                              + [T.StructField("reply", T.StringType()), T.StructField("error", T.StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            replies, errors = [], []
            for score, title, message in zip(pdf["review_score"], pdf["review_comment_title"],
                                             pdf["review_comment_message"]):
                s = None if pd.isna(score) else int(score)
                try:
                    replies.append(model(s, None if pd.isna(title) else title,
                                         None if pd.isna(message) else message))
                    errors.append(None)
                except Exception as exc:  # a failed call falls back to the rules below
                    replies.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pdf.assign(reply=replies, error=errors)

    return reviews.mapInPandas(run, out_schema)


def model_labels(reviews: DataFrame, model: ReviewModel) -> DataFrame:
    """review_id, sentiment, voc_category, confidence, source ('model' or 'rules')."""
    called = call_model(reviews.select("review_id", "review_score", "review_comment_title",
                                       "review_comment_message"), model)
    s, t, c = normalize_reply(F.col("reply"))
    failed = F.col("error").isNotNull()
    score = F.col("review_score")
    return called.select(
        "review_id",
        F.when(failed, L.sentiment(score)).otherwise(s).alias("sentiment"),
        F.when(failed, L.voc_category(F.col("review_comment_title"), F.col("review_comment_message")))
        .otherwise(t).alias("voc_category"),
        F.when(failed, L.sentiment_confidence(score).cast("double")).otherwise(c).alias("confidence"),
        F.when(failed, F.lit("rules")).otherwise(F.lit("model")).alias("source"),
        "error")
