"""Rule-based labels: sentiment from the star score, complaint topic and question intent
from ordered keyword groups. All are plain Catalyst expressions, so they stay inside
whole-stage code generation and work the same in batch and streaming plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Complaint-topic keyword groups, checked in this order; the first group with any
# substring in the lower-cased review text wins, otherwise the topic is "other".
VOC_LEXICON: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("delivery", ("entrega", "atras", "chegou", "prazo", "correio", "demor",
                  "nao chegou", "não chegou", "envio")),
    ("quality", ("qualidade", "quebrad", "defeit", "danificad", "estragad", "péssim",
                 "pessim", "veio errad", "ruim")),
    ("price", ("preço", "preco", "caro", "barato", "valor", "custo")),
    ("service", ("atendimento", "vendedor", "suporte", "resposta", "contato", "reclamaç")),
)
VOC_DEFAULT = "other"

# Question-intent keyword groups (review/VOC questions, then KPI insight questions);
# anything else is a plain metrics question, "md".
INTENT_LEXICON: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("voc", ("리뷰", "voc", "불만", "배송", "품질", "감성", "부정", "후기", "평점", "고객")),
    ("insight", ("원인", "kpi", "이탈", "리포트", "요약", "전략", "전월", "추이", "액션", "분석해")),
)
INTENT_DEFAULT = "md"
INTENT_LABELS = ("voc", "insight", "md")

SENTIMENT_LABELS = ("positive", "neutral", "negative")
CONFIDENCE_TYPE = "decimal(4,3)"


def sentiment(score: Column) -> Column:
    """NULL -> neutral; >= 4 -> positive; 3 -> neutral; anything else -> negative."""
    return (F.when(score.isNull(), F.lit("neutral"))
            .when(score >= 4, F.lit("positive"))
            .when(score == 3, F.lit("neutral"))
            .otherwise(F.lit("negative")))


def sentiment_confidence(score: Column) -> Column:
    """Confidence of the score rule: 0.400 for a missing score, 0.600 for 3, else 0.900."""
    return (F.when(score.isNull(), F.lit("0.400"))
            .when(score >= 4, F.lit("0.900"))
            .when(score == 3, F.lit("0.600"))
            .otherwise(F.lit("0.900"))).cast(CONFIDENCE_TYPE)


def first_matching_group(text: Column, lexicon: Sequence[tuple[str, Sequence[str]]],
                         default: str) -> Column:
    """Label of the first keyword group with a plain substring in ``text``."""
    expr = None
    for label, words in lexicon:
        cond = None
        for w in words:
            c = text.contains(w)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def review_text(title: Column, message: Column) -> Column:
    """Title, a space, then message, with NULL read as empty, lower-cased."""
    return F.lower(F.concat(F.coalesce(title, F.lit("")), F.lit(" "),
                            F.coalesce(message, F.lit(""))))


def voc_category(title: Column, message: Column,
                 lexicon: Sequence[tuple[str, Sequence[str]]] = VOC_LEXICON) -> Column:
    return first_matching_group(review_text(title, message), lexicon, VOC_DEFAULT)


def question_intent(agent_type: Column, query_text: Column,
                    lexicon: Sequence[tuple[str, Sequence[str]]] = INTENT_LEXICON) -> Column:
    """A valid explicit label wins; otherwise keyword groups decide."""
    by_words = first_matching_group(F.lower(F.coalesce(query_text, F.lit(""))), lexicon,
                                    INTENT_DEFAULT)
    return F.when(agent_type.isin(*INTENT_LABELS), agent_type).otherwise(by_words)
