"""Keyed de-duplication policies.

Both are hash aggregations with ``min_by``/``max_by`` over a struct of the row, not
window functions: the aggregation is combined map-side before the shuffle, so a key
repeated millions of times never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import ORD


def _payload(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in keys]


def first_by(df: DataFrame, keys: Sequence[str], order: Column, keep_order: bool = True) -> DataFrame:
    """One row per key: the row with the smallest ``order``."""
    cols = _payload(df, keys)
    packed = F.struct(*[F.col(c) for c in cols])
    out = df.groupBy(*keys).agg(F.min_by(packed, order).alias("_r"))
    res = out.select(*keys, *[F.col("_r")[c].alias(c) for c in cols])
    return res if keep_order or ORD not in cols else res.drop(ORD)


def dedupe_first(df: DataFrame, key: str = "review_id") -> DataFrame:
    """First row per key in file order (``df`` must carry ``_ord``)."""
    return first_by(df, [key], F.col(ORD))


def dedupe_latest(df: DataFrame, key: str = "review_id",
                  date_col: str = "review_creation_date") -> DataFrame:
    """Newest row per key by ``date_col``, NULL dates last; ties go to file order."""
    cols = _payload(df, [key])
    packed = F.struct(*[F.col(c) for c in cols])
    d = F.col(date_col)
    # Smallest wins: rows with a date, then the latest date, then the earliest in file order.
    micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{date_col}`)")
    rank = F.struct(d.isNull().alias("no_date"), (-micros).alias("neg_ts"), F.col(ORD).alias("o"))
    out = df.groupBy(key).agg(F.min_by(packed, rank).alias("_r"))
    return out.select(key, *[F.col("_r")[c].alias(c) for c in cols])
