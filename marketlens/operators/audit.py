"""Checks of the raw tables: references that lead nowhere and values out of range."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import store

# Checked column and the table whose first column must hold its value.
REFERENCES = (
    ("order_lines", "order_id", "shop_orders"),
    ("order_payments", "order_id", "shop_orders"),
    ("order_reviews", "order_id", "shop_orders"),
    ("order_lines", "product_id", "shop_products"),
    ("order_lines", "seller_id", "shop_sellers"),
    ("shop_orders", "customer_id", "shop_customers"),
)
SCORES = ("order_reviews", "review_score", (1, 5))


def checked_values(table: Callable[[str], DataFrame]) -> DataFrame:
    """One row (rule, value, rows, bad) per rule and distinct value; a null value is never bad.

    Rows are counted per value before they meet the parent table, so a frequent value is one row there.
    """
    def values(name: str, column: str) -> DataFrame:
        return table(name).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))

    found = []
    for name, column, parent in REFERENCES:
        known = table(parent)
        known = known.select(F.col(known.columns[0]).alias("value"), F.lit(True).alias("known")).distinct()
        bad = F.col("value").isNotNull() & F.col("known").isNull()
        found.append((f"{name}.{column}", values(name, column).join(known, "value", "left").withColumn("bad", bad)))
    name, column, (low, high) = SCORES
    found.append((f"{name}.{column}", values(name, column).withColumn(
        "bad", F.coalesce(~F.col("value").between(low, high), F.lit(False)))))
    return _union([rows.select(F.lit(rule).alias("rule"), F.col("value").cast("string").alias("value"), "rows", "bad")
                   for rule, rows in found])


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def reference_report(values: DataFrame) -> DataFrame:
    """Per rule: rows checked, rows with a null, rows that break the rule, and their distinct values.

    A rule over an empty table has a row of zeros.
    """
    rules = [f"{name}.{column}" for name, column, _ in (*REFERENCES, SCORES)]
    every = values.sparkSession.createDataFrame([(r,) for r in rules], "rule string")
    sums = values.groupBy("rule").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("rows"))).alias("checked"),
        F.sum(F.when(F.col("value").isNull(), F.col("rows"))).alias("nulls"),
        F.sum(F.when(F.col("bad"), F.col("rows"))).alias("violations"), F.count_if("bad").alias("bad_values"))
    return every.join(sums, "rule", "left").na.fill(0)


def offending_rows(table: Callable[[str], DataFrame], values: DataFrame) -> DataFrame:
    """Every raw row that breaks a rule, once per rule: (rule, row), the row as JSON with its nulls."""
    bad = store.stage(values.where("bad").select("rule", "value"))
    out = []
    for name, column, _ in (*REFERENCES, SCORES):
        rows = table(name)
        whole = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("row")
        own = bad.where(F.col("rule") == f"{name}.{column}")
        out.append(rows.select(F.col(column).cast("string").alias("value"), whole).join(own, "value").select("rule", "row"))
    return _union(out)
