"""Row numbering inside groups agrees with a window, also for one very large group."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators.ranking import row_number_within


def test_matches_window_with_a_hot_group(spark):
    # One group holds most rows, so it spans many range slices.
    df = spark.range(5000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 7).cast("string")))
        .alias("g"),
        (F.col("id") % 113).alias("t"), F.col("id").alias("i"))
    got = row_number_within(df, ["g"], ["t", "i"], num_slices=16)
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy("t", "i")))
    assert got.select("g", "t", "i", "seq").exceptAll(want.select("g", "t", "i", "seq")).count() == 0
    assert got.count() == 5000
