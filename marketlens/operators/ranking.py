"""Row numbering inside groups that may be very large.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sends every row of a group to
one task, which fails when one group holds a large share of the data. Here the rows
are range-partitioned on (g, o) instead, so a hot group is spread over many tasks in
sorted slices; each slice numbers its rows locally and adds the count of the same
group's rows in earlier slices. The slices are staged so partition ids stay fixed
between the two passes, also when an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources import store


def row_number_within(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                      out: str = "seq", num_slices: int | None = None) -> DataFrame:
    spark = df.sparkSession
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    sliced = store.stage(df.repartitionByRange(n, *[F.col(g) for g in group], *order_cols)
                         .withColumn("_slice", F.spark_partition_id()))
    counts = sliced.groupBy("_slice", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_slice", *group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    local = F.row_number().over(Window.partitionBy("_slice", *group).orderBy(*order_cols))
    numbered = sliced.withColumn("_local", local)
    return (numbered.join(offsets, ["_slice", *group])
            .withColumn(out, (F.col("_base") + F.col("_local")).cast("int"))
            .drop("_slice", "_base", "_local"))
