"""Relational tables over JDBC: replace a table, read a filtered projection in parallel.

The filter and the column list are written into the statement the database runs, so
only matching rows and the named columns cross the network. Reads are split into
``num_partitions`` ranges of a date column, each fetched by its own task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_size: int = 2000) -> None:
    """Replace ``table`` with the rows of ``df`` (truncating it when the driver allows)."""
    (df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
     .option("truncate", "true").option("batchsize", str(batch_size))
     .options(**(properties or {})).save())


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, columns: list[str], where: str,
                     range_column: str, lower: str, upper: str, num_partitions: int = 8,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """``SELECT columns FROM table WHERE where``, fetched as ``num_partitions`` ranges."""
    query = f"(SELECT {', '.join(columns)} FROM {table} WHERE {where}) q"
    return (spark.read.format("jdbc").option("url", url).option("dbtable", query)
            .option("partitionColumn", range_column).option("lowerBound", lower).option("upperBound", upper)
            .option("numPartitions", str(num_partitions)).options(**(properties or {})).load())


def store_and_read_low_scores(spark: SparkSession, reviews: DataFrame, url: str, table: str = "reviews",
                              max_score: int = 2, properties: dict[str, str] | None = None) -> DataFrame:
    """Store de-duplicated reviews, then read back the low-score ones (filter in the database)."""
    write_jdbc(reviews, url, table, properties)
    return read_jdbc_ranges(
        spark, url, table, ["review_id", "order_id", "review_score", "review_creation_date"],
        f"review_score <= {int(max_score)}", "review_creation_date", "2000-01-01", "2030-01-01",
        properties=properties)
