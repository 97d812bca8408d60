"""Intermediate tables of one run, written as Parquet to the cluster's shared folder.

A written table cuts the lineage: a lost executor re-reads files instead of repeating the
work before them. A run removes only tables it wrote itself and no longer reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import new_run_dir


BROADCAST_BYTES = 16 << 20  # compressed


class Workspace:
    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_run_dir(spark, job)
        self._paths: dict[int, str] = {}
        self._kept: list[DataFrame] = []  # so that no two tables share an id()

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and continue from the files."""
        path = f"{self.root}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(stored)] = path
        self._kept.append(stored)
        return stored

    def _file(self, stored: DataFrame):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._paths[id(stored)])
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def broadcast(self, stored: DataFrame) -> DataFrame:
        """Ask for a broadcast of a table that ``keep`` wrote if its files are small enough.

        A larger one is left to the planner, which shuffles both sides.
        """
        system, path = self._file(stored)
        return F.broadcast(stored) if system.getContentSummary(path).getLength() <= BROADCAST_BYTES else stored

    def drop(self, stored: DataFrame) -> None:
        """Remove a table that ``keep`` of this run wrote; nothing may still read it."""
        system, path = self._file(stored)
        system.delete(path, True)
        del self._paths[id(stored)]


def parts(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def content_key(column: Column) -> list[Column]:
    """Two independent 64-bit hashes: equal values meet, different ones practically never do."""
    return [F.xxhash64(column), F.xxhash64(F.lit(7), column)]
