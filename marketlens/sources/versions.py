"""A table stored as dated versions, with a clean-up of those past their retention.

A version is complete once written and never changes, so readers of an older one are not
disturbed by a newer one. Clean-up keeps the newest version, those being read and those young
enough. It only ever deletes folders that this object wrote itself.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import store


@dataclass(frozen=True)
class Version:
    number: int
    date: dt.date
    path: str


class VersionHistory:
    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.root = spark, store.new_run_dir(spark, job)
        self.versions: list[Version] = []
        self._written = 0
        self._staged: dict[str, set[int]] = {}

    def stage(self, rows: DataFrame, name: str, needed_by: set[int]) -> DataFrame:
        """Store work data that the versions numbered ``needed_by`` are made from."""
        path = f"{self.root}/staged-{name}"
        rows.write.mode("errorifexists").parquet(path)
        self._staged[path] = set(needed_by)
        return self.spark.read.schema(rows.schema).parquet(path)

    def add(self, rows: DataFrame, date: dt.date) -> Version:
        """Write ``rows`` as the next version."""
        version = Version(self._written + 1, date, f"{self.root}/version-{self._written + 1:06d}")
        rows.write.mode("errorifexists").parquet(version.path)
        self._written += 1
        self.versions.append(version)
        return version

    def read(self, version: Version) -> DataFrame:
        return self.spark.read.parquet(version.path)

    def clean_up(self, retention_days: int, as_of: dt.date | None = None, in_use: frozenset[int] = frozenset()) -> list[Version]:
        """Delete versions dated more than ``retention_days`` before ``as_of`` (default: the newest
        version's date), and staged data all of whose versions are written. Return the versions deleted."""
        if not self.versions:
            return []
        newest = max(self.versions, key=lambda v: v.number)
        oldest = (as_of or newest.date) - dt.timedelta(days=retention_days)
        gone = [v for v in self.versions if v != newest and v.number not in in_use and v.date < oldest]
        for path in [p for p, needed in self._staged.items() if max(needed, default=0) <= self._written]:
            self._delete(path)
            del self._staged[path]
        for version in gone:
            self._delete(version.path)
            self.versions.remove(version)
        return gone

    def _delete(self, path: str) -> None:
        jpath, fs = store._fs(self.spark, path)
        fs.delete(jpath, True)

    def listing(self) -> DataFrame:
        """One row (version, version_date, row_count, is_current) per stored version."""
        if not self.versions:
            return self.spark.createDataFrame([], "version int, version_date date, row_count long, is_current boolean")
        newest = max(v.number for v in self.versions)
        return reduce(DataFrame.unionByName, [self.read(v).agg(F.count("*").alias("row_count")).select(
            F.lit(v.number).alias("version"), F.lit(v.date).alias("version_date"), "row_count",
            F.lit(v.number == newest).alias("is_current")) for v in self.versions])
