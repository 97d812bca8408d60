"""Where jobs keep their tables, and how they replace them safely.

Every job writes under the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session, never a machine-local default). Each run takes a fresh
sub-folder, so no job overwrites a path it is still reading. Merges are staged as
Parquet in that folder before a dynamic partition overwrite, which also cuts lineage so
a lost executor does not force recomputation from the raw scans. Small tables are kept
as numbered versions (``batch-NNNNNNNNN`` folders); readers take the latest committed one.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import ORD

_WORK_SUBDIR = "marketlens"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; an error when none is configured."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run of ``job`` (created by the first write)."""
    return f"{shared_root(spark)}/{_WORK_SUBDIR}/{job}-{uuid.uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared folder and continue from the files.

    This cuts lineage (a lost executor re-reads files instead of recomputing joins), and
    later readers get column pruning and filter push-down on the staged data.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/{_WORK_SUBDIR}/stage/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def try_read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        df = reader.parquet(path)
        if schema is None:
            df.schema  # resolves the file listing
        return df
    except AnalysisException:
        return None


def utc_now_literal(now: _dt.datetime | None = None):
    """A zone-less UTC timestamp literal for load stamps (the clock is injectable)."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return F.to_timestamp_ntz(F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")))


def partition_values(df: DataFrame, col: str) -> list:
    """Distinct values of a partition column (bounded by the table's partition count)."""
    return [r[0] for r in df.select(col).distinct().collect()]


ORDER_BUCKET = "order_bucket"


def hash_bucket(key: Column, buckets: int) -> Column:
    """A stable hash bucket of a key, in [0, buckets): the partition value of bucketed tables."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def write_by_order_bucket(rows: DataFrame, path: str, buckets: int) -> DataFrame:
    """Store ``rows`` partitioned by the hash bucket of their order_id; return the stored table.

    A reader that needs a few orders then lists and reads only their buckets (see
    ``rows_for_orders``). Rows are range-partitioned on (bucket, order_id, file position)
    before the write, so each task writes a contiguous run of buckets (files grow with
    tasks plus buckets, not their product), and an order or a run of copies holding a
    large share of all rows is still cut across several tasks.
    """
    keyed = rows.withColumn(ORDER_BUCKET, hash_bucket(F.col("order_id"), buckets))
    keys = [ORDER_BUCKET, "order_id"] + ([ORD] if ORD in rows.columns else [])
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (keyed.repartitionByRange(n, *keys).drop(ORD)
     .write.mode("errorifexists").partitionBy(ORDER_BUCKET).parquet(path))
    return rows.sparkSession.read.parquet(path)


def rows_for_orders(table: DataFrame, orders: DataFrame, buckets: int | None = None) -> DataFrame:
    """Rows of ``table`` whose order_id appears in ``orders``.

    For a table stored by ``write_by_order_bucket`` with ``buckets`` buckets, only the
    buckets of the wanted orders are read: their numbers (at most ``buckets`` of them)
    prune the partitions at file listing. The semi-join then keeps the wanted orders, so
    the rows of other orders are never shuffled or aggregated.
    """
    ids = orders.select("order_id")
    if buckets is not None and ORDER_BUCKET in table.columns:
        wanted = partition_values(ids.select(hash_bucket(F.col("order_id"), buckets).alias(ORDER_BUCKET)),
                                  ORDER_BUCKET)
        table = table.where(F.col(ORDER_BUCKET).isin(wanted)).drop(ORDER_BUCKET)
    return table.join(ids, "order_id", "left_semi")


def fold_appended(spark: SparkSession, path: str, partition_col: str, keys: list[str],
                  earliest: str | None = None) -> None:
    """Rewrite an append-only partitioned table as one row per key (with the least value of
    ``earliest`` when given), one set of files per partition.

    The folded rows are staged first, so no partition is overwritten from its own files,
    then range-partitioned on (partition, keys): every task writes a contiguous run of
    partitions, and a large partition is split across tasks. Run it while nothing
    appends to the table.
    """
    table = try_read_parquet(spark, path)
    if table is None:
        return
    group = list(dict.fromkeys([partition_col, *keys]))
    folded = (table.groupBy(*group).agg(F.min(earliest).alias(earliest)) if earliest
              else table.select(*group).distinct())
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (stage(folded).repartitionByRange(n, *group)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def upsert_partitions(spark: SparkSession, path: str, new: DataFrame, keys: list[str],
                      partition_col: str, schema=None) -> None:
    """Upsert ``new`` into the partitioned Parquet table at ``path`` by ``keys``.

    Only partitions that receive new rows are read (pruned by a literal list of their
    values) and rewritten (dynamic partition overwrite), so the cost follows the size of
    the update, not of the table. The partition column must be a function of the key,
    so a key never moves between partitions.
    """
    old = try_read_parquet(spark, path, schema)
    if old is None:
        new.write.mode("append").partitionBy(partition_col).parquet(path)
        return
    touched = partition_values(new, partition_col)
    old_touched = old.where(F.col(partition_col).isin(touched))
    kept = old_touched.join(new.select(*keys).distinct(), keys, "left_anti")
    _replace_logged(kept.unionByName(new.select(*old.columns)), path, partition_col)


def replace_partitions(spark: SparkSession, path: str, rows: DataFrame, partition_col: str,
                       replaced: list, key: str) -> None:
    """Make partitions ``replaced`` of the table hold exactly ``rows``.

    ``rows`` must hold only rows of those partitions. A partition left with no rows gets
    one placeholder row whose ``key`` is NULL, so the overwrite still clears it; readers
    drop rows with a NULL key.
    """
    staged = stage(rows)
    present = set(partition_values(staged, partition_col))
    empty = [v for v in replaced if v not in present]
    out = staged
    if empty:
        part_type = staged.schema[partition_col].dataType
        holders = spark.createDataFrame([(v,) for v in empty], f"{partition_col} {part_type.simpleString()}")
        out = staged.unionByName(holders, allowMissingColumns=True)
    _replace_logged(out, path, partition_col)


def _replace_logged(rows: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite the partitions of ``rows``, from a copy that outlives a crash.

    Spark deletes old partitions before it moves the new ones in. The new ones are
    therefore complete in ``<path>_replacements`` first, and ``finish_replacement``
    repeats an overwrite that was not marked as done.
    """
    write_next_batch(rows, f"{path}_replacements")
    finish_replacement(rows.sparkSession, path, partition_col)


def finish_replacement(spark: SparkSession, path: str, partition_col: str) -> None:
    """Carry out the last logged overwrite of the table at ``path`` if a crash cut it off.

    The table's only writer calls this before it reads the table.
    """
    log = f"{path}_replacements"
    ids = committed_batches(spark, log)
    if not ids:
        return
    done, fs = _fs(spark, f"{batch_dir(log, ids[-1])}.done")
    if not fs.exists(done):
        _overwrite_partitions(spark.read.parquet(batch_dir(log, ids[-1])), path, partition_col)
        fs.create(done).close()


def _overwrite_partitions(rows: DataFrame, path: str, partition_col: str) -> None:
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids of ``root/batch-NNNNNNNNN`` folders whose write committed (_SUCCESS)."""
    jpath, fs = _fs(spark, f"{root}/batch-*/_SUCCESS")
    found = fs.globStatus(jpath) or []
    ids = []
    for st in found:
        name = st.getPath().getParent().getName()
        ids.append(int(name.split("-", 1)[1]))
    return sorted(ids)


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch-{batch_id:09d}"


def next_batch(spark: SparkSession, root: str) -> int:
    """A number above those of all batch folders under ``root``, also of ones a crash left unfinished."""
    jpath, fs = _fs(spark, f"{root}/batch-?????????")
    return max((int(st.getPath().getName().split("-", 1)[1]) for st in fs.globStatus(jpath) or []), default=0) + 1


def commit_batch(spark: SparkSession, root: str, batch_id: int) -> None:
    """Mark a batch folder that several writes filled as complete."""
    done, fs = _fs(spark, f"{batch_dir(root, batch_id)}/_SUCCESS")
    fs.create(done).close()


def write_next_batch(df: DataFrame, root: str, partition_by: str | None = None) -> int:
    """Write ``df`` as the next numbered version under ``root``; earlier versions stay."""
    next_id = next_batch(df.sparkSession, root)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(batch_dir(root, next_id))
    return next_id


def latest_batch(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The newest committed snapshot under ``root``, or None."""
    ids = committed_batches(spark, root)
    if not ids:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(batch_dir(root, ids[-1]))


def all_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """Every committed batch folder under ``root`` (an empty frame when none)."""
    ids = committed_batches(spark, root)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[batch_dir(root, i) for i in ids])
