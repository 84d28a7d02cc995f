"""Versioned table sets: write to a new location, then switch to it when complete.

Parquet has no transactions, so a job that writes several tables (a warehouse
refresh, a source load) writes them all into a fresh version directory under a
root and marks the version committed only after every write succeeded. Readers
always use the newest committed version, so a stopped or failed run is never
seen, and a rerun simply writes another version. Nothing is ever deleted:
replacing a copy means committing a newer version.

Layout::

    <root>/v<nanos>-<nonce>/<table>/part-*.parquet
    <root>/v<nanos>-<nonce>/_COMMITTED
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

_MARKER = "_COMMITTED"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


_last_stamp = 0


def new_version(root: str) -> str:
    """Path of a fresh version directory under ``root``, named after every earlier one.

    Names are nanosecond stamps, strictly increasing within a process, so the
    newest committed version is always the last one in name order.
    """
    global _last_stamp
    _last_stamp = max(time.time_ns(), _last_stamp + 1)
    return f"{root.rstrip('/')}/v{_last_stamp:020d}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, version_dir: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write one table into a version directory; refuses to overwrite anything."""
    path = f"{version_dir}/{name}"
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def commit(spark: SparkSession, version_dir: str) -> str:
    """Mark a version complete; from now on readers see it."""
    fs, _ = _hadoop_fs(spark, version_dir)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{version_dir}/{_MARKER}")
    fs.create(marker, False).close()
    return version_dir


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version directories under ``root``, oldest first."""
    fs, hroot = _hadoop_fs(spark, root)
    if not fs.exists(hroot):
        return []
    out = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v"):
            if fs.exists(status.getPath().suffix(f"/{_MARKER}")):
                out.append(f"{root.rstrip('/')}/{name}")
    return sorted(out)


def current_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def version_contents(spark: SparkSession, root: str) -> list[tuple[str, set[str]]]:
    """Committed versions under ``root``, oldest first, with the names of the tables in each."""
    found = []
    for version in committed_versions(spark, root):
        fs, path = _hadoop_fs(spark, version)
        found.append((version, {s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()}))
    return found


def partition_values(spark: SparkSession, path: str, column: str, missing: str) -> list[str]:
    """Values of the partition ``column`` in the table at ``path``, with ``missing`` for NULL."""
    fs, folder = _hadoop_fs(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    values = [name.partition("=")[2] for name in names if name.startswith(f"{column}=")]
    return [missing if value == "__HIVE_DEFAULT_PARTITION__" else value for value in values]


def read_current(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read table ``name`` from the newest committed version under ``root`` that holds it."""
    for version in reversed(committed_versions(spark, root)):
        fs, path = _hadoop_fs(spark, f"{version}/{name}")
        if fs.exists(path):
            reader = spark.read if schema is None else spark.read.schema(schema)
            return reader.parquet(f"{version}/{name}")
    raise FileNotFoundError(f"no committed version of {name} under {root}")


@contextmanager
def _open_partitions(spark: SparkSession) -> Iterator[None]:
    """Let a task keep a file open for each partition value, up to a bound, instead of sorting its rows by them."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    if int(before) == 0:
        spark.conf.set(name, 64)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_version(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                  partition_by: dict[str, list[str]] | None = None,
                  check: Callable[[str], None] | None = None) -> str:
    """Write a whole set of tables as one new version and commit it.

    The tables are written by concurrent Spark jobs (one per table, submitted
    from separate threads), and the version is committed only after all of
    them succeeded. ``check`` gets the version's folder before that; if it raises,
    the version is never seen.
    """
    version = new_version(root)
    with _open_partitions(spark), ThreadPoolExecutor(max_workers=max(1, min(len(tables), 8))) as pool:
        futures = [pool.submit(write_table, df, version, name, (partition_by or {}).get(name))
                   for name, df in tables.items()]
        for future in futures:
            future.result()
    if check:
        check(version)
    return commit(spark, version)


# Micro-batch outputs: one directory per batch id, committed once. A replayed
# batch (after a restart) finds its committed directory and is skipped, so a
# sink written this way is exactly-once without deleting anything.


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/b{batch_id:012d}-{uuid.uuid4().hex[:8]}"


def committed_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """Committed batch directories under ``root`` by batch id."""
    fs, hroot = _hadoop_fs(spark, root)
    if not fs.exists(hroot):
        return {}
    out: dict[int, str] = {}
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("b") and fs.exists(status.getPath().suffix(f"/{_MARKER}")):
            out[int(name[1:13])] = f"{root.rstrip('/')}/{name}"
    return out


def write_batch(spark: SparkSession, root: str, batch_id: int, tables: dict[str, DataFrame]) -> str | None:
    """Write one micro-batch's tables and commit them, unless that batch is already committed."""
    if batch_id in committed_batches(spark, root):
        return None
    target = batch_dir(root, batch_id)
    for name, df in tables.items():
        write_table(df.withColumn("_batch", F.lit(batch_id).cast("long")), target, name)
    return commit(spark, target)


def read_batches(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """Table ``name`` over all committed batches, in one scan, with its ``_batch`` column."""
    full = StructType([*schema.fields, StructField("_batch", LongType(), True)])
    paths = [f"{d}/{name}" for _, d in sorted(committed_batches(spark, root).items())]
    if not paths:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(*paths)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
