"""Versioned table output.

Parquet folders cannot be updated in place, and overwriting a folder that a
plan is still reading fails.  Each job therefore writes every result into a
new version folder and, once the data is fully written, publishes it by
creating an empty marker file named after the version.  Readers take the
newest published version.  A rerun writes and publishes a newer version,
which replaces the earlier output for every reader without deleting any
path; a version without a marker was never published and is ignored.

Layout under a job's output root::

    <root>/<table>/v-<version>/part-*.parquet
    <root>/<table>/_PUBLISHED.v-<version>
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_PUBLISHED."


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Name, size and time of change of every file below ``path``."""
    fs, p = _fs(spark, path)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath().toUri().getPath()} {f.getLen()} {f.getModificationTime()}")
    return sorted(found)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files below ``path``; 0 if there is no such path."""
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength() if fs.exists(p) else 0


def new_version() -> str:
    """A version name that sorts after every earlier one."""
    return f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"


def current_path(spark: SparkSession, root: str, table: str, before: str | None = None) -> str | None:
    """Folder of the newest published version of ``table`` under ``root``, or
    of the newest one older than version ``before``."""
    base = f"{root.rstrip('/')}/{table}"
    published = sorted(n[len(MARKER):] for n in list_names(spark, base) if n.startswith(MARKER))
    if before:
        published = [name for name in published if name < before]
    return f"{base}/{published[-1]}" if published else None


def publish(df: DataFrame, root: str, table: str, partition_by: list[str] | None = None,
            version: str | None = None) -> str:
    """Write ``df`` as a new version of ``table`` and publish it."""
    spark = df.sparkSession
    version = version or new_version()
    base = f"{root.rstrip('/')}/{table}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{base}/{version}")
    mark_published(spark, root, table, version)
    return f"{base}/{version}"


def mark_published(spark: SparkSession, root: str, table: str, version: str) -> None:
    """Let readers see a version that is fully written."""
    touch(spark, f"{root.rstrip('/')}/{table}/{MARKER}{version}")


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    path = current_path(spark, root, table)
    if path is None:
        raise FileNotFoundError(f"{root}/{table} has no published version")
    return spark.read.parquet(path)


def is_published(spark: SparkSession, root: str, table: str) -> bool:
    return current_path(spark, root, table) is not None
