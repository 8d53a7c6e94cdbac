"""Streaming sources and the micro-batch bookkeeping shared by the streams.

A table is streamed from its snapshot location: a folder of Parquet files is
streamed as it grows; a single ``<table>.parquet`` file is streamed from its
folder with a file-name filter.  Every stream keeps its progress in a
checkpoint folder, and each micro-batch publishes its results as a version
named after the batch id, so a batch replayed after a restart rewrites
nothing that was already published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.schema import SCHEMAS
from shelfwise.sources import store
from shelfwise.sources.tables import table_path


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """``name`` of the snapshot under ``root`` as an append-only stream."""
    path = table_path(root, name)
    fs_is_dir = _is_dir(spark, path)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs_is_dir:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def batch_version(batch_id: int) -> str:
    """Version name of a micro-batch's output; sorts in batch order."""
    return f"b-{batch_id:012d}"


def already_published(spark: SparkSession, root: str, table: str, batch_id: int) -> bool:
    return store.exists(spark, f"{root}/{table}/{store.MARKER}{batch_version(batch_id)}")


def publish_batch(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    """Publish ``df`` as the batch's version of ``table`` unless a run before
    a restart already did."""
    if not already_published(df.sparkSession, root, table, batch_id):
        store.publish(df, root, table, version=batch_version(batch_id))


def read_all_batches(spark: SparkSession, root: str, table: str,
                     before_batch: int | None = None, after: str | None = None) -> DataFrame | None:
    """Union of every published batch version of an append-only table, or of
    the versions of batches before one, later than version ``after``."""
    base = f"{root}/{table}"
    names = [n[len(store.MARKER):] for n in store.list_names(spark, base)
             if n.startswith(store.MARKER)]
    if before_batch is not None:
        names = [n for n in names if n < batch_version(before_batch)]
    if after is not None:
        names = [n for n in names if n > after]
    if not names:
        return None
    return spark.read.parquet(*[f"{base}/{n}" for n in sorted(names)])


def run_to_end(query_writer, checkpoint: str) -> None:
    """Consume everything available, then stop (restartable from ``checkpoint``)."""
    q = (query_writer.option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception():
        raise q.exception()
