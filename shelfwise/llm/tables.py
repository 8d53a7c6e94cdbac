"""Intermediate tables of the text jobs, kept on storage every executor reaches."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_dir


def work_path(spark: SparkSession, name: str) -> str:
    """A new folder for one intermediate result."""
    return f"{checkpoint_dir(spark)}/shelfwise/text/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps (and steps that
    are repeated after an executor is lost) start from the written rows."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_place(docs: DataFrame) -> Column:
    """A number of its own for each row of ``docs``, the same at every read.

    It follows from how Spark cuts the stored files into tasks.  By default that
    depends on the cores the cluster has at the time, so rows would change their
    numbers when executors come or go.  The session keeps the present cut.
    """
    spark, least_tasks = docs.sparkSession, "spark.sql.files.minPartitionNum"
    if not spark.conf.get(least_tasks, None):
        spark.conf.set(least_tasks, spark.sparkContext.defaultParallelism)
    return F.monotonically_increasing_id()


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
