"""Spark session settings and the shared work folder.

Jobs that materialise intermediate tables (batch rounds, resumable batch
outputs) write them under the folder the cluster names in
``spark.checkpoint.dir``, which must be storage every executor can reach.
"""

from __future__ import annotations

import hashlib
import math
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from the
# measured size of each side and splits skewed partitions (member 1, the
# kiosk and the most popular titles are hot keys); dates have no time zone.
SESSION_DEFAULTS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


# What a task is given of a shuffle or of a table's files.  Sorted and hashed, rows take up
# to thirty times as much memory as when they are compressed.
TASK_BYTES = 16 << 20
SCAN_SIZE = "spark.sql.files.maxPartitionBytes"
TASK_SIZE, FIRST_TASKS = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(master: str | None = None, app_name: str = "shelfwise",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def fit_tasks(spark: SparkSession, stored_bytes: int) -> None:
    """Let work on tables of ``stored_bytes`` be cut into more tasks, not larger ones.

    Adaptive execution joins small partitions of a shuffle up to a given size, but never
    cuts one that is grouped, so there must be enough of them.  Tasks that read files
    group rows before they send them on, so they are kept as small.  A size that the
    session has been given stays, and so does a greater number of partitions.
    """
    for size in (TASK_SIZE, SCAN_SIZE):
        if spark.conf.get(size, None) is None:
            spark.conf.set(size, TASK_BYTES)
    # A shuffle of the largest tables can take as much as all tables do on disk, and more.
    tasks = math.ceil(2 * stored_bytes / TASK_BYTES)
    if tasks > int(spark.conf.get(FIRST_TASKS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(FIRST_TASKS, tasks)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required: a job must not fall back to a
    folder that only one machine can see.  A single-machine (``local``)
    session without the setting gets a fresh folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        path = tempfile.mkdtemp(prefix="shelfwise-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_root(spark: SparkSession, job: str, snapshot: str) -> str:
    """Output folder of ``job`` run on ``snapshot``: stable across reruns, so
    a rerun finds the output (or the progress) of the earlier run."""
    digest = hashlib.sha1(snapshot.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_dir(spark)}/shelfwise/{job}/{digest}"
