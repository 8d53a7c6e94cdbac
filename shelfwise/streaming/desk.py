"""Counter requests of every kind, applied as they arrive.

Each micro-batch is replayed on the tables that the earlier ones left.  What a
batch adds and changes is published under its batch id; the tables at any time
are the stored ones plus these changes, so nothing large is rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans import replay
from shelfwise.schema import SCHEMAS
from shelfwise.sources.tables import Tables, load_tables
from shelfwise.streaming.feeds import (
    already_published, batch_version, publish_batch, read_all_batches, run_to_end, stream_table,
)

_SCHEMAS = {**SCHEMAS, "copy_status": "copy_id bigint, seq bigint, status string", "paid_fines": "fine_id bigint"}
OUTCOMES = "seq bigint, kind string, accepted boolean, reason string"


def current_tables(spark: SparkSession, source: str, out: str, before_batch: int | None = None) -> Tables:
    """The tables after every published batch, or after those before one."""
    def published(table: str) -> DataFrame:
        rows = read_all_batches(spark, out, f"changes/{table}", before_batch)
        return spark.createDataFrame([], _SCHEMAS[table]) if rows is None else rows

    lib = load_tables(spark, source)
    changes = replay.Changes(**{t: published(t) for t in replay.CHANGE_TABLES})
    return lib.replace(**replay.apply_changes(lib, changes))


def stream_desk_requests(spark: SparkSession, source: str, out: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """(seq, kind, accepted, reason) of all requests streamed so far.

    Batches must arrive in ``seq`` order.  Outcomes are published last, so a
    batch that was stopped is taken up again and gives the same rows.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        if already_published(spark, out, "outcomes", batch_id):
            return
        batch = batch.persist()
        result = replay.replay_requests(current_tables(spark, source, out, batch_id),
                                        f"{out}/work/{batch_version(batch_id)}", batch)
        for table in replay.CHANGE_TABLES:
            publish_batch(getattr(result.changes, table), out, f"changes/{table}", batch_id)
        publish_batch(result.outcomes, out, "outcomes", batch_id)
        batch.unpersist()

    requests = stream_table(spark, source, "desk_requests", max_files_per_trigger)
    run_to_end(requests.writeStream.foreachBatch(apply), f"{out}/_checkpoint")
    outcomes = read_all_batches(spark, out, "outcomes")
    return spark.createDataFrame([], OUTCOMES) if outcomes is None else outcomes
