"""Streams that keep circulation tables current as loans and returns arrive.

Each stream reads its tables as append-only feeds in any order and any
micro-batch sizes.  Repeated rows are dropped, and returns meet their loans, in
state that is partitioned by key and kept in the query's checkpoint, so no event
is lost or counted twice across restarts.  The monthly counts are
published anew in every micro-batch; what follows from single events (changes
of a copy's open loans, fines) is appended per batch.
"""

from __future__ import annotations

import functools
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import DAILY_RATE, fee, month_start
from shelfwise.operators.ids import dense_ids
from shelfwise.schema import AVAILABLE, ON_LOAN
from shelfwise.sources import store
from shelfwise.sources.tables import read_table, table_path
from shelfwise.streaming.feeds import (
    batch_version, publish_batch, read_all_batches, run_to_end, stream_table,
)
from shelfwise.streaming.late_returns import late_returns
from shelfwise.streaming.open_loans import open_loan_changes


def _latest_or(spark: SparkSession, root: str, table: str, schema: str,
               before_batch: int | None = None) -> DataFrame:
    """Newest version of a table, or of what batches before one have published."""
    before = None if before_batch is None else batch_version(before_batch)
    path = store.current_path(spark, root, table, before)
    return spark.read.parquet(path) if path else spark.createDataFrame([], schema)


# -- monthly loan counts ---------------------------------------------------------

MONTHLY_SCHEMA = "month date, loans bigint"


def stream_loans_per_month(spark: SparkSession, source: str, out: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep (month, loans) current while loans stream in, in any order.

    The streaming aggregate emits the new count of every month a batch
    touched; the monthly table is the previous one with those months
    replaced.  A loan entered years late updates its own month.
    """
    loans = stream_table(spark, source, "loans", max_files_per_trigger)
    counts = (loans.select("loan_id", "loan_date").dropDuplicates(["loan_id"])
              .groupBy(month_start("loan_date").alias("month"))
              .agg(F.count(F.lit(1)).alias("loans")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        prev = _latest_or(spark, out, "monthly", MONTHLY_SCHEMA)
        merged = prev.join(batch.select("month"), "month", "left_anti").unionByName(batch)
        publish_batch(merged.coalesce(1), out, "monthly", batch_id)
        batch.unpersist()

    run_to_end(counts.writeStream.outputMode("update").foreachBatch(merge), f"{out}/_checkpoint")
    return _latest_or(spark, out, "monthly", MONTHLY_SCHEMA)


# -- copy status -------------------------------------------------------------------

# After so many micro-batches their changes are added up, so that readers open few files.
BATCHES_PER_TOTAL = 64


def stream_copy_status(spark: SparkSession, source: str, out: str,
                       max_files_per_trigger: int | None = None,
                       batches_per_total: int = BATCHES_PER_TOTAL) -> DataFrame:
    """Keep each lent copy's status current from the loan and return feeds.

    A loan adds one to its copy's open loans and its return takes one off again
    (see ``streaming.open_loans``).  Each batch appends the change of every copy
    it touched.  The result is the status of every copy named by a loan.
    """
    changes = open_loan_changes(stream_table(spark, source, "loans", max_files_per_trigger),
                                stream_table(spark, source, "loan_returns", max_files_per_trigger))

    def append(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch.groupBy("copy_id").agg(F.sum("change").alias("change")), out, "copy_changes", batch_id)
        if batch_id % batches_per_total == batches_per_total - 1:
            publish_batch(_copy_balance(spark, out, batch_id), out, "copy_totals", batch_id)

    run_to_end(changes.writeStream.outputMode("append").foreachBatch(append), f"{out}/_copies_checkpoint")
    return current_copy_status(spark, out)


def _copy_balance(spark: SparkSession, out: str, until_batch: int | None = None) -> DataFrame:
    """(copy_id, change): open loans of each copy the stream touched, from the newest
    total and the changes since."""
    before = None if until_batch is None else until_batch + 1
    total = store.current_path(spark, out, "copy_totals", None if before is None else batch_version(before))
    since = read_all_batches(spark, out, "copy_changes", before, after=total and total.rpartition("/")[2])
    parts = [p for p in (total and spark.read.parquet(total), since) if p is not None]
    if not parts:
        return spark.createDataFrame([], "copy_id bigint, change bigint")
    return functools.reduce(DataFrame.unionByName, parts).groupBy("copy_id").agg(F.sum("change").alias("change"))


def current_copy_status(spark: SparkSession, out: str) -> DataFrame:
    """(copy_id, status) of each copy the stream touched: on loan while it has open loans."""
    return _copy_balance(spark, out).select(
        "copy_id", F.when(F.col("change") > 0, F.lit(ON_LOAN)).otherwise(F.lit(AVAILABLE)).alias("status"))


def current_copies(spark: SparkSession, copies: DataFrame, out: str) -> DataFrame:
    """The starting copies table with every streamed status change applied."""
    status = current_copy_status(spark, out).withColumnRenamed("status", "_new")
    return (copies.join(status, "copy_id", "left")
            .select(*[F.coalesce("_new", "status").alias("status") if c == "status" else F.col(c)
                      for c in copies.columns]))


# -- late fines ---------------------------------------------------------------------

COUNTER_SCHEMA = "last_fine_id bigint"


def stream_late_fines(spark: SparkSession, source: str, out: str,
                      daily_rate: Decimal = DAILY_RATE,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Raise an unpaid fine for every late return as returns stream in.

    Loans and returns meet in the stream's state, whichever comes first (see
    ``streaming.late_returns``), so a return that is ahead of its loan is fined
    once the loan arrives.  Each return_id is fined at most once.  Fine ids
    continue after the greatest stored fine_id.
    """
    late = late_returns(stream_table(spark, source, "loans", max_files_per_trigger),
                        stream_table(spark, source, "loan_returns", max_files_per_trigger))
    first_fine = _max_fine_id(spark, source)

    def fine(batch: DataFrame, batch_id: int) -> None:
        # Numbering reads the batch more than once.
        batch = batch.persist()
        counter = _latest_or(spark, out, "fine_counter", COUNTER_SCHEMA, batch_id).first()
        start = counter["last_fine_id"] if counter else first_fine
        fines = dense_ids(batch, "return_id", "fine_id", start).select(
            "fine_id", "return_id", "loan_id", "days_late",
            fee(F.col("days_late"), daily_rate).alias("amount"), F.lit(False).alias("paid"))
        publish_batch(fines, out, "fines", batch_id)
        last = store.read_published(spark, out, "fines").agg(F.max("fine_id")).first()[0]
        publish_batch(spark.createDataFrame([(last if last is not None else start,)],
                                            COUNTER_SCHEMA), out, "fine_counter", batch_id)
        batch.unpersist()

    run_to_end(late.writeStream.outputMode("append").foreachBatch(fine), f"{out}/_checkpoint")
    raised = read_all_batches(spark, out, "fines")
    if raised is None:
        return spark.createDataFrame([], "return_id bigint, loan_id bigint, days_late int, "
                                         "amount decimal(10,2)")
    return raised.select("return_id", "loan_id", "days_late", "amount")


def _max_fine_id(spark: SparkSession, source: str) -> int:
    if not store.exists(spark, table_path(source, "fines")):
        return 0
    value = read_table(spark, source, "fines").agg(F.max("fine_id")).first()[0]
    return int(value) if value is not None else 0
