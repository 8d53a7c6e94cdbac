"""Runnable jobs: each takes a session and a snapshot folder and returns the
job's result as a DataFrame.

A snapshot folder holds one ``<table>.parquet`` per table (see
``shelfwise.schema``).  Jobs that also write tables (batches, ingest, export,
streams) put their output under the session's ``spark.checkpoint.dir`` in a
folder named after the job and the snapshot, so a rerun finds and replaces or
resumes its own earlier output.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.lookups import register_lookups, register_tables
from shelfwise.plans import (
    approx, chain, circulation, collection, desk, duplicates, exports, ingest, members, notices,
    quality, replay, reports, suggestions,
)
from shelfwise.schema import ALL_TABLES, MODEL_TABLES
from shelfwise.session import job_root
from shelfwise.sources import store
from shelfwise.sources.tables import load_tables, table_path
from shelfwise.streaming import circulation as streams
from shelfwise.streaming import desk as desk_stream

Job = Callable[[SparkSession, str], DataFrame]


def on_snapshot(plan: Callable[..., DataFrame]) -> Job:
    """The job that runs ``plan`` on the tables of a snapshot folder."""
    @functools.wraps(plan)
    def job(spark: SparkSession, path: str) -> DataFrame:
        return plan(load_tables(spark, path))
    return job


# -- reports -----------------------------------------------------------------

book_catalog = on_snapshot(reports.book_catalog)
books_with_authors = on_snapshot(reports.books_with_authors)
available_copies = on_snapshot(reports.available_copies)
return_history = on_snapshot(reports.return_history)
fine_ledger = on_snapshot(reports.fine_ledger)
most_borrowed_titles = on_snapshot(reports.most_borrowed_titles)
unpaid_fines = on_snapshot(reports.unpaid_fines)
titles_per_author = on_snapshot(reports.titles_per_author)
never_borrowed_copies = on_snapshot(reports.never_borrowed_copies)
employee_loans_latest_month = on_snapshot(reports.employee_loans_latest_month)


# -- members -----------------------------------------------------------------

member_loan_counts = on_snapshot(members.member_loan_counts)
total_fines = on_snapshot(members.total_fines)
members_owing = on_snapshot(members.members_owing)
open_loan_counts = on_snapshot(members.open_loan_counts)
eligible_members = on_snapshot(members.eligible_members)
member_debt = on_snapshot(members.member_debt)
member_accounts = on_snapshot(members.member_accounts)
other_members = on_snapshot(members.other_members)
member_activity = on_snapshot(members.member_activity)
top_borrowers = on_snapshot(members.top_borrowers)


def request_member_check(spark: SparkSession, path: str) -> DataFrame:
    """(seq, member_id, loan_count, has_unpaid_fines) for each checkout and
    reservation request, as the tables stand before any of them."""
    lib = load_tables(spark, path)
    register_tables(lib)
    register_lookups(spark, lib)
    return spark.sql("""
        SELECT seq, member_id, member_loans(member_id) AS loan_count, owes_fines(member_id) AS has_unpaid_fines
        FROM desk_requests WHERE kind IN ('checkout', 'reserve')""")


# -- circulation ---------------------------------------------------------------

loans_per_month = on_snapshot(circulation.loans_per_month)
loans_per_employee_month = on_snapshot(circulation.loans_per_employee_month)
category_circulation = on_snapshot(circulation.category_circulation)
author_circulation = on_snapshot(circulation.author_circulation)
title_availability = on_snapshot(circulation.title_availability)
copy_utilisation = on_snapshot(circulation.copy_utilisation)
return_channel_by_month = on_snapshot(circulation.return_channel_by_month)
late_return_rate_by_month = on_snapshot(circulation.late_return_rate_by_month)
loan_length_by_category = on_snapshot(circulation.loan_length_by_category)
desk_load_by_day = on_snapshot(circulation.desk_load_by_day)
overdue_open_loans = on_snapshot(circulation.overdue_open_loans)
double_lent_copies = on_snapshot(circulation.double_lent_copies)
books_without_copies = on_snapshot(circulation.books_without_copies)
derive_copy_status = on_snapshot(circulation.derive_copy_status)
copy_status_drift = on_snapshot(circulation.copy_status_drift)
fines_per_loan = on_snapshot(circulation.fines_per_loan)
assess_late_fines = on_snapshot(circulation.assess_late_fines)
fine_discrepancies = on_snapshot(circulation.fine_discrepancies)
request_copy_lookup = on_snapshot(circulation.request_copy_lookup)
first_available_copy = on_snapshot(circulation.first_available_copy)
latest_loan = on_snapshot(circulation.latest_loan)
latest_fine = on_snapshot(circulation.latest_fine)
branch_circulation = on_snapshot(circulation.branch_circulation)
fines_by_month = on_snapshot(circulation.fines_by_month)
member_retention = on_snapshot(circulation.member_retention)
overdue_notices = on_snapshot(notices.overdue_notices)
member_reservation_queue = on_snapshot(notices.member_reservation_queue)
infer_missing_returns = on_snapshot(collection.infer_missing_returns)
daily_loans_out = on_snapshot(collection.daily_loans_out)
stock_age_profile = on_snapshot(collection.stock_age_profile)
titles_sold_out = on_snapshot(collection.titles_sold_out)
group_editions = on_snapshot(duplicates.group_editions)
borrowed_together = on_snapshot(suggestions.borrowed_together)


# -- approximate analytics -------------------------------------------------------

approx_distinct_borrowers_per_title = on_snapshot(approx.approx_distinct_borrowers_per_title)
approx_distinct_members_per_month = on_snapshot(approx.approx_distinct_members_per_month)
loan_duration_quantiles = on_snapshot(approx.loan_duration_quantiles)
approx_top_titles = on_snapshot(approx.approx_top_titles)


# -- data quality ------------------------------------------------------------------

table_counts = on_snapshot(quality.table_counts)
check_primary_keys = on_snapshot(quality.check_primary_keys)
check_unique = on_snapshot(quality.check_unique)
check_foreign_keys = on_snapshot(quality.check_foreign_keys)
check_not_null = on_snapshot(quality.check_not_null)
check_rules = on_snapshot(quality.check_rules)
check_lengths = on_snapshot(quality.check_lengths)
duplicate_rows = on_snapshot(quality.duplicate_rows)


def run_root(spark: SparkSession, job: str, path: str) -> str:
    """Output folder of ``job`` for the present files of the snapshot's tables: a
    rerun on the same files finds its output, and files that were added or replaced
    start a run of their own.  Other files in the folder do not matter."""
    tables = (table_path(path, t) for t in ALL_TABLES)
    files = "\n".join(f for t in tables if store.exists(spark, t) for f in store.list_files(spark, t))
    return f"{job_root(spark, job, path)}/{hashlib.sha1(files.encode('utf-8')).hexdigest()[:16]}"


# -- counter request batches -------------------------------------------------------

def run_batch(spark: SparkSession, path: str, job: str, batch, answer: str = "outcomes") -> DataFrame:
    """Run ``batch`` on the snapshot once and publish what it changes.

    New rows are published as ``new_<table>`` and whole new tables under
    their own name; the outcomes are published last, as table ``answer``, and
    mark the batch as done, so a rerun after a stop recomputes the same
    numbering and a rerun after completion returns the published outcomes
    without applying the batch again.
    """
    root = run_root(spark, job, path)
    if not store.is_published(spark, root, answer):
        result = batch(load_tables(spark, path))
        for table, rows in result.appended.items():
            store.publish(rows, root, f"new_{table}")
        for table, rows in result.replaced.items():
            if table != answer:
                store.publish(rows, root, table)
        store.publish(result.outcomes, root, answer)
    return store.read_published(spark, root, answer)


def checkout_batch(spark: SparkSession, path: str) -> DataFrame:
    return run_batch(spark, path, "checkout_batch", desk.checkout_batch)


def reservation_batch(spark: SparkSession, path: str) -> DataFrame:
    return run_batch(spark, path, "reservation_batch", desk.reservation_batch)


def return_batch(spark: SparkSession, path: str) -> DataFrame:
    return run_batch(spark, path, "return_batch", desk.return_batch)


def payment_batch(spark: SparkSession, path: str) -> DataFrame:
    """The outcome of payments is the fines table itself."""
    return run_batch(spark, path, "payment_batch", desk.payment_batch, answer="fines")


def _chained_changes(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Apply the requests that no earlier run has applied, in four batches; the rows
    that now differ from the snapshot."""
    root, lib = job_root(spark, "desk_batch_chain", path), load_tables(spark, path)
    version = store.new_version()
    if chain.run_batches(lib, chain.changes_of(lib, store.current_path(spark, root, "state")), f"{root}/state/{version}"):
        store.mark_published(spark, root, "state", version)
    return chain.changes_of(lib, store.current_path(spark, root, "state"))


def desk_batch_chain(spark: SparkSession, path: str) -> DataFrame:
    """Apply all requests in four batches and report every member's account afterwards."""
    return chain.accounts(chain.standing_tables(load_tables(spark, path), _chained_changes(spark, path)))


def export_changes(spark: SparkSession, path: str) -> DataFrame:
    """Publish the rows that the chained batches added or changed, whole, one output per
    table, and list them."""
    lib, root = load_tables(spark, path), job_root(spark, "export_changes", path)
    changes = _chained_changes(spark, path)
    before = {t: changes[t].limit(0) if t == "reservations" else lib[t] for t in changes if t != "outcomes"}
    return chain.change_list({
        t: spark.read.parquet(store.publish(chain.differing_rows(rows, changes[t], chain.KEYS[t]), root, t))
        for t, rows in before.items()})


# -- rebuilt tables, exports and scheduled runs ---------------------------------

def rebuild_copy_status(spark: SparkSession, path: str) -> DataFrame:
    """Publish the copies table with statuses rebuilt from the loans."""
    root = job_root(spark, "rebuild_copy_status", path)
    store.publish(exports.rebuild_copy_status(load_tables(spark, path)), root, "copies")
    return store.read_published(spark, root, "copies")


def anonymise_loan_history(spark: SparkSession, path: str) -> DataFrame:
    """Publish the loans table without the members of settled loans."""
    root = job_root(spark, "anonymise_loan_history", path)
    store.publish(exports.anonymised_loans(load_tables(spark, path)), root, "loans")
    return store.read_published(spark, root, "loans")


def merge_member_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Publish members, loans and counter requests with accounts of the same email
    merged, and tell where each account went."""
    root, lib = job_root(spark, "merge_member_accounts", path), load_tables(spark, path)
    merged = spark.read.parquet(store.publish(duplicates.surviving_accounts(lib["members"]), root, "merged"))
    for table, rows in duplicates.merged_tables(lib, merged).items():
        store.publish(rows, root, table)
    return duplicates.merge_report(lib, merged)


def export_loan_facts(spark: SparkSession, path: str) -> DataFrame:
    """Publish one row per loan, partitioned by year and month of loan date."""
    root = job_root(spark, "export_loan_facts", path)
    facts = (exports.loan_facts(load_tables(spark, path))
             .withColumn("year", F.year("loan_date")).withColumn("month", F.month("loan_date")))
    store.publish(facts.hint("rebalance", "year", "month"), root, "loan_facts",
                  partition_by=["year", "month"])
    return store.read_published(spark, root, "loan_facts").select(*exports.LOAN_FACT_COLUMNS)


def nightly_reports(spark: SparkSession, path: str) -> DataFrame:
    """Run the ten circulation reports on one snapshot, publish each one,
    and return (report, rows)."""
    root = job_root(spark, "nightly_reports", path)
    lib = load_tables(spark, path)
    counts = []
    for name, report in reports.REPORTS.items():
        written = store.publish(report(lib), root, name)
        counts.append((name, spark.read.parquet(written).count()))
    return spark.createDataFrame(counts, "report string, rows bigint")


def ingest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Publish clean tables and quarantined rows; return per-table counts.

    Each table is checked once; its clean rows, quarantined rows and counts
    are read from the checked table.
    """
    root = run_root(spark, "ingest_snapshot", path)
    lib, checked = load_tables(spark, path), {}
    for table in MODEL_TABLES:
        rows = spark.read.parquet(store.publish(ingest.checked_rows(lib, table), root, f"checked/{table}"))
        store.publish(ingest.kept_rows(rows), root, f"clean/{table}")
        store.publish(ingest.quarantined_rows(rows, table), root, f"quarantine/{table}")
        checked[table] = rows
    store.publish(ingest.ingest_summary(checked), root, "summary")
    return store.read_published(spark, root, "summary")


def ingest_strict(spark: SparkSession, path: str) -> DataFrame:
    """Publish each table that has no bad row, whole; return per-table verdicts."""
    root = run_root(spark, "ingest_strict", path)
    lib = load_tables(spark, path)
    store.publish(ingest.strict_summary(lib), root, "summary")
    summary = store.read_published(spark, root, "summary")
    for row in summary.where("accepted").select("table_name").collect():
        store.publish(lib[row["table_name"]], root, f"loaded/{row['table_name']}")
    return summary


# -- streams -------------------------------------------------------------------------

def stream_loans_per_month(spark: SparkSession, path: str) -> DataFrame:
    return streams.stream_loans_per_month(spark, path, job_root(spark, "stream_loans_per_month", path))


def stream_copy_status(spark: SparkSession, path: str) -> DataFrame:
    """Follow the loan and return feeds and publish the copies table they lead to."""
    root = job_root(spark, "stream_copy_status", path)
    status = streams.stream_copy_status(spark, path, root)
    store.publish(streams.current_copies(spark, load_tables(spark, path)["copies"], root), root, "copies")
    return status


def stream_late_fines(spark: SparkSession, path: str) -> DataFrame:
    return streams.stream_late_fines(spark, path, job_root(spark, "stream_late_fines", path))


def stream_desk_requests(spark: SparkSession, path: str) -> DataFrame:
    return desk_stream.stream_desk_requests(spark, path, job_root(spark, "stream_desk_requests", path))


def desk_requests_replay(spark: SparkSession, path: str) -> DataFrame:
    """Apply every counter request in seq order; publish the final tables."""
    root = run_root(spark, "desk_requests_replay", path)
    if not store.is_published(spark, root, "outcomes"):
        lib = load_tables(spark, path)
        result = replay.replay_requests(lib, root)
        for table, rows in replay.apply_changes(lib, result.changes).items():
            store.publish(rows, root, table)
        store.publish(result.outcomes, root, "outcomes")
    return store.read_published(spark, root, "outcomes")
