"""Deliveries added to standing tables.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

import pytest
from test_edges import lib_of

from shelfwise.functions.lookups import register_lookups, register_tables
from shelfwise.plans.delivery import append_rows, with_defaults
from shelfwise.schema import SCHEMAS
from shelfwise.sources.standing import StandingTables

D = dt.date
DAY, DUE = D(2024, 5, 1), D(2024, 5, 15)


def frame(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


@pytest.fixture()
def standing(spark, scratch):
    tables = StandingTables(spark, scratch, keys_per_range=100)
    tables.create({
        "members": frame(spark, "members", [(1, "Ana", None, "a@example.org"), (2, "Bo", None, None)]),
        "copies": frame(spark, "copies", [(10, 1, "available", "A", 1)]),
        "employees": frame(spark, "employees", [(1, "Desk", "clerk")]),
        "loans": frame(spark, "loans", [(5, DAY, DUE, 1, 10, 1), (905, DAY, DUE, 2, 10, 1), (905, DAY, DUE, 2, 10, 1)]),
        "loan_returns": frame(spark, "loan_returns", [(7, DUE, 5)]),
        "fines": frame(spark, "fines", [(3, Decimal(1), False, 7)])})
    return tables


def delivery(spark):
    return {
        "loans": frame(spark, "loans", [
            (5, DAY, DUE, 2, 10, 1), (6, DAY, DUE, 1, 10, 1), (6, DAY, DUE, 1, 10, 1), (8, DUE, DAY, 1, 10, 1),
            (9, DAY, DUE, 1, 10, None), (11, DAY, DUE, 77, 10, 1), (None, DAY, DUE, 1, 10, 1)]),
        "loan_returns": frame(spark, "loan_returns", [
            (7, DUE, 6), (20, DUE, 5), (21, None, 6), (22, DUE, 6), (23, DUE, 6), (24, DUE, 11), (25, DUE, 905)]),
        "fines": frame(spark, "fines", [
            (30, Decimal(-1), False, 22), (31, Decimal(2), None, 22), (32, Decimal(2), True, 22), (33, Decimal(2), True, 7),
            (34, Decimal(2), True, 24)])}


EXPECTED = {
    ("loans", 5): "key_exists", ("loans", 6): None, ("loans", 8): "broken_rule", ("loans", 9): "missing_value",
    ("loans", 11): "unknown_reference", ("loans", None): "missing_value",
    ("loan_returns", 7): "key_exists", ("loan_returns", 20): "not_unique", ("loan_returns", 21): "missing_value",
    ("loan_returns", 22): None, ("loan_returns", 23): "not_unique", ("loan_returns", 24): "unknown_reference",
    ("loan_returns", 25): None, ("fines", 30): "broken_rule", ("fines", 31): None, ("fines", 32): "not_unique",
    ("fines", 33): "not_unique", ("fines", 34): "unknown_reference"}


def outcome(rows):
    found = rows.collect()
    assert all(r.added == (r.reason is None) for r in found)
    return {(r.table_name, r.row_id): r.reason for r in found}


def test_first_failing_test_is_the_reason(spark, standing):
    assert outcome(append_rows(standing, delivery(spark), "monday")) == EXPECTED
    assert sorted(r.loan_id for r in standing.table("loans").collect()) == [5, 6, 905, 905]
    assert sorted(r.return_id for r in standing.table("loan_returns").collect()) == [7, 22, 25]
    assert [(r.fine_id, r.paid) for r in standing.table("fines").orderBy("fine_id").collect()] == [(3, False), (31, None)]
    rejected = spark.read.parquet(*glob.glob(f"{standing.root}/rejected/loan_returns/*"))
    assert {r.return_id: r.reason for r in rejected.collect()} == {
        k: reason for (t, k), reason in EXPECTED.items() if t == "loan_returns" and reason}


def test_the_same_delivery_adds_nothing_again(spark, standing):
    append_rows(standing, delivery(spark), "monday")
    before = {t: standing.table(t).count() for t in delivery(spark)}
    assert outcome(append_rows(standing, delivery(spark), "monday")) == EXPECTED
    again = outcome(append_rows(standing, delivery(spark), "the same rows under another name"))
    assert {k for k, reason in again.items() if reason is None} == set()
    assert {t: standing.table(t).count() for t in delivery(spark)} == before


def test_a_stopped_delivery_is_invisible_and_can_be_repeated(spark, standing, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(StandingTables, "apply", stop)
        append_rows(standing, delivery(spark), "monday")
    assert standing.table("loans").count() == 3
    assert outcome(append_rows(standing, delivery(spark), "monday")) == EXPECTED
    assert standing.table("loans").count() == 4


def test_strict_delivery_keeps_whole_tables_out(spark, standing):
    rows = delivery(spark)
    rows["loans"] = rows["loans"].where("loan_id = 6")
    found = outcome(append_rows(standing, rows, "monday", strict=True))
    assert found["loans", 6] is None
    assert found["loan_returns", 22] == "table_rejected" and found["loan_returns", 20] == "not_unique"
    assert found["fines", 31] == "unknown_reference"
    assert standing.table("loan_returns").count() == 1


def test_omitted_columns_get_their_default_and_nulls_stay(spark, standing):
    fines = frame(spark, "fines", [(40, Decimal(1), None, 25)])
    assert with_defaults(fines, "fines").first().paid is None
    assert with_defaults(fines.drop("paid"), "fines").first().paid is False
    assert with_defaults(fines.drop("amount"), "fines").first().amount is None
    append_rows(standing, {"loan_returns": delivery(spark)["loan_returns"], "fines": fines.drop("paid")}, "tuesday")
    assert {r.fine_id: r.paid for r in standing.table("fines").collect()} == {3: False, 40: False}


def test_only_touched_key_ranges_are_read(spark, standing):
    """A file of another key range can be unreadable without disturbing the delivery."""
    (other,) = glob.glob(f"{standing.root}/rows/loans/*/key_range=9/*.parquet")
    with open(other, "wb") as f:
        f.write(b"not a table")
    rows = {"loans": frame(spark, "loans", [(5, DAY, DUE, 2, 10, 1), (6, DAY, DUE, 1, 10, 1)])}
    assert outcome(append_rows(standing, rows, "monday")) == {("loans", 5): "key_exists", ("loans", 6): None}
    with pytest.raises(Exception, match="not a Parquet file|Parquet"):
        standing.table("loans").collect()


def test_lookups_answer_from_sql(spark):
    lib = lib_of(
        spark, members=[(1, "Ana", None, None), (2, "Bo", None, None)],
        loans=[(5, DAY, DUE, 1, 10, 1), (5, DAY, DUE, 1, 10, 1), (6, DAY, DUE, 1, 10, 1), (8, DAY, DUE, 77, 10, 1)],
        loan_returns=[(7, DUE, 5), (9, DUE, 8)], fines=[(3, Decimal(1), False, 7), (4, Decimal("2.50"), False, 9)],
        desk_requests=[(i, "pay", DAY, member, None, None, None, None, None) for i, member in enumerate([1, 2, None, 77, 1])])
    register_tables(lib)
    register_lookups(spark, lib)
    rows = spark.sql("SELECT seq, member_loans(member_id), owes_fines(member_id) FROM desk_requests ORDER BY seq").collect()
    assert [tuple(r)[1:] for r in rows] == [(2, True), (0, False), (0, False), (0, False), (2, True)]
    assert tuple(spark.sql("SELECT member_loans(1), member_loans(-4), owes_fines(2), all_fines()").first()) == (
        2, 0, False, Decimal("3.50"))


def rows_scanned(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


def test_looking_up_keys_skips_files_that_do_not_hold_them(spark, scratch):
    standing = StandingTables(spark, scratch, keys_per_range=10_000)
    names = spark.range(0, 30_000, 2).selectExpr("id AS author_id", "concat('Author ', id) AS name")
    standing.create({"authors": names})
    assert {tuple(r) for r in standing.look_up("authors", [4, 5, 20_000]).collect()} == {(4, "Author 4"), (20_000, "Author 20000")}
    assert rows_scanned(standing.look_up("authors", [4])) == 5_000
    # Odd keys lie between the stored ones, so only the Bloom filters can tell that they are missing.
    assert sum(rows_scanned(standing.look_up("authors", [k])) > 0 for k in range(101, 141, 2)) <= 3
