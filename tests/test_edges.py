"""Hand-built rows for rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.plans import circulation, members, quality, reports
from shelfwise.schema import SCHEMAS
from shelfwise.sources.tables import from_frames

D = dt.date


def lib_of(spark, **rows):
    frames = {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in SCHEMAS}
    return from_frames(spark, frames)


@pytest.fixture()
def shelf(spark):
    # Made-up library for the tests: two books share a title, one fine has a
    # null paid flag, one is an unpaid 0.00 and member 3 has no loans.
    return lib_of(
        spark,
        categories=[(1, "Fiction")],
        publishers=[(1, "North")],
        books=[(1, "Same Title", 1990, 1, 1), (2, "Same Title", 1991, 1, 1), (3, "Other", 999, 1, 1)],
        copies=[(10, 1, "available", "A", 1), (20, 1, "on_loan", "A", 2), (30, 1, "lost", "A", 3)],
        members=[(1, "Ana", "1", "a@example.org"), (2, "Bo", "2", "A@example.org"),
                 (3, "Cy", "1234567890123456", None)],
        employees=[(1, "Desk", "clerk")],
        loans=[(100, D(2024, 2, 29), D(2024, 3, 14), 1, 10, 1),
               (101, D(2024, 2, 28), D(2024, 3, 13), 2, 20, 1),
               (101, D(2024, 2, 28), D(2024, 3, 13), 2, 20, 1),
               (102, D(2024, 3, 1), D(2024, 3, 15), 1, 20, 1)],
        loan_returns=[(500, D(2024, 3, 17), 100), (501, None, 101)],
        fines=[(900, Decimal("3.00"), None, 500), (901, Decimal("0.00"), False, 501)],
    )


def test_cutoff_clamps_to_month_end_and_groups_titles(shelf):
    rows = reports.most_borrowed_titles(shelf, as_of=D(2024, 5, 31)).collect()
    # Cut-off 2024-02-29: loans 100 and 102 count, 101 (a day earlier) does not.
    assert [tuple(r) for r in rows] == [("Same Title", 2)]


def test_null_paid_is_not_unpaid_but_zero_is(shelf):
    owing = {r[0]: r[1] for r in members.members_owing(shelf).collect()}
    assert owing == {1: False, 2: True, 3: False}


def test_open_loans_and_repeated_rows(shelf):
    counts = {r[0]: r[1] for r in members.open_loan_counts(shelf).collect()}
    assert counts == {1: 1, 2: 0, 3: 0}
    assert {r[0]: r[1] for r in members.member_loan_counts(shelf).collect()} == {1: 2, 2: 1, 3: 0}


def test_copy_status_drift_and_total(shelf):
    drift = {r["copy_id"]: (r["stored_status"], r["derived_status"])
             for r in circulation.copy_status_drift(shelf).collect()}
    assert drift == {30: ("lost", "available")}
    assert members.total_fines(shelf).first()[0] == Decimal("3.00")


def test_quality_rules_and_lengths(shelf):
    assert {tuple(r) for r in quality.check_rules(shelf).collect()} == {("books.publication_year", "3")}
    lengths = {tuple(r) for r in quality.check_lengths(shelf).collect()}
    assert lengths == {("members", "phone", "3", 16)}
    # Emails differing only in case do not collide.
    assert quality.check_unique(shelf).where("constraint_name = 'members.email'").count() == 0
    pk = {tuple(r) for r in quality.check_primary_keys(shelf).collect()}
    assert pk == {("loans", "101", 2)}


def test_empty_loans_give_empty_latest_month(spark):
    assert reports.employee_loans_latest_month(lib_of(spark)).count() == 0
    assert members.other_members(lib_of(spark, members=[(1, "A", "1", "x")])).count() == 0
