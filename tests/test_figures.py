"""Yearly and monthly figures, anonymised loans and quantiles on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from test_edges import lib_of

from shelfwise.plans import approx, circulation, exports, members
from shelfwise.sources.tables import load_tables

D = dt.date


@pytest.fixture()
def lib(spark):
    return lib_of(
        spark,
        copies=[(10, 1, "available", " North / A / 1", 1), (11, 2, "available", "North/B", 1), (20, 1, "on_loan", "South", 2)],
        members=[(1, "Ana", None, None), (2, "Bo", None, None), (3, "Cy", None, None)],
        loans=[(1, D(2024, 1, 31), D(2024, 2, 14), 1, 10, 1), (1, D(2024, 1, 31), D(2024, 2, 14), 1, 10, 1),
               (2, D(2024, 3, 1), D(2024, 3, 15), 1, 11, 1), (3, D(2024, 3, 2), D(2024, 3, 16), 2, 20, 1),
               (4, D(2024, 4, 2), D(2024, 4, 16), 2, 99, 1), (5, D(2023, 12, 31), D(2024, 1, 14), 3, 20, 1)],
        loan_returns=[(1, D(2024, 3, 1), 1), (1, D(2024, 3, 1), 1), (2, None, 2), (3, D(2024, 3, 31), 3), (4, D(2024, 5, 1), 5)],
        fines=[(1, Decimal("2.00"), True, 1), (2, Decimal("1.50"), None, 1), (3, Decimal("0.00"), False, 3),
               (4, Decimal("3.00"), False, 2), (5, Decimal("-1.00"), True, 77)])


def test_branches_do_not_add_up_to_the_library(lib):
    assert {tuple(r) for r in circulation.branch_circulation(lib).collect()} == {
        (2024, "North", 2, 1, 1), (2024, "South", 1, 1, 1), (2024, None, 4, 2, 2),
        (2023, "South", 1, 1, 1), (2023, None, 1, 1, 1)}


def test_fines_by_month_of_return(lib):
    assert {tuple(map(str, r)) for r in circulation.fines_by_month(lib).collect()} == {
        ("2024-03-01", "3", "3.50", "2.00", "0.00", "1.50"), ("None", "2", "2.00", "-1.00", "3.00", "0.00")}


def test_members_who_come_back(lib):
    found = {(str(r.first_month), r.months_later): (r.members, r.active) for r in circulation.member_retention(lib).collect()}
    assert found == {
        **{("2023-12-01", k): (1, int(k == 0)) for k in range(5)},
        **{("2024-01-01", k): (1, int(k in (0, 2))) for k in range(4)},
        ("2024-03-01", 0): (1, 1), ("2024-03-01", 1): (1, 1)}


def test_anonymised_loans_leave_accounts_as_they_are(spark, lib):
    loans = exports.anonymised_loans(lib)
    assert {r.loan_id: r.member_id for r in loans.collect()} == {1: None, 2: 1, 3: 2, 4: 2, 5: None}
    new = lib.replace(loans=loans)
    for report in (members.open_loan_counts, members.members_owing, members.member_debt, members.eligible_members):
        assert sorted(report(new).collect()) == sorted(report(lib).collect())
    assert sorted(exports.anonymised_loans(new).collect(), key=str) == sorted(loans.collect(), key=str)


def test_loan_duration_quantiles_stay_within_their_rank_error(spark, small):
    lib = load_tables(spark, small)
    book = {r.copy_id: r.book_id for r in lib["copies"].collect()}
    category = {r.book_id: r.category_id for r in lib["books"].collect()}
    names = {r.category_id: r["name"] for r in lib["categories"].collect()}
    back = {}
    for r in lib["loan_returns"].where("return_date is not null").collect():
        back[r.loan_id] = min(r.return_date, back.get(r.loan_id, r.return_date))
    days = defaultdict(list)
    for r in {r.loan_id: r for r in lib["loans"].collect()}.values():
        name = names.get(category.get(book.get(r.copy_id)))
        if name is not None and r.loan_id in back:
            days[name].append((back[r.loan_id] - r.loan_date).days)
    rows = [r.asDict() for r in approx.loan_duration_quantiles(lib).collect()]
    assert rows
    for row in rows:
        name, *rest = row.values()
        spans = sorted(days[name])
        for share, value in zip((0.5, 0.9, 0.99), rest[-3:], strict=True):
            below, upto = sum(d < value for d in spans), sum(d <= value for d in spans)
            slack = 0.01 * len(spans) + 1
            assert below - slack <= share * len(spans) <= upto + slack
