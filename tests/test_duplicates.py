"""Merged accounts, editions of a work and sold-out titles on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from test_edges import lib_of

from shelfwise import jobs
from shelfwise.operators.components import components
from shelfwise.plans import collection, duplicates, quality
from shelfwise.session import job_root
from shelfwise.sources import store
from shelfwise.sources.tables import table_path

D = dt.date


def lowest_reachable(links):
    low = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(60)],
    [(99, i) for i in range(40)] + [(100, 101), (101, 100)],
    [(random.Random(i).randrange(80), random.Random(i + 500).randrange(80)) for i in range(60)],
], ids=["chain", "star", "random"])
def test_components_are_those_of_a_plain_search(spark, links):
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == lowest_reachable([link for link in links if link[0] != link[1]])


def test_no_links_no_components(spark):
    assert components(spark.createDataFrame([(1, 1)], "a bigint, b bigint")).count() == 0


def test_editions_are_joined_through_other_editions(spark):
    lib = lib_of(
        spark,
        books=[(1, "Dune ", 2000, 1, 1), (2, "DUNE", 2001, 1, 1), (3, " dune", 2002, 1, 1), (4, "Dune", 2003, 1, 1),
               (5, None, 2000, 1, 1), (6, None, 2000, 1, 1), (7, "Dune!", 2000, 1, 1), (8, "Dune", 2004, 1, 1)],
        book_authors=[(1, 10), (2, 10), (2, 11), (2, 11), (3, 11), (4, 12), (5, 10), (6, 10), (7, 10), (99, 12)])
    found = {r.book_id: (r.work_id, r.editions) for r in duplicates.group_editions(lib).collect()}
    assert found == {1: (1, 3), 2: (1, 3), 3: (1, 3), **{i: (i, 1) for i in (4, 5, 6, 7, 8)}}


def test_accounts_merge_once_and_no_loan_is_lost(spark, scratch):
    day = D(2024, 1, 1)
    lib = lib_of(
        spark,
        members=[(1, "Ana", "1", " Ana@x.org"), (2, "Ana B", "2", "ana@X.org "), (3, "Bo", "3", None), (4, "Cy", "4", " "),
                 (5, "Di", "5", ""), (6, "Ana", "6", "ANA@x.org")],
        loans=[(1, day, day, 2, 10, 1), (1, day, day, 2, 10, 1), (2, day, day, 1, 10, 1), (3, day, day, 6, 10, 1),
               (4, day, day, 77, 10, 1)],
        desk_requests=[(1, "checkout", day, 6, 10, 1, day, None, None), (2, "pay", day, None, None, 1, None, None, 5)])
    for name in ("members", "loans", "desk_requests"):
        lib[name].write.parquet(table_path(scratch, name))
    report = {r.member_id: (r.survivor_id, r.moved_loans) for r in jobs.merge_member_accounts(spark, scratch).collect()}
    assert report == {1: (1, 0), 2: (1, 1), 3: (3, 0), 4: (4, 0), 5: (5, 0), 6: (1, 1)}
    root = job_root(spark, "merge_member_accounts", scratch)
    after = lib.replace(**{t: store.read_published(spark, root, t) for t in ("members", "loans", "desk_requests")})
    assert sorted((r.loan_id, r.member_id) for r in after["loans"].collect()) == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 77)]
    assert {r.seq: r.member_id for r in after["desk_requests"].collect()} == {1: 1, 2: None}
    assert after["members"].where("member_id = 1").collect() == lib["members"].where("member_id = 1").collect()
    assert duplicates.surviving_accounts(after["members"]).count() == 0
    assert quality.check_unique(after).where("constraint_name = 'members.email'").count() == 0


def test_a_copy_on_two_loans_is_out_once(spark):
    lib = lib_of(
        spark,
        books=[(1, "One", 2000, 1, 1), (2, "Two", 2000, 1, 1), (3, "None", 2000, 1, 1)],
        copies=[(10, 1, "available", "A", 1), (11, 2, "available", "A", 1), (20, 1, "available", "A", 2)],
        loans=[(1, D(2024, 1, 1), D(2024, 1, 9), 1, 10, 1), (2, D(2024, 1, 3), D(2024, 1, 9), 1, 10, 1),
               (3, D(2024, 1, 4), D(2024, 1, 9), 1, 11, 1), (4, D(2023, 1, 1), D(2023, 1, 9), 1, 20, 1),
               (5, D(2024, 1, 10), D(2024, 1, 9), 1, 20, 1), (6, D(2024, 1, 2), D(2024, 1, 9), 1, 11, 1)],
        # Copy 10 is out on days 1 to 7, copy 11 on days 4 and 5: loan 6 has no date.
        # Loan 4 was never closed but copy 20 was lent again on day 10.
        loan_returns=[(1, D(2024, 1, 8), 1), (2, D(2024, 1, 5), 2), (3, D(2024, 1, 6), 3), (6, None, 6)])
    found = {tuple(r) for r in collection.titles_sold_out(lib, "2024-01-01", "2024-01-31").collect()}
    assert found == {(1, "One", 2, 2, 2), (2, "Two", 1, 1, 31)}
