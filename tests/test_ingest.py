"""Loading with planted faults, and approximate results within their bounds.
All planted rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from test_edges import lib_of

from shelfwise.plans import approx, ingest, members, suggestions
from shelfwise.sources.tables import load_tables

D = dt.date


def planted(spark):
    return lib_of(
        spark, categories=[(1, "Fiction")], publishers=[(1, "North")],
        books=[(1, "Good", 1990, 1, 1), (1, "Same key", 1990, 1, 1), (2, "Old", 999, 1, 1), (3, None, 1990, 1, 1),
               (4, "x" * 150 + "  ", 1990, 1, 1), (5, "x" * 151, 1990, 1, 1), (6, "No category", 1990, 9, 1),
               (None, "No key", 1990, 1, 1)],
        members=[(1, "Ana", "1", "a@example.org"), (1, "Ana", "1", "a@example.org"), (2, "Bo", "2", "a@example.org")],
        employees=[(1, "Desk", "clerk")])


def test_every_planted_fault_is_named(spark):
    lib = planted(spark)
    checked = {t: ingest.checked_rows(lib, t).cache() for t in ("books", "members", "loans")}
    broken = {r["title"]: r["broken"] for r in checked["books"].collect()}
    assert broken == {
        "Good": ["books.primary_key"], "Same key": ["books.primary_key"], "Old": ["books.publication_year"],
        None: ["books.title.not_null"], "x" * 150 + "  ": [], "x" * 151: ["books.title.length"],
        "No category": ["books.category_id"], "No key": ["books.primary_key", "books.book_id.not_null"]}
    assert [tuple(r) for r in ingest.ingest_summary(checked).collect()] == [
        ("books", 8, 0, 7, 1), ("members", 3, 1, 1, 1), ("loans", 0, 0, 0, 0)]
    assert ingest.kept_rows(checked["members"]).columns == lib["members"].columns
    assert [r["broken"] for r in ingest.quarantined_rows(checked["members"], "members").collect()] == [["members.email"]]


def test_strict_load_rejects_whole_tables(spark):
    verdicts = {r["table_name"]: (r["bad_rows"], r["accepted"]) for r in ingest.strict_summary(planted(spark)).collect()}
    assert verdicts["books"] == (7, False) and verdicts["members"] == (3, False)
    assert verdicts["categories"] == (0, True) and verdicts["loans"] == (0, True)


def test_approximate_results_stay_within_their_bounds(spark, small):
    lib = load_tables(spark, small)
    book = {r["copy_id"]: r["book_id"] for r in lib["copies"].collect()}
    loans = {r["loan_id"]: r for r in lib["loans"].collect()}
    exact = Counter(book[r["copy_id"]] for r in loans.values() if r["copy_id"] in book)
    top = approx.approx_top_titles(lib).collect()
    assert len(top) >= min(100, len(exact) - 5)
    for row in top:
        assert abs(row[[c for c in row.asDict() if "loans" in c][0]] - exact[row["book_id"]]) <= 0.001 * len(loans)


def test_single_member_lookups(spark, small):
    lib = load_tables(spark, small)
    counts = {r["member_id"]: r["loan_count"] for r in members.member_loan_counts(lib).collect()}
    owing = {r["member_id"]: r["has_unpaid_fines"] for r in members.members_owing(lib).collect()}
    for member in (1, 2, 3):
        assert members.has_unpaid_fines(lib, member).first()[0] == owing[member]
    assert counts[1] == len({r["loan_id"] for r in lib["loans"].where("member_id = 1").collect()})


def test_suggestions_count_large_accounts_like_people(spark, small):
    lib = load_tables(spark, small)
    book = {r["copy_id"]: r["book_id"] for r in lib["copies"].collect()}
    readers = defaultdict(set)
    for r in lib["loans"].collect():
        if r["copy_id"] in book:
            readers[book[r["copy_id"]]].add(r["member_id"])
    want = set()
    for b, mine in readers.items():
        shared = sorted((-len(mine & theirs), other) for other, theirs in readers.items()
                        if other != b and len(mine & theirs) >= 2)
        want |= {(b, other, place, -n) for place, (n, other) in enumerate(shared[:10], 1)}
    for many_books in (None, 0, 12, 10_000):
        assert {tuple(r) for r in suggestions.borrowed_together(lib, many_books=many_books).collect()} == want


def test_suggestions_send_lists_of_books_not_pairs(spark):
    # 60 members who read the same 40 books: 94 thousand pairs, but a list for each book of each member.
    people = spark.range(60).selectExpr("id AS member_id", "explode(sequence(1L, 40L)) AS book_id", "CAST(NULL AS array<bigint>) AS accounts")
    found = suggestions._companions(people, 3)
    assert {tuple(r) for r in found.collect()} == {(a, b, 60) for a in range(1, 41) for b in range(1, 41) if a != b}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # Lists are taken apart above the last exchange, so that no pair is moved.
    assert plan.index("Generate explode(companions") < plan.index("RepartitionByExpression")
    exchanges = found._jdf.queryExecution().sparkPlan().toString()
    assert "Exchange" not in exchanges[:exchanges.index("Generate explode(companions")]
