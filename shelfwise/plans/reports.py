"""The ten circulation reports.

Each report is a declarative plan: inner joins from the fact outwards,
built-in string functions, and grouping by the stored text (two books with
one title, or two authors with one name, share a row).  Catalyst pushes the
filters into the Parquet scans and prunes unused columns; adaptive execution
picks broadcast or sort-merge joins from the measured sizes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import as_date, month_start
from shelfwise.operators.loans import distinct_loans, distinct_returns
from shelfwise.schema import AVAILABLE

Tables = Mapping[str, DataFrame]

# Snapshot day the date-relative reports default to: the export date.
EXPORT_DAY = dt.date(2026, 11, 1)


def book_catalog(lib: Tables) -> DataFrame:
    """Every book whose category and publisher exist, title upper-cased."""
    cats = lib["categories"].select("category_id", F.col("name").alias("category"))
    pubs = lib["publishers"].select("publisher_id", F.col("name").alias("publisher"))
    return (lib["books"].select("book_id", "title", "category_id", "publisher_id")
            .join(cats, "category_id").join(pubs, "publisher_id")
            .select("book_id", F.upper("title").alias("title"), "category", "publisher"))


def books_with_authors(lib: Tables) -> DataFrame:
    """One row per authorship (pair listed once), title upper-cased."""
    pairs = lib["book_authors"].select("book_id", "author_id").distinct()
    return (pairs
            .join(lib["books"].select("book_id", "title"), "book_id")
            .join(lib["authors"].select("author_id", F.col("name").alias("author")), "author_id")
            .select(F.upper("title").alias("title"), "author"))


def available_copies(lib: Tables) -> DataFrame:
    """Copies whose stored status is exactly 'available'; loans are not read."""
    return (lib["copies"].where(F.col("status") == F.lit(AVAILABLE))
            .select("copy_id", "copy_number", "status", "location"))


def return_history(lib: Tables) -> DataFrame:
    """Every return whose loan, member, copy and book exist."""
    loans = distinct_loans(lib["loans"], "member_id", "copy_id")
    members = lib["members"].select("member_id", F.upper("name").alias("member"))
    copies = lib["copies"].select("copy_id", "book_id")
    books = lib["books"].select("book_id", "title")
    return (distinct_returns(lib["loan_returns"], "return_date", "loan_id")
            .join(loans, "loan_id")
            .join(members, "member_id")
            .join(copies, "copy_id")
            .join(books, "book_id")
            .select("return_id", "member", "title", "return_date"))


def fine_ledger(lib: Tables) -> DataFrame:
    """Every fine, paid or not, with its borrower's name as stored."""
    return (lib["fines"].select("fine_id", "amount", "paid", "return_id")
            .join(distinct_returns(lib["loan_returns"], "loan_id"), "return_id")
            .join(distinct_loans(lib["loans"], "member_id"), "loan_id")
            .join(lib["members"].select("member_id", F.col("name").alias("member")), "member_id")
            .select("fine_id", "amount", "paid", "member"))


def most_borrowed_titles(lib: Tables, as_of: dt.date | str = EXPORT_DAY,
                         months: int = 3) -> DataFrame:
    """Loans per title text since ``as_of`` minus ``months`` calendar months.

    The cut-off clamps to the month's last day (2024-05-31 minus 3 months is
    2024-02-29) and there is no upper bound on the loan date.
    """
    cutoff = F.add_months(as_date(as_of), -months)
    recent = (lib["loans"].where(F.col("loan_date") >= cutoff)
              .select("loan_id", "copy_id"))
    return (recent
            .join(lib["copies"].select("copy_id", "book_id"), "copy_id")
            .join(lib["books"].select("book_id", "title"), "book_id")
            .groupBy("title").agg(F.count_distinct("loan_id").alias("times_borrowed"))
            .orderBy(F.desc("times_borrowed"), F.asc("title")))


def unpaid_fines(lib: Tables) -> DataFrame:
    """One row per unpaid fine (paid = false) with the borrower's contact."""
    members = lib["members"].select(
        "member_id", F.upper("name").alias("member"), F.lower("email").alias("email"))
    return (lib["fines"].where(F.col("paid") == F.lit(False))
            .select("fine_id", "amount", "return_id")
            .join(distinct_returns(lib["loan_returns"], "loan_id"), "return_id")
            .join(distinct_loans(lib["loans"], "member_id"), "loan_id")
            .join(members, "member_id")
            .select("member", "email", "amount"))


def titles_per_author(lib: Tables) -> DataFrame:
    """Authorships per author name, most prolific first."""
    pairs = lib["book_authors"].select("book_id", "author_id").distinct()
    per_author = pairs.groupBy("author_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_author
            .join(lib["authors"].select("author_id", F.col("name").alias("author")), "author_id")
            .groupBy("author").agg(F.sum("n").cast("bigint").alias("title_count"))
            .orderBy(F.desc("title_count"), F.asc("author")))


def never_borrowed_copies(lib: Tables) -> DataFrame:
    """Copies named by no loan at all, with their book's title."""
    lent = lib["loans"].select("copy_id")
    return (lib["copies"].select("copy_id", "book_id")
            .join(lent, "copy_id", "left_anti")
            .join(lib["books"].select("book_id", "title"), "book_id")
            .select("copy_id", "title"))


def employee_loans_latest_month(lib: Tables) -> DataFrame:
    """Loans per employee name in the calendar month of the newest loan.

    The month comes from an uncorrelated scalar subquery, so it is computed
    once and the month filter still reaches the scan as a range predicate.
    """
    loans = lib["loans"]
    newest = loans.select(month_start(F.max("loan_date"))).scalar()
    month_loans = (loans
                   .where((F.col("loan_date") >= newest)
                          & (F.col("loan_date") < F.add_months(newest, 1)))
                   .select("loan_id", "employee_id"))
    return (month_loans
            .join(lib["employees"].select("employee_id", F.col("name").alias("employee")),
                  "employee_id")
            .groupBy("employee").agg(F.count_distinct("loan_id").alias("loans_processed"))
            .orderBy(F.desc("loans_processed"), F.asc("employee")))


REPORTS = {
    "book_catalog": book_catalog,
    "books_with_authors": books_with_authors,
    "available_copies": available_copies,
    "return_history": return_history,
    "fine_ledger": fine_ledger,
    "most_borrowed_titles": most_borrowed_titles,
    "unpaid_fines": unpaid_fines,
    "titles_per_author": titles_per_author,
    "never_borrowed_copies": never_borrowed_copies,
    "employee_loans_latest_month": employee_loans_latest_month,
}

# Reports that carry a meaningful row order.
SORTED_REPORTS = frozenset({"most_borrowed_titles", "titles_per_author",
                            "employee_loans_latest_month"})

