"""Circulation statistics, copy status and fine audits.

Counts of loans are counts of distinct loan_ids, since the export delivers
some loans twice.  Where a fact is joined to a dimension only to be counted
per dimension value, it is aggregated to the dimension key first, so a hot
title or the kiosk never pushes one huge key through a join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import (
    DAILY_RATE, as_date, days_between, fee, is_exactly, month_start,
)
from shelfwise.operators.loans import (
    distinct_loans, distinct_returns, first_return, loan_books, open_loans, open_loans_by_copy,
)
from shelfwise.schema import AVAILABLE, MONEY_TOTAL, ON_LOAN

Tables = Mapping[str, DataFrame]

EXPORT_DAY = dt.date(2026, 11, 1)


# -- monthly and per-dimension loan counts ---------------------------------

def loans_per_month(lib: Tables) -> DataFrame:
    """(month, loans, members, copies) per calendar month of the loan date."""
    return (lib["loans"].withColumn("month", month_start("loan_date"))
            .groupBy("month")
            .agg(F.count_distinct("loan_id").alias("loans"),
                 F.count_distinct("member_id").alias("members"),
                 F.count_distinct("copy_id").alias("copies")))


def loans_per_employee_month(lib: Tables) -> DataFrame:
    """(month, employee_id, loans) for every month and employee id in loans."""
    return (lib["loans"].withColumn("month", month_start("loan_date"))
            .groupBy("month", "employee_id")
            .agg(F.count_distinct("loan_id").alias("loans")))


def loans_per_book(lib: Tables) -> DataFrame:
    """(book_id, loans): distinct loans per book id of the loaned copy."""
    return (loan_books(lib["loans"], lib["copies"])
            .groupBy("book_id").agg(F.count(F.lit(1)).alias("loans")))


def category_circulation(lib: Tables) -> DataFrame:
    """(category, year, loans): loans per category name and calendar year."""
    per_book_year = (loan_books(lib["loans"], lib["copies"], "loan_date")
                     .groupBy("book_id", F.year("loan_date").alias("year"))
                     .agg(F.count(F.lit(1)).alias("n")))
    books = lib["books"].select("book_id", "category_id")
    cats = lib["categories"].select("category_id", F.col("name").alias("category"))
    return (per_book_year.join(books, "book_id").join(cats, "category_id")
            .groupBy("category", "year").agg(F.sum("n").cast("bigint").alias("loans")))


def author_circulation(lib: Tables) -> DataFrame:
    """(author_id, name, loans): loans of each author's books; a co-authored
    book's loans count once for every author.

    A loan belongs to exactly one book, so an author's distinct loans are the
    sum of their distinct books' loan counts; books are counted first and the
    small per-book table meets the authorship bridge.
    """
    pairs = lib["book_authors"].select("book_id", "author_id").distinct()
    per_author = (loans_per_book(lib).join(pairs, "book_id")
                  .groupBy("author_id").agg(F.sum("loans").cast("bigint").alias("loans")))
    return (per_author.join(lib["authors"].select("author_id", "name"), "author_id")
            .select("author_id", "name", "loans"))


def title_availability(lib: Tables) -> DataFrame:
    """(book_id, title, copies, stored_available, open_loans) for every book."""
    copies = lib["copies"].select("copy_id", "book_id", "status")
    stock = (copies.groupBy("book_id")
             .agg(F.count(F.lit(1)).alias("copies"),
                  F.sum(is_exactly("status", AVAILABLE).cast("bigint")).alias("stored_available")))
    out = (open_loans_by_copy(lib["loans"], lib["loan_returns"])
           .join(copies.select("copy_id", "book_id"), "copy_id")
           .groupBy("book_id").agg(F.sum("open_loans").alias("open_loans")))
    zero = F.lit(0).cast("bigint")
    return (lib["books"].select("book_id", "title")
            .join(stock, "book_id", "left").join(out, "book_id", "left")
            .select("book_id", "title",
                    F.coalesce("copies", zero).alias("copies"),
                    F.coalesce("stored_available", zero).alias("stored_available"),
                    F.coalesce("open_loans", zero).cast("bigint").alias("open_loans")))


def copy_utilisation(lib: Tables, as_of: dt.date | str = EXPORT_DAY) -> DataFrame:
    """(copy_id, loans, days_on_loan) for every copy, days counted to ``as_of``.

    A loan ends at its earliest dated return, or at ``as_of`` while it has no
    return row; a loan whose return rows all lack a date counts 0 days.
    """
    loans = distinct_loans(lib["loans"], "loan_date", "copy_id")
    ends = first_return(lib["loan_returns"])
    end = (F.when(F.col("return_rows").isNull(), as_date(as_of))
           .otherwise(F.col("return_date")))
    days = F.coalesce(F.greatest(days_between(end, "loan_date"), F.lit(0)), F.lit(0))
    per_copy = (loans.join(ends, "loan_id", "left")
                .groupBy("copy_id")
                .agg(F.count(F.lit(1)).alias("loans"), F.sum(days.cast("bigint")).alias("days")))
    zero = F.lit(0).cast("bigint")
    return (lib["copies"].select("copy_id").join(per_copy, "copy_id", "left")
            .select("copy_id", F.coalesce("loans", zero).alias("loans"),
                    F.coalesce("days", zero).alias("days_on_loan")))


def desk_load_by_day(lib: Tables) -> DataFrame:
    """(request_date, kind, requests): counter requests per day and kind."""
    return (lib["desk_requests"].groupBy("request_date", "kind")
            .agg(F.count(F.lit(1)).alias("requests")))


# -- returns and lateness ---------------------------------------------------

def _dated_returns(lib: Tables) -> DataFrame:
    """Distinct dated returns joined to their (existing) loan's due date."""
    loans = distinct_loans(lib["loans"], "due_date", "loan_date")
    return (distinct_returns(lib["loan_returns"], "return_date", "loan_id")
            .where(F.col("return_date").isNotNull())
            .join(loans, "loan_id"))


def late_return_rate_by_month(lib: Tables) -> DataFrame:
    """(month, returns, late, late_share) per calendar month of return."""
    late = F.col("return_date") > F.col("due_date")
    return (_dated_returns(lib).withColumn("month", month_start("return_date"))
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("returns"),
                 F.count(F.when(late, True)).alias("late"))
            .withColumn("late_share", (F.col("late") / F.col("returns")).cast("double")))


def return_channel_by_month(lib: Tables) -> DataFrame:
    """(month, returns, kiosk, desk, kiosk_share) per calendar month of return.

    ``return_channels`` says where a return was handed in; returns without a
    usable channel count in ``returns`` only.
    """
    returns, channels = lib["loan_returns"], lib["return_channels"]
    dated = (returns.where("return_date is not null").groupBy("return_id")
             .agg(F.min("return_date").alias("return_date")))
    named = channels.groupBy("return_id").agg(F.max(F.lower(F.trim("channel"))).alias("channel"))
    kiosk, desk = F.col("kiosk"), F.col("desk")
    return (dated.join(named, "return_id", "left").groupBy(month_start("return_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("returns"),
                 F.count(F.when(F.col("channel") == "kiosk", True)).alias("kiosk"),
                 F.count(F.when(F.col("channel") == "desk", True)).alias("desk"))
            .withColumn("kiosk_share", F.when(kiosk + desk > 0, (kiosk / F.nullif(kiosk + desk, F.lit(0)))
                                              .cast("double"))))


def assess_late_fines(lib: Tables, daily_rate: Decimal = DAILY_RATE) -> DataFrame:
    """(return_id, loan_id, days_late, amount): the fine the late-return
    rule gives each stored return dated after its loan's due date."""
    days = days_between("return_date", "due_date")
    return (_dated_returns(lib).where(F.col("return_date") > F.col("due_date"))
            .select("return_id", "loan_id", days.alias("days_late"),
                    fee(days, daily_rate).alias("amount")))


def returned_loan_days(lib: Tables) -> DataFrame:
    """(loan_id, category, days) of returned loans whose copy, book and
    category exist; days run to the earliest dated return."""
    ends = first_return(lib["loan_returns"]).where(F.col("return_date").isNotNull())
    books = lib["books"].select("book_id", "category_id")
    cats = lib["categories"].select("category_id", F.col("name").alias("category"))
    return (loan_books(lib["loans"], lib["copies"], "loan_date")
            .join(ends, "loan_id")
            .join(books, "book_id").join(cats, "category_id")
            .select("loan_id", "category",
                    days_between("return_date", "loan_date").alias("days")))


def loan_length_by_category(lib: Tables) -> DataFrame:
    """(category, returned_loans, mean_days) per category name."""
    return (returned_loan_days(lib).groupBy("category")
            .agg(F.count(F.lit(1)).alias("returned_loans"),
                 F.avg("days").cast("double").alias("mean_days")))


def overdue_open_loans(lib: Tables, as_of: dt.date | str = EXPORT_DAY,
                       daily_rate: Decimal = DAILY_RATE) -> DataFrame:
    """Open loans due before ``as_of`` with days overdue and accrued fee."""
    day = as_date(as_of)
    days = days_between(day, "due_date")
    return (open_loans(lib["loans"], lib["loan_returns"], "member_id", "copy_id", "due_date")
            .where(F.col("due_date") < day)
            .select("loan_id", "member_id", "copy_id", "due_date",
                    days.alias("days_overdue"), fee(days, daily_rate).alias("accrued")))


def fines_per_loan(lib: Tables) -> DataFrame:
    """(loan_id, fine_count) for every loan, 0 when no fine was raised."""
    fines = lib["fines"].select("fine_id", "return_id")
    per_loan = (lib["loan_returns"].select("return_id", "loan_id").distinct()
                .join(fines, "return_id")
                .groupBy("loan_id").agg(F.count_distinct("fine_id").alias("fine_count")))
    return (distinct_loans(lib["loans"]).select("loan_id")
            .join(per_loan, "loan_id", "left")
            .select("loan_id", F.coalesce("fine_count", F.lit(0).cast("bigint")).alias("fine_count")))


def fine_discrepancies(lib: Tables) -> DataFrame:
    """(return_id, issue, fines): late returns without a fine, fines on
    returns that were not late, and returns fined more than once."""
    loans = distinct_loans(lib["loans"], "due_date")
    returns = (distinct_returns(lib["loan_returns"], "return_date", "loan_id")
               .join(loans, "loan_id", "left"))
    fined = (lib["fines"].groupBy("return_id")
             .agg(F.count_distinct("fine_id").alias("fines")))
    late = F.col("return_date") > F.col("due_date")
    on_time = F.col("return_date") <= F.col("due_date")
    n = F.coalesce(F.col("fines"), F.lit(0).cast("bigint"))
    issue = F.array_compact(F.array(
        F.when(late & F.col("fines").isNull(), F.lit("missing_fine")),
        F.when(on_time & F.col("fines").isNotNull(), F.lit("fine_not_late")),
        F.when(F.col("fines") >= 2, F.lit("multiple_fines")),
    ))
    return (returns.join(fined, "return_id", "left")
            .select("return_id", F.explode(issue).alias("issue"), n.alias("fines")))


# -- copy status ---------------------------------------------------------------

def derive_copy_status(lib: Tables) -> DataFrame:
    """(copy_id, status): on loan if the copy has an open loan, else available."""
    out = open_loans_by_copy(lib["loans"], lib["loan_returns"])
    return (lib["copies"].select("copy_id").join(out, "copy_id", "left")
            .select("copy_id",
                    F.when(F.col("open_loans").isNotNull(), F.lit(ON_LOAN))
                    .otherwise(F.lit(AVAILABLE)).alias("status")))


def copy_status_drift(lib: Tables) -> DataFrame:
    """Copies whose stored status differs from the status the loans imply."""
    out = open_loans_by_copy(lib["loans"], lib["loan_returns"])
    derived = (F.when(F.col("open_loans").isNotNull(), F.lit(ON_LOAN))
               .otherwise(F.lit(AVAILABLE)))
    return (lib["copies"].select("copy_id", "status").join(out, "copy_id", "left")
            .select("copy_id", F.col("status").alias("stored_status"),
                    derived.alias("derived_status"),
                    F.coalesce("open_loans", F.lit(0).cast("bigint")).alias("open_loans"))
            .where(~F.col("stored_status").eqNullSafe(F.col("derived_status"))))


def double_lent_copies(lib: Tables) -> DataFrame:
    """(copy_id, open_loans) for copies on two or more open loans at once."""
    return open_loans_by_copy(lib["loans"], lib["loan_returns"]).where(F.col("open_loans") >= 2)


def books_without_copies(lib: Tables) -> DataFrame:
    """(book_id, title) of catalogue books with no physical copy."""
    return (lib["books"].select("book_id", "title")
            .join(lib["copies"].select("book_id"), "book_id", "left_anti"))


def request_copy_lookup(lib: Tables) -> DataFrame:
    """Each counter request naming a copy, with the copy's stored status, its
    book and title (nulls where the copy or book is unknown)."""
    return (lib["desk_requests"].where(F.col("copy_id").isNotNull()).select("seq", "copy_id")
            .join(lib["copies"].select("copy_id", "status", "book_id"), "copy_id", "left")
            .join(lib["books"].select("book_id", "title"), "book_id", "left")
            .select("seq", "copy_id", "status", "book_id", "title"))


# -- single-row picks ----------------------------------------------------------

def first_available_copy(lib: Tables) -> DataFrame:
    """The available copy with the lowest id: (copy_id, copy_number, book_id)."""
    return (lib["copies"].where(F.col("status") == F.lit(AVAILABLE))
            .select("copy_id", "copy_number", "book_id")
            .orderBy("copy_id").limit(1))


def latest_loan(lib: Tables) -> DataFrame:
    """The loan with the greatest loan_id (entry order, not loan date)."""
    return lib["loans"].orderBy(F.desc("loan_id")).limit(1)


def latest_fine(lib: Tables) -> DataFrame:
    """The fine with the greatest fine_id."""
    return lib["fines"].orderBy(F.desc("fine_id")).limit(1)


# -- yearly and monthly figures -----------------------------------------------------

def branch_circulation(lib: Tables) -> DataFrame:
    """(year, branch, loans, borrowers, books) for each branch, and for the whole
    library where ``branch`` is null.

    The branch is the first part of a copy's location.  Loans of unknown copies
    count for the library only.
    """
    branch = F.trim(F.substring_index("location", "/", 1))
    copies = lib["copies"].select("copy_id", "book_id", branch.alias("branch"), F.lit(True).alias("known"))
    loans = (distinct_loans(lib["loans"], "loan_date", "member_id", "copy_id")
             .select(F.year("loan_date").alias("year"), "member_id", "copy_id").join(copies, "copy_id", "left"))
    figures = [F.count(F.lit(1)).alias("loans"), F.count_distinct("member_id").alias("borrowers"),
               F.count_distinct("book_id").alias("books")]
    whole = loans.groupBy("year").agg(*figures).withColumn("branch", F.lit(None).cast("string"))
    columns = ["year", "branch", "loans", "borrowers", "books"]
    return loans.where("known").groupBy("year", "branch").agg(*figures).select(columns).unionByName(whole.select(columns))


def fines_by_month(lib: Tables) -> DataFrame:
    """(month, fines, charged, paid, unpaid, unclear) by month of return: how much was
    charged, and which part of it is paid, still owed or not known to be either.

    Fines of unknown or undated returns have no month.
    """
    def total(part: Column) -> Column:
        return F.coalesce(F.sum(F.when(part, F.col("amount"))), F.lit(0)).cast(MONEY_TOTAL)

    day = distinct_returns(lib["loan_returns"], "return_date")
    paid = F.col("paid")
    return (lib["fines"].join(day, "return_id", "left").groupBy(F.trunc("return_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("fines"), total(F.lit(True)).alias("charged"), total(paid).alias("paid"),
                 total(~paid).alias("unpaid"), total(paid.isNull()).alias("unclear")))


def member_retention(lib: Tables) -> DataFrame:
    """(first_month, months_later, members, active, active_share): of the members who
    first borrowed in a month, how many borrow again so many months later.

    Every month up to the newest loan's has a row, also if nobody came back.
    """
    month = F.trunc("loan_date", "month")
    # At most one entry per member and month, however much an account borrows.
    months = lib["loans"].groupBy("member_id").agg(F.collect_set(month).alias("months"))
    seen = months.select(F.array_min("months").alias("first_month"), F.explode("months").alias("month"))
    active = seen.groupBy("first_month", "month").agg(F.count(F.lit(1)).alias("active"))
    starts = active.where("month = first_month").select("first_month", F.col("active").alias("members"))
    newest = lib["loans"].agg(F.max(month).alias("newest"))
    grid = starts.join(F.broadcast(newest)).select("first_month", "members", F.explode(F.expr(
        "sequence(first_month, newest, interval 1 month)")).alias("month"))
    back = F.coalesce("active", F.lit(0)).cast("bigint")
    return grid.join(active, ["first_month", "month"], "left").select(
        "first_month", F.months_between("month", "first_month").cast("int").alias("months_later"), "members",
        back.alias("active"), (back / F.col("members")).alias("active_share"))
