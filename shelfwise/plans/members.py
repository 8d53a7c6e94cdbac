"""Member accounts: loan counts, open loans, debts and eligibility.

The library's per-member lookups (lifetime loans, outstanding fines) are
answered for every member in one pass: the facts are aggregated to one row
per member first (map-side partial aggregation absorbs heavy borrowers such
as the institutional account) and only then joined to ``members``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import as_date
from shelfwise.operators.loans import (
    distinct_loans, open_loans, owing_members, unpaid_fines_by_member,
)
from shelfwise.schema import MONEY_TOTAL

Tables = Mapping[str, DataFrame]

# Most loans a member may hold at once.
MAX_OPEN = 3
EXPORT_DAY = dt.date(2026, 11, 1)


def _per_member(lib: Tables, counts: DataFrame, col: str, default: Column) -> DataFrame:
    return (lib["members"].select("member_id")
            .join(counts, "member_id", "left")
            .select("member_id", F.coalesce(F.col(col), default).alias(col)))


def member_loan_counts(lib: Tables) -> DataFrame:
    """(member_id, loan_count): lifetime distinct loans, 0 if none."""
    counts = (lib["loans"].groupBy("member_id")
              .agg(F.count_distinct("loan_id").alias("loan_count")))
    return _per_member(lib, counts, "loan_count", F.lit(0).cast("bigint"))


def member_loan_count(lib: Tables, member_id: int) -> DataFrame:
    """One row (loan_count) for a single member id; 0 when unknown."""
    n = (lib["loans"].where(F.col("member_id") == F.lit(member_id))
         .agg(F.count_distinct("loan_id").alias("loan_count")))
    return n


def total_fines(lib: Tables) -> DataFrame:
    """(total): sum of every fine amount, paid or not; 0.00 on no fines."""
    return (lib["fines"].agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_TOTAL).alias("total")))


def members_owing(lib: Tables) -> DataFrame:
    """(member_id, has_unpaid_fines) for every member; never null."""
    owing = (owing_members(lib["loans"], lib["loan_returns"], lib["fines"])
             .withColumn("has_unpaid_fines", F.lit(True)))
    return _per_member(lib, owing, "has_unpaid_fines", F.lit(False))


def has_unpaid_fines(lib: Tables, member_id: int) -> DataFrame:
    """One row (has_unpaid_fines) for a single member id; false when unknown."""
    loans = lib["loans"].where(F.col("member_id") == F.lit(member_id))
    owing = owing_members(loans, lib["loan_returns"], lib["fines"])
    return owing.agg((F.count(F.lit(1)) > 0).alias("has_unpaid_fines"))


def open_loan_counts(lib: Tables) -> DataFrame:
    """(member_id, open_loans): loans still out per member, 0 if none."""
    counts = (open_loans(lib["loans"], lib["loan_returns"], "member_id")
              .groupBy("member_id").agg(F.count(F.lit(1)).alias("open_loans")))
    return _per_member(lib, counts, "open_loans", F.lit(0).cast("bigint"))


def eligible_members(lib: Tables, max_open: int = MAX_OPEN) -> DataFrame:
    """(member_id) of members with fewer than ``max_open`` open loans and no
    unpaid fine, by id."""
    busy = (open_loans(lib["loans"], lib["loan_returns"], "member_id")
            .groupBy("member_id").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= max_open).select("member_id"))
    owing = owing_members(lib["loans"], lib["loan_returns"], lib["fines"])
    return (lib["members"].select("member_id")
            .join(busy, "member_id", "left_anti")
            .join(owing, "member_id", "left_anti")
            .orderBy("member_id"))


def member_debt(lib: Tables) -> DataFrame:
    """(member_id, unpaid_count, unpaid_total) for members who owe."""
    unpaid = unpaid_fines_by_member(lib["loans"], lib["loan_returns"], lib["fines"])
    return (unpaid.groupBy("member_id")
            .agg(F.count(F.lit(1)).alias("unpaid_count"),
                 F.sum("amount").cast(MONEY_TOTAL).alias("unpaid_total"))
            .join(lib["members"].select("member_id"), "member_id"))


def member_accounts(lib: Tables, max_open: int = MAX_OPEN) -> DataFrame:
    """One account line per member: lifetime and open loans, unpaid debt,
    and whether they may borrow now."""
    loans = lib["loans"]
    lifetime = loans.groupBy("member_id").agg(F.count_distinct("loan_id").alias("loan_count"))
    out = (open_loans(loans, lib["loan_returns"], "member_id")
           .groupBy("member_id").agg(F.count(F.lit(1)).alias("open_loans")))
    unpaid = unpaid_fines_by_member(loans, lib["loan_returns"], lib["fines"])
    debt = (unpaid.groupBy("member_id")
            .agg(F.sum("amount").alias("unpaid_total"), F.count(F.lit(1)).alias("unpaid_count")))
    zero = F.lit(0).cast("bigint")
    return (lib["members"].select("member_id", "name")
            .join(lifetime, "member_id", "left")
            .join(out, "member_id", "left")
            .join(debt, "member_id", "left")
            .select("member_id", "name",
                    F.coalesce("loan_count", zero).alias("loan_count"),
                    F.coalesce("open_loans", zero).alias("open_loans"),
                    F.coalesce("unpaid_total", F.lit(0)).cast(MONEY_TOTAL).alias("unpaid_total"),
                    ((F.coalesce("open_loans", zero) < max_open)
                     & F.col("unpaid_count").isNull()).alias("eligible")))


def other_members(lib: Tables) -> DataFrame:
    """(member_id) of members other than the borrower of the last-entered
    loan (greatest loan_id), by id; empty when there are no loans."""
    last_borrower = lib["loans"].select(F.max_by("member_id", "loan_id")).scalar()
    return (lib["members"].select("member_id")
            .where(F.col("member_id") != last_borrower)
            .orderBy("member_id"))


def member_activity(lib: Tables) -> DataFrame:
    """First and last loan dates, loans and distinct books per borrower."""
    loans = lib["loans"].select("loan_id", "loan_date", "member_id", "copy_id")
    with_book = loans.join(lib["copies"].select("copy_id", "book_id"), "copy_id", "left")
    return (with_book.groupBy("member_id")
            .agg(F.min("loan_date").alias("first_loan"),
                 F.max("loan_date").alias("last_loan"),
                 F.count_distinct("loan_id").alias("loans"),
                 F.count_distinct("book_id").alias("distinct_books")))


def rank_from_counts(counts: DataFrame, value: str, k: int) -> DataFrame:
    """Rows of ``counts`` whose competition rank by ``value`` (descending) is
    within ``k``, with the rank added.

    The rank of a row is 1 + the number of rows with a strictly greater value.
    It is computed from the histogram of values (one row per distinct value),
    which stays small however many rows there are, so no window runs over the
    rows themselves; the ranked values are then joined back.
    """
    hist = counts.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (hist.withColumn("rank", (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int"))
             .where(F.col("rank") <= k).select(value, "rank"))
    return counts.join(F.broadcast(ranks), value)


def top_borrowers(lib: Tables, as_of: dt.date | str = EXPORT_DAY, k: int = 100) -> DataFrame:
    """Members with the most loans in the twelve months before ``as_of``,
    ties at the boundary kept: (member_id, name, loans, rank)."""
    day = as_date(as_of)
    recent = (lib["loans"]
              .where((F.col("loan_date") >= F.add_months(day, -12)) & (F.col("loan_date") < day))
              .groupBy("member_id").agg(F.count_distinct("loan_id").alias("loans"))
              .join(lib["members"].select("member_id", "name"), "member_id"))
    return rank_from_counts(recent, "loans", k).select("member_id", "name", "loans", "rank")
