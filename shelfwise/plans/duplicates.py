"""Entries that stand for the same thing: a member's second account, a book's other editions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.components import components

Tables = Mapping[str, DataFrame]


def plain(text: str) -> Column:
    """A text without outer spaces, in lower case."""
    return F.lower(F.trim(text))


# -- member accounts ----------------------------------------------------------------

def surviving_accounts(members: DataFrame) -> DataFrame:
    """(member_id, survivor_id) of every account that is merged into another one.

    Accounts with the same email, apart from case and outer spaces, belong to one
    person; the one with the lowest id stays.  Accounts without an email stay.
    """
    mail = members.select("member_id", plain("email").alias("mail")).where("mail <> ''")
    first = (mail.groupBy("mail").agg(F.min("member_id").alias("survivor_id"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n"))
    return mail.join(first, "mail").where("member_id <> survivor_id").select("member_id", "survivor_id")


def merged_tables(lib: Tables, merged: DataFrame) -> dict[str, DataFrame]:
    """Members without the merged accounts, and loans and counter requests that name
    the account that stays instead; all else as it was."""
    def renamed(table: str) -> DataFrame:
        rows = lib[table]
        return rows.join(merged, "member_id", "left").select(*[
            F.coalesce("survivor_id", "member_id").alias(c) if c == "member_id" else F.col(c) for c in rows.columns])

    return {"members": lib["members"].join(merged, "member_id", "left_anti").select(*lib["members"].columns),
            "loans": renamed("loans"), "desk_requests": renamed("desk_requests")}


def merge_report(lib: Tables, merged: DataFrame) -> DataFrame:
    """(member_id, survivor_id, moved_loans) for every account before the merge."""
    moved = (lib["loans"].join(merged, "member_id", "left_semi").select("member_id", "loan_id").distinct()
             .groupBy("member_id").agg(F.count(F.lit(1)).alias("moved_loans")))
    return (lib["members"].select("member_id").join(merged, "member_id", "left").join(moved, "member_id", "left")
            .select("member_id", F.coalesce("survivor_id", "member_id").alias("survivor_id"),
                    F.coalesce("moved_loans", F.lit(0)).cast("bigint").alias("moved_loans")))


# -- editions ------------------------------------------------------------------------

def group_editions(lib: Tables) -> DataFrame:
    """(book_id, work_id, editions): the work each book is an edition of.

    Books with the same title, apart from case and outer spaces, are editions of one
    work if they share an author, or are joined by other editions that do.
    """
    titles = lib["books"].select("book_id", plain("title").alias("name")).where("name IS NOT NULL")
    written = lib["book_authors"].select("book_id", "author_id").distinct().join(titles, "book_id")
    # All books of one title and author are linked to the first of them, so that
    # there are never more links than authorships.
    first = written.groupBy("name", "author_id").agg(F.min("book_id").alias("b"))
    links = written.join(first, ["name", "author_id"]).select(F.col("book_id").alias("a"), "b")
    works = components(links).select(F.col("node").alias("book_id"), F.col("component").alias("work_id"))
    sizes = works.groupBy("work_id").agg(F.count(F.lit(1)).alias("editions"))
    return (lib["books"].select("book_id").join(works.join(sizes, "work_id"), "book_id", "left")
            .select("book_id", F.coalesce("work_id", "book_id").alias("work_id"),
                    F.coalesce("editions", F.lit(1)).cast("bigint").alias("editions")))
