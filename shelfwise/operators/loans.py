"""Building blocks over the circulation facts.

The export delivers some loans and returns twice.  Rows that share a loan_id
(or a return_id) are identical, so one row per id is the de-duplicated fact.
A loan is open while no loan_returns row names it, whatever that row's date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_loans(loans: DataFrame, *cols: str) -> DataFrame:
    """One row per loan_id, keeping ``cols`` (all columns if none given)."""
    keep = ["loan_id", *[c for c in cols if c != "loan_id"]] if cols else loans.columns
    return loans.select(*keep).dropDuplicates(["loan_id"])


def distinct_returns(returns: DataFrame, *cols: str) -> DataFrame:
    """One row per return_id, keeping ``cols`` (all columns if none given)."""
    keep = ["return_id", *[c for c in cols if c != "return_id"]] if cols else returns.columns
    return returns.select(*keep).dropDuplicates(["return_id"])


def open_loans(loans: DataFrame, returns: DataFrame, *cols: str) -> DataFrame:
    """Loans with no return row, one row per loan_id."""
    closed = returns.select("loan_id")
    return distinct_loans(loans, *cols).join(closed, "loan_id", "left_anti")


def open_loans_by_copy(loans: DataFrame, returns: DataFrame) -> DataFrame:
    """(copy_id, open_loans): number of open loans per copy that has any."""
    return (open_loans(loans, returns, "copy_id")
            .groupBy("copy_id").agg(F.count(F.lit(1)).alias("open_loans")))


def first_return(returns: DataFrame) -> DataFrame:
    """(loan_id, return_date, return_rows): earliest non-null return date per loan.

    ``return_date`` is null when every return row of the loan lacks a date.
    """
    return (returns.groupBy("loan_id")
            .agg(F.min("return_date").alias("return_date"),
                 F.count(F.lit(1)).alias("return_rows")))


def loan_books(loans: DataFrame, copies: DataFrame, *cols: str) -> DataFrame:
    """Distinct loans with the book_id of their copy; loans of unknown copies drop."""
    return (distinct_loans(loans, "copy_id", *cols)
            .join(copies.select("copy_id", "book_id"), "copy_id"))


def owing_members(loans: DataFrame, returns: DataFrame, fines: DataFrame) -> DataFrame:
    """Distinct member_ids with at least one fine whose paid flag is false.

    A null paid flag is neither paid nor unpaid and does not count.
    """
    unpaid = fines.where(F.col("paid") == F.lit(False)).select("return_id").distinct()
    return (unpaid
            .join(returns.select("return_id", "loan_id").distinct(), "return_id")
            .select("loan_id").distinct()
            .join(loans.select("loan_id", "member_id").distinct(), "loan_id")
            .select("member_id").distinct())


def unpaid_fines_by_member(loans: DataFrame, returns: DataFrame, fines: DataFrame) -> DataFrame:
    """Distinct unpaid fines with the member_id of their loan:
    (fine_id, amount, member_id)."""
    unpaid = (fines.where(F.col("paid") == F.lit(False))
              .select("fine_id", "amount", "return_id").dropDuplicates(["fine_id"]))
    return (unpaid
            .join(distinct_returns(returns, "loan_id"), "return_id")
            .join(distinct_loans(loans, "member_id"), "loan_id")
            .select("fine_id", "amount", "member_id"))
