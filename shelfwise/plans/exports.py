"""Derived tables written for other systems: the rebuilt copies table and the
denormalised loan facts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.loans import distinct_loans, first_return
from shelfwise.plans.circulation import derive_copy_status
from shelfwise.schema import MONEY_TOTAL

Tables = Mapping[str, DataFrame]

LOAN_FACT_COLUMNS = ["loan_id", "loan_date", "due_date", "member_id", "copy_id", "employee_id",
                     "book_id", "title", "category", "return_date", "days_late", "fine_total"]


def rebuild_copy_status(lib: Tables) -> DataFrame:
    """The copies table with every stored status replaced by the status the
    loans imply (on loan with an open loan, otherwise available)."""
    derived = derive_copy_status(lib).withColumnRenamed("status", "_derived")
    copies = lib["copies"]
    return (copies.join(derived, "copy_id")
            .select(*[F.col("_derived").alias("status") if c == "status" else F.col(c)
                      for c in copies.columns]))


def loan_facts(lib: Tables) -> DataFrame:
    """One row per loan with its book, category, first return and fines.

    References that do not resolve give nulls; no loan is dropped.
    """
    loans = distinct_loans(lib["loans"])
    copies = lib["copies"].select("copy_id", "book_id")
    books = lib["books"].select("book_id", "title", "category_id")
    cats = lib["categories"].select("category_id", F.col("name").alias("category"))
    fines_per_loan = (lib["loan_returns"].select("return_id", "loan_id").distinct()
                      .join(lib["fines"].select("fine_id", "amount", "return_id")
                            .dropDuplicates(["fine_id"]), "return_id")
                      .groupBy("loan_id").agg(F.sum("amount").alias("fine_total")))
    late = F.datediff("return_date", "due_date")
    return (loans
            .join(copies, "copy_id", "left")
            .join(books, "book_id", "left")
            .join(cats, "category_id", "left")
            .join(first_return(lib["loan_returns"]).select("loan_id", "return_date"), "loan_id", "left")
            .join(fines_per_loan, "loan_id", "left")
            .select("loan_id", "loan_date", "due_date", "member_id", "copy_id", "employee_id",
                    "book_id", "title", "category", "return_date",
                    F.when(F.col("return_date").isNotNull(), F.greatest(late, F.lit(0)))
                    .alias("days_late"),
                    F.coalesce("fine_total", F.lit(0)).cast(MONEY_TOTAL).alias("fine_total")))


def anonymised_loans(lib: Tables) -> DataFrame:
    """One row per loan, without its member once it is returned and owes nothing.

    Open loans and loans with an unpaid fine keep their member, so accounts, debts
    and the right to borrow stay as they are.
    """
    returns = lib["loan_returns"].select("return_id", "loan_id").distinct()
    unpaid = lib["fines"].where(F.col("paid") == F.lit(False)).select("return_id").distinct().withColumn("owes", F.lit(1))
    back = returns.join(unpaid, "return_id", "left").groupBy("loan_id").agg(F.count("owes").alias("unpaid_fines"))
    settled = F.coalesce(F.col("unpaid_fines") == 0, F.lit(False))
    return distinct_loans(lib["loans"]).join(back, "loan_id", "left").select(
        *[F.when(~settled, F.col(c)).alias(c) if c == "member_id" else F.col(c) for c in lib["loans"].columns])
