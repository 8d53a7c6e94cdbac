"""The collection over time: what is out, what came back unrecorded, how old it is."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import as_date
from shelfwise.operators.loans import distinct_loans, first_return
from shelfwise.plans.circulation import EXPORT_DAY

Tables = Mapping[str, DataFrame]

FIRST_DAY, LAST_DAY = dt.date(2019, 1, 1), dt.date(2026, 10, 31)


def infer_missing_returns(lib: Tables) -> DataFrame:
    """Open loans whose copy was lent again: it came back by the day of the next
    loan, so the return was never keyed in."""
    returned = lib["loan_returns"].select("loan_id").distinct().withColumn("returned", F.lit(True))
    loans = (distinct_loans(lib["loans"], "member_id", "copy_id", "loan_date")
             .join(returned, "loan_id", "left"))
    per_copy = Window.partitionBy("copy_id").orderBy("loan_date", "loan_id")
    following = F.lead(F.struct("loan_id", "loan_date")).over(per_copy)
    return (loans.withColumn("next", following)
            .where(F.col("returned").isNull() & F.col("next").isNotNull())
            .select("loan_id", "member_id", "copy_id", F.col("next.loan_id").alias("next_loan_id"),
                    F.col("next.loan_date").alias("return_date")))


def daily_loans_out(lib: Tables, first_day: dt.date | str = FIRST_DAY,
                    last_day: dt.date | str = LAST_DAY) -> DataFrame:
    """(day, lent, returned, out, overdue) for every day of a period.

    Each loan changes the balance on at most three days: when it is made, when
    it becomes overdue and when it ends.  The changes are summed per day, and
    only the calendar (one row per day) is added up in order.
    """
    start, end = F.col("loan_date"), F.col("return_date")
    loans = (distinct_loans(lib["loans"], "loan_date", "due_date")
             .join(first_return(lib["loan_returns"]), "loan_id", "left"))
    late_from = F.greatest(start, F.date_add("due_date", 1))
    never_ends = F.col("return_rows").isNull()
    goes_out = F.coalesce(never_ends | (end > start), F.lit(False)).cast("bigint")
    gets_late = F.coalesce(never_ends | (end > late_from), F.lit(False)).cast("bigint")

    def change(day, lent=0, returned=0, out=0, overdue=0):
        values = {"lent": lent, "returned": returned, "out": out, "overdue": overdue}
        return F.struct(day.alias("day"), *[
            (F.lit(v) if isinstance(v, int) else v).cast("bigint").alias(n) for n, v in values.items()])

    changes = F.array(change(start, lent=1, out=goes_out), change(late_from, overdue=gets_late),
                      change(end, returned=1, out=-goes_out, overdue=-gets_late))
    per_day = (loans.select(F.explode(changes).alias("change")).select("change.*")
               .where(F.col("day").isNotNull()).groupBy("day")
               .agg(*[F.sum(c).alias(c) for c in ("lent", "returned", "out", "overdue")]))
    calendar = lib["loans"].sparkSession.range(1).select(
        F.explode(F.sequence(as_date(first_day), as_date(last_day))).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast("bigint")
    return (per_day.join(calendar, "day", "full")
            .select("day", F.coalesce("lent", zero).alias("lent"), F.coalesce("returned", zero).alias("returned"),
                    F.coalesce(F.sum("out").over(so_far), zero).alias("out"),
                    F.coalesce(F.sum("overdue").over(so_far), zero).alias("overdue"))
            .where(F.col("day").between(as_date(first_day), as_date(last_day))))


def stock_age_profile(lib: Tables, as_of: dt.date | str = EXPORT_DAY) -> DataFrame:
    """(category, age_years, copies, idle): copies by category and completed
    years since they were acquired; ``idle`` ones had no loan in the last year."""
    day, since = as_date(as_of), F.col("acquired_on")
    bought = lib["copy_acquisitions"].groupBy("copy_id").agg(F.min("acquired_on").alias("acquired_on"))
    lent = (lib["loans"].where((F.col("loan_date") >= F.add_months(day, -12)) & (F.col("loan_date") < day))
            .select("copy_id").distinct().withColumn("lent", F.lit(True)))
    categories = (lib["books"].select("book_id", "category_id")
                  .join(lib["categories"].select("category_id", F.col("name").alias("category")), "category_id"))
    before_birthday = (F.month(day) * 100 + F.day(day)) < (F.month(since) * 100 + F.day(since))
    years = F.year(day) - F.year(since) - before_birthday.cast("int")
    return (lib["copies"].select("copy_id", "book_id").join(bought, "copy_id", "left")
            .join(lent, "copy_id", "left").join(categories, "book_id", "left")
            .groupBy("category", F.when(since <= day, years).alias("age_years"))
            .agg(F.count(F.lit(1)).alias("copies"), F.count(F.when(F.col("lent").isNull(), True)).alias("idle")))


def titles_sold_out(lib: Tables, first_day: dt.date | str = dt.date(2025, 11, 1),
                    last_day: dt.date | str = LAST_DAY) -> DataFrame:
    """(book_id, title, copies, peak_out, sold_out_days) of every book with copies:
    the most copies that were out on one day of a period, and the days all were.

    A loan ends on its first dated return, or when its copy was lent again without
    one.  Loans of a copy are cut so that they do not overlap; what is left changes
    its book's balance on two days.  Per copy and per book at most one row a day of
    the period is put in order, however often a title is lent.
    """
    first, after = as_date(first_day), F.date_add(as_date(last_day), 1)
    inferred = infer_missing_returns(lib).select("loan_id", F.col("return_date").alias("lent_again"))
    # Loans without a return row stay out until the copy is lent again, if ever.
    end = F.when(F.col("return_rows").isNull(), F.coalesce("lent_again", after)).otherwise(F.col("return_date"))
    spans = (distinct_loans(lib["loans"], "copy_id", "loan_date").where(F.col("loan_date") < after)
             .join(first_return(lib["loan_returns"]), "loan_id", "left").join(inferred, "loan_id", "left")
             .select("copy_id", F.greatest("loan_date", first).alias("start"), F.least(end, after).alias("end"), end.alias("back"))
             .where("back IS NOT NULL AND start < end")
             .groupBy("copy_id", "start").agg(F.max("end").alias("end")))
    earlier = Window.partitionBy("copy_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    apart = (spans.withColumn("start", F.greatest("start", F.max("end").over(earlier))).where("start < end")
             .join(lib["copies"].select("copy_id", "book_id"), "copy_id"))
    change = F.explode(F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("change")),
                               F.struct(F.col("end").alias("day"), F.lit(-1).alias("change"))))
    days = (apart.select("book_id", change.alias("c")).groupBy("book_id", F.col("c.day").alias("day"))
            .agg(F.sum("c.change").alias("change")))
    in_order = Window.partitionBy("book_id").orderBy("day")
    stock = lib["copies"].groupBy("book_id").agg(F.count(F.lit(1)).alias("copies"))
    balance = (days.select("book_id", F.sum("change").over(in_order).alias("out"),
                           F.datediff(F.lead("day").over(in_order), "day").alias("lasts"))
               .join(stock, "book_id"))
    figures = balance.groupBy("book_id").agg(
        F.max("out").alias("peak_out"), F.sum(F.when(F.col("out") == F.col("copies"), F.col("lasts"))).alias("sold_out_days"))
    return (lib["books"].select("book_id", "title").join(stock, "book_id").join(figures, "book_id", "left")
            .select("book_id", "title", "copies", F.coalesce("peak_out", F.lit(0)).cast("bigint").alias("peak_out"),
                    F.coalesce("sold_out_days", F.lit(0)).cast("int").alias("sold_out_days")))
