"""What the desk tells members: overdue notices and places in the queue."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import DAILY_RATE, as_date, days_between
from shelfwise.plans.circulation import EXPORT_DAY, overdue_open_loans
from shelfwise.plans.desk import reservation_batch
from shelfwise.schema import MONEY_TOTAL

Tables = Mapping[str, DataFrame]

QUEUE_DAY = dt.date(2026, 11, 30)


def overdue_notices(lib: Tables, as_of: dt.date | str = EXPORT_DAY,
                    daily_rate: Decimal = DAILY_RATE) -> DataFrame:
    """One notice per member with open loans due before ``as_of``: contact
    details, the loans by due date, and the fees accrued so far."""
    titles = (lib["copies"].select("copy_id", "book_id")
              .join(lib["books"].select("book_id", "title"), "book_id"))
    items = (overdue_open_loans(lib, as_of, daily_rate).join(titles, "copy_id", "left")
             .select("member_id", "accrued", F.struct("due_date", "loan_id", "title", "accrued").alias("item")))
    per_member = items.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("overdue_loans"),
        F.sum("accrued").cast(MONEY_TOTAL).alias("accrued_total"),
        F.sort_array(F.collect_list("item")).alias("items"))
    ordered = F.transform("items", lambda i: F.struct(
        i["loan_id"].alias("loan_id"), i["title"].alias("title"),
        i["due_date"].alias("due_date"), i["accrued"].alias("accrued")))
    return (lib["members"].join(per_member, "member_id")
            .select("member_id", "name", "phone", "email", "overdue_loans", "accrued_total",
                    ordered.alias("items")))


def member_reservation_queue(lib: Tables, as_of: dt.date | str = QUEUE_DAY) -> DataFrame:
    """Every accepted reservation with its place in its copy's queue, in order
    of arrival, and the days waited until ``as_of``."""
    holds = reservation_batch(lib).appended["reservations"]
    arrival = Window.partitionBy("copy_id").orderBy("reservation_id")
    return (holds.withColumn("position", F.row_number().over(arrival))
            .join(lib["members"].select("member_id", F.col("name").alias("member")), "member_id")
            .select("copy_id", "position", "reservation_id", "member_id", "member", "reservation_date",
                    days_between(as_date(as_of), "reservation_date").alias("wait_days")))
