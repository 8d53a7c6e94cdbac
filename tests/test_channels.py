"""Returns by channel, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from shelfwise import jobs
from shelfwise.plans.circulation import return_channel_by_month


def test_channels_are_counted_once_and_read_leniently(spark, small):
    may, june = dt.date(2024, 5, 3), dt.date(2024, 6, 30)
    returns = spark.createDataFrame(
        [(1, may), (1, may), (2, may), (3, may), (4, may), (5, june), (6, None)], "return_id bigint, return_date date")
    channels = spark.createDataFrame(
        [(1, " Kiosk "), (2, "DESK"), (3, "desk"), (4, None), (9, "kiosk"), (6, "desk")], "return_id bigint, channel string")
    found = return_channel_by_month({"loan_returns": returns, "return_channels": channels}).orderBy("month").collect()
    assert [tuple(r) for r in found] == [
        (dt.date(2024, 5, 1), 4, 1, 2, 1 / 3), (dt.date(2024, 6, 1), 1, 0, 0, None)]
    assert jobs.return_channel_by_month(spark, small).where("kiosk + desk > returns").isEmpty()
