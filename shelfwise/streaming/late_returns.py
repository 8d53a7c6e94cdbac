"""Which returns are late, found as loans and returns arrive, in keyed state.

Any loan may be named again years later, so every due date is kept.  A row of state
holds those of many loans, dealt out as in ``streaming.open_loans``, in a few bytes
each.  Of the returns only those stay that were late, so that none is told twice, and
those whose loan is not known yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from shelfwise.streaming.open_loans import LANE_BITS, PLACE_BITS, PLACES, loan_place

STATE = "places binary, due_days binary, told binary, waiting binary"
LATE = "return_id bigint, loan_id bigint, days_late int"
UNKNOWN = np.iinfo(np.int32).min
WAITING = np.dtype([("return_id", np.int64), ("day", np.int32), ("place", np.int32)])


def late_returns(loans: DataFrame, returns: DataFrame) -> DataFrame:
    """(return_id, loan_id, days_late), once for each late return, in any order of the
    feeds and however often they repeat a row.

    Rows without an id, a loan or a date tell nothing.
    """
    due = loans.select(*loan_place(), F.lit(None).cast("bigint").alias("return_id"), F.unix_date("due_date").alias("day"))
    back = (returns.where(F.col("return_id").isNotNull())
            .select(*loan_place(), "return_id", F.unix_date("return_date").alias("day")))
    events = (due.unionByName(back).where(F.col("block").isNotNull() & F.col("day").isNotNull())
              .withColumn("is_return", F.col("return_id").isNotNull())
              .withColumn("return_id", F.coalesce("return_id", F.lit(0))))
    return events.groupBy("block", "lane").applyInPandasWithState(follow, LATE, STATE, "append", "NoTimeout")


def follow(key: tuple, events: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Bring one row of state up to date and tell which returns turned out late."""
    due = np.full(PLACES, UNKNOWN, np.int32)
    told, waiting = np.empty(0, np.int64), np.empty(0, WAITING)
    if state.exists:
        places, days, was_told, was_waiting = map(bytes, state.get)
        due[np.frombuffer(places, np.uint16)] = np.frombuffer(days, np.int32)
        told, waiting = np.frombuffer(was_told, np.int64), np.frombuffer(was_waiting, WAITING)
    new = pd.concat(events)
    lent = new[~new["is_return"]]
    due[lent["place"]] = lent["day"]
    back = pd.concat([pd.DataFrame(waiting), new.loc[new["is_return"], list(WAITING.names)]]).drop_duplicates("return_id")
    due_day = due[back["place"]]
    known = due_day != UNKNOWN
    late = known & (back["day"] > due_day) & ~back["return_id"].isin(told)
    found = back[late]
    block, lane = key
    first = (int(block) << (LANE_BITS + PLACE_BITS)) + int(lane)
    yield pd.DataFrame({"return_id": found["return_id"],
                        "loan_id": first + found["place"].astype(np.int64) * (1 << LANE_BITS),
                        "days_late": found["day"] - due_day[late]})
    places = np.flatnonzero(due != UNKNOWN)
    state.update((places.astype(np.uint16).tobytes(), due[places].tobytes(),
                  np.concatenate([told, found["return_id"]]).astype(np.int64).tobytes(),
                  back[~known].to_records(index=False).astype(WAITING).tobytes()))
