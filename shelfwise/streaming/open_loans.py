"""Which loans are open, followed from the loan and return feeds in keyed state.

Most loans of a library are closed, and a feed may repeat any of them years later.
A closed loan therefore stays in the state as one bit; only open loans keep their
copy.  Loans are dealt out by the last bits of their id, so that the newest ones,
which most events are about, do not meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

# An id is a block, a place in it and a lane; the loans of one block and lane share
# a row of state.
LANE_BITS, PLACE_BITS = 8, 15
PLACES = 1 << PLACE_BITS

STATE = "closed binary, returned_early binary, open_places binary, open_copies binary"
CHANGES = "copy_id bigint, change int"


def loan_place() -> tuple[Column, Column, Column]:
    """The block, lane and place of a row's ``loan_id``."""
    loan = F.col("loan_id")
    return (F.shiftright(loan, LANE_BITS + PLACE_BITS).alias("block"), loan.bitwiseAND((1 << LANE_BITS) - 1).alias("lane"),
            F.shiftright(loan, LANE_BITS).bitwiseAND(PLACES - 1).cast("int").alias("place"))


def open_loan_changes(loans: DataFrame, returns: DataFrame) -> DataFrame:
    """(copy_id, change) as loans and returns arrive, in any order and any number of
    times: 1 for a new open loan, -1 when it closes, 0 for one that had come back
    before it was heard of.

    Loans without an id or a copy, and returns without a loan, change nothing.
    """
    def events(feed: DataFrame, copy: Column, is_return: bool) -> DataFrame:
        return feed.where(F.col("loan_id").isNotNull() & copy.isNotNull()).select(
            *loan_place(), copy.cast("bigint").alias("copy_id"), F.lit(is_return).alias("is_return"))

    both = events(loans, F.col("copy_id"), False).unionByName(events(returns, F.lit(0), True))
    return both.groupBy("block", "lane").applyInPandasWithState(follow, CHANGES, STATE, "append", "NoTimeout")


def follow(key: tuple, events: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Bring one row of state up to date and tell what changed."""
    closed, early, is_open = (np.zeros(PLACES, bool) for _ in range(3))
    copy_of = np.zeros(PLACES, np.int64)
    if state.exists:
        was_closed, was_early, places, copies = map(bytes, state.get)
        closed, early = _flags(was_closed), _flags(was_early)
        places = np.frombuffer(places, np.uint16)
        is_open[places], copy_of[places] = True, np.frombuffer(copies, np.int64)
    for batch in events:
        lent = batch[~batch["is_return"]].drop_duplicates("place")
        place, copy = lent["place"].to_numpy(), lent["copy_id"].to_numpy()
        new = ~(closed[place] | is_open[place])
        place, copy = place[new], copy[new]
        back = early[place]
        copy_of[place], is_open[place], closed[place], early[place] = copy, ~back, back, False
        yield pd.DataFrame({"copy_id": copy, "change": np.where(back, 0, 1)})

        place = batch.loc[batch["is_return"], "place"].drop_duplicates().to_numpy()
        ends = place[is_open[place]]
        early[place[~(is_open[place] | closed[place])]] = True
        is_open[ends], closed[ends] = False, True
        yield pd.DataFrame({"copy_id": copy_of[ends], "change": np.full(len(ends), -1)})
    places = np.flatnonzero(is_open)
    state.update((np.packbits(closed).tobytes(), np.packbits(early).tobytes(),
                  places.astype(np.uint16).tobytes(), copy_of[places].tobytes()))


def _flags(packed: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8)).astype(bool)
