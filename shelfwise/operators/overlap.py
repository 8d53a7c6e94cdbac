"""The sets that share most with each set, compared in blocks.

Sets that share members with nearly all others would give a row for every pair if
they were joined on their members.  Here two blocks of sets are multiplied as
matrices, and only each set's closest ones leave the task.  A block holds a bounded
number of sets and members, so the number of blocks grows with the data and the
memory of a task does not.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SETS_PER_BLOCK = 2048
MEMBERS_PER_BLOCK = 1 << 22
# Members that are held in the matrices at a time.
COLUMNS = 4096


def closest_sets(sets: DataFrame, k: int, least: int, sets_per_block: int = SETS_PER_BLOCK) -> DataFrame:
    """(id, other, shared): for each set the ``k`` others with most common members,
    at least ``least``; ties by lower id.

    ``sets`` holds ``id bigint, members array<bigint>``, ids and members of a set once.
    """
    size = sets.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("members")), F.lit(0))).first()
    blocks = max(1, math.ceil(size[0] / sets_per_block), math.ceil(size[1] / MEMBERS_PER_BLOCK))
    # A set goes wherever its block meets another one, or itself.
    meeting = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = (sets.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
             .withColumn("with", meeting)
             .select("id", "members", "block", F.least("block", "with").alias("first"), F.greatest("block", "with").alias("second")))

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        one, two = (group[group["block"] == block] for block in key[:2])
        shared = common_members(one["members"], two["members"])
        found = [closest(one["id"].to_numpy(), two["id"].to_numpy(), shared, k, least)]
        if key[0] != key[1]:
            found.append(closest(two["id"].to_numpy(), one["id"].to_numpy(), shared.T, k, least))
        return pd.concat(found)

    near = dealt.groupBy("first", "second").applyInPandas(compare, "id bigint, other bigint, shared bigint")
    best = Window.partitionBy("id").orderBy(F.desc("shared"), "other")
    return near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place")


def common_members(one: Iterable[np.ndarray], two: Iterable[np.ndarray]) -> np.ndarray:
    """How many members each set of ``one`` has in common with each of ``two``."""
    sides = [(np.repeat(np.arange(len(side)), [len(s) for s in side]), np.concatenate([*side, np.empty(0, np.int64)]))
             for side in (list(one), list(two))]
    # Members of one side only have no part in the result.
    both = np.intersect1d(sides[0][1], sides[1][1])
    shared = np.zeros((len(one), len(two)), np.int64)
    for at in range(0, len(both), COLUMNS):
        some, marks = both[at:at + COLUMNS], []
        for (row, member), rows in zip(sides, shared.shape, strict=True):
            column = np.minimum(np.searchsorted(some, member), len(some) - 1)
            here = some[column] == member
            marks.append(np.zeros((rows, len(some)), np.float32))
            marks[-1][row[here], column[here]] = 1
        shared += (marks[0] @ marks[1].T).astype(np.int64)
    return shared


def closest(ids: np.ndarray, others: np.ndarray, shared: np.ndarray, k: int, least: int) -> pd.DataFrame:
    """The best ``k`` of ``others`` (ascending) for each of ``ids``."""
    n = len(others)
    rank = np.where((shared >= least) & (ids[:, None] != others), shared * n + np.arange(n)[::-1], -1)
    if n > k:
        top = np.argpartition(-rank, k - 1, axis=1)[:, :k]
    else:
        top = np.broadcast_to(np.arange(n), rank.shape)
    row, place = np.nonzero(np.take_along_axis(rank, top, axis=1) >= 0)
    column = top[row, place]
    return pd.DataFrame({"id": ids[row], "other": others[column], "shared": shared[row, column]})
