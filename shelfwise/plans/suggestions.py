"""Reading suggestions from what members borrowed.

Counting common borrowers pairs up the books of each member.  Pairs are many times
as many as loans, so they are never stored or moved: each book is sent the lists of
what its borrowers read, and counts its companions where they arrive.

An institutional account that borrowed most of the catalogue would still send nearly
every book to every other.  Such large accounts are not paired up: each book carries
the set of those that borrowed it, and what two books share through them is the size
of the common set.  Books that meet through large accounts alone are found in blocks
of books (``operators.overlap``).
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.overlap import closest_sets
from shelfwise.session import checkpoint_dir
from shelfwise.sources import store

Tables = Mapping[str, DataFrame]

# No account of fewer books counts as large, unless the caller says so.
MANY_BOOKS = 500
# Pairs of books that one task counts.
PAIRS_PER_TASK = 1 << 21


def borrowed_together(lib: Tables, k: int = 10, least: int = 2, many_books: int | None = None) -> DataFrame:
    """(book_id, companion_id, position, shared): for each book the ``k`` others
    with most common borrowers, at least ``least``; ties by lower id.

    Accounts of more than ``many_books`` books are large: by default those that alone
    would make more pairs than all members have read books.
    """
    spark = lib["loans"].sparkSession
    root = f"{checkpoint_dir(spark)}/shelfwise/borrowed_together/{uuid.uuid4().hex[:12]}"
    read = spark.read.parquet(store.publish(
        lib["loans"].select("member_id", "copy_id").join(lib["copies"].select("copy_id", "book_id"), "copy_id")
        .select("member_id", "book_id").distinct(), root, "read"))
    if many_books is None:
        many_books = max(MANY_BOOKS, math.isqrt(read.count()))
    books = read.groupBy("member_id").agg(F.count(F.lit(1)).alias("n"))
    large = books.where(F.col("n") > many_books).select("member_id")
    sets = spark.read.parquet(store.publish(
        read.join(large, "member_id", "left_semi").groupBy("book_id")
        .agg(F.sort_array(F.collect_list("member_id")).alias("accounts")), root, "accounts"))
    n_pairs = books.where(F.col("n") <= many_books).agg(F.sum(F.col("n") * F.col("n"))).first()[0] or 0

    people = read.join(large, "member_id", "left_anti").join(sets, "book_id", "left")
    met = _companions(people, math.ceil(n_pairs / PAIRS_PER_TASK) or 1).where(F.col("shared") >= least)
    through_accounts = closest_sets(
        sets.where(F.size("accounts") >= least).select(F.col("book_id").alias("id"), F.col("accounts").alias("members")),
        k, least).select(F.col("id").alias("book_id"), F.col("other").alias("companion_id"), "shared")
    # A pair found both ways has its whole count from the first.  If that was not among
    # the best, neither is the lower count from the second.
    every = (_best(met, k).drop("position").unionByName(through_accounts)
             .groupBy("book_id", "companion_id").agg(F.max("shared").cast("bigint").alias("shared")))
    return _best(every, k).select("book_id", "companion_id", "position", "shared")


def _companions(people: DataFrame, tasks: int) -> DataFrame:
    """(book_id, companion_id, shared) of every two books with a common borrower among
    ``people`` (``member_id, book_id, accounts``), both ways round.

    A member's books are listed by the large accounts that borrowed them, so that what a
    book has in common with a list through those accounts is found once for the list.
    """
    lists = (people.groupBy("member_id", F.col("accounts").alias("their_accounts"))
             .agg(F.collect_list("book_id").alias("companions")))
    common = F.coalesce(F.size(F.array_intersect("accounts", "their_accounts")), F.lit(0))
    sent = (people.join(lists, "member_id")
            .select("book_id", F.when(F.col("accounts").isNull() | F.col("their_accounts").isNull(), 0)
                    .otherwise(common).alias("common"), "companions")
            .repartition(tasks, "book_id"))
    return (sent.select("book_id", "common", F.explode("companions").alias("companion_id"))
            .where(F.col("book_id") != F.col("companion_id"))
            .groupBy("book_id", "companion_id")
            .agg((F.count(F.lit(1)) + F.max("common")).alias("shared")))


def _best(pairs: DataFrame, k: int) -> DataFrame:
    """The first ``k`` companions of each book, with their ``position``."""
    best = Window.partitionBy("book_id").orderBy(F.desc("shared"), "companion_id")
    return pairs.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
