"""Connected components of a link table.

Each round moves every node to whichever of itself and its neighbours comes first
in a random order, drawn anew each time, and keeps the links that remain between
different nodes.  Chains and stars alike lose a large part of their nodes a round,
so even long chains end after a number of rounds near the logarithm of their length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that is linked to another one.

    ``links`` holds integers ``a, b``; direction, repeats and links of a node to
    itself do not matter.  ``component`` is the lowest node that can be reached.
    """
    checkpoint_dir(links.sparkSession)
    links = _different(links)
    moves, rounds = [], 0
    while not links.isEmpty():
        rounds += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        draw = [F.struct(F.xxhash64(F.lit(rounds), c), c) for c in ("a", "b")]
        move = both.groupBy("a").agg(F.min(F.least(*[d.cast("struct<draw:bigint,node:bigint>") for d in draw]))
                                     ["node"].alias("to")).checkpoint()
        moves.append(move)
        links = _different(links.join(move, "a").select(F.col("to").alias("a"), "b")
                           .join(move.select(F.col("a").alias("b"), F.col("to").alias("end")), "b")
                           .select("a", F.col("end").alias("b")))
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # Where each node of the first round ends up: follow the moves to the last one.
    places = moves[0].select(F.col("a").alias("node"), F.col("to").alias("at"))
    for move in moves[1:]:
        places = (places.join(move.select(F.col("a").alias("at"), "to"), "at", "left")
                  .select("node", F.coalesce("to", "at").alias("at")))
    lowest = places.groupBy("at").agg(F.min("node").alias("component"))
    return places.join(lowest, "at").select("node", "component")


def _different(links: DataFrame) -> DataFrame:
    """Each link between two different nodes once, stored so that later rounds start from it."""
    return (links.where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").cast("bigint").alias("a"), F.greatest("a", "b").cast("bigint").alias("b"))
            .distinct().checkpoint())
