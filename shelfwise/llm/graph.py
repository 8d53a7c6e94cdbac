"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``id, root`` for every id that ``links`` (``a, b``) connects to a smaller
    one: ``root`` is the smallest id it can reach.

    Every link points from the greater id to the smaller.  In each round an id
    with several roots keeps the smallest and links the others to it, and every
    id is passed on to the root of its root, which halves all chains.  The
    rounds end when nothing has moved.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root"))
    while True:
        low = F.min("root").over(Window.partitionBy("id"))
        pointed = links.select("id", "root", low.alias("low")).select(F.explode(F.array(
            F.struct("id", F.col("low").alias("root"), F.lit(False).alias("moved")),
            F.struct(F.col("root").alias("id"), F.col("low").alias("root"), F.lit(True).alias("moved"))))
            .alias("link")).select("link.*").where("id <> root")
        pointed = pointed.groupBy("id", "root").agg(F.max("moved").alias("moved"))
        above = pointed.select(F.col("id").alias("root"), F.col("root").alias("above"))
        links = stored(pointed.join(above, "root", "left").select(
            "id", F.coalesce("above", "root").alias("root"),
            (F.col("moved") | F.col("above").isNotNull()).alias("moved")), "links")
        if links.where("moved").isEmpty():
            return links.select("id", "root")
