"""Exact copies by block naming.

Every text is cut into blocks of a fixed number of bytes.  The distinct
blocks are sorted and numbered, so a text becomes a short list of integers;
then neighbouring pairs of integers are sorted and numbered in turn, which
halves the lists, until each text is left with one integer.  Two texts get
the same integer exactly when they are the same text.  Blocks are told apart
by their SHA-256 digest, so texts themselves are never shuffled.

Only the last integers decide which texts are equal.  Names are given to distinct
keys, so a text that fills a third of the collection adds one key, and the join
that hands out names is split where a key is frequent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import row_place, stored

BLOCK_BYTES = 8192
# Names are numbered within this many buckets of keys, each a task's worth.
NAME_BUCKETS = 1 << 14


def block_digests(text: Column, block_bytes: int) -> Column:
    """Digests of the consecutive blocks of a text; null is the empty text,
    which has one empty block."""
    data = F.coalesce(text, F.lit("")).cast("binary")
    count = F.greatest(F.lit(1), F.ceil(F.octet_length(data) / F.lit(block_bytes)).cast("int"))
    return F.transform(F.sequence(F.lit(1), count), lambda i: F.sha2(
        F.substring(data, (i - 1) * block_bytes + 1, F.lit(block_bytes)), 256))


def integer_names(keys: DataFrame, key: str, level: int) -> DataFrame:
    """Number distinct ``key`` values in sorted order within buckets.  The
    bucket and the level are part of the number, so no two keys share one."""
    bucket = F.pmod(F.xxhash64(key), F.lit(NAME_BUCKETS))
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy(key))
    return (keys.select(key).distinct().withColumn("bucket", bucket)
            .select(key, (F.lit(level << 55) + F.col("bucket") * F.lit(1 << 40) + rank).alias("name")))


def _neighbours(names: Column) -> Column:
    """Adjacent pairs of a list; the last one of an odd list stands alone."""
    last = F.floor((F.size(names) - 1) / 2).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
        F.get(names, 2 * i).alias("a"), F.coalesce(F.get(names, 2 * i + 1), F.lit(-1)).alias("b")))


def name_sequences(sequences: DataFrame) -> DataFrame:
    """``id, name``: one integer name for each list of digests in ``id, blocks``."""
    items = sequences.select("id", F.posexplode("blocks").alias("at", "key"))
    level = 0
    finished = None
    while True:
        in_order = F.array_sort(F.collect_list(F.struct("at", "name")))
        lists = stored(items.join(integer_names(items, "key", level), "key").groupBy("id")
                       .agg(in_order.getField("name").alias("names")), "names")
        done = lists.where(F.size("names") == 1).select("id", F.get("names", F.lit(0)).alias("name"))
        finished = done if finished is None else finished.unionByName(done)
        rest = lists.where(F.size("names") > 1)
        if rest.isEmpty():
            return finished
        items = rest.select("id", F.posexplode(_neighbours(F.col("names"))).alias("at", "key"))
        level += 1


def find_copies(docs: DataFrame, carry: list[str], id_col: str = "doc_id", text_col: str = "text",
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every row of ``docs`` with the group of equal texts it belongs to.

    Returns ``row`` (the columns named in ``carry``) and ``copies``: ``name``,
    ``keep_id`` (greatest id among the equal texts), ``group_size`` and
    ``kept``, true for exactly one row of each group: the one with
    ``keep_id``, or one of them where rows repeat an id.  A null text counts
    as empty.  A row without an id is kept only if no equal text has one.
    ``docs`` must be read from stored tables, so that repeated reads give
    rows in the same order.
    """
    who = F.struct(F.col(id_col).alias("id"), row_place(docs).alias("place"))
    named = stored(name_sequences(docs.select(who.alias("id"), block_digests(F.col(text_col), block_bytes).alias("blocks"))),
                   "copies")
    # Written, so that the join below can split the rows of a frequent text.
    groups = stored(named.groupBy("name").agg(F.count(F.lit(1)).alias("group_size"), F.max("id").alias("keep")), "groups")
    found = named.join(groups, "name").select(F.col("id.place").alias("place"), F.struct(
        "name", F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("id.place") == F.col("keep.place")).alias("kept")).alias("copies"))
    rows = docs.select(F.struct(*[F.col(c) for c in carry]).alias("row"), row_place(docs).alias("place"))
    return rows.join(found, "place").select("row", "copies")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    return (find_copies(docs, docs.columns, id_col, text_col)
            .where("copies.kept").select("row.*"))
