"""Fill-in-the-middle examples: the model sees both ends and writes the middle.

A text is cut at two of its code points into prefix, middle and suffix, which
are written in another order behind marks.  Texts are stored as UTF-8, so a cut
after so many code points must first be found among the bytes.  Every text gets
a set of the byte offsets at which a code point begins.  The set is split into
containers of 65,536 offsets, each kept in the smallest of three forms: a list
of offsets, a bitmap, or runs of neighbouring offsets (plain ASCII is one run).
A search in the containers' running totals and a selection inside one of them
give the offset of any code point.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.texts import text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SPAN = 1 << 16
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20


@dataclass
class OffsetList:
    offsets: np.ndarray

    def select(self, rank: int) -> int:
        return int(self.offsets[rank])


@dataclass
class Bitmap:
    """``before``: how many offsets lie in front of each 64-bit word."""

    words: np.ndarray
    before: np.ndarray

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self.before, rank, "right")) - 1
        bits = np.flatnonzero(np.unpackbits(self.words[word:word + 1].view(np.uint8), bitorder="little"))
        return 64 * word + int(bits[rank - self.before[word]])


@dataclass
class Runs:
    """``before``: how many offsets lie in front of each run."""

    first: np.ndarray
    before: np.ndarray

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, "right")) - 1
        return int(self.first[run] + rank - self.before[run])


def _container(members: np.ndarray) -> OffsetList | Bitmap | Runs:
    """The smallest container for a mask of up to ``SPAN`` offsets."""
    size = int(np.count_nonzero(members))
    begins = members.copy()
    begins[1:] &= ~members[:-1]
    runs = int(np.count_nonzero(begins))
    if 4 * runs <= min(2 * size, SPAN // 8):
        first = np.flatnonzero(begins)
        ranks = np.cumsum(members)
        return Runs(first, ranks[first] - 1)
    if 2 * size <= SPAN // 8:
        return OffsetList(np.flatnonzero(members).astype(np.uint16))
    words = np.zeros(SPAN // 8, np.uint8)
    packed = np.packbits(members, bitorder="little")
    words[:len(packed)] = packed
    words = words.view(np.uint64)
    counts = np.bitwise_count(words).astype(np.int64)
    return Bitmap(words, np.cumsum(counts) - counts)


class OffsetSet:
    """The true positions of a mask, by rank."""

    def __init__(self, members: np.ndarray):
        spans = [members[at:at + SPAN] for at in range(0, len(members), SPAN)]
        self.containers = [_container(s) for s in spans]
        self.before = np.cumsum([0, *[np.count_nonzero(s) for s in spans]])
        self.end = len(members)

    def select(self, rank: int) -> int:
        """The offset with ``rank`` smaller ones; the end if there is none."""
        if rank >= self.before[-1]:
            return self.end
        span = int(np.searchsorted(self.before, rank, "right")) - 1
        return span * SPAN + self.containers[span].select(rank - int(self.before[span]))


def _byte_offsets(text: pa.Array, low: pa.Array, high: pa.Array) -> pa.Array:
    data, bounds = text_bytes(text)
    begins = (data & 0xC0) != 0x80
    found = np.zeros((len(text), 2), np.int32)
    ranks = np.column_stack([low.to_numpy(zero_copy_only=False), high.to_numpy(zero_copy_only=False)])
    for i in np.flatnonzero(bounds[1:] > bounds[:-1]):
        offsets = OffsetSet(begins[bounds[i]:bounds[i + 1]])
        found[i] = offsets.select(ranks[i, 0]), offsets.select(ranks[i, 1])
    return pa.StructArray.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["low", "high"])


def byte_offsets(text: Column, low: Column, high: Column) -> Column:
    """``low, high``: the bytes in front of code points number ``low`` and ``high``
    (0 or more, never null)."""
    return F.arrow_udf(_byte_offsets, "struct<low int, high int>")(text, low, high)


def _draws(key: Column, seed: int) -> list[Column]:
    """Four integers below 2^32 that follow from ``key``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]


def rearrange(docs: DataFrame, carry: list[str], id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
              plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Every row of ``docs`` as a fill-in-the-middle example.

    Returns ``row`` (the columns named in ``carry``), ``n`` (code points of the
    text), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.  The
    cuts and the form follow from ``seed`` and the id alone, so a rerun gives
    the same examples, and repeated ids are cut by the same draws.  ``form`` is
    ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``: the
    text itself, without cuts (the two counts are null).  Empty texts and texts
    that hold a mark are always plain.  A null text counts as empty, a null id
    as an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    first, second, plain, order = _draws(F.col(id_col), seed)
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    drawn = docs.select(F.struct(*[F.col(c) for c in carry]).alias("row"), text.alias("text"),
                        F.length(text).cast("bigint").alias("n"), first.alias("first"), second.alias("second"),
                        (plain % 100).alias("plain"), (order % 100).alias("order"))
    formed = drawn.withColumn("form", F.when(
        (F.col("n") == 0) | marked | (F.col("plain") >= 100 - plain_percent), "plain")
        .when(F.col("order") < suffix_first_percent, "spm").otherwise("psm"))
    cut = F.col("form") != "plain"
    low = F.least(F.col("first") % (F.col("n") + 1), F.col("second") % (F.col("n") + 1))
    high = F.greatest(F.col("first") % (F.col("n") + 1), F.col("second") % (F.col("n") + 1))
    ranked = formed.withColumn("low", low).withColumn("high", high)
    placed = ranked.withColumn("at", byte_offsets(F.when(cut, F.col("text")), F.col("low"), F.col("high")))
    data = F.col("text").cast("binary")

    def part(start: Column, end: Column) -> Column:
        return F.substring(data, start + 1, end - start).cast("string")

    a, b = F.col("at.low"), F.col("at.high")
    prefix, middle, suffix = part(F.lit(0), a), part(a, b), part(b, F.octet_length("text"))
    return placed.select(
        "row", "n", "form", F.when(cut, F.col("low")).alias("prefix_chars"),
        F.when(cut, F.col("high") - F.col("low")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("text")).alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, "<[PSM]>")
    in_order = F.when(form == "psm", F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2))))
    return in_order.when(form == "spm", F.concat(
        F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1)))).otherwise(output)
