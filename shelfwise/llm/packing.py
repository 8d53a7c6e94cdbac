"""Pack tokenised documents into training sequences of a fixed length.

Documents are cut so that almost every piece is the sequence length divided
by a power of two: whole sequences first, then the remainder by halves down to
``SMALLEST``, then a short tail.  Pieces of one length form a class, and each
sequence takes a fixed number of pieces of one class, so sequences are filled
by numbering the pieces of a class; no search for free space is needed and
every bucket of documents is packed on its own.

What is left over in a class of halves is put into shorter sequences whose
lengths are powers of two, which need no padding.  Left-over tails of all
lengths share sequences, at most one of which per bucket is much padded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEQUENCE = 1024
SMALLEST = 32
DOCUMENTS_PER_BUCKET = 1024
END_ID = 0
ID_BYTES = 4


def _piece_bounds(n: Column) -> Column:
    """Start and length of the pieces of a document of ``n`` tokens."""
    whole = F.floor(n / SEQUENCE).cast("int")
    rest = (n % SEQUENCE).cast("int")
    base = whole * SEQUENCE

    def piece(start: Column, length: Column) -> Column:
        return F.struct(start.cast("bigint").alias("start"), length.cast("bigint").alias("length"))

    full = F.when(whole > 0, F.transform(F.sequence(F.lit(0), whole - 1),
                                         lambda i: piece(i * SEQUENCE, F.lit(SEQUENCE))))
    halves, size = [], SEQUENCE // 2
    while size >= SMALLEST:
        halves.append(F.when(rest % (2 * size) >= size, piece(base + rest - rest % (2 * size), F.lit(size))))
        size //= 2
    tail = rest % SMALLEST
    halves.append(F.when(tail > 0, piece(base + rest - tail, tail)))
    none = F.array().cast("array<struct<start:bigint,length:bigint>>")
    return F.concat(F.coalesce(full, none), F.filter(F.array(*halves), lambda p: p.isNotNull()))


def cut_documents(tokens: DataFrame, id_col: str = "doc_id", end_id: int = END_ID) -> DataFrame:
    """Cut each document's ids, followed by ``end_id``, into pieces.

    ``tokens`` has ``id_col`` and ``ids`` (little-endian 32-bit integers).
    Returns ``id_col, start, length, doc_tokens`` and the piece's ``ids``.
    """
    end = F.lit(bytearray(end_id.to_bytes(ID_BYTES, "little")))
    whole = tokens.select(id_col, F.concat("ids", end).alias("all_ids"))
    n = (F.octet_length("all_ids") / ID_BYTES).cast("bigint")
    cut = whole.withColumn("doc_tokens", n).select(
        id_col, "doc_tokens", "all_ids", F.explode(_piece_bounds(F.col("doc_tokens"))).alias("piece"))
    return cut.select(id_col, "piece.start", "piece.length", "doc_tokens", F.substring(
        "all_ids", (F.col("piece.start") * ID_BYTES + 1).cast("int"),
        (F.col("piece.length") * ID_BYTES).cast("int")).alias("ids"))


def place_pieces(pieces: DataFrame, documents: int, id_col: str = "doc_id") -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``documents`` (about how many documents there are) sets the number of
    buckets.  Pieces of rows that repeat a document id are placed apart.
    """
    buckets = max(1, documents // DOCUMENTS_PER_BUCKET)
    place = [F.col(id_col), F.col("start"), F.col("doc_tokens")]
    in_class = Window.partitionBy("bucket", "length")
    size, per_sequence = F.col("length"), F.floor(F.lit(SEQUENCE) / F.col("length"))
    numbered = (pieces.withColumn("bucket", F.pmod(F.xxhash64(id_col, F.floor(F.col("start") / 2 ** 20)),
                                                   F.lit(buckets)))
                .repartition("bucket")
                .withColumn("at", F.row_number().over(in_class.orderBy(*place)) - 1)
                .withColumn("of", F.count(F.lit(1)).over(in_class)))
    # In the last sequence of a class: its number of pieces, and this piece's place.
    left = F.col("of") % per_sequence
    place_left = F.col("at") % per_sequence
    is_left = F.floor(F.col("at") / per_sequence) == F.floor(F.col("of") / per_sequence)
    # The highest bit in which they differ tells the power of two the piece falls in.
    bit = (F.length(F.bin(left.bitwiseXOR(place_left))) - 1).cast("int")
    first = F.call_function("shiftleft", F.call_function("shiftright", left, bit + 1), bit + 1)
    short = size < SMALLEST

    tails = Window.partitionBy("bucket", "shared").orderBy("length", "at")
    room = SEQUENCE - SMALLEST + 2
    shared = (numbered.withColumn("shared", short & is_left)
              .withColumn("before", F.when(F.col("shared"), F.sum("length").over(tails) - size))
              .withColumn("bin", F.when(F.col("shared"), F.floor(F.col("before") / room))
                          .otherwise(F.floor(F.col("at") / per_sequence)))
              .withColumn("bit", F.when(F.col("shared") | ~is_left, F.lit(0)).otherwise(bit + 1)))
    in_bin = Window.partitionBy("bucket", "shared", "bin")
    start_of_bin = F.min("before").over(in_bin)
    offset = (F.when(F.col("shared"), F.col("before") - start_of_bin)
              .when(is_left, (place_left - first) * size).otherwise(place_left * size))
    kind = F.when(F.col("shared"), F.lit(0)).when(short, size).otherwise(
        F.lit(SMALLEST) + F.log2(size))
    number = ((F.col("bucket") * 64 + kind.cast("bigint")) * F.lit(1 << 24) + F.col("bin")) * 16 + F.col("bit")
    return shared.select(*pieces.columns, number.cast("bigint").alias("sequence_id"),
                         offset.cast("bigint").alias("offset"))
