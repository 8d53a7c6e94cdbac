"""Token ids in length-delimited binary record files.

A file is a sequence of records, one per document, in ascending id order::

    length of the payload          4 bytes, little-endian, as all numbers
    masked CRC-32 of the length    4 bytes
    payload                        1 byte: has an id; 8 bytes: the document id;
                                   1 byte: bytes per token id; the token ids
    masked CRC-32 of the payload   4 bytes
    line feed                      1 byte

Files are written by Spark's text writer, so a task that fails or runs twice
leaves no half-written or doubled file, and any file system Spark knows will
do.  A separate index names each record's file and place, so that training can
read documents in any order.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.bpe import byte_letters

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
# A file holds about this many documents, but no more bytes than this many blocks.
DOCUMENTS_PER_FILE = 8192
BLOCKS_PER_FILE = 64
BLOCK_BYTES = 1 << 20
END_MARK = "</w>"
# Words whose ids are remembered; frequent words come early.
REMEMBERED_WORDS = 300_000

WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
# Characters up to U+024F that every library puts in lower case and splits alike.
PLAIN = re.compile("[\t-\r\x20-\x7e\xa1-\xb1\xb4-\xb8\xba\xbb\xbf-\u012f\u0131-\u024f]*")


class WordIds(dict[str, bytes]):
    """The ids of what stands between white space, merged when first asked for."""

    def __init__(self, merges: tiktoken.Encoding, dtype: np.dtype):
        super().__init__()
        self.merges, self.code = merges, dtype.char

    def __missing__(self, said: str) -> bytes:
        ids = [i for word in WORDS.findall(said) for i in self.merges._encode_single_piece(word + "\n")]
        data = array(self.code, ids).tobytes()
        if len(self) < REMEMBERED_WORDS:
            self[said] = data
        return data


class WordEncoder:
    """Encodes texts with a vocabulary that marks the ends of words.

    The vocabulary never merges across words, so a text's ids are those of its
    words in order.  It has no token with white space, so a line feed can stand
    for the end mark.  Texts with special tokens or with letters outside Latin
    scripts are left to the tokenizer as a whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        letters = byte_letters()
        special = {t["content"] for t in described["added_tokens"]}
        ranks = {bytes(letters[c] for c in token.removesuffix(END_MARK)) + b"\n" * token.endswith(END_MARK): rank
                 for token, rank in described["model"]["vocab"].items() if token not in special}
        self.words = WordIds(tiktoken.Encoding(path, pat_str=r"[^\n]+\n", mergeable_ranks=ranks,
                                               special_tokens={}), self.dtype)

    def encode(self, text: str) -> bytes:
        if "<|" in text or not PLAIN.fullmatch(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, self.dtype).tobytes()
        return b"".join(map(self.words.__getitem__, text.lower().split()))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def masked_crc(data: bytes) -> int:
    """A checksum that stays sound when the data holds checksums itself."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes, width: int) -> bytes:
    payload = struct.pack("<?qB", doc_id is not None, doc_id or 0, width) + ids
    length = struct.pack("<I", len(payload))
    return b"".join([length, struct.pack("<I", masked_crc(length)), payload,
                     struct.pack("<I", masked_crc(payload))])


def unframe(data: memoryview | bytes, at: int) -> tuple[int | None, np.ndarray, int]:
    """Document id and token ids of the record at byte ``at``, and where the
    next record begins.  A record that was damaged raises an error."""
    length, check = struct.unpack_from("<II", data, at)
    payload = data[at + 8:at + 8 + length]
    if check != masked_crc(data[at:at + 4]) or masked_crc(payload) != struct.unpack_from(
            "<I", data, at + 8 + length)[0]:
        raise ValueError(f"the record at byte {at} is damaged")
    known, doc_id, width = struct.unpack_from("<?qB", payload)
    return doc_id if known else None, np.frombuffer(payload[10:], f"<u{width}"), at + 13 + length


def write_records(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Encode ``doc_id, text`` and write record files to the new folder ``path``.

    Every document's ids are followed by ``end_id``; a null text is an empty
    one.  Rows without an id come first.  Records are handed to the writer in
    blocks, a longer record being a block of its own, and a new file begins after
    ``BLOCKS_PER_FILE`` of them, so files stay small enough to be read as a whole
    also where many long documents follow each other.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        width, end = encoder.dtype.itemsize, np.array([end_id], encoder.dtype).tobytes()
        block, size = [], 0
        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                block.append(frame(doc_id.as_py(), encoder.encode(text.as_py() or "") + end, width))
                size += len(block[-1])
                if size >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pydict({"record": [b"\n".join(block)]})
                    block, size = [], 0
        if block:
            yield pa.RecordBatch.from_pydict({"record": [b"\n".join(block)]})

    files = max(1, docs.count() // DOCUMENTS_PER_FILE)
    (docs.select("doc_id", "text").repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\n").option("maxRecordsPerFile", BLOCKS_PER_FILE).text(path))


def index_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the record files and list what they hold: ``file, at`` (byte),
    ``doc_id, n_tokens`` and ``ids_crc32`` (of the ids as 32-bit integers)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content"), strict=True):
                data, at, rows = memoryview(content.as_buffer()), 0, []
                while at < len(data):
                    doc_id, ids, after = unframe(data, at)
                    rows.append((file.as_py(), at, doc_id, len(ids), zlib.crc32(ids.astype("<u4"))))
                    at = after
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                        pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                    names=["file", "at", "doc_id", "n_tokens", "ids_crc32"]) if rows else \
                    pa.RecordBatch.from_pylist([], pa.schema([("file", pa.string()), ("at", pa.int64()), (
                        "doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]))

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, "file string, at bigint, doc_id bigint, n_tokens bigint, ids_crc32 bigint")


def read_records(wanted: DataFrame) -> DataFrame:
    """Token ids of the records that ``wanted`` (rows of the index) names, in
    any order: ``doc_id, ids``.  Each file is opened once."""
    spark = wanted.sparkSession

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, places in zip(batch.column("content"), batch.column("places"), strict=True):
                data = memoryview(content.as_buffer())
                found = [unframe(data, at) for at in places.as_py()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[0] for f in found], pa.int64()),
                     pa.array([f[1].tolist() for f in found], pa.list_(pa.int32()))], names=["doc_id", "ids"])

    per_file = wanted.groupBy("file").agg(F.collect_list("at").alias("places"))
    folders = [r[0] for r in per_file.select(F.regexp_extract("file", "^(.*)/[^/]*$", 1)).distinct().collect()]
    files = spark.read.format("binaryFile").load(folders).select(F.col("path").alias("file"), "content")
    return files.join(per_file, "file").select("content", "places").mapInArrow(
        read, "doc_id bigint, ids array<int>")


def with_starts(index: DataFrame) -> DataFrame:
    """Add ``start``: how many tokens all earlier records hold.  Only one row
    per file meets in one place."""
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("total"), F.min("doc_id").alias("first"))
    before = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("file").orderBy("at")
    return index.join(starts, "file").withColumn(
        "start", F.col("earlier") + F.sum("n_tokens").over(within) - F.col("n_tokens")).drop("earlier")
