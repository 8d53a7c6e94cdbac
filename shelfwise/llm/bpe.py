"""Byte-pair encoding of document texts, and back.

A long text is cut into pieces that are encoded in parallel, each in a task
of its own, and then put together pairwise like the leaves of a tree.  Only
what surrounds a join has to be encoded again: the window grows on both sides
until it begins and ends where the two encodings agree with the encoding of
the whole text.  Three kinds of places prove that:

* a single space between two other characters, before which every text is
  split whatever surrounds it;
* in scripts that are written without spaces, a letter beside a sign;
* inside a long run of letters, which is never split, a token that the
  window's encoding shares with the piece's own: a sequence of tokens in
  which each neighbouring pair is a valid encoding is the encoding of the
  whole run.

So the result is the one a single pass over the whole text gives.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.json"
# Texts of more characters than this are encoded in pieces.
PIECE_CHARS = 32_768
# Runs without a split that are longer than this are joined inside the run.
LONG_RUN = 2_048
TEXTS_AT_ONCE = 64

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
# Thai consonants, kana, Han characters and Hangul; their signs and Thai vowel marks.
LETTERS = "[\u0E01-\u0E2E\u3041-\u3096\u30A1-\u30FA\u4E00-\u9FA5\uAC00-\uD7A3]"
SIGNS = "[\u0E31\u0E34-\u0E3A\u0E47-\u0E4E\u2026\u3001\u3002\u3008-\u3011\uFF01\uFF08\uFF09\uFF0C\uFF1A\uFF1B\uFF1F]"
SURE_SPLIT = re.compile(rf"(?<=\S) (?=\S)|(?<={LETTERS})(?={SIGNS})|(?<={SIGNS})(?={LETTERS})")


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    """A vocabulary file in ``folder``, or in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The vocabulary file writes each byte as one visible letter: printable
    Latin-1 bytes as themselves, the others as letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def tokenizer(path: str) -> tiktoken.Encoding:
    """The encoding that a vocabulary file describes; built once per process."""
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    letters = byte_letters()
    special = {t["content"]: t["id"] for t in described["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): rank
             for token, rank in described["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN,
                             mergeable_ranks=ranks, special_tokens=special)


def encode_whole(enc: tiktoken.Encoding, text: str) -> np.ndarray:
    return enc.encode_to_numpy(text, allowed_special="all")


def _split_at(enc: tiktoken.Encoding, ids: np.ndarray, n_bytes: int, from_end: bool) -> int:
    """How many of the first (last) ids make up ``n_bytes`` bytes."""
    count = seen = 0
    while seen < n_bytes:
        seen += len(enc.decode_single_token_bytes(int(ids[-1 - count] if from_end else ids[count])))
        count += 1
    if seen != n_bytes:
        raise ValueError("the texts were not split at this place")
    return count


def _last_split(text: str) -> int:
    """Place of the last sure split, or 0; looks at growing ends of the text."""
    size = 64
    while True:
        start = max(0, len(text) - size)
        found = [m.start() for m in SURE_SPLIT.finditer(text, start)]
        if found or start == 0:
            return found[-1] if found else 0
        size *= 4


def _join_run(enc: tiktoken.Encoding, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the encodings of the two parts of one run of letters."""
    size = 4
    while True:
        a, b = left[-size:], right[:size]
        window = enc._encode_single_piece(enc.decode_bytes([*a.tolist(), *b.tolist()]))
        starts = len(a) == len(left) or window[0] == a[0]
        ends = len(b) == len(right) or window[-1] == b[-1]
        if starts and ends:
            return np.concatenate([left[:len(left) - len(a)], np.array(window, np.uint32),
                                   right[len(b):]])
        size *= 2


def join(enc: tiktoken.Encoding, left: tuple[str, np.ndarray],
         right: tuple[str, np.ndarray]) -> tuple[str, np.ndarray]:
    """Encoding of two neighbouring pieces of text from those of each."""
    (a, a_ids), (b, b_ids) = left, right
    start = _last_split(a)
    found = SURE_SPLIT.search(b)
    end = found.start() if found else len(b)
    tail, head = a[start:], b[:end]
    n_tail = _split_at(enc, a_ids, len(tail.encode()), True)
    n_head = _split_at(enc, b_ids, len(head.encode()), False)
    if len(tail) + len(head) > LONG_RUN and (tail + head).lstrip(" ").isalpha() and tail[1:].isalpha():
        middle = _join_run(enc, a_ids[len(a_ids) - n_tail:], b_ids[:n_head])
    else:
        middle = encode_whole(enc, tail + head)
    return a + b, np.concatenate([a_ids[:len(a_ids) - n_tail], middle, b_ids[n_head:]])


def join_all(enc: tiktoken.Encoding, pieces: list[tuple[str, np.ndarray]]) -> np.ndarray:
    """Join neighbours until one encoding is left."""
    while len(pieces) > 1:
        pairs = [join(enc, *pieces[i:i + 2]) for i in range(0, len(pieces) - 1, 2)]
        pieces = pairs + pieces[len(pieces) // 2 * 2:]
    return pieces[0][1]


def _with_ids(batch: pa.RecordBatch, text: str, ids: list[bytes]) -> pa.RecordBatch:
    names = [n for n in batch.schema.names if n != text]
    return pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(ids, pa.binary())],
                                      names=[*names, "ids"])


def encode_texts(docs: DataFrame, vocabulary: str, carry: list[str],
                 piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Encode the ``text`` of every row.

    Returns ``row`` (the columns named in ``carry``) and ``ids``: the token
    ids as little-endian unsigned 32-bit integers.  A null text is an empty
    one and has no ids.  A special token's string in a text becomes that token.
    """
    rows = docs.select(F.struct(*carry).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    long = F.length("text") > piece_chars

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = tokenizer(vocabulary)
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                yield _with_ids(batch, "text", [encode_whole(enc, t.as_py()).tobytes()
                                                for t in batch.column("text")])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = tokenizer(vocabulary)
        for whole in batches:
            for at in range(whole.num_rows):
                batch = whole.slice(at, 1)
                pieces = [(p["text"], np.frombuffer(p["ids"], np.uint32))
                          for p in batch.column("pieces")[0].as_py()]
                yield _with_ids(batch, "pieces", [join_all(enc, pieces).tobytes()])

    row_type = rows.schema["row"].dataType.simpleString()
    short = rows.where(~long).mapInArrow(encode, f"row {row_type}, ids binary")

    # The pieces of a text are dealt out before they are encoded.
    count = F.ceil(F.length("text") / F.lit(piece_chars)).cast("int")
    pieces = (rows.where(long).withColumn("place", F.monotonically_increasing_id())
              .select("row", "place", F.posexplode(F.transform(
                  F.sequence(F.lit(1), count), lambda i: F.substring(
                      "text", (i - 1) * piece_chars + 1, F.lit(piece_chars)))).alias("at", "piece"))
              .repartition("place", "at")
              .select("row", "place", "at", F.col("piece").alias("said"), F.col("piece").alias("text"))
              .mapInArrow(encode, f"row {row_type}, place bigint, at int, said string, ids binary"))
    joined = (pieces.groupBy("place").agg(
        F.first("row").alias("row"),
        F.sort_array(F.collect_list(F.struct("at", F.col("said").alias("text"), "ids"))).alias("pieces"))
        .select("row", "pieces").mapInArrow(assemble, f"row {row_type}, ids binary"))
    return short.unionByName(joined)


def decode_ids(tokens: DataFrame, vocabulary: str, carry: list[str]) -> DataFrame:
    """``carry`` and the ``text`` that the ids of each row stand for; bytes
    that are no valid text become U+FFFD."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = tokenizer(vocabulary)
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                texts = [enc.decode_bytes(np.frombuffer(ids.as_py(), np.uint32).tolist())
                         .decode("utf-8", "replace") for ids in batch.column("ids")]
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c) for c in carry], pa.array(texts, pa.string())],
                    names=[*carry, "text"])

    kept = tokens.select(*carry, "ids")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.select(*carry).schema)
    return kept.mapInArrow(decode, f"{fields}, text string")
