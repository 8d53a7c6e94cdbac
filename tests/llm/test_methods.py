"""Checks that results come from the parts that are meant to give them.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import bpe, exact, sketch
from shelfwise.llm.tables import stored


def test_names_alone_decide_exact_copies(spark, monkeypatch):
    docs = stored(spark.createDataFrame([(i, f"text {i % 4}") for i in range(12)], "doc_id bigint, text string"), "documents")
    assert exact.drop_copies(docs).count() == 4
    monkeypatch.setattr(exact, "integer_names", lambda keys, key, level: keys.select(key, F.lit(1).alias("name")).distinct())
    assert [r.doc_id for r in exact.drop_copies(docs).collect()] == [11]


def test_excerpts_are_never_missing_from_their_source(spark):
    rng = random.Random(9)
    words = [f"w{rng.randrange(5000)}" for _ in range(3000)]
    starts = rng.sample(range(2990), 300)
    rows = [(" ".join(words[s:s + 7]), " ".join(words)) for s in starts]
    prints = spark.createDataFrame(rows, "part string, whole string").select(
        sketch.fingerprint(F.col("part")).alias("part"), sketch.fingerprint(F.col("whole")).alias("whole"))
    shares = [r[0] for r in prints.select(sketch.containment(F.col("part"), F.col("whole"))).collect()]
    assert set(shares) == {None, 1.0} and shares.count(1.0) > 100


def test_merged_sketches_equal_the_union(spark):
    """Texts of one shingle each, so that their union is a text of its own runs."""
    rng = random.Random(10)
    texts = [" ".join(f"w{rng.randrange(9000)}" for _ in range(n)) for n in (5, 5, 6, 40, 400, 0)]
    pairs = [(a, b) for a in texts for b in texts]
    prints = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", sketch.shingle_hashes(F.col("a")).alias("x"), sketch.shingle_hashes(F.col("b")).alias("y"),
        sketch.merged(sketch.fingerprint(F.col("a")), sketch.fingerprint(F.col("b"))).alias("merged"))
    limit = int(-(2 ** 63) + sketch.KEPT_SHARE * 2 ** 64)
    for r in prints.collect():
        kept = {f"{h & (2 ** 64 - 1):016X}"[-sketch.DIGITS:] for h in [*r.x, *r.y] if h < limit}
        if kept:
            assert r.merged == ",".join(sorted(kept))
        else:
            assert r.merged.startswith(sketch.WITNESS) == bool(r.x or r.y) and "," not in r.merged


@pytest.mark.parametrize("letters", ["日本語の文章", "ประเทศไทยมีคน", "한국어문장"])
def test_joins_of_unspaced_text_encode_little_again(monkeypatch, letters):
    rng = random.Random(11)
    signs = ["、", "。", "", "", "", "", "ี" if "ไ" in letters else ""]
    text = "".join(rng.choice(letters) + rng.choice(signs) for _ in range(60_000))
    enc = bpe.tokenizer(bpe.vocabulary_path())
    pieces = [(text[at:at + 4096], bpe.encode_whole(enc, text[at:at + 4096])) for at in range(0, len(text), 4096)]
    whole, encode, again = bpe.encode_whole(enc, text), bpe.encode_whole, []
    monkeypatch.setattr(bpe, "encode_whole", lambda enc, part: again.append(len(part)) or encode(enc, part))
    assert np.array_equal(bpe.join_all(enc, pieces), whole)
    assert sum(again) < 100 * len(pieces)
