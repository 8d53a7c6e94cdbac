"""Fill-in-the-middle examples against plain slicing.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import middle

SCHEMA = "doc_id bigint, text string, form string, n string"


@pytest.mark.parametrize(("kind", "form"), [
    ("none", middle.OffsetList), ("all", middle.Runs), ("few", middle.OffsetList), ("thirds", middle.Bitmap),
    ("long runs", middle.Runs), ("half", middle.Bitmap)])
def test_every_container_selects_by_rank(kind, form):
    rng = np.random.default_rng(2)
    size = 3 * middle.SPAN + 77
    at = np.arange(size)
    members = {"none": at < 0, "all": at >= 0, "few": rng.random(size) < 0.01, "thirds": at % 3 == 0,
               "long runs": at // 5000 % 2 == 1, "half": rng.random(size) < 0.5}[kind]
    offsets = middle.OffsetSet(members)
    if kind != "none":
        assert isinstance(offsets.containers[1], form)
    expected = np.flatnonzero(members)
    for rank in {0, 1, len(expected) // 2, max(0, len(expected) - 1), *rng.integers(0, size, 200).tolist()}:
        assert offsets.select(rank) == (expected[rank] if rank < len(expected) else size)


def test_examples_match_plain_slices(spark):
    texts = [None, "", "a", "two words", "é日本😀 mixed", "has <S> inside", "<P", "S>", "日本語" * 40_000, "plain ascii " * 9000]
    rows = [(i, texts[i % len(texts)], "f", "n") for i in range(200)] + [(None, "no id", "f", "n")] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    found = middle.rearrange(docs, docs.columns).withColumn("back", middle.restore(F.col("output"), F.col("form"))).collect()
    assert sorted(map(str, (r.row for r in found))) == sorted(map(str, docs.collect()))
    for r in found:
        text, key = r.row.text or "", "" if r.row.doc_id is None else r.row.doc_id
        digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
        first, second, plain, order = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
        low, high = sorted((first % (len(text) + 1), second % (len(text) + 1)))
        parts = {"P": text[:low], "M": text[low:high], "S": text[high:]}
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or plain % 100 >= 90:
            expected = ("plain", None, None, text)
        else:
            form = "spm" if order % 100 < 20 else "psm"
            marks = "SPM" if form == "spm" else "PSM"
            expected = (form, low, high - low, "".join(f"<{m}>{parts[m]}" for m in marks))
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == expected
        assert (r.n, r.back) == (len(text), text)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_no_documents(spark):
    assert middle.rearrange(spark.createDataFrame([], SCHEMA), ["doc_id"]).count() == 0
