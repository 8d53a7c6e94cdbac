"""The stages of the corpus pipeline work on what the stage before them kept."""

from __future__ import annotations

import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

import corpus_pipeline
from shelfwise.llm import packing, personal
from shelfwise.llm.tables import documents, stored


def test_stages(spark, small):
    docs = documents(spark, small)
    columns, kept = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, small), "stage")
        assert docs.columns == columns
        kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and kept[0] * 0.7 < kept[-1] < kept[0]
    assert docs.select("text").distinct().count() == kept[-1]
    assert not any(personal.rule_spans(r.text) for r in docs.collect())
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert packed.groupBy("sequence_id").sum("length").where(f"`sum(length)` > {packing.SEQUENCE}").isEmpty()
    assert packed.select("doc_id").distinct().count() == kept[-1]
