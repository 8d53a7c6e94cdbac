"""Text operators against brute force, exact round trips and held-out labels,
on small tables that hold nulls, empty and long texts, ties and repeated rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm import (
    bpe, chat, exact, graph, near, packing, passages, personal, quality, queries, records, sketch,
)
from shelfwise.llm.tables import stored, work_path

SCHEMA = "doc_id bigint, text string, place string, row string, ids string"


def _prose(rng: random.Random, n: int, kinds: int = 4000) -> list[str]:
    return [f"w{rng.randrange(kinds)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    base, shared = _prose(rng, 300), _prose(rng, 70)
    rows: list[tuple[int | None, str | None]] = [
        (1, None), (2, ""), (3, "  \n"), (4, "One"), (5, "one"), (6, "a b c"), (7, "a b c"),
        (None, "only here, without an id"), (8, "é ß 日本 😀 </s>[INST]"), (9, "<|endoftext|> x")]
    for i in range(20, 34):
        copy = list(base)
        copy[rng.randrange(300)] = "changed"
        rows.append((i, " ".join(copy)))
    rows += [(40 + k, " ".join(_prose(rng, 60) + shared + _prose(rng, 30 * k))) for k in range(5)]
    rows += [(60, "so " * 400), (61, "so " * 300), (70, " ".join(_prose(rng, 9000))), (70, "another row 70")]
    return rows + rows[20:22]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "p", "r", "i") for i, t in texts]
    return stored(spark.createDataFrame(rows, SCHEMA).repartition(3), "documents")


@pytest.fixture(scope="module")
def unique(texts):
    seen: dict[int, str] = {}
    for i, t in texts:
        if i is not None:
            seen.setdefault(i, t or "")
    return seen


@pytest.fixture(scope="module")
def unique_docs(spark, unique):
    return stored(spark.createDataFrame(list(unique.items()), "doc_id bigint, text string"), "documents")


def _words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_exact_copies_keep_one_row_of_each_text(docs, texts):
    for size in (4, exact.BLOCK_BYTES):
        found = exact.find_copies(docs, ["doc_id", "text"], block_bytes=size).collect()
        groups = defaultdict(list)
        for r in found:
            groups[r.row.text or ""].append(r)
        assert len(found) == len(texts) and len(groups) == len({t or "" for _, t in texts})
        names = {r.copies.name for r in found}
        assert len(names) == len(groups)
        for same in groups.values():
            ids = [r.row.doc_id for r in same if r.row.doc_id is not None]
            assert sum(r.copies.kept for r in same) == 1
            assert {(r.copies.keep_id, r.copies.group_size) for r in same} == {(max(ids, default=None), len(same))}
    kept = exact.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def _components(sets: dict[int, set]) -> dict[int, int]:
    root = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


@pytest.mark.parametrize("limits", [{}, {"BLOCK": 3, "SHARED": 1, "SMALL_NODE": 2}])
def test_near_copies_match_all_pairs(unique_docs, unique, limits, monkeypatch):
    for name, value in limits.items():
        monkeypatch.setattr(near, name, value)
    sets = {}
    for i, t in unique.items():
        w = _words(t.translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(w[k:k + 4]) for k in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} if w else set()
    expected = _components(sets)
    found = near.find_near_copies(unique_docs, ["doc_id"], words=4).collect()
    assert {r.row.doc_id: (r.near.n_shingles, r.near.component_id, r.near.kept) for r in found} == {
        i: (len(sets[i]), root, root == i) for i, root in expected.items()}


def test_near_copies_of_odd_rows(docs, texts):
    found = near.find_near_copies(docs, docs.columns).collect()
    assert len(found) == len(texts)
    kept = [r.row for r in found if r.near.kept]
    assert sum(r.text is None or not r.text.strip() for r in kept) == 3
    assert [r.doc_id for r in kept if r.text and "without an id" in r.text] == [None]
    assert sum(r.doc_id in range(20, 34) for r in kept) == 1


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 150)] + [(7, 7)]
    found = graph.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {(r.id, r.root) for r in found} == {(i, 0) for i in range(1, 41)} | {(k, 100) for k in range(101, 150)}


def test_passages_match_brute_force(unique_docs, unique):
    for size, anchor in ((50, 16), (6, 2)):
        first: dict[tuple, int] = {}
        expected = {}
        for i in sorted(unique):
            w = _words(unique[i])
            gone = set()
            for k in range(len(w) - size + 1):
                if first.setdefault(tuple(w[k:k + size]), i) < i:
                    gone |= set(range(k, k + size))
            expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
        found = passages.remove_repeats(unique_docs, ["doc_id"], size, anchor).collect()
        assert {r.row.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == expected
        assert any(n for _, n, _ in expected.values())


def test_passages_of_odd_rows(docs, texts):
    assert passages.remove_repeats(docs, docs.columns).count() == len(texts)


def test_byte_pair_tokens_equal_the_tokenizers_library(docs, texts, monkeypatch):
    path = bpe.vocabulary_path()
    library = Tokenizer.from_file(path)
    expected = sorted((i or 0, t or "", library.encode(t or "", add_special_tokens=False).ids) for i, t in texts)
    for piece in (100, bpe.PIECE_CHARS):
        tokens = bpe.encode_texts(docs, path, docs.columns, piece)
        found = [(r.row.doc_id or 0, r.row.text or "", np.frombuffer(r.ids, np.uint32).tolist())
                 for r in tokens.collect()]
        assert sorted(found) == expected
        back = bpe.decode_ids(tokens.select("row.text", "ids").withColumnRenamed("text", "said"), path, ["said"])
        assert back.where("text <> coalesce(said, '')").isEmpty()


def test_joining_inside_a_run_of_letters(monkeypatch):
    monkeypatch.setattr(bpe, "LONG_RUN", 8)
    enc = bpe.tokenizer(bpe.vocabulary_path())
    text = "".join(random.Random(1).choices("abdeinst", k=5000))
    pieces = [text[i:i + 700] for i in range(0, len(text), 700)]
    joined = bpe.join_all(enc, [(p, bpe.encode_whole(enc, p)) for p in pieces])
    assert joined.tolist() == bpe.encode_whole(enc, text).tolist()


def test_packing_places_every_token_once(unique_docs, unique):
    tokens = bpe.encode_texts(unique_docs, bpe.vocabulary_path(), ["doc_id"]).select("row.doc_id", "ids")
    rows = packing.place_pieces(packing.cut_documents(tokens), len(unique)).collect()
    ids = {r.doc_id: r.ids + bytes(4) for r in tokens.collect()}
    by_document, by_sequence = defaultdict(dict), defaultdict(dict)
    for r in rows:
        assert len(r.ids) == 4 * r.length and r.doc_tokens == len(ids[r.doc_id]) // 4
        by_document[r.doc_id][r.start] = r.ids
        by_sequence[r.sequence_id][r.offset] = r.length
    assert {i: b"".join(v for _, v in sorted(p.items())) for i, p in by_document.items()} == ids
    padding = 0
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places.items()):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE
        padding += 0 if end & (end - 1) == 0 else packing.SEQUENCE - end
    assert padding <= packing.SEQUENCE


def test_records_read_back_in_order_and_in_any_order(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(records, "DOCUMENTS_PER_FILE", 10)
    vocabulary = bpe.vocabulary_path(name=records.VOCABULARY)
    library, path = Tokenizer.from_file(vocabulary), work_path(spark, "records")
    records.write_records(docs, path, vocabulary)
    index = records.with_starts(records.index_records(spark, path)).orderBy("start").collect()
    assert [r.doc_id for r in index] == sorted((i for i, _ in texts), key=lambda i: (i is not None, i))
    expected = defaultdict(list)
    for i, t in texts:
        expected[i].append([*library.encode(t or "", add_special_tokens=False).ids, records.END_ID])
    start = 0
    for r in index:
        assert r.start == start
        assert r.ids_crc32 in [zlib.crc32(np.array(v, "<u4").tobytes()) for v in expected[r.doc_id]]
        start += r.n_tokens
    wanted = records.index_records(spark, path).where("doc_id in (70, 4, 20)")
    assert all(r.ids in expected[r.doc_id] for r in records.read_records(wanted).collect())


def test_long_documents_in_a_row_are_spread_over_files(spark, monkeypatch):
    monkeypatch.setattr(records, "BLOCKS_PER_FILE", 2)
    rows = [(i, "long words " * (60_000 if 10 <= i < 40 else 1)) for i in range(60)]
    path = work_path(spark, "records")
    records.write_records(spark.createDataFrame(rows, "doc_id bigint, text string"), path,
                          bpe.vocabulary_path(name=records.VOCABULARY))
    sizes = [r.length for r in spark.read.format("binaryFile").load(path).select("length").collect()]
    assert len(sizes) > 1 and max(sizes) < 3 * records.BLOCK_BYTES
    index = records.with_starts(records.index_records(spark, path)).orderBy("start").collect()
    assert [r.doc_id for r in index] == list(range(60))
    assert [r.start for r in index] == [sum(r.n_tokens for r in index[:i]) for i in range(60)]


def test_a_damaged_record_is_noticed():
    data = bytearray(records.frame(3, b"\x01\x00", 2))
    assert records.unframe(bytes(data), 0)[1].tolist() == [1]
    data[-6] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        records.unframe(bytes(data), 0)


def test_fingerprints(spark):
    rng = random.Random(2)
    a = _prose(rng, 2000)
    rows = [(" ".join(a), " ".join(a[:1000])), ("", None), ("x", ""), (" ".join(a), " ".join(_prose(rng, 900, 10**6)))]
    prints = spark.createDataFrame(rows, "a string, b string").select(
        sketch.fingerprint(F.col("a")).alias("a"), sketch.fingerprint(F.col("b")).alias("b"))
    got = prints.select(sketch.likeness(F.col("a"), F.col("b")), sketch.containment(F.col("b"), F.col("a"))).collect()
    assert abs(got[0][0] - 0.5) < 0.06 and got[0][1] == 1
    assert tuple(got[1]) == (1, 1) and got[2][0] == 0 and got[3][0] < 0.01


def test_chat_examples_restore_every_turn(spark):
    said = ["</s>[INST] ok [/INST]", "<\\/s> <\\\\s>[\\INST]", "", None, "plain < [ text"]
    rows = [(c, t, ("user", "assistant", None)[(c + t) % 3], said[(c * t) % 5]) for c in range(6) for t in range(c + 1)]
    turns = spark.createDataFrame([*rows, (None, 0, "user", "x")], "conv_id bigint, turn bigint, role string, text string")
    examples = chat.format_examples(turns)
    for r in examples.where("last and conv_id is not null").select("conv_id", chat.read_turns(F.col("text"))).collect():
        assert [tuple(t) for t in r[1]] == [(x[2] or "", x[3] or "") for x in rows if x[0] == r[0]]
    trained = examples.where("loss_length is not null").select("conv_id", "example", chat.trained_text(examples))
    assert sorted(map(tuple, trained.collect())) == [(c, t + 1, x or "") for c, t, r, x in rows if r == "assistant"]


def test_personal_data_rules_and_model(docs, texts):
    model = personal.trained_model()
    text = "mail a.b@c.example.com or +1 (555) 010-4477, host 10.0.0.1, not 999.1.1.1; card 4111 1111 1111 1111"
    rules, spans = personal.all_spans(text, model)
    assert [(k, text[a:b]) for k, a, b in rules] == [
        ("email", "a.b@c.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-4477")]
    assert set(rules) <= set(spans)
    assert personal.masked(text, rules).startswith("mail [email] or [phone], host [ip]")
    more = "call 555-010-4477 or write bob (at) site (dot) com"
    assert [more[a:b] for _, a, b in personal.all_spans(more, model)[1]] == ["bob (at) site (dot) com", "555-010-4477"]
    assert personal.all_spans("in 2024-01-15 we paid 12,500 for 300 items on page 17", model)[1] == []
    found = personal.find_personal(docs, docs.columns, mask=True)
    assert found.count() == len(texts) and found.where("masked is null").count() == 1


def test_span_model_on_sentences_it_has_not_seen():
    model = personal.trained_model()
    right = wrong = 0
    for words, truth in personal._examples(200, seed=99):
        want = {(i, j, personal.LABELS[k]) for (i, j), k in truth.items() if k}
        got = set(model.best(words))
        right += len(want & got)
        wrong += len(want ^ got)
    assert right > 10 * wrong


def test_quality_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    scores = queries.quality_scores(spark, folder).where("held_out")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    both = scores.join(labels, "doc_id").select("predicted", "quality").collect()
    assert len(both) > 50 and sum(r.predicted == r.quality for r in both) / len(both) > 0.9


def test_quality_of_odd_rows(spark, docs, texts):
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    scores = quality.score(docs, quality.train(docs, none), docs.columns).collect()
    assert len(scores) == len(texts) and {r.score for r in scores} == {0.5}


def test_empty_tables(spark, docs):
    empty = stored(docs.limit(0), "documents")
    path = bpe.vocabulary_path()
    assert exact.drop_copies(empty).count() == near.find_near_copies(empty, ["doc_id"]).count() == 0
    assert passages.remove_repeats(empty, ["doc_id"]).count() == 0
    tokens = bpe.encode_texts(empty, path, ["doc_id"]).select("row.doc_id", "ids")
    assert packing.place_pieces(packing.cut_documents(tokens), 0).count() == 0
    folder = work_path(spark, "records")
    records.write_records(empty, folder, bpe.vocabulary_path(name=records.VOCABULARY))
    assert records.with_starts(records.index_records(spark, folder)).count() == 0


@pytest.mark.parametrize("find", [
    lambda docs: exact.find_copies(docs, ["doc_id"]).select("row.doc_id", "copies.keep_id", "copies.kept"),
    lambda docs: near.find_near_copies(docs, ["doc_id"]).select("row.doc_id", "near.component_id", "near.kept"),
    lambda docs: passages.remove_repeats(docs, ["doc_id"]).select("row.doc_id", "n_removed", "text")])
def test_results_hold_when_the_cluster_changes_between_two_reads(spark, unique_docs, find):
    """Spark cuts files into tasks by the number of cores it has at the time."""
    cores = "spark.sql.leafNodeDefaultParallelism"
    spread = stored(unique_docs.repartition(3), "documents")
    try:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        spark.conf.set(cores, 1)
        expected = sorted(map(tuple, find(spread).collect()))
        spark.conf.unset("spark.sql.files.minPartitionNum")
        found = find(spread)
        spark.conf.set(cores, 50)
        assert sorted(map(tuple, found.collect())) == expected
    finally:
        spark.conf.unset(cores)


def test_digest_of_exact_copies(spark, small):
    row = queries.exact_copies(spark, small).where("doc_id = 0").first()
    text = spark.read.parquet(f"{small}/documents.parquet").where("doc_id = 0").first().text
    assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
