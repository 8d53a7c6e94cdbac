"""Long passages that documents repeat from earlier ones.

Fifty consecutive words are one edge of a de Bruijn graph, from its first 49
words to its last 49, and a document is a walk along such edges.  The graph is
never held whole: the edges of a walk are gathered into *paths*, stretches of
neighbouring edges that share their anchor (the run of ``ANCHOR_WORDS`` words
with the smallest hash among those inside the fifty).  Equal passages have
equal anchors, so whatever repeats meets in one place.

1. Each document becomes paths, about one per 18 words.
2. A path whose anchor occurs in one document only repeats nothing.
3. Where all occurrences of an anchor lie on the same path, nothing branches:
   the path is one compact edge, and every later document repeats it whole.
4. Where paths branch, their documents are read again at the paths'
   coordinates, and their edges are compared one by one.

The words of repeated edges are removed from the later documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import texts
from shelfwise.llm.tables import row_place, stored

PASSAGE_WORDS = 50
ANCHOR_WORDS = 16
EDGE_BASE = 0xD6E8FEB86659FD93
PATH_BASE = 0xA24BAED4963EE407


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, by doubling."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def find_paths(w: texts.Words, passage: int, anchor: int) -> dict[str, np.ndarray]:
    """The paths of every text: ``text`` (its number), ``start`` (first edge),
    ``edges`` (how many), and the hashes ``anchor`` and ``path``."""
    n = len(w.hashes)
    none = np.zeros(0, np.int64)
    if n < passage:
        return {"text": none, "start": none, "edges": none, "anchor": none, "path": none}
    at = np.arange(n - anchor + 1)
    grams = texts.run_hashes(w.hashes, at, at + anchor)
    low = np.uint64((1 << 24) - 1)
    smallest = _sliding_minimum(grams & ~low | at.astype(np.uint64) & low, passage - anchor + 1)
    edge = np.arange(n - passage + 1)
    text = np.searchsorted(w.first, edge, "right") - 1
    inside = edge + passage <= w.first[text + 1]
    edge, text, smallest = edge[inside], text[inside], smallest[inside]
    if not len(edge):
        return {"text": none, "start": none, "edges": none, "anchor": none, "path": none}
    new = np.flatnonzero(np.concatenate([[True], (smallest[1:] != smallest[:-1]) | (text[1:] != text[:-1])]))
    count = np.diff(new, append=len(edge))
    start = edge[new]
    place = start + ((smallest[new] & low).astype(np.int64) - start) % (1 << 24)
    return {"text": text[new], "start": start - w.first[text[new]], "edges": count,
            "anchor": grams[place].view(np.int64),
            "path": texts.run_hashes(w.hashes, start, start + count + passage - 1, PATH_BASE).view(np.int64)}


def _table(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns.values()], names=list(columns))


def repeated_edges(docs: DataFrame, passage: int = PASSAGE_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """Where texts repeat ``passage`` words of a text with a smaller ``doc``.

    ``docs`` has ``place`` (unique), ``doc`` and ``text``.  Returns ``place``
    and ``runs``, a list of ``start`` (a word) and ``edges``: each of so many
    neighbouring words begins a repeated passage.
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.blocks(batches):
            found = find_paths(texts.words(batch.column("text")), passage, anchor)
            text = found.pop("text")
            yield _table({name: batch.column(name).to_numpy()[text] for name in ("place", "doc")} | found)

    path_type = "place bigint, doc bigint, start bigint, edges bigint, anchor bigint, path bigint"
    paths = docs.select("place", "doc", "text").mapInArrow(walk, path_type)
    shared = (paths.groupBy("anchor").agg(F.min("doc").alias("low"), F.max("doc").alias("high"))
              .where("low < high").select("anchor"))
    paths = stored(paths.join(shared, "anchor"), "paths")
    compact = paths.groupBy("anchor", "path").agg(F.min("doc").alias("source"))
    branching = (compact.groupBy("anchor").agg(F.min("path").alias("low"), F.max("path").alias("high"))
                 .where("low < high").select("anchor", F.lit(True).alias("branches")))
    placed = stored(paths.join(compact, ["anchor", "path"]).join(branching, "anchor", "left")
                    .where("source < doc or branches"), "placed-paths")

    # A later document repeats the whole path.  Its source may still repeat
    # parts of other paths through the same anchor.
    whole = placed.where("source < doc").select("place", "start", "edges")
    open_ends = placed.where("source = doc").groupBy("place").agg(
        F.collect_list(F.struct("start", "edges", "anchor")).alias("runs"))

    def read_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.blocks(batches):
            w = texts.words(batch.column("text"))
            runs = batch.column("runs")
            owner = np.repeat(np.arange(batch.num_rows), runs.value_lengths().to_numpy())
            start, edges, key = (c.to_numpy() for c in runs.flatten().flatten())
            owner, key = np.repeat(owner, edges), np.repeat(key, edges)
            step = np.arange(len(owner)) - np.repeat(np.cumsum(edges) - edges, edges)
            at = np.repeat(start, edges) + step
            order = np.argsort(at + w.first[owner], kind="stable")
            owner, key, at = owner[order], key[order], at[order]
            first = at + w.first[owner]
            yield _table({"place": batch.column("place").to_numpy()[owner],
                          "doc": batch.column("doc").to_numpy()[owner], "start": at, "anchor": key,
                          "edge": texts.run_hashes(w.hashes, first, first + passage, EDGE_BASE).view(np.int64)})

    edges = stored(docs.join(open_ends, "place").select("place", "doc", "text", "runs").mapInArrow(
        read_again, "place bigint, doc bigint, start bigint, anchor bigint, edge bigint"), "edges")
    earliest = edges.groupBy("anchor", "edge").agg(F.min("doc").alias("source"), F.max("doc").alias("last")) \
        .where("source < last").drop("last")
    single = (edges.join(earliest, ["anchor", "edge"]).where("source < doc")
              .select("place", "start", F.lit(1).cast("bigint").alias("edges")))
    return whole.unionByName(single).groupBy("place").agg(
        F.collect_list(F.struct("start", "edges")).alias("runs"))


def _without(batch: pa.RecordBatch, passage: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Number of words, of removed words, and the kept words of each text."""
    w = texts.words(batch.column("text"))
    runs = batch.column("runs")
    lengths = np.nan_to_num(runs.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    owner = np.repeat(np.arange(batch.num_rows), lengths)
    start, edges = (c.to_numpy() for c in runs.flatten().flatten())
    change = np.zeros(len(w.starts) + 1, np.int64)
    np.add.at(change, start + w.first[owner], 1)
    np.add.at(change, start + w.first[owner] + edges + passage - 1, -1)
    removed = np.cumsum(change[:-1]) > 0
    sums = np.concatenate([[0], np.cumsum(removed)])

    # Keep the bytes of kept words and the first space behind each of them.
    data = np.append(w.data, np.uint8(0x20))
    change = np.zeros(len(data) + 1, np.int8)
    np.add.at(change, w.starts[~removed], 1)
    np.add.at(change, w.ends[~removed], -1)
    keep = np.cumsum(change[:-1], dtype=np.int8) > 0
    text_end = np.repeat(w.bounds[1:], np.diff(w.first))
    gaps = w.ends[~removed & (w.ends < text_end)]
    keep[gaps], data[gaps] = True, 0x20
    kept = []
    for a, b in zip(w.bounds[:-1], w.bounds[1:], strict=True):
        kept.append(data[a:b][keep[a:b]].tobytes().removesuffix(b" "))
    return np.diff(w.first), np.diff(sums[w.first]), pa.array(kept, pa.binary())


def remove_repeats(docs: DataFrame, carry: list[str], passage: int = PASSAGE_WORDS,
                   anchor: int = ANCHOR_WORDS) -> DataFrame:
    """Remove every passage of ``passage`` words that also starts in a document
    with a smaller ``doc_id``.

    Returns ``row`` (the columns named in ``carry``), ``n_words``,
    ``n_removed`` and ``text``: the kept words joined by one space.  A null
    text has no words.  Rows that repeat a ``doc_id`` take nothing from each
    other; a row without an id counts as later than all others.  ``docs`` must
    be read from stored tables.
    """
    rows = docs.select(F.struct(*carry).alias("row"), row_place(docs).alias("place"),
                       F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"), "text")
    found = repeated_edges(rows, passage, anchor)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.blocks(batches):
            n_words, n_removed, kept = _without(batch, passage)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(n_words), pa.array(n_removed), kept.cast(pa.string())],
                names=["row", "n_words", "n_removed", "text"])

    return rows.join(found, "place", "left").select("row", "text", "runs").mapInArrow(
        remove, f"row {rows.schema['row'].dataType.simpleString()}, n_words bigint, n_removed bigint, text string")
