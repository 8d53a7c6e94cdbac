"""Near copies: documents that share most of their word shingles.

Two documents are linked if the shingles they share are at least ``SIMILAR``
percent of all shingles of the two.  Which pairs to compare is found with
random trees.  Every document has a signature of minwise tokens (the smallest
hash of its shingles under many hash functions); two documents agree on each
token with the probability of their similarity.  A tree branches documents by
one selected token after the other, as long as a node holds too many of them;
the documents of a small node are compared with each other.  One tree misses a
similar pair now and then, so ``TREES`` independent trees are grown.

Signatures only say which documents belong into one *neighbourhood*.  In each
neighbourhood the full shingle sets are compared, exactly.  Large ones are
worked on in blocks which share a few documents; what these leave unlinked is
then compared with every block.  Documents with equal shingle sets count as one
all along, so copies cost nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import texts
from shelfwise.llm.graph import components
from shelfwise.llm.tables import row_place, stored

SHINGLE_WORDS = 5
SIMILAR = 80
TOKENS = 64
TREES = 16
DEPTH = 3
# Nodes of up to so many documents are compared exhaustively.
SMALL_NODE = 64
# Signatures must agree on this share of tokens: four standard errors below 0.8.
LIKELY = 0.6
BLOCK = 256
SHARED = 4

FACTORS = texts.mix(np.arange(1, 2 * TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words, read in
    lower case; a shorter text is one run, a text without words has none."""
    w = texts.words(column, lower=True)
    at = np.arange(max(0, len(w.hashes) - words + 1))
    runs = texts.run_hashes(w.hashes, at, at + words)
    sets = []
    for a, b in zip(w.first[:-1], w.first[1:], strict=True):
        if b - a >= words:
            sets.append(np.unique(runs[a:b - words + 1]))
        else:
            one = np.array([a], np.int64)
            sets.append(texts.run_hashes(w.hashes, one, one + b - a) if b > a else runs[:0])
    return sets


def signature(shingles: np.ndarray) -> bytes:
    """Smallest value of the shingles under each of ``TOKENS`` hash functions."""
    low = (shingles & np.uint64(0xFFFFFFFF)).astype(np.uint32)[:, None]
    high = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    best = np.full(TOKENS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(shingles), 1024):
        part = slice(at, at + 1024)
        best = np.minimum(best, (low[part] * FACTORS[:TOKENS] + high[part] * FACTORS[TOKENS:]).min(0))
    return best.tobytes()


def _signed(docs: DataFrame, words: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.blocks(batches):
            sets = shingle_sets(batch.column("text"), words)
            keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("place"), batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                 pa.array(keys, pa.binary()), pa.array(map(signature, sets), pa.binary())],
                names=["place", "doc_id", "n_shingles", "set_key", "tokens"])

    return docs.select("place", "doc_id", "text").mapInArrow(
        sign, "place bigint, doc_id bigint, n_shingles bigint, set_key binary, tokens binary")


def _token(tree: Column, depth: int) -> Column:
    """The minwise token by which a tree branches at ``depth``."""
    chosen = F.pmod(F.xxhash64(tree, F.lit(depth)), F.lit(TOKENS)).cast("int")
    return F.substring("tokens", chosen * 4 + 1, F.lit(4))


def _compare_signatures(nodes: DataFrame) -> DataFrame:
    """Links that connect the likely similar documents of each small node."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            bounds = np.concatenate([[0], np.cumsum(members.value_lengths().to_numpy())])
            ids, tokens = members.flatten().flatten()
            ids = ids.to_numpy()
            tokens = np.frombuffer(b"".join(tokens.to_pylist()), np.uint32).reshape(-1, TOKENS)
            a, b = [], []
            for i, j in zip(bounds[:-1], bounds[1:], strict=True):
                rest = np.arange(i, j)
                while len(rest) > 1:
                    group, rest = rest[:1], rest[1:]
                    for member in _grown(group, rest, tokens):
                        a.append(ids[member])
                        b.append(ids[group[0]])
                        rest = rest[rest != member]
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return nodes.mapInArrow(compare, "a bigint, b bigint")


def _grown(group: np.ndarray, rest: np.ndarray, tokens: np.ndarray) -> Iterator[int]:
    """Rows of ``rest`` that chains of likely pairs connect to ``group``."""
    edge = list(group)
    while edge and len(rest):
        near = (tokens[rest] == tokens[edge.pop()]).mean(1) >= LIKELY
        yield from (found := rest[near].tolist())
        edge += found
        rest = rest[~near]


def neighbourhoods(signed: DataFrame) -> DataFrame:
    """``id, root`` of documents that may be similar: ``signed`` has ``id`` and
    ``tokens``.  Documents alone in all their nodes are left out."""
    tree = F.explode(F.sequence(F.lit(1), F.lit(TREES))).alias("tree")
    level = (signed.select("id", "tokens", tree)
             .select("id", "tree", F.xxhash64("tree", _token(F.col("tree"), 0)).alias("node")))
    links = None
    for depth in range(1, DEPTH + 1):
        sizes = level.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("first"))
        shared = level.join(sizes.where("size > 1"), "node")
        nodes = stored(shared if depth > 1 else shared.join(signed, "id"), "nodes")
        small = (nodes.where(F.col("size") <= SMALL_NODE).groupBy("node")
                 .agg(F.collect_list(F.struct("id", "tokens")).alias("members")).select("members"))
        found = _compare_signatures(small)
        links = found if links is None else links.unionByName(found)
        large = nodes.where(F.col("size") > SMALL_NODE)
        if large.isEmpty():
            break
        if depth == DEPTH:
            # Documents that agree on so many tokens are one neighbourhood.
            links = links.unionByName(large.select(F.col("id").alias("a"), F.col("first").alias("b")))
        level = large.select("id", "tree", "tokens",
                             F.xxhash64("node", _token(F.col("tree"), depth)).alias("node"))
    return components(links)


def link_sets(ids: np.ndarray, sets: list[np.ndarray], similar: int) -> list[tuple[int, int]]:
    """Links that connect the same documents as all pairs do whose shared
    shingles are at least ``similar`` percent of their shingles together."""
    sizes = np.array([len(s) for s in sets])
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(shingle.max() + 1, bool)
    rest, links = np.ones(len(ids), bool), []
    for seed in range(len(ids)):
        if not rest[seed]:
            continue
        rest[seed] = False
        edge = [seed]
        while edge and rest.any():
            own = shingle[bounds[edge[-1]]:bounds[edge[-1] + 1]]
            size = sizes[edge.pop()]
            marked[own] = True
            common = np.add.reduceat(marked[shingle], bounds[:-1], dtype=np.int64)
            marked[own] = False
            found = np.flatnonzero(rest & (100 * common >= similar * (sizes + size - common)))
            links += [(int(ids[f]), int(ids[seed])) for f in found]
            rest[found] = False
            edge += found.tolist()
    return links


def _compare_sets(grouped: DataFrame, keys: list[str], words: int, similar: int) -> DataFrame:
    """Exact links inside each group of rows (``id, text``) with equal ``keys``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            found = link_sets(np.array(ids), sets, similar) if len(ids) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)],
                                              names=["a", "b"])

        for batch in texts.blocks(batches):
            rows = zip(*[batch.column(k).to_pylist() for k in keys], strict=True)
            for key, row_id, shingles in zip(rows, batch.column("id").to_pylist(),
                                             shingle_sets(batch.column("text"), words), strict=True):
                if key != group:
                    yield links()
                    group, ids, sets = key, [], []
                if row_id not in ids:
                    ids.append(row_id)
                    sets.append(shingles)
        yield links()

    return (grouped.select(*keys, "id", "text").repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(compare, "a bigint, b bigint"))


def similar_links(near: DataFrame, docs: DataFrame, words: int, similar: int) -> DataFrame:
    """Exact links within neighbourhoods: ``near`` has ``id, root``, ``docs``
    ``id, text``.  They connect whatever any similar pair of a neighbourhood
    connects."""
    members = near.select("id", "root").unionByName(near.select(F.col("root").alias("id"), "root").distinct())
    shared = F.array_distinct(F.array(*[F.min(F.struct(F.xxhash64("id", F.lit(k)), "id")).getField("id")
                                        for k in range(SHARED)]))
    sizes = members.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK)).alias("blocks"),
                                        shared.alias("shared"))
    every = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    placed = (members.join(sizes, "root").select("id", "root", "blocks", F.explode(
        F.when(F.array_contains("shared", F.col("id")), every).otherwise(F.array(own))).alias("block")))
    said = stored(placed.groupBy("id", "root", "blocks").agg(F.collect_list("block").alias("in_blocks"))
                  .hint("merge").join(docs, "id"), "candidates")
    first = stored(_compare_sets(said.withColumn("block", F.explode("in_blocks")), ["root", "block"],
                                 words, similar), "similar")
    large = said.where("blocks > 1")
    if large.isEmpty():
        return first

    # What is not in the largest group of its neighbourhood meets every block.
    groups = components(first)
    joined = large.select("id", "root", "blocks").join(groups.withColumnRenamed("root", "part"), "id", "left") \
        .withColumn("part", F.coalesce("part", "id"))
    largest = (joined.groupBy("root", "part").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("root").agg(F.max(F.struct("n", "part")).getField("part").alias("main")))
    rest = stored(joined.join(largest, "root").where("part <> main").select("id", "root", "blocks"), "unlinked")
    if rest.isEmpty():
        return first
    parts = rest.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK)).alias("parts"))
    rest = (rest.join(parts, "root").withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts")))
            .join(docs, "id").select("id", "text", "root", "part", F.explode(every).alias("block")))
    whole = (large.join(parts, "root").withColumn("block", own).select("id", "text", "root", F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"), "block"))
    second = _compare_sets(rest.unionByName(whole), ["root", "block", "part"], words, similar)
    return first.unionByName(stored(second, "similar"))


def find_near_copies(docs: DataFrame, carry: list[str], words: int = SHINGLE_WORDS,
                     similar: int = SIMILAR) -> DataFrame:
    """Every row of ``docs`` with the group of near copies it belongs to.

    Returns ``row`` (the columns named in ``carry``) and ``near``:
    ``n_shingles`` (distinct shingles), ``component_id`` (the smallest
    ``doc_id`` that links lead to) and ``kept``, true for one row of each
    group: the one with that id.  A text without words, or null, is linked with
    nothing.  Where all ids of a group are null, so is ``component_id``, and
    one row stays.  ``docs`` must be read from stored tables.
    """
    rows = docs.select(row_place(docs).alias("place"), "doc_id", "text")
    signed = stored(_signed(rows, words), "signed")
    # The row to keep: the smallest id, rows without one last.
    best = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "place")
    distinct = stored(signed.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("place").alias("id"), F.min(best).alias("best"), F.first("tokens").alias("tokens")), "distinct")
    near = neighbourhoods(distinct.select("id", "tokens"))
    said = rows.select(F.col("place").alias("id"), "text")
    groups = components(similar_links(near, said, words, similar))
    rooted = (distinct.select("set_key", "id", "best").join(groups, "id", "left")
              .withColumn("root", F.coalesce("root", "id")))
    kept = rooted.groupBy("root").agg(F.min("best").alias("keep"))
    found = rooted.join(kept, "root").select("set_key", "keep")
    decided = signed.select("place", "doc_id", "n_shingles", "set_key").join(found, "set_key", "left").select(
        "place", F.struct(
            "n_shingles",
            F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("component_id"),
            F.coalesce(F.col("keep.place") == F.col("place"), F.lit(True)).alias("kept")).alias("near"))
    carried = docs.select(F.struct(*carry).alias("row"), row_place(docs).alias("place"))
    return carried.join(decided, "place").select("row", "near")
