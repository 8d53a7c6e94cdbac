"""Nearest neighbours of vectors through learned partitions.

A bounded sample of the vectors is joined into a graph of near neighbours, and
the graph is cut into parts of about equal size that separate few neighbours.
A small network learns to tell from a vector which part its neighbours are in.
It then deals out the whole collection: every vector is stored under its most
probable part, and a query looks into as many of its most probable parts as the
sample needed to find nearly all true neighbours.  What lies there is compared
with the query exactly, on the original vectors.

Equal vectors are stored once with their smallest ids, and parts are split into
blocks of bounded size, so neither a vector that fills a third of the collection
nor a crowded part ends up in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import stored

# The network is fitted to at most so many vectors.
SAMPLE = 16_384
ROWS_PER_PART = 256
MOST_PARTS = 256
LINKS = 10
HIDDEN = 128
# Share of the sample's true neighbours that the chosen number of parts must hold.
FOUND = 0.95
VECTORS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 4096


def _near(vectors: np.ndarray, links: int) -> np.ndarray:
    """The nearest other vectors of each vector, nearest first."""
    squares = (vectors ** 2).sum(axis=1)
    near = np.empty((len(vectors), links), np.int64)
    for at in range(0, len(vectors), 1024):
        far = squares - 2 * vectors[at:at + 1024] @ vectors.T
        far[np.arange(len(far)), np.arange(at, at + len(far))] = np.inf
        closest = np.argpartition(far, links - 1, axis=1)[:, :links]
        order = np.argsort(np.take_along_axis(far, closest, axis=1), axis=1)
        near[at:at + 1024] = np.take_along_axis(closest, order, axis=1)
    return near


def _halved(vectors: np.ndarray, rows: np.ndarray, parts: int) -> list[np.ndarray]:
    """Cut ``rows`` into ``parts`` groups of equal size along the directions in
    which they differ most."""
    if parts == 1:
        return [rows]
    mine = vectors[rows] - vectors[rows].mean(axis=0)
    direction = np.linalg.eigh(mine.T @ mine)[1][:, -1]
    left = parts // 2
    order = rows[np.argsort(mine @ direction, kind="stable")]
    cut = len(rows) * left // parts
    return _halved(vectors, order[:cut], left) + _halved(vectors, order[cut:], parts - left)


def partition_graph(vectors: np.ndarray, near: np.ndarray, parts: int, rounds: int = 30, slack: float = 0.1) -> np.ndarray:
    """A part for each vertex so that few links are cut and no part holds more than
    ``1 + slack`` times its share.

    Starts from equal groups; in every round vertices move to the part that holds
    most of their neighbours, the ones that gain most first, while it has room.
    """
    part = np.empty(len(vectors), np.int64)
    for number, rows in enumerate(_halved(vectors, np.arange(len(vectors)), parts)):
        part[rows] = number
    most = int(np.ceil(len(vectors) / parts * (1 + slack)))
    source = np.repeat(np.arange(len(near)), near.shape[1])
    source, target = np.concatenate([source, near.ravel()]), np.concatenate([near.ravel(), source])
    rng = np.random.default_rng(1)
    for _ in range(rounds):
        links = np.bincount(source * parts + part[target], minlength=len(part) * parts).reshape(-1, parts)
        best = links.argmax(axis=1)
        gain = links.max(axis=1) - links[np.arange(len(part)), part]
        movers = np.flatnonzero((gain > 0) & (rng.random(len(part)) < 0.5))
        movers = movers[np.lexsort((-gain[movers], best[movers]))]
        goals = best[movers]
        place = np.arange(len(movers)) - np.searchsorted(goals, goals)
        room = most - np.bincount(part, minlength=parts)
        movers = movers[place < room[goals]]
        if not len(movers):
            break
        part[movers] = best[movers]
    return part


@dataclass
class Router:
    """A network with one hidden layer; ``probes``: how many parts a query needs."""

    mean: np.ndarray
    weights: list[np.ndarray]
    probes: int = 1

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Log-odds of each part for each vector, up to a constant."""
        inner, inner_bias, outer, outer_bias = self.weights
        return np.maximum((vectors - self.mean) @ inner + inner_bias, 0) @ outer + outer_bias


def _learn(vectors: np.ndarray, shares: np.ndarray, epochs: int = 30, batch: int = 256, rate: float = 0.003) -> Router:
    """Fit a network to the share of each vector's neighbours in each part (Adam)."""
    rng = np.random.default_rng(2)
    width, parts = vectors.shape[1], shares.shape[1]
    scale = max(float(vectors.std()), 1e-30)
    weights = [rng.normal(size=(width, HIDDEN)) * np.sqrt(2 / width) / scale, np.zeros(HIDDEN),
               rng.normal(size=(HIDDEN, parts)) * np.sqrt(1 / HIDDEN), np.zeros(parts)]
    router = Router(vectors.mean(axis=0), weights)
    speeds = [rate / scale, rate, rate, rate]
    drift, spread, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = rng.permutation(len(vectors))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            x = vectors[rows] - router.mean
            hidden = np.maximum(x @ weights[0] + weights[1], 0)
            odds = hidden @ weights[2] + weights[3]
            guess = np.exp(odds - odds.max(axis=1, keepdims=True))
            guess /= guess.sum(axis=1, keepdims=True)
            error = (guess - shares[rows]) / len(rows)
            back = (error @ weights[2].T) * (hidden > 0)
            step += 1
            for i, slope in enumerate([x.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]):
                drift[i] += 0.1 * (slope - drift[i])
                spread[i] += 0.001 * (slope ** 2 - spread[i])
                size = np.sqrt(spread[i] / (1 - 0.999 ** step)) + 1e-12
                weights[i] -= speeds[i] * drift[i] / (1 - 0.9 ** step) / size
    return router


def fit_router(vectors: np.ndarray, parts: int) -> Router:
    """Learn to route vectors to ``parts`` parts from a sample of different ones.

    A tenth of the sample is kept out of the learning and shows how many parts a
    query has to look into.
    """
    vectors = vectors.astype(np.float64)
    links = min(LINKS, len(vectors) - 1)
    if parts == 1 or links < 1:
        width = vectors.shape[1]
        return Router(np.zeros(width), [np.zeros((width, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)])
    near = _near(vectors, links)
    part = partition_graph(vectors, near, parts)
    rows = np.arange(len(vectors))
    shares = np.bincount((rows[:, None] * parts + part[near]).ravel(), minlength=len(rows) * parts).reshape(-1, parts)
    shares = (shares + links * (part[:, None] == np.arange(parts))) / (2 * links)
    kept_out = rows % 10 == 0
    router = _learn(vectors[~kept_out], shares[~kept_out])
    scores = router.scores(vectors)
    place = np.argsort(np.argsort(-scores[kept_out], axis=1), axis=1)
    needed = np.take_along_axis(place, scores.argmax(axis=1)[near[kept_out]], axis=1)
    router.probes = int(np.quantile(needed, FOUND, method="higher")) + 1
    return router


def matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of equal length as rows of a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _add(column: str, kind: pa.DataType, numbers: Callable[[np.ndarray], list]) -> Callable:
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            if batch.num_rows:
                yield batch.append_column(column, pa.array(numbers(matrix(batch.column("vector"))), kind))
    return batches


def _usable(vector: Column) -> Column:
    """True for vectors of finite numbers that are not all zero."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


@dataclass
class Index:
    """``table``: ``part, vector, ids`` for each different vector; ``sizes``: the
    vectors in each part; ``width``: the length of a vector."""

    table: DataFrame
    router: Router
    sizes: list[int]
    width: int
    ids_kept: int


def build_index(vectors: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> Index | None:
    """Deal out all vectors by their most probable part, for queries of up to ``k``
    neighbours.

    Only the smallest ``k + 1`` ids of equal vectors can ever be among the nearest,
    so no more are stored.  Vectors that are null, all zero, or hold a null or a
    number that is not finite take no part, nor do rows without an id and vectors
    that are not of the usual length.  None if nothing is left.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")).where(
        F.col("id").isNotNull() & _usable(F.col("vector")))
    n, width = rows.agg(F.count(F.lit(1)), F.mode(F.size("vector"), deterministic=True)).first()
    if not n:
        return None
    rows = rows.where(F.size("vector") == width)
    share = min(1.0, SAMPLE / n)
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("vector").limit(SAMPLE)
    sample = np.unique(matrix(drawn.toArrow().column("vector").combine_chunks()), axis=0)
    parts = int(min(MOST_PARTS, -(-n // ROWS_PER_PART), max(1, len(sample) // 2)))
    router = fit_router(np.random.default_rng(0).permutation(sample), parts)
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    different = (rows.withColumn("place", smallest).where(F.col("place") <= k + 1)
                 .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    kind = different.schema["vector"].dataType.simpleString()
    table = stored(different.mapInArrow(
        _add("part", pa.int32(), lambda m: router.scores(m).argmax(axis=1)),
        f"vector {kind}, ids array<bigint>, part int"), "vector-index")
    sizes = [0] * parts
    for row in table.groupBy("part").count().collect():
        sizes[row["part"]] = row["count"]
    return Index(table, router, sizes, width, k + 1)


def _parts_to_search(index: Index) -> Callable[[np.ndarray], list]:
    router, sizes, least = index.router, np.array(index.sizes), index.ids_kept

    def parts(vectors: np.ndarray) -> list:
        order = np.argsort(-router.scores(vectors), axis=1)
        # Sparse parts: look further until there are enough vectors to choose from.
        enough = (np.cumsum(sizes[order], axis=1) < least).sum(axis=1) + 1
        return [list(o[:max(router.probes, e)]) for o, e in zip(order, enough, strict=True)]
    return parts


def _compare(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The nearest stored vectors of each query of a block."""
    schema = pa.schema([("query", pa.int64()), ("score", pa.float64()), ("ids", pa.list_(pa.int64()))])

    def compare(block: pa.Table, queries: pa.Table) -> pa.Table:
        if not block.num_rows or not queries.num_rows:
            return schema.empty_table()
        here, asked = matrix(block["vector"].combine_chunks()), matrix(queries["vector"].combine_chunks())
        ids = block["ids"].combine_chunks()
        first = ids.flatten().to_numpy()[ids.offsets.to_numpy()[:-1] - ids.offsets[0].as_py()]
        squares, keys = (here ** 2).sum(axis=1), queries["query"].to_numpy()
        found = []
        for at in range(0, len(asked), 256):
            mine = asked[at:at + 256]
            rough = (mine ** 2).sum(axis=1)[:, None] + squares - 2 * mine @ here.T
            last = np.partition(rough, min(count, len(here)) - 1, axis=1)[:, min(count, len(here)) - 1]
            # The rough distance is off by rounding only: keep all that may belong to the nearest.
            near = rough <= (last + 1e-9 * ((mine ** 2).sum(axis=1) + squares.max()))[:, None]
            for i, vector in enumerate(mine):
                rows = np.flatnonzero(near[i])
                score = np.sqrt(((here[rows] - vector) ** 2).sum(axis=1))
                best = np.lexsort((first[rows], score))[:count]
                found.append((np.full(len(best), keys[at + i]), score[best], rows[best]))
        query, score, rows = (np.concatenate(c) for c in zip(*found, strict=True))
        return pa.Table.from_arrays([pa.array(query), pa.array(score), ids.take(pa.array(rows))], schema=schema)
    return compare


def nearest(index: Index, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest stored vectors found for each row of ``queries``.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``: the Euclidean distance,
    ties going to the smaller id.  A vector with the query's own id is left out.
    Queries whose vector could not be stored have no rows.  Ids of queries must be
    unique.
    """
    asked = queries.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")).where(
        F.col("id").isNotNull() & _usable(F.col("vector")) & (F.size("vector") == index.width))
    # Equal queries are searched once, under the smallest of their ids.
    different = asked.groupBy("vector").agg(F.min("id").alias("query"))
    kind = different.schema["vector"].dataType.simpleString()
    routed = stored(different.mapInArrow(
        _add("parts", pa.list_(pa.int32()), _parts_to_search(index)),
        f"vector {kind}, query bigint, parts array<int>"), "vector-queries")
    probes = routed.select("query", "vector", F.explode("parts").alias("part"))
    chunks = [1] * len(index.sizes)
    for row in probes.groupBy("part").count().collect():
        chunks[row["part"]] = -(-row["count"] // QUERIES_PER_BLOCK)
    blocks = [max(1, -(-size // VECTORS_PER_BLOCK)) for size in index.sizes]

    def pieces(counts: list[int]) -> Column:
        return F.get(F.array(*[F.lit(c) for c in counts]), F.col("part"))

    here = index.table.withColumn("block", F.pmod(F.xxhash64("ids"), pieces(blocks)).cast("int")).withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), pieces(chunks) - 1)))
    there = probes.withColumn("chunk", F.pmod(F.xxhash64("query"), pieces(chunks)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), pieces(blocks) - 1)))
    keys = ["part", "block", "chunk"]
    found = here.groupBy(*keys).cogroup(there.groupBy(*keys)).applyInArrow(
        _compare(k + 1), "query bigint, score double, ids array<bigint>")
    place = F.row_number().over(Window.partitionBy("query").orderBy("score", F.get("ids", F.lit(0))))
    pairs = F.transform("ids", lambda i: F.struct(F.col("score").alias("score"), i.alias("id")))
    best = found.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("query").agg(
        F.sort_array(F.flatten(F.collect_list(pairs))).alias("near"))
    others = F.slice(F.filter("near", lambda p: p["id"] != F.col("id")), 1, k)
    return (asked.join(different, "vector").join(best, "query")
            .select("id", F.posexplode(others).alias("rank", "pair"))
            .select(F.col("id").alias("query_id"), (F.col("rank") + 1).alias("rank"),
                    F.col("pair.id").alias("vec_id"), F.col("pair.score").alias("score")))
