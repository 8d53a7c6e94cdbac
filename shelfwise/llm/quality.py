"""Document quality from boosted trees over text statistics.

Statistics of every text (how long its words and lines are, how much repeats,
which kinds of characters it holds) are computed in bulk.  A histogram
gradient-boosted ensemble is fitted to at most ``MOST_EXAMPLES`` labelled
documents and flattened into arrays, so that whole batches walk all trees at
once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import texts

# The classifier is fitted to at most this many labelled documents.
MOST_EXAMPLES = 20_000
TREES = 80
DEPTH = 4
BINS = 64
LEARNING_RATE = 0.15
LEAF_WEIGHT = 5.0


def _kind(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


KINDS = {
    "upper": _kind(bytes(range(0x41, 0x5B))), "lower": _kind(bytes(range(0x61, 0x7B))),
    "digit": _kind(b"0123456789"), "stop": _kind(b".?!"), "comma": _kind(b",;:"),
    "symbol": _kind(b"#$%&*+=@^_~<>/\\"), "bar": _kind(b"|[]{}()"), "shout": _kind(b"!"),
    "line": _kind(b"\n"), "beyond_ascii": _kind(bytes(range(0x80, 0x100))),
}
STATISTICS = (*KINDS, "log_bytes", "word_length", "word_spread", "words_per_line", "short_words",
              "distinct_words", "top_word", "top_pair", "repeated_next", "distinct_pairs",
              "distinct_lines", "distinct_bytes")


def _shares(keys: np.ndarray) -> tuple[float, float]:
    """Share of distinct keys, and of the most frequent one."""
    if not len(keys):
        return 1.0, 0.0
    counts = np.unique(keys, return_counts=True)[1]
    return len(counts) / len(keys), counts.max() / len(keys)


def statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; an empty text has defined
    values too."""
    w = texts.words(column)
    size = np.maximum(1, np.diff(w.bounds))
    rows = np.zeros((len(column), len(STATISTICS)), np.float32)
    for i, table in enumerate(KINDS.values()):
        sums = np.concatenate([[0], np.cumsum(table[w.data])])
        rows[:, i] = np.diff(sums[w.bounds]) / size
    lengths = (w.ends - w.starts).astype(np.float64)
    line_ends = np.flatnonzero(w.data == 0x0A)
    line_of_word = np.searchsorted(line_ends, w.starts)
    for i in range(len(column)):
        a, b = w.first[i], w.first[i + 1]
        h, n, lines = w.hashes[a:b], lengths[a:b], line_of_word[a:b]
        pairs = h[1:] * np.uint64(3) + h[:-1]
        line_starts = np.flatnonzero(np.diff(lines, prepend=-1))
        by_line = np.add.reduceat(h, line_starts) if len(h) else h
        distinct, top = _shares(h)
        distinct_pairs, top_pair = _shares(pairs)
        rows[i, len(KINDS):] = (
            np.log1p(size[i]), n.mean() if len(n) else 0, n.std() if len(n) else 0,
            len(n) / max(1, len(line_starts)), (n <= 3).mean() if len(n) else 0, distinct, top, top_pair,
            (h[1:] == h[:-1]).mean() if len(h) > 1 else 0, distinct_pairs, _shares(by_line)[0],
            np.count_nonzero(np.bincount(w.data[w.bounds[i]:w.bounds[i + 1]], minlength=256)))
    return rows


@dataclass
class Trees:
    """Complete trees of one depth, flattened: ``feature`` and ``threshold`` of
    the inner nodes, children of node n at 2n+1 and 2n+2; ``value`` of the leaves."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of statistics."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        inner = self.feature.shape[1] if len(self.feature) else 0
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Boost trees on the logistic loss; each split is the best of ``BINS``
    quantile bins of every statistic.  Without examples every score is 0.5."""
    good = float(np.clip(labels.mean(), 0.001, 0.999)) if len(labels) else 0.5
    base = float(np.log(good / (1 - good)))
    inner, leaves = 2 ** DEPTH - 1, 2 ** DEPTH
    if not 0 < labels.sum() < len(labels):
        return Trees(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)))
    cuts = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T.astype(np.float32)
    binned = np.stack([np.searchsorted(c, rows[:, i], "left") for i, c in enumerate(cuts)])
    total, model = np.full(len(rows), base), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, curve = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        for level in range(DEPTH):
            first, width = 2 ** level - 1, 2 ** level
            best = np.zeros(width)
            split = np.full(width, BINS)
            for f, bins in enumerate(binned):
                key = (node - first) * BINS + bins
                g = np.cumsum(np.bincount(key, slope, width * BINS).reshape(width, BINS), 1)
                c = np.cumsum(np.bincount(key, curve, width * BINS).reshape(width, BINS), 1)
                gain = (g ** 2 / (c + LEAF_WEIGHT) + (g[:, -1:] - g) ** 2 / (c[:, -1:] - c + LEAF_WEIGHT)
                        - g[:, -1:] ** 2 / (c[:, -1:] + LEAF_WEIGHT))[:, :-1]
                top = gain.argmax(1)
                better = gain[np.arange(width), top] > best + 1e-9
                best = np.where(better, gain[np.arange(width), top], best)
                feature[first:first + width][better] = f
                threshold[first:first + width][better] = cuts[f][top[better]]
                split[better] = top[better]
            node = 2 * node + 1 + (binned[feature[node], np.arange(len(rows))] > split[node - first])
        leaf = node - inner
        value = LEARNING_RATE * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, curve, leaves) + LEAF_WEIGHT)
        total += value[leaf]
        model.append((feature, threshold, value))
    return Trees(base, *(np.array(part) for part in zip(*model, strict=True)))


def train(docs: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES) -> Trees:
    """Fit to labelled documents: ``labels`` has ``doc_id`` and ``quality``
    (1 good, 0 bad; rows with a null are left out).  Where there are more than
    ``most_examples``, those with the smallest hashed ids are taken."""
    known = (labels.where("doc_id is not null and quality is not null")
             .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_examples)
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"),
                 pa.array(list(statistics(batch.column("text"))), pa.list_(pa.float32()))],
                names=["doc_id", "quality", "statistics"])

    got = (examples.select("doc_id", "text", F.col("quality").cast("int").alias("quality"))
           .mapInArrow(measure, "doc_id bigint, quality int, statistics array<float>")
           .toArrow().sort_by("doc_id"))
    rows = np.array(got["statistics"].to_pylist(), np.float32).reshape(-1, len(STATISTICS))
    return fit(rows, np.array(got["quality"].to_pylist(), float))


def score(docs: DataFrame, model: Trees, carry: list[str]) -> DataFrame:
    """``row`` (the columns named in ``carry``) and the ``score`` of each text,
    from 0 to 1; a null text counts as empty."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(model.scores(statistics(batch.column("text"))))],
                names=["row", "score"])

    rows = docs.select(F.struct(*carry).alias("row"), "text")
    return rows.mapInArrow(walk, f"row {rows.schema['row'].dataType.simpleString()}, score double")
