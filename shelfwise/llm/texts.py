"""Words of many texts at once, as numpy arrays over Arrow's text buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Words are hashed in bulk: no Python object is made
for a word or a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES_AT_ONCE = 1 << 21
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on every other."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


LETTER_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
LOWER = np.arange(256)
LOWER[0x41:0x5B] += 32

_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count + count // 4, BYTES_AT_ONCE), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:count]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASE) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, all runs in ascending order.

    Prefix sums of value times power of ``base`` give every run's polynomial
    in constant time; dividing by the power at its start makes equal runs equal.
    """
    out = np.empty(len(starts), np.uint64)
    inverse = pow(base, -1, 1 << 64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        stop = max(at + 1, int(np.searchsorted(ends, low + BYTES_AT_ONCE // 2, "right")))
        part = values[low:int(ends[stop - 1])]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * powers(base, len(part)), out=sums[1:])
        s, e = starts[at:stop] - low, ends[at:stop] - low
        out[at:stop] = mix((sums[e] - sums[s]) * powers(inverse, len(part) + 1)[s]
                           + (e - s).astype(np.uint64))
        at = stop
    return out


@dataclass
class Words:
    """``data``: the texts' bytes; ``bounds``: where each text begins, and the
    end; ``starts``, ``ends``: of each word; ``first``: each text's first word,
    and the number of words; ``hashes``: of each word."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column (null: empty) and their bounds."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def words(column: pa.Array, lower: bool = False) -> Words:
    """All words of a column of texts; ``lower`` reads A-Z as a-z."""
    data, bounds = text_bytes(column)
    inside = ~SPACES[data]
    # A text that ends in a word ends that word, and the next one may begin there.
    filled = bounds[:-1] < bounds[1:]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    first, last = bounds[:-1][filled], bounds[1:][filled] - 1
    begins[first], ends[last] = inside[first], inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    letters = LETTER_VALUES[LOWER] if lower else LETTER_VALUES
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds),
                 run_hashes(letters[data], starts, ends))


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of the batches with a few megabytes of text each, or one text."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + BYTES_AT_ONCE, "right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop
