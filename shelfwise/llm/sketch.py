"""Document fingerprints that keep a fixed share of all shingle hashes.

A shingle is a run of five words.  Its 64-bit hash is kept if it falls below
a fixed fraction of the hash range, so a text's sketch grows with the text,
the sketch of two texts together is the union of their sketches, and the
share of one text that is contained in another can be estimated however
unequal their lengths are.  Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
KEPT_SHARE = 0.25
# A fingerprint writes each kept hash with this many hexadecimal digits.
DIGITS = 10
# Stands before the smallest hash of a text that keeps none.
WITNESS = "~"


def shingle_hashes(text: Column, words_per_shingle: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of ``words_per_shingle`` words; a shorter text is one
    run, a text without words (or null) has none."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), lambda w: w != "")

    def hashes(bound: Column) -> Column:
        n = F.size(bound)
        runs = F.transform(
            F.sequence(F.lit(0), F.greatest(F.lit(0), n - words_per_shingle)),
            lambda i: F.xxhash64(*[F.get(bound, i + k) for k in range(words_per_shingle)]))
        return F.when(n > 0, runs).otherwise(F.array().cast("array<bigint>"))

    # One-element transform: the word list is computed once, not once per use.
    return F.get(F.transform(F.array(words), hashes), F.lit(0))


def fingerprint(text: Column, kept_share: float = KEPT_SHARE,
                words_per_shingle: int = SHINGLE_WORDS) -> Column:
    """The kept hashes of a text, sorted and joined into one string.

    A text with words of which no hash is kept has its smallest one instead, marked
    as a witness: it tells short texts apart, but is no part of the sketch.  A text
    without words (or null) has an empty fingerprint.
    """
    limit = int(-(2 ** 63) + kept_share * 2 ** 64)

    def short(hashes: Column) -> Column:
        low = F.array_min(hashes)
        few = F.filter(hashes, lambda h: h < F.lit(limit))
        kept = F.when(F.size(few) > 0, few).when(low.isNull(), few).otherwise(F.array(low))
        written = F.array_join(F.array_sort(F.array_distinct(F.transform(
            kept, lambda h: F.right(F.lpad(F.hex(h), 16, "0"), F.lit(DIGITS))))), ",")
        return F.when((F.size(few) > 0) | low.isNull(), written).otherwise(F.concat(F.lit(WITNESS), written))

    return F.get(F.transform(F.array(shingle_hashes(text, words_per_shingle)), short), F.lit(0))


def sketch_of(print_: Column) -> Column:
    """The list of kept hashes that a fingerprint string holds."""
    return F.when(print_ == "", F.array().cast("array<string>")).otherwise(F.split(print_, ","))


def _size(print_: Column) -> Column:
    return F.floor((F.octet_length(print_) + 1) / (DIGITS + 1))


def _common(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(sketch_of(a), sketch_of(b)))


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of ``part``'s shingles that ``whole`` has too; a text
    without words is contained in every text.  Null, that is unknown, if ``part`` is
    so short that no hash of it was kept."""
    return (F.when(part == "", F.lit(1.0)).when(part.startswith(WITNESS), F.lit(None))
            .otherwise(_common(part, whole) / _size(part)))


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two texts' shingles together; a witness stays only if
    neither text kept a hash."""
    every = F.array_distinct(F.concat(sketch_of(a), sketch_of(b)))
    kept = F.filter(every, lambda h: ~h.startswith(WITNESS))
    smallest = F.filter(F.array(F.array_min(every)), lambda h: h.isNotNull())
    return F.array_join(F.when(F.size(kept) > 0, F.array_sort(kept)).otherwise(smallest), ",")


def likeness(a: Column, b: Column) -> Column:
    """Estimated shared part of all shingles of two texts, from 0 to 1; equal
    fingerprints (two empty ones too) give 1."""
    share = F.get(F.transform(F.array(_common(a, b)), lambda c: c / (_size(a) + _size(b) - c)), F.lit(0))
    return F.when(a == b, F.lit(1.0)).otherwise(share).cast("double")
