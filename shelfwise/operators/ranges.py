"""Cut rows into buckets of neighbouring keys that hold about as many rows each.

Ordered work (dense numbering, "the next row") needs neighbouring keys
together, but a global sort in one task does not scale and equal-width
buckets pile up when keys are unevenly spread.  The cut points here are
approximate quantiles, so one outlying key does not matter; inside each
quantile segment the key range is divided evenly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEGMENTS = 128


def range_bucket(df: DataFrame, key: str, rows_per_bucket: int) -> Column:
    """Expression giving each row of ``df`` a bucket number that never falls
    as ``key`` (an integer column) rises.  Rows without a key get -1."""
    n = df.agg(F.count(key)).first()[0]
    buckets = max(1, math.ceil(n / rows_per_bucket))
    if buckets == 1:
        return F.when(F.col(key).isNull(), F.lit(-1)).otherwise(F.lit(0)).cast("bigint")
    segments = min(SEGMENTS, buckets)
    parts = math.ceil(buckets / segments)
    shares = [i / segments for i in range(segments + 1)]
    cuts = sorted(set(df.agg(F.percentile_approx(key, shares, 100_000)).first()[0]))
    if len(cuts) == 1:
        return F.when(F.col(key).isNull(), F.lit(-1)).otherwise(F.lit(0)).cast("bigint")
    points = F.array(*[F.lit(int(c)).cast("bigint") for c in cuts])
    k = F.col(key).cast("bigint")
    segment = F.greatest(F.lit(1), F.least(
        F.lit(len(cuts) - 1), F.size(F.filter(points, lambda c: c <= k))))
    low, high = F.element_at(points, segment), F.element_at(points, segment + 1)
    part = F.floor((k - low).cast("double") * parts / (high - low).cast("double"))
    part = F.greatest(F.lit(0), F.least(F.lit(parts - 1), part))
    return F.when(k.isNull(), F.lit(-1)).otherwise((segment - 1) * parts + part).cast("bigint")
