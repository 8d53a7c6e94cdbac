"""What rows of the same key add up to before each row, in a given order,
without one task per hot key.

A window partitioned by the key alone puts every row of a hot key (the
institutional member, say) in one task.  Rows are instead cut into ranges of
the order column: each (key, range) looks back over its own rows, and the
small table of per-range results says what earlier ranges contribute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def look_back(df: DataFrame, key: str, order: str, bucket: str,
              sums: Sequence[str] = (), latest: Sequence[str] = ()) -> DataFrame:
    """Add ``<v>_before`` for each named column ``v``, over the rows of the same
    ``key`` whose ``order`` is lower: the sum of ``v`` (0 if there are none) for
    ``sums``, the last value that is not null for ``latest``.

    ``bucket`` numbers ranges of ``order`` and never falls as it rises; ``order``
    must be unique and non-null.  A row without a key has no rows before it.
    """
    # Rows without a key get one each, so that they do not gather in one task.
    alone = F.when(F.col(key).isNull(), F.col(order))
    tagged = df.withColumn("_key", F.struct(F.col(key).alias("key"), alone.alias("alone")))
    ranges = tagged.where(F.col(key).isNotNull()).groupBy("_key", F.col(bucket).alias("_range")).agg(
        *[F.sum(v).alias(v) for v in sums],
        *[F.max_by(v, F.when(F.col(v).isNotNull(), F.col(order))).alias(v) for v in latest])
    earlier = (Window.partitionBy("_key").orderBy("_range")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = ranges.select("_key", F.col("_range").alias(bucket), *[
        F.sum(v).over(earlier).alias(f"_{v}") for v in sums], *[
        F.last(v, ignorenulls=True).over(earlier).alias(f"_{v}") for v in latest])
    rows = (Window.partitionBy("_key", bucket).orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1))
    zero = F.lit(0)
    return tagged.join(offsets, ["_key", bucket], "left").select(*df.columns, *[
        (F.coalesce(f"_{v}", zero) + F.coalesce(F.sum(v).over(rows), zero)).alias(f"{v}_before")
        for v in sums], *[
        F.coalesce(F.last(v, ignorenulls=True).over(rows), f"_{v}").alias(f"{v}_before")
        for v in latest])
