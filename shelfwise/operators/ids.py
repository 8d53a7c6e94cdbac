"""Dense, gap-free surrogate keys in a given order, without a global sort.

A plain ``row_number()`` over the whole table runs in a single task.  Here
rows are cut into buckets of consecutive order values, each bucket numbers
its own rows, and a prefix sum over the (small) table of bucket sizes gives
every bucket its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.ranges import range_bucket

ROWS_PER_BUCKET = 1 << 20


def dense_ids(df: DataFrame, order: str, out: str, start: int | Column = 0,
              rows_per_bucket: int = ROWS_PER_BUCKET, bucket: str | None = None) -> DataFrame:
    """Add ``out`` = ``start`` + 1, 2, ... following ascending ``order``.

    ``order`` must be unique and non-null among the rows numbered.  ``bucket``
    names a column that already cuts ``order`` into ranges, if there is one.
    """
    tagged = df.withColumn("_bucket", F.col(bucket) if bucket
                           else range_bucket(df, order, rows_per_bucket))
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(order)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (tagged.join(offsets, "_bucket")
            .withColumn(out, (start_col + F.col("_offset") + F.row_number().over(within))
                        .cast("bigint"))
            .drop("_bucket", "_offset"))


def max_key(df: DataFrame, key: str) -> int:
    """Greatest existing key (0 for an empty table)."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0
