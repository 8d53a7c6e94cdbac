"""Dense numbering of unevenly spread keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfwise.operators.ids import dense_ids
from shelfwise.operators.ranges import range_bucket


def test_ids_follow_the_order_despite_an_outlying_key(spark):
    keys = [*range(0, 900, 3), 10**15, -7]
    df = spark.createDataFrame([(k,) for k in reversed(keys)], "k bigint")
    rows = dense_ids(df, "k", "n", start=10, rows_per_bucket=25).orderBy("k").collect()
    assert [r.k for r in rows] == sorted(keys)
    assert [r.n for r in rows] == list(range(11, 11 + len(keys)))


def test_an_outlying_key_does_not_gather_the_rest(spark):
    df = spark.createDataFrame([(k,) for k in [*range(1000), 10**15]], "k bigint")
    sizes = df.groupBy(range_bucket(df, "k", 50).alias("b")).agg(F.count("*").alias("n")).collect()
    assert max(r.n for r in sizes) <= 150


def test_one_key_and_no_keys(spark):
    one = spark.createDataFrame([(5,)], "k bigint")
    assert [r.n for r in dense_ids(one, "k", "n").collect()] == [1]
    assert dense_ids(one.limit(0), "k", "n").count() == 0
