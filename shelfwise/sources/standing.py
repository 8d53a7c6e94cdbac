"""Tables that stand and grow by deliveries.

Every delivery writes its rows into folders of its own, and a marker file makes
all of them visible at once.  A delivery that was stopped has no marker: its
folders are never read, and it can simply be run again.

Rows lie in ranges of their primary key, and the values of unique columns are
kept in ranges as well.  To see whether keys are taken, only the ranges that the
keys fall into are read, so a delivery costs what it touches, not what stands.

Layout::

    <root>/rows/<table>/version=<version>/key_range=<n>/part-*.parquet
    <root>/values/<table>.<column>/version=<version>/key_range=<n>/part-*.parquet
    <root>/applied/<version>.<digest of the delivery's name>
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.schema import PRIMARY_KEYS, SCHEMAS, UNIQUE_RULES
from shelfwise.sources import store

RANGE, VERSION = "key_range", "version"
KEYS_PER_RANGE = 1 << 20
TEXT_RANGES = 256


@dataclass(frozen=True)
class StandingTables:
    """``keys_per_range`` must be the same whenever the same root is used."""

    spark: SparkSession
    root: str
    keys_per_range: int = KEYS_PER_RANGE

    def applied(self) -> dict[str, str]:
        """Version of each delivery that is visible, by the digest of its name."""
        names = (n.rpartition(".") for n in store.list_names(self.spark, f"{self.root}/applied"))
        return {digest: version for version, _, digest in names}

    def version_of(self, delivery: str) -> str | None:
        return self.applied().get(_digest(delivery))

    def range_of(self, table: str, column: str) -> Column:
        """The range a key falls into; text is dealt out by its hash."""
        if SCHEMAS[table][column].dataType == T.StringType():
            return F.pmod(F.xxhash64(column), F.lit(TEXT_RANGES))
        return F.coalesce(F.floor(F.col(column) / self.keys_per_range), F.lit(-1)).cast("bigint")

    def _read(self, place: str, schema: T.StructType, also: str | None) -> DataFrame:
        whole = T.StructType([*schema.fields, T.StructField(VERSION, T.StringType()), T.StructField(RANGE, T.LongType())])
        versions = [*self.applied().values(), *([also] if also else [])]
        path = f"{self.root}/{place}"
        if not store.exists(self.spark, path):
            return self.spark.createDataFrame([], whole)
        return self.spark.read.schema(whole).parquet(path).where(F.col(VERSION).isin(versions))

    def table(self, name: str) -> DataFrame:
        """All rows of a table that are visible."""
        return self._read(f"rows/{name}", SCHEMAS[name], None).drop(VERSION, RANGE)

    def look_up(self, name: str, keys: Sequence[int]) -> DataFrame:
        """The rows of a table with one of a few primary keys.

        Only the ranges of these keys are opened, and the Bloom filters of the files
        tell which deliveries hold them.  Spark asks the filters for as many keys as
        ``spark.sql.parquet.pushdown.inFilterThreshold`` says (10 by default).
        """
        key, ranges = PRIMARY_KEYS[name][0], {k // self.keys_per_range for k in keys}
        return (self._read(f"rows/{name}", SCHEMAS[name], None)
                .where(F.col(RANGE).isin(*ranges) & F.col(key).isin(*keys)).drop(VERSION, RANGE))

    def taken(self, name: str, column: str, wanted: DataFrame, also: str | None = None) -> DataFrame:
        """The values of ``wanted`` (one column named ``column``) that a table holds.

        ``column`` is the table's primary key or has a unique rule.  ``also``
        names a version that is being written and counts as visible.
        """
        if column == PRIMARY_KEYS[name][0]:
            stored = self._read(f"rows/{name}", SCHEMAS[name], also)
        else:
            field = SCHEMAS[name][column]
            stored = self._read(f"values/{name}.{column}", T.StructType([field]), also)
        wanted = wanted.where(F.col(column).isNotNull()).distinct()
        ranges = [r[0] for r in wanted.select(self.range_of(name, column)).distinct().collect()]
        return (stored.where(F.col(RANGE).isin(ranges)).select(column)
                .join(wanted, column, "left_semi").distinct())

    def write(self, name: str, rows: DataFrame, version: str) -> None:
        """Add rows that stay invisible until ``version`` is applied."""
        places = {f"rows/{name}": (PRIMARY_KEYS[name][0], rows)}
        for _, table, column in UNIQUE_RULES:
            if table == name:
                places[f"values/{name}.{column}"] = column, rows.select(column).where(F.col(column).isNotNull()).distinct()
        for place, (key, part) in places.items():
            (part.withColumn(RANGE, self.range_of(name, key)).hint("rebalance", RANGE)
             .write.mode("errorifexists").option(f"parquet.bloom.filter.enabled#{key}", True)
             .option("parquet.bloom.filter.adaptive.enabled", True).partitionBy(RANGE).parquet(f"{self.root}/{place}/{VERSION}={version}"))

    def apply(self, delivery: str, version: str) -> None:
        """Make everything written under ``version`` visible, in one step."""
        store.touch(self.spark, f"{self.root}/applied/{version}.{_digest(delivery)}")

    def create(self, tables: Mapping[str, DataFrame]) -> None:
        """Write the tables that stand before the first delivery, as they are."""
        if self.version_of("") is None:
            version = store.new_version()
            for name, rows in tables.items():
                self.write(name, rows, version)
            self.apply("", version)


def _digest(delivery: str) -> str:
    return hashlib.sha1(delivery.encode("utf-8")).hexdigest()[:16]
