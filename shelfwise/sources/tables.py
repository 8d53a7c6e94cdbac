"""Reading a snapshot directory of the twelve tables.

A snapshot is a folder holding ``<table>.parquet`` for each table.  Tables
are read under their declared schemas; a missing column or a type that
cannot be read as the declared one fails the load instead of silently
turning into nulls.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.schema import ALL_TABLES, SCHEMAS
from shelfwise.session import fit_tasks
from shelfwise.sources import store

# Integer types that widen to the declared type without loss.
_WIDENS = {
    T.LongType(): (T.IntegerType(), T.ShortType(), T.ByteType()),
    T.IntegerType(): (T.ShortType(), T.ByteType()),
}


class SchemaMismatch(ValueError):
    """A table file lacks a declared column or stores it as another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _conform(df: DataFrame, name: str) -> DataFrame:
    declared = SCHEMAS[name]
    found = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in declared.fields:
        if field.name not in found:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        have = found[field.name]
        ok = have == field.dataType or have in _WIDENS.get(field.dataType, ())
        if not ok and isinstance(field.dataType, T.DecimalType) and isinstance(have, T.DecimalType):
            ok = (have.scale == field.dataType.scale and have.precision <= field.dataType.precision)
        if not ok:
            raise SchemaMismatch(f"{name}: column {field.name} is {have.simpleString()}, "
                                 f"declared {field.dataType.simpleString()}")
        col = F.col(field.name)
        cols.append(col if have == field.dataType else col.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a snapshot under its declared schema."""
    return _conform(spark.read.parquet(table_path(root, name)), name)


class Tables(Mapping[str, DataFrame]):
    """The tables of one snapshot, read lazily on first use and then reused.

    Reusing one DataFrame per table keeps every job on a single, consistent
    scan of each file.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SCHEMAS or self.root is None:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        names = list(self._frames)
        if self.root is not None:
            names += [n for n in ALL_TABLES if n not in self._frames]
        return iter(names)

    def __len__(self) -> int:
        return len(list(iter(self)))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def replace(self, **frames: DataFrame) -> "Tables":
        """A new snapshot with some tables swapped for new versions."""
        merged = {n: self._frames[n] for n in self._frames}
        merged.update(frames)
        return Tables(self.spark, self.root, merged)


def load_tables(spark: SparkSession, root: str) -> Tables:
    """The snapshot stored under ``root``; tables are read when first used."""
    fit_tasks(spark, sum(store.stored_bytes(spark, table_path(root, name)) for name in ALL_TABLES))
    return Tables(spark, root)


def from_frames(spark: SparkSession, frames: Mapping[str, DataFrame]) -> Tables:
    """A snapshot built from DataFrames, conformed to the declared schemas."""
    return Tables(spark, None, {n: _conform(df, n) for n, df in frames.items()})
