"""Data-quality checks: the relational constraints as set-based jobs.

Parquet enforces none of the model's constraints, so each check returns the
violations it finds as rows.  Every check makes one pass per table (or per
reference), and the per-table results are combined with ``unionByName``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import key_text
from shelfwise.schema import (
    ALL_TABLES, FOREIGN_KEYS, LENGTH_LIMITS, MODEL_TABLES, PRIMARY_KEYS, ROW_RULES,
    UNIQUE_RULES, required_columns,
)

Tables = Mapping[str, DataFrame]


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_key(table: str):
    """The table's primary key as decimal text (null if any part is null)."""
    return key_text(*PRIMARY_KEYS[table])


def table_counts(lib: Tables, tables: tuple[str, ...] = ALL_TABLES) -> DataFrame:
    """(table_name, total): row count of each table, repeats included."""
    return union_all([
        lib[t].agg(F.count(F.lit(1)).alias("total")).select(F.lit(t).alias("table_name"), "total")
        for t in tables])


def primary_key_violations(lib: Tables, table: str) -> DataFrame:
    """(table_name, row_key, occurrences) for keys held by 2+ rows or null."""
    held = lib[table].groupBy(*PRIMARY_KEYS[table]).agg(F.count(F.lit(1)).alias("occurrences"))
    # Only violations are written as text; keys with a null in any part count together.
    return (held.select(row_key(table).alias("row_key"), "occurrences")
            .where(F.col("row_key").isNull() | (F.col("occurrences") > 1))
            .groupBy("row_key").agg(F.sum("occurrences").alias("occurrences"))
            .select(F.lit(table).alias("table_name"), "row_key", "occurrences"))


def check_primary_keys(lib: Tables, tables: tuple[str, ...] = MODEL_TABLES) -> DataFrame:
    return union_all([primary_key_violations(lib, t) for t in tables])


def unique_violations(lib: Tables, rule: str, table: str, column: str) -> DataFrame:
    """(constraint_name, value, holders): non-null values held by 2+ keys."""
    pk = PRIMARY_KEYS[table]
    held = lib[table].where(F.col(column).isNotNull()).select(*pk, column).distinct()
    return (held.groupBy(column)
            .agg(F.count_distinct(row_key(table)).alias("holders"))
            .where(F.col("holders") >= 2)
            .select(F.lit(rule).alias("constraint_name"),
                    F.col(column).cast("string").alias("value"), "holders"))


def check_unique(lib: Tables) -> DataFrame:
    return union_all([unique_violations(lib, *r) for r in UNIQUE_RULES])


def foreign_key_violations(lib: Tables, fk) -> DataFrame:
    """(constraint_name, row_key, missing_id) for references that do not resolve."""
    parent = lib[fk.parent].select(F.col(fk.parent_column).alias(fk.column))
    return (lib[fk.table].where(F.col(fk.column).isNotNull())
            .select(row_key(fk.table).alias("row_key"), fk.column)
            .join(parent, fk.column, "left_anti")
            .select(F.lit(fk.name).alias("constraint_name"), "row_key",
                    F.col(fk.column).cast("bigint").alias("missing_id"))
            .distinct())


def check_foreign_keys(lib: Tables) -> DataFrame:
    return union_all([foreign_key_violations(lib, fk) for fk in FOREIGN_KEYS
                      if fk.table in MODEL_TABLES])


def not_null_violations(lib: Tables, table: str) -> DataFrame:
    """(table_name, column_name, row_key) for nulls in required columns, in one scan."""
    cols = required_columns(table)
    nulls = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
    return (lib[table].select(row_key(table).alias("row_key"), nulls.alias("_nulls"))
            .where(F.size("_nulls") > 0)
            .select(F.lit(table).alias("table_name"), F.explode("_nulls").alias("column_name"),
                    "row_key")
            .distinct())


def check_not_null(lib: Tables, tables: tuple[str, ...] = MODEL_TABLES) -> DataFrame:
    return union_all([not_null_violations(lib, t) for t in tables])


def rule_violations(lib: Tables, rule: str, table: str, predicate: str) -> DataFrame:
    """(rule_name, row_key) for rows where ``predicate`` is false (unknown passes)."""
    return (lib[table].where(~F.expr(predicate))
            .select(F.lit(rule).alias("rule_name"), row_key(table).alias("row_key"))
            .distinct())


def check_rules(lib: Tables) -> DataFrame:
    return union_all([rule_violations(lib, *r) for r in ROW_RULES])


def trimmed_length(column: str):
    """Length in characters once trailing U+0020 spaces are removed."""
    return F.char_length(F.rtrim(F.col(column)))


def length_violations(lib: Tables, table: str) -> DataFrame:
    """(table_name, column_name, row_key, length) for over-long text, one scan."""
    limits = [(c, n) for t, c, n in LENGTH_LIMITS if t == table]
    too_long = F.array_compact(F.array(*[
        F.when(trimmed_length(c) > n,
               F.struct(F.lit(c).alias("column_name"), trimmed_length(c).alias("length")))
        for c, n in limits]))
    return (lib[table].select(row_key(table).alias("row_key"), too_long.alias("_v"))
            .where(F.size("_v") > 0)
            .select(F.lit(table).alias("table_name"), "row_key", F.explode("_v").alias("v"))
            .select("table_name", "v.column_name", "row_key", F.col("v.length").cast("int").alias("length"))
            .distinct())


def check_lengths(lib: Tables) -> DataFrame:
    tables = sorted({t for t, _, _ in LENGTH_LIMITS}, key=MODEL_TABLES.index)
    return union_all([length_violations(lib, t) for t in tables])


def duplicate_rows(lib: Tables, tables: tuple[str, ...] = ALL_TABLES) -> DataFrame:
    """(table_name, repeated_rows, keys_affected): rows delivered more than
    once, identical in every column (nulls equal to nulls)."""
    frames = []
    for t in tables:
        df = lib[t]
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(groups.agg(
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("repeated_rows"),
            F.count(F.when(F.col("_n") > 1, True)).alias("keys_affected"))
            .select(F.lit(t).alias("table_name"), "repeated_rows", "keys_affected"))
    return union_all(frames)
