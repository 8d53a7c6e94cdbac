"""Validated loading of a raw export.

Two policies are offered.  ``ingest_snapshot`` collapses rows delivered
twice, quarantines each remaining row that breaks a constraint and keeps the
rest.  ``ingest_strict`` is all-or-nothing per table, as one multi-row
insert into a constrained database would be: a table with any bad row is not
loaded.

Both tag every row with the names of the constraints it breaks, in one pass
per table plus one join per reference; a reference
resolves when the parent table as read holds the key, so a quarantined
parent does not cascade.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.plans.quality import trimmed_length
from shelfwise.schema import (
    FOREIGN_KEYS, LENGTH_LIMITS, MODEL_TABLES, PRIMARY_KEYS, ROW_RULES, UNIQUE_RULES,
    required_columns,
)

Tables = Mapping[str, DataFrame]
BROKEN, DELIVERED = "broken", "delivered"


def _names(tagged: list[tuple[Column, str]]) -> Column:
    return F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n))
                                     for c, n in tagged]))


def tag_violations(lib: Tables, table: str, rows: DataFrame, strict: bool) -> DataFrame:
    """``rows`` of ``table`` with a ``broken`` array of constraint names.

    Keys held by two or more of ``rows`` break the primary key for every
    holder.  A unique value shared by two or more primary keys is bad for
    every holder when ``strict``; otherwise only the holders above the lowest
    primary key lose it.
    """
    pk = list(PRIMARY_KEYS[table])
    tags: list[tuple[Column, str]] = []
    key_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in pk])
    # Rows without a key are dealt out by content, so that they do not gather in one task.
    holders = Window.partitionBy(*pk, F.when(key_null, F.xxhash64(*rows.columns)))
    tagged = rows.withColumn("_holders", F.count(F.lit(1)).over(holders))
    tags.append((key_null | (F.col("_holders") > 1), f"{table}.primary_key"))
    tags += [(F.col(c).isNull(), f"{table}.{c}.not_null") for c in required_columns(table)]
    tags += [(~F.expr(pred), rule) for rule, t, pred in ROW_RULES if t == table]
    tags += [(trimmed_length(c) > n, f"{table}.{c}.length")
             for t, c, n in LENGTH_LIMITS if t == table]
    for fk in FOREIGN_KEYS:
        if fk.table != table:
            continue
        has = f"_has_{fk.column}"
        parent = (lib[fk.parent].select(F.col(fk.parent_column).alias(fk.column)).distinct()
                  .withColumn(has, F.lit(True)))
        tagged = tagged.join(parent, fk.column, "left")
        tags.append((F.col(fk.column).isNotNull() & F.col(has).isNull(), fk.name))
    for rule, t, col in UNIQUE_RULES:
        if t != table:
            continue
        key = pk[0]
        per_value = (rows.where(F.col(col).isNotNull()).groupBy(col)
                     .agg(F.count_distinct(key).alias(f"_n_{col}"), F.min(key).alias(f"_lo_{col}")))
        tagged = tagged.join(per_value, col, "left")
        shared = F.col(f"_n_{col}") > 1
        if not strict:
            shared = shared & (F.col(key) > F.col(f"_lo_{col}"))
        tags.append((shared, rule))
    return tagged.withColumn(BROKEN, _names(tags)).select(*rows.columns, BROKEN)


def checked_rows(lib: Tables, table: str) -> DataFrame:
    """The different rows of a table, each with how often it was delivered
    (``delivered``) and the constraints it breaks (``broken``)."""
    rows = lib[table]
    rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias(DELIVERED))
    return tag_violations(lib, table, rows, strict=False)


def kept_rows(checked: DataFrame) -> DataFrame:
    """Rows that break nothing, with the table's own columns."""
    return checked.where(F.size(BROKEN) == 0).drop(BROKEN, DELIVERED)


def quarantined_rows(checked: DataFrame, table: str) -> DataFrame:
    """Rows that break a constraint, with the table's name and the constraints."""
    return checked.where(F.size(BROKEN) > 0).select(F.lit(table).alias("table_name"), "*").drop(DELIVERED)


def ingest_summary(checked: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, rows_read, repeats, quarantined, kept) of checked tables."""
    def total(values: Column) -> Column:
        return F.coalesce(F.sum(values), F.lit(0)).cast("bigint")

    return reduce(DataFrame.unionByName, [
        rows.agg(total(F.col(DELIVERED)).alias("rows_read"), total(F.col(DELIVERED) - 1).alias("repeats"),
                 F.count(F.when(F.size(BROKEN) > 0, True)).alias("quarantined"),
                 F.count(F.when(F.size(BROKEN) == 0, True)).alias("kept"))
        .select(F.lit(table).alias("table_name"), "*") for table, rows in checked.items()])


def strict_summary(lib: Tables, tables: tuple[str, ...] = MODEL_TABLES) -> DataFrame:
    """(table_name, bad_rows, accepted): a table is accepted only if none of its
    rows, judged as delivered with repeats included, breaks a constraint."""
    return reduce(DataFrame.unionByName, [
        tag_violations(lib, t, lib[t], strict=True)
        .agg(F.count(F.when(F.size(BROKEN) > 0, True)).alias("bad_rows"))
        .select(F.lit(t).alias("table_name"), "bad_rows", (F.col("bad_rows") == 0).alias("accepted"))
        for t in tables])
