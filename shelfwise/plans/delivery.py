"""Add deliveries of new rows to tables that already stand.

A delivery holds rows of some tables.  Each row is judged as a single insert
into a constrained database would be: against the rows that stand and those
that the same delivery added before it, tables in the given order and rows by
ascending primary key.  Accepted rows are added, the others are written beside
them with the first reason that keeps them out.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.schema import DEFAULTS, FOREIGN_KEYS, PRIMARY_KEYS, ROW_RULES, SCHEMAS, UNIQUE_RULES, required_columns
from shelfwise.sources import store
from shelfwise.sources.standing import StandingTables

REASON = "reason"
OUTCOME = "table_name string, row_id bigint, added boolean, reason string"


def with_defaults(rows: DataFrame, table: str) -> DataFrame:
    """``rows`` under the table's declared columns.  A column that the rows lack gets
    its default, or null if it has none; a null that is delivered stays null."""
    return rows.select(*[
        (F.col(f.name) if f.name in rows.columns else F.lit(DEFAULTS.get((table, f.name)))).cast(f.dataType).alias(f.name)
        for f in SCHEMAS[table].fields])


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, (F.coalesce(c, F.lit(False)) for c in conditions), F.lit(False))


def judge(standing: StandingTables, table: str, rows: DataFrame, version: str) -> DataFrame:
    """``rows`` with the ``reason`` that keeps each one out, null if it can be added.

    ``rows`` are different from each other and read from stored files.  Of several
    rows with one primary key, only one can be added.
    """
    (key,) = PRIMARY_KEYS[table]

    def known(parent: str, parent_column: str, column: str, mark: str, tagged: DataFrame) -> DataFrame:
        wanted = rows.select(F.col(column).alias(parent_column))
        found = standing.taken(parent, parent_column, wanted, also=version)
        return tagged.join(found.select(F.col(parent_column).alias(column), F.lit(True).alias(mark)), column, "left")

    unique = [column for _, t, column in UNIQUE_RULES if t == table]
    parents = [fk for fk in FOREIGN_KEYS if fk.table == table]
    tagged = known(table, key, key, "_key", rows)
    for column in unique:
        tagged = known(table, column, column, f"_taken_{column}", tagged)
    for fk in parents:
        tagged = known(fk.parent, fk.parent_column, fk.column, f"_found_{fk.column}", tagged)

    missing = _any([F.col(c).isNull() for c in required_columns(table)])
    broken = _any([~F.expr(rule) for _, t, rule in ROW_RULES if t == table])
    lost = _any([F.col(fk.column).isNotNull() & F.col(f"_found_{fk.column}").isNull() for fk in parents])
    standing_value = _any([F.col("_key"), *[F.col(f"_taken_{c}") for c in unique]])
    content = F.xxhash64(*rows.columns)
    tagged = tagged.withColumn("_row", content).withColumn("_fits", ~(missing | broken | lost | standing_value))

    def first(value: str, order: str) -> Column:
        # Rows that hold no value are dealt out one by one, so that they do not gather in one task.
        same = Window.partitionBy(value, F.when(F.col(value).isNull(), F.col("_row")))
        return F.min(F.when(F.col("_fits"), F.col(order))).over(same)

    tagged = tagged.withColumn("_same_key", F.coalesce(F.col("_row") > first(key, "_row"), F.lit(False)))
    tagged = tagged.withColumn("_fits", F.col("_fits") & ~F.col("_same_key"))
    for column in unique:
        tagged = tagged.withColumn(f"_same_{column}", F.col(column).isNotNull() & (F.col(key) > first(column, key)))
    repeated = _any([c for column in unique for c in (F.col(f"_taken_{column}"), F.col(f"_same_{column}"))])
    return tagged.select(*rows.columns, F.when(missing, "missing_value").when(broken, "broken_rule")
                         .when(_any([F.col("_key"), F.col("_same_key")]), "key_exists").when(repeated, "not_unique")
                         .when(lost, "unknown_reference").alias(REASON))


def append_rows(standing: StandingTables, delivery: Mapping[str, DataFrame], name: str, strict: bool = False) -> DataFrame:
    """Add a delivery to the standing tables; returns ``table_name, row_id, added,
    reason`` for each of its different rows.

    ``delivery`` lists parent tables before the tables that refer to them.  Columns
    that its rows lack get their defaults.  A delivery is known by its ``name``: if
    it was added before, its recorded outcome is returned and nothing is added.
    With ``strict`` one bad row keeps all rows of its table out; the good ones then
    have the reason ``table_rejected``.  Rejected rows are kept under
    ``<root>/rejected``.
    """
    spark, root = standing.spark, standing.root
    version = standing.version_of(name)
    if version is None:
        version = store.new_version()
        for table, delivered in delivery.items():
            at = f"{root}/delivered/{table}/{version}"
            with_defaults(delivered, table).distinct().write.parquet(at)
            rows = spark.read.schema(SCHEMAS[table]).parquet(at)
            judge(standing, table, rows, version).write.parquet(f"{root}/judged/{table}/{version}")
            judged = spark.read.parquet(f"{root}/judged/{table}/{version}")
            if strict and not judged.where(F.col(REASON).isNotNull()).isEmpty():
                judged = judged.withColumn(REASON, F.coalesce(REASON, F.lit("table_rejected")))
            standing.write(table, judged.where(F.col(REASON).isNull()).drop(REASON), version)
            judged.where(F.col(REASON).isNotNull()).write.parquet(f"{root}/rejected/{table}/{version}")
            judged.select(F.lit(table).alias("table_name"), F.col(PRIMARY_KEYS[table][0]).alias("row_id"),
                          F.col(REASON).isNull().alias("added"), REASON).write.mode("append").parquet(
                f"{root}/outcomes/{version}")
        standing.apply(name, version)
    return spark.read.schema(OUTCOME).parquet(f"{root}/outcomes/{version}")
