"""The four request batches run one after another, each on the tables that the
one before it left.

A run leaves the rows that differ from the snapshot in a state folder: new ones
and changed ones, whole.  The next run starts from there with the requests that
have no outcome yet.  Nothing that stays the same is written, so a run costs what
its requests touch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ids import max_key
from shelfwise.plans import desk
from shelfwise.plans.ingest import BROKEN, tag_violations
from shelfwise.plans.members import member_accounts
from shelfwise.schema import PRIMARY_KEYS, SCHEMAS
from shelfwise.sources.tables import Tables

OUTCOMES = "seq bigint, kind string, accepted boolean, reason string"
KEYS = {t: PRIMARY_KEYS[t][0] for t in ("copies", "loans", "loan_returns", "fines", "reservations")} | {"outcomes": "seq"}
# Tables whose rows requests also change: a copy's status, a fine's paid flag.
UPDATED = ("copies", "fines")


def with_changes(table: str, rows: DataFrame, changes: DataFrame) -> DataFrame:
    """``rows`` with those of ``changes`` in place of the ones that have their key.
    Requests only ever add rows to most tables; these are not searched for keys."""
    if table in UPDATED:
        rows = rows.join(changes.select(KEYS[table]), KEYS[table], "left_anti").select(rows.columns)
    return rows.unionByName(changes)


def changes_of(lib: Tables, state: str | None) -> dict[str, DataFrame]:
    """The new and changed rows that an earlier run left in folder ``state``, if any."""
    schemas = {t: SCHEMAS.get(t, OUTCOMES) for t in KEYS}
    if state is None:
        return {t: lib.spark.createDataFrame([], schema) for t, schema in schemas.items()}
    return {t: lib.spark.read.schema(schema).parquet(f"{state}/{t}") for t, schema in schemas.items()}


def standing_tables(lib: Tables, changes: dict[str, DataFrame]) -> Tables:
    """The tables of a snapshot, reservations and outcomes with ``changes`` applied."""
    made_here = ("reservations", "outcomes")
    return lib.replace(**{t: rows if t in made_here else with_changes(t, lib[t], rows)
                          for t, rows in changes.items()})


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_batches(lib: Tables, earlier: dict[str, DataFrame], folder: str) -> bool:
    """Apply the requests of ``lib`` without an outcome: checkouts, reservations,
    returns, then payments.  Writes all rows that differ from ``lib`` afterwards to
    ``folder``, a new one; False if there was nothing to apply."""
    batches = {
        "checkout": desk.checkout_batch,
        "reserve": lambda now: desk.reservation_batch(now, max_key(now["reservations"], "reservation_id")),
        "return": desk.return_batch,
        "pay": desk.payment_batch,
    }
    requests = (lib["desk_requests"].where(F.col("kind").isin(*batches))
                .join(earlier["outcomes"].select("seq"), "seq", "left_anti"))
    if requests.isEmpty():
        return False
    changes = dict(earlier)
    for kind, batch in batches.items():
        now = standing_tables(lib, changes).replace(desk_requests=requests)
        result = batch(now)
        # Payments are always accepted; their batch returns the fines instead.
        judged = (desk.requests_of(now, kind).select("seq", F.lit(True).alias("accepted"),
                                                     F.lit(None).cast("string").alias("reason"))
                  if kind == "pay" else result.outcomes)
        judged = judged.select("seq", F.lit(kind).alias("kind"), "accepted", "reason")
        for part in (result.updated, {**result.appended, "outcomes": judged}):
            for table, rows in part.items():
                made = "updated" if part is result.updated else "added"
                changed = _written(rows, f"{folder}/work/{kind}/{made}_{table}")
                changes[table] = with_changes(table, changes[table], changed)
    wrong = tag_violations(lib, "reservations", changes["reservations"], strict=True).where(F.size(BROKEN) > 0)
    if not wrong.isEmpty():
        raise ValueError(f"reservations break {wrong.first()[BROKEN]}")
    for table, rows in changes.items():
        rows.write.parquet(f"{folder}/{table}")
    return True


def accounts(lib: Tables) -> DataFrame:
    """(member_id, loan_count, open_loans, reservations, unpaid_total, eligible) of every member."""
    held = lib["reservations"].groupBy("member_id").agg(F.count(F.lit(1)).alias("reservations"))
    return (member_accounts(lib).join(held, "member_id", "left")
            .select("member_id", "loan_count", "open_loans",
                    F.coalesce("reservations", F.lit(0)).cast("bigint").alias("reservations"),
                    "unpaid_total", "eligible"))


def differing_rows(before: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``changes`` that are not in ``before`` as they are, with ``change`` (``added``
    or ``changed``) and ``changed_columns``, in alphabetical order (null if added)."""
    old = before.join(changes.select(key), key, "left_semi").dropDuplicates([key])
    old = old.select(F.col(key), F.struct(*before.columns).alias("old"))
    names = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c))
                                      for c in sorted(before.columns)]))
    return (changes.join(old, key, "left").withColumn("changed_columns", F.when(F.col("old").isNotNull(), names))
            .where(F.col("old").isNull() | (F.size("changed_columns") > 0))
            .select(*before.columns, F.when(F.col("old").isNull(), "added").otherwise("changed").alias("change"),
                    "changed_columns"))


def change_list(differing: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_id, change, changed_columns) of every differing row."""
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(t).alias("table_name"), F.col(KEYS[t]).alias("row_id"), "change", "changed_columns")
        for t, rows in differing.items()])
