"""Replay of all counter requests in one ``seq``-ordered pass.

Checkouts, reservations, returns and payments are judged exactly as their
own batches judge them, but each sees the state left by every earlier
request of any kind: an accepted return frees its copy, closes its loan and
may add an unpaid fine; a payment clears a fine; an accepted checkout lends
its copy and opens a loan that a later return may name by its new id.

Everything a request sees follows from which earlier checkouts were accepted.
So all requests are judged at once against a guess of the accepted checkouts,
the verdicts become the next guess, and this repeats until a pass changes no
checkout.  A verdict depends on lower ``seq`` only, so each pass settles at
least the first request that was still wrong, and a guess that reproduces
itself is the outcome of the serial pass.  The number of passes follows the
longest chain of requests that really change each other's outcome, which is
short, not the number of requests.

The first pass judges all requests.  Later ones start from the checkouts whose
verdict differed from the guess and judge only what these can have changed: the
other requests of their members and copies, and returns and payments that name
a loan or fine by the number it gets from an earlier request.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, fields
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import DAILY_RATE, days_between, fee
from shelfwise.operators.ids import ROWS_PER_BUCKET, dense_ids, max_key
from shelfwise.operators.loans import open_loans, unpaid_fines_by_member
from shelfwise.operators.ranges import range_bucket
from shelfwise.operators.running import look_back
from shelfwise.plans.desk import MAX_OPEN, _reason, set_copy_status
from shelfwise.schema import AVAILABLE, ON_LOAN
from shelfwise.sources import store

Tables = Mapping[str, DataFrame]

KINDS = ("checkout", "reserve", "return", "pay")

# What a pass finds out about each request: the member and the copy it
# concerns, and how it changes them.
EFFECTS = {"accepted": "boolean", "reason": "string", "on_member": "bigint", "on_copy": "bigint",
           "opened": "bigint", "owed": "bigint", "new_status": "string", "fined": "boolean",
           "amount": "decimal(10,2)", "pays": "boolean"}
# What earlier requests had done to its member and copy when a request was judged.
BEFORE = {"opened_before": "bigint", "owed_before": "bigint", "new_status_before": "string"}


@dataclass
class Changes:
    """What a run of requests adds to the tables and changes in them."""
    loans: DataFrame
    loan_returns: DataFrame
    fines: DataFrame
    copy_status: DataFrame
    paid_fines: DataFrame


CHANGE_TABLES = tuple(f.name for f in fields(Changes))


def apply_changes(lib: Tables, changes: Changes) -> dict[str, DataFrame]:
    """The copies, loans, returns and fines of ``lib`` after ``changes``."""
    status = changes.copy_status.groupBy("copy_id").agg(F.max_by("status", "seq").alias("status"))
    paid = changes.paid_fines.distinct().withColumn("_paid", F.lit(True))
    fines = lib["fines"].unionByName(changes.fines).join(paid, "fine_id", "left")
    return {
        "copies": set_copy_status(lib["copies"], status),
        "loans": lib["loans"].unionByName(changes.loans),
        "loan_returns": lib["loan_returns"].unionByName(changes.loan_returns),
        "fines": fines.withColumn("paid", F.coalesce("_paid", "paid")).select(lib["fines"].columns),
    }


def _is(kind: str) -> Column:
    return F.col("kind") == F.lit(kind)


def request_features(lib: Tables, requests: DataFrame) -> DataFrame:
    """Requests with what the stored tables say about the rows they name.

    ``copy``, ``loan`` and ``fine`` are null where no such row is stored.
    Each kind is looked up on its own, by columns that the kind fills.
    """
    requests = (requests.where(F.col("kind").isin(*KINDS))
                .select("seq", "kind", "request_date", "member_id", "copy_id", "employee_id",
                        "due_date", "loan_id", "fine_id")
                .withColumn("slot", range_bucket(requests, "seq", ROWS_PER_BUCKET)))
    loans, returns = lib["loans"], lib["loan_returns"]
    known = F.lit(True)

    asked = requests.where(_is("checkout") | _is("reserve"))
    askers = asked.select("member_id").distinct()
    out = (open_loans(loans.join(askers, "member_id", "left_semi"), returns, "member_id")
           .groupBy("member_id").agg(F.count(F.lit(1)).alias("stored_open")))
    owing = (unpaid_fines_by_member(loans, returns, lib["fines"])
             .groupBy("member_id").agg(F.count(F.lit(1)).alias("stored_owed")))
    members = lib["members"].select("member_id").distinct().withColumn("member_known", known)
    staff = lib["employees"].select("employee_id").distinct().withColumn("employee_known", known)
    asked = (asked.join(lib["copies"].select("copy_id", F.struct("status").alias("copy")), "copy_id", "left")
             .join(members, "member_id", "left").join(staff, "employee_id", "left")
             .join(out, "member_id", "left").join(owing, "member_id", "left"))

    handed_in = requests.where(_is("return"))
    named = handed_in.select("loan_id").distinct()
    stored_loans = (loans.join(named, "loan_id", "left_semi").dropDuplicates(["loan_id"])
                    .select("loan_id", F.struct("member_id", "copy_id", "due_date").alias("loan")))
    closed = (returns.join(named, "loan_id", "left_semi").select("loan_id").distinct()
              .withColumn("returned", known))
    handed_in = handed_in.join(stored_loans, "loan_id", "left").join(closed, "loan_id", "left")

    payments = requests.where(_is("pay"))
    fines = lib["fines"].join(payments.select("fine_id").distinct(), "fine_id", "left_semi")
    owed_by = (fines.where(~F.col("paid")).select("fine_id", "return_id")
               .join(returns.select("return_id", "loan_id"), "return_id")
               .join(loans.select("loan_id", "member_id"), "loan_id")
               .groupBy("fine_id").agg(F.first("member_id").alias("debtor")))
    stored_fines = (fines.dropDuplicates(["fine_id"]).join(owed_by, "fine_id", "left")
                    .select("fine_id", F.struct("paid", "debtor").alias("fine")))
    payments = payments.join(stored_fines, "fine_id", "left")

    every = (asked.unionByName(handed_in, allowMissingColumns=True)
             .unionByName(payments, allowMissingColumns=True))
    return every.select("*", *[F.lit(None).cast(t).alias(c) for c, t in {**EFFECTS, **BEFORE}.items()])


def _firsts(rows: DataFrame, key: str) -> DataFrame:
    """(key, first_seq): the earliest of ``rows`` for each key."""
    return rows.groupBy(key).agg(F.min("seq").alias("first_seq"))


def _judge_returns(returns: DataFrame, lent: DataFrame, daily_rate: Decimal) -> DataFrame:
    """Accept the first valid return of each loan, stored or made by an earlier request."""
    made = lent.select("loan_id", F.struct("seq", "member_id", "copy_id", "due_date").alias("made"))
    new = F.when(F.col("made.seq") < F.col("seq"),
                 F.struct("made.member_id", "made.copy_id", "made.due_date"))
    rows = returns.join(made, "loan_id", "left").withColumn("loan_now", F.coalesce("loan", new))
    missing = F.col("loan_id").isNull() | F.col("request_date").isNull()
    valid = ~missing & F.col("returned").isNull() & F.col("loan_now").isNotNull()
    rows = rows.join(_firsts(rows.where(valid), "loan_id"), "loan_id", "left")
    reason = _reason((missing, "missing_value"),
                     (F.col("returned") | (F.col("first_seq") < F.col("seq")), "already_returned"),
                     (F.col("loan_now").isNull(), "unknown_reference"))
    late = F.coalesce(F.col("request_date") > F.col("loan_now.due_date"), F.lit(False))
    ok = F.col("reason").isNull()
    return (rows.withColumn("reason", reason).withColumns({
        "accepted": ok, "on_member": F.col("loan_now.member_id"), "on_copy": F.col("loan_now.copy_id"),
        "opened": -ok.cast("bigint"), "owed": (ok & late).cast("bigint"), "fined": ok & late,
        "new_status": F.when(ok, F.lit(AVAILABLE)),
        "amount": F.when(ok & late, fee(days_between("request_date", "loan_now.due_date"), daily_rate)),
    }).select(returns.columns))


def _judge_payments(payments: DataFrame, raised: DataFrame) -> DataFrame:
    """Accept every payment; the first one for an unpaid fine lowers the member's debt."""
    made = raised.select("fine_id", F.struct("seq", "on_member").alias("made"))
    new = F.coalesce(F.col("made.seq") < F.col("seq"), F.lit(False))
    rows = payments.join(made, "fine_id", "left").withColumns({
        "accepted": F.lit(True), "pays": F.col("fine").isNotNull() | new,
        "on_member": F.coalesce("fine.debtor", F.when(new, F.col("made.on_member")))})
    rows = rows.join(_firsts(rows.where("on_member is not null"), "fine_id"), "fine_id", "left")
    clears = F.coalesce(F.col("first_seq") == F.col("seq"), F.lit(False))
    return rows.withColumn("owed", -clears.cast("bigint")).select(payments.columns)


def _lending(rows: DataFrame) -> DataFrame:
    """Checkouts and reservations with what they change if the guess is right."""
    return rows.withColumns({
        "on_member": F.when(_is("checkout"), F.col("member_id")), "on_copy": F.col("copy_id"),
        "opened": F.col("guess").cast("bigint"), "new_status": F.when(F.col("guess"), F.lit(ON_LOAN))})


def _verdicts(rows: DataFrame, max_open: int) -> DataFrame:
    """Judge checkouts and reservations by what earlier requests have done; the
    verdicts on returns and payments stand."""
    status = F.coalesce("new_status_before", "copy.status")
    zero = F.lit(0)
    missing = F.col("request_date").isNull() | F.col("member_id").isNull()
    no_copy, no_member = F.col("copy").isNull(), F.col("member_known").isNull()
    checkout = _reason(
        (status != F.lit(AVAILABLE), "copy_unavailable"),
        (F.coalesce("stored_open", zero) + F.col("opened_before") >= max_open, "loan_limit"),
        (F.coalesce("stored_owed", zero) + F.col("owed_before") > 0, "unpaid_fines"),
        (missing | F.col("due_date").isNull() | F.col("copy_id").isNull()
         | F.col("employee_id").isNull(), "missing_value"),
        (F.col("due_date") < F.col("request_date"), "due_before_loan"),
        (no_member | no_copy | F.col("employee_known").isNull(), "unknown_reference"))
    reserve = _reason(
        (no_copy | status.isNull(), "copy_not_found"), (status != F.lit(ON_LOAN), "copy_not_on_loan"),
        (missing, "missing_value"), (no_member, "unknown_reference"))
    reason = F.when(_is("checkout"), checkout).when(_is("reserve"), reserve).otherwise(F.col("reason"))
    return rows.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def _member_history(rows: DataFrame) -> DataFrame:
    return look_back(rows.drop("opened_before", "owed_before"), "on_member", "seq", "slot", sums=["opened", "owed"])


def _copy_history(rows: DataFrame) -> DataFrame:
    return look_back(rows.drop("new_status_before"), "on_copy", "seq", "slot", latest=["new_status"])


def judge(requests: DataFrame, last_loan: int, last_fine: int, max_open: int = MAX_OPEN,
          daily_rate: Decimal = DAILY_RATE) -> DataFrame:
    """Judge every request, given the checkouts that ``requests`` has as accepted.
    ``guess`` keeps what was assumed."""
    requests = requests.withColumn("guess", _is("checkout") & F.coalesce("accepted", F.lit(False)))
    lent = dense_ids(requests.where("guess"), "seq", "loan_id", last_loan, bucket="slot")
    returns = _judge_returns(requests.where(_is("return")), lent, daily_rate)
    raised = dense_ids(returns.where("fined"), "seq", "fine_id", last_fine, bucket="slot")
    payments = _judge_payments(requests.where(_is("pay")), raised)
    rows = _lending(requests.where(_is("checkout") | _is("reserve"))).unionByName(returns).unionByName(payments)
    return _verdicts(_copy_history(_member_history(rows)), max_open).select(requests.columns)


def _replaced(rows: DataFrame, newer: DataFrame) -> DataFrame:
    """``rows`` with those that ``newer`` has too taken from there."""
    return rows.join(newer.select("seq"), "seq", "left_anti").select(newer.columns).unionByName(newer)


def wrong_guesses(judged: DataFrame) -> DataFrame:
    return judged.where(_is("checkout") & (F.col("guess") != F.col("accepted")))


def changed_effects(rows: DataFrame, last_loan: int, last_fine: int, daily_rate: Decimal = DAILY_RATE) -> DataFrame:
    """The requests of ``rows`` that have other effects once wrong guesses are put
    right, as they are then; ``old_member`` and ``old_copy`` are whom and what they
    concerned until now."""
    new = _lending(wrong_guesses(rows).withColumn("guess", F.col("accepted")))
    by_number = rows.where((_is("return") & (F.col("loan_id") > last_loan)) | (_is("pay") & (F.col("fine_id") > last_fine)))
    if not by_number.isEmpty():
        lent = dense_ids(rows.where(_is("checkout") & F.col("accepted")), "seq", "loan_id", last_loan, bucket="slot")
        returns = _judge_returns(by_number.where(_is("return")), lent, daily_rate)
        fined = _replaced(rows.where(_is("return")), returns).where("fined")
        raised = dense_ids(fined, "seq", "fine_id", last_fine, bucket="slot")
        new = new.unionByName(returns).unionByName(_judge_payments(by_number.where(_is("pay")), raised))
    effects = F.struct("guess", "reason", *EFFECTS)
    old = rows.select("seq", effects.alias("old"), F.col("on_member").alias("old_member"), F.col("on_copy").alias("old_copy"))
    return new.join(old, "seq").where(~effects.eqNullSafe(F.col("old"))).drop("old")


def judge_again(rows: DataFrame, changed: DataFrame, max_open: int = MAX_OPEN) -> DataFrame:
    """New verdicts on the requests that ``changed`` ones can have an effect on."""
    now = _replaced(rows, changed.select(rows.columns))

    def beside(column: str, old: str) -> DataFrame:
        keys = changed.select(column).unionByName(changed.select(F.col(old).alias(column)))
        return now.join(keys.where(F.col(column).isNotNull()).distinct(), column, "left_semi").select(now.columns)

    members = _member_history(beside("on_member", "old_member")).select("seq", F.struct("opened_before", "owed_before").alias("m"))
    copies = _copy_history(beside("on_copy", "old_copy")).select("seq", F.struct("new_status_before").alias("c"))
    touched = members.join(copies, "seq", "full").join(changed.select("seq"), "seq", "full")
    updated = now.join(touched, "seq").withColumns({
        "opened_before": F.coalesce("m.opened_before", "opened_before"),
        "owed_before": F.coalesce("m.owed_before", "owed_before"),
        "new_status_before": F.when(F.col("c").isNull(), F.col("new_status_before")).otherwise(F.col("c.new_status_before"))})
    return _verdicts(updated, max_open).select(rows.columns)


@dataclass
class ReplayResult:
    """``judged``: how many requests each pass judged."""
    outcomes: DataFrame
    changes: Changes
    judged: list[int]


def replay_requests(lib: Tables, root: str, requests: DataFrame | None = None,
                    max_open: int = MAX_OPEN, daily_rate: Decimal = DAILY_RATE) -> ReplayResult:
    """Apply ``requests`` (default: all of ``desk_requests``) to the tables in
    ``seq`` order; return the outcomes and what they change.

    Every pass is published under ``root``, on shared storage and used for these
    requests and tables only; a run that was stopped goes on from its last pass.
    """
    requests = lib["desk_requests"] if requests is None else requests
    spark = requests.sparkSession
    last_loan, last_return, last_fine = (max_key(lib[t], k) for t, k in (
        ("loans", "loan_id"), ("loan_returns", "return_id"), ("fines", "fine_id")))

    def kept(name: str, rows: Callable[[], DataFrame]) -> DataFrame:
        if not store.is_published(spark, root, name):
            store.publish(rows(), root, name)
        return store.read_published(spark, root, name)

    asked = kept("requests", lambda: request_features(lib, requests))
    rows = latest = kept("pass-1", lambda: judge(asked, last_loan, last_fine, max_open, daily_rate))
    sizes = [latest.count()]
    while not wrong_guesses(latest).isEmpty():
        number = len(sizes) + 1
        changed = kept(f"changed-{number}", lambda: changed_effects(rows, last_loan, last_fine, daily_rate))
        latest = kept(f"pass-{number}", lambda: judge_again(rows, changed, max_open))
        rows = _replaced(rows, latest)
        sizes.append(latest.count())

    lent = dense_ids(rows.where(_is("checkout") & F.col("accepted")), "seq", "loan_id", last_loan, bucket="slot")
    back = dense_ids(rows.where(_is("return") & F.col("accepted")), "seq", "return_id", last_return, bucket="slot")
    fined = dense_ids(back.where("fined"), "seq", "fine_id", last_fine, bucket="slot")
    changes = Changes(
        loans=lent.select("loan_id", F.col("request_date").alias("loan_date"), "due_date",
                          "member_id", "copy_id", "employee_id"),
        loan_returns=back.select("return_id", F.col("request_date").alias("return_date"), "loan_id"),
        fines=fined.select("fine_id", "amount", F.lit(False).alias("paid"), "return_id"),
        copy_status=rows.where("new_status is not null and on_copy is not null")
        .select(F.col("on_copy").alias("copy_id"), "seq", F.col("new_status").alias("status")),
        paid_fines=rows.where("pays").select("fine_id"))
    return ReplayResult(rows.select("seq", "kind", "accepted", "reason"), changes, sizes)
