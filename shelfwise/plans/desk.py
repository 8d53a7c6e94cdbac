"""Counter requests applied as batch jobs.

The circulation desk accepts four kinds of request: checkouts, reservations,
returns and fine payments.  Each batch job takes all requests of its kind
from ``desk_requests`` and gives the same outcome as submitting them one at
a time in ``seq`` order, each succeeding or failing on its own; a failure is
recorded as a ``reason`` instead of an error.

Every job returns a :class:`BatchResult`: the outcome of each request and
the tables the batch changed (new rows to append, or a table's new version).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import DAILY_RATE, days_between, fee
from shelfwise.operators.ids import dense_ids, max_key
from shelfwise.operators.loans import distinct_loans, open_loans, owing_members
from shelfwise.schema import AVAILABLE, ON_LOAN

Tables = Mapping[str, DataFrame]

MAX_OPEN = 3


@dataclass
class BatchResult:
    """Outcomes of a batch and the tables it changes.

    ``appended`` holds rows to add to a table; ``replaced`` holds a table's
    complete new version, and ``updated`` only those of its rows that change.
    """
    outcomes: DataFrame
    appended: dict[str, DataFrame] = field(default_factory=dict)
    replaced: dict[str, DataFrame] = field(default_factory=dict)
    updated: dict[str, DataFrame] = field(default_factory=dict)


def requests_of(lib: Tables, kind: str) -> DataFrame:
    return lib["desk_requests"].where(F.col("kind") == F.lit(kind))


def set_copy_status(copies: DataFrame, changes: DataFrame) -> DataFrame:
    """Copies with the status of each copy in ``changes(copy_id, status)``
    replaced; ``changes`` must hold one row per copy_id."""
    new = changes.select("copy_id", F.col("status").alias("_new"))
    return (copies.join(new, "copy_id", "left")
            .select(*[F.coalesce("_new", "status").alias("status") if c == "status" else F.col(c)
                      for c in copies.columns]))


def changed_copies(copies: DataFrame, changes: DataFrame) -> DataFrame:
    """The copies whose status ``changes(copy_id, status)`` really changes, as they
    are afterwards."""
    new = changes.select("copy_id", F.col("status").alias("_new"))
    return (copies.join(new, "copy_id").where(~F.col("status").eqNullSafe(F.col("_new")))
            .withColumn("status", F.col("_new")).select(copies.columns))


def _reason(*rules: tuple[Column, str]) -> Column:
    """The first rule that holds names the reason; null when none holds."""
    expr = None
    for cond, name in rules:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def _flag(df: DataFrame, key: str, name: str) -> DataFrame:
    """(key, name=true) for the distinct keys of ``df``."""
    return df.select(key).distinct().withColumn(name, F.lit(True))


# -- payments ------------------------------------------------------------------

def payment_batch(lib: Tables) -> BatchResult:
    """Mark every fine named by a payment request as paid.

    Idempotent and order-free; unknown, repeated or already paid ids change
    nothing.  The result is the whole fines table after payment.
    """
    named = _flag(requests_of(lib, "pay").where(F.col("fine_id").isNotNull()), "fine_id", "_hit")
    fines = lib["fines"].dropDuplicates(["fine_id"])
    paid = (fines.join(named, "fine_id", "left")
            .select("fine_id", "amount",
                    F.when(F.col("_hit"), F.lit(True)).otherwise(F.col("paid")).alias("paid"),
                    "return_id"))
    settled = fines.join(named, "fine_id", "left_semi").where(~F.col("paid").eqNullSafe(F.lit(True)))
    return BatchResult(outcomes=paid, replaced={"fines": paid},
                       updated={"fines": settled.withColumn("paid", F.lit(True)).select(fines.columns)})


# -- reservations --------------------------------------------------------------

def reservation_batch(lib: Tables, last_id: int = 0) -> BatchResult:
    """Accept a hold only on an existing copy whose stored status is on loan.

    Requests are judged alone against the stored tables, so duplicates and
    repeated holds are all accepted.  Accepted holds are numbered from
    ``last_id`` + 1 in ``seq`` order.
    """
    req = requests_of(lib, "reserve").select("seq", "request_date", "member_id", "copy_id")
    copies = lib["copies"].select("copy_id", "status")
    members = _flag(lib["members"], "member_id", "_member")
    judged = (req.join(copies, "copy_id", "left").join(members, "member_id", "left")
              .withColumn("reason", _reason(
                  (F.col("copy_id").isNull() | F.col("status").isNull(), "copy_not_found"),
                  (F.col("status") != F.lit(ON_LOAN), "copy_not_on_loan"),
                  (F.col("request_date").isNull() | F.col("member_id").isNull(), "missing_value"),
                  (F.col("_member").isNull(), "unknown_reference"),
              )))
    accepted = dense_ids(judged.where(F.col("reason").isNull()), "seq", "reservation_id", last_id)
    outcomes = (judged.join(accepted.select("seq", "reservation_id"), "seq", "left")
                .select("seq", F.col("reason").isNull().alias("accepted"), "reason",
                        "reservation_id"))
    holds = accepted.select("reservation_id", F.col("request_date").alias("reservation_date"),
                            "member_id", "copy_id")
    return BatchResult(outcomes=outcomes, appended={"reservations": holds})


# -- returns -------------------------------------------------------------------

def return_batch(lib: Tables, daily_rate: Decimal = DAILY_RATE) -> BatchResult:
    """Record each valid return in ``seq`` order, free its copy and raise a
    fine of ``daily_rate`` per day late.

    Only the first valid request for a loan can succeed, so acceptance is
    decided per loan with one ranking: no request depends on another loan's.
    """
    req = requests_of(lib, "return").select("seq", "request_date", "loan_id")
    named = req.select("loan_id").distinct()
    loans = (distinct_loans(lib["loans"].join(named, "loan_id", "left_semi"), "due_date", "copy_id")
             .withColumn("_known", F.lit(True)))
    returned = _flag(lib["loan_returns"].join(named, "loan_id", "left_semi"), "loan_id", "_returned")
    judged = req.join(returned, "loan_id", "left").join(loans, "loan_id", "left")
    missing = F.col("loan_id").isNull() | F.col("request_date").isNull()
    valid = F.coalesce(~missing & F.col("_returned").isNull() & F.col("_known").isNotNull(),
                       F.lit(False))
    # Valid requests of a loan sort first, by seq: only the first can succeed.
    # Requests without a loan stand alone, so that they do not gather in one task.
    alone = F.when(F.col("loan_id").isNull(), F.col("seq"))
    per_loan = Window.partitionBy("loan_id", alone).orderBy(F.desc("_valid"), "seq")
    judged = (judged.withColumn("_valid", valid)
              .withColumn("_rank", F.row_number().over(per_loan))
              .withColumn("reason", _reason(
                  (missing, "missing_value"),
                  (F.col("_returned"), "already_returned"),
                  (F.col("_known").isNull(), "unknown_reference"),
                  (F.col("_rank") > 1, "already_returned"),
              )))
    max_return = max_key(lib["loan_returns"], "return_id")
    max_fine = max_key(lib["fines"], "fine_id")
    accepted = dense_ids(judged.where(F.col("reason").isNull()), "seq", "return_id", max_return)
    late = F.col("request_date") > F.col("due_date")
    fined = dense_ids(accepted.where(late), "seq", "fine_id", max_fine)
    fined = fined.withColumn("fine_amount", fee(days_between("request_date", "due_date"), daily_rate))
    outcomes = (judged.select("seq", "reason")
                .join(accepted.select("seq", "return_id"), "seq", "left")
                .join(fined.select("seq", "fine_id", "fine_amount"), "seq", "left")
                .select("seq", F.col("reason").isNull().alias("accepted"), "reason",
                        "return_id", "fine_id", "fine_amount"))
    new_returns = accepted.select("return_id", F.col("request_date").alias("return_date"), "loan_id")
    new_fines = fined.select("fine_id", F.col("fine_amount").alias("amount"),
                             F.lit(False).alias("paid"), "return_id")
    freed = accepted.select("copy_id").where(F.col("copy_id").isNotNull()).distinct() \
        .withColumn("status", F.lit(AVAILABLE))
    return BatchResult(outcomes=outcomes,
                       appended={"loan_returns": new_returns, "fines": new_fines},
                       replaced={"copies": set_copy_status(lib["copies"], freed)},
                       updated={"copies": changed_copies(lib["copies"], freed)})


# -- checkouts -----------------------------------------------------------------

def _checkout_features(lib: Tables, req: DataFrame, max_open: int) -> DataFrame:
    """Checkout requests with everything that does not depend on other
    requests of the batch: stored copy status, open loans at the start,
    debt, missing values and unknown references."""
    copies = lib["copies"].select("copy_id", "status").withColumn("_copy", F.lit(True))
    open0 = (open_loans(lib["loans"], lib["loan_returns"], "member_id")
             .groupBy("member_id").agg(F.count(F.lit(1)).alias("_open0")))
    owing = _flag(owing_members(lib["loans"], lib["loan_returns"], lib["fines"]),
                  "member_id", "_owes")
    members = _flag(lib["members"], "member_id", "_member")
    employees = _flag(lib["employees"], "employee_id", "_employee")
    f = (req.join(copies, "copy_id", "left")
         .join(open0, "member_id", "left")
         .join(owing, "member_id", "left")
         .join(members, "member_id", "left")
         .join(employees, "employee_id", "left"))
    missing = F.lit(False)
    for c in ("request_date", "due_date", "member_id", "copy_id", "employee_id"):
        missing = missing | F.col(c).isNull()
    return (f.withColumn("_open0", F.coalesce("_open0", F.lit(0)).cast("bigint"))
            .withColumn("_status_bad", F.coalesce(F.col("status") != F.lit(AVAILABLE), F.lit(False)))
            .withColumn("_owes", F.coalesce("_owes", F.lit(False)))
            .withColumn("_missing", missing)
            .withColumn("_due_bad", F.coalesce(F.col("due_date") < F.col("request_date"), F.lit(False)))
            .withColumn("_unknown", F.col("_member").isNull() | F.col("_copy").isNull()
                        | F.col("_employee").isNull()))


def accept_checkouts(candidates: DataFrame, max_open: int = MAX_OPEN,
                     checkpoint: bool = True) -> DataFrame:
    """Sequentially accepted checkouts among ``candidates(seq, copy_id,
    member_id, capacity)``, decided in parallel rounds.

    A candidate passes every test that does not depend on the batch;
    ``capacity`` is how many more loans its member may take.  Serially, a
    candidate is accepted when no earlier accepted request took its copy and
    its member still has capacity.  Each round accepts every pending request
    that is the earliest pending one for its copy and whose rank among its
    member's pending requests is within the member's remaining capacity;
    such a request is accepted in the serial order too, whatever happens to
    the requests before it.  Requests whose copy was taken or whose member
    has no capacity left are then dropped.  The earliest pending request is
    always decided, so the rounds end; there is no fixed round limit.

    Each round's state is checkpointed, which cuts the lineage of the loop.
    """
    spark = candidates.sparkSession
    pending = candidates.select("seq", "copy_id", "member_id", "capacity")
    accepted = spark.createDataFrame([], "seq bigint, copy_id bigint, member_id bigint")
    by_copy = Window.partitionBy("copy_id").orderBy("seq")
    by_member = Window.partitionBy("member_id").orderBy("seq")
    while True:
        taken = accepted.select("copy_id")
        used = accepted.groupBy("member_id").agg(F.count(F.lit(1)).alias("_used"))
        pending = (pending.join(taken, "copy_id", "left_anti")
                   .join(used, "member_id", "left")
                   .withColumn("_left", F.col("capacity") - F.coalesce("_used", F.lit(0)))
                   .where(F.col("_left") > 0).drop("_used"))
        pending = pending.checkpoint() if checkpoint else pending.cache()
        if pending.isEmpty():
            break
        # Filters on row_number against a literal let Spark limit each group
        # before the shuffle, so a member with many requests sends at most
        # ``max_open`` rows per partition.
        first_for_copy = (pending.withColumn("_rc", F.row_number().over(by_copy))
                          .where(F.col("_rc") == 1).drop("_rc"))
        member_rank = (pending.withColumn("_rm", F.row_number().over(by_member))
                       .where(F.col("_rm") <= max_open).select("seq", "_rm"))
        chosen = (first_for_copy.join(member_rank, "seq")
                  .where(F.col("_rm") <= F.col("_left"))
                  .select("seq", "copy_id", "member_id"))
        accepted = accepted.unionByName(chosen)
        accepted = accepted.checkpoint() if checkpoint else accepted.cache()
    return accepted


def checkout_batch(lib: Tables, max_open: int = MAX_OPEN, checkpoint: bool = True) -> BatchResult:
    """Apply checkout requests in ``seq`` order with the three guards.

    Guards, first failure named: the copy's stored status is set and not
    'available', or an earlier accepted request took it (copy_unavailable);
    the member holds ``max_open`` open loans counting earlier accepted ones
    (loan_limit); the member has an unpaid fine (unpaid_fines).  Then the
    table constraints: a missing value, a due date before the loan date, or
    an unknown member, copy or employee.  Accepted requests become loans
    numbered after the greatest existing loan_id, and their copies go on loan.
    """
    req = requests_of(lib, "checkout").select(
        "seq", "request_date", "due_date", "member_id", "copy_id", "employee_id")
    feats = _checkout_features(lib, req, max_open)
    feats = feats.checkpoint() if checkpoint else feats.cache()
    static_ok = (~F.col("_status_bad") & (F.col("_open0") < max_open) & ~F.col("_owes")
                 & ~F.col("_missing") & ~F.col("_due_bad") & ~F.col("_unknown"))
    candidates = (feats.where(static_ok)
                  .select("seq", "copy_id", "member_id",
                          (F.lit(max_open) - F.col("_open0")).alias("capacity")))
    accepted = accept_checkouts(candidates, max_open, checkpoint)
    numbered = dense_ids(accepted, "seq", "loan_id", max_key(lib["loans"], "loan_id"))
    numbered = numbered.checkpoint() if checkpoint else numbered.cache()

    # Reasons for everyone, against the accepted set: the copy taken by an
    # earlier accepted request, and the member's accepted requests before.
    taker = numbered.select("copy_id", F.col("seq").alias("_taker"))
    member_seqs = (numbered.groupBy("member_id")
                   .agg(F.collect_list("seq").alias("_acc_seqs")))
    judged = (feats.join(taker, "copy_id", "left").join(member_seqs, "member_id", "left")
              .join(numbered.select("seq", "loan_id"), "seq", "left"))
    earlier = F.filter(F.coalesce("_acc_seqs", F.array().cast("array<bigint>")), lambda s: s < F.col("seq"))
    before = F.size(earlier)
    reason = _reason(
        (F.col("_status_bad") | (F.col("_taker") < F.col("seq")), "copy_unavailable"),
        (F.col("_open0") + before >= max_open, "loan_limit"),
        (F.col("_owes"), "unpaid_fines"),
        (F.col("_missing"), "missing_value"),
        (F.col("_due_bad"), "due_before_loan"),
        (F.col("_unknown"), "unknown_reference"),
    )
    outcomes = judged.select(
        "seq", F.col("loan_id").isNotNull().alias("accepted"),
        F.when(F.col("loan_id").isNull(), reason).alias("reason"), "loan_id")
    new_loans = (numbered.join(req, ["seq", "copy_id", "member_id"])
                 .select("loan_id", F.col("request_date").alias("loan_date"), "due_date",
                         "member_id", "copy_id", "employee_id"))
    lent = numbered.select("copy_id").withColumn("status", F.lit(ON_LOAN))
    return BatchResult(outcomes=outcomes, appended={"loans": new_loans},
                       replaced={"copies": set_copy_status(lib["copies"], lent)},
                       updated={"copies": changed_copies(lib["copies"], lent)})
