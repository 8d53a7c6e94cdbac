"""Counter requests that build on each other: chained batches, replay and stream.
All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import duckdb
import pytest
from serial_model import replay as serial_replay

from shelfwise import jobs
from shelfwise.plans import replay
from shelfwise.schema import SCHEMAS
from shelfwise.session import job_root
from shelfwise.sources import store
from shelfwise.sources.tables import load_tables
from shelfwise.streaming.desk import current_tables, stream_desk_requests

D = dt.date
TODAY, DUE = D(2024, 5, 20), D(2024, 6, 3)


def save(spark, folder, **rows):
    """Write tables of made-up rows; tables that are not named are empty."""
    for name in ("copies", "members", "employees", "loans", "loan_returns", "fines", "desk_requests"):
        if name in rows or not os.path.exists(f"{folder}/{name}.parquet"):
            df = spark.createDataFrame(rows.get(name, []), SCHEMAS[name])
            df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def ask(seq, kind, member=None, copy=None, loan=None, fine=None, employee=1, day=TODAY, due=DUE):
    checkout = kind == "checkout"
    return (seq, kind, day, member, copy, employee if checkout else None, due if checkout else None, loan, fine)


@pytest.fixture()
def desk(spark, scratch):
    save(spark, scratch,
         copies=[(10, 1, "available", "A", 1), (20, 2, "on_loan", "A", 1)],
         members=[(1, "Ana", None, None), (2, "Bo", None, None)], employees=[(1, "Desk", "clerk")],
         loans=[(100, D(2024, 5, 1), D(2024, 5, 17), 2, 20, 1)],
         desk_requests=[ask(1, "pay", fine=1), ask(2, "return", loan=100), ask(3, "reserve", member=2, copy=10),
                        ask(4, "checkout", member=1, copy=10)])
    return scratch


def test_batches_build_on_each_other(spark, desk):
    accounts = {r["member_id"]: r for r in jobs.desk_batch_chain(spark, desk).collect()}
    # The copy lent first can be reserved, and the fine of the late return is paid last.
    assert (accounts[1]["loan_count"], accounts[1]["open_loans"], accounts[1]["reservations"]) == (1, 1, 0)
    assert (accounts[2]["open_loans"], accounts[2]["reservations"], accounts[2]["eligible"]) == (0, 1, True)
    state = store.current_path(spark, job_root(spark, "desk_batch_chain", desk), "state")
    fine = spark.read.parquet(f"{state}/fines").collect()
    assert [(f["fine_id"], float(f["amount"]), f["paid"]) for f in fine] == [(1, 3.0, True)]
    assert spark.read.parquet(f"{state}/outcomes").where("accepted").count() == 4

    # Requests that come later meet the tables left here; a rerun adds nothing.
    earlier = [tuple(r) for r in spark.read.parquet(f"{desk}/desk_requests.parquet").collect()]
    save(spark, desk, desk_requests=[*earlier, ask(5, "return", loan=101), ask(6, "reserve", member=1, copy=10)])
    for _ in range(2):
        accounts = {r["member_id"]: r for r in jobs.desk_batch_chain(spark, desk).collect()}
        assert (accounts[1]["loan_count"], accounts[1]["open_loans"], accounts[1]["reservations"]) == (1, 0, 1)


def made_up_desk(spark, folder, seed):
    """Few copies and members, so that requests often meet; returns and payments
    also name loans and fines that the requests themselves create."""
    rnd = random.Random(seed)
    loans = [(i, D(2024, 5, 1), D(2024, 5, rnd.randint(10, 28)), rnd.randint(1, 6), rnd.randint(1, 13), 1)
             for i in range(1, 9)]
    requests = []
    for seq in range(1, 41):
        kind = rnd.choice(["checkout", "checkout", "checkout", "return", "return", "reserve", "pay", "renew"])
        requests.append(ask(seq, kind, member=rnd.choice([None, *range(1, 8)] * 2), copy=rnd.choice([None, *range(1, 14)]),
                            loan=rnd.choice([None, *range(1, 30)]), fine=rnd.choice([None, *range(1, 12)]),
                            due=rnd.choice([DUE, TODAY, D(2024, 5, 1)]), day=rnd.choice([TODAY, TODAY, D(2024, 5, 30)])))
    save(spark, folder, loans=loans, desk_requests=requests, employees=[(1, "Desk", "clerk")],
         members=[(i, f"Member {i}", None, None) for i in range(1, 7)],
         copies=[(i, 1, rnd.choice(["available", "available", "on_loan", None]), "A", 1) for i in range(1, 13)],
         loan_returns=[(1, D(2024, 5, 12), 1)], fines=[(1, Decimal(2), False, 1), (2, Decimal(1), None, 1)])


def by_file(folder):
    """The tables as single files, as the serial model reads them."""
    con, flat = duckdb.connect(), f"{folder}/flat"
    os.makedirs(flat)
    for name in ("copies", "members", "employees", "loans", "loan_returns", "fines", "desk_requests"):
        con.execute(f"COPY (SELECT * FROM read_parquet('{folder}/{name}.parquet/*.parquet')) "
                    f"TO '{flat}/{name}.parquet' (FORMAT parquet)")
    return flat


@pytest.mark.parametrize("seed", [1, 2])
def test_replay_matches_serial_model_when_requests_depend_on_each_other(spark, scratch, seed):
    made_up_desk(spark, scratch, seed)
    result = replay.replay_requests(load_tables(spark, scratch), f"{scratch}/work")
    assert {r["seq"]: tuple(r) for r in result.outcomes.collect()} == serial_replay(by_file(scratch))


def test_stopped_replay_goes_on_from_its_last_pass(spark, scratch, monkeypatch):
    made_up_desk(spark, scratch, 2)
    lib, work, judge_again, calls = load_tables(spark, scratch), f"{scratch}/work", replay.judge_again, []

    def stop_in_second(*args):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped for the test")
        return judge_again(*args)

    monkeypatch.setattr(replay, "judge_again", stop_in_second)
    with pytest.raises(RuntimeError):
        replay.replay_requests(lib, work)
    before = len(calls)
    resumed = replay.replay_requests(lib, work)
    fresh = replay.replay_requests(lib, f"{scratch}/fresh")
    assert resumed.judged == fresh.judged and len(calls) - before == 2 * len(fresh.judged) - 3
    assert sorted(map(tuple, resumed.outcomes.collect()), key=str) == sorted(map(tuple, fresh.outcomes.collect()), key=str)


def test_streamed_requests_equal_the_replay(spark, scratch):
    made_up_desk(spark, scratch, 5)
    whole = replay.replay_requests(load_tables(spark, scratch), f"{scratch}/work")
    want = {tuple(r) for r in whole.outcomes.collect()}
    final = replay.apply_changes(load_tables(spark, scratch), whole.changes)
    flat = by_file(scratch)
    rows = spark.read.parquet(f"{flat}/desk_requests.parquet").toPandas()
    feed = f"{scratch}/feed"
    for name in ("copies", "members", "employees", "loans", "loan_returns", "fines"):
        spark.read.parquet(f"{flat}/{name}.parquet").write.parquet(f"{feed}/{name}.parquet")
    os.makedirs(f"{feed}/desk_requests.parquet")
    con = duckdb.connect()
    for i, (low, high) in enumerate([(0, 20), (20, 25), (25, len(rows))]):
        part = f"{feed}/desk_requests.parquet/part-{i}.parquet"
        con.execute(f"COPY (SELECT * FROM read_parquet('{flat}/desk_requests.parquet') "
                    f"WHERE seq > {low} AND seq <= {high}) TO '{part}' (FORMAT parquet)")
        os.utime(part, (1_700_000_000 + i * 60,) * 2)
        if i != 1:  # The second file waits until the stream is started again.
            got = {tuple(r) for r in stream_desk_requests(spark, feed, f"{scratch}/out", 1).collect()}
    assert got == want
    for name, table in final.items():
        now = current_tables(spark, feed, f"{scratch}/out")[name]
        assert sorted(map(str, now.collect())) == sorted(map(str, table.collect()))


def test_exported_changes_lead_from_the_old_tables_to_the_new(spark, desk):
    fines = [(7, Decimal(2), False, 1), (8, Decimal(2), True, 2)]
    save(spark, desk, fines=fines, loan_returns=[(1, DUE, 90)], desk_requests=[
        ask(1, "checkout", member=1, copy=10), ask(2, "reserve", member=2, copy=10), ask(3, "return", loan=100),
        ask(4, "return", loan=101), ask(5, "pay", fine=7), ask(6, "pay", fine=8)])
    listed = {(r.table_name, r.row_id): (r.change, r.changed_columns) for r in jobs.export_changes(spark, desk).collect()}
    # Copy 10 was lent and came back; the fine that was paid before stays as it is.
    assert listed == {
        ("copies", 20): ("changed", ["status"]), ("loans", 101): ("added", None), ("loan_returns", 2): ("added", None),
        ("loan_returns", 3): ("added", None), ("fines", 7): ("changed", ["paid"]), ("fines", 9): ("added", None),
        ("reservations", 1): ("added", None)}
    out = job_root(spark, "export_changes", desk)
    assert [tuple(r)[:3] for r in store.read_published(spark, out, "copies").collect()] == [(20, 2, "available")]
    # A second export lists the same changes: they are counted from the snapshot.
    assert jobs.export_changes(spark, desk).count() == len(listed)
