"""Streams give the batch answer whatever the micro-batch boundaries."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from shelfwise.plans import circulation
from shelfwise.schema import SCHEMAS
from shelfwise.sources.tables import load_tables, table_path
from shelfwise.streaming import circulation as streams


def split_snapshot(src: str, dst: str, pieces: int = 3) -> None:
    """Copy the snapshot with loans and returns cut into several files each,
    returns first, so that some returns arrive before their loans."""
    con = duckdb.connect()
    for t in ["copies", "fines"]:
        con.execute(f"COPY (SELECT * FROM read_parquet('{src}/{t}.parquet')) TO '{dst}/{t}.parquet' (FORMAT parquet)")
    for t, key in [("loans", "loan_id"), ("loan_returns", "return_id")]:
        os.makedirs(f"{dst}/{t}.parquet", exist_ok=True)
        for i in range(pieces):
            con.execute(f"COPY (SELECT * FROM read_parquet('{src}/{t}.parquet') WHERE hash({key}) % {pieces} = {i}) "
                        f"TO '{dst}/{t}.parquet/part-{i}.parquet' (FORMAT parquet)")


def test_stream_copy_status_equals_batch(spark, small, scratch):
    split_snapshot(small, scratch)
    got = {tuple(r) for r in streams.stream_copy_status(spark, scratch, f"{scratch}/out1", 1).collect()}
    lib = load_tables(spark, small)
    named = lib["loans"].select("copy_id").distinct()
    want = {tuple(r) for r in circulation.derive_copy_status(lib).join(named, "copy_id").collect()}
    assert got == want


def test_closed_loans_stay_closed_when_old_rows_come_again(spark, scratch):
    day, far = dt.date(2024, 1, 1), (1 << 40) + 5
    loans = [[(1, 10), (2, 11), (far, 12)], [(1, 10), (3, 10), (-4, 13)], [(1, 10), (2, 11), (far, 12)], [(5, 14)]]
    returns = [[(1, 1), (2, 5)], [(3, far), (4, None)], [(1, 1), (5, -4), (5, -4)], [(3, far)]]
    found = []
    for i, (lent, back) in enumerate(zip(loans, returns, strict=True)):
        for name, rows in (("loans", [(loan, day, day, 1, copy, 1) for loan, copy in lent]),
                           ("loan_returns", [(key, day, loan) for key, loan in back])):
            spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(table_path(scratch, name))
        # Each run goes on from the checkpoint of the one before; totals are kept after two batches.
        status = streams.stream_copy_status(spark, scratch, f"{scratch}/out", batches_per_total=2)
        found.append({r.copy_id for r in status.where("status = 'on_loan'").collect()})
    assert found == [{11, 12}, {10, 11, 13}, {10, 11}, {10, 11}]
    assert {r.copy_id for r in status.collect()} == {10, 11, 12, 13, 14}
    assert len([n for n in os.listdir(f"{scratch}/out/copy_totals") if n.startswith("_PUBLISHED")]) == 2


def test_stream_loans_per_month_equals_batch(spark, small, scratch):
    split_snapshot(small, scratch)
    got = {tuple(r) for r in streams.stream_loans_per_month(spark, scratch, f"{scratch}/out2", 1).collect()}
    want = {(r["month"], r["loans"]) for r in circulation.loans_per_month(load_tables(spark, small)).collect()}
    assert got == want
    # A restart finds nothing new and keeps the same table.
    again = {tuple(r) for r in streams.stream_loans_per_month(spark, scratch, f"{scratch}/out2", 1).collect()}
    assert again == want


def test_stream_late_fines_equals_batch(spark, small, scratch):
    split_snapshot(small, scratch)
    got = {tuple(r) for r in streams.stream_late_fines(spark, scratch, f"{scratch}/out3",
                                                        max_files_per_trigger=1).collect()}
    want = {tuple(r) for r in circulation.assess_late_fines(load_tables(spark, small)).collect()}
    assert got == want


def test_late_fines_keep_many_loans_in_one_row_of_state(spark, scratch):
    day, far = dt.date(2024, 1, 10), (1 << 40) + 5
    # 256 apart, these loans share a row of state; then one far off and one below zero.
    ids = [*range(3, 3 + 256 * 50, 256), far, -4]
    lent = [(loan, day, day, 1, 1, 1) for loan in ids]
    late = [(n, day + dt.timedelta(n), loan) for n, loan in enumerate(ids)]
    runs = [(lent[:20], late), (lent, late + late), (lent[:3], [*late[:9], (99, day + dt.timedelta(2), 3), (100, None, 3)])]
    for loans, returns in runs:
        for name, rows in (("loans", loans), ("loan_returns", returns)):
            spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(table_path(scratch, name))
        fines = streams.stream_late_fines(spark, scratch, f"{scratch}/out")
    assert sorted(fines.select("return_id", "loan_id", "days_late").collect()) == [
        *((n, loan, n) for n, loan in enumerate(ids) if n), (99, 3, 2)]
    state = (spark.read.format("statestore").load(f"{scratch}/out/_checkpoint").count())
    assert state == 3


@pytest.mark.parametrize("table", ["fines", "fine_counter"])
def test_late_fines_survive_a_stop_after_each_published_table(spark, small, scratch, monkeypatch, table):
    split_snapshot(small, scratch)
    publish, stops = streams.publish_batch, []

    def stop_once(df, root, name, batch_id):
        publish(df, root, name, batch_id)
        if name == table and batch_id == 1 and not stops:
            stops.append(name)
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(streams, "publish_batch", stop_once)
    with pytest.raises(Exception, match="stopped for the test"):
        streams.stream_late_fines(spark, scratch, f"{scratch}/out", max_files_per_trigger=1)
    got = [tuple(r) for r in streams.stream_late_fines(spark, scratch, f"{scratch}/out", max_files_per_trigger=1).collect()]
    want = [tuple(r) for r in circulation.assess_late_fines(load_tables(spark, small)).collect()]
    assert sorted(got) == sorted(want)
