"""Counter request jobs agree with a one-request-at-a-time model."""

from __future__ import annotations

import os
import tempfile

import duckdb
from serial_model import replay as serial_replay

from shelfwise import jobs
from shelfwise.plans import replay
from shelfwise.schema import ALL_TABLES
from shelfwise.sources.tables import load_tables


def serial_replay_checkouts_only(path):
    """The serial model restricted to checkouts: other kinds are not applied."""
    tmp = tempfile.mkdtemp(prefix="shelfwise-serial-")
    con = duckdb.connect()
    for t in ["copies", "members", "employees", "loans", "loan_returns", "fines"]:
        con.execute(f"COPY (SELECT * FROM read_parquet('{path}/{t}.parquet')) "
                    f"TO '{tmp}/{t}.parquet' (FORMAT parquet)")
    con.execute(f"COPY (SELECT * FROM read_parquet('{path}/desk_requests.parquet') "
                f"WHERE kind = 'checkout') TO '{tmp}/desk_requests.parquet' (FORMAT parquet)")
    assert os.path.exists(f"{tmp}/desk_requests.parquet")
    return serial_replay(tmp)


def test_checkout_batch_matches_serial_model(spark, small):
    got = {r["seq"]: (r["accepted"], r["reason"]) for r in jobs.checkout_batch(spark, small).collect()}
    want = {seq: (acc, reason) for seq, _, acc, reason in serial_replay_checkouts_only(small).values()}
    assert got == want


def test_checkout_loan_ids_follow_greatest_existing(spark, small):
    rows = jobs.checkout_batch(spark, small).where("accepted").orderBy("seq").collect()
    top = load_tables(spark, small)["loans"].agg({"loan_id": "max"}).first()[0]
    assert [r["loan_id"] for r in rows] == list(range(top + 1, top + 1 + len(rows)))


def test_rerun_returns_the_published_outcomes(spark, small):
    first = sorted(map(tuple, jobs.checkout_batch(spark, small).collect()))
    again = sorted(map(tuple, jobs.checkout_batch(spark, small).collect()))
    assert first == again


def test_replay_matches_serial_model(spark, small, scratch):
    result = replay.replay_requests(load_tables(spark, small), scratch)
    got = {r["seq"]: tuple(r) for r in result.outcomes.collect()}
    assert got == serial_replay(small)
    # Later passes judge only what earlier ones can have changed.
    assert len(result.judged) > 2 and result.judged[-1] < result.judged[0] / 2


def test_requests_added_to_a_folder_are_processed(spark, small, scratch):
    con = duckdb.connect()
    for t in ALL_TABLES:
        con.execute(f"COPY (SELECT * FROM read_parquet('{small}/{t}.parquet')) TO '{scratch}/{t}.parquet' (FORMAT parquet)")
    requests = f"SELECT * FROM read_parquet('{small}/desk_requests.parquet')"
    batches = {"checkout": jobs.checkout_batch, "reserve": jobs.reservation_batch, "return": jobs.return_batch}
    for part in ("WHERE seq % 2 = 0", ""):
        con.execute(f"COPY ({requests} {part}) TO '{scratch}/desk_requests.parquet' (FORMAT parquet)")
        for kind, job in batches.items():
            count = con.execute(f"SELECT count(*) FROM ({requests} {part}) WHERE kind = '{kind}'").fetchone()[0]
            assert job(spark, scratch).count() == count
