"""How much of a shuffle the tasks of a session are given."""

from __future__ import annotations

from shelfwise import session
from shelfwise.sources.tables import load_tables


def test_larger_tables_get_more_tasks_not_larger_ones(spark, small, monkeypatch):
    own = spark.newSession()
    before = int(own.conf.get("spark.sql.shuffle.partitions"))
    load_tables(own, small)
    assert int(own.conf.get(session.TASK_SIZE)) == session.TASK_BYTES
    assert own.conf.get(session.FIRST_TASKS, None) is None
    monkeypatch.setattr(session, "TASK_BYTES", 10_000)
    grouped = load_tables(own, small)["loans"].groupBy("loan_id").count()
    assert int(own.conf.get(session.FIRST_TASKS)) > before
    own.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    own.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    own.conf.set(session.TASK_SIZE, "2k")
    assert grouped.rdd.getNumPartitions() > before


def test_sizes_that_were_set_stay(spark):
    own = spark.newSession()
    own.conf.set(session.TASK_SIZE, "5m")
    own.conf.set(session.FIRST_TASKS, "900")
    session.fit_tasks(own, 1 << 30)
    assert own.conf.get(session.TASK_SIZE) == "5m"
    assert own.conf.get(session.FIRST_TASKS) == "900"


def test_files_are_read_in_tasks_of_the_same_size(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "loans.parquet")
    spark.range(20_000).selectExpr(
        "id AS loan_id", "DATE'2024-01-01' AS loan_date", "DATE'2024-01-15' AS due_date",
        "hash(id) * 1L AS member_id", "hash(id, 1) * 1L AS copy_id", "1L AS employee_id").coalesce(1).write.parquet(path)
    monkeypatch.setattr(session, "TASK_BYTES", 50_000)
    own = spark.newSession()
    loans = load_tables(own, str(tmp_path))["loans"]
    assert int(own.conf.get(session.SCAN_SIZE)) == 50_000
    assert loans.rdd.getNumPartitions() > 2
    assert loans.count() == 20_000
