"""Stored tables after writes that died half-way, imitated by folders that lack Spark's mark of completion. All rows are made up."""

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from riskloom.plans import jobs
from riskloom.sources.schemas import CARD_TXNS, FILE_LINES, STAFF_MASTER
from riskloom.sources.stored_tables import KeyedTable

NOW = dt.datetime(2026, 3, 1)


def newest(stored, changes):
    rows = changes if stored is None else stored.unionByName(changes)
    return rows.groupBy("name").agg(F.max("value").alias("value"))


def half_written(folder):
    """A folder as a dead write leaves it: some data, no mark of completion."""
    os.makedirs(f"{folder}/bucket=0")
    with open(f"{folder}/bucket=0/part-0.parquet", "wb") as file:
        file.write(b"cut off")


def test_merge_rewrites_only_touched_buckets(spark, out_dir):
    table = KeyedTable(spark, out_dir, "name", buckets=8)
    assert table.read() is None
    table.merge(spark.createDataFrame([(f"n{n}", n) for n in range(100)], "name string, value int"), newest)
    half_written(f"{out_dir}/data/change=2")
    half_written(f"{out_dir}/commits/commit=2")
    again = KeyedTable(spark, out_dir, "name", buckets=3)  # the first write fixed the number of buckets
    rows = again.merge(spark.createDataFrame([("n7", 700), ("new", 1)], "name string, value int"), newest)
    expected = {f"n{n}": n for n in range(100)} | {"n7": 700, "new": 1}
    assert {r["name"]: r["value"] for r in rows.collect()} == expected and rows.count() == 101
    assert len(glob.glob(f"{out_dir}/data/change=3/bucket=*")) in (1, 2)
    assert again.merge(spark.createDataFrame([], "name string, value int"), newest).count() == 101


def test_failed_check_leaves_the_table_as_it_was(spark, out_dir):
    def refuse(rows):
        if rows.where("value < 0").count():
            raise ValueError("negative")

    table = KeyedTable(spark, out_dir, "name")
    table.merge(spark.createDataFrame([("a", 1)], "name string, value int"), newest, refuse)
    with pytest.raises(ValueError):
        table.merge(spark.createDataFrame([("b", -1)], "name string, value int"), newest, refuse)
    assert [tuple(r) for r in table.read().collect()] == [("a", 1)]


def test_staff_master_keeps_its_rows_after_a_dead_write(spark, out_dir):
    master = [(Decimal(n), f"Mill {n}", "x", None, n) for n in range(40)]
    spark.createDataFrame(master, STAFF_MASTER).write.parquet(f"{out_dir}/in/staff_master.parquet")
    lines = [("a.csv", 1, "Serial Number,Company Name,Employee Markme,Description,Leave", NOW), ("a.csv", 2, "3,Quay,y,new,9", NOW),
             ("a.csv", 3, "77,Pier,z,,", NOW)]
    spark.createDataFrame(lines, FILE_LINES).write.parquet(f"{out_dir}/in/staff_feed_lines.parquet")
    expected = {n: (f"Mill {n}", "x", None, n) for n in range(40)} | {3: ("Mill 3", "y", "new", 9), 77: ("Pier", "z", None, None)}
    for change in (None, 7, 50):
        if change:
            half_written(f"{out_dir}/out/master/data/change={change}")
            half_written(f"{out_dir}/out/master/commits/commit={change}")
        out = jobs.run_staff_master_sync(spark, f"{out_dir}/in", f"{out_dir}/out")
        assert {int(r[0]): tuple(r)[1:] for r in out["master"].collect()} == expected
        assert out["constraints"].where("n_violations > 0").count() == 0


def test_history_ignores_dead_writes_and_late_old_records(spark, out_dir):
    for name, rows in {"first": [("A", 1, 9, 9000), ("B", 1, 2, 5000)], "late": [("A", 2, 3, 8000), ("C", 2, 10, 7000)]}.items():
        spark.createDataFrame([(tid, batch, seq, amount, "Quay", "u", None, NOW) for tid, batch, seq, amount in rows], CARD_TXNS).write.parquet(
            f"{out_dir}/{name}/card_txns.parquet")
    jobs.run_high_risk_history(spark, f"{out_dir}/first", f"{out_dir}/out")
    half_written(f"{out_dir}/out/history/data/change=2")
    half_written(f"{out_dir}/out/history/commits/commit=2")
    history = jobs.run_high_risk_history(spark, f"{out_dir}/late", f"{out_dir}/out")["history"]
    assert {r["transaction_id"]: r["amount"] for r in history.collect()} == {"A": 9000, "B": 5000, "C": 7000}
