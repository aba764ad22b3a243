"""A ledger that grows by loads, CSV files read from a folder, and the remaining jobs, on made-up rows."""

import datetime as dt
import os
from decimal import Decimal
from riskloom.plans import file_loads, fraud_model, jobs
from riskloom.sources import csv_folder, staff_csv
from riskloom.sources.schemas import LEDGER_ROWS, SALES_ROWS

EARLY, LATE = dt.datetime(2026, 1, 2), dt.datetime(2026, 3, 4)


def ledger_rows(spark, rows):
    return spark.createDataFrame([(name, seq, user, Decimal(amount), "MERCH1", Decimal("0.10"), "approved", EARLY)
                                  for seq, name, user, amount in rows], LEDGER_ROWS)


def write_files(folder, files):
    for name, text in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as file:
            file.write(text)


def test_ledger_and_sales_jobs(spark, out_dir):
    ledger_rows(spark, [(1, "A", "u", "6000.00"), (2, "A", "u", "2.00")]).write.parquet(f"{out_dir}/in/ledger_rows.parquet")
    out = jobs.run_ledger_load_report(spark, f"{out_dir}/in", f"{out_dir}/ledger-out")
    assert [(r["rank"], r["transaction_id"]) for r in out["high_value"].collect()] == [(1, "A")]
    assert out["high_risk"].count() == 0 and out["ledger"].count() == 1
    sales = [(1, "Lamp", 35, 4), (2, "Chair", None, 2)]
    spark.createDataFrame(sales, SALES_ROWS).write.parquet(f"{out_dir}/in/sales_rows.parquet")
    assert jobs.run_sales_etl(spark, f"{out_dir}/in", f"{out_dir}/sales-out")["totals"].first()["total_revenue"] == 140
    assert [tuple(r) for r in spark.read.parquet(f"{out_dir}/sales-out/rejected").collect()] == [(2, "null_amount")]


def test_lines_are_numbered_across_blocks(spark, out_dir):
    texts = {f"d/a +%{n}.csv": "".join(f"{n},{k}\n" for k in range(1, 400 * n)) for n in (1, 2)}
    write_files(out_dir, texts | {"other.txt": "no\n", "empty.csv": ""})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = {(r["file_name"], r["line_no"]): r["line"] for r in csv_folder.csv_file_lines(spark, out_dir).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {(name, at): line for name, text in texts.items() for at, line in enumerate(text.splitlines(), 1)}


def test_fraud_in_a_folder_of_csv_files(spark, out_dir):
    write_files(f"{out_dir}/in", {
        "one.csv": "transaction_id,amount,merchant,timestamp\nA,4100,Apple,x\nB,1,Shell,x\nD,2,,x\n",
        "sub/two.csv": "merchant,transaction_id\n" + "Meta,C\n" * 4,
        "bad.csv": "transaction_id,amount,merchant,timestamp\nE,n/a,Apple,x\n"})
    rows = file_loads.csv_folder_fraud(spark, f"{out_dir}/in", f"{out_dir}/failed").collect()
    assert {r["merchant"] for r in rows if r["transaction_id"] == "D"} == {""}
    assert sorted((r["file_name"], r["transaction_id"], r["risk_score"], r["risk_tier"], r["velocity_flag"],
                   r["final_fraud_flag"]) for r in rows) == [
        ("one.csv", "A", 51.0, "HIGH", False, False), ("one.csv", "B", 5.01, "LOW", False, True),
        ("one.csv", "D", 5.02, "LOW", False, False),
        *[("sub/two.csv", "C", 5.0, "LOW", True, True)] * 4]
    assert [tuple(r) for r in spark.read.parquet(f"{out_dir}/failed").collect()] == [("bad.csv", 2)]


def test_rejected_staff_files_name_their_first_bad_line(spark, out_dir):
    head = "Serial Number,Company Name,Employee Markme,Description,Leave\n"
    write_files(out_dir, {
        "fine.csv": head + "1,a,b,,\n1,a,b,,\n", "head.csv": head, "short.csv": head + "1,a,b,,3\n2,a\nx,a,b,c,1\n",
        "clash.csv": head + "7,a,b,c,1\n7,a,b,c,1\n07,a,b,,1\nx,a,b,c,1\n", "leave.csv": head + '1,a,b,c,""\n'})
    bad = staff_csv.rejected_files(csv_folder.csv_file_lines(spark, out_dir))
    assert sorted(tuple(r) for r in bad.collect()) == [
        ("clash.csv", "serial_conflict", 4, "07,a,b,,1"), ("leave.csv", "leave", 2, '1,a,b,c,""'),
        ("short.csv", "field_count", 3, "2,a")]


def test_holdout_metrics_count_pairs(spark):
    held = [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1), (False, 0.7)]
    rows = [(True, label, score) for label, score in held] + [(False, True, 0.3)]
    got = fraud_model.holdout_metrics(spark.createDataFrame(rows, "in_holdout boolean, label boolean, score double")).first()
    pairs = [(a > b) + (a == b) / 2 for yes, a in held if yes for no, b in held if not no]
    assert tuple(got)[:4] == (1, 5, 2, 3) and abs(got["auc"] - sum(pairs) / len(pairs)) < 1e-9
    one_class = spark.createDataFrame([(True, True, 0.4)], "in_holdout boolean, label boolean, score double")
    assert fraud_model.holdout_metrics(one_class).first()["auc"] is None
