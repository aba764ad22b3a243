"""Queries over landed CSV files: staff master files and dropped transaction files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions import scoring
from riskloom.operators import master_sync as ms
from riskloom.operators import transactions as tx
from riskloom.sources import drop_csv, staff_csv
from riskloom.sources.csv_folder import csv_file_lines
from riskloom.sources.tables import read_table


def staff_csv_typed_load(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = staff_csv.typed_load(read_table(spark, folder, "staff_feed_lines"))
    return rows


def staff_rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Staff files that are refused as a whole, with the reason and their first bad line."""
    return staff_csv.rejected_files(read_table(spark, folder, "staff_feed_lines"))


def staff_master_synced(spark: SparkSession, folder: str) -> DataFrame:
    """The master after applying every accepted staff file."""
    rows, _ = ms.accepted_rows(read_table(spark, folder, "staff_feed_lines"))
    return ms.apply_files(read_table(spark, folder, "staff_master"), rows)


def drop_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = drop_csv.typed_rows(read_table(spark, folder, "drop_lines"))
    return rows


def drop_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per dropped file: status, data rows and large amounts (the batch equal of the stream)."""
    lines = read_table(spark, folder, "drop_lines")
    return drop_csv.file_status(lines, drop_csv.parse_drop_lines(lines)).select(
        "file_name", "status", "total", "high_risk")


def csv_folder_fraud(spark: SparkSession, csv_folder: str, quarantine: str) -> DataFrame:
    """Transactions of the CSV files below ``csv_folder``, scored and checked with each file as one batch.

    Files with an amount that is no number give no rows; they are listed at ``quarantine``.
    """
    rows, failed = drop_csv.typed_rows(csv_file_lines(spark, csv_folder), keep_empty=True)
    failed.select("file_name", "bad_line").write.mode("overwrite").parquet(quarantine)
    checked = tx.with_blacklist(tx.with_velocity(rows, batch_cols=("file_name",)))
    scored = checked.withColumn("risk_score", scoring.risk_score())
    return scored.select("file_name", *drop_csv.DROP_COLUMNS, "risk_score", scoring.risk_tier().alias("risk_tier"),
                         "velocity_flag", "merchant_blacklisted",
                         (scored["velocity_flag"] | scored["merchant_blacklisted"]).alias("final_fraud_flag"))
