"""Watch one folder for CSV files of several kinds: load the good ones, and register each file once.

The first folder of a file's path is its kind: ``transactions``, ``staff`` or ``partner``. The stream's
checkpoint remembers the files it has read, so a restart loads none twice. Each micro-batch
writes all that it finds out as the slice of its epoch; a repeated one writes the same slice again.
A file is taken as it is when first seen, so it must be moved into the folder whole. Empty files
have no lines and are not registered.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources import csv_folder, drop_csv, partner_csv, staff_csv
from riskloom.streaming import common

PARTNER_COLUMNS = ("report_id", "batch_id", "transactions", "high_risk", "received_at")


def _split(parsed: DataFrame, bad: DataFrame, columns: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Typed rows of files that aren't in ``bad`` (file_name, reason, bad_line), and ``bad``."""
    return parsed.join(bad.select("file_name"), "file_name", "left_anti").select("file_name", "line_no", *columns), bad


def transaction_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    parsed = drop_csv.parse_drop_lines(lines)
    failed = drop_csv.file_status(lines, parsed).where("status = 'failed'").select("file_name", F.lit("amount").alias("reason"), "bad_line")
    return _split(parsed, failed, drop_csv.DROP_COLUMNS)


def staff_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    parsed = staff_csv.parse_staff_lines(lines)
    verdicts = staff_csv.file_verdicts(lines, parsed, check_conflicts=True)
    return _split(parsed, verdicts.where("not accepted").select("file_name", "reason", "bad_line"), staff_csv.STAFF_FIELDS)


def partner_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    parsed = partner_csv.parse_partner_lines(lines)
    first = parsed.where("bad_reason is not null").groupBy("file_name").agg(
        F.min(F.struct("line_no", "bad_reason")).alias("first")).select(
        "file_name", F.col("first.bad_reason").alias("reason"), F.col("first.line_no").alias("bad_line"))
    return _split(parsed, first, PARTNER_COLUMNS)


#: For each kind, what turns lines into (typed rows of good files, failed files).
KINDS: dict[str, Callable[[DataFrame], tuple[DataFrame, DataFrame]]] = {
    "transactions": transaction_files, "staff": staff_files, "partner": partner_files}


def load_landed_files(spark: SparkSession, landing: str, output: str, checkpoint: str, available_now: bool = True) -> None:
    """Load new files below ``landing``: typed rows at ``output``/<kind>, failed files with their reason at
    ``output``/quarantine, every file with its outcome at ``output``/register, and the lines read at ``output``/lines."""

    def process(batch: DataFrame, epoch: int) -> None:
        common.write_slice(csv_folder.numbered_lines(batch), f"{output}/lines", "epoch", epoch)
        lines = spark.read.parquet(f"{output}/lines/epoch={epoch}").withColumn("kind", F.split("file_name", "/")[0])
        failed = []
        for kind, load in KINDS.items():
            rows, bad = load(lines.where(F.col("kind") == kind))
            common.write_slice(rows, f"{output}/{kind}", "epoch", epoch)
            failed.append(bad.select("file_name", "reason", "bad_line"))
        common.write_slice(failed[0].unionByName(failed[1]).unionByName(failed[2]), f"{output}/quarantine", "epoch", epoch)
        bad = spark.read.parquet(f"{output}/quarantine/epoch={epoch}")
        files = lines.where(F.col("kind").isin(*KINDS)).groupBy("file_name", "kind").agg(F.count_if(F.col("line_no") > 1).alias("rows"))
        broken = F.col("reason").isNotNull()
        common.write_slice(files.join(bad, "file_name", "left").select(
            F.col("file_name").alias("file"), "kind", F.when(broken, "failed").otherwise("loaded").alias("status"),
            F.when(~broken, F.col("rows")).alias("row_count")), f"{output}/register", "epoch", epoch)

    lines = csv_folder.unnumbered_lines(spark.readStream, landing)
    common.run(lines.writeStream.foreachBatch(process), checkpoint, available_now)


def registered_files(spark: SparkSession, output: str) -> DataFrame:
    """One row per file: its path below the landing folder, kind, status, and rows (NULL for a failed file)."""
    return common.read_slices(spark, f"{output}/register").drop("epoch")
