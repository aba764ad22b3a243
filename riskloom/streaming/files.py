"""Report on dropped transaction CSV files as they land, each file exactly once.

Dropped files land as line records (one landed chunk holds whole files). The file source's
checkpoint makes a restart read only chunks not yet processed, and processed chunks can be
moved to an archive folder by the source itself (``cleanSource=archive``). Each micro-batch
writes its per-file report and its quarantined (failed) files as the slice of its epoch, so a
replayed micro-batch overwrites its own output and never duplicates it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources import drop_csv
from riskloom.sources.schemas import FILE_LINES
from riskloom.streaming import common


def file_drop_ingest(spark: SparkSession, landing: str, output: str, checkpoint: str,
                     archive: str | None = None, available_now: bool = True) -> None:
    def process(batch: DataFrame, epoch: int) -> None:
        status = drop_csv.file_status(batch, drop_csv.parse_drop_lines(batch))
        common.write_slice(status.select("file_name", "status", "total", "high_risk"),
                           f"{output}/report", "epoch", epoch)
        common.write_slice(status.where(F.col("status") == "failed").select("file_name", "bad_line"),
                           f"{output}/quarantine", "epoch", epoch)

    reader = spark.readStream.schema(FILE_LINES).option("recursiveFileLookup", "true")
    if archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    s = reader.parquet(landing)
    common.run(s.writeStream.foreachBatch(process), checkpoint, available_now)


def file_reports(spark: SparkSession, output: str) -> DataFrame:
    return common.read_slices(spark, f"{output}/report").drop("epoch")
