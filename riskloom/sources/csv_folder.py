"""Lines of real CSV files below a folder, numbered, as the file loaders take them.

Large files are read in blocks by many tasks. A first pass counts the lines of each block (one row
per block), so that a line's number follows from its place in its block. Both passes cut the same
files into the same blocks.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming.readwriter import DataStreamReader


def unnumbered_lines(reader: DataFrameReader | DataStreamReader, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Lines of all matching files at any depth below ``folder``, batch or streaming, for ``numbered_lines``."""
    root = re.sub(r"^\w+:/+", "/", folder).rstrip("/") + "/"
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return reader.option("recursiveFileLookup", True).option("pathGlobFilter", pattern).text(folder).select(
        F.split(path, rf"\Q{root}\E", 2)[1].alias("file_name"), F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("_block"))


def numbered_lines(unnumbered: DataFrame) -> DataFrame:
    """(file_name, line_no, line, landed_at) of the lines just read from files."""
    lines = unnumbered.withColumn("_at", F.monotonically_increasing_id())
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file_name", "_block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .select("file_name", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    return lines.join(blocks, ["file_name", "_block"]).select(
        "file_name", (F.col("_before") + F.col("_at") - F.col("_first") + 1).cast("int").alias("line_no"), "line", "landed_at")


def csv_file_lines(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """(file_name, line_no, line, landed_at) of every matching file at any depth below ``folder``.

    ``file_name`` is the path below the folder and ``landed_at`` the file's modification time. A
    quoted field can't span lines. Empty files have no lines.
    """
    return numbered_lines(unnumbered_lines(spark.read, folder, pattern))
