"""Transaction CSV files dropped into a folder, landed as line records.

Line 1 of each file names the columns in any order; fields are read by header name. ``amount``
is parsed as a decimal number (surrounding spaces allowed) into a double; a file without an
amount column reads every amount as 0.0, and a file with any empty or non-numeric amount fails
as a whole. Each file's header (one row per file) is joined to its data lines, so a large file
is still processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import csvtext

DROP_COLUMNS = ("transaction_id", "amount", "merchant", "timestamp")
HIGH_AMOUNT_ABOVE = 5000


def parse_drop_lines(lines: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Data lines with named fields, ``amount`` as double and ``amount_ok``.

    Empty text fields are NULL, or with ``keep_empty`` the empty string; missing ones are always NULL.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", csvtext.decoded_fields("line").alias("_header"))
    data = lines.where(F.col("line_no") > 1).select(
        "file_name", "line_no", "landed_at", csvtext.decoded_fields("line").alias("_f"))
    j = data.join(headers, "file_name", "left")

    def field(name: str):
        # Position of the first header column with this name (0 when absent); a short data
        # line yields NULL for the missing fields.
        pos = F.array_position("_header", F.lit(name)).cast("int")
        value = F.try_element_at("_f", pos)
        return F.when((pos > 0) & (pos <= F.size("_f")), F.coalesce(value, F.lit("")) if keep_empty else value)

    j = j.withColumn("_has_amount", F.array_contains("_header", "amount"))
    amount_txt = field("amount")
    amount_ok = ~F.col("_has_amount") | (amount_txt.isNotNull() & csvtext.is_decimal_text(amount_txt))
    amount = F.when(~F.col("_has_amount"), F.lit(0.0)).when(
        amount_ok, F.trim(amount_txt).cast("double"))
    return j.select("file_name", F.col("line_no").cast("int").alias("line_no"), "landed_at",
                    field("transaction_id").alias("transaction_id"), amount.alias("amount"),
                    field("merchant").alias("merchant"), field("timestamp").alias("timestamp"),
                    amount_ok.alias("amount_ok"))


def file_status(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per file: ok / failed, data rows, rows above the high amount (NULL for failed files).

    Header-only files are 'ok' with 0 and 0.
    """
    files = lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    per = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(~F.col("amount_ok")).alias("_bad"),
        F.min(F.when(~F.col("amount_ok"), F.col("line_no"))).alias("bad_line"),
        F.count_if(F.col("amount") > HIGH_AMOUNT_ABOVE).alias("_high"))
    j = files.join(per, "file_name", "left")
    failed = F.coalesce(F.col("_bad"), F.lit(0)) > 0
    return j.select(
        "file_name", "landed_at",
        F.when(failed, F.lit("failed")).otherwise(F.lit("ok")).alias("status"),
        F.when(~failed, F.coalesce(F.col("_rows"), F.lit(0))).cast("long").alias("total"),
        F.when(~failed, F.coalesce(F.col("_high"), F.lit(0))).cast("long").alias("high_risk"),
        "bad_line")


def typed_rows(lines: DataFrame, keep_empty: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(rows, failed_files)``: typed data lines of files that parsed, and the failed files."""
    parsed = parse_drop_lines(lines, keep_empty)
    status = file_status(lines, parsed)
    failed = status.where(F.col("status") == "failed")
    rows = parsed.join(failed.select("file_name"), "file_name", "left_anti").select(
        "file_name", "line_no", *DROP_COLUMNS)
    return rows, failed
