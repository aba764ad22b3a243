"""Staff CSV files landed as line records (file_name, line_no, line, landed_at).

Line 1 of each file is the header; data lines are read by position as serial_number,
company_name, employee_markme, description, leave. A file is rejected whole when any data line
has a field count other than five or a serial_number / leave that is not an integer. Work is
per line and per file group, so a very large file is spread over many tasks; only the per-file
verdict (one row per file) is joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import csvtext

STAFF_FIELDS = ("serial_number", "company_name", "employee_markme", "description", "leave")


def parse_staff_lines(lines: DataFrame) -> DataFrame:
    """Typed data lines with a ``bad_reason`` (NULL when the line is well formed)."""
    data = lines.where(F.col("line_no") > 1)
    f = csvtext.decoded_fields("line")
    d = data.select("file_name", "line_no", "landed_at", f.alias("_f"))
    serial_txt, leave_txt = F.col("_f")[0], F.col("_f")[4]
    n = F.size("_f")
    bad = (F.when(n != len(STAFF_FIELDS), F.lit("field_count"))
           .when(serial_txt.isNull() | ~csvtext.is_integer_text(serial_txt), F.lit("serial_number"))
           .when(F.trim(serial_txt).try_cast("decimal(38,0)").isNull(), F.lit("serial_number"))
           .when(leave_txt.isNotNull() & (~csvtext.is_integer_text(leave_txt)
                                          | F.trim(leave_txt).try_cast("int").isNull()), F.lit("leave")))
    return d.select(
        "file_name", F.col("line_no").cast("int").alias("line_no"), "landed_at", bad.alias("bad_reason"),
        F.when(n == 5, F.trim(serial_txt).try_cast("decimal(38,0)")).alias("serial_number"),
        F.when(n == 5, F.col("_f")[1]).alias("company_name"),
        F.when(n == 5, F.col("_f")[2]).alias("employee_markme"),
        F.when(n == 5, F.col("_f")[3]).alias("description"),
        F.when(n == 5, F.trim(leave_txt).try_cast("int")).alias("leave"))


_REASONS = ("field_count", "serial_number", "leave", "serial_conflict")


def _reason_code(reason: str | None = None):
    """Bad-line reasons as small integer codes so per-file minima stay hash aggregates."""
    expr = F.lit(None).cast("int")
    for i, r in enumerate(_REASONS, start=1):
        expr = F.when(F.col("bad_reason") == r, F.lit(i)).otherwise(expr) if reason is None else expr
    return expr


def _decode_reason(code):
    expr = F.lit(None).cast("string")
    for i, r in enumerate(_REASONS, start=1):
        expr = F.when(code == i, F.lit(r)).otherwise(expr)
    return expr


def file_verdicts(lines: DataFrame, parsed: DataFrame, check_conflicts: bool) -> DataFrame:
    """One row per file: landed_at, accepted, reason and first bad line.

    With ``check_conflicts`` a row that differs from an earlier one with its serial_number is bad
    too (identical rows are fine).
    """
    files = lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    first_bad = F.min(F.when(F.col("bad_reason").isNotNull(),
                             F.col("line_no").cast("long") * 8 + _reason_code()))
    bad = parsed.groupBy("file_name").agg(first_bad.alias("_b"))
    if check_conflicts:
        contents = (parsed.where(F.col("bad_reason").isNull()).groupBy("file_name", *STAFF_FIELDS)
                    .agg(F.min("line_no").alias("_line")))
        first = contents.groupBy("file_name", "serial_number").agg(
            F.min("_line").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
        conflicts = (contents.join(first, ["file_name", "serial_number"]).where("_line > _first").groupBy("file_name")
                     .agg((F.min("_line").cast("long") * 8 + _REASONS.index("serial_conflict") + 1).alias("_c")))
        bad = bad.join(conflicts, "file_name", "left").select("file_name", F.least("_b", "_c").alias("_b"))
    out = files.join(bad, "file_name", "left").select(
        "file_name", "landed_at", _decode_reason(F.col("_b") % 8).alias("reason"),
        F.floor(F.col("_b") / 8).cast("int").alias("bad_line"))
    return out.withColumn("accepted", F.col("reason").isNull())


def rejected_files(lines: DataFrame) -> DataFrame:
    """(file_name, reason, line_no, line) of each file that is rejected whole: its first bad line."""
    bad = file_verdicts(lines, parse_staff_lines(lines), check_conflicts=True).where(~F.col("accepted")).select(
        "file_name", "reason", F.col("bad_line").alias("line_no"))
    texts = lines.select("file_name", F.col("line_no").cast("int").alias("line_no"), "line")
    return bad.join(texts, ["file_name", "line_no"]).select("file_name", "reason", "line_no", "line").distinct()


def typed_load(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejected_files)``: every data line of accepted files, and the rejected files."""
    parsed = parse_staff_lines(lines)
    verdicts = file_verdicts(lines, parsed, check_conflicts=False)
    ok = verdicts.where("accepted").select("file_name")
    rows = parsed.join(ok, "file_name", "left_semi").select("file_name", "line_no", *STAFF_FIELDS)
    return rows, verdicts.where(~F.col("accepted"))
