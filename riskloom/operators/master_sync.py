"""Keep the staff master table in step with accepted staff CSV files.

Accepted files apply in (landed_at, file_name) order. A stored serial takes employee_markme,
description and leave from the latest file that has it (NULLs included) and keeps its stored
company_name; a new serial is inserted with the values of the first file that has it, later
files then updating it like a stored one. Set-wise: per serial, ``min_by`` / ``max_by`` over the
file order, then one full outer join with the master.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.sources import staff_csv

MASTER_COLUMNS = staff_csv.STAFF_FIELDS
UPDATED = ("employee_markme", "description", "leave")


def accepted_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct rows of accepted files with their file order, and the rejected-file list."""
    parsed = staff_csv.parse_staff_lines(lines)
    verdicts = staff_csv.file_verdicts(lines, parsed, check_conflicts=True)
    ok = verdicts.where("accepted").select("file_name")
    rows = (parsed.join(ok, "file_name", "left_semi")
            .select("file_name", "landed_at", *MASTER_COLUMNS).dropDuplicates())
    return rows, verdicts.where(~F.col("accepted"))


def apply_files(master: DataFrame, rows: DataFrame) -> DataFrame:
    """The master after applying the accepted rows (one row per serial, untouched rows kept)."""
    order = F.struct("landed_at", "file_name")
    per_serial = rows.groupBy("serial_number").agg(
        F.max_by(F.struct(*UPDATED), order).alias("_last"),
        F.min_by(F.col("company_name"), order).alias("_first_company"))
    m = master.withColumn("_in_m", F.lit(True)).alias("m")
    s = per_serial.alias("s")
    j = m.join(s, F.col("m.serial_number") == F.col("s.serial_number"), "full_outer")
    in_m, in_s = F.col("m._in_m").isNotNull(), F.col("s._last").isNotNull()
    cols = [F.coalesce(F.col("m.serial_number"), F.col("s.serial_number")).alias("serial_number"),
            F.when(in_m, F.col("m.company_name")).otherwise(F.col("s._first_company")).alias("company_name")]
    cols += [F.when(in_s, F.col(f"s._last.{c}")).otherwise(F.col(f"m.{c}")).alias(c) for c in UPDATED]
    return j.select(*cols)


def master_constraints(master: DataFrame) -> DataFrame:
    """Key and not-null violations of a master table (checked before it is written)."""
    from riskloom.operators.txn_reports import unpivot_counts
    wide = master.agg(
        (F.count(F.lit(1)) - F.count_distinct("serial_number")).alias("serial_number_unique"),
        F.count_if(F.col("serial_number").isNull()).alias("serial_number_not_null"),
        F.count_if(F.col("company_name").isNull()).alias("company_name_not_null"))
    return unpivot_counts(wide, ["serial_number_unique", "serial_number_not_null",
                                 "company_name_not_null"])
