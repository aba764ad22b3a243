"""Partner report CSV files, read by position: report_id, batch_id, transactions, high_risk, received_at."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import csvtext


def parse_partner_lines(lines: DataFrame) -> DataFrame:
    """Typed data lines; ``bad_reason`` names batch_id or high_risk where that is no integer, else NULL."""
    fields = lines.where("line_no > 1").select("file_name", "line_no", csvtext.decoded_fields("line").alias("_f"))

    def whole(at: int):
        text = F.get("_f", F.lit(at))
        return F.when(csvtext.is_integer_text(text), F.trim(text).try_cast("bigint"))

    return fields.select(
        "file_name", "line_no", F.get("_f", F.lit(0)).alias("report_id"), whole(1).alias("batch_id"), whole(2).alias("transactions"),
        whole(3).alias("high_risk"), F.get("_f", F.lit(4)).try_cast("timestamp_ntz").alias("received_at"),
        F.when(whole(1).isNull(), "batch_id").when(whole(3).isNull(), "high_risk").alias("bad_reason"))
