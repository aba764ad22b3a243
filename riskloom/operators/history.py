"""The high-risk history: a table keyed by transaction id, upserted only by high-risk records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import numeric

HISTORY_COLUMNS = ("transaction_id", "amount", "merchant", "timestamp", "risk_score", "is_high_risk")


def upsert_high_risk(history: DataFrame | None, scored: DataFrame) -> DataFrame:
    """Apply scored records in seq order as upserts of high-risk rows only.

    A high-risk record inserts its id or replaces the stored row; any other record changes
    nothing, so an older high-risk version stays even when a later version is low. Set-wise this
    is: per id, the last high-risk record by seq. ``seq`` is kept with each row, so a record that is
    delivered late never replaces a newer one.
    """
    columns = [*HISTORY_COLUMNS, "seq"]
    hits = scored.where(F.col("is_high_risk")).select(*columns)
    if history is not None:
        hits = history.select(*columns).unionByName(hits)
    values = [name for name in columns if name != "transaction_id"]
    latest = hits.groupBy("transaction_id").agg(F.max_by(F.struct(*values), F.col("seq")).alias("_v"))
    return latest.select("transaction_id", *[F.col(f"_v.{name}").alias(name) for name in values])


def history_summary(history: DataFrame) -> DataFrame:
    """total_cnt, exact half-up avg_risk and max_risk (2 dp) over the whole history."""
    cents = F.round(F.col("risk_score") * 100).cast("long")
    return history.agg(
        F.count(F.lit(1)).alias("total_cnt"),
        numeric.mean_2dp(cents).alias("avg_risk"),
        (F.max(cents).cast("decimal(38,0)") / 100).cast("decimal(10,2)").alias("max_risk"))
