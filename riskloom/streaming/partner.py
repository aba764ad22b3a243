"""Ingest partner report files as they land, then report each batch at its cut-off.

The ingest is a checkpointed file-to-Parquet stream (the file sink is exactly-once, so a
restart adds no report twice). The per-batch report is a batch step over whatever has been
ingested: a report counts only if it was received by the batch's cut-off, so running the step
when nothing arrived simply reports internal figures. Reports that came late stay in the
ingested table and are listed apart; they never change a batch's figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import reconcile as rc
from riskloom.operators import transactions as tx
from riskloom.sources.schemas import PARTNER_REPORTS
from riskloom.streaming import common


def ingest_reports(spark: SparkSession, landing: str, table: str, checkpoint: str,
                   available_now: bool = True) -> None:
    s = common.landing_stream(spark, landing, PARTNER_REPORTS)
    common.run(s.writeStream.format("parquet").option("path", table).outputMode("append"),
               checkpoint, available_now)


def report_at_cutoff(spark: SparkSession, card_txns: DataFrame, table: str,
                     deadline_seconds: int = 120) -> tuple[DataFrame, DataFrame]:
    """``(report, late_reports)`` from the ingested reports (an empty table if none came yet)."""
    if common.path_exists(spark, table):
        reports = spark.read.schema(PARTNER_REPORTS).parquet(table)
    else:
        reports = spark.createDataFrame([], PARTNER_REPORTS)
    figures = rc.batch_figures(tx.with_risk_score(
        tx.txn_records(card_txns, columns=["seq", "batch_id", "amount", "merchant", "landed_at"])))
    return (rc.fallback_report(figures, reports, deadline_seconds),
            rc.late_reports(figures, reports, deadline_seconds))
