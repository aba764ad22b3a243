"""Batch-level figures, partner report fallback and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Score above which a record counts as high risk in batch figures (the HIGH tier cut-off).
BATCH_HIGH_RISK_ABOVE = 50


def batch_figures(scored: DataFrame) -> DataFrame:
    """Per batch: first landing time, records and records scoring above the HIGH cut-off."""
    return scored.groupBy("batch_id").agg(
        F.min("landed_at").alias("first_landed"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("risk_score") > BATCH_HIGH_RISK_ABOVE).alias("high_risk"))


def _cutoff(deadline_seconds: int):
    return F.col("first_landed") + F.make_dt_interval(secs=F.lit(deadline_seconds))


def fallback_report(figures: DataFrame, reports: DataFrame, deadline_seconds: int = 120) -> DataFrame:
    """Per batch: the partner's figures when a report arrived by the cut-off, else ours.

    Among reports in time the latest ``received_at`` wins, then the greatest ``report_id``.
    """
    timely = (reports.join(figures.select("batch_id", "first_landed"), "batch_id")
              .where(F.col("received_at") <= _cutoff(deadline_seconds)))
    chosen = timely.groupBy("batch_id").agg(F.max_by(
        F.struct("transactions", "high_risk"), F.struct("received_at", "report_id")).alias("r"))
    out = figures.join(chosen, "batch_id", "left")
    external = F.col("r").isNotNull()
    return out.select(
        "batch_id",
        F.when(external, F.lit("external")).otherwise(F.lit("internal")).alias("source"),
        F.when(external, F.col("r.transactions")).otherwise(F.col("records")).alias("transactions"),
        F.when(external, F.col("r.high_risk")).otherwise(F.col("high_risk")).alias("high_risk"))


def late_reports(figures: DataFrame, reports: DataFrame, deadline_seconds: int = 120) -> DataFrame:
    """Reports that arrived after their batch's cut-off (kept aside, never used)."""
    return (reports.join(figures.select("batch_id", "first_landed"), "batch_id")
            .where(F.col("received_at") > _cutoff(deadline_seconds)).drop("first_landed"))


def reconcile(figures: DataFrame, reports: DataFrame, deadline_seconds: int = 120) -> DataFrame:
    """Every report of a known batch next to our figures, with differences and lateness."""
    j = reports.withColumnRenamed("high_risk", "reports_high_risk").join(figures, "batch_id")
    return j.select(
        "report_id", "batch_id", "records", "high_risk",
        F.col("transactions").alias("reported_transactions"),
        F.col("reports_high_risk").alias("reported_high_risk"),
        (F.col("transactions") - F.col("records")).alias("diff_records"),
        (F.col("reports_high_risk") - F.col("high_risk")).alias("diff_high_risk"),
        (F.col("received_at") > _cutoff(deadline_seconds)).alias("late"))
