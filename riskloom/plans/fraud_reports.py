"""Queries joining transactions with partner reports, fraud reports and the merchant registry,
and the high-risk history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import numeric
from riskloom.operators import fraud_labels as fl
from riskloom.operators import history as hist
from riskloom.operators import reconcile as rc
from riskloom.operators import transactions as tx
from riskloom.sources.tables import read_table


def _cards(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_txns")


def _batch_figures(spark: SparkSession, folder: str) -> DataFrame:
    rec = tx.txn_records(_cards(spark, folder), columns=["seq", "batch_id", "amount", "merchant", "landed_at"])
    return rc.batch_figures(tx.with_risk_score(rec))


def partner_fallback_report(spark: SparkSession, folder: str, deadline_seconds: int = 120) -> DataFrame:
    return rc.fallback_report(_batch_figures(spark, folder), read_table(spark, folder, "partner_reports"),
                              deadline_seconds)


def late_partner_reports(spark: SparkSession, folder: str, deadline_seconds: int = 120) -> DataFrame:
    """Partner reports received after their batch's cut-off (kept aside, never used)."""
    return rc.late_reports(_batch_figures(spark, folder), read_table(spark, folder, "partner_reports"),
                           deadline_seconds)


def batch_reconciliation(spark: SparkSession, folder: str, deadline_seconds: int = 120) -> DataFrame:
    return rc.reconcile(_batch_figures(spark, folder), read_table(spark, folder, "partner_reports"),
                        deadline_seconds)


def fraud_report_latest(spark: SparkSession, folder: str) -> DataFrame:
    return fl.latest_reports(read_table(spark, folder, "fraud_reports"))


def merchant_fraud_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant: volume, spend, mean score, velocity hits, registry status, reports."""
    base = tx.txn_records(_cards(spark, folder), columns=["seq", "batch_id", "transaction_id", "amount", "merchant"])
    rec = tx.with_velocity(tx.with_risk_score(base, cents=True))
    main = rec.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("amount").cast("long")).alias("amount_sum"),
        numeric.sum_cents("risk_cents").alias("_cents"), F.count("risk_cents").alias("_scored"),
        F.count_if("velocity_flag").alias("velocity_records"))
    main = main.select("merchant", "records", "amount_sum",
                       (numeric.mean_double(F.col("_cents"), F.col("_scored")) / 100.0).alias("avg_score"),
                       "velocity_records")
    latest = fl.latest_reports(read_table(spark, folder, "fraud_reports")).select("transaction_id", "confirmed")
    # Pairs come straight from the de-duplicated records (no velocity join needed), and the
    # null-safe key adds no filter to the scan, so the de-duplication exchange is reused.
    pairs = base.select("merchant", "transaction_id").distinct().alias("_p")
    lt = latest.alias("_l")
    pairs = pairs.join(lt, F.col("_p.transaction_id").eqNullSafe(F.col("_l.transaction_id"))).select(
        "_p.merchant", "_l.confirmed")
    rep = pairs.groupBy("merchant").agg(F.count(F.lit(1)).alias("reported"),
                                        F.count_if("confirmed").alias("confirmed")).alias("_rep")
    registry = (read_table(spark, folder, "merchant_registry")
                .groupBy("merchant").agg(F.max("blacklisted").alias("registry_blacklisted")).alias("_reg"))
    m = main.alias("_m")
    out = (m.join(registry, F.col("_m.merchant") == F.col("_reg.merchant"), "left")
           .join(rep, F.col("_m.merchant").eqNullSafe(F.col("_rep.merchant")), "left"))
    return out.select("_m.merchant", "records", "amount_sum", "avg_score", "velocity_records",
                      "registry_blacklisted",
                      F.coalesce(F.col("reported"), F.lit(0)).alias("reported"),
                      F.coalesce(F.col("confirmed"), F.lit(0)).alias("confirmed"))


def labeled_latest_records(spark: SparkSession, folder: str) -> DataFrame:
    """The flags of each transaction id's latest record, joined to its current report outcome."""
    flags = fl.latest_record_per_id(tx.tiered_records(_cards(spark, folder), columns=tx.TIERED_INPUT)).alias("_f")
    labels = fl.latest_reports(read_table(spark, folder, "fraud_reports")).select(
        F.col("transaction_id").alias("_tid"), "confirmed")
    # A null-safe key infers no filter into the records' subtree, which keeps its de-duplication
    # exchange shared with the velocity count.
    return flags.join(labels, F.col("_f.transaction_id").eqNullSafe(F.col("_tid"))).drop("_tid")


def fraud_rule_precision(spark: SparkSession, folder: str) -> DataFrame:
    return fl.rule_precision(labeled_latest_records(spark, folder))


def _scored_for_history(spark: SparkSession, folder: str) -> DataFrame:
    rec = tx.txn_records(_cards(spark, folder), columns=["seq", "transaction_id", "amount", "merchant", "timestamp"])
    return tx.with_high_risk(tx.with_risk_score(rec))


def high_risk_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history table after applying every record to an empty history."""
    return hist.upsert_high_risk(None, _scored_for_history(spark, folder)).select(*hist.HISTORY_COLUMNS)


def high_risk_history_summary(spark: SparkSession, folder: str) -> DataFrame:
    return hist.history_summary(high_risk_history(spark, folder))
