"""Queries over delivered card transactions (``card_txns``) and the tables that refer to it.

Each function reads the tables it needs from ``folder`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import scoring
from riskloom.operators import transactions as tx
from riskloom.operators import txn_reports as rep
from riskloom.sources.tables import read_table


def _cards(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_txns")


def tiered_transactions(spark: SparkSession, folder: str, velocity_limit: int = 3,
                        blacklist: Sequence[str] = scoring.BLACKLIST) -> DataFrame:
    """Flagship rows: every record scored, tiered and checked (velocity, blacklist, final flag)."""
    return tx.tiered_records(_cards(spark, folder), velocity_limit, blacklist,
                             columns=tx.TIERED_INPUT).select(*tx.TIERED_COLUMNS)


def risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    rec = tx.txn_records(_cards(spark, folder), columns=["seq", "transaction_id", "amount", "merchant"])
    return tx.with_risk_score(rec).select("seq", "transaction_id", "risk_score")


def risk_tiers(spark: SparkSession, folder: str) -> DataFrame:
    rec = tx.txn_records(_cards(spark, folder), columns=["seq", "amount", "merchant"])
    rec = tx.with_risk_tier(tx.with_risk_score(rec))
    return rec.select("seq", "risk_score", "risk_tier")


def high_risk_flags(spark: SparkSession, folder: str, above: float = scoring.HIGH_RISK_ABOVE) -> DataFrame:
    rec = tx.txn_records(_cards(spark, folder), columns=["seq", "transaction_id", "amount", "merchant"])
    rec = tx.with_high_risk(tx.with_risk_score(rec), above)
    return rec.select("seq", "transaction_id", "risk_score", "is_high_risk")


def velocity_flags(spark: SparkSession, folder: str, limit: int = 3) -> DataFrame:
    rec = tx.with_velocity(tx.txn_records(_cards(spark, folder), columns=["seq", "batch_id", "merchant"]), limit)
    return rec.select("seq", "batch_id", "merchant", "merchant_batch_count", "velocity_flag")


def blacklist_flags(spark: SparkSession, folder: str,
                    blacklist: Sequence[str] = scoring.BLACKLIST) -> DataFrame:
    return tx.with_blacklist(tx.txn_records(_cards(spark, folder), columns=["seq", "merchant"]), blacklist).select(
        "seq", "merchant", "merchant_blacklisted")


def registry_blacklist_flags(spark: SparkSession, folder: str) -> DataFrame:
    rec = tx.txn_records(_cards(spark, folder), columns=["seq", "merchant"])
    return tx.with_registry_flags(rec, read_table(spark, folder, "merchant_registry")).select(
        "seq", "merchant", "in_registry", "merchant_blacklisted")


def combined_fraud_flags(spark: SparkSession, folder: str) -> DataFrame:
    rec = tx.with_blacklist(tx.with_velocity(tx.txn_records(_cards(spark, folder), columns=["seq", "batch_id", "merchant"])))
    return rec.select("seq", "velocity_flag", "merchant_blacklisted",
                      (F.col("velocity_flag") | F.col("merchant_blacklisted")).alias("final_fraud_flag"))


def amount_threshold_flags(spark: SparkSession, folder: str, threshold: float = 5000) -> DataFrame:
    rec = tx.txn_records(_cards(spark, folder), columns=["seq", "transaction_id", "amount"])
    return rec.select("seq", "transaction_id", "amount",
                      scoring.amount_over("amount", threshold).alias("is_fraud"))


def fraud_alerts(spark: SparkSession, folder: str, recipient: str,
                 threshold: float = 5000) -> DataFrame:
    """One alert row per record over ``threshold``; the rows are the alerts (nothing is sent)."""
    if not recipient:
        raise ValueError("recipient is required")
    rec = tx.txn_records(_cards(spark, folder), columns=["seq", "transaction_id", "amount"]).where(
        scoring.amount_over("amount", threshold))
    return rec.select("seq", "transaction_id", "amount", F.lit(recipient).alias("recipient"),
                      F.concat(F.lit("Fraud alert: transaction "), F.col("transaction_id"),
                               F.lit(" amount "), F.col("amount").cast("string")).alias("message"))


def batch_risk_routes(spark: SparkSession, folder: str) -> DataFrame:
    scored = tx.with_risk_score(tx.txn_records(_cards(spark, folder), columns=tx.SCORING_INPUT), cents=True)
    return rep.batch_routes(scored)


def tier_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rep.tier_summary(tx.tiered_records(_cards(spark, folder), cents=True, columns=tx.SCORING_INPUT))


def consolidated_check_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rep.check_counts(tx.tiered_records(_cards(spark, folder), columns=tx.SCORING_INPUT))


def check_outcome_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return rep.check_outcomes(tx.tiered_records(_cards(spark, folder), columns=tx.SCORING_INPUT))


def check_results_long(spark: SparkSession, folder: str) -> DataFrame:
    return rep.check_hits_long(tx.tiered_records(_cards(spark, folder), columns=tx.SCORING_INPUT))


def cross_source_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return rep.headline_kpis(tx.tiered_records(_cards(spark, folder), columns=tx.SCORING_INPUT + ("user_id",)))


def merchant_expected_fraud(spark: SparkSession, folder: str, rate: float = 0.05) -> DataFrame:
    return rep.expected_fraud_by_merchant(tx.txn_records(_cards(spark, folder), columns=["seq", "merchant"]), rate)


def merchant_velocity_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return rep.velocity_hotspots(tx.with_velocity(tx.txn_records(_cards(spark, folder), columns=["seq", "batch_id", "merchant"])))


def user_transaction_profile(spark: SparkSession, folder: str) -> DataFrame:
    return rep.user_profile(tx.tiered_records(_cards(spark, folder), columns=tx.SCORING_INPUT + ("user_id", "timestamp")))


def event_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    return rep.event_times(tx.txn_records(_cards(spark, folder), columns=["seq", "timestamp", "landed_at"]))


def txn_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    return rep.txn_constraints(tx.txn_records(_cards(spark, folder), columns=["seq", "transaction_id", "merchant", "timestamp", "amount"]))


def dedupe_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    return tx.txn_records(_cards(spark, folder), with_copies=True)


def latest_transaction_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction_id the record with the greatest seq, plus its number of versions.

    ``max_by`` needs no window over all versions of an id, and its partial aggregation keeps a heavily corrected id from gathering all its rows in one task.
    """
    rec = tx.txn_records(_cards(spark, folder))
    cols = ["seq", "batch_id", "amount", "merchant", "user_id", "timestamp", "landed_at"]
    g = rec.groupBy("transaction_id").agg(
        F.max_by(F.struct(*cols), F.col("seq")).alias("v"), F.count(F.lit(1)).alias("versions"))
    return g.select("transaction_id", *[F.col(f"v.{c}").alias(c) for c in cols], "versions")


def alert_threshold_calibration(spark: SparkSession, folder: str, target: float = 0.05) -> DataFrame:
    return rep.alert_threshold(tx.txn_records(_cards(spark, folder), columns=["seq", "amount"]), target)


def approx_distinct_users_per_merchant(spark: SparkSession, folder: str) -> DataFrame:
    return rep.distinct_users_by_merchant(tx.txn_records(_cards(spark, folder), columns=["seq", "merchant", "user_id"]))


def amount_quantiles_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    rec = tx.with_risk_tier(tx.with_risk_score(tx.txn_records(_cards(spark, folder), columns=["seq", "amount", "merchant"])))
    return rep.amount_quantiles(rec)


def approx_top_merchants(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    return rep.top_merchants(tx.txn_records(_cards(spark, folder), columns=["seq", "merchant"]), min_share)
