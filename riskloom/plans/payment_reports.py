"""Queries over card payments in time order, merchants by name, and the fraud network."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import timefmt
from riskloom.operators import active_users as au
from riskloom.operators import fraud_labels as fl
from riskloom.operators import ledger as lg
from riskloom.operators import merchants, payments, risk_spread, rule_mining
from riskloom.operators import transactions as tx
from riskloom.session import scratch_path
from riskloom.sources.tables import read_table


def _payments(spark: SparkSession, folder: str) -> DataFrame:
    return payments.payments(read_table(spark, folder, "card_txns"))


def user_transaction_bursts(spark: SparkSession, folder: str, max_gap: int = 600, more_than: int = 3) -> DataFrame:
    return payments.bursts(_payments(spark, folder), max_gap, more_than)


def merchant_name_matching(spark: SparkSession, folder: str) -> DataFrame:
    return merchants.matched_names(read_table(spark, folder, "card_txns"), read_table(spark, folder, "merchant_registry"))


def known_at_payment(spark: SparkSession, folder: str) -> DataFrame:
    return payments.known_at_payment(_payments(spark, folder), read_table(spark, folder, "fraud_reports"),
                                     read_table(spark, folder, "merchant_registry"))


def active_users_by_period(spark: SparkSession, folder: str, lengths: tuple[int, ...] = (1, 7, 30),
                           summaries: str | None = None) -> DataFrame:
    """Approximate active users of each period. One sketch per date is stored below ``summaries``, and only these are read."""
    path = summaries or scratch_path(spark, "active-users")
    au.daily_sketches(read_table(spark, folder, "card_txns")).write.parquet(path)
    return au.active_users(spark.read.parquet(path), lengths)


def fraud_risk_spread(spark: SparkSession, folder: str, spread: float = 0.5) -> DataFrame:
    outcomes = fl.latest_reports(read_table(spark, folder, "fraud_reports")).select("transaction_id", "confirmed")
    records = read_table(spark, folder, "card_txns").select("transaction_id", "seq", "user_id", "merchant")
    paid = fl.latest_record_per_id(records).join(outcomes, "transaction_id", "left")
    return risk_spread.spread_risk(paid.select("user_id", "merchant", F.coalesce("confirmed", F.lit(False)).alias("confirmed")), spread)


def rule_facts(cards: DataFrame, registry: DataFrame) -> DataFrame:
    """transaction_id and the facts that mined rules are made of, from the record with the greatest seq."""
    columns = ("seq", "batch_id", "transaction_id", "amount", "merchant", "timestamp")
    latest = fl.latest_record_per_id(tx.with_velocity(tx.txn_records(cards, columns=columns)))
    categories = registry.groupBy("merchant").agg(F.min("category").alias("category"))
    flagged = tx.with_registry_flags(lg.route_by_amount(latest), registry).join(categories, "merchant", "left")
    return flagged.select("transaction_id", F.col("decision").alias("route"), "merchant", "category",
                          F.col("merchant_blacklisted").alias("blacklisted"), F.col("velocity_flag").alias("velocity"),
                          timefmt.weekday_name(timefmt.parse_event_time("timestamp")).alias("weekday"))


def mined_fraud_rules(spark: SparkSession, folder: str, cutoff: dt.datetime = dt.datetime(2026, 3, 1),
                      least_share: float = 1 / 50, rules: str | None = None) -> DataFrame:
    """Fraud rules learned from the reports up to ``cutoff`` and tried on later ones.

    They are stored below ``rules``, from where ``rule_mining.matching_rules`` applies them to the facts
    of new transactions.
    """
    reports = read_table(spark, folder, "fraud_reports")
    early = reports.where(F.col("reported_at") <= F.lit(cutoff).cast("timestamp_ntz"))
    known = fl.latest_reports(early).select("transaction_id", F.col("confirmed").alias("known"))
    labels = fl.latest_reports(reports).select("transaction_id", "confirmed").join(known, "transaction_id", "left").select(
        "transaction_id", F.coalesce("known", "confirmed").alias("confirmed"), F.col("known").isNull().alias("later"))
    facts = rule_facts(read_table(spark, folder, "card_txns"), read_table(spark, folder, "merchant_registry"))
    examples = scratch_path(spark, "rule-examples")
    facts.join(labels, "transaction_id").write.parquet(examples)
    path = rules or scratch_path(spark, "fraud-rules")
    rule_mining.mined_rules(spark.read.parquet(examples), least_share).write.parquet(path)
    return spark.read.parquet(path).drop("facts")
