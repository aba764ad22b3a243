"""Confirmed-fraud reports: the current outcome per transaction and rule precision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import timefmt


def latest_reports(reports: DataFrame) -> DataFrame:
    """Per transaction: latest ``reported_at`` wins; on a tie confirmed wins, then the smaller reason."""
    rank_key = F.struct((-timefmt.epoch_micros("reported_at")).alias("t"),
                        (~F.col("confirmed")).alias("c"), F.col("reason").alias("r"))
    g = reports.groupBy("transaction_id").agg(
        F.min_by(F.struct("confirmed", "reason", "reported_at"), rank_key).alias("w"),
        F.count(F.lit(1)).alias("reports"))
    return g.select("transaction_id", "w.confirmed", "w.reason", "w.reported_at", "reports")


def latest_record_per_id(records: DataFrame) -> DataFrame:
    """Per transaction_id the record with the greatest seq, all columns kept."""
    cols = [c for c in records.columns if c != "transaction_id"]
    g = records.groupBy("transaction_id").agg(F.max_by(F.struct(*cols), F.col("seq")).alias("_v"))
    return g.select("transaction_id", *[F.col(f"_v.{c}").alias(c) for c in cols])


def rule_flags():
    """(rule name, flag column) for every rule whose precision is measured."""
    return (
        ("velocity", F.col("velocity_flag")),
        ("blacklist", F.col("merchant_blacklisted")),
        ("final", F.col("final_fraud_flag")),
        ("high_tier", F.coalesce(F.col("risk_tier") == "HIGH", F.lit(False))),
        ("amount_over_5000", F.coalesce(F.col("amount") > 5000, F.lit(False))),
    )


def rule_precision(labeled: DataFrame) -> DataFrame:
    """Per rule: flagged, true positives, precision and recall against ``confirmed``."""
    aggs = [F.count_if(F.col("confirmed")).alias("_pos")]
    flags = rule_flags()
    for name, flag in flags:
        aggs += [F.count_if(flag).alias(f"{name}_f"), F.count_if(flag & F.col("confirmed")).alias(f"{name}_t")]
    wide = labeled.agg(*aggs)
    args = ", ".join(f"'{n}', `{n}_f`, `{n}_t`, `_pos`" for n, _ in flags)
    long = wide.selectExpr(f"stack({len(flags)}, {args}) as (rule, flagged, true_pos, pos)")
    return long.select(
        "rule", F.col("flagged").cast("long").alias("flagged"), F.col("true_pos").cast("long").alias("true_pos"),
        F.when(F.col("flagged") > 0, F.col("true_pos") / F.col("flagged")).alias("precision"),
        F.when(F.col("pos") > 0, F.col("true_pos") / F.col("pos")).alias("recall"))
