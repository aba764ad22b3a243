"""Queries and jobs over the typed ledger (``ledger_rows``) and raw sales lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import ledger as lg
from riskloom.operators import quality as q
from riskloom.operators import sales as sl
from riskloom.operators import shifts
from riskloom.session import scratch_path
from riskloom.sources.tables import read_table

# Default load time stamped on rows when the caller gives none (the run's logical time).
DEFAULT_RUN_TS = dt.datetime(2026, 4, 1, 0, 0, 0)


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ledger_rows")


def amount_routing(spark: SparkSession, folder: str) -> DataFrame:
    rec = lg.route_by_amount(lg.ledger_records(_ledger(spark, folder)))
    return rec.select("seq", "transaction_id", "amount", "decision")


def dq_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return q.check_result(q.rule_counts(_ledger(spark, folder)), "completeness")


def dq_validity(spark: SparkSession, folder: str) -> DataFrame:
    return q.check_result(q.rule_counts(_ledger(spark, folder)), "validity")


def dq_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    return q.check_result(q.rule_counts(_ledger(spark, folder)), "uniqueness")


def dq_gate_verdict(spark: SparkSession, folder: str) -> DataFrame:
    return q.gate_verdict(q.rule_counts(_ledger(spark, folder)))


def dq_issue_list(spark: SparkSession, folder: str) -> DataFrame:
    return q.issue_list(q.rule_counts(_ledger(spark, folder)))


def quality_gate_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The seven rules over the first-wins load of the ledger, one row per rule."""
    loaded = lg.first_wins(_ledger(spark, folder))
    return q.rules_long(q.rule_counts(loaded))


def ledger_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    return lg.ledger_constraints(_ledger(spark, folder))


def ledger_insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    return lg.first_wins(_ledger(spark, folder)).select(*lg.LEDGER_COLUMNS)


def ledger_surrogate_ids(spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                         start_id: int = 0) -> DataFrame:
    rec = lg.ledger_records(_ledger(spark, folder)).select("seq", "transaction_id")
    return lg.with_surrogate_ids(rec, run_ts, start_id).select("id", "seq", "transaction_id", "loaded_at")


def ledger_loaded(spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Rows stored by the constrained sequential load, with ids and ``created_at = run_ts``."""
    stored, _ = lg.constrained_load(lg.ledger_records(_ledger(spark, folder)), run_ts)
    return stored


def ledger_load_rejects(spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Rows the constrained load refuses, with the rule each one breaks."""
    _, rejected = lg.checked_rows(lg.ledger_records(_ledger(spark, folder)))
    return rejected.select("seq", "transaction_id", "user_id", "amount", "status", "rejected_rule")


def ledger_status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return lg.status_breakdown(lg.ledger_records(_ledger(spark, folder)))


def ledger_high_risk_listing(spark: SparkSession, folder: str, above: float = 0.8) -> DataFrame:
    rec = lg.ledger_records(_ledger(spark, folder))
    return lg.ranked_listing(rec, F.col("risk_score") > F.lit(above).cast("decimal(3,2)"), "risk_score",
                             ["seq", "transaction_id", "amount", "risk_score", "status"])


def ledger_high_value_listing(spark: SparkSession, folder: str, above: float = 5000) -> DataFrame:
    rec = lg.ledger_records(_ledger(spark, folder))
    return lg.ranked_listing(rec, F.col("amount") > F.lit(above).cast("decimal(10,2)"), "amount",
                             ["seq", "transaction_id", "amount", "user_id", "risk_score"])


# ---- sales -----------------------------------------------------------------------------------

def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return sl.sales_lines(read_table(spark, folder, "sales_rows"))


def sales_clean_split(spark: SparkSession, folder: str) -> DataFrame:
    return sl.with_clean_reason(_sales(spark, folder)).select("line_id", "kept", "reason")


def sales_line_revenue(spark: SparkSession, folder: str) -> DataFrame:
    clean = sl.with_clean_reason(_sales(spark, folder)).where("kept")
    return sl.with_revenue(clean).select("line_id", "product", "amount", "quantity", "total_revenue")


def sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    return sl.revenue_totals(sl.with_clean_reason(_sales(spark, folder)))


def ledger_appended(spark: SparkSession, folder: str, cutoff: dt.datetime = dt.datetime(2026, 2, 15),
                    first_ts: dt.datetime = dt.datetime(2026, 2, 15),
                    second_ts: dt.datetime = dt.datetime(2026, 4, 15)) -> DataFrame:
    """The ledger after two deliveries: rows created before ``cutoff``, then all others."""
    records = lg.ledger_records(_ledger(spark, folder))
    early = F.coalesce(F.col("created_at") < F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"), F.lit(False))
    path = scratch_path(spark, "ledger")
    lg.append_load(records.where(early), path, first_ts)
    return lg.append_load(records.where(~early), path, second_ts)


def ledger_shift_report(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Whether each day's amounts and risk scores are distributed like those of the ``days`` before."""
    return shifts.distribution_shifts(shifts.value_counts(read_table(spark, folder, "ledger_rows")), days)
