"""End-to-end batch jobs that write their outputs.

Each ``run_*`` job reads its input tables from ``input_dir``, writes everything below
``output_dir`` and returns a small dict of the report DataFrames it produced. Reports are computed
from the written outputs. A run replaces what a previous one wrote; only stored tables (history,
master, user risk, ledger) are carried on, and a rerun on the same input leaves them as they are.

Run from the command line::

    python -m riskloom.plans.jobs tiered_fraud --input /data/in --output /data/out
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import scoring
from riskloom.operators import history as hist
from riskloom.operators import ledger as lg
from riskloom.operators import master_sync as ms
from riskloom.operators import quality as q
from riskloom.operators import sales as sl
from riskloom.operators import transactions as tx
from riskloom.operators import txn_reports as rep
from riskloom.operators import user_risk as ur
from riskloom.operators import reconcile as rc
from riskloom.plans import user_risk as urp
from riskloom.sources import api_json as aj
from riskloom.sources.stored_tables import KeyedTable
from riskloom.sources.tables import read_table

DEFAULT_RUN_TS = dt.datetime(2026, 4, 1, 0, 0, 0)


def _csv(df: DataFrame, path: str) -> None:
    """CSV part files with headers (quotes doubled inside fields), written in parallel, replacing the folder."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def run_tiered_fraud(spark: SparkSession, input_dir: str, output_dir: str,
                     velocity_limit: int = 3) -> dict[str, DataFrame]:
    """Score, tier and check every record; write it partitioned by tier; summarise.

    The table is overwritten as a whole (static partition overwrite), so a tier with no rows
    ends up empty rather than keeping an older run's rows. Each tier also gets one CSV with a
    header; an empty tier gets a header-only CSV.
    """
    tiered = tx.tiered_records(read_table(spark, input_dir, "card_txns"), velocity_limit, cents=True)
    rows = tiered.select(*tx.TIERED_COLUMNS)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("risk_tier").parquet(f"{output_dir}/transactions"))
    written = spark.read.schema(rows.schema).parquet(f"{output_dir}/transactions")
    for tier in scoring.TIERS:
        _csv(written.where(F.col("risk_tier") == tier).select(*tx.TIERED_COLUMNS), f"{output_dir}/csv/{tier.lower()}")
    cents = scoring.risk_score_cents("amount", "merchant")
    summary = rep.tier_summary(written.withColumn("risk_cents", cents))
    routes = rep.batch_routes(written.withColumn("risk_cents", cents))
    summary.write.mode("overwrite").parquet(f"{output_dir}/tier_summary")
    routes.write.mode("overwrite").parquet(f"{output_dir}/batch_routes")
    return {"transactions": written, "tier_summary": spark.read.parquet(f"{output_dir}/tier_summary"),
            "batch_routes": spark.read.parquet(f"{output_dir}/batch_routes")}


def run_high_risk_history(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, DataFrame]:
    """Export scored records as CSV and upsert high-risk ones into the stored history, one row per transaction.

    A rerun on the same input leaves the history as it is.
    """
    scored = tx.with_high_risk(tx.with_risk_score(tx.txn_records(read_table(spark, input_dir, "card_txns"))))
    _csv(scored.select(*hist.HISTORY_COLUMNS), f"{output_dir}/scored_csv")
    table = KeyedTable(spark, f"{output_dir}/history", "transaction_id")
    hits = scored.where("is_high_risk").select(*hist.HISTORY_COLUMNS, "seq")
    history = table.merge(hits, hist.upsert_high_risk)
    history = (hits if history is None else history).select(*hist.HISTORY_COLUMNS)
    return {"history": history, "summary": hist.history_summary(history)}


def run_quality_gate(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, DataFrame]:
    """First-wins load, seven rules, verdict and issues; downstream output only on a pass."""
    loaded = lg.first_wins(read_table(spark, input_dir, "ledger_rows"))
    loaded.write.mode("overwrite").parquet(f"{output_dir}/ledger")
    stored = spark.read.parquet(f"{output_dir}/ledger")
    counts = q.rule_counts(stored)
    rules, verdict, issues = q.rules_long(counts), q.gate_verdict(counts), q.issue_list(counts)
    rules.write.mode("overwrite").parquet(f"{output_dir}/rules")
    verdict.write.mode("overwrite").parquet(f"{output_dir}/verdict")
    issues.write.mode("overwrite").parquet(f"{output_dir}/issues")
    passed = spark.read.parquet(f"{output_dir}/verdict").first()["verdict"] == "quality_passed"
    # A failed gate leaves an empty table, never the rows of an earlier run.
    stored.where(F.lit(passed)).write.mode("overwrite").parquet(f"{output_dir}/processed")
    return {"rules": spark.read.parquet(f"{output_dir}/rules"), "verdict": spark.read.parquet(f"{output_dir}/verdict"),
            "issues": spark.read.parquet(f"{output_dir}/issues")}


def run_staff_master_sync(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, DataFrame]:
    """Validate staff files, quarantine rejected ones, and merge the others into the stored master.

    The first run starts the master from the input table ``staff_master``. A rerun with the same
    files changes nothing. A constraint violation stops the merge before it counts.
    """
    rows, rejected = ms.accepted_rows(read_table(spark, input_dir, "staff_feed_lines"))
    rejected.select("file_name", "reason", "bad_line").write.mode("overwrite").parquet(f"{output_dir}/rejected_files")

    def check(master: DataFrame) -> None:
        broken = ms.master_constraints(master).where(F.col("n_violations") > 0).collect()
        if broken:
            raise ValueError(f"master constraints broken: {[(r['constraint'], r['n_violations']) for r in broken]}")

    table = KeyedTable(spark, f"{output_dir}/master", "serial_number")
    given = read_table(spark, input_dir, "staff_master")
    if table.read() is None:
        table.merge(given, lambda _, new: new, check)
    master = table.merge(rows, lambda stored, new: ms.apply_files(given.limit(0) if stored is None else stored, new), check)
    master = given if master is None else master.select(*ms.MASTER_COLUMNS)
    return {"master": master, "constraints": ms.master_constraints(master),
            "rejected_files": spark.read.parquet(f"{output_dir}/rejected_files")}


def run_sales_etl(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, DataFrame]:
    classified = sl.with_clean_reason(sl.sales_lines(read_table(spark, input_dir, "sales_rows")))
    classified.where(~F.col("kept")).select("line_id", "reason").write.mode("overwrite").parquet(f"{output_dir}/rejected")
    sl.with_revenue(classified.where("kept")).select("line_id", "product", "amount", "quantity", "total_revenue") \
        .write.mode("overwrite").parquet(f"{output_dir}/clean")
    return {"totals": sl.revenue_totals(classified)}


def run_ledger_load_report(spark: SparkSession, input_dir: str, output_dir: str,
                           run_ts: dt.datetime = DEFAULT_RUN_TS) -> dict[str, DataFrame]:
    """Add the delivered rows to the stored ledger, quarantine the refused ones, and report on the whole ledger."""
    table = lg.append_load(lg.ledger_records(read_table(spark, input_dir, "ledger_rows")), output_dir, run_ts)
    with_seq = table.withColumn("seq", F.col("id"))
    return {
        "ledger": table,
        "high_risk": lg.ranked_listing(with_seq, F.col("risk_score") > F.lit(0.8).cast("decimal(3,2)"), "risk_score",
                                       ["seq", "transaction_id", "amount", "risk_score", "status"]),
        "status_breakdown": lg.status_breakdown(table),
        "high_value": lg.ranked_listing(with_seq, F.col("amount") > F.lit(5000).cast("decimal(10,2)"), "amount",
                                        ["seq", "transaction_id", "amount", "user_id", "risk_score"]),
    }


def run_user_risk(spark: SparkSession, input_dir: str, output_dir: str,
                  run_ts: dt.datetime = DEFAULT_RUN_TS) -> dict[str, DataFrame]:
    """Stored user risk table upserted on user_id, skipped responses and reports."""
    responses = read_table(spark, input_dir, "api_responses")
    aj.skipped_responses(responses).write.mode("overwrite").parquet(f"{output_dir}/skipped")
    fresh = urp.user_risk_table(responses, read_table(spark, input_dir, "user_signals"), run_ts)
    stored = KeyedTable(spark, f"{output_dir}/table", "user_id")
    whole = stored.read()
    last_id = 0 if whole is None else whole.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]

    def merged(current: DataFrame | None, changes: DataFrame) -> DataFrame:
        """Stored rows keep their surrogate id; inserted ones get dense new ids."""
        rows = changes if current is None else ur.merge_user_risk(current, changes)
        return ur.assign_missing_ids(rows, last_id).select("id", *ur.USER_RISK_COLUMNS)

    table = stored.merge(fresh, merged)
    if table is None:
        table = merged(None, fresh)
    table = table.select("id", *ur.USER_RISK_COLUMNS)
    stats = ur.status_risk_stats(table)
    return {"table": table, "status_breakdown": stats.select("status", "count", "avg_risk"), "status_stats": stats, "totals": ur.user_totals(table),
            "top_risky": ur.top_risky(table)}


def run_partner_fallback(spark: SparkSession, input_dir: str, output_dir: str,
                         deadline_seconds: int = 120) -> dict[str, DataFrame]:
    """Per-batch report at the cut-off; reports that came late are kept aside, unused."""
    figures = rc.batch_figures(tx.with_risk_score(tx.txn_records(read_table(spark, input_dir, "card_txns"))))
    reports = read_table(spark, input_dir, "partner_reports")
    rc.fallback_report(figures, reports, deadline_seconds).write.mode("overwrite").parquet(f"{output_dir}/report")
    rc.late_reports(figures, reports, deadline_seconds).write.mode("overwrite").parquet(f"{output_dir}/late_reports")
    return {"report": spark.read.parquet(f"{output_dir}/report"),
            "late_reports": spark.read.parquet(f"{output_dir}/late_reports")}


def run_amount_routing(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, DataFrame]:
    """One output folder per decision queue (``decision=...``); rows without an amount go to ``no_amount``."""
    routed = lg.route_by_amount(lg.ledger_records(read_table(spark, input_dir, "ledger_rows")))
    routed.withColumn("decision", F.coalesce("decision", F.lit("no_amount"))).write.mode("overwrite").partitionBy("decision") \
        .parquet(f"{output_dir}/queues")
    return {"queues": spark.read.parquet(f"{output_dir}/queues")}


def run_api_records(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, DataFrame]:
    responses = read_table(spark, input_dir, "api_responses")
    aj.quarantined(responses).write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    aj.object_records(aj.api_objects(responses)).write.mode("overwrite").parquet(f"{output_dir}/records")
    return {"records": spark.read.parquet(f"{output_dir}/records"),
            "quarantine": spark.read.parquet(f"{output_dir}/quarantine")}


def run_fraud_model(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, DataFrame]:
    """Train the fraud classifier, save it with its feature list, score every example and
    report the hold-out AUC."""
    from riskloom.plans import fraud_model as fm
    _, scored, auc = fm.train(fm.training_examples(spark, input_dir), f"{output_dir}/model")
    scored.write.mode("overwrite").parquet(f"{output_dir}/scores")
    metrics = spark.createDataFrame([("holdout_auc", auc)], "metric string, value double")
    metrics.coalesce(1).write.mode("overwrite").json(f"{output_dir}/metrics")
    return {"scores": spark.read.parquet(f"{output_dir}/scores"), "metrics": metrics}


JOBS = {
    "fraud_model": run_fraud_model,
    "tiered_fraud": run_tiered_fraud,
    "high_risk_history": run_high_risk_history,
    "quality_gate": run_quality_gate,
    "staff_master_sync": run_staff_master_sync,
    "sales_etl": run_sales_etl,
    "ledger_load_report": run_ledger_load_report,
    "user_risk": run_user_risk,
    "partner_fallback": run_partner_fallback,
    "amount_routing": run_amount_routing,
    "api_records": run_api_records,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a riskloom batch job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="folder holding the input tables")
    parser.add_argument("--output", required=True, help="folder the job writes below")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"riskloom-{args.job}").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    for name, df in JOBS[args.job](spark, args.input, args.output).items():
        print(f"== {name}")
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
