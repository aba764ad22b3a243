"""Run a streaming job from the command line.

    python -m riskloom.streaming tiered --landing /lake/card_txns --output /lake/tiered \\
        --checkpoint /lake/_ck/tiered --store /lake/_store/tiered [--poll]

Without ``--poll`` the job processes what has landed and stops (``availableNow``); with it the
job keeps running on a 5-second processing-time trigger.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from riskloom.sources.tables import read_table
from riskloom.streaming import files, ledger, partner, staff, transactions, users


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="Run a riskloom streaming job.")
    p.add_argument("job", choices=["tiered", "dedup", "hourly", "quality", "staff", "users", "drops", "partner"])
    p.add_argument("--landing", required=True, help="landing folder (for users: responses landing)")
    p.add_argument("--signals", help="signals landing folder (users job)")
    p.add_argument("--output", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--store", help="record store folder (tiered job)")
    p.add_argument("--master", help="folder holding staff_master.parquet (staff job)")
    p.add_argument("--quarantine", help="quarantine folder (staff job)")
    p.add_argument("--archive", help="archive folder for processed files (drops job)")
    p.add_argument("--poll", action="store_true", help="keep running instead of stopping when caught up")
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"riskloom-stream-{a.job}").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    now = not a.poll
    if a.job == "tiered":
        transactions.tiered_scoring(spark, a.landing, a.output, a.checkpoint, a.store, now)
    elif a.job == "dedup":
        transactions.dedup_transactions(spark, a.landing, a.output, a.checkpoint, now)
    elif a.job == "hourly":
        transactions.merchant_hourly_counts(spark, a.landing, a.output, a.checkpoint, now)
    elif a.job == "quality":
        ledger.quality_monitor(spark, a.landing, a.output, a.checkpoint, now)
    elif a.job == "staff":
        master = read_table(spark, a.master, "staff_master")
        staff.master_sync(spark, a.landing, master, a.output, a.quarantine, a.checkpoint, now)
    elif a.job == "users":
        users.user_risk_upsert(spark, a.landing, a.signals, a.output, a.checkpoint, now)
    elif a.job == "drops":
        files.file_drop_ingest(spark, a.landing, a.output, a.checkpoint, a.archive, now)
    elif a.job == "partner":
        partner.ingest_reports(spark, a.landing, a.output, a.checkpoint, now)
    if a.poll:
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
