"""The plans used when nothing is small enough to broadcast give the same answers."""

import datetime as dt
import os

from riskloom.operators import shifts
from riskloom.operators import transactions as tx
from riskloom.plans import card_reports as cr
from riskloom.plans import fraud_reports as fr
from riskloom.plans import ledger_reports as lr
from tests.helpers import broadcast_joins, card_rows, sorted_rows

QUERIES = [cr.tiered_transactions, cr.registry_blacklist_flags, cr.merchant_velocity_hotspots,
           fr.merchant_fraud_scorecard, fr.partner_fallback_report, lr.ledger_load_rejects]


def _without_broadcast(spark, fn):
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                          "spark.sql.adaptive.autoBroadcastJoinThreshold")
           if spark.conf.get(k, None) is not None}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        return fn()
    finally:
        for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"):
            if k in old:
                spark.conf.set(k, old[k])
            else:
                spark.conf.unset(k)


def test_sort_merge_plans_match_broadcast_plans(spark, data_root):
    folder = os.path.join(data_root, "odd")
    for q in QUERIES:
        broadcast = sorted_rows(q(spark, folder).collect())
        merged = _without_broadcast(spark, lambda: sorted_rows(q(spark, folder).collect()))
        assert broadcast == merged, q.__name__


def test_hot_merchant_in_one_batch(spark):
    # One made-up batch where a single merchant holds most records, plus NULL merchants.
    rows = [(i, 1, f"T{i}", 100 + i, "Amazon") for i in range(1, 301)]
    rows += [(301, 1, "T301", 50, "Shell"), (302, 1, "T302", 50, None), (303, 2, "T303", 50, "Amazon")]
    df = card_rows(spark, rows)
    out = _without_broadcast(spark, lambda: {r["seq"]: (r["merchant_batch_count"], r["velocity_flag"])
                                             for r in tx.with_velocity(tx.txn_records(df)).collect()})
    assert out[1] == (300, True) and out[300] == (300, True)
    assert out[301] == (1, False) and out[302] == (1, False) and out[303] == (1, False)


def test_only_day_totals_are_broadcast_in_the_shift_report(spark):
    rows = [(seq, dt.datetime(2026, 3, 1 + seq % 9), seq * 37 % 5000, seq % 7 / 10) for seq in range(900)]
    ledger = spark.createDataFrame(rows, "seq long, created_at timestamp_ntz, amount int, risk_score double")
    joins = broadcast_joins(shifts.distribution_shifts(shifts.value_counts(ledger)))
    assert joins and not [join for join in joins if "part#" in join or "BuildLeft" in join]
