"""Approximate queries checked against brute-force exact answers and their stated tolerances."""

import math
import os

from pyspark.sql import functions as F

from riskloom.operators import transactions as tx
from riskloom.plans import card_reports as cr
from riskloom.sources.tables import read_table


def _folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_users_within_tolerance(spark, data_root):
    folder = _folder(data_root)
    approx = {r["merchant"]: (r["records"], r["distinct_users"])
              for r in cr.approx_distinct_users_per_merchant(spark, folder).collect()}
    rec = tx.txn_records(read_table(spark, folder, "card_txns"))
    exact = {r["merchant"]: (r["records"], r["users"]) for r in
             rec.groupBy("merchant").agg(F.count(F.lit(1)).alias("records"),
                                         F.count_distinct("user_id").alias("users")).collect()}
    assert approx.keys() == exact.keys()
    for m, (records, users) in exact.items():
        assert approx[m][0] == records
        assert abs(approx[m][1] - users) <= max(0.05 * users, 2)


def test_quantiles_within_rank_tolerance(spark, data_root):
    folder = _folder(data_root)
    got = {r["risk_tier"]: r for r in cr.amount_quantiles_by_tier(spark, folder).collect()}
    rec = tx.with_risk_tier(tx.with_risk_score(tx.txn_records(read_table(spark, folder, "card_txns"))))
    rows = rec.where("amount is not null and risk_tier is not null").select("risk_tier", "amount").collect()
    by_tier = {}
    for r in rows:
        by_tier.setdefault(r["risk_tier"], []).append(r["amount"])
    assert got.keys() == by_tier.keys()
    for tier, amounts in by_tier.items():
        amounts.sort()
        n = len(amounts)
        assert got[tier]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == got[tier][col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n


def test_top_merchants_meet_share_bounds(spark, data_root):
    folder = _folder(data_root)
    got = {r["merchant"]: r["est_records"] for r in cr.approx_top_merchants(spark, folder).collect()}
    rec = tx.txn_records(read_table(spark, folder, "card_txns"))
    n = rec.count()
    counts = {r["merchant"]: r["c"] for r in
              rec.where("merchant is not null").groupBy("merchant").agg(F.count(F.lit(1)).alias("c")).collect()}
    for m, c in counts.items():
        if c >= 0.01 * n:
            assert m in got
        if c < 0.009 * n:
            assert m not in got
    for m, est in got.items():
        assert abs(est - counts[m]) <= 0.001 * n


def test_distinct_users_sketch_within_tolerance(spark, data_root):
    from riskloom.operators import txn_reports as rep
    rec = tx.txn_records(read_table(spark, _folder(data_root), "card_txns"), columns=["seq", "merchant", "user_id"])
    sketch = {r["merchant"]: r["distinct_users"] for r in rep.distinct_users_by_merchant(rec, "sketch").collect()}
    exact = {r["merchant"]: r["distinct_users"] for r in rep.distinct_users_by_merchant(rec).collect()}
    assert sketch.keys() == exact.keys()
    assert all(abs(sketch[m] - u) <= max(0.05 * u, 2) for m, u in exact.items())
