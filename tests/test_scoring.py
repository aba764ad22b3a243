"""Scores, tiers, checks and tier summaries on hand-checked batches."""

from decimal import Decimal

from pyspark.sql import functions as F

from riskloom.operators import transactions as tx
from riskloom.operators import txn_reports as rep
from riskloom.operators import history as hist
from tests.helpers import card_rows

# One 20-record delivery batch (made-up ids) with merchants and amounts of a saved run.
TIERED_BATCH = [
    ("Target", [8358, 361, 1124, 4547, 8316]),
    ("Apple", [7174, 7356, 4149, 5212]),
    ("Starbucks", [3074, 5072, 4908, 5612]),
    ("Shell", [9639, 5489, 3757]),
    ("BestBuy", [6350, 1577, 7595]),
    ("Walmart", [4634]),
]


def _tiered_batch(spark):
    rows, seq = [], 0
    for merchant, amounts in TIERED_BATCH:
        for a in amounts:
            seq += 1
            rows.append((seq, 1, f"TXN_{seq:03d}", a, merchant))
    return card_rows(spark, rows)


def test_golden_tier_summary(spark):
    tiered = tx.tiered_records(_tiered_batch(spark), cents=True)
    got = {r["risk_tier"]: (r["total"], r["flagged"], r["avg_risk"]) for r in rep.tier_summary(tiered).collect()}
    assert got == {"HIGH": (15, 12, Decimal("69.27")), "MEDIUM": (2, 2, Decimal("39.16")),
                   "LOW": (3, 2, Decimal("15.21"))}


def test_golden_flags(spark):
    tiered = tx.tiered_records(_tiered_batch(spark)).collect()
    by_merchant = {}
    for r in tiered:
        by_merchant.setdefault(r["merchant"], set()).add((r["velocity_flag"], r["merchant_blacklisted"]))
    assert by_merchant == {"Target": {(True, False)}, "Apple": {(True, False)}, "Starbucks": {(True, True)},
                           "Shell": {(False, True)}, "BestBuy": {(False, False)}, "Walmart": {(False, False)}}
    scores = {r["amount"]: r["risk_score"] for r in tiered}
    assert scores[7174] == 81.74 and scores[8358] == 88.58


def test_golden_batch_route_is_high(spark):
    scored = tx.with_risk_score(tx.txn_records(_tiered_batch(spark)), cents=True)
    r = rep.batch_routes(scored).collect()[0]
    assert r["route"] == "high" and r["n"] == 20 and abs(r["mean_score"] - 58.152) < 1e-9


def test_high_risk_history_starts_just_above_the_limit(spark):
    # Made-up records whose scores are 39.99, 40.00 and 40.01, with the ordinary bonus of 5 and that of 10, and one of 95.
    rows = [(n, 1, f"{merchant}-{amount}", amount, merchant) for n, (merchant, amount) in enumerate(
        [("Quay", 3499), ("Quay", 3500), ("Quay", 3501), ("Amazon", 2999), ("Amazon", 3000), ("Amazon", 3001), ("Quay", 9000)])]
    scored = tx.with_high_risk(tx.with_risk_score(tx.txn_records(card_rows(spark, rows))))
    history = hist.upsert_high_risk(None, scored)
    assert sorted(r["transaction_id"] for r in history.collect()) == ["Amazon-3001", "Quay-3501", "Quay-9000"]
    s = hist.history_summary(history).collect()[0]
    assert (s["total_cnt"], s["avg_risk"], s["max_risk"]) == (3, Decimal("58.34"), Decimal("95.00"))
    # Upserting the same records again changes nothing.
    again = hist.upsert_high_risk(history, scored)
    assert sorted(again.collect()) == sorted(history.collect())


def test_history_keeps_older_high_risk_version(spark):
    rows = [(1, 1, "TXN_1", 5000, "Meta"), (2, 2, "TXN_1", 100, "Meta")]  # made-up correction to a low amount
    scored = tx.with_high_risk(tx.with_risk_score(tx.txn_records(card_rows(spark, rows))))
    [r] = hist.upsert_high_risk(None, scored).collect()
    assert r["amount"] == 5000


def test_score_boundaries_and_nulls(spark):
    # Made-up records at the tier and high-risk boundaries, plus dirty merchants and NULLs.
    rows = [(1, 1, "A", 2000, "X"), (2, 1, "B", 2001, "X"), (3, 1, "C", 4500, "X"), (4, 1, "D", 4501, "X"),
            (5, 1, "E", 3500, "X"), (6, 1, "F", 3501, "X"), (7, 1, "G", None, "X"), (8, 1, "H", 100, "amazon"),
            (9, 1, "I", 100, " Apple"), (10, 1, "J", 100, None), (11, 1, "K", -500, "Apple")]
    out = {r["transaction_id"]: r for r in
           tx.with_high_risk(tx.with_risk_tier(tx.with_risk_score(card_rows(spark, rows)))).collect()}
    assert [out[k]["risk_tier"] for k in "ABCD"] == ["LOW", "MEDIUM", "MEDIUM", "HIGH"]
    assert (out["E"]["is_high_risk"], out["F"]["is_high_risk"]) == (False, True)
    assert out["G"]["risk_score"] is None and out["G"]["risk_tier"] is None and out["G"]["is_high_risk"] is False
    assert out["H"]["risk_score"] == 6.0 and out["I"]["risk_score"] == 6.0 and out["J"]["risk_score"] == 6.0
    assert out["K"]["risk_score"] == 5.0


def test_velocity_counts_null_merchants_together_and_dedupes(spark):
    rows = [(1, 7, "A", 1, None), (2, 7, "B", 1, None), (3, 7, "C", 1, None), (4, 7, "D", 1, None),
            (4, 7, "D", 1, None), (5, 8, "E", 1, None), (6, 7, "F", 1, "Shell")]  # made up; seq 4 redelivered
    out = {r["seq"]: r for r in tx.with_velocity(tx.txn_records(card_rows(spark, rows))).collect()}
    assert len(out) == 6
    assert [out[s]["velocity_flag"] for s in (1, 2, 3, 4)] == [True] * 4
    assert out[5]["velocity_flag"] is False and out[6]["merchant_batch_count"] == 1


def test_empty_tier_summary_has_three_rows(spark):
    empty = tx.tiered_records(card_rows(spark, []), cents=True)
    got = sorted((r["risk_tier"], r["total"], r["flagged"], r["avg_risk"]) for r in rep.tier_summary(empty).collect())
    assert got == [("HIGH", 0, 0, None), ("LOW", 0, 0, None), ("MEDIUM", 0, 0, None)]


def test_alert_threshold_small(spark):
    # 20 made-up records with amounts 1..20: 5% allows one alert, so T = 19.
    rows = [(i, 1, f"T{i}", i, "X") for i in range(1, 21)]
    r = rep.alert_threshold(card_rows(spark, rows), 0.05).collect()[0]
    assert (r["threshold"], r["alerts"], r["share"]) == (19, 1, 0.05)
    r0 = rep.alert_threshold(card_rows(spark, rows), 0.0).collect()[0]
    assert (r0["threshold"], r0["alerts"]) == (20, 0)
    neg = [(i, 1, f"T{i}", -i, "X") for i in range(1, 5)]
    rn = rep.alert_threshold(card_rows(spark, neg), 0.0).collect()[0]
    assert (rn["threshold"], rn["alerts"]) == (0, 0)


def test_expected_fraud_total_row(spark):
    rows = [(1, 1, "A", 1, "X"), (2, 1, "B", 1, "X"), (3, 1, "C", 1, None)]  # made up
    got = {(r["merchant"], r["is_total"]): r["txn_count"]
           for r in rep.expected_fraud_by_merchant(card_rows(spark, rows)).collect()}
    assert got == {("X", False): 2, (None, False): 1, (None, True): 3}


def test_no_python_udf_in_flagship_plan(spark):
    plan = tx.tiered_records(_tiered_batch(spark))._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F  # functions module in scope for readers of this test


def test_alert_threshold_equals_a_search_over_all_thresholds(spark):
    for amounts in ([5, 5, 5, 9, 1], [-3, 0, 0, 2], [0, 0], [-1, -2], [70_000, 1, 140_000, 70_000], []):
        for target in (0.0, 0.25, 0.5, 1.0):
            rows = [(i, "b", "m", a) for i, a in enumerate(amounts)]
            frame = spark.createDataFrame(rows, "seq long, batch string, merchant string, amount int")
            over = lambda t: sum(a > t for a in amounts)
            best = min(t for t in [0, *amounts] if t >= 0 and over(t) <= target * len(amounts))
            share = over(best) / len(amounts) if amounts else None
            assert tuple(rep.alert_threshold(frame, target).first()) == (best, over(best), share)


def test_top_merchants_count_records_without_a_merchant_only_in_the_total(spark):
    frame = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, None), (5, "b")], "seq long, merchant string")
    assert {tuple(r) for r in rep.top_merchants(frame, 0.3).collect()} == {("a", 2, 0.4)}
    assert {r["merchant"] for r in rep.top_merchants(frame, 0.0).collect()} == {"a", "b"}
