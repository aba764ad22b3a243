"""Property checks: random small batches against a plain-Python model of the rules, and results
that do not depend on the number of shuffle partitions."""

import os
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskloom.operators import transactions as tx
from riskloom.operators import txn_reports as rep
from riskloom.plans import card_reports as cr
from riskloom.plans import ledger_reports as lr
from tests.helpers import card_rows, sorted_rows

# Merchant values include dirty spellings, padding and NULL (all made up for the test).
MERCHANTS = ["Amazon", "amazon", "Apple", " Apple", "Shell", "Starbucks", "Target", None]


def model_score(amount, merchant):
    if amount is None:
        return None
    return amount / 100 + (10 if merchant in ("Apple", "Amazon") else 5)


def model_tier(score):
    if score is None:
        return None
    return "HIGH" if score > 50 else "MEDIUM" if score > 25 else "LOW"


records = st.lists(st.tuples(st.integers(1, 4), st.one_of(st.none(), st.integers(-2000, 12000)),
                             st.sampled_from(MERCHANTS)), min_size=0, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records)
def test_flagship_matches_model(spark, recs):
    rows = [(i + 1, batch, f"T{i}", amount, merchant) for i, (batch, amount, merchant) in enumerate(recs)]
    got = {r["seq"]: r for r in tx.tiered_records(card_rows(spark, rows), cents=True).collect()}
    counts = {}
    for _, batch, _, _, merchant in rows:
        counts[(batch, merchant)] = counts.get((batch, merchant), 0) + 1
    for seq, batch, _, amount, merchant in rows:
        r = got[seq]
        assert r["risk_score"] == model_score(amount, merchant)
        assert r["risk_tier"] == model_tier(r["risk_score"])
        assert r["velocity_flag"] == (counts[(batch, merchant)] > 3)
        assert r["merchant_blacklisted"] == (merchant in ("Shell", "Starbucks"))
    summary = {r["risk_tier"]: r for r in rep.tier_summary(tx.tiered_records(card_rows(spark, rows), cents=True)).collect()}
    for tier in ("HIGH", "MEDIUM", "LOW"):
        scores = [Decimal(a) / 100 + (10 if m in ("Apple", "Amazon") else 5)
                  for _, _, _, a, m in rows if a is not None and model_tier(model_score(a, m)) == tier]
        expected = (sum(scores) / len(scores)).quantize(Decimal("0.01"), ROUND_HALF_UP) if scores else None
        assert summary[tier]["total"] == len(scores)
        assert summary[tier]["avg_risk"] == expected


def test_results_do_not_depend_on_shuffle_partitions(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    queries = [cr.tier_summary, cr.velocity_flags, cr.latest_transaction_versions, cr.alert_threshold_calibration,
               lr.ledger_high_risk_listing, lr.ledger_surrogate_ids, lr.quality_gate_rules]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results[parts] = [sorted_rows(q(spark, folder).collect()) for q in queries]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results["1"] == results["7"]
