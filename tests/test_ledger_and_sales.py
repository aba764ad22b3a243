"""Quality rules, keyed loads, routing, ranking and sales cleaning on small made-up tables."""

import datetime as dt
from decimal import Decimal
from riskloom.operators import quality as q
from riskloom.operators import sales as sl
from riskloom.sources.schemas import LEDGER_ROWS, SALES_ROWS

RUN_TS = dt.datetime(2026, 4, 1)
T = dt.datetime(2026, 1, 2)

# Made up for the tests: two NULL users, a NULL amount, two negative amounts, a score above 1 and an unknown status.
GOOD_ROWS = [("P-10", "ann", "12.40", "0.00", "approved"), ("P-11", "bob", "0.00", "1.00", "blocked"),
             ("P-12", "ann", "910.05", "0.33", "flagged")]
BAD_ROWS = [("Q-1", None, "44.00", "0.21", "approved"), ("Q-2", None, "-3.10", "0.52", "approved"),
            ("Q-3", "cyd", None, "0.11", "blocked"), ("Q-4", "dee", "-0.01", "1.01", "flagged"),
            ("Q-5", "eli", "70.00", "0.80", "lost")]


def ledger(spark, rows):
    data = [(tid, i + 1, uid, Decimal(a) if a is not None else None, "MERCH1",
             Decimal(s) if s is not None else None, st, T) for i, (tid, uid, a, s, st) in enumerate(rows)]
    return spark.createDataFrame(data, LEDGER_ROWS)


def test_quality_rules_count_each_fault(spark):
    counts = q.rule_counts(ledger(spark, GOOD_ROWS + BAD_ROWS))
    v = q.gate_verdict(counts).collect()[0]
    assert (v["verdict"], v["failed_rules"]) == ("quality_failed", 5)
    issues = [r["message"] for r in q.issue_list(counts).orderBy("issue_no").collect()]
    assert sorted(issues) == sorted([
        "Found 2 transactions with NULL user_id", "Found 1 transactions with NULL amount",
        "Found 2 transactions with negative amounts", "Found 1 transactions with risk_score outside 0-1 range",
        "Found 1 transactions with invalid status"])
    comp = q.check_result(counts, "completeness").collect()[0]
    assert comp["passed"] is False and len(comp["issues"]) == 2
    uniq = q.check_result(counts, "uniqueness").collect()[0]
    assert uniq["passed"] is True and uniq["issues"] == []


def test_quality_clean_rows_pass_and_null_status_is_valid(spark):
    counts = q.rule_counts(ledger(spark, GOOD_ROWS + [("P-13", "fay", "0.00", "1.00", None)]))
    v = q.gate_verdict(counts).collect()[0]
    assert (v["verdict"], v["failed_rules"]) == ("quality_passed", 0)
    assert q.issue_list(counts).count() == 0


def test_quality_statuses_are_exact(spark):
    rows = [("A", "U", "1.00", "0.10", "Approved"), ("B", "U", "1.00", "0.10", " flagged"),
            ("C", "U", "1.00", "0.10", "pending")]
    r = q.rules_long(q.rule_counts(ledger(spark, rows))).where("rule_no = 6").collect()[0]
    assert r["violations"] == 3 and r["message"] == "Found 3 transactions with invalid status"


def test_sales_lines_are_cleaned_and_totalled(spark):
    # Made up: a NULL amount, an empty and a NULL product are rejected; a repeated line counts once.
    rows = [(1, "Lamp", 35, 4), (2, "Chair", None, 2), (3, "", 9, 9), (4, None, 5, 1), (5, "  ", 0, 4),
            (6, "Ship", 3_000_000, 3_000), (6, "Ship", 3_000_000, 3_000)]
    lines = sl.with_clean_reason(sl.sales_lines(spark.createDataFrame(rows, SALES_ROWS)))
    reasons = {r["line_id"]: r["reason"] for r in lines.collect()}
    assert reasons == {1: None, 2: "null_amount", 3: "empty_product", 4: "null_product", 5: None, 6: None}
    t = sl.revenue_totals(lines).collect()[0]
    assert (t["clean_rows"], t["rejected_rows"], t["total_revenue"]) == (3, 3, 140 + 9_000_000_000)
