"""Reports over card transactions, with results worked out by hand from a small batch made up for these tests."""

import datetime as dt

import pytest

from riskloom.plans import card_reports, fraud_reports
from riskloom.sources.schemas import TABLES

LANDED = dt.datetime(2026, 1, 5, 10)
NEXT_DAY = LANDED + dt.timedelta(days=1)
LONG_ID = "x" * 51
SHELL_CORRECTED = ("b1", 2, 6, 3501, "Shell", "u3", "2026-01-06 00:00:01", NEXT_DAY)

CARDS = [
    # Four records of one merchant in one batch trip the velocity rule. Scores: 55, 55.01, 6, none.
    ("a1", 1, 1, 5000, "Cafe", "u1", "2026-01-05 09:00:00", LANDED),
    ("a2", 1, 2, 5001, "Cafe", "u1", "2026-01-05 09:30:00", LANDED),
    ("a3", 1, 3, 100, "Cafe", "u2", "not a time", LANDED),
    ("a4", 1, 4, None, "Cafe", "u2", None, LANDED),
    # Scores: 40, 40.01 (delivered twice), 100, 5.1, 5.2.
    ("b1", 2, 5, 3500, "Shell", "u1", "2026-01-06 00:00:00", NEXT_DAY),
    SHELL_CORRECTED,
    SHELL_CORRECTED,
    ("b2", 2, 7, 9000, "Apple", None, "2026-01-05 23:59:59", NEXT_DAY),
    ("b3", 2, 8, 10, "Cafe", "u1", "2026-01-06 08:00:00", NEXT_DAY),
    (LONG_ID, 2, 9, 20, None, "u3", "2026-01-06 07:00", NEXT_DAY),
]
REGISTRY = [("Cafe", "food", False, LANDED), ("Shell", "fuel", False, LANDED), ("Shell", "fuel", True, LANDED),
            ("apple", "shop", True, LANDED)]
REPORTS = [("a1", True, "stolen", LANDED), ("a1", False, "cleared", NEXT_DAY), ("b1", False, "a", LANDED),
           ("b1", True, "c", LANDED), ("b1", True, "b", LANDED), ("b2", True, "stolen", LANDED), ("gone", True, "stolen", LANDED)]


def after(start, seconds):
    return start + dt.timedelta(seconds=seconds)


PARTNER = [("r1", 1, 10, 2, after(LANDED, 60)), ("r2", 1, 11, 3, after(LANDED, 120)), ("r3", 1, 99, 99, after(LANDED, 121)),
           ("r4", 2, 5, 1, after(NEXT_DAY, 300)), ("r5", 7, 1, 1, LANDED)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("cards"))
    for name, rows in {"card_txns": CARDS, "merchant_registry": REGISTRY, "fraud_reports": REPORTS, "partner_reports": PARTNER}.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{path}/{name}.parquet")
    return path


def rows_of(df):
    """Rows as tuples, in order; NULLs come first."""
    return sorted(map(tuple, df.collect()), key=lambda row: [(value is not None, value) for value in row])


def test_counts_of_checks(spark, folder):
    assert rows_of(card_reports.consolidated_check_counts(spark, folder)) == [(4, 2, 6, 3)]


def test_checks_passed_by_each_record(spark, folder):
    passed = {1: 2, 2: 1, 3: 2, 4: 2, 5: 2, 6: 2, 7: 2, 8: 3, 9: 3}
    assert rows_of(card_reports.check_outcome_rollup(spark, folder)) == [(seq, n, True, n < 3) for seq, n in passed.items()]


def test_one_row_for_each_check_that_flags(spark, folder):
    assert rows_of(card_reports.check_results_long(spark, folder)) == [
        (1, "velocity"), (2, "amount"), (2, "velocity"), (3, "velocity"), (4, "velocity"), (5, "blacklist"), (6, "blacklist"),
        (7, "amount")]


def test_headline_figures(spark, folder):
    [row] = card_reports.cross_source_kpis(spark, folder).collect()
    assert (row["total_transactions"], row["flagged"], row["active_users"], row["transactions_per_user"]) == (9, 6, 3, 3.0)
    assert row["fraud_rate"] == pytest.approx(200 / 3)


def test_merchants_that_trip_the_velocity_rule(spark, folder):
    assert rows_of(card_reports.merchant_velocity_hotspots(spark, folder)) == [
        (None, 1, 1, 0, 0.0), ("Apple", 1, 1, 0, 0.0), ("Cafe", 5, 2, 1, 0.8), ("Shell", 2, 1, 0, 0.0)]


def test_profile_of_each_user(spark, folder):
    late, corrected = dt.datetime(2026, 1, 5, 23, 59, 59), dt.datetime(2026, 1, 6, 0, 0, 1)
    assert rows_of(card_reports.user_transaction_profile(spark, folder)) == [
        (None, 1, 9000, 1, 0, late, late),
        ("u1", 4, 13511, 2, 3, dt.datetime(2026, 1, 5, 9), dt.datetime(2026, 1, 6, 8)),
        ("u2", 2, 100, 0, 2, None, None),
        ("u3", 2, 3521, 1, 1, corrected, corrected)]


def test_delay_between_event_and_landing(spark, folder):
    times = card_reports.event_time_parse(spark, folder).select("seq", "hour", "delay_seconds")
    assert rows_of(times) == [(1, 9, 3600), (2, 9, 1800), (3, None, None), (4, None, None), (5, 0, 36000), (6, 0, 35999),
                              (7, 23, 36001), (8, 8, 7200), (9, None, None)]


def test_broken_constraints(spark, folder):
    assert dict(rows_of(card_reports.txn_constraint_violations(spark, folder))) == {
        "transaction_id_unique": 1, "transaction_id_length": 1, "merchant_length": 0, "timestamp_length": 0,
        "timestamp_format": 2, "amount_not_null": 1}


def test_redeliveries_and_corrections(spark, folder):
    delivered = {row["seq"]: tuple(row) for row in card_reports.dedupe_redeliveries(spark, folder).collect()}
    assert delivered == {row[2]: (*row, 2 if row[2] == 6 else 1) for row in CARDS}
    latest = {row["transaction_id"]: (row["seq"], row["amount"], row["user_id"], row["versions"])
              for row in card_reports.latest_transaction_versions(spark, folder).collect()}
    assert latest == {"a1": (1, 5000, "u1", 1), "a2": (2, 5001, "u1", 1), "a3": (3, 100, "u2", 1), "a4": (4, None, "u2", 1),
                      "b1": (6, 3501, "u3", 2), "b2": (7, 9000, None, 1), "b3": (8, 10, "u1", 1), LONG_ID: (9, 20, "u3", 1)}


def test_registry_decides_by_exact_name(spark, folder):
    found = card_reports.registry_blacklist_flags(spark, folder).select("merchant", "in_registry", "merchant_blacklisted").distinct()
    assert rows_of(found) == [(None, False, False), ("Apple", False, False), ("Cafe", True, False), ("Shell", True, True)]


def test_amounts_over_the_threshold(spark, folder):
    flags = {row["seq"]: row["is_fraud"] for row in card_reports.amount_threshold_flags(spark, folder).collect()}
    assert flags == {1: False, 2: True, 3: False, 4: None, 5: False, 6: False, 7: True, 8: False, 9: False}
    assert rows_of(card_reports.fraud_alerts(spark, folder, "desk@example.com")) == [
        (2, "a2", 5001, "desk@example.com", "Fraud alert: transaction a2 amount 5001"),
        (7, "b2", 9000, "desk@example.com", "Fraud alert: transaction b2 amount 9000")]


def test_partner_figures_count_until_the_cut_off(spark, folder):
    assert rows_of(fraud_reports.partner_fallback_report(spark, folder)) == [(1, "external", 11, 3), (2, "internal", 5, 1)]
    assert sorted(row["report_id"] for row in fraud_reports.late_partner_reports(spark, folder).collect()) == ["r3", "r4"]
    assert rows_of(fraud_reports.batch_reconciliation(spark, folder)) == [
        ("r1", 1, 4, 2, 10, 2, 6, 0, False), ("r2", 1, 4, 2, 11, 3, 7, 1, False), ("r3", 1, 4, 2, 99, 99, 95, 97, True),
        ("r4", 2, 5, 1, 5, 1, 0, 0, True)]


def test_latest_report_of_each_transaction(spark, folder):
    assert rows_of(fraud_reports.fraud_report_latest(spark, folder)) == [
        ("a1", False, "cleared", NEXT_DAY, 2), ("b1", True, "b", LANDED, 3), ("b2", True, "stolen", LANDED, 1),
        ("gone", True, "stolen", LANDED, 1)]


def test_precision_of_the_rules(spark, folder):
    # Reported and known: a1 (cleared), b1 and b2 (confirmed).
    assert rows_of(fraud_reports.fraud_rule_precision(spark, folder)) == [
        ("amount_over_5000", 1, 1, 1.0, 0.5), ("blacklist", 1, 1, 1.0, 0.5), ("final", 2, 1, 0.5, 0.5),
        ("high_tier", 2, 1, 0.5, 0.5), ("velocity", 1, 0, 0.0, 0.0)]


def test_scorecard_of_each_merchant(spark, folder):
    found = {row["merchant"]: row for row in fraud_reports.merchant_fraud_scorecard(spark, folder).collect()}
    assert {name: (row["records"], row["amount_sum"], row["velocity_records"], row["registry_blacklisted"], row["reported"],
                   row["confirmed"]) for name, row in found.items()} == {
        "Cafe": (5, 10111, 4, False, 1, 0), "Shell": (2, 7001, 0, True, 1, 1), "Apple": (1, 9000, 0, None, 1, 1),
        None: (1, 20, 0, None, 0, 0)}
    scores = {"Cafe": 30.2775, "Shell": 40.005, "Apple": 100.0, None: 5.2}
    assert {name: row["avg_score"] for name, row in found.items()} == pytest.approx(scores)
