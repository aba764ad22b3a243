"""Payments in time order, worked out by hand. All users, merchants and amounts are made up."""

import datetime as dt
import itertools

import numpy as np
import pytest

from riskloom.functions import timefmt
from riskloom.operators import active_users, merchants, payments, profiles, risk_spread, rule_mining, shifts
from riskloom.sources.schemas import CARD_TXNS


def at(text):
    return dt.datetime.fromisoformat(text)


def cards(spark, rows):
    """From (transaction_id, seq, user_id, merchant, amount, timestamp, landed_at)."""
    return spark.createDataFrame([(tid, 1, seq, amount, merchant, user, text, at(landed)) for tid, seq, user, merchant, amount, text, landed in rows],
                                 CARD_TXNS)


def test_bursts_end_after_more_than_the_gap_and_cross_midnight(spark):
    times = ["23:40:00", "23:50:00", "23:59:59"]  # 600 and 599 seconds apart
    rows = [(f"T{n}", n, "ada", "Quay", 10, f"2026-03-01 {t}", "2026-03-01T23:59:59") for n, t in enumerate(times)]
    rows += [("T3", 3, "ada", None, None, "2026-03-02 00:09:59", "2026-03-02T01:00:00"),  # 600 seconds later
             ("T4", 4, "ada", "Mill", 5, "2026-03-02 00:20:00", "2026-03-02T01:00:00"),   # 601: not in the burst
             ("T5", 5, "ada", "Mill", 5, "02/03/2026 00:10", "2026-03-02T01:00:00"),       # no readable time
             *[(f"B{n}", 10 + n, "bo", "Quay", 1, "2026-03-01 10:00:00", "2026-03-01T10:00:00") for n in range(3)],
             ("T0", 99, "ada", "Pier", 7, "2026-03-01 23:40:00", "2026-03-05T00:00:00")]   # correction of T0
    found = payments.bursts(payments.payments(cards(spark, rows)))
    assert [tuple(r) for r in found.collect()] == [("ada", at("2026-03-01T23:40:00"), at("2026-03-02T00:09:59"), 4, 2, 27)]
    assert payments.bursts(payments.payments(cards(spark, rows)), more_than=2).count() == 2


def test_only_what_was_known_at_the_payment_counts(spark):
    paid = payments.payments(cards(spark, [
        ("A", 1, "ada", "Quay", 1, "2026-03-01 10:00:00", "2026-03-01T10:00:05"),
        ("B", 2, "bo", "Quay", 1, "2026-03-03 12:00:00", "2026-03-03T12:00:05"),   # the very moment of A's report
        ("C", 3, "ada", "Mill", 1, "2026-03-05 10:00:00", "2026-03-05T10:00:05"),  # A has been rejected again
        ("D", 4, "ada", None, 1, None, "2026-03-04T10:00:00"),
        ("E", 5, "cy", "Mill", 1, "2026-03-03 11:59:59", "2026-03-09T10:00:00")]))
    reports = spark.createDataFrame([("A", True, at("2026-03-03T12:00:00")), ("A", False, at("2026-03-03T12:00:00")),
                                     ("A", False, at("2026-03-05T00:00:00")), ("C", True, at("2026-03-08T00:00:00")),
                                     ("unknown", True, at("2026-03-01T00:00:00"))],
                                    "transaction_id string, confirmed boolean, reported_at timestamp_ntz")
    registry = spark.createDataFrame([("Quay", True, None), ("Mill", True, at("2026-03-04T00:00:00"))],
                                     "merchant string, blacklisted boolean, listed_at timestamp_ntz")
    got = {r[0]: tuple(r)[2:] for r in payments.known_at_payment(paid, reports, registry).collect()}
    assert got == {"A": (True, 0, 0), "B": (True, 1, 0), "C": (True, 0, 0), "D": (False, 0, 1), "E": (False, 0, 0)}


def test_names_match_exactly_first_and_then_folded(spark):
    records = spark.createDataFrame([(1, "QUAY "), (1, "QUAY "), (2, "QUAY "), (3, "Quay"), (4, "Quay\t \nBar"), (5, "Quáy"), (6, None)],
                                    "seq long, merchant string")
    registry = spark.createDataFrame([("quay", False), ("Quay", True), ("quay bar", True), (None, True)], "merchant string, blacklisted boolean")
    got = {r[0]: tuple(r)[1:] for r in merchants.matched_names(records, registry).collect()}
    assert got == {"QUAY ": (2, "folded", "Quay", True), "Quay": (1, "exact", "Quay", True),
                   "Quay\t \nBar": (1, "folded", "quay bar", True), "Quáy": (1, "none", None, None)}


def test_profile_versions_start_at_changes_only(spark):
    seen = [(1, "2026-03-01T23:00:00", "ada", None, "Quay"), (1, "2026-03-02T01:00:00", "ada", None, "Quay"),
            (1, "2026-03-02T02:00:00", "ada", "a@example.com", "Quay"), (1, "2026-03-09T00:00:00", "ada", None, "Quay"), (2, "2026-03-01T00:00:00", "bo", "", None)]
    fields = spark.createDataFrame([(i, (at(t), 1, 0), *values) for i, t, *values in seen],
                                   "id long, order_key struct<fetched_at:timestamp_ntz,response_id:long,position:int>, username string, email string, company string")
    got = sorted((r["id"], r["version"], r["email"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day)
                 for r in profiles.profile_versions(fields).collect())
    assert got == [(1, 1, None, 1, 2), (1, 2, "a@example.com", 2, 9), (1, 3, None, 9, None), (2, 1, "", 1, None)]


def test_shifted_days_are_reported_and_equal_ones_are_not(spark):
    values = {1: range(0, 1000), 2: range(0, 1000), 3: range(300, 1300), 20: range(5)}
    rows = [(day * 10_000 + n, at(f"2026-03-{day:02}T05:00:00"), value, None) for day, each in values.items() for n, value in enumerate(each)]
    ledger = spark.createDataFrame(rows + rows[:50], "seq long, created_at timestamp_ntz, amount int, risk_score double")
    got = {(r["delivery"].day, r["measure"]): tuple(r)[2:] for r in shifts.distribution_shifts(shifts.value_counts(ledger)).collect()}
    assert got[2, "amount"] == (1000, 1000, 0.0, False)
    assert got[3, "amount"] == (1000, 2000, pytest.approx(0.3), True)
    assert got[1, "amount"] == (1000, 0, None, None) and got[20, "amount"] == (5, 0, None, None)
    assert got[3, "risk_score"] == (0, 0, None, None) and len(got) == 8


def test_any_period_is_answered_from_daily_sketches(spark):
    days = {1: range(0, 4000), 2: range(2000, 6000), 9: range(100)}
    rows = [(f"T{day}-{n}", n, f"user {n}", "Quay", 1, f"2026-03-{day:02} 10:00:00", "2026-03-30T00:00:00") for day, users in days.items() for n in users]
    sketches = active_users.daily_sketches(cards(spark, rows))
    got = {(r[0].day, r[1]): r[2] for r in active_users.active_users(sketches).collect()}
    for (day, length), users in got.items():
        exact = len(set().union(*(days.get(each, ()) for each in range(day - length + 1, day + 1))))
        assert abs(users - exact) <= max(1, 0.02 * exact)
    assert len(got) == 9
    assert abs(active_users.users_between(sketches, "2026-03-02", "2026-03-10").first()[0] - 4100) <= 82


def test_spread_scores_solve_the_equations(spark):
    rng = np.random.default_rng(1)
    rows = [(f"u{rng.integers(20)}", f"m{min(rng.integers(12), 6)}", bool(rng.random() < 0.1)) for _ in range(150)]
    rows += [("u1", "u1", True), ("apart", "shop", False), ("apart", None, True)]
    got = {(r["kind"], r["name"]): r["score"] for r in risk_spread.spread_risk(
        spark.createDataFrame(rows, "user_id string, merchant string, confirmed boolean")).collect()}
    for (kind, name), score in got.items():
        met = [(("merchant", m) if kind == "user" else ("user", u), fraud) for u, m, fraud in rows if m and name == (u if kind == "user" else m)]
        expected = 0.5 * np.mean([fraud for _, fraud in met]) + 0.5 * np.mean([got[other] for other, _ in met])
        assert score == pytest.approx(expected, rel=1e-4)
    assert got["user", "apart"] == got["merchant", "shop"] == 0


def test_spread_rounds_keep_only_the_merchants_scores(spark, monkeypatch):
    names, write = [], risk_spread._written
    monkeypatch.setattr(risk_spread, "_written", lambda df, name: names.append(name) or write(df, name))
    rows = [(f"u{n}", f"m{n // 2}", n == 0) for n in range(4)] + [("u1", "m1", False)]
    risk_spread.spread_risk(spark.createDataFrame(rows, "user_id string, merchant string, confirmed boolean"))
    assert names.count("risk-users") == 1 < names.count("risk-merchants")


def test_mined_rules_equal_a_search_over_all_sets_of_facts(spark):
    rng = np.random.default_rng(2)
    columns = ["route", "merchant", "category", "blacklisted", "velocity", "weekday", "confirmed", "later"]
    rows = []
    for _ in range(300):
        merchant = rng.choice(["Quay", "Mill", ""]).item() or None
        velocity = bool(rng.random() < 0.3)
        fraud = bool(rng.random() < 0.2 + 0.4 * velocity + 0.3 * (merchant == "Mill"))
        rows.append(("manual_review", merchant, "food", merchant == "Mill", velocity, rng.choice(["Monday", "Friday"]).item(), fraud, bool(rng.random() < 0.4)))
    frame = spark.createDataFrame(rows, "route string, merchant string, category string, blacklisted boolean, velocity boolean, weekday string, confirmed boolean, later boolean")

    def facts(row):
        return [(name, str(value).lower() if isinstance(value, bool) else value) for name, value in zip(columns[:6], row) if value is not None]

    def figures(rule, later):
        hit = [row[6] for row in rows if row[7] == later and set(rule) <= set(facts(row))]
        return len(hit), sum(hit)

    rules = {subset for row in rows for size in range(1, 7) for subset in itertools.combinations(facts(row), size)}
    train, all_later = [row for row in rows if not row[7]], sum(row[6] for row in rows if row[7])
    expected = {}
    for rule in rules:
        matched, hits = figures(rule, False)
        parts = [figures(part, False) for size in range(len(rule)) for part in itertools.combinations(rule, size)]
        if matched >= len(train) / 50 and all(hits * n > frauds * matched for n, frauds in parts):
            later, later_hits = figures(rule, True)
            expected[" AND ".join(f"{name}={value}" for name, value in rule)] = (
                matched, hits / matched, later, later_hits / later if later else None, later_hits / all_later)
    found = rule_mining.mined_rules(frame).cache()
    assert {r["rule"]: tuple(r)[1:6] for r in found.collect()} == expected and expected
    rule = next(iter(expected))
    assert rule_mining.matching_rules(frame, found).where(found["rule"] == rule).count() == expected[rule][0] + expected[rule][2]


def test_time_differences_ignore_the_sessions_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # clocks go forward at 02:00 on that day
        row = spark.sql("select timestamp_ntz'2026-03-08 01:30:00.25' a, timestamp_ntz'2026-03-08 04:30:00' b, timestamp_ntz'1969-12-31 23:59:59.5' c")
        got = row.select(timefmt.seconds_between("a", "b"), timefmt.seconds_between("b", "a"), timefmt.epoch_micros("c")).first()
        assert tuple(got) == (10799, -10800, -500_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
