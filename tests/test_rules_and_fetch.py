"""Custom rules, check combination, endpoint fetching with a fake transport, formatting."""

import pytest
from pyspark.sql import functions as F

from riskloom.functions import reportfmt
from riskloom.operators import rules
from riskloom.sources import api_json
from riskloom.sources.rest_fetch import fetch_endpoints
from riskloom.sources.schemas import LEDGER_ROWS
from riskloom.sources.tables import ensure_table


def test_named_rules_and_double_counting(spark):
    df = spark.createDataFrame([(1, 6000, "Shell"), (2, 10, "Shell"), (3, 7000, "Target")], "seq long, amount int, merchant string")
    flagged = rules.apply_rules(df, {"big": F.col("amount") > 5000, "listed": F.col("merchant") == "Shell"})
    r = rules.count_flags(flagged, ["big", "listed"]).collect()[0]
    assert (r["big_count"], r["listed_count"], r["total_flagged"]) == (2, 2, 4)


def test_combine_checks_last_wins_and_missing_raises(spark):
    vel = spark.createDataFrame([("A", True), ("B", False)], "transaction_id string, velocity_flag boolean")
    mer = spark.createDataFrame([("A", 1, False), ("B", 1, True), ("B", 2, False)],
                                "transaction_id string, seq long, merchant_blacklisted boolean")
    got = {r["transaction_id"]: r["final_fraud_flag"] for r in rules.combine_checks(vel, mer).collect()}
    assert got == {"A": True, "B": False}
    with pytest.raises(Exception):
        rules.combine_checks(vel, mer.where("transaction_id = 'A'")).collect()


def test_outcome_rollup(spark):
    res = rules.union_results(
        spark.createDataFrame([("A", "velocity", True)], "transaction_id string, check string, passed boolean"),
        None,
        spark.createDataFrame([("A", "amount", False), ("B", "amount", True)], "transaction_id string, check string, passed boolean"))
    got = {r["transaction_id"]: tuple(r)[1:] for r in rules.outcome_rollup(res).collect()}
    assert got == {"A": (1, True, True), "B": (1, True, False)}


def test_fetch_with_fake_transport(spark):
    pages = {"/users": (200, '[{"id": 1, "name": "A"}]'), "/posts": (503, '{"error": "down"}')}  # made-up API

    def transport(base, endpoint):
        if endpoint not in pages:
            raise ConnectionError(endpoint)
        return pages[endpoint]

    eps = spark.createDataFrame([(1, "/users"), (2, "/posts"), (3, "/gone")], "response_id long, endpoint string")
    got = fetch_endpoints(eps, "http://api.invalid", transport, partitions=2)
    statuses = {r["endpoint"]: r["status_code"] for r in got.collect()}
    assert statuses == {"/users": 200, "/posts": 503, "/gone": 599}
    assert api_json.object_records(api_json.api_objects(got)).count() == 1


def test_formatting(spark):
    df = spark.createDataFrame([(7, 1234.5, 12.345, "ab")], "n int, x double, p double, t string")
    r = df.select(reportfmt.prefixed_id("TXN_", "n"), reportfmt.prefixed_id("TXN_", F.lit(1000)),
                  reportfmt.money("x"), reportfmt.percent("p"), reportfmt.padded("t", 4),
                  reportfmt.from_json_record(reportfmt.to_json_record("n", "t"), "n int, t string")).collect()[0]
    assert tuple(r)[:5] == ("TXN_007", "TXN_1000", "1,234.50", "12.3%", "ab  ")
    assert (r[5]["n"], r[5]["t"]) == (7, "ab")


def test_ensure_table(spark, out_dir):
    t = ensure_table(spark, f"{out_dir}/ledger", LEDGER_ROWS)
    assert t.count() == 0 and t.schema == LEDGER_ROWS
    assert ensure_table(spark, f"{out_dir}/ledger", LEDGER_ROWS).count() == 0
