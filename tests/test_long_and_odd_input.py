"""Long CSV fields, text after JSON arrays, session time zones and empty tables; rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from riskloom.functions import csvtext, timefmt
from riskloom.operators import txn_reports
from riskloom.sources import api_json


def test_csv_fields_of_any_length(spark):
    long = "x, " * 40_000
    many = ",".join(['"a""b"'] * 5000)
    rows = spark.createDataFrame([(1, f'1,"{long}",'), (2, many)], "id int, line string").select(
        "id", csvtext.decoded_fields("line").alias("f")).orderBy("id").collect()
    assert rows[0]["f"] == ["1", long, None]
    assert rows[1]["f"] == ['a"b'] * 5000


def test_text_after_a_json_array_is_refused(spark):
    bodies = ['[{"id":1}]', ' [{"id":1}, {"id":2}] ', '[{"id":1}] trailing', '[{"id":1}][{"id":2}]', '[{"id":1}],[{"id":2}]',
              '[{"id":1}]] x', '{"id":1}', "[]", "", None]
    rows = spark.createDataFrame([(at, body) for at, body in enumerate(bodies)], "id int, body string")
    found = api_json.classify_bodies(rows).orderBy("id").select("body_state", "objects").collect()
    assert [tuple(row) for row in found] == [("parsed", 1), ("parsed", 2), ("broken", 0), ("broken", 0), ("broken", 0),
                                             ("broken", 0), ("broken", 0), ("parsed", 0), ("empty", 0), ("empty", 0)]


def test_event_times_do_not_depend_on_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([("2026-03-08 02:30:00",), ("2026-02-30 00:00:00",), ("08/03/2026 02:30",)], "t string")
        found = [row[0] for row in rows.select(timefmt.parse_event_time("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == [dt.datetime(2026, 3, 8, 2, 30), None, None]


def test_an_empty_table_still_has_a_total(spark):
    empty = spark.createDataFrame([], "merchant string")
    assert [tuple(row) for row in txn_reports.expected_fraud_by_merchant(empty).collect()] == [(None, True, 0, 0.0)]
    two = spark.createDataFrame([("A",), ("A",), (None,)], "merchant string")
    found = {tuple(row)[:3] for row in txn_reports.expected_fraud_by_merchant(two).select("merchant", "is_total", "txn_count").collect()}
    assert found == {("A", False, 2), (None, False, 1), (None, True, 3)}
