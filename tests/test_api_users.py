"""API body parsing, activity, suspicious users and user risk on made-up responses."""

import datetime as dt
from decimal import Decimal

from riskloom.operators import user_risk as ur
from riskloom.plans import user_risk as urp
from riskloom.sources import api_json as aj
from riskloom.sources.schemas import API_RESPONSES, USER_SIGNALS

T = dt.datetime(2026, 1, 3)
RUN_TS = dt.datetime(2026, 4, 1)

# Made-up API payloads: a user without company, one with a null company, a unicode escape,
# a truncated body, an error page and an empty body.
USERS_BODY = ('[{"id": 1, "name": "J\\u00f6rg", "username": "jorg", "email": "j@example.com", '
              '"company": {"name": "Acme"}}, {"id": 2, "name": "Bo", "company": null}, '
              '{"id": 3, "name": "Cy", "username": null, "email": "c@example.com", "company": {"bs": "x"}}]')
USERS_LATER = '[{"id": 1, "name": "Changed", "username": "other", "email": "o@example.com", "company": {"name": "New"}}]'


def posts_body(owner_counts):
    objs, pid = [], 0
    for owner, n in owner_counts:
        for _ in range(n):
            pid += 1
            objs.append(f'{{"userId": {owner}, "id": {pid}, "title": "t", "body": "b"}}' if owner is not None
                        else f'{{"id": {pid}, "title": "t"}}')
    return "[" + ", ".join(objs) + "]"


def responses(spark, posts):
    rows = [(1, "/users", 200, T, USERS_BODY), (2, "/posts", 200, T + dt.timedelta(hours=1), posts),
            (3, "/posts", 200, T + dt.timedelta(hours=2), posts),  # the same page fetched twice
            (4, "/users", 200, T + dt.timedelta(days=1), USERS_LATER),
            (5, "/users", 200, T, '[{"id": 9, "name": "Cut'), (6, "/users", 503, T, '{"error": "unavailable"}'),
            (7, "/posts", 200, T, ""), (8, "/posts", 200, T, None)]
    return spark.createDataFrame(rows, API_RESPONSES)


def test_health_and_quarantine(spark):
    r = responses(spark, posts_body([(1, 2)]))
    health = {(x["endpoint"], x["status_code"]): (x["responses"], x["empty"], x["parsed"], x["broken"], x["objects"])
              for x in aj.response_health(r).collect()}
    assert health[("/users", 200)] == (3, 0, 2, 1, 4)
    assert health[("/users", 503)] == (1, 0, 0, 1, 0)
    assert health[("/posts", 200)] == (4, 2, 2, 0, 4)
    assert [x["response_id"] for x in aj.quarantined(r).collect()] == [5]


def test_company_fields_and_defaults(spark):
    users = aj.earliest_users(aj.user_fields(aj.api_objects(responses(spark, "[]"), "/users")))
    got = {u["id"]: (u["name"], u["company_state"], u["company"], u["username"], u["email"]) for u in users.collect()}
    assert got == {1: ("Jörg", "present", "Acme", "jorg", "j@example.com"),
                   2: ("Bo", "null", None, "unknown", "unknown"),
                   3: ("Cy", "present", "Unknown", None, "c@example.com")}


def test_activity_counts_distinct_posts(spark):
    r = responses(spark, posts_body([(1, 11), (2, 10), (None, 2), (77, 1)]))
    counts = {x["owner_id"]: x["posts"] for x in aj.post_counts(aj.api_objects(r, "/posts")).collect()}
    assert counts == {1: 11, 2: 10, None: 2, 77: 1}
    active = urp._users_with_activity(r)
    assert {x["id"]: x["activity_count"] for x in active.collect()} == {1: 11, 2: 10, 3: 0}
    sus = {x["id"]: (x["risk_score"], x["reason"]) for x in ur.suspicious(active).collect()}
    assert sus == {1: (0.55, "11 posts (high activity)")}


def test_user_risk_status_boundaries(spark):
    # Made-up activity/behaviour pairs giving totals 0.49, 0.5, 0.797 and 0.8.
    active = spark.createDataFrame(
        [(1, "a", "a@x", "C", 0), (2, "b", "b@x", "C", 0), (3, "c", "c@x", "C", 4), (4, "d", "d@x", "C", 9),
         (5, "e", "e@x", None, 9)], "id bigint, username string, email string, company string, activity_count long")
    sig = spark.createDataFrame([(1, Decimal("0.49"), T), (2, Decimal("0.50"), T), (3, Decimal("0.53"), T),
                                 (4, Decimal("0.20"), T), (5, Decimal("0.40"), T), (5, None, T + dt.timedelta(1))],
                                USER_SIGNALS)
    rows = {r["user_id"]: (r["risk_score"], r["status"]) for r in
            ur.risk_rows(active, ur.latest_behaviour(sig), RUN_TS).collect()}
    assert rows == {"API_USER_1": (Decimal("0.49"), "approved"), "API_USER_2": (Decimal("0.50"), "flagged"),
                    "API_USER_3": (Decimal("0.80"), "flagged"), "API_USER_4": (Decimal("0.80"), "blocked"),
                    "API_USER_5": (Decimal("0.99"), "blocked")}


def test_merge_user_risk_keeps_identity(spark):
    cols = "user_id string, username string, email string, activity_count int, risk_score decimal(3,2), " \
           "status string, company string, created_at timestamp_ntz, updated_at timestamp_ntz"
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    first = spark.createDataFrame([("U1", "old", "o@x", 1, Decimal("0.10"), "approved", "Co", t1, t1),
                                   ("U2", "keep", "k@x", 2, Decimal("0.20"), "approved", "Co", t1, t1)], cols)
    second = spark.createDataFrame([("U1", "new", "n@x", 9, Decimal("0.60"), "flagged", None, t2, t2),
                                    ("U3", "ins", "i@x", 0, Decimal("0.00"), "approved", "X", t2, t2)], cols)
    merged = ur.merge_user_risk(first, second)
    got = {r["user_id"]: tuple(r) for r in merged.collect()}
    assert got["U1"] == ("U1", "old", "o@x", 9, Decimal("0.60"), "flagged", "Co", t1, t2)
    assert got["U2"][1] == "keep" and got["U3"][1] == "ins"
    assert sorted(ur.merge_user_risk(merged, second).collect()) == sorted(merged.collect())
