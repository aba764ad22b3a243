"""Queries over the users/posts API responses and behavioural signals, and the user risk table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators import profiles
from riskloom.operators import user_risk as ur
from riskloom.sources import api_json as aj
from riskloom.sources.tables import read_table

DEFAULT_RUN_TS = dt.datetime(2026, 4, 1, 0, 0, 0)
# Default cut-off between the first and second run of the incremental merge.
DEFAULT_MERGE_CUTOFF = dt.datetime(2026, 2, 15, 0, 0, 0)
DEFAULT_SECOND_RUN_TS = dt.datetime(2026, 4, 2, 0, 0, 0)


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_responses")


def _objects(spark: SparkSession, folder: str) -> DataFrame:
    return aj.api_objects(_responses(spark, folder))


def api_json_records(spark: SparkSession, folder: str) -> DataFrame:
    return aj.object_records(_objects(spark, folder))


def api_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return aj.quarantined(_responses(spark, folder))


def api_response_health(spark: SparkSession, folder: str) -> DataFrame:
    return aj.response_health(_responses(spark, folder))


def post_activity_counts(spark: SparkSession, folder: str) -> DataFrame:
    return aj.post_counts(aj.api_objects(_responses(spark, folder), "/posts"))


def _users_with_activity(responses: DataFrame) -> DataFrame:
    users = aj.earliest_users(aj.user_fields(aj.api_objects(responses, "/users")))
    return ur.with_activity(users, aj.post_counts(aj.api_objects(responses, "/posts")))


def user_activity_join(spark: SparkSession, folder: str) -> DataFrame:
    return _users_with_activity(_responses(spark, folder)).select("id", "activity_count")


def suspicious_users(spark: SparkSession, folder: str) -> DataFrame:
    return ur.suspicious(_users_with_activity(_responses(spark, folder))).select("id", "name", "risk_score", "reason")


def first_n_users(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` distinct users in payload order (a bounded top-n, then numbered)."""
    users = aj.earliest_users(aj.user_fields(aj.api_objects(_responses(spark, folder), "/users")))
    top = users.orderBy("order_key").limit(n)
    w = Window.orderBy("order_key")
    return top.withColumn("ord", F.row_number().over(w).cast("int")).select("ord", "id", "name")


def user_company_fields(spark: SparkSession, folder: str) -> DataFrame:
    users = aj.earliest_users(aj.user_fields(aj.api_objects(_responses(spark, folder), "/users")))
    return users.select("id", "company_state", "company", "username", "email")


def activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    responses = _responses(spark, folder)
    active = _users_with_activity(responses)
    users = active.agg(F.count(F.lit(1)).alias("total_users"))
    posts = aj.distinct_posts(aj.api_objects(responses, "/posts")).agg(F.count(F.lit(1)).alias("total_posts"))
    susp = ur.suspicious(active).agg(F.count(F.lit(1)).alias("suspicious_users"))
    return users.crossJoin(posts).crossJoin(susp)


def user_risk_table(responses: DataFrame, signals: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The user risk rows computed from raw responses and signals."""
    active = _users_with_activity(responses)
    return ur.risk_rows(active, ur.latest_behaviour(signals), run_ts)


def user_risk(spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    return user_risk_table(_responses(spark, folder), read_table(spark, folder, "user_signals"), run_ts)


def user_risk_status_report(spark: SparkSession, folder: str) -> DataFrame:
    return ur.status_risk_stats(user_risk(spark, folder))


def user_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ur.user_totals(user_risk(spark, folder))


def top_risky_users(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return ur.top_risky(user_risk(spark, folder), k)


def user_risk_incremental_merge(spark: SparkSession, folder: str,
                                cutoff: dt.datetime = DEFAULT_MERGE_CUTOFF,
                                run_ts1: dt.datetime = DEFAULT_RUN_TS,
                                run_ts2: dt.datetime = DEFAULT_SECOND_RUN_TS) -> DataFrame:
    """Run 1 over rows up to ``cutoff``, run 2 over everything, run 2 merged into run 1."""
    responses = _responses(spark, folder)
    signals = read_table(spark, folder, "user_signals")
    c = F.lit(cutoff).cast("timestamp_ntz")
    first = user_risk_table(responses.where(F.col("fetched_at") <= c),
                            signals.where(F.col("observed_at") <= c), run_ts1)
    second = user_risk_table(responses, signals, run_ts2)
    return ur.merge_user_risk(first, second).select(*ur.USER_RISK_COLUMNS)


def user_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every dated version of each API user's username, email and company."""
    return profiles.profile_versions(aj.user_fields(aj.api_objects(_responses(spark, folder), "/users")))
