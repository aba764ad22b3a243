"""Activity-based user risk: post activity plus a behavioural term, to a stored status.

total = min(min(posts / 15, 0.6) + behavioural, 0.99). The status is decided on the unrounded
total (>= 0.8 blocked, >= 0.5 flagged, else approved) and the stored score is the total rounded
half-up to two decimals. Everything is computed in exact integer units of 1/1500 (posts/15 and
two-decimal behavioural scores are both whole multiples of it), so no float rounding can move a
user across a status boundary.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import numeric

# Activity term: posts / POSTS_DIVISOR, capped at ACTIVITY_CAP; total capped at TOTAL_CAP.
POSTS_DIVISOR = 15
ACTIVITY_CAP = "0.6"
TOTAL_CAP = "0.99"
BLOCKED_AT = "0.8"
FLAGGED_AT = "0.5"
# Suspicious-activity rule: risk = min(posts / 20, 0.99), suspicious above 0.5.
SUSPICIOUS_DIVISOR = 20.0
SUSPICIOUS_CAP = 0.99
SUSPICIOUS_ABOVE = 0.5

_UNIT = 100 * POSTS_DIVISOR  # 1500 units per 1.0


def _units(decimal_text: str) -> int:
    from decimal import Decimal
    return int(Decimal(decimal_text) * _UNIT)


def with_activity(users: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join of users to post counts on id; users without posts get 0, orphan posts drop."""
    c = counts.where(F.col("owner_id").isNotNull())
    j = users.join(c, users["id"] == c["owner_id"], "left").drop("owner_id")
    return j.withColumn("activity_count", F.coalesce(F.col("posts"), F.lit(0)).cast("long")).drop("posts")


def suspicious(active: DataFrame) -> DataFrame:
    risk = F.least(F.col("activity_count") / F.lit(SUSPICIOUS_DIVISOR), F.lit(SUSPICIOUS_CAP))
    return active.withColumn("risk_score", risk).where(F.col("risk_score") > SUSPICIOUS_ABOVE).withColumn(
        "reason", F.concat(F.col("activity_count").cast("string"), F.lit(" posts (high activity)")))


def latest_behaviour(signals: DataFrame) -> DataFrame:
    """Per user the behavioural risk of the latest observation with a non-NULL value."""
    s = signals.where(F.col("behavioral_risk").isNotNull())
    return s.groupBy("user_id").agg(F.max_by("behavioral_risk", "observed_at").alias("behavioral_risk"))


def risk_rows(active: DataFrame, behaviour: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The stored user-risk rows from users with activity counts and latest behaviour."""
    b = behaviour.withColumnRenamed("user_id", "_bid")
    j = active.join(b, active["id"] == b["_bid"], "left").drop("_bid")
    b_units = (F.coalesce(F.col("behavioral_risk"), F.lit(0)).cast("decimal(10,2)") * 100).cast("long") * POSTS_DIVISOR
    activity_units = F.least(F.col("activity_count").cast("long") * 100, F.lit(_units(ACTIVITY_CAP)))
    total = F.least(activity_units + b_units, F.lit(_units(TOTAL_CAP)))
    status = (F.when(F.col("_t") >= _units(BLOCKED_AT), F.lit("blocked"))
              .when(F.col("_t") >= _units(FLAGGED_AT), F.lit("flagged"))
              .otherwise(F.lit("approved")))
    ts = F.lit(run_ts).cast("timestamp_ntz")
    return j.withColumn("_t", total).select(
        F.concat(F.lit("API_USER_"), F.col("id").cast("string")).alias("user_id"),
        "username", "email", F.col("activity_count").cast("int").alias("activity_count"),
        numeric.half_up_ratio_2dp(F.col("_t") * 100, F.lit(_UNIT)).cast("decimal(3,2)").alias("risk_score"),
        status.alias("status"), "company", ts.alias("created_at"), ts.alias("updated_at"))


USER_RISK_COLUMNS = ("user_id", "username", "email", "activity_count", "risk_score", "status", "company",
                     "created_at", "updated_at")
KEPT_ON_UPDATE = ("username", "email", "company", "created_at")
REFRESHED_ON_UPDATE = ("activity_count", "risk_score", "status", "updated_at")


def merge_user_risk(target: DataFrame, source: DataFrame, key: str = "user_id") -> DataFrame:
    """Upsert ``source`` into ``target`` on ``key``.

    Matched rows keep the identity columns (and ``id`` when the target has one) and take the
    refreshed risk columns from the source, NULLs included; new keys are inserted; target-only
    rows stay. A presence marker (not ``coalesce``) decides which side a value comes from.
    """
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.withColumn("_in_s", F.lit(True)).alias("s")
    j = t.join(s, F.col(f"t.{key}") == F.col(f"s.{key}"), "full_outer")
    in_t, in_s = F.col("t._in_t").isNotNull(), F.col("s._in_s").isNotNull()
    cols = [F.coalesce(F.col(f"t.{key}"), F.col(f"s.{key}")).alias(key)]
    for c in USER_RISK_COLUMNS:
        if c == key:
            continue
        if c in KEPT_ON_UPDATE:
            cols.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            cols.append(F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    if "id" in target.columns:
        cols.insert(0, F.col("t.id").alias("id"))
    return j.select(*cols)


def assign_missing_ids(table: DataFrame, last_id: int = 0, key: str = "user_id") -> DataFrame:
    """Give rows without an ``id`` dense new ids after ``last_id``, in key order.

    Existing ids are kept. New ids come from the distributed ranking (no single-task window).
    """
    from riskloom.operators.ranking import global_rank
    if "id" not in table.columns:
        table = table.withColumn("id", F.lit(None).cast("long"))
    fresh = global_rank(table.where(F.col("id").isNull()).drop("id"), [F.col(key).asc()], "id", start=last_id)
    return table.where(F.col("id").isNotNull()).unionByName(fresh)


def status_risk_stats(table: DataFrame) -> DataFrame:
    """Per status: users, exact mean (half-up 2 dp), min and max score, ordered by mean desc."""
    g = table.groupBy("status").agg(
        F.count(F.lit(1)).alias("count"),
        numeric.mean_2dp(numeric.decimal_cents("risk_score")).alias("avg_risk"),
        F.min("risk_score").alias("min_risk"), F.max("risk_score").alias("max_risk"))
    # The grouped table has one row per status value, so this window is over a handful of rows.
    w = Window.orderBy(F.col("avg_risk").desc_nulls_last(), F.col("status").asc_nulls_last())
    return g.withColumn("ord", F.row_number().over(w).cast("int")).select(
        "ord", "status", "count", "avg_risk", "min_risk", "max_risk")


def user_totals(table: DataFrame) -> DataFrame:
    return table.agg(F.count(F.lit(1)).alias("total"),
                     numeric.mean_2dp(numeric.decimal_cents("risk_score")).alias("avg_risk"))


def top_risky(table: DataFrame, k: int = 10, above: str = "0.7") -> DataFrame:
    """The ``k`` highest stored scores above ``above``: a bounded top-k (TakeOrderedAndProject)."""
    top = (table.where(F.col("risk_score") > F.lit(above).cast("decimal(3,2)"))
           .orderBy(F.col("risk_score").desc(), F.col("user_id").asc()).limit(k))
    w = Window.orderBy(F.col("risk_score").desc(), F.col("user_id").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "user_id", "username", "email", "risk_score", "status", "activity_count")
