"""Keep the user risk table current as API responses and behaviour signals land.

Responses and signals arrive as two landing folders read as one unioned stream. Stored tables keep
what the risk depends on: each user's first profile, the distinct posts of each owner, and each
user's latest signal. A micro-batch merges its facts into them, recomputes the risk of the users it
names, and merges that into the risk table: existing users keep username, email, company and
created_at; risk columns are refreshed and ``updated_at`` moves only when they change. All merges
rewrite only the buckets of these users, and give the same tables if a micro-batch is repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import user_risk as ur
from riskloom.sources import api_json as aj
from riskloom.sources.schemas import API_RESPONSES, USER_SIGNALS
from riskloom.sources.stored_tables import KeyedTable
from riskloom.streaming import common


def _users_stream(spark: SparkSession, responses_landing: str, signals_landing: str) -> DataFrame:
    r = common.landing_stream(spark, responses_landing, API_RESPONSES).withColumn("kind", F.lit("response"))
    s = (common.landing_stream(spark, signals_landing, USER_SIGNALS)
         .withColumnRenamed("user_id", "signal_user_id").withColumn("kind", F.lit("signal")))
    return r.unionByName(s, allowMissingColumns=True)


def _first_profiles(stored: DataFrame | None, users: DataFrame) -> DataFrame:
    return aj.earliest_users(users if stored is None else stored.select(*users.columns).unionByName(users))


def _distinct_posts(stored: DataFrame | None, posts: DataFrame) -> DataFrame:
    return (posts if stored is None else stored.select(*posts.columns).unionByName(posts)).distinct()


def _latest_signals(stored: DataFrame | None, signals: DataFrame) -> DataFrame:
    known = signals if stored is None else stored.select(*signals.columns).unionByName(signals)
    return known.groupBy("user_id").agg(F.max_by("behavioral_risk", "observed_at").alias("behavioral_risk"),
                                        F.max("observed_at").alias("observed_at"))


def user_risk_upsert(spark: SparkSession, responses_landing: str, signals_landing: str, output: str,
                     checkpoint: str, available_now: bool = True) -> None:
    def process(batch: DataFrame, epoch: int) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        responses = batch.where(F.col("kind") == "response").select(*API_RESPONSES.fieldNames())
        common.write_slice(aj.quarantined(responses), f"{output}/quarantine", "epoch", epoch)
        facts = {
            "users": (aj.user_fields(aj.api_objects(responses, "/users")).select(
                "id", "order_key", "name", "username", "email", "company"), "id", _first_profiles),
            "posts": (aj.api_objects(responses, "/posts").select(
                F.try_variant_get("obj", "$.userId", "bigint").alias("owner_id"),
                F.try_variant_get("obj", "$.id", "bigint").alias("post_id")).where("owner_id is not null"), "owner_id", _distinct_posts),
            "signals": (batch.where("kind = 'signal' and behavioral_risk is not null").select(
                F.col("signal_user_id").alias("user_id"), "behavioral_risk", "observed_at"), "user_id", _latest_signals)}
        touched, arrived = None, {}
        for name, (rows, key, merged) in facts.items():
            common.write_slice(rows, f"{output}/facts/{name}", "epoch", epoch)
            rows = spark.read.schema(rows.schema).parquet(f"{output}/facts/{name}/epoch={epoch}")
            ids = rows.select(F.col(key).alias("id"))
            touched = ids if touched is None else touched.unionByName(ids)
            KeyedTable(spark, f"{output}/{name}", key).merge(rows, merged)
            arrived[name] = rows
        touched = touched.distinct()

        def of_touched(name: str, key: str) -> DataFrame:
            keys = touched.withColumnRenamed("id", key)
            stored = KeyedTable(spark, f"{output}/{name}", key).read(keys)
            return (arrived[name] if stored is None else stored).join(keys, key, "left_semi")

        counts = of_touched("posts", "owner_id").groupBy("owner_id").agg(F.count_distinct("post_id").alias("posts"))
        active = ur.with_activity(of_touched("users", "id"), counts)
        fresh = ur.risk_rows(active, of_touched("signals", "user_id").select("user_id", "behavioral_risk"), now)
        KeyedTable(spark, f"{output}/table", "user_id").merge(
            fresh.select(*ur.USER_RISK_COLUMNS), lambda old, new: new if old is None else merge_changes(old, new))

    s = _users_stream(spark, responses_landing, signals_landing)
    common.run(s.writeStream.foreachBatch(process), checkpoint, available_now)


def merge_changes(current: DataFrame, fresh: DataFrame) -> DataFrame:
    """M3 upsert where ``updated_at`` only moves for rows whose risk columns changed."""
    c = current.alias("c")
    f = fresh.alias("f")
    j = c.join(f, F.col("c.user_id") == F.col("f.user_id"), "full_outer")
    in_c, in_f = F.col("c.user_id").isNotNull(), F.col("f.user_id").isNotNull()
    changed = in_f & (~in_c | ~F.col("c.activity_count").eqNullSafe(F.col("f.activity_count"))
                      | ~F.col("c.risk_score").eqNullSafe(F.col("f.risk_score"))
                      | ~F.col("c.status").eqNullSafe(F.col("f.status")))
    out = [F.coalesce(F.col("c.user_id"), F.col("f.user_id")).alias("user_id")]
    for col in ("username", "email", "company", "created_at"):
        out.append(F.when(in_c, F.col(f"c.{col}")).otherwise(F.col(f"f.{col}")).alias(col))
    for col in ("activity_count", "risk_score", "status"):
        out.append(F.when(in_f, F.col(f"f.{col}")).otherwise(F.col(f"c.{col}")).alias(col))
    out.append(F.when(changed, F.col("f.updated_at")).otherwise(F.col("c.updated_at")).alias("updated_at"))
    return j.select(*out)


def current_table(spark: SparkSession, output: str) -> DataFrame:
    table = KeyedTable(spark, f"{output}/table", "user_id").read()
    if table is None:
        raise ValueError(f"no user risk table under {output}")
    return table.select(*ur.USER_RISK_COLUMNS)
