"""User-defined checks: named Column rules, check combination and outcome rollups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def apply_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add one boolean flag column per named rule (a single projection, no Python UDF)."""
    return df.withColumns(dict(rules))


def count_flags(df: DataFrame, names: list[str]) -> DataFrame:
    """One row: the hit count of each flag and their sum (a record hit twice counts twice)."""
    counts = [F.count_if(F.col(n)).alias(f"{n}_count") for n in names]
    total = sum(F.count_if(F.col(n)) for n in names).alias("total_flagged")
    return df.agg(*counts, total)


def combine_checks(velocity: DataFrame, merchant: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Join two check outputs on ``key``: final flag = velocity OR blacklisted.

    A record missing from the merchant check is an error (the query fails), and when the
    merchant check repeats a key the last row (highest ``seq``) is used.
    """
    right = (merchant.groupBy(key).agg(F.max_by("merchant_blacklisted", "seq").alias("merchant_blacklisted"))
             .withColumn("_hit", F.lit(True)))
    j = velocity.join(right, key, "left")
    # The missing-key check sits inside an output column so that it cannot be pruned away.
    bl = (F.when(F.col("_hit").isNull(), F.raise_error(F.concat(F.lit("no merchant check for "), F.col(key)))
                 .cast("boolean"))
          .otherwise(F.col("merchant_blacklisted")))
    checked = j.withColumn("merchant_blacklisted", bl).drop("_hit")
    return checked.withColumn("final_fraud_flag", F.col("velocity_flag") | F.col("merchant_blacklisted"))


def union_results(*frames: DataFrame) -> DataFrame:
    """Concatenate check results by column name, skipping checks that produced nothing."""
    present = [f for f in frames if f is not None]
    if not present:
        raise ValueError("no check results")
    out = present[0]
    for f in present[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def outcome_rollup(results: DataFrame, key: str = "transaction_id") -> DataFrame:
    """From (key, check, passed) rows: passes, any passed, any failed per key."""
    return results.groupBy(key).agg(F.count_if("passed").alias("checks_passed"),
                                    F.bool_or("passed").alias("any_passed"),
                                    F.bool_or(~F.col("passed")).alias("any_failed"))
