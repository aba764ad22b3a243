"""Active card users of any period, from one stored sketch for each date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import timefmt

#: 2^16 registers of a HyperLogLog sketch: the usual error is 0.4 %, and a sketch takes 64 KB at most.
SKETCH_BITS = 16


def daily_sketches(card_txns: DataFrame) -> DataFrame:
    """(event_date, users): a mergeable sketch of the users with a row on each date.

    Rows without a readable event time count on the date of their arrival.
    """
    date = F.to_date(F.coalesce(timefmt.parse_event_time("timestamp"), "landed_at"))
    return card_txns.groupBy(date.alias("event_date")).agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users"))


def users_between(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """One row: the approximate number of users active from one date to another, both included."""
    return sketches.where(F.col("event_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(0)).alias("users"))


def active_users(sketches: DataFrame, lengths: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """For every date with a sketch, the approximate users of the periods of ``lengths`` days that end with it."""
    ends = sketches.select(F.col("event_date").alias("end"))
    periods = F.explode(F.array(*map(F.lit, lengths))).alias("days")
    spread = sketches.select("event_date", "users", periods).withColumn(
        "end", F.explode(F.sequence("event_date", F.date_add("event_date", F.col("days") - 1))))
    return spread.join(ends, "end", "left_semi").groupBy(F.col("end").alias("event_date"), "days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"))
