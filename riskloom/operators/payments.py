"""Card payments in time order: bursts of use, and what was known when each was paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import timefmt
from riskloom.operators.running import with_earlier


def payments(card_txns: DataFrame) -> DataFrame:
    """One row per transaction_id, from its record with the greatest seq, with ``event_ts`` and ``paid_at``.

    paid_at is the event time, or the transaction's first arrival where that is missing or unreadable.
    """
    values = F.struct("user_id", "merchant", "amount", timefmt.parse_event_time("timestamp").alias("event_ts"))
    latest = card_txns.groupBy("transaction_id").agg(F.max_by(values, "seq").alias("p"), F.min("landed_at").alias("first_landed"))
    return latest.select("transaction_id", "p.*", F.coalesce("p.event_ts", "first_landed").alias("paid_at"))


def bursts(paid: DataFrame, max_gap: int = 600, more_than: int = 3) -> DataFrame:
    """Runs of a user's transactions with at most ``max_gap`` seconds from one to the next.

    Only bursts of more than ``more_than`` transactions are kept. Transactions without an event time
    are left out. A user's days are handled apart and then joined up, so a burst may cross midnight.
    """
    timed = paid.where("event_ts is not null and user_id is not null").select(
        "user_id", "event_ts", "merchant", "amount", F.to_date("event_ts").alias("day"))
    in_day = Window.partitionBy("user_id", "day").orderBy("event_ts")
    before = F.coalesce(F.lag("event_ts").over(in_day), F.col("event_ts_before"))
    starts = F.coalesce(timefmt.seconds_between("before", "event_ts") > max_gap, F.lit(True))
    marked = (with_earlier(timed, ["user_id"], "day", F.max, "event_ts").withColumn("before", before)
              .withColumn("start", F.when(starts, F.col("event_ts"))).select("user_id", "day", "event_ts", "merchant", "amount", "start"))
    placed = with_earlier(marked, ["user_id"], "day", F.max, "start")
    return placed.withColumn("burst_start", F.coalesce(F.max("start").over(in_day), "start_before")).groupBy(
        "user_id", "burst_start").agg(
        F.max("event_ts").alias("burst_end"), F.count("*").alias("transactions"), F.count_distinct("merchant").alias("merchants"),
        F.sum(F.col("amount").cast("long")).alias("amount_sum")).where(F.col("transactions") > more_than)


def outcome_changes(reports: DataFrame) -> DataFrame:
    """(transaction_id, at, change): +1 when a transaction becomes a known fraud, -1 when a later report rejects it.

    Of reports at the same moment, a confirmation wins.
    """
    moments = reports.groupBy("transaction_id", "reported_at").agg(F.max("confirmed").cast("int").alias("known"))
    before = F.lag("known", 1, 0).over(Window.partitionBy("transaction_id").orderBy("reported_at"))
    return moments.select("transaction_id", F.col("reported_at").alias("at"), (F.col("known") - before).alias("change")).where("change <> 0")


def known_frauds(paid: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """(transaction_id, known): frauds known at each payment among all transactions with the same ``key``.

    ``changes`` (key, at, change) says when frauds became known. Payments without a key are left out.
    """
    events = (paid.select("transaction_id", key, F.col("paid_at").alias("at"), F.lit(0).alias("change"))
              .unionByName(changes.select(F.lit(None).cast("string").alias("transaction_id"), key, "at", "change"))
              .where(F.col(key).isNotNull()).withColumn("hour", F.date_trunc("hour", "at")))
    # The range takes in everything at the payment's very moment.
    upto = Window.partitionBy(key, "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.sum("change").over(upto) + F.coalesce("change_before", F.lit(0))
    return (with_earlier(events, [key], "hour", F.sum, "change").withColumn("known", known)
            .where("transaction_id is not null").select("transaction_id", "known"))


def known_at_payment(paid: DataFrame, reports: DataFrame, registry: DataFrame) -> DataFrame:
    """For each payment, whether its merchant was blacklisted, and how many frauds of its merchant and user were known.

    Nothing reported or listed after a payment changes its row. A merchant listed without a date
    counts as always listed; a NULL merchant is neither listed nor has frauds.
    """
    changes = outcome_changes(reports).join(paid.select("transaction_id", "merchant", "user_id"), "transaction_id")
    long_ago = F.lit("0001-01-01").cast("timestamp_ntz")
    listed = registry.where("blacklisted").groupBy("merchant").agg(F.min(F.coalesce("listed_at", long_ago)).alias("listed_from"))
    by_merchant = known_frauds(paid, changes, "merchant").withColumnRenamed("known", "merchant_frauds")
    by_user = known_frauds(paid, changes, "user_id").withColumnRenamed("known", "user_frauds")
    return (paid.join(listed, "merchant", "left").join(by_merchant, "transaction_id", "left").join(by_user, "transaction_id", "left").select(
        "transaction_id", "paid_at", F.coalesce(F.col("listed_from") <= F.col("paid_at"), F.lit(False)).alias("merchant_blacklisted"),
        F.coalesce("merchant_frauds", F.lit(0)).alias("merchant_frauds"), F.coalesce("user_frauds", F.lit(0)).alias("user_frauds")))
