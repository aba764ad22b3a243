"""Reports and rollups over scored transaction records.

Every report here is a single aggregation pass (partial aggregation on the map side, a small
shuffle of partial results) unless noted. Reports that must always return fixed rows (three
tiers, seven rules) compute all figures in one global aggregate and unpivot with ``stack``
instead of joining onto a literal dimension table.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import numeric, scoring, timefmt


def tier_summary(tiered: DataFrame, tiers=scoring.TIERS) -> DataFrame:
    """One row per tier (always all of ``tiers``): total, flagged, avg_risk (exact, half-up 2 dp).

    ``tiered`` needs ``risk_tier``, ``final_fraud_flag`` and ``risk_cents``.
    """
    aggs = []
    for t in tiers:
        in_t = F.col("risk_tier") == F.lit(t)
        aggs += [F.count_if(in_t).alias(f"{t}_total"),
                 F.count_if(in_t & F.col("final_fraud_flag")).alias(f"{t}_flagged"),
                 numeric.sum_cents(F.when(in_t, F.col("risk_cents"))).alias(f"{t}_cents"),
                 F.count(F.when(in_t, F.col("risk_cents"))).alias(f"{t}_n")]
    wide = tiered.agg(*aggs)
    stack_args = ", ".join(f"'{t}', `{t}_total`, `{t}_flagged`, `{t}_cents`, `{t}_n`" for t in tiers)
    long = wide.selectExpr(f"stack({len(tiers)}, {stack_args}) as (risk_tier, total, flagged, cents, n)")
    return long.select(
        "risk_tier", F.col("total").cast("long").alias("total"),
        F.col("flagged").cast("long").alias("flagged"),
        numeric.half_up_ratio_2dp(F.col("cents"), F.col("n")).alias("avg_risk"))


def batch_routes(scored: DataFrame, batch_cols=("batch_id",), high_above: int = 50,
                 medium_above: int = 25) -> DataFrame:
    """Label each batch by its mean score, decided exactly on integer hundredths."""
    g = scored.groupBy(*batch_cols).agg(
        F.count(F.lit(1)).alias("n"),
        numeric.sum_cents("risk_cents").alias("_cents"),
        F.count("risk_cents").alias("_scored"))
    cents, k = F.col("_cents"), F.col("_scored").cast("decimal(38,0)")
    route = (F.when(F.col("_scored") == 0, F.lit(None).cast("string"))
             .when(cents > k * (high_above * 100), F.lit("high"))
             .when(cents > k * (medium_above * 100), F.lit("medium"))
             .otherwise(F.lit("low")))
    return g.select(*batch_cols, "n",
                    (numeric.mean_double(cents, F.col("_scored")) / F.lit(100.0)).alias("mean_score"),
                    route.alias("route"))


def check_counts(tiered: DataFrame) -> DataFrame:
    """Velocity and blacklist hit counts and their (double-counting) sum, HIGH tier alongside."""
    return tiered.agg(
        F.count_if("velocity_flag").alias("velocity_count"),
        F.count_if("merchant_blacklisted").alias("blacklist_count"),
        F.count_if(F.col("risk_tier") == "HIGH").alias("high_risk_count"),
    ).select("velocity_count", "blacklist_count",
             (F.col("velocity_count") + F.col("blacklist_count")).alias("total_flagged"),
             "high_risk_count")


def check_outcomes(tiered: DataFrame, amount_threshold: float = 5000) -> DataFrame:
    """Per record: checks passed out of velocity, blacklist and amount; any passed / failed."""
    amount_hit = F.coalesce(scoring.amount_over("amount", amount_threshold), F.lit(False))
    passed = ((~F.col("velocity_flag")).cast("int") + (~F.col("merchant_blacklisted")).cast("int")
              + (~amount_hit).cast("int"))
    return tiered.select("seq", passed.alias("checks_passed")).select(
        "seq", "checks_passed", (F.col("checks_passed") > 0).alias("any_passed"),
        (F.col("checks_passed") < 3).alias("any_failed"))


def check_hits_long(tiered: DataFrame, amount_threshold: float = 5000) -> DataFrame:
    """One (seq, check) row per check that flags a record; unflagged records do not appear."""
    amount_hit = F.coalesce(scoring.amount_over("amount", amount_threshold), F.lit(False))
    hits = F.filter(F.array(
        F.when(F.col("velocity_flag"), F.lit("velocity")),
        F.when(F.col("merchant_blacklisted"), F.lit("blacklist")),
        F.when(amount_hit, F.lit("amount"))), lambda x: x.isNotNull())
    return tiered.select("seq", F.explode(hits).alias("check"))


def headline_kpis(tiered: DataFrame) -> DataFrame:
    """Transactions, flagged share (percent), active users and transactions per user."""
    g = tiered.agg(F.count(F.lit(1)).alias("total_transactions"),
                   F.count_if("final_fraud_flag").alias("flagged"),
                   F.count_distinct("user_id").alias("active_users"))
    return g.select(
        "total_transactions", "flagged",
        F.when(F.col("total_transactions") > 0,
               F.col("flagged").cast("double") / F.col("total_transactions") * 100.0).alias("fraud_rate"),
        "active_users",
        F.when(F.col("active_users") > 0,
               F.col("total_transactions").cast("double") / F.col("active_users")).alias("transactions_per_user"))


def expected_fraud_by_merchant(records: DataFrame, rate: float = 0.05) -> DataFrame:
    """Per merchant ``txn_count * rate`` plus a grand-total row (``is_total``), also without records."""
    each = records.groupBy("merchant").agg(F.count(F.lit(1)).alias("txn_count"))
    total = each.agg(F.coalesce(F.sum("txn_count"), F.lit(0)).alias("txn_count"))
    r = each.withColumn("is_total", F.lit(False)).unionByName(
        total.select(F.lit(None).cast("string").alias("merchant"), "txn_count", F.lit(True).alias("is_total")))
    return r.select("merchant", "is_total", "txn_count",
                    (F.col("txn_count").cast("double") * F.lit(float(rate))).alias("expected_fraud"))


def velocity_hotspots(flagged: DataFrame) -> DataFrame:
    """Per merchant: records, batches, batches that tripped velocity, flagged share.

    ``flagged`` is a velocity-checked record set (``merchant_batch_count``, ``velocity_flag``).
    One record per (batch, merchant) group carries the group into the batch counts, so no
    distinct aggregation is needed.
    """
    per_group = flagged.groupBy("batch_id", "merchant").agg(
        F.count(F.lit(1)).alias("n"), F.max("velocity_flag").alias("v"))
    g = per_group.groupBy("merchant").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("batches"),
        F.count_if("v").alias("velocity_batches"),
        F.sum(F.when(F.col("v"), F.col("n")).otherwise(F.lit(0))).alias("_flagged"))
    return g.select("merchant", F.col("records").cast("long").alias("records"), "batches",
                    "velocity_batches",
                    (F.col("_flagged").cast("double") / F.col("records")).alias("flagged_share"))


def user_profile(tiered: DataFrame) -> DataFrame:
    """Per card user: records, spend, high-risk and flagged counts, first and last event."""
    ev = timefmt.parse_event_time("timestamp")
    return tiered.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("amount").cast("long")).alias("amount_sum"),
        F.count_if(scoring.is_high_risk("risk_score")).alias("high_risk"),
        F.count_if("final_fraud_flag").alias("flagged"),
        F.min(ev).alias("first_event"), F.max(ev).alias("last_event"))


def event_times(records: DataFrame) -> DataFrame:
    """Parsed event time with date, weekday, hour and landing delay (all NULL if unparsable)."""
    ev = timefmt.parse_event_time("timestamp")
    return records.select("seq", "landed_at", ev.alias("event_ts")).select(
        "seq", "event_ts", F.to_date("event_ts").alias("event_date"),
        timefmt.weekday_name("event_ts").alias("weekday"),
        F.hour("event_ts").alias("hour"),
        timefmt.seconds_between("event_ts", "landed_at").alias("delay_seconds"))


def unpivot_counts(wide: DataFrame, names: list[str], key: str = "constraint",
                   value: str = "n_violations") -> DataFrame:
    """One-row frame of counts -> one row per named count, in the given order."""
    args = ", ".join(f"'{n}', cast(`{n}` as bigint)" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {args}) as (`{key}`, `{value}`)")


def txn_constraints(records: DataFrame, id_len: int = 50, merchant_len: int = 100,
                    ts_len: int = 50) -> DataFrame:
    """Violations of the scored-table constraints, one row per constraint, zeros included."""
    ev = timefmt.parse_event_time("timestamp")
    wide = records.agg(
        (F.count(F.lit(1)) - F.count_distinct("transaction_id")).alias("transaction_id_unique"),
        F.count_if(F.length("transaction_id") > id_len).alias("transaction_id_length"),
        F.count_if(F.length("merchant") > merchant_len).alias("merchant_length"),
        F.count_if(F.length("timestamp") > ts_len).alias("timestamp_length"),
        F.count_if(F.col("timestamp").isNotNull() & ev.isNull()).alias("timestamp_format"),
        F.count_if(F.col("amount").isNull()).alias("amount_not_null"))
    return unpivot_counts(wide, ["transaction_id_unique", "transaction_id_length", "merchant_length",
                                 "timestamp_length", "timestamp_format", "amount_not_null"])


# Values per bucket when ranking a value distribution exactly; bounds every window partition.
_RANK_BUCKET = 1 << 16


def alert_threshold(records: DataFrame, target: float = 0.05) -> DataFrame:
    """Smallest integer T >= 0 whose alerts (``amount > T``) are at most ``target * N``.

    With k = floor(target * N) allowed alerts, T = max(0, (k+1)-th largest amount), or 0 when
    k >= N. The (k+1)-th largest is found from a histogram of distinct amounts in two levels
    (coarse buckets, then values inside the chosen bucket), so every window runs over a table
    whose size is bounded by the bucket width, never over the rows themselves.
    """
    amounts = records.where(F.col("amount").isNotNull()).select(F.col("amount").cast("long").alias("a"))
    hist = amounts.groupBy("a").agg(F.count(F.lit(1)).alias("c"))
    hist = hist.withColumn("b", numeric.int_div(F.col("a") - F.pmod("a", F.lit(_RANK_BUCKET)),
                                                F.lit(_RANK_BUCKET)))
    totals = hist.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("N"),
                      F.coalesce(F.sum(F.when(F.col("a") > 0, F.col("c"))), F.lit(0)).alias("positive"))
    allowed = F.floor(F.col("N").cast("decimal(38,0)") * F.lit(Decimal(str(target)))).cast("long")
    totals = totals.select("N", "positive", allowed.alias("k"))
    # Coarse level: rows above each bucket, descending.
    bucket_counts = hist.groupBy("b").agg(F.sum("c").alias("bc"))
    wb = Window.orderBy(F.desc("b")).rowsBetween(Window.unboundedPreceding, -1)
    bucket_counts = bucket_counts.withColumn("above_b", F.coalesce(F.sum("bc").over(wb), F.lit(0)))
    target_bucket = (bucket_counts.crossJoin(F.broadcast(totals))
                     .where((F.col("above_b") <= F.col("k")) & (F.col("above_b") + F.col("bc") > F.col("k"))))
    # Fine level: inside the chosen bucket only.
    inside = hist.join(F.broadcast(target_bucket.select("b", "above_b", "k")), "b")
    wv = Window.partitionBy("b").orderBy(F.desc("a")).rowsBetween(Window.unboundedPreceding, -1)
    inside = inside.withColumn("above_v", F.col("above_b") + F.coalesce(F.sum("c").over(wv), F.lit(0)))
    kth = inside.where((F.col("above_v") <= F.col("k")) & (F.col("above_v") + F.col("c") > F.col("k")))
    kth = kth.agg(F.max("a").alias("kth"), F.max("above_v").alias("above"))  # of one row at most
    # The running sum already counts the rows above the chosen amount.
    return totals.crossJoin(kth).select(
        F.greatest(F.coalesce(F.col("kth"), F.lit(0)), F.lit(0)).cast("long").alias("threshold"),
        F.when(F.col("kth") > 0, F.col("above")).otherwise(F.col("positive")).cast("long").alias("alerts"), "N",
    ).select("threshold", "alerts", F.when(F.col("N") > 0, F.col("alerts").cast("double") / F.col("N")).alias("share"))


def distinct_users_by_merchant(records: DataFrame, method: str = "exact", rsd: float = 0.01) -> DataFrame:
    """Records and distinct users per merchant.

    ``exact`` (default) aggregates distinct (merchant, user) pairs first and counts them per
    merchant: two hash aggregates whose shuffle is bounded by the number of distinct pairs, and a
    hot merchant's pairs still spread over many tasks. ``sketch`` keeps a HyperLogLog++ buffer
    per merchant instead; at 1% error each buffer is about 20 KB, so with a long tail of
    merchants the partial buffers (partitions x merchants) outweigh the pairs.
    """
    if method == "sketch":
        return records.groupBy("merchant").agg(
            F.count(F.lit(1)).alias("records"),
            F.approx_count_distinct("user_id", rsd).alias("distinct_users"))
    pairs = records.groupBy("merchant", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("merchant").agg(F.sum("n").cast("long").alias("records"),
                                         F.count("user_id").alias("distinct_users"))


def amount_quantiles(tiered: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per tier: n and approximate p50/p90/p99 of amount (Greenwald-Khanna sketch per group)."""
    q = F.percentile_approx(F.col("amount"), [0.5, 0.9, 0.99], accuracy)
    g = (tiered.where(F.col("amount").isNotNull() & F.col("risk_tier").isNotNull())
         .groupBy("risk_tier").agg(F.count(F.lit(1)).alias("n"), q.alias("q")))
    return g.select("risk_tier", "n", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"), F.col("q")[2].cast("double").alias("p99"))


def top_merchants(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Merchants holding at least ``min_share`` of records, with their counts and share.

    The per-merchant count is exact (a partial aggregate is as cheap as a sketch here), so the
    result meets any approximate-count tolerance.
    """
    n = records.agg(F.count(F.lit(1)).alias("N"))
    # Records without a merchant count as none here. A filter on the merchant would reach the scan,
    # and the records would be de-duplicated twice.
    g = records.groupBy("merchant").agg(F.count("merchant").alias("est_records")).where("est_records > 0")
    return (g.crossJoin(F.broadcast(n))
            .where(F.col("est_records").cast("decimal(38,0)")
                   >= F.col("N").cast("decimal(38,0)") * F.lit(Decimal(str(min_share))))
            .select("merchant", "est_records", (F.col("est_records") / F.col("N")).alias("share")))
