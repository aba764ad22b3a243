"""Transaction records, scores, tiers and the velocity / blacklist checks.

A *record* is one producer sequence number (``seq``): redelivered rows carry the same ``seq``
and are identical copies, so they collapse to one record. Corrections carry a new ``seq`` and
stay separate records.

Scale notes: de-duplication is one hash aggregate on ``seq`` with map-side partial
de-duplication. The velocity count is pre-aggregated per (batch, merchant) before it is joined
back, so a hot merchant (a tenth of all rows) never lands whole in one task: the partial
aggregate absorbs it, and the join back is left to AQE, which broadcasts the count table when
its measured size is small and otherwise splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import scoring

RECORD_KEY = "seq"


def txn_records(card_txns: DataFrame, with_copies: bool = False,
                columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``seq``; with ``with_copies`` the number of deliveries is added.

    Rows sharing a ``seq`` are identical copies, so de-duplicating on the needed columns (``seq``
    included) equals de-duplicating on ``seq``. Grouping on the columns themselves keeps this a
    hash aggregate with map-side partial de-duplication (``first()`` of string columns would
    force a sort-based aggregate), and naming ``columns`` lets the scan read only those.
    """
    cols = list(columns) if columns else list(card_txns.columns)
    if RECORD_KEY not in cols:
        cols.insert(0, RECORD_KEY)
    if not with_copies:
        return card_txns.select(*cols).distinct()
    return card_txns.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def with_risk_score(records: DataFrame, bonus_merchants: Sequence[str] = scoring.BONUS_MERCHANTS,
                    cents: bool = False) -> DataFrame:
    """Adds ``risk_score`` (double) and, with ``cents``, ``risk_cents`` (exact hundredths)."""
    out = records.withColumn("risk_score", scoring.risk_score("amount", "merchant", bonus_merchants))
    if cents:
        out = out.withColumn("risk_cents", scoring.risk_score_cents("amount", "merchant", bonus_merchants))
    return out


def with_risk_tier(scored: DataFrame) -> DataFrame:
    return scored.withColumn("risk_tier", scoring.risk_tier("risk_score"))


def with_high_risk(scored: DataFrame, above: float = scoring.HIGH_RISK_ABOVE) -> DataFrame:
    return scored.withColumn("is_high_risk", scoring.is_high_risk("risk_score", above))


def with_blacklist(records: DataFrame, blacklist: Sequence[str] = scoring.BLACKLIST) -> DataFrame:
    return records.withColumn("merchant_blacklisted", scoring.blacklisted("merchant", blacklist))


def merchant_batch_counts(records: DataFrame, batch_cols: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Records per (batch, merchant); NULL merchants of a batch form one group."""
    return records.groupBy(*batch_cols, "merchant").agg(F.count(F.lit(1)).alias("merchant_batch_count"))


def with_velocity(records: DataFrame, limit: int = 3,
                  batch_cols: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Adds ``merchant_batch_count`` and ``velocity_flag`` (count > ``limit``) to every record.

    The merchant comparison is exact and NULL-safe. With no batch columns the whole input is one
    batch; the count table then has one row per merchant and the join back is a broadcast.
    """
    counts = merchant_batch_counts(records, batch_cols).alias("_vc")
    left = records.alias("_r")
    # Null-safe keys infer no extra filter on either side, so both sides keep the identical
    # de-duplicated subtree and Spark reuses its exchange instead of de-duplicating twice.
    cond = [F.col(f"_r.{c}").eqNullSafe(F.col(f"_vc.{c}")) for c in batch_cols]
    cond.append(F.col("_r.merchant").eqNullSafe(F.col("_vc.merchant")))
    joined = left.join(counts, cond, "inner").select("_r.*", F.col("_vc.merchant_batch_count"))
    return joined.withColumn("velocity_flag", F.col("merchant_batch_count") > F.lit(limit))


def with_registry_flags(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Adds ``in_registry`` and ``merchant_blacklisted`` from a merchant registry.

    The registry is reduced to one row per merchant first (any blacklisted row wins), so the
    lookup cannot multiply records even if the registry repeats a merchant.
    """
    reg = (registry.where(F.col("merchant").isNotNull())
           .groupBy("merchant").agg(F.max(F.col("blacklisted").cast("int")).alias("_bl"))
           .withColumnRenamed("merchant", "_reg_merchant"))
    out = records.join(reg, records["merchant"] == reg["_reg_merchant"], "left")
    return (out.withColumn("in_registry", F.col("_reg_merchant").isNotNull())
            .withColumn("merchant_blacklisted", F.coalesce(F.col("_bl") == 1, F.lit(False)))
            .drop("_reg_merchant", "_bl"))


def tiered_records(card_txns: DataFrame, velocity_limit: int = 3,
                   blacklist: Sequence[str] = scoring.BLACKLIST,
                   bonus_merchants: Sequence[str] = scoring.BONUS_MERCHANTS,
                   batch_cols: Sequence[str] = ("batch_id",), cents: bool = False,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Score, tier and check every record: the full flagship row (plus the input columns kept).

    ``columns`` limits the input columns carried (``seq``, ``batch_id``, ``amount`` and
    ``merchant`` are always needed).

    ``final_fraud_flag = velocity_flag OR merchant_blacklisted``; score and tier play no part.
    """
    rec = txn_records(card_txns, columns=columns)
    rec = with_risk_score(rec, bonus_merchants, cents=cents)
    rec = with_risk_tier(rec)
    rec = with_velocity(rec, velocity_limit, batch_cols)
    rec = with_blacklist(rec, blacklist)
    return rec.withColumn("final_fraud_flag", F.col("velocity_flag") | F.col("merchant_blacklisted"))


TIERED_INPUT = ("seq", "batch_id", "transaction_id", "amount", "merchant", "timestamp")
SCORING_INPUT = ("seq", "batch_id", "amount", "merchant")

TIERED_COLUMNS = ("seq", "batch_id", "transaction_id", "amount", "merchant", "timestamp",
                  "risk_score", "risk_tier", "velocity_flag", "merchant_blacklisted",
                  "final_fraud_flag")
