"""Streaming jobs over landing card transactions: de-duplication, hourly merchant counts and
continuous tiered scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import timefmt
from riskloom.operators import transactions as tx
from riskloom.sources.schemas import CARD_TXNS
from riskloom.sources.stored_tables import KeyedTable
from riskloom.streaming import common

# Batches are grouped into ranges of this many consecutive batch ids. Late records of a batch
# only make their range be recomputed and rewritten, never the whole output.
BATCH_RANGE = 1000


def dedup_transactions(spark: SparkSession, landing: str, output: str, checkpoint: str,
                       available_now: bool = True) -> None:
    """Emit each producer sequence number once, however late a redelivery comes.

    The seen ``seq`` set lives in the state store; the Parquet file sink is exactly-once, so a
    restart emits no seq twice.
    """
    common.configure_streaming(spark)
    s = common.landing_stream(spark, landing, CARD_TXNS).dropDuplicates(["seq"])
    common.run(s.writeStream.format("parquet").option("path", output).outputMode("append"),
               checkpoint, available_now)


def merchant_hourly_counts(spark: SparkSession, landing: str, output: str, checkpoint: str,
                           available_now: bool = True) -> None:
    """Records and amount per merchant and event hour, correct however late records land.

    Records are de-duplicated on seq, then counted per (merchant, hour) in the state store. Each
    trigger replaces only the counts that it changed; a replayed one writes the same counts again.
    """
    common.configure_streaming(spark)
    s = common.landing_stream(spark, landing, CARD_TXNS).dropDuplicates(["seq"])
    ev = timefmt.parse_event_time("timestamp")
    counts = (s.select("merchant", "amount", F.date_trunc("hour", ev).cast("timestamp_ntz").alias("window_start"))
              .where(F.col("window_start").isNotNull())
              .groupBy("merchant", "window_start")
              .agg(F.count(F.lit(1)).alias("records"), F.sum(F.col("amount").cast("long")).alias("amount_sum")))

    def replaced(stored: DataFrame | None, changed: DataFrame) -> DataFrame:
        if stored is None:
            return changed
        same = stored["window_start"].eqNullSafe(changed["window_start"]) & stored["merchant"].eqNullSafe(changed["merchant"])
        return stored.join(changed, same, "left_anti").select(*changed.columns).unionByName(changed)

    def write(batch: DataFrame, epoch: int) -> None:
        KeyedTable(spark, output, "window_start").merge(batch, replaced)

    common.run(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def hourly_counts(spark: SparkSession, output: str) -> DataFrame:
    """The counts so far: merchant, window_start, records and amount_sum."""
    counts = KeyedTable(spark, output, "window_start").read()
    if counts is None:
        raise ValueError(f"no counts under {output}")
    return counts


def tiered_scoring(spark: SparkSession, landing: str, output: str, checkpoint: str, store: str,
                   available_now: bool = True, velocity_limit: int = 3) -> None:
    """Score, tier and check records as they land, revising batch flags when late records come.

    Each micro-batch (1) appends records whose seq is not yet stored to ``store``, partitioned
    by batch range, and (2) recomputes the flagship rows of the ranges it touched from the store
    and overwrites just those output partitions. Both steps are idempotent, so a replayed
    micro-batch changes nothing.
    """
    def process(batch: DataFrame, epoch: int) -> None:
        new = tx.txn_records(batch).withColumn("batch_range", F.floor(F.col("batch_id") / BATCH_RANGE))
        # As literals they prune the store's folders. There are few: a trigger's batches are close together.
        ranges = F.col("batch_range").isin([row[0] for row in new.select("batch_range").distinct().collect()])
        fresh = new
        if common.path_exists(spark, store):
            fresh = new.join(spark.read.schema(new.schema).parquet(store).where(ranges).select("seq"), "seq", "left_anti")
        fresh.select(*new.columns).write.mode("append").partitionBy("batch_range").parquet(store)
        scored = tx.tiered_records(spark.read.schema(new.schema).parquet(store).where(ranges).drop("batch_range"), velocity_limit)
        out = scored.select(*tx.TIERED_COLUMNS, F.floor(F.col("batch_id") / BATCH_RANGE).alias("batch_range"))
        common.overwrite_partitions(out, output, ["batch_range"])

    s = common.landing_stream(spark, landing, CARD_TXNS)
    common.run(s.writeStream.foreachBatch(process), checkpoint, available_now)


def read_tiered_output(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select(*tx.TIERED_COLUMNS)
