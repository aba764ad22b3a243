"""Running ledger quality counts as ledger rows land.

Each micro-batch writes one row of partial counts under its epoch (rows, the six per-row rule
counts, and the transaction ids seen for the first time), overwriting that epoch's partition,
so a replay rewrites the same figures. New ids are found with an anti-join against ids of
earlier epochs only, which keeps the replay exact. Running totals are sums over the epochs; an
alert row is emitted for a rule in the epoch where its running total first becomes non-zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators import quality as q
from riskloom.sources.schemas import LEDGER_ROWS
from riskloom.streaming import common

PER_ROW_RULES = [col for _, _, col, _ in q.RULES if col != "surplus_rows"]


def quality_monitor(spark: SparkSession, landing: str, output: str, checkpoint: str,
                    available_now: bool = True) -> None:
    """``output``/epochs holds per-epoch partial counts, ``output``/ids the first-seen ids."""
    epochs_path, ids_path = f"{output}/epochs", f"{output}/ids"

    def process(batch: DataFrame, epoch: int) -> None:
        ids = batch.select("transaction_id").where(F.col("transaction_id").isNotNull()).distinct()
        if [e for e in common.slice_values(spark, ids_path, "epoch") if e < epoch]:
            earlier = common.read_slices(spark, ids_path).where(F.col("epoch") < epoch).select("transaction_id")
            ids = ids.join(earlier, "transaction_id", "left_anti")
        common.write_slice(ids, ids_path, "epoch", epoch)
        new_ids = spark.read.parquet(f"{ids_path}/epoch={epoch}").agg(F.count(F.lit(1)).alias("new_ids"))
        counts = batch.agg(F.count(F.lit(1)).alias("rows"), *q.rule_count_exprs())
        common.write_slice(counts.crossJoin(new_ids), epochs_path, "epoch", epoch)

    s = common.landing_stream(spark, landing, LEDGER_ROWS)
    common.run(s.writeStream.foreachBatch(process), checkpoint, available_now)


def _running(spark: SparkSession, output: str) -> DataFrame:
    e = common.read_slices(spark, f"{output}/epochs")
    # One row per epoch: the running sums run over a table that grows with triggers, not rows.
    w = Window.orderBy("epoch").rowsBetween(Window.unboundedPreceding, 0)
    cols = [F.sum(c).over(w).alias(c) for c in PER_ROW_RULES]
    cols.append((F.sum("rows").over(w) - F.sum("new_ids").over(w)).alias("surplus_rows"))
    return e.select("epoch", *cols)


def monitor_totals(spark: SparkSession, output: str) -> DataFrame:
    """Current running totals: rule_no, violations, passed."""
    totals = _running(spark, output).orderBy(F.desc("epoch")).limit(1)
    return q.rules_long(totals).select("rule_no", "violations", "passed")


def monitor_alerts(spark: SparkSession, output: str) -> DataFrame:
    """One alert per rule: the epoch in which its running total first became non-zero."""
    running = _running(spark, output)
    long = running.select("epoch", F.explode(F.array(*[
        F.struct(F.lit(no).alias("rule_no"), F.col(col).alias("violations"))
        for no, _, col, _ in q.RULES])).alias("r")).select("epoch", "r.*")
    return long.where(F.col("violations") > 0).groupBy("rule_no").agg(
        F.min("epoch").alias("first_failed_epoch"))
