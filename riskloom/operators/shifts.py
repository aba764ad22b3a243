"""Days whose ledger values are distributed unlike those of the week before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.running import with_earlier

#: Without a real shift, about one comparison in a hundred exceeds this times sqrt((n + m) / (n * m)).
CRITICAL = 1.63
#: Values are handled in ranges of this width, so that no task holds all values of a day.
RANGE_WIDTH = 100


def value_counts(ledger: DataFrame, measures: tuple[str, ...] = ("amount", "risk_score")) -> DataFrame:
    """(day, measure, value, n): how often each value occurs on each calendar day; n = 0 for NULL.

    Such a table can be stored for each delivery, so that the test never reads old rows again.
    """
    values = F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).cast("decimal(12, 2)").alias("value"))
                                for name in measures]))
    rows = ledger.select("seq", F.to_date("created_at").alias("day"), *measures).distinct()
    return rows.select("day", values).groupBy("day", "measure", "value").agg(F.count("value").alias("n"))


def distribution_shifts(counts: DataFrame, days: int = 7) -> DataFrame:
    """The two-sample Kolmogorov-Smirnov test of each day's values against those of the ``days`` before.

    distance and shifted are NULL if either side has no values.
    """
    daily = counts.where("day is not null").groupBy(F.col("day").alias("delivery"), "measure").agg(F.sum("n").alias("n"))
    earlier = Window.partitionBy("measure").orderBy(F.unix_date("delivery")).rangeBetween(-days, -1)
    totals = daily.withColumn("n_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    # Only the totals, a row for each day and measure, are small. Spark can't tell how far the values of a day spread.
    comparable = F.broadcast(totals.where("n > 0 and n_before > 0").withColumnsRenamed({"n": "n_own", "n_before": "n_other"}))
    after = F.explode(F.sequence(F.lit(0), F.lit(days))).alias("age")
    parts = (counts.where("value is not null").select("*", after).withColumn("delivery", F.date_add("day", F.col("age")))
             .join(comparable, ["delivery", "measure"], "left_semi").groupBy("delivery", "measure", "value").agg(
                 F.sum(F.when(F.col("age") == 0, F.col("n")).otherwise(0)).alias("own"),
                 F.sum(F.when(F.col("age") > 0, F.col("n")).otherwise(0)).alias("other"))
             .withColumn("part", F.floor(F.col("value") / RANGE_WIDTH)))
    upto = Window.partitionBy("delivery", "measure", "part").orderBy("value")
    running = with_earlier(parts, ["delivery", "measure"], "part", F.sum, "own", "other").select(
        "delivery", "measure", *[(F.sum(side).over(upto) + F.coalesce(f"{side}_before", F.lit(0))).alias(side) for side in ("own", "other")])
    distances = running.join(comparable, ["delivery", "measure"]).groupBy("delivery", "measure").agg(
        F.max(F.abs(F.col("own") / F.col("n_own") - F.col("other") / F.col("n_other"))).alias("distance"))
    limit = CRITICAL * F.sqrt((F.col("n") + F.col("n_before")) / (F.col("n") * F.col("n_before")))
    return totals.join(distances, ["delivery", "measure"], "left").select(
        "delivery", "measure", "n", "n_before", "distance",
        F.when(F.col("distance").isNotNull(), F.col("distance") > limit).alias("shifted"))
