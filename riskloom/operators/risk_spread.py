"""Risk that spreads from confirmed fraud over the network of card users and merchants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import scratch_path


def _written(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_risk(paid: DataFrame, spread: float = 0.5, error: float = 1e-5) -> DataFrame:
    """Score every user and merchant of ``paid`` (user_id, merchant, confirmed: boolean).

    A score is (1 - spread) times the party's own share of confirmed fraud, plus spread times the
    mean score at the other end of its transactions. Each round updates users from the merchants'
    latest scores and merchants from those users, until no score is off by more than ``error`` of itself.
    Transactions are summed for each pair first, so a hot merchant has one row for each of its users.
    Pairs are dealt out and sorted by user once. A round reads them once, finds each user's score beside
    its pairs, and keeps only the merchants' scores.
    """
    if not 0 <= spread < 1:
        raise ValueError("spread must be at least 0 and below 1")
    pairs = _written(paid.where("merchant is not null and user_id is not null").groupBy("user_id", "merchant").agg(
        F.count("*").alias("n"), F.count_if("confirmed").alias("confirmed")), "risk-pairs")
    merchants = _written(pairs.groupBy("merchant").agg(
        F.sum("n").alias("transactions"), F.sum("confirmed").alias("confirmed")), "risk-parties")
    # With a number of partitions Spark keeps them as they are, so windows by user don't shuffle or sort the pairs again.
    user = Window.partitionBy("user_id")
    pairs = pairs.repartition(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "user_id").select(
        "user_id", "merchant", "n", F.sum("n").over(user).alias("transactions"), F.sum("confirmed").over(user).alias("confirmed")).persist()

    def score(met: Column) -> Column:
        """The score of a party from ``met``, the sum of the scores at the other end of its transactions."""
        return ((1 - spread) * F.col("confirmed") + spread * met) / F.col("transactions")

    def pairs_with(scored: DataFrame, column: str) -> DataFrame:
        """``pairs`` with the merchant's score from ``column``."""
        return pairs.join(scored.select("merchant", F.col(column).alias("other")), "merchant")

    # Chebyshev's iteration: the next scores go beyond the updated ones, by weights that suit errors which
    # an update multiplies by 0 to spread^2. It needs about half the rounds of updates alone.
    kept = spread ** 2
    weight, ratio = 1.0, kept / (2 - kept)
    scored = merchants.withColumns({"score": F.lit(0.0), "before": F.lit(0.0)})
    while True:
        users = pairs_with(scored, "score").select("merchant", "n", score(F.sum(F.col("n") * F.col("other")).over(user)).alias("other"))
        met = users.groupBy("merchant").agg(F.sum(F.col("n") * F.col("other")).alias("met"))
        ahead = F.col("score") + (F.col("updated") - F.col("score")) / (1 - kept / 2)
        scored = _written(scored.join(met, "merchant").withColumn("updated", score(F.col("met"))).select(
            "merchant", "transactions", "confirmed", "updated", F.col("score").alias("before"),
            (F.col("before") + weight * (ahead - F.col("before"))).alias("score")), "risk-merchants")
        change = F.abs(F.col("updated") - F.col("before"))
        most, share, least, reached = scored.where("updated <> 0 or before <> 0").agg(
            F.max(change), F.max(change / F.greatest(F.abs("updated"), F.abs("before"))),
            F.min("updated"), F.count_if(F.col("before") == 0)).first()
        # An update leaves at most spread^2 of the greatest error. So this bounds the error of the updated scores,
        # once fraud has reached everyone connected to it. Very small scores may end at the precision of doubles.
        if least is None or (not reached and (most * kept / (1 - kept) <= error * least or share <= 1e-12)):
            break
        weight = 1 / (1 - ratio ** 2 / 2) if weight == 1 else 1 / (1 - weight * ratio ** 2 / 4)
    # Users are means of these scores and of their own fraud, so their error is no greater.
    users = _written(pairs_with(scored, "updated").groupBy("user_id", "transactions", "confirmed").agg(
        F.sum(F.col("n") * F.col("other")).alias("met")).select(
        F.lit("user").alias("kind"), F.col("user_id").alias("name"), "transactions", "confirmed", score(F.col("met")).alias("score")), "risk-users")
    pairs.unpersist()
    return users.unionByName(scored.select(
        F.lit("merchant").alias("kind"), F.col("merchant").alias("name"), "transactions", "confirmed", F.col("updated").alias("score")))
