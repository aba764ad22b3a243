"""Fraud rules proposed from confirmed reports, with how well they did later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a rule may say about a transaction, in this order.
FACTS = ("route", "merchant", "category", "blacklisted", "velocity", "weekday")


def fact_set(columns: tuple[str, ...] = FACTS) -> Column:
    """An array with one struct (name, value) for each column that isn't NULL."""
    return F.filter(F.array(*[F.struct(F.lit(name).alias("name"), F.col(name).cast("string").alias("value")) for name in columns]),
                    lambda fact: fact["value"].isNotNull())


def subsets(facts: Column, most: int = len(FACTS)) -> Column:
    """All non-empty subsets of an array of at most ``most`` facts, each in the array's order."""
    masks = F.filter(F.sequence(F.lit(1), F.lit((1 << most) - 1)), lambda mask: mask < F.pow(F.lit(2), F.size(facts)))
    return F.transform(masks, lambda mask: F.filter(facts, lambda fact, at: F.getbit(mask, at) == 1))


def mined_rules(examples: DataFrame, least_share: float = 1 / 50) -> DataFrame:
    """Rules that match at least ``least_share`` of the training examples and beat all their parts.

    ``examples`` has the columns of FACTS, ``confirmed``, and ``later`` (true for the test set). Every
    example counts for all subsets of its facts, at most 63, so one aggregation finds all rules
    exactly. A rule's precision must exceed that of the whole training set and of every rule made of
    only some of its facts. ``facts`` holds the rule as data, for ``matching_rules``.
    """
    totals = examples.agg(
        F.count_if(~F.col("later")).alias("examples"), F.count_if(~F.col("later") & F.col("confirmed")).alias("frauds"),
        F.count_if(F.col("later") & F.col("confirmed")).alias("later_frauds")).first()
    counts = examples.select(F.explode(subsets(fact_set())).alias("facts"), "confirmed", "later").groupBy("facts").agg(
        F.count_if(~F.col("later")).alias("matched"), F.count_if(~F.col("later") & F.col("confirmed")).alias("hits"),
        F.count_if("later").alias("later_matched"), F.count_if(F.col("later") & F.col("confirmed")).alias("later_hits"))
    frequent = counts.where((F.col("matched") > 0) & (F.col("matched") / F.lit(totals["examples"] or 1) >= least_share)).withColumn(
        "precision", F.col("hits") / F.col("matched"))
    # Parts of a frequent rule are frequent too, so they are all in the table.
    parts = frequent.select(F.col("facts").alias("rule"), F.explode(subsets(F.col("facts"))).alias("facts")).where("rule <> facts")
    best = parts.join(frequent.select("facts", "precision"), "facts").groupBy(F.col("rule").alias("facts")).agg(
        F.max("precision").alias("best_part"))
    overall = totals["frauds"] / totals["examples"] if totals["examples"] else 0.0
    kept = frequent.join(best, "facts", "left").where(F.col("precision") > F.greatest(F.lit(overall), F.coalesce("best_part", F.lit(0.0))))
    text = F.array_join(F.transform("facts", lambda fact: F.concat(fact["name"], F.lit("="), fact["value"])), " AND ")
    return kept.select(
        text.alias("rule"), "matched", "precision", "later_matched", F.try_divide("later_hits", "later_matched").alias("later_precision"),
        F.try_divide("later_hits", F.lit(totals["later_frauds"])).alias("later_recall"), "facts")


def matching_rules(transactions: DataFrame, rules: DataFrame) -> DataFrame:
    """``transactions`` (with the columns of FACTS) joined with each stored rule that they match."""
    return transactions.withColumn("facts", F.explode(subsets(fact_set()))).join(rules.select("facts", "rule", "precision"), "facts").drop("facts")
