"""Merchant spellings matched to the merchant registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def folded(text: str) -> Column:
    """A text in lower case, without white space at its ends and with single spaces inside."""
    return F.lower(F.trim(F.regexp_replace(text, r"[ \t\n\r]+", " ")))


def matched_names(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Each distinct merchant spelling of ``records`` (seq, merchant) with its registry merchant, if any.

    The same text matches first, then the same folded text; of several such merchants, the smallest
    text is taken. ``records`` may repeat a seq, which counts once.
    """
    spellings = records.where("merchant is not null").select("merchant", "seq").distinct().groupBy("merchant").agg(
        F.count("*").alias("records")).withColumn("folded", folded("merchant"))
    named = registry.where("merchant is not null").groupBy("merchant").agg(F.max("blacklisted").alias("blacklisted"))
    exact = named.select("merchant", F.struct("merchant", "blacklisted").alias("exact"))
    alike = named.groupBy(folded("merchant").alias("folded")).agg(F.min(F.struct("merchant", "blacklisted")).alias("alike"))
    found = F.coalesce("exact", "alike")
    return spellings.join(exact, "merchant", "left").join(alike, "folded", "left").select(
        "merchant", "records",
        F.when(F.col("exact").isNotNull(), "exact").when(F.col("alike").isNotNull(), "folded").otherwise("none").alias("match"),
        found["merchant"].alias("registry_merchant"), found["blacklisted"].alias("blacklisted"))
