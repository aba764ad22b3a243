"""Dated versions of API users' profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.running import with_earlier

PROFILE = ("username", "email", "company")


def profile_versions(fields: DataFrame) -> DataFrame:
    """A row for each time a user's username, email or company differs from the sighting just before.

    ``fields`` has every sighting of every user, as from ``user_fields``. Returning to older values is
    a new version too. ``valid_to`` is NULL for the current one.
    """
    seen = fields.select("id", F.to_date("order_key.fetched_at").alias("day"), "order_key",
                         F.struct("order_key", F.struct(*PROFILE).alias("profile")).alias("sighting"))
    in_day = Window.partitionBy("id", "day").orderBy("order_key")
    before = F.coalesce(F.lag("sighting").over(in_day), "sighting_before")
    compared = with_earlier(seen, ["id"], "day", F.max, "sighting").withColumn("before", before)
    changed = compared.where(F.col("before").isNull() | ~F.col("before.profile").eqNullSafe(F.col("sighting.profile")))
    order = Window.partitionBy("id").orderBy("order_key")
    return changed.select("id", F.row_number().over(order).alias("version"), "sighting.profile.*",
                          F.col("order_key.fetched_at").alias("valid_from"), F.lead("order_key.fetched_at").over(order).alias("valid_to"))
