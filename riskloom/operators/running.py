"""Running values per key over time, where one key may hold most rows.

A window over a whole key would put all rows of a hot key in one task. Keys are therefore split into
parts, such as days. Windows run inside the parts, and what the earlier parts add up to comes from a
table with one row for each part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_earlier(rows: DataFrame, key: list[str], part: str, combine: Callable[[str], Column], *names: str) -> DataFrame:
    """Add ``<name>_before``: column ``name`` combined over all earlier parts of the row's key, NULL if there are none.

    ``combine`` must give the same result over parts as over rows, such as sum, max or min. Keys and
    parts must not be NULL. There may be nearly as many parts as rows, so they are never broadcast.
    """
    earlier = Window.partitionBy(*key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*key, part).agg(*[combine(name).alias(name) for name in names])
    before = parts.select(*key, part, *[combine(name).over(earlier).alias(f"{name}_before") for name in names])
    return rows.join(before.hint("merge"), [*key, part])
