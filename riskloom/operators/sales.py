"""Sales-line cleaning and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sales_lines(sales_rows: DataFrame) -> DataFrame:
    """Rows with equal ``line_id`` are copies of one line."""
    return sales_rows.distinct()


def with_clean_reason(lines: DataFrame) -> DataFrame:
    """``reason`` for rejecting a line (NULL product, empty product, NULL amount) and ``kept``.

    Whitespace-only products and amount 0 are kept.
    """
    reason = (F.when(F.col("product").isNull(), F.lit("null_product"))
              .when(F.col("product") == "", F.lit("empty_product"))
              .when(F.col("amount").isNull(), F.lit("null_amount")))
    return lines.withColumn("reason", reason).withColumn("kept", F.col("reason").isNull())


def with_revenue(clean: DataFrame) -> DataFrame:
    """``total_revenue = amount * quantity`` as a 64-bit integer (NULL quantity gives NULL)."""
    return clean.withColumn("total_revenue", F.col("amount").cast("long") * F.col("quantity").cast("long"))


def revenue_totals(classified: DataFrame) -> DataFrame:
    """Clean and rejected line counts and the revenue total of clean lines (0 when none)."""
    rev = F.when(F.col("kept"), F.col("amount").cast("long") * F.col("quantity").cast("long"))
    return classified.agg(F.count_if("kept").alias("clean_rows"),
                          F.count_if(~F.col("kept")).alias("rejected_rows"),
                          F.coalesce(F.sum(rev), F.lit(0)).cast("long").alias("total_revenue"))
