"""Intermediate tables in the shared folder, so that later steps survive lost executors."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import scratch_path

SOURCES = str(Path(__file__).resolve().parents[2])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back: lineage ends at that table."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of a folder. Python workers then find this package where it isn't installed."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", SOURCES)
    return spark.read.parquet(f"{folder}/{name}.parquet")
