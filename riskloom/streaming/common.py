"""Shared stream plumbing: landing-folder sources, triggers and idempotent sink writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskloom.sources.stored_tables import numbered_folders

# Stateful operators keep their state in RocksDB so it spills to local disk and scales with
# the number of shuffle partitions rather than executor heap.
STATE_STORE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure_streaming(spark: SparkSession) -> None:
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) or \
            "HDFSBackedStateStoreProvider" in spark.conf.get("spark.sql.streaming.stateStore.providerClass"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE_PROVIDER)


def landing_stream(spark: SparkSession, landing: str, schema: StructType,
                   max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A streaming scan of every file below ``landing`` (sub-folders included)."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.format(fmt).load(landing)


def run(writer, checkpoint: str, available_now: bool = True,
        processing_time: str = "5 seconds") -> StreamingQuery:
    """Start a query; with ``available_now`` it processes what has landed and stops."""
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic overwrite); others stay."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def write_slice(df: DataFrame, root: str, key: str, value: int) -> None:
    """Write ``df`` as the ``key=value`` folder of a partitioned table, replacing that folder.

    Writing one folder (rather than a dynamic overwrite of the root) lets a job read the other
    slices of the same table in the same plan.
    """
    df.write.mode("overwrite").parquet(f"{root}/{key}={value}")


def read_slices(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.option("basePath", root).parquet(root)


def slice_values(spark: SparkSession, root: str, key: str) -> list[int]:
    """The ``key=value`` folders below ``root`` that were written to the end (a file-system listing, no data read)."""
    return numbered_folders(spark, root, key)
