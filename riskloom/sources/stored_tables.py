"""Stored tables that later runs build on, safe against writes that die half-way.

Numbered folders such as ``load=3`` count only once Spark has marked them as complete. A
``KeyedTable`` adds a commit for each change, which lists the folder that holds each bucket of keys:
a merge rewrites only the buckets that it touches, and nobody sees it before its commit is complete.
One writer at a time may change a table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def numbered_folders(spark: SparkSession, root: str, key: str, complete: bool = True) -> list[int]:
    """The numbers of the ``key=number`` folders below ``root``, ascending; with ``complete`` only of whole writes."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    found = [status.getPath() for status in files.listStatus(path)
             if status.isDirectory() and status.getPath().getName().startswith(f"{key}=")]
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return sorted(int(each.getName().split("=", 1)[1]) for each in found if not complete or files.exists(done(each, "_SUCCESS")))


def next_number(spark: SparkSession, root: str, key: str) -> int:
    """A number above all existing ones, those of interrupted writes included."""
    return max(numbered_folders(spark, root, key, complete=False), default=0) + 1


class KeyedTable:
    """A Parquet table below ``path`` with one row for each value of ``key``, spread over ``buckets``.

    The number of buckets is fixed by the first write. Choose it so that a bucket is some 100 MB.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int = 16):
        self.spark, self.path, self.key = spark, path, key
        self.buckets = buckets
        if commits := numbered_folders(spark, f"{path}/commits", "commit"):
            self.buckets = self._commit(commits[-1])[0]["buckets"]

    def _commit(self, number: int) -> list:
        return self.spark.read.parquet(f"{self.path}/commits/commit={number}").orderBy("bucket").collect()

    def _folders(self) -> dict[int, str]:
        commits = numbered_folders(self.spark, f"{self.path}/commits", "commit")
        return {row["bucket"]: row["folder"] for row in self._commit(commits[-1]) if row["folder"]} if commits else {}

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("int").alias("bucket")

    def _read(self, folders: list[str]) -> DataFrame | None:
        return self.spark.read.parquet(*[f"{self.path}/{folder}" for folder in folders]) if folders else None

    def read(self, keys: DataFrame | None = None) -> DataFrame | None:
        """The table as of its last complete change, or only the buckets that may hold ``keys``; None if there are none."""
        folders = self._folders()
        if keys is not None:
            wanted = {row["bucket"] for row in keys.select(self._bucket()).distinct().collect()}
            folders = {bucket: folder for bucket, folder in folders.items() if bucket in wanted}
        return self._read(list(folders.values()))

    def _write(self, rows: DataFrame, kind: str) -> tuple[str, list[int]]:
        root = f"{kind}/change={next_number(self.spark, f'{self.path}/{kind}', 'change')}"
        rows.withColumn("bucket", self._bucket()).repartition("bucket").write.partitionBy("bucket").parquet(f"{self.path}/{root}")
        return root, numbered_folders(self.spark, f"{self.path}/{root}", "bucket", complete=False)

    def merge(self, changes: DataFrame, merged: Callable[[DataFrame | None, DataFrame], DataFrame],
              check: Callable[[DataFrame], None] | None = None) -> DataFrame | None:
        """Apply ``changes`` and return the whole table.

        ``merged`` gets the stored rows (None if there are none) and the changes of the touched
        buckets, and gives their new rows. ``check`` sees these before they count, and may raise.
        """
        incoming, touched = self._write(changes, "incoming")
        if not touched:
            return self.read()
        folders = self._folders()
        arrived = self._read([f"{incoming}/bucket={bucket}" for bucket in touched])
        stored = self._read([folders[bucket] for bucket in touched if bucket in folders])
        data, written = self._write(merged(stored, arrived), "data")
        new = {bucket: f"{data}/bucket={bucket}" for bucket in written}
        if check and new:
            check(self._read(list(new.values())))
        self._publish({bucket: folder for bucket, folder in folders.items() if bucket not in touched} | new)
        return self.read()

    def _publish(self, folders: dict[int, str]) -> None:
        number = next_number(self.spark, f"{self.path}/commits", "commit")
        rows = [(bucket, folder, self.buckets) for bucket, folder in folders.items()] or [(None, None, self.buckets)]
        self.spark.createDataFrame(rows, "bucket int, folder string, buckets int").coalesce(1).write.parquet(
            f"{self.path}/commits/commit={number}")
