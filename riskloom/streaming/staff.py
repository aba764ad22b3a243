"""Apply staff CSV files to the master table as they land, each file once.

Files land as line records; a landed chunk holds whole files. Each micro-batch validates its
files exactly as the batch job does and merges the accepted ones, in (landed_at, file_name) order,
into the stored master. Only the buckets of keys that the files name are rewritten. A repeated
micro-batch merges the same rows again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import master_sync as ms
from riskloom.sources.schemas import FILE_LINES
from riskloom.sources.stored_tables import KeyedTable
from riskloom.streaming import common

KEY = "serial_number"


def master_sync(spark: SparkSession, landing: str, initial_master: DataFrame, stored: str,
                quarantine: str, checkpoint: str, available_now: bool = True) -> None:
    """Keep the master stored at ``stored`` up to date; it starts as ``initial_master``."""
    def process(batch: DataFrame, epoch: int) -> None:
        master = KeyedTable(spark, stored, KEY)
        if master.read() is None:
            master.merge(initial_master.select(*ms.MASTER_COLUMNS), lambda _, rows: rows)
        rows, rejected = ms.accepted_rows(batch)
        common.write_slice(rejected, quarantine, "epoch", epoch)
        master.merge(rows, lambda old, new: ms.apply_files(initial_master.limit(0) if old is None else old, new))

    s = common.landing_stream(spark, landing, FILE_LINES)
    common.run(s.writeStream.foreachBatch(process), checkpoint, available_now)


def current_master(spark: SparkSession, stored: str) -> DataFrame:
    master = KeyedTable(spark, stored, KEY).read()
    if master is None:
        raise ValueError(f"no master under {stored}")
    return master.select(*ms.MASTER_COLUMNS)
