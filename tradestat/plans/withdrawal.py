"""Taking wrongly delivered files back out of a stored record table.

The table is a folder with ``records``, stored batch by batch, and ``withdrawn``, lists of file names.  A withdrawal
writes one list and rewrites no record: from the moment its marker exists, readers leave all of its files out, and ingestion
does not store them again.  A withdrawal or ingestion that was stopped is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradestat.sinks.tables import current_batches, new_snapshot_id, read_batches, snapshot_ids, write_snapshot
from tradestat.sources.lines import read_trade_files


def withdrawn_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_name`` of every file withdrawn so far."""
    folders = [f"{path}/withdrawn/snapshot={s}" for s in snapshot_ids(spark, f"{path}/withdrawn")]
    if not folders:
        return spark.createDataFrame([], "file_name string")
    return spark.read.schema("file_name string").parquet(*folders).distinct()


def withdraw_files(spark: SparkSession, files: DataFrame, path: str) -> None:
    """Withdraw the files named in column ``file_name``; names that the table does not hold change no row."""
    write_snapshot(files.select("file_name").distinct(), f"{path}/withdrawn")


def add_files(spark: SparkSession, lines: DataFrame, path: str) -> None:
    """Store the accepted records of delivered files that are neither stored yet nor withdrawn.

    A file is stored as a whole by one run; only one run may add files at a time.
    """
    known = withdrawn_files(spark, path)
    batches = current_batches(spark, f"{path}/records")
    if batches:
        known = known.union(read_batches(spark, f"{path}/records").select("file_name").distinct())
    number = batches[-1].last + 1 if batches else 0
    new = read_trade_files(lines.join(known, "file_name", "left_anti"))
    write_snapshot(new, f"{path}/records", f"{number:012d}-{new_snapshot_id()}")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The stored records of all files that are not withdrawn."""
    return read_batches(spark, f"{path}/records").join(withdrawn_files(spark, path), "file_name", "left_anti")
