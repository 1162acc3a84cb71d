"""Rewriting a table of many small batches into few large files while it is read and written.

Continuous ingestion stores each micro-batch as a snapshot of its own, so a table grows by many small files.
:func:`compact` copies runs of neighbouring batches into one snapshot each, named by the batches it stands for.
Nothing else changes: the marker that Spark writes last makes a copy count, and from then on readers take it in place of its
batches (see :func:`tradestat.sinks.tables.current_batches`).  So a reader sees every record once at any moment, batches that
arrive meanwhile are kept, and a copy that was interrupted is never read.

Replaced files stay, because a reader that started earlier may still need them.  :func:`replaced_snapshots` lists
them for the retention job that cleans the store.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tradestat.sinks.tables import Batches, current_batches, new_snapshot_id, snapshot_ids, write_snapshot

TARGET_BYTES = 128 << 20


@dataclass(frozen=True)
class Stored:
    """A snapshot that readers take, with its size and number of data files."""

    batches: Batches
    size: int
    files: int


def _measured(spark: SparkSession, path: str, batches: Batches) -> Stored:
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/snapshot={batches.snapshot}")
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(folder)
    return Stored(batches, found.getLength(), max(1, found.getFileCount() - 1))  # one is the marker


def runs_to_merge(stored: list[Stored], target_bytes: int) -> list[list[Stored]]:
    """Runs of neighbouring snapshots that would need fewer files together.

    Snapshots whose files are large already are left alone, so a table that is compacted often is not copied as a
    whole each time.
    """
    runs: list[list[Stored]] = [[]]
    for one in stored:
        if one.size / one.files >= target_bytes / 2:
            runs.append([])
        else:
            runs[-1].append(one)
    return [r for r in runs if sum(x.files for x in r) > -(-sum(x.size for x in r) // target_bytes)]


def compact(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES) -> list[str]:
    """Merge small files of a table stored batch by batch; returns the ids of the new snapshots.

    A job that was stopped is simply run again.
    """
    written = []
    stored = [_measured(spark, path, b) for b in current_batches(spark, path)]
    for run in runs_to_merge(stored, target_bytes):
        rows = _read(spark, path, [x.batches.snapshot for x in run])
        # Each task reads about as much as one file shall hold, so nothing is exchanged.
        files = max(1, -(-sum(x.size for x in run) // target_bytes))
        merged = Batches(run[0].batches.first, run[-1].batches.last, "")
        written.append(write_snapshot(rows.coalesce(files), path, merged.name(new_snapshot_id())))
    return written


def _read(spark: SparkSession, path: str, snapshots: list[str]) -> DataFrame:
    base = path.rstrip("/")
    return spark.read.option("basePath", base).parquet(*[f"{base}/snapshot={s}" for s in snapshots]).drop("snapshot")


def replaced_snapshots(spark: SparkSession, path: str) -> list[str]:
    """Folders of finished snapshots that new readers no longer take.

    They can be removed once every reader has ended that started before the last compaction.
    """
    used = {b.snapshot for b in current_batches(spark, path)}
    return [f"{path.rstrip('/')}/snapshot={s}" for s in snapshot_ids(spark, path) if s not in used]
