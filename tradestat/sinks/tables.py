"""Snapshot tables: rerunnable outputs that never delete anything.

A table is a folder of snapshots, ``<path>/snapshot=<id>``, each written in
full by one run (or, for a table appended by a stream, by one micro-batch;
see :func:`read_batches`).  Ids sort by creation time, and readers take the newest
snapshot, so running a job again replaces what readers see without appending
a second copy and without removing earlier files.  A snapshot counts only once its
``_SUCCESS`` marker exists, which Spark writes last; what an interrupted write left is
never read.

Several tables that belong together can share one snapshot, see :func:`publish_together`: its marker is written after all
of them, so readers see all of a run or nothing.
"""

from __future__ import annotations

import re
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tradestat.session import run_concurrently

_SNAPSHOT = re.compile(r"/snapshot=([^/]+)/")
_BATCHES = re.compile(r"(\d+)(?:to(\d+))?-")


@dataclass(frozen=True)
class Batches:
    """The micro-batches that a snapshot holds: one, or a run of them after compaction."""

    first: int
    last: int
    snapshot: str

    def name(self, suffix: str) -> str:
        """The id of a snapshot with these batches."""
        return f"{self.first:012d}to{self.last:012d}-{suffix}"


def new_snapshot_id() -> str:
    """A sortable, unique snapshot id: UTC time to the microsecond plus a random suffix."""
    now = time.time()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now)) + f"{int(now % 1 * 1e6):06d}"
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, path: str, snapshot_id: str | None = None) -> str:
    """Write ``df`` as a new snapshot of the table at ``path``; return its id."""
    sid = snapshot_id or new_snapshot_id()
    marked = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    marked.mode("errorifexists").parquet(f"{path.rstrip('/')}/snapshot={sid}")
    return sid


def snapshot_ids(spark: SparkSession, path: str) -> list[str]:
    """Ids of the finished snapshots of a table, oldest first; lists markers, not data files."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/snapshot=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(_SNAPSHOT.search(f.getPath().toString())[1] for f in found)


def current_batches(spark: SparkSession, path: str) -> list[Batches]:
    """The snapshots that together hold every batch of an append-by-batch table once, in order.

    Snapshot ids of such a table start with the zero-padded batch id; a
    batch written twice (a retry after a failure) has identical content in
    both attempts, so the first committed attempt is taken.  A snapshot with a run of batches
    stands for all of them.
    """
    matches = [(_BATCHES.match(sid), sid) for sid in snapshot_ids(spark, path)]
    found = [Batches(int(m[1]), int(m[2] or m[1]), sid) for m, sid in matches if m]
    chosen: list[Batches] = []
    for one in sorted(found, key=lambda b: (b.first, -b.last, b.snapshot)):
        if not chosen or one.first > chosen[-1].last:
            chosen.append(one)
    return chosen


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All batches of an append-by-batch table, each once; see :func:`current_batches`."""
    base = path.rstrip("/")
    folders = [f"{base}/snapshot={b.snapshot}" for b in current_batches(spark, path)]
    return spark.read.option("basePath", base).parquet(*folders).drop("snapshot")


def read_snapshot(spark: SparkSession, path: str, snapshot_id: str | None = None) -> DataFrame:
    """The given snapshot of a table, or its newest one."""
    sid = snapshot_id or snapshot_ids(spark, path)[-1]
    return spark.read.parquet(f"{path.rstrip('/')}/snapshot={sid}")


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Everything stored at ``path``, however it was written.

    That is the newest snapshot of a batch job, every batch of a stream that writes
    snapshots, or the files of a stream that appends to one folder.
    """
    ids = snapshot_ids(spark, path)
    batches = [i for i in ids if _BATCHES.match(i)]
    whole = [i for i in ids if i not in batches]
    if not ids:
        return spark.read.parquet(path)
    if not batches:
        return read_snapshot(spark, path, whole[-1])
    stored = read_batches(spark, path)
    return stored.unionByName(read_snapshot(spark, path, whole[-1])) if whole else stored


def publish_together(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> str:
    """Write several tables and let readers see them in one step; returns the id of this state.

    Each is a folder of the same snapshot.  If one fails, readers keep the state before.
    """
    sid = new_snapshot_id()
    folder = f"{path.rstrip('/')}/snapshot={sid}"
    outcomes = run_concurrently({name: (lambda n=name: tables[n].write.parquet(f"{folder}/{n}")) for name in tables})
    if errors := {name: error for name, error in outcomes.items() if error is not None}:
        raise RuntimeError(f"nothing was published: {errors}")
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).create(marker).close()
    return sid


def read_together(spark: SparkSession, path: str, name: str, state: str | None = None) -> DataFrame:
    """One of the tables published together, in the given state or the newest one."""
    return spark.read.parquet(f"{path.rstrip('/')}/snapshot={state or snapshot_ids(spark, path)[-1]}/{name}")
