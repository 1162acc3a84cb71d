"""Spark session settings and shared working folders.

Intermediate tables and stream checkpoints go under the folder the cluster
names in ``spark.checkpoint.dir``; this must be shared storage on a cluster.
Only when it is unset (a local run) does :func:`work_root` create one.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# SQL settings that suit every job of the package: adaptive execution
# coalesces the small aggregate shuffles and splits skewed partitions;
# timestamps are UTC.  They are applied only where the cluster or the user has
# not set the key, so ``spark-submit --conf`` always wins.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "tradestat",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session; ``conf`` is applied as given, defaults only where unset."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    # Batch jobs need no web UI; a caller can still turn it on through ``conf``.
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    given = spark.sparkContext.getConf()
    for key, value in DEFAULT_CONF.items():
        if key not in (conf or {}) and not given.contains(key):
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a fresh one.

    On a cluster it must be set, because executors share no local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tradestat-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and cut its lineage with a reliable checkpoint.

    The checkpoint is written under the session's checkpoint folder (shared
    storage on a cluster), so a lost executor does not force recomputing the
    plan.  Used for small intermediate tables: aggregates with one row per
    group, per-file and per-split tables, and the ordered transaction layout.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_concurrently(tasks: dict[str, Callable[[], object]], max_workers: int = 8) -> dict[str, str | None]:
    """Run independent Spark actions from a thread pool; return each one's error text or None.

    Spark schedules jobs submitted from several threads side by side, so
    small jobs (writing a report of a few hundred rows) fill the executors
    together instead of one after another.
    """
    if not tasks:
        return {}

    def attempt(fn: Callable[[], object]) -> str | None:
        try:
            fn()
        except Exception as exc:  # the caller reports which task failed
            text = str(exc)
            return text.splitlines()[0] if text else type(exc).__name__
        return None

    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(attempt, fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def work_root(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/tradestat/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared working folder and return the stored table.

    Like :func:`materialize`, and Spark then knows the table's size, so joins with it are
    planned by bytes: a small table is broadcast, a large one is not.
    """
    path = work_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
