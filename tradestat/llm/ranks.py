"""Consecutive numbers for the rows of each group, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradestat.session import materialize, store


def ranked(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """All rows with ``rank``, their place in the group from 0, and ``total``, the group's number of rows.

    ``group`` may not be null.  Rows equal in all of ``order`` get different ranks, in any order.
    """
    by = [group, *order]
    ordered = materialize(
        rows.repartitionByRange(*by)
        .sortWithinPartitions(*by)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at"))
    )
    # One row for each task and group in it.
    counts = ordered.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_first"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        group,
        "_part",
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_start"),
        F.sum("_rows").over(whole).alias("total"),
    )
    placed = ordered.join(store(starts, "starts"), [group, "_part"])
    return placed.select(*rows.columns, (F.col("_at") + F.col("_start")).alias("rank"), "total")
