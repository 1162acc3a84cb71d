"""Orderings of results and transactions.

Report results are small (one row per group), so they are sorted globally.
``sort_transactions`` orders a whole table without a single-task window:

1. rows get a tie-breaking row id, so even one key holding a third of all rows
   is spread over several range partitions (equal rows are interchangeable,
   so the tie-break does not change the result);
2. ``repartitionByRange`` plus ``sortWithinPartitions`` order the table, and
   ``checkpoint`` fixes that layout so positions stay stable if a task is
   re-run on another executor;
3. a per-partition count table (one row per partition) gives each
   partition's offset, and a row's index within its partition comes from
   ``monotonically_increasing_id`` on the checkpointed, ordered partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradestat.functions.formatting import utf16_sort_key
from tradestat.session import materialize

SORT_KEYS = ("year", "country", "trade_value")


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Ordered by the keys' text (UTF-8 byte order)."""
    return df.orderBy(*keys)


def sort_by_year_country(df: DataFrame, year: str = "year", country: str = "country") -> DataFrame:
    """Ordered by numeric year, then country by UTF-16 code units."""
    return df.orderBy(F.col(year).cast("int"), utf16_sort_key(country))


def sort_transactions(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Transactions with year, country and trade_value present, numbered in order.

    Order: year ascending, country by UTF-8 bytes, trade_value ascending with
    NaN after every number (Spark's double order).  ``num_partitions`` fixes
    the number of ranges; by default adaptive execution chooses it from the
    data size.

    Returns ``pos`` (1-based), ``year``, ``country``, ``trade_value``;
    partition ``i`` holds the ``i``-th range, each partition in order, so
    writing it gives part files whose concatenation in name order is ordered.
    """
    rows = df.where(F.col("year").isNotNull() & F.col("country").isNotNull() & F.col("trade_value").isNotNull()).select(
        F.col("year").cast("int").alias("year"),
        F.col("country"),
        F.col("trade_value").cast("double").alias("trade_value"),
        F.monotonically_increasing_id().alias("_tie"),
    )
    order = [*SORT_KEYS, "_tie"]
    # Without an explicit count, adaptive execution sizes the range partitions
    # from the data (merging only neighbouring ranges, so the order holds).
    ranged = rows.repartitionByRange(num_partitions, *order) if num_partitions else rows.repartitionByRange(*order)
    ordered = materialize(
        ranged.sortWithinPartitions(*order)
        .select(*SORT_KEYS, F.spark_partition_id().alias("_part"))
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    indexed = ordered.select(
        *SORT_KEYS,
        "_part",
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias("_i"),
    )
    # One row per partition: a bounded broadcast that keeps the ordered layout.
    return indexed.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_i") + 1).cast("long").alias("pos"), *SORT_KEYS
    )
