"""Report files: one sorted, tab-separated UTF-8 text file in a new folder.

A report is an aggregate with one row per group, so its size is bounded by
the number of groups, not by the input.  It is gathered into one partition
and sorted there, which writes exactly one ordered part file.  The folder
must not exist: the write fails rather than replace an earlier report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _ordered_lines(df: DataFrame, line: Column, order: Sequence[Column]) -> DataFrame:
    """The report's lines in one partition, in report order."""
    keys = [f"_k{i}" for i in range(len(order))]
    return (
        df.select(line.alias("value"), *[o.alias(k) for o, k in zip(order, keys)])
        .repartition(1)
        .sortWithinPartitions(*keys)
        .select("value")
    )


def write_report(df: DataFrame, path: str, line: Column, order: Sequence[Column]) -> None:
    """Write ``line`` for every row of ``df``, ordered by ``order``, to ``path``."""
    _ordered_lines(df, line, order).write.mode("errorifexists").option("encoding", "UTF-8").text(path)


def report_lines(df: DataFrame, report: str, line: Column, order: Sequence[Column]) -> DataFrame:
    """``report, line_no, line`` for the lines :func:`write_report` writes.

    The lines sit in one sorted partition, exactly as they are written, so a
    row id taken right after the sort is the 0-based line index.
    """
    return _ordered_lines(df, line, order).select(
        F.lit(report).alias("report"),
        (F.monotonically_increasing_id() + 1).cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )


def read_report_lines(spark: SparkSession, path: str, report: str) -> DataFrame:
    """Lines of a written report file, numbered in file order."""
    from tradestat.sources.files import scan_lines

    return scan_lines(spark, path).select(
        F.lit(report).alias("report"), F.col("line_no").cast("int").alias("line_no"), "line"
    )
