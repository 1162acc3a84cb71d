"""Delivered files as a stream of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradestat.schema import LINES_SCHEMA


def stream_lines(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the parquet files that land in ``landing``, oldest files first.

    Each landed file holds delivered lines (``file_name, line_no, line,
    delivered_at``).  The schema is declared, never inferred.  The source
    remembers which files it has read in the query's checkpoint.
    """
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)
