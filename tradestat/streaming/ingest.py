"""Continuous ingestion: accepted records and quarantined lines, exactly once.

Two streaming queries read the same landing folder, each with its own
checkpoint: one appends accepted records to the record table, the other
appends rejected lines to the quarantine.  Both use the parquet file sink,
whose metadata log lists exactly the files of committed micro-batches, so a
batch re-run after a crash replaces its uncommitted output instead of adding
a second copy; readers see every line once.  Parsing is a stateless map, so
neither query keeps state beyond its source and sink logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradestat.sources.lines import SEPARATOR, quarantined_lines, read_trade_files


def start_ingest(
    lines: DataFrame,
    records_path: str,
    quarantine_path: str,
    checkpoint: str,
    sep: str = SEPARATOR,
    available_now: bool = True,
    processing_time: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the record and quarantine streams over a stream of delivered lines.

    With ``available_now`` the queries process what has landed and stop;
    otherwise they run on ``processing_time`` triggers until stopped.
    """

    def start(df: DataFrame, path: str, name: str) -> StreamingQuery:
        writer = df.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=processing_time or "1 minute"
        )
        return writer.start(path)

    return (
        start(read_trade_files(lines, sep), records_path, "records"),
        start(quarantined_lines(lines, sep), quarantine_path, "quarantine"),
    )
