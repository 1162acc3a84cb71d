"""The package's work over delivered files arriving as a stream.

* :func:`stream_lines` reads delivered files (in the delivered-lines form)
  as they land in a folder.
* :func:`start_text_ingest` and :func:`start_text_report` do the same for
  raw delivered text files, whose micro-batches need their lines numbered.
* :func:`start_ingest` stores accepted records and quarantines rejected lines
  with Structured Streaming's file sink: its commit log makes every line
  appear exactly once, across stops and restarts.
* :func:`start_report` keeps a report's running aggregate in the checkpoint's
  state store and writes the current result as a new snapshot after each
  micro-batch; :func:`current_result` reads the newest one.
"""

from tradestat.streaming.aggregates import LINE_REPORTS, STREAM_REPORTS, current_result, start_report
from tradestat.streaming.ingest import start_ingest
from tradestat.streaming.source import stream_lines
from tradestat.streaming.text import (
    TEXT_STREAM_REPORTS,
    current_text_result,
    start_text_ingest,
    start_text_report,
    stream_text_files,
)

__all__ = [
    "LINE_REPORTS",
    "STREAM_REPORTS",
    "TEXT_STREAM_REPORTS",
    "current_result",
    "current_text_result",
    "start_report",
    "start_ingest",
    "start_text_ingest",
    "start_text_report",
    "stream_lines",
    "stream_text_files",
]
