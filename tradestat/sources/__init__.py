"""Readers: raw delivered files, delivered-line tables, record and fact tables."""

from tradestat.sources.files import read_text_folder, scan_lines
from tradestat.sources.lines import (
    accepted_records,
    field_count,
    parsed_lines,
    quarantined_lines,
    read_trade_files,
    skip_header,
    split_fields,
)
from tradestat.sources.records import (
    facts_as_records,
    load_table,
    records_from_rows,
    text_records,
    typed_trade_rows,
)

__all__ = [
    "read_text_folder",
    "scan_lines",
    "accepted_records",
    "field_count",
    "parsed_lines",
    "quarantined_lines",
    "read_trade_files",
    "skip_header",
    "split_fields",
    "facts_as_records",
    "load_table",
    "records_from_rows",
    "text_records",
    "typed_trade_rows",
]
