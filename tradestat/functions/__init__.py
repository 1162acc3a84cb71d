"""Column expressions shared by the reports: number parsing and report text."""

from tradestat.functions.formatting import (
    format_double,
    format_line,
    format_range,
    stat_label,
    utf16_sort_key,
)
from tradestat.functions.numbers import (
    is_decimal_text,
    is_integer_text,
    nan_to_null,
    parse_measure,
    parse_year,
)
from tradestat.functions.text import missing_to_null, strip_line_end

__all__ = [
    "format_double",
    "format_line",
    "format_range",
    "stat_label",
    "utf16_sort_key",
    "is_decimal_text",
    "is_integer_text",
    "nan_to_null",
    "parse_measure",
    "parse_year",
    "missing_to_null",
    "strip_line_end",
]
