"""Column names and schemas of the trade record in its three forms."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten fields of a trade record, in the order they appear on a delivered line.
FIELDS: tuple[str, ...] = (
    "country",
    "year",
    "commodity_code",
    "commodity",
    "flow",
    "trade_value",
    "weight",
    "unit",
    "amount",
    "category",
)

# Columns of a delivered-lines table: one row per physical line of a file.
LINE_COLUMNS: tuple[str, ...] = ("file_name", "line_no", "line", "delivered_at")

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
        T.StructField("delivered_at", T.TimestampType(), True),
    ]
)

# Ten-field text records: every field is kept as the exact text delivered.

# Typed trade facts.
FACT_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("commodity_code", T.StringType(), True),
        T.StructField("commodity", T.StringType(), True),
        T.StructField("flow", T.StringType(), True),
        T.StructField("trade_value", T.DoubleType(), True),
        T.StructField("weight", T.DoubleType(), True),
        T.StructField("unit", T.StringType(), True),
        T.StructField("amount", T.DoubleType(), True),
        T.StructField("category", T.StringType(), True),
    ]
)

# Line 1 of every delivered file; it is skipped whatever it holds.
HEADER_LINE_NO = 1

# Number of fields an accepted line must have.
RECORD_WIDTH = len(FIELDS)

# Report lines returned by the report jobs.
REPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)
