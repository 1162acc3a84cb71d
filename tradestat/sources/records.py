"""Record tables: ten text fields, or typed facts.

* ``text_records`` takes the ten fields of a text table as stored; the
  reports treat NULL and empty text alike as missing.
* ``records_from_rows`` normalizes a ten-field text table: NULL or the empty
  string is missing (NULL); all other text is kept exactly.
* ``typed_trade_rows`` converts text records into typed ones, failing on bad
  number text in year, trade_value or amount.
* ``facts_as_records`` presents a typed table as records for the reports:
  year becomes its decimal digits; measures stay numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestat.functions.numbers import parse_measure, parse_year
from tradestat.functions.text import missing_to_null
from tradestat.schema import FIELDS


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def text_records(rows: DataFrame) -> DataFrame:
    """The ten fields of a text record table, as stored.

    The reports treat NULL and empty text alike as missing, so they read the
    stored columns directly and their filters reach the scan.
    """
    return rows.select(*[F.col(f) for f in FIELDS])


def records_from_rows(rows: DataFrame) -> DataFrame:
    """The ten fields with empty text turned into NULL; other columns are dropped."""
    return rows.select(*[missing_to_null(F.col(f).cast("string")).alias(f) for f in FIELDS])


def typed_trade_rows(rows: DataFrame) -> DataFrame:
    """Typed records: year int, trade_value and amount double, the rest text.

    One row per input row.  Weight stays text (it may be ``n/a``).  A
    non-missing year, trade_value or amount that is not a number fails the
    query.
    """
    rec = records_from_rows(rows)
    typed = {
        "year": parse_year(F.col("year"), "year"),
        "trade_value": parse_measure(F.col("trade_value"), "trade_value"),
        "amount": parse_measure(F.col("amount"), "amount"),
    }
    return rec.select(*[typed.get(f, F.col(f)).alias(f) for f in FIELDS])


def facts_as_records(facts: DataFrame) -> DataFrame:
    """A typed fact table shaped as records for the reports.

    Year's text is its decimal digits; trade_value and amount stay doubles
    (the reports' parsing is then a no-op cast); NULL is a missing field.
    """
    return facts.select(
        *[
            (F.col(f).cast("string") if f == "year" else F.col(f)).alias(f)
            for f in FIELDS
        ]
    )
