"""Row filters and projections.

Filters compare the uncast text, so they are pushed into the scan (parquet
row groups can be skipped on equality) and numbers are parsed only for the
rows a report selects.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestat.functions.numbers import parse_measure, parse_year
from tradestat.functions.text import missing_to_null
from tradestat.schema import RECORD_WIDTH


def _all(preds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, preds) if preds else F.lit(True)


def filter_required(df: DataFrame, cols: Iterable[str], empty_is_missing: bool = False) -> DataFrame:
    """Rows in which every listed field is present.

    A field is missing when it is NULL, and, with ``empty_is_missing``, also
    when it is empty text (only text columns are tested for that).  NaN is a
    present value; unlike ``dropna`` this keeps it.  Both tests are plain
    column predicates, so they are pushed into a parquet scan.
    """
    types = dict(df.dtypes)
    preds = []
    for c in cols:
        preds.append(F.col(c).isNotNull())
        if empty_is_missing and types.get(c) == "string":
            preds.append(F.col(c) != F.lit(""))
    return df.where(_all(preds))


def filter_equals(df: DataFrame, **values: object) -> DataFrame:
    """Rows whose fields equal the given values exactly (case-sensitive), ANDed."""
    return df.where(_all([F.col(c) == F.lit(v) for c, v in values.items()]))


def filter_field_count(df: DataFrame, fields_col: str = "f", n: int = RECORD_WIDTH) -> DataFrame:
    """Rows with exactly ``n`` fields; empty fields at the end do not count."""
    last = F.array_max(F.transform(fields_col, lambda x, i: F.when(x != "", i + 1).otherwise(0)))
    return df.where(last == n)


def project_fields(df: DataFrame, names: dict[str, int], fields_col: str = "f") -> DataFrame:
    """Named columns picked by position from a field array; empty text is NULL.

    ``get`` returns NULL past the end of a short array instead of failing.
    """
    return df.select(*[missing_to_null(F.get(F.col(fields_col), i)).alias(name) for name, i in names.items()])


def project_transaction(df: DataFrame) -> DataFrame:
    """Typed transaction columns: ``year int, country string, trade_value double``."""
    return df.select(
        parse_year(F.col("year")).alias("year"),
        F.col("country"),
        parse_measure(F.col("trade_value"), "trade_value").alias("trade_value"),
    )
