"""Text forms of the written reports.

* Measures print as the shortest decimal that reads back to the same double,
  with at least one fractional digit and scientific notation at 10^7 and above
  or below 10^-3 (``30.0``, ``4.6308849814E10``).  Spark's double-to-string
  cast produces exactly this text.
* Ranges print as ``Min: a, Max: b`` with two decimals rounded half up from the
  shortest decimal text, no grouping, and a configurable decimal separator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_double(c: Column | str) -> Column:
    """Shortest round-trip text of a double (``5.0``, ``1.85235399101E11``)."""
    return _col(c).cast("double").cast("string")


def _two_decimals(c: Column, decimal: str) -> Column:
    # A missing extreme prints as NaN, the text a double NaN has.
    text = F.format_string("%.2f", F.coalesce(c.cast("double"), F.lit(float("nan"))))
    return text if decimal == "." else F.translate(text, ".", decimal)


def format_range(lo: Column | str, hi: Column | str, decimal: str = ",") -> Column:
    """``Min: <lo>, Max: <hi>`` with two decimals and ``decimal`` as separator."""
    return F.concat(
        F.lit("Min: "), _two_decimals(_col(lo), decimal), F.lit(", Max: "), _two_decimals(_col(hi), decimal)
    )


def format_line(*cols: Column | str) -> Column:
    """Fields joined by tabs: one line of a report."""
    return F.concat_ws("\t", *[_col(c).cast("string") for c in cols])


def stat_label(stat: Column | str, year: Column | str, country: Column | str) -> Column:
    """Label of an extremes line, e.g. ``Max Transaction in 2016 for Brazil``."""
    return F.format_string("%s Transaction in %s for %s", _col(stat), _col(year), _col(country))


def utf16_sort_key(c: Column | str) -> Column:
    """Binary key whose byte order is the text's UTF-16 code-unit order.

    Spark compares strings by UTF-8 bytes, which differs from UTF-16 order only
    for characters outside the Basic Multilingual Plane.
    """
    return F.encode(_col(c), "UTF-16BE")
