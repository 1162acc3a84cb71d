"""Strict number parsing of text fields.

Reports parse a number only for the rows they select, and a selected field
that is not a number fails the job: a silently skipped bad value would change
a mean or a range without anyone noticing.  The failure does not depend on the
session's ANSI setting: the text is held against a pattern and ``raise_error`` stops
the task with the offending text in the message.  The pattern is needed because a cast
also reads texts such as ``' 5 '``, ``5d`` or ``inf``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A decimal number: optional sign, digits with at most one point before, among or
# after them, an optional exponent; or the words NaN and Infinity, signed or not.
DECIMAL_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parsed(c: Column, kind: str, pattern: str) -> Column:
    # The type is known when the query is planned, so numeric columns are not tested as text.
    return F.when((F.typeof(c) != "string") | c.cast("string").rlike(pattern), c.try_cast(kind))


def measure_or_null(c: Column | str) -> Column:
    """Text to double; NULL for anything that is not a decimal number."""
    return _parsed(_col(c), "double", DECIMAL_PATTERN)


def year_or_null(c: Column | str) -> Column:
    """Text to int; NULL for anything that is not a run of digits, or too large."""
    return _parsed(_col(c), "int", INTEGER_PATTERN)


def _required(c: Column, parsed: Column, message: str) -> Column:
    error = F.raise_error(F.concat(F.lit(f"{message}: '"), c.cast("string"), F.lit("'")))
    return F.when(c.isNotNull(), F.coalesce(parsed, error))


def parse_measure(c: Column | str, name: str = "value") -> Column:
    """Text to double; NULL stays NULL and any other non-number fails.

    Accepts forms such as ``1.5E8``, ``NaN`` and ``Infinity``.  Applied to a
    column that is already numeric it is a plain cast.
    """
    return _required(_col(c), measure_or_null(c), f"not a number in {name}")


def parse_year(c: Column | str, name: str = "year") -> Column:
    """Text to int (``'02007'`` gives 2007); NULL stays NULL, bad text fails."""
    return _required(_col(c), year_or_null(c), f"not an integer in {name}")


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL so that ``min``/``max`` skip it, as ``<`` and ``>`` do."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an optionally signed run of decimal digits."""
    return _col(c).rlike(INTEGER_PATTERN)


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a decimal number (see ``DECIMAL_PATTERN``)."""
    return _col(c).rlike(DECIMAL_PATTERN)
