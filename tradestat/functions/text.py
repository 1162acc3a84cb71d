"""Text helpers for delivered lines and text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_line_end(c: Column | str) -> Column:
    """Drop one final carriage return (a CRLF file's line end)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def missing_to_null(c: Column | str) -> Column:
    """An empty text field is missing: it becomes NULL; other text is kept exactly."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(c, F.lit(""))


def compose(c: Column | str) -> Column:
    """The text in composed Unicode form (NFC).

    Spark has no function for this, so ICU4J, which it ships, is called once for each row; apply it to distinct texts
    rather than to every record.
    """
    c = F.col(c) if isinstance(c, str) else c
    # With false as second argument, only canonically equal texts become equal.
    return F.call_function("java_method", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(False))
