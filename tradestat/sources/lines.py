"""Parsing delivered trade lines into ten-field records.

A delivered file is a header line followed by data lines of ten fields
separated by ``;``.  The rules, applied line by line:

* a final carriage return is not part of the line;
* line 1 of every file is skipped, whatever it holds -- never the first line
  of an input split, so results do not depend on how files are split;
* a line is split at every separator with no quoting or escaping, empty
  fields at the end are removed, and the line is accepted only if exactly ten
  fields remain;
* an accepted line's fields are kept as their exact text, an empty field
  becoming NULL.

Everything here is a per-row column expression over a lines DataFrame
(``file_name``, ``line_no``, ``line``): a pure map stage with no shuffle, fused
by whole-stage code generation.

Each data line is split once.  Its status (accepted, too few or too many
fields) comes from the raw field array: the number of raw fields, whether the
tenth is empty, and -- only on the rare longer lines -- whether anything
follows it.  The exact field count of a rejected line needs its trailing
separators trimmed, which is dearer, so it is computed for rejected lines
only.

The fields and the status are produced by a generator (``inline`` of a
one-row array), so filters on them stay above it: Catalyst cannot copy the
``split`` into each predicate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestat.functions.text import missing_to_null, strip_line_end
from tradestat.schema import FIELDS, HEADER_LINE_NO, RECORD_WIDTH

SEPARATOR = ";"

# Reasons a data line is quarantined.
TOO_FEW = "too_few_fields"
TOO_MANY = "too_many_fields"
ACCEPTED = "accepted"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _check_separator(sep: str) -> int:
    if len(sep) != 1 or sep in "\r\n":
        raise ValueError(f"the separator must be one character other than a line end, not {sep!r}")
    return len(sep.encode("utf-8"))


# Characters with a meaning in Java regular expressions.
_REGEX_META = set(".$|()[]{}^?*+\\")


def _literal_regex(sep: str) -> str:
    """A Java regex matching the one-character ``sep`` literally.

    ``split`` takes a regex; a plain character, or a backslash before a
    metacharacter, lets Java's ``String.split`` take its fast path instead of
    compiling a pattern for every line.
    """
    return "\\" + sep if sep in _REGEX_META else sep


def skip_header(lines: DataFrame) -> DataFrame:
    """Data lines: every line but line 1 of its file, whatever line 1 holds."""
    return lines.where(F.col("line_no") != HEADER_LINE_NO)


def separator_count(line: Column | str, sep: str = SEPARATOR) -> Column:
    """Separators on a line, from byte lengths (no character counting)."""
    width = _check_separator(sep)
    line = _col(line)
    gap = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(sep), F.lit("")))
    return gap if width == 1 else (gap / F.lit(width)).cast("int")


def field_count(line: Column | str, sep: str = SEPARATOR) -> Column:
    """Fields on a line after removing empty trailing fields; a blank line has 0.

    This exact count trims the trailing separators, which costs more than
    classifying a line from its field array (see :func:`parsed_lines`); it is
    meant for rejected lines.
    """
    _check_separator(sep)
    s = strip_line_end(_col(line))
    body = F.rtrim(s, F.lit(sep))
    inner = separator_count(body, sep)
    return (inner + F.least(F.octet_length(body), F.lit(1))).cast("int")


def split_fields(line: Column | str, sep: str = SEPARATOR) -> Column:
    """The fields of a line (final carriage return removed) as an array.

    Trailing empty fields are kept; on an accepted line the first ten
    elements are its fields and any further ones are empty.
    """
    _check_separator(sep)
    return F.split(strip_line_end(_col(line)), _literal_regex(sep), -1)


def _status_of_fields(f: Column) -> Column:
    """Status of a line from its raw field array (trailing empty fields kept).

    With ``m`` raw fields, the line keeps exactly ten after removing trailing
    empty ones when ``m >= 10``, the tenth is not empty and every field after
    it is empty; it keeps more than ten when some field after the tenth is
    not empty.  The tail is only inspected on the rare lines with ``m > 10``.
    """
    m = F.size(f)
    tail = F.array_join(F.slice(f, RECORD_WIDTH + 1, F.greatest(m - RECORD_WIDTH, F.lit(1))), "")
    tail_empty = (m <= RECORD_WIDTH) | (tail == "")
    return (
        F.when((m >= RECORD_WIDTH) & (F.get(f, RECORD_WIDTH - 1) != "") & tail_empty, F.lit(ACCEPTED))
        .when((m > RECORD_WIDTH) & ~tail_empty, F.lit(TOO_MANY))
        .otherwise(F.lit(TOO_FEW))
    )


def parsed_lines(
    lines: DataFrame,
    sep: str = SEPARATOR,
    keep: tuple[str, ...] = ("file_name", "line_no"),
    with_header: bool = False,
) -> DataFrame:
    """Every data line as ``keep`` columns, the ten fields and its ``_status``.

    Each line is split once; the fields and the status come out of one
    generator, so later filters (on the status or on any field) run on its
    output instead of re-splitting the line.  With ``with_header`` line 1 of
    each file is kept too, with a NULL status, for per-file summaries that
    must list files holding only a header.
    """
    data = lines if with_header else skip_header(lines)
    parts = data.select(*keep, F.col("line_no").alias("_line_no"), split_fields("line", sep).alias("_f"))
    f = F.col("_f")
    status = _status_of_fields(f)
    if with_header:
        status = F.when(F.col("_line_no") != HEADER_LINE_NO, status)
    record = F.struct(
        *[F.col(k) for k in keep],
        *[missing_to_null(F.get(f, i)).alias(n) for i, n in enumerate(FIELDS)],
        status.alias("_status"),
    )
    return parts.select(F.inline(F.array(record)))


def accepted_records(lines: DataFrame, sep: str = SEPARATOR, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Accepted data lines as records: ``keep`` columns then the ten fields.

    Only ``line_no``, ``line`` and the ``keep`` columns are read from
    ``lines``, so a columnar scan reads nothing else.
    """
    return parsed_lines(lines, sep, keep).where(F.col("_status") == ACCEPTED).drop("_status")


def read_trade_files(lines: DataFrame, sep: str = SEPARATOR) -> DataFrame:
    """Accepted records keyed by ``file_name`` and ``line_no``.

    Repeated lines and re-sent files are all kept: every accepted line is one
    record.
    """
    return accepted_records(lines, sep, keep=("file_name", "line_no"))


def quarantined_lines(lines: DataFrame, sep: str = SEPARATOR) -> DataFrame:
    """Rejected data lines: ``file_name, line_no, line, n_fields, reason``.

    ``line`` is the text without a final carriage return.  Every data line is
    either accepted by :func:`read_trade_files` or listed here, once per
    occurrence.
    """
    parsed = parsed_lines(lines, sep, keep=("file_name", "line_no", "line"))
    rejected = parsed.where(F.col("_status") != ACCEPTED)
    return rejected.select(
        "file_name",
        "line_no",
        strip_line_end(F.col("line")).alias("line"),
        field_count("line", sep).alias("n_fields"),
    ).withColumn("reason", F.when(F.col("n_fields") < RECORD_WIDTH, F.lit(TOO_FEW)).otherwise(F.lit(TOO_MANY)))
