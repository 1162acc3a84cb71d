"""The typed trade table, built from delivered files and published with its quarantine.

Reports that read a typed table stop at the first number they cannot read.  This job takes such
records out before: it parses delivered files once, leaves out files that were sent again, types every field
and sets aside the records whose year, value or quantity is not a number, with the text at fault.

Both results are published in one step (see :func:`tradestat.sinks.tables.publish_together`), so no reader sees a new
table beside an old quarantine, and running the job again replaces both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestat.functions.numbers import measure_or_null, year_or_null
from tradestat.plans.quality import resent_files
from tradestat.schema import FIELDS
from tradestat.session import store
from tradestat.sinks.tables import publish_together, read_together
from tradestat.sources.lines import SEPARATOR, read_trade_files

TRADE, QUARANTINE = "trade", "quarantine"

# Fields that hold numbers.  A record is set aside for a bad text in one of the first three; a bad weight is
# common and no report reads it, so it only becomes NULL.
TYPED = {"year": year_or_null, "trade_value": measure_or_null, "amount": measure_or_null}


def _is_bad(field: str) -> Column:
    return F.col(field).isNotNull() & TYPED[field](field).isNull()


def _bad_fields() -> Column:
    """``field, value`` for each field of a record that should be a number and is not."""
    found = [F.when(_is_bad(f), F.struct(F.lit(f).alias("field"), F.col(f).alias("value"))) for f in TYPED]
    return F.filter(F.array(*found), lambda x: x.isNotNull())


def typed_records(records: DataFrame) -> DataFrame:
    """``file_name, line_no`` and ten typed fields of the records without a bad number."""
    good = records.where(~(_is_bad("year") | _is_bad("trade_value") | _is_bad("amount")))
    types = {**TYPED, "weight": measure_or_null}
    return good.select("file_name", "line_no", *(types[f](f).alias(f) if f in types else F.col(f) for f in FIELDS))


def bad_numbers(records: DataFrame) -> DataFrame:
    """``file_name, line_no, field, value``: one row for each bad number of a record."""
    found = records.select("file_name", "line_no", F.explode(_bad_fields()).alias("bad"))
    return found.select("file_name", "line_no", "bad.field", "bad.value")


def build_trade_table(spark: SparkSession, lines: DataFrame, path: str, sep: str = SEPARATOR) -> str:
    """Publish the typed table and its quarantine at ``path``; returns the id of this state.

    Every accepted record of ``lines`` is in exactly one place: in a file that repeats an earlier one (see
    :func:`tradestat.plans.quality.resent_files`), in the table, or in the quarantine.  A bad number never fails the job.
    """
    copies = store(resent_files(lines).select("file_name"), "copies")
    records = read_trade_files(lines.join(copies, "file_name", "left_anti"), sep)
    return publish_together(spark, {TRADE: typed_records(records), QUARANTINE: bad_numbers(records)}, path)


def read_trade_table(spark: SparkSession, path: str, state: str | None = None) -> DataFrame:
    """The published typed table; :func:`tradestat.plans.jobs.reports_from_stored_table` reads it."""
    return read_together(spark, path, TRADE, state)


def read_quarantine(spark: SparkSession, path: str, state: str | None = None) -> DataFrame:
    """The bad numbers that were set aside for the published table."""
    return read_together(spark, path, QUARANTINE, state)
