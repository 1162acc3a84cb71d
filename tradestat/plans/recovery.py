"""Win back rejected lines whose only fault is an empty category or a quoted separator."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestat.functions.text import missing_to_null
from tradestat.schema import FIELDS, RECORD_WIDTH
from tradestat.session import store
from tradestat.sinks.tables import publish_together, read_together
from tradestat.sources.lines import SEPARATOR, quarantined_lines, read_trade_files


def split_quoted(line: Column, sep: str = SEPARATOR) -> Column:
    """The fields of a line whose separators do not count between two quotation marks; NULL if a mark has no partner.

    Empty fields at the end are kept.  A field that begins and ends with a mark loses these two.
    """
    mark = re.escape(sep)
    # The possessive repeats never step back, so long lines cost no more than their length.
    fields = F.regexp_extract_all(F.concat(line, F.lit(sep)), F.lit(f'((?:[^"{mark}]++|"[^"]*+")*+){mark}'), F.lit(1))
    bare = F.transform(fields, lambda f: F.regexp_replace(f, r'(?s)^"(.*)"\z', "$1"))
    return F.when(F.length(F.regexp_replace(line, '[^"]', "")) % 2 == 0, bare)


def usual_categories(records: DataFrame) -> DataFrame:
    """``commodity_code, usual``: the category that most records of a code hold, in a tie the first in byte order."""
    held = records.where(F.col("commodity_code").isNotNull() & F.col("category").isNotNull())
    counts = held.groupBy("commodity_code", "category").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct(-F.col("n"), "category"))["category"]
    return counts.groupBy("commodity_code").agg(best.alias("usual"))


def recover_rejected_lines(spark: SparkSession, lines: DataFrame, path: str, sep: str = SEPARATOR) -> str:
    """Publish the recovered records and the lines that stay rejected at ``path``; returns the id of this state.

    A line is recovered if it has exactly ten fields once separators between quotation marks are passed over.  A
    missing category is filled with the usual one of the line's commodity code among accepted records; a line for which
    there is none stays rejected.  Accepted records are only read.  See :func:`read_recovered` and
    :func:`read_still_rejected`; each rejected line is in exactly one of the two.
    """
    rejected = quarantined_lines(lines, sep).withColumn("fields", split_quoted(F.col("line"), sep))
    whole = F.coalesce(F.size("fields") == RECORD_WIDTH, F.lit(False))
    named = rejected.select(
        "file_name", "line_no", "line", "n_fields", "reason", whole.alias("whole"),
        *(missing_to_null(F.get("fields", i)).alias(name) for i, name in enumerate(FIELDS)),
    )
    usual = store(usual_categories(read_trade_files(lines, sep)), "usual_categories")
    tried = store(
        named.join(usual, "commodity_code", "left")
        .withColumn("category_filled", F.col("category").isNull())
        .withColumn("category", F.coalesce("category", "usual")),
        "tried_lines",
    )
    good = F.col("whole") & F.col("category").isNotNull()
    return publish_together(
        spark,
        {
            "recovered": tried.where(good).select("file_name", "line_no", *FIELDS, "category_filled"),
            "rejected": tried.where(~good).select("file_name", "line_no", "line", "n_fields", "reason"),
        },
        path,
    )


def read_recovered(spark: SparkSession, path: str, state: str | None = None) -> DataFrame:
    """``file_name, line_no``, the ten fields and ``category_filled`` of every recovered line."""
    return read_together(spark, path, "recovered", state)


def read_still_rejected(spark: SparkSession, path: str, state: str | None = None) -> DataFrame:
    """The lines that could not be recovered, with the columns of the quarantine."""
    return read_together(spark, path, "rejected", state)
