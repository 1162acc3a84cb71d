"""What newly delivered files changed in the reports.

The reports are not run twice.  One pass aggregates the records for all reports, apart for files delivered before
and since a given time.  The first part alone gives the old reports; both parts together give the new ones.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestat.plans.combined import Params, combined_aggregate, report_result, roll_up
from tradestat.plans.jobs import DEFAULT_DECIMAL, REPORT_JOBS, REPORT_NAMES
from tradestat.session import materialize
from tradestat.sources.lines import SEPARATOR, accepted_records

# Means of the same values, added in another order, differ by no more than this share.
SUMMATION_ERROR = 1e-12
MEAN_REPORTS = ("country_mean_value_report", "country_flow_mean_value_report")


@dataclass
class Changes:
    """Changed report lines, and the reports that could not be compared."""

    rows: DataFrame
    failed: dict[str, str]


def _items(aggregates: DataFrame, names: Sequence[str], decimal: str, value: str) -> DataFrame:
    """``report, item`` and the item's value: the lines of the reports, cut at their last tab."""
    lines = [
        report_result(aggregates, name).select(F.lit(name).alias("report"), REPORT_JOBS[name].line(decimal).alias("line"))
        for name in names
    ]
    text = F.substring_index("line", "\t", -1)
    item = F.substring("line", F.lit(1), F.length("line") - F.length(text) - 1)
    return reduce(DataFrame.union, lines).select("report", item.alias("item"), text.alias(value))


def report_changes_since(
    lines: DataFrame,
    since: dt.datetime,
    reports: Sequence[str] | None = None,
    sep: str = SEPARATOR,
    decimal: str = DEFAULT_DECIMAL,
    **params: str,
) -> Changes:
    """``report, item, old_value, new_value`` for each report line that is new or has another value.

    Compared are the reports over files delivered before ``since`` and over all files.  ``old_value`` is NULL if the
    old report lacks the item.  A report that selects a value that is not a number is named in ``failed`` and
    gives no rows.  ``since`` without a time zone is UTC.
    """
    names = list(reports or REPORT_NAMES)
    unknown = [n for n in names if n not in REPORT_JOBS]
    if unknown:
        raise ValueError(f"unknown reports: {unknown}; choose from {list(REPORT_NAMES)}")
    moment = since if since.tzinfo else since.replace(tzinfo=dt.timezone.utc)
    is_new = F.col("delivered_at") >= F.timestamp_micros(F.lit(round(moment.timestamp() * 1_000_000)))
    records = accepted_records(lines, sep, keep=("delivered_at",)).withColumn("is_new", is_new)
    known = Params(**{k: v for k, v in params.items() if v is not None})
    # One row for each line of a report, at most two.
    parts = materialize(combined_aggregate(records, known, by=("is_new",)).where(F.col("report").isin(names)))
    failing = {r.report for r in parts.where(F.col("bad") > 0).select("report").distinct().collect()}
    failed = {n: "a selected value is not a number" for n in names if n in failing}
    sound = [n for n in names if n not in failing] or names[:1]
    parts = parts.where(~F.col("report").isin(list(failing)))

    new = _items(roll_up(parts), sound, decimal, "new_value")
    old = _items(roll_up(parts.where(~F.col("is_new"))), sound, decimal, "old_value")
    before, after = (F.col(c).try_cast("double") for c in ("old_value", "new_value"))
    same_mean = F.col("report").isin(*MEAN_REPORTS) & (F.abs(after - before) <= SUMMATION_ERROR * F.abs(before))
    same = F.col("old_value").eqNullSafe(F.col("new_value")) | F.coalesce(same_mean, F.lit(False))
    changed = new.join(old, ["report", "item"], "left").where(~same)
    return Changes(changed.select("report", "item", "old_value", "new_value"), failed)
