"""Every version of a trade record across deliveries, with the time it was valid.

A record is known by its country, year, commodity code and flow.  Later deliveries replace its other fields.  The
history keeps what was known when, so a report can be made again as it would have been on any past day.

A stored history holds one row for each delivery of an item, not only its versions.  A file that arrives late can then
correct the past: its records take their place in time, and versions are derived anew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradestat.schema import FIELDS
from tradestat.sinks.tables import read_snapshot, snapshot_ids, write_snapshot
from tradestat.sources.lines import SEPARATOR, accepted_records

ITEM = ("country", "year", "commodity_code", "flow")
STATE = tuple(f for f in FIELDS if f not in ITEM)
ORDER = ("file_name", "line_no")


def _last_of_each_delivery(states: DataFrame) -> DataFrame:
    """Of an item's records delivered at one moment the last, by file name in byte order, then line number."""
    last = F.max(F.struct(*ORDER, *STATE)).alias("last")
    return states.groupBy(*ITEM, "delivered_at").agg(last).select(*ITEM, "delivered_at", "last.*")


def delivered_states(lines: DataFrame, sep: str = SEPARATOR) -> DataFrame:
    """One row for each item and moment of delivery: what that delivery says about the item.

    Records without one of the four fields that name an item are left out.  Combined before the exchange, a record
    delivered a million times costs one row for each task and moment.
    """
    records = accepted_records(lines, sep, keep=(*ORDER, "delivered_at"))
    return _last_of_each_delivery(records.dropna(subset=list(ITEM)))


def versions(states: DataFrame) -> DataFrame:
    """The ten fields, ``valid_from`` and ``valid_to`` of each version; the current one has no ``valid_to``.

    A delivery begins a version unless it repeats what the one before it said.
    """
    in_time = Window.partitionBy(*ITEM).orderBy("delivered_at")
    state = F.struct(*STATE)
    changed = states.withColumn("_before", F.lag(state).over(in_time)).where(F.col("_before").isNull() | ~state.eqNullSafe(F.col("_before")))
    return changed.select(
        *FIELDS, F.col("delivered_at").alias("valid_from"), F.lead("delivered_at").over(in_time).alias("valid_to")
    )


def add_deliveries(spark: SparkSession, lines: DataFrame, path: str, sep: str = SEPARATOR) -> str:
    """Add delivered files to the history stored at ``path``, in any order; returns the id of its new state.

    Adding a file again changes nothing.  Readers see the old state until the new one is complete.
    """
    new = delivered_states(lines, sep)
    if snapshot_ids(spark, path):
        new = _last_of_each_delivery(read_snapshot(spark, path).unionByName(new))
    return write_snapshot(new, path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions in the stored history."""
    return versions(read_snapshot(spark, path))


def valid_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The ten fields of the records valid at a time; a time without a zone is UTC."""
    moment = moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)
    at = F.timestamp_micros(F.lit(round(moment.timestamp() * 1_000_000)))
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*FIELDS)
