"""Stored summaries of delivery months, from which country figures of any range of months are read.

A summary has one row for each country: counts, sums, extremes, and two sketches of fixed size, one of the trade
values and one of the commodity codes.  All of these merge, so a range of months needs their summaries only and never the
records again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradestat.functions.numbers import nan_to_null, parse_measure
from tradestat.sinks.tables import snapshot_ids, write_snapshot
from tradestat.sources.lines import SEPARATOR, accepted_records

# Size of the value sketch: a median is off by about 0.2% of the ranks, however many months are merged.
VALUES_KEPT = 2_000

# Base-2 logarithm of the code sketch's size: a number of codes is off by about 1%.
CODES_SIZE = 14


def month_summaries(lines: DataFrame, sep: str = SEPARATOR) -> DataFrame:
    """One row for each month of delivery (its first day, in UTC) and country."""
    records = accepted_records(lines, sep, keep=("delivered_at",)).where(
        F.col("country").isNotNull() & F.col("delivered_at").isNotNull()
    )
    utc = F.to_utc_timestamp("delivered_at", F.current_timezone())
    rows = records.select(
        F.trunc(utc.cast("date"), "month").alias("month"),
        "country",
        parse_measure("trade_value", "trade_value").alias("value"),
        "commodity_code",
    )
    number = nan_to_null("value")
    return rows.groupBy("month", "country").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("value").alias("n_values"),
        F.sum("value").alias("total"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
        F.kll_sketch_agg_double(number, VALUES_KEPT).alias("values"),
        F.hll_sketch_agg("commodity_code", CODES_SIZE).alias("codes"),
    )


def store_month_summaries(lines: DataFrame, path: str, sep: str = SEPARATOR) -> str:
    """Summarise the delivery months of ``lines`` and store them at ``path``; returns the id of the new state.

    ``lines`` must hold every line delivered in the months it touches.  Their summaries replace older ones of
    the same months; other months stay as they are.  A late file belongs to the month in which it arrived, so
    it never changes an earlier month.
    """
    return write_snapshot(month_summaries(lines, sep), path)


def read_month_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The newest stored summary of each month."""
    base = path.rstrip("/")
    stored = spark.read.option("basePath", base).parquet(*(f"{base}/snapshot={i}" for i in snapshot_ids(spark, path)))
    newest = F.max("snapshot").over(Window.partitionBy("month"))
    return stored.withColumn("newest", newest).where(F.col("snapshot") == F.col("newest")).drop("snapshot", "newest")


def figures_of_months(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``country, n, avg_value, min_value, max_value, median_value, n_codes`` over a range of delivery months.

    The months of ``first`` and ``last`` are included.  Numbers of records, means and extremes are exact; a NaN
    makes a mean NaN and is ignored elsewhere.  The median is a value whose rank is off by less than 1%,
    ``n_codes`` is off by less than 5%.
    """
    within = summaries.where(F.col("month").between(F.lit(first.replace(day=1)), F.lit(last.replace(day=1))))
    merged = within.groupBy("country").agg(
        F.sum("n").alias("n"),
        F.try_divide(F.sum("total"), F.sum("n_values")).alias("avg_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.kll_merge_agg_double("values", VALUES_KEPT).alias("values"),
        F.hll_sketch_estimate(F.hll_union_agg("codes")).alias("n_codes"),
    )
    # An empty sketch has no median.
    median = F.when(F.col("min_value").isNotNull(), F.kll_sketch_get_quantile_double("values", F.lit(0.5)))
    return merged.select("country", "n", "avg_value", "min_value", "max_value", median.alias("median_value"), "n_codes")
