"""Running reports over arriving files.

Each report is the batch report's aggregate applied to the stream of accepted
records; Structured Streaming keeps the per-group partial aggregates (count,
sum and count for a mean, min and max) in the checkpoint's state store, so
a restart resumes from the last committed batch without loss or double
counting.  No watermark is set: a late file still updates its old groups,
and the state is bounded by the number of groups (years, flows, categories,
countries), not by the input.

After every micro-batch the complete current result -- one row per group --
is written as a new snapshot of the output table, named by the batch id, so a
re-run batch writes identical content and readers take the newest snapshot.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradestat.functions.numbers import parse_measure
from tradestat.operators.aggregates import min_max_by
from tradestat.operators.filters import filter_equals, filter_required
from tradestat.plans import reports as R
from tradestat.plans.quality import bad_number_texts
from tradestat.schema import HEADER_LINE_NO
from tradestat.sinks.tables import new_snapshot_id, read_snapshot, write_snapshot
from tradestat.sources.lines import ACCEPTED, SEPARATOR, accepted_records, parsed_lines


def utc_month_start(ts: Column, session_tz: str) -> Column:
    """First instant of the UTC calendar month of ``ts``, whatever the session time zone."""
    wall_utc = F.to_utc_timestamp(ts, session_tz)
    return F.from_utc_timestamp(F.date_trunc("month", wall_utc), session_tz)


def _value_extremes_state(records: DataFrame, country: str = R.DEFAULT_COUNTRY, year: str = R.DEFAULT_YEAR) -> DataFrame:
    rows = filter_required(filter_equals(records, country=country, year=year), ["trade_value"], empty_is_missing=True)
    return min_max_by(rows, ["country", "year"], parse_measure(F.col("trade_value"), "trade_value"), lo="Min", hi="Max")


def _value_extremes_rows(state: DataFrame) -> DataFrame:
    return state.select("country", "year", "Max", "Min").unpivot(["country", "year"], ["Max", "Min"], "stat", "value")


def _as_is(df: DataFrame) -> DataFrame:
    return df


def delivery_month_counts(lines: DataFrame, session_tz: str = "UTC", sep: str = SEPARATOR) -> DataFrame:
    """Files, accepted and rejected data lines per UTC month of delivery.

    Every file has exactly one line 1, so counting those lines counts files
    without a distinct aggregate (which a stream cannot keep).
    """
    status = F.col("_status")
    return (
        parsed_lines(lines, sep, keep=("line_no", "delivered_at"), with_header=True)
        .select(utc_month_start(F.col("delivered_at"), session_tz).alias("month_start"), "line_no", "_status")
        .groupBy("month_start")
        .agg(
            F.count(F.when(F.col("line_no") == HEADER_LINE_NO, F.lit(1))).alias("files"),
            F.count(F.when(status == ACCEPTED, F.lit(1))).alias("accepted"),
            F.count(F.when(status != ACCEPTED, F.lit(1))).alias("rejected"),
        )
    )


def bad_numbers_by_file(lines: DataFrame, session_tz: str = "UTC", sep: str = SEPARATOR) -> DataFrame:
    """``field, value, file_name, n``: texts that should be numbers and are not, counted for each file.

    Files are kept apart, because a text's number of different files can only be counted exactly if they are
    known by name.  So the state has one row for each such text and file.
    """
    found = bad_number_texts(accepted_records(lines, sep, keep=("file_name",)))
    return found.groupBy("field", "value", "file_name").agg(F.count(F.lit(1)).alias("n"))


def bad_numbers(by_file: DataFrame) -> DataFrame:
    """``field, value, n, files`` from the counts of separate files; counts of one file add up."""
    return by_file.groupBy("field", "value").agg(F.sum("n").alias("n"), F.count_distinct("file_name").alias("files"))


# Running reports over all lines, with more than a record's own fields.
LINE_REPORTS: dict[str, tuple[Callable[[DataFrame, str, str], DataFrame], Callable[[DataFrame], DataFrame]]] = {
    "delivery_month_line_counts": (delivery_month_counts, _as_is),
    "stream_number_text_check": (bad_numbers_by_file, bad_numbers),
}

# Running reports: (aggregate over accepted records, shaping of the current
# result, parameter names).  Shaping runs on each micro-batch's result.
STREAM_REPORTS: dict[str, tuple[Callable[..., DataFrame], Callable[[DataFrame], DataFrame], tuple[str, ...]]] = {
    "stream_country_count": (R.country_transaction_count, _as_is, ("country",)),
    "stream_year_counts": (R.transactions_per_year, _as_is, ()),
    "stream_category_counts": (R.transactions_per_category, _as_is, ()),
    "stream_flow_counts": (R.transactions_per_flow, _as_is, ()),
    "stream_country_mean_value": (R.avg_value_per_year, _as_is, ("country",)),
    "stream_flow_mean_value": (R.avg_flow_value_per_year, _as_is, ("country", "flow")),
    "stream_value_extremes": (_value_extremes_state, _value_extremes_rows, ("country", "year")),
    "stream_amount_ranges": (R.amount_range_per_year_country, _as_is, ()),
}


def start_report(
    lines: DataFrame,
    report: str,
    output_path: str,
    checkpoint: str,
    sep: str = SEPARATOR,
    available_now: bool = True,
    processing_time: str | None = None,
    **params: str,
) -> StreamingQuery:
    """Start a running report over a stream of delivered lines.

    ``report`` is a key of :data:`STREAM_REPORTS` or :data:`LINE_REPORTS`.  The current result is kept in the
    snapshot table at ``output_path``.
    """
    spark = lines.sparkSession
    if report in LINE_REPORTS:
        compute, shape = LINE_REPORTS[report]
        aggregate = compute(lines, spark.conf.get("spark.sql.session.timeZone"), sep)
    else:
        compute, shape, names = STREAM_REPORTS[report]
        aggregate = compute(accepted_records(lines, sep, keep=()), **{k: v for k, v in params.items() if k in names})

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(shape(batch).repartition(1), output_path, f"{batch_id:012d}-{new_snapshot_id()}")

    writer = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def current_result(spark: SparkSession, output_path: str) -> DataFrame:
    """The newest result a running report has published."""
    return read_snapshot(spark, output_path)
