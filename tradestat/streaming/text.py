"""Continuous ingestion and running reports over raw delivered text files.

The stream reads new text files from a landing folder.  Each micro-batch is
a static DataFrame of whole new files, so its lines are numbered with the
same per-split method as the batch reader and parsed by the same rules.  The
batch's accepted records and quarantined lines are written as snapshots
tagged with the batch id: a batch re-run after a failure writes the same
content again under the same batch id, and readers take one attempt per
batch (:func:`tradestat.sinks.tables.read_batches`), so every line is stored
or quarantined exactly once across stops and restarts.

Running reports over raw files work the same way: each micro-batch writes
the partial aggregates of its records (counts, sums, extremes -- all of them
combine across batches), tagged with the batch id, and the current result
rolls the partials of all batches up.  The partial table has one row per
report group per batch, so the roll-up stays small; a selected value that is
not a number stops the stream with a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradestat.plans.combined import Params, combined_aggregate, report_result, roll_up
from tradestat.session import materialize
from tradestat.sinks.tables import new_snapshot_id, read_batches, write_snapshot
from tradestat.sources.files import number_lines, text_scan_columns
from tradestat.sources.lines import SEPARATOR, accepted_records, quarantined_lines, read_trade_files
from tradestat.streaming.aggregates import LINE_REPORTS, bad_numbers

MONTH_COUNTS = "delivery_month_line_counts"

# Running reports over raw text files and the report each one keeps current.
TEXT_STREAM_REPORTS: dict[str, str] = {
    "stream_country_count": "country_count_report",
    "stream_year_counts": "year_count_report",
    "stream_category_counts": "category_count_report",
    "stream_flow_counts": "flow_count_report",
    "stream_country_mean_value": "country_mean_value_report",
    "stream_flow_mean_value": "country_flow_mean_value_report",
    "stream_value_extremes": "country_value_extremes_report",
    "stream_amount_ranges": "amount_range_report",
}


def stream_text_files(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files of ``landing`` as a stream of raw lines with their split offsets."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing).select(*text_scan_columns())


def start_text_ingest(
    spark: SparkSession,
    landing: str,
    records_path: str,
    quarantine_path: str,
    checkpoint: str,
    sep: str = SEPARATOR,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ingesting raw text files that land in ``landing``."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch)
        tag = f"{batch_id:012d}-{new_snapshot_id()}"
        write_snapshot(read_trade_files(lines, sep), records_path, tag)
        write_snapshot(quarantined_lines(lines, sep), quarantine_path, tag)

    writer = (
        stream_text_files(spark, landing, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(ingest)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def start_text_report(
    spark: SparkSession,
    landing: str,
    report: str,
    output_path: str,
    checkpoint: str,
    sep: str = SEPARATOR,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    **params: str,
) -> StreamingQuery:
    """Start a running report over raw text files.

    ``report`` is a key of :data:`TEXT_STREAM_REPORTS` or of
    :data:`tradestat.streaming.aggregates.LINE_REPORTS` (a file's modification time stands for its
    delivery time).
    """
    known = Params(**{k: v for k, v in params.items() if k in ("country", "year", "flow") and v is not None})
    session_tz = spark.conf.get("spark.sql.session.timeZone")

    def publish(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch)
        if report in LINE_REPORTS:
            partial = LINE_REPORTS[report][0](lines, session_tz, sep)
        else:
            name = TEXT_STREAM_REPORTS[report]
            records = accepted_records(lines, sep, keep=())
            partial = materialize(combined_aggregate(records, known).where(F.col("report") == name))
            if partial.where(F.col("bad") > 0).limit(1).count():
                raise ValueError(f"{report}: a selected value is not a number (batch {batch_id})")
        write_snapshot(partial.repartition(1), output_path, f"{batch_id:012d}-{new_snapshot_id()}")

    writer = (
        stream_text_files(spark, landing, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def current_text_result(spark: SparkSession, output_path: str, report: str) -> DataFrame:
    """The current rows of a running report over raw text files."""
    partials = read_batches(spark, output_path)
    if report == MONTH_COUNTS:
        return partials.groupBy("month_start").agg(
            *[F.sum(c).cast("long").alias(c) for c in ("files", "accepted", "rejected")]
        )
    if report in LINE_REPORTS:
        return bad_numbers(partials)
    return report_result(roll_up(partials), TEXT_STREAM_REPORTS[report])
