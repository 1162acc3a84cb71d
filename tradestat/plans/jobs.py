"""Whole jobs: reports written as files, ingestion, ordered output.

A report job computes one of the eight reports, writes it as a sorted
tab-separated file into a new folder, and returns the report's rows.  The
report's aggregate is checkpointed before anything is written: it is one row
per group (small), a bad number fails the job at that point with nothing
written, and writing and returning then reuse it instead of recomputing.

``all_reports_job`` parses the input once and computes every chosen report
in that same pass (one scan, one shuffle; see :mod:`tradestat.plans.combined`).
A report that fails writes nothing and the others still run; the job reports
which ones failed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestat.functions.formatting import format_double, format_line, format_range, stat_label, utf16_sort_key
from tradestat.operators.sorting import sort_transactions
from tradestat.plans import reports as R
from tradestat.plans.combined import Params, combined_aggregate, report_result
from tradestat.schema import REPORT_LINE_SCHEMA
from tradestat.session import materialize, run_concurrently, work_root
from tradestat.sinks.reports import report_lines, write_report
from tradestat.sinks.tables import new_snapshot_id, read_snapshot, write_snapshot
from tradestat.sources.lines import SEPARATOR, accepted_records, quarantined_lines, read_trade_files
from tradestat.sources.records import facts_as_records

DEFAULT_DECIMAL = ","


def _measure_text(c: str) -> Column:
    # A missing extreme (all values NaN) prints as NaN, like a NaN mean.
    return F.coalesce(format_double(c), F.lit("NaN"))


@dataclass(frozen=True)
class ReportJob:
    """How one report is computed, rendered as lines and ordered in its file."""

    compute: Callable[..., DataFrame]
    params: tuple[str, ...]
    line: Callable[[str], Column]
    order: Callable[[], list[Column]]


# The eight report jobs, in their conventional order, with their defaults:
# country 'Brazil', year '2016', flow 'Export', decimal separator ','.
REPORT_JOBS: dict[str, ReportJob] = {
    "country_count_report": ReportJob(
        R.country_transaction_count, ("country",), lambda d: format_line("country", "n"), lambda: [F.col("country")]
    ),
    "year_count_report": ReportJob(
        R.transactions_per_year, (), lambda d: format_line("year", "n"), lambda: [F.col("year")]
    ),
    "category_count_report": ReportJob(
        R.transactions_per_category, (), lambda d: format_line("category", "n"), lambda: [F.col("category")]
    ),
    "flow_count_report": ReportJob(
        R.transactions_per_flow, (), lambda d: format_line("flow", "n"), lambda: [F.col("flow")]
    ),
    "country_mean_value_report": ReportJob(
        R.avg_value_per_year, ("country",), lambda d: format_line("year", _measure_text("avg_value")), lambda: [F.col("year")]
    ),
    "country_value_extremes_report": ReportJob(
        R.value_extremes,
        ("country", "year"),
        lambda d: format_line(stat_label("stat", "year", "country"), _measure_text("value")),
        lambda: [F.when(F.col("stat") == "Max", F.lit(0)).otherwise(F.lit(1))],
    ),
    "country_flow_mean_value_report": ReportJob(
        R.avg_flow_value_per_year,
        ("country", "flow"),
        lambda d: format_line("year", _measure_text("avg_value")),
        lambda: [F.col("year")],
    ),
    "amount_range_report": ReportJob(
        R.amount_range_per_year_country,
        (),
        lambda d: format_line("year", "country", format_range("min_amount", "max_amount", d)),
        lambda: [F.col("year"), utf16_sort_key("country")],
    ),
}

REPORT_NAMES: tuple[str, ...] = tuple(REPORT_JOBS)


def _params(job: ReportJob, params: dict) -> dict:
    return {k: params[k] for k in job.params if params.get(k) is not None}


def run_report(
    records: DataFrame,
    name: str,
    output: str,
    decimal: str = DEFAULT_DECIMAL,
    **params: str,
) -> DataFrame:
    """Compute report ``name`` over ``records``, write it to ``output``, return its rows."""
    job = REPORT_JOBS[name]
    result = materialize(job.compute(records, **_params(job, params)))
    write_report(result, output, job.line(decimal), job.order())
    return result


def report_job(
    spark: SparkSession,
    lines: DataFrame,
    name: str,
    output: str | None = None,
    sep: str = SEPARATOR,
    decimal: str = DEFAULT_DECIMAL,
    **params: str,
) -> DataFrame:
    """One whole report job over delivered lines; ``output`` defaults to a new work folder."""
    out = output or f"{work_root(spark, 'reports')}/{name}"
    return run_report(accepted_records(lines, sep, keep=()), name, out, decimal, **params)


@dataclass
class JobResult:
    """Outcome of a multi-report job."""

    lines: DataFrame
    written: dict[str, str]
    failed: dict[str, str]

    @property
    def ok(self) -> bool:
        return not self.failed


def _run_reports(
    spark: SparkSession,
    records: DataFrame,
    output_root: str,
    reports: Sequence[str] | None,
    decimal: str,
    params: dict,
) -> JobResult:
    """Compute the chosen reports in one pass and write each to its own folder."""
    names = list(reports or REPORT_NAMES)
    unknown = [n for n in names if n not in REPORT_JOBS]
    if unknown:
        raise ValueError(f"unknown reports: {unknown}; choose from {list(REPORT_NAMES)}")
    known = {k: v for k, v in params.items() if k in ("country", "year", "flow") and v is not None}
    # One row per report group: small, so it is checkpointed and reused.
    agg = materialize(combined_aggregate(records, Params(**known)).where(F.col("report").isin(names)))
    failing = {r.report for r in agg.where(F.col("bad") > 0).select("report").distinct().collect()}
    failed: dict[str, str] = {name: "a selected value is not a number" for name in names if name in failing}
    todo = [name for name in names if name not in failing]

    def write(name: str) -> None:
        job = REPORT_JOBS[name]
        write_report(report_result(agg, name), f"{output_root.rstrip('/')}/{name}", job.line(decimal), job.order())

    # The report files are small and independent: their write jobs run
    # concurrently and share the executors.
    outcomes = run_concurrently({name: (lambda n=name: write(n)) for name in todo})
    parts: list[DataFrame] = []
    written: dict[str, str] = {}
    for name in todo:
        error = outcomes[name]
        if error is not None:
            failed[name] = error
            continue
        job = REPORT_JOBS[name]
        written[name] = f"{output_root.rstrip('/')}/{name}"
        parts.append(report_lines(report_result(agg, name), name, job.line(decimal), job.order()))
    failed = {name: failed[name] for name in names if name in failed}
    lines = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], REPORT_LINE_SCHEMA)
    return JobResult(lines, written, failed)


def all_reports_job(
    spark: SparkSession,
    lines: DataFrame,
    output_root: str,
    reports: Sequence[str] | None = None,
    sep: str = SEPARATOR,
    decimal: str = DEFAULT_DECIMAL,
    **params: str,
) -> JobResult:
    """Parse delivered lines once and run the chosen reports, each into its own folder.

    The lines are parsed in the same single pass that aggregates every
    chosen report (see :mod:`tradestat.plans.combined`).
    """
    return _run_reports(spark, accepted_records(lines, sep, keep=()), output_root, reports, decimal, params)


def reports_from_stored_table(
    spark: SparkSession,
    facts: DataFrame,
    output_root: str,
    reports: Sequence[str] | None = None,
    decimal: str = DEFAULT_DECIMAL,
    **params: str,
) -> JobResult:
    """The report files from a typed, stored trade table instead of raw files.

    A row whose category is NULL or empty is left out of every report, as a delivered
    line with an empty category would be.
    """
    records = facts_as_records(facts).where(F.col("category") != "")
    return _run_reports(spark, records, output_root, reports, decimal, params)


def reports_from_records(
    spark: SparkSession,
    records: DataFrame,
    output_root: str,
    reports: Sequence[str] | None = None,
    decimal: str = DEFAULT_DECIMAL,
    **params: str,
) -> JobResult:
    """The report files from a stored record table of ten text fields.

    For instance the record table written by :func:`ingest_trade_files`:
    the lines are not parsed again, and only the columns the reports use are
    read.
    """
    return _run_reports(spark, records, output_root, reports, decimal, params)


@dataclass
class IngestResult:
    """Snapshot ids of one ingestion run and its quarantine."""

    records_snapshot: str
    quarantine_snapshot: str
    quarantine: DataFrame


def ingest_trade_files(
    spark: SparkSession,
    lines: DataFrame,
    records_path: str,
    quarantine_path: str,
    sep: str = SEPARATOR,
) -> IngestResult:
    """Store accepted records and quarantine every rejected data line.

    Both outputs are written as a new snapshot of their table, so running
    again over the same input replaces what readers see instead of adding a
    second copy.  Each output is one map-only pass over the lines; the two
    passes run as concurrent Spark jobs.
    """
    sid = new_snapshot_id()
    outcomes = run_concurrently(
        {
            "records": lambda: write_snapshot(read_trade_files(lines, sep), records_path, sid),
            "quarantine": lambda: write_snapshot(quarantined_lines(lines, sep), quarantine_path, sid),
        }
    )
    errors = {name: error for name, error in outcomes.items() if error is not None}
    if errors:
        raise RuntimeError(f"ingestion failed: {errors}")
    return IngestResult(sid, sid, read_snapshot(spark, quarantine_path, sid))


def write_sorted_transactions(facts: DataFrame, path: str, num_partitions: int | None = None) -> DataFrame:
    """Write all transactions in (year, country, trade_value) order as many files.

    Part files are numbered in range order, so their concatenation in name
    order is ordered.  Returns the written table.
    """
    sort_transactions(facts, num_partitions).write.mode("errorifexists").parquet(path)
    return facts.sparkSession.read.parquet(path)
