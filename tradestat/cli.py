"""Command-line entry point, for ``spark-submit`` or ``python -m tradestat``.

Commands:

``report``   Write one report into the new folder ``--output``.
``reports``  Parse the input once and write the chosen reports (default: all
             eight), each into its own new folder under ``--output``.
``ingest``   Store accepted records and quarantine rejected lines as new
             snapshots of two tables.
``build``    Publish the typed trade table and its quarantine of bad numbers.
``changes``  Print which report lines changed through files delivered since a
             given time.
``compact``  Merge the small files of a record table that a stream stores.
``stream``   Run the streaming ingest or a running report over a landing
             folder of delivered-line parquet files or raw text files;
             ``--once`` processes what has landed and stops.

Inputs (``--format``): ``text`` for delivered semicolon-separated files (a
file, folder or glob, compressed or not), ``lines`` for a parquet table of
delivered lines (``file_name, line_no, line, delivered_at``), ``records`` for
the record table an ``ingest`` run stored (reports only), ``facts`` for a
typed parquet trade table (reports only).

The exit status is 0 on success, 1 when any report or stream failed and 2 on
a usage error.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession

from tradestat.plans import jobs as J
from tradestat.plans.changes import report_changes_since
from tradestat.plans.trade_table import build_trade_table, read_quarantine
from tradestat.session import build_session, checkpoint_root
from tradestat.sinks.compaction import TARGET_BYTES, compact
from tradestat.sinks.tables import read_stored
from tradestat.sources.files import scan_lines
from tradestat.sources.lines import SEPARATOR, accepted_records
from tradestat.sources.records import facts_as_records
from tradestat.streaming import (
    LINE_REPORTS,
    STREAM_REPORTS,
    TEXT_STREAM_REPORTS,
    start_ingest,
    start_report,
    start_text_ingest,
    start_text_report,
    stream_lines,
)

STREAM_NAMES = ("ingest", *STREAM_REPORTS, *LINE_REPORTS)


def _lines(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "text":
        return scan_lines(spark, path)
    if fmt == "lines":
        return spark.read.parquet(path)
    raise SystemExit(f"--format {fmt} does not hold delivered lines")


def _params(args: argparse.Namespace) -> dict[str, str]:
    return {k: v for k, v in {"country": args.country, "year": args.year, "flow": args.flow}.items() if v is not None}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tradestat", description="Commodity-trade reports on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("reports", help="write report files")
    r.add_argument("--input", required=True)
    r.add_argument("--format", choices=("text", "lines", "records", "facts"), default="text")
    r.add_argument("--output", required=True, help="root folder; each report gets a new sub-folder")
    r.add_argument("--reports", default=",".join(J.REPORT_NAMES), help="comma-separated report names")
    r.add_argument("--country")
    r.add_argument("--year")
    r.add_argument("--flow")
    r.add_argument("--decimal", default=J.DEFAULT_DECIMAL, help="decimal separator of the amount ranges")
    r.add_argument("--sep", default=SEPARATOR)

    one = sub.add_parser("report", help="write one report into the given new folder")
    one.add_argument("name", choices=J.REPORT_NAMES)
    one.add_argument("--input", required=True)
    one.add_argument("--format", choices=("text", "lines", "records", "facts"), default="text")
    one.add_argument("--output", required=True, help="the report's folder; it must not exist")
    one.add_argument("--country")
    one.add_argument("--year")
    one.add_argument("--flow")
    one.add_argument("--decimal", default=J.DEFAULT_DECIMAL)
    one.add_argument("--sep", default=SEPARATOR)

    i = sub.add_parser("ingest", help="store records and quarantine rejected lines")
    i.add_argument("--input", required=True)
    i.add_argument("--format", choices=("text", "lines"), default="text")
    i.add_argument("--records", required=True)
    i.add_argument("--quarantine", required=True)
    i.add_argument("--sep", default=SEPARATOR)

    b = sub.add_parser("build", help="publish the typed trade table and its quarantine")
    b.add_argument("--input", required=True)
    b.add_argument("--format", choices=("text", "lines"), default="text")
    b.add_argument("--output", required=True, help="root of the published table")
    b.add_argument("--sep", default=SEPARATOR)

    d = sub.add_parser("changes", help="print the report lines that newly delivered files changed")
    d.add_argument("--input", required=True)
    d.add_argument("--format", choices=("text", "lines"), default="text")
    d.add_argument("--since", required=True, type=dt.datetime.fromisoformat, help="delivery time, UTC unless it names a zone")
    d.add_argument("--reports", default=",".join(J.REPORT_NAMES), help="comma-separated report names")
    d.add_argument("--country")
    d.add_argument("--year")
    d.add_argument("--flow")
    d.add_argument("--decimal", default=J.DEFAULT_DECIMAL)
    d.add_argument("--sep", default=SEPARATOR)

    c = sub.add_parser("compact", help="merge small files of a record table stored batch by batch")
    c.add_argument("--records", required=True)
    c.add_argument("--target-mb", type=int, default=TARGET_BYTES >> 20, help="size of a large file")

    s = sub.add_parser("stream", help="streaming ingest or running report over a landing folder")
    s.add_argument("name", choices=STREAM_NAMES)
    s.add_argument("--landing", required=True, help="folder where delivered files land")
    s.add_argument(
        "--landing-format",
        choices=("lines", "text"),
        default="lines",
        help="landed files are delivered-line parquet files, or raw text files",
    )
    s.add_argument("--output", required=True, help="record table root (ingest) or result table")
    s.add_argument("--checkpoint", help="defaults to a folder under spark.checkpoint.dir")
    s.add_argument("--once", action="store_true", help="process what has landed, then stop")
    s.add_argument("--every", default="1 minute", help="trigger interval when running continuously")
    s.add_argument("--max-files", type=int, help="files per micro-batch")
    s.add_argument("--country")
    s.add_argument("--year")
    s.add_argument("--flow")
    s.add_argument("--sep", default=SEPARATOR)
    return p


def run(spark: SparkSession, argv: list[str]) -> int:
    args = _parser().parse_args(argv)
    if args.command == "reports":
        names = [n for n in args.reports.split(",") if n]
        if args.format == "facts":
            result = J.reports_from_stored_table(
                spark, spark.read.parquet(args.input), args.output, names, args.decimal, **_params(args)
            )
        elif args.format == "records":
            result = J.reports_from_records(spark, read_stored(spark, args.input), args.output, names, args.decimal, **_params(args))
        else:
            result = J.all_reports_job(
                spark, _lines(spark, args.input, args.format), args.output, names, args.sep, args.decimal, **_params(args)
            )
        for name, path in result.written.items():
            print(f"written {name}: {path}")
        for name, error in result.failed.items():
            print(f"FAILED {name}: {error}", file=sys.stderr)
        return 0 if result.ok else 1
    if args.command == "report":
        if args.format == "facts":
            records = facts_as_records(spark.read.parquet(args.input)).where("category <> ''")
        elif args.format == "records":
            records = read_stored(spark, args.input)
        else:
            records = accepted_records(_lines(spark, args.input, args.format), args.sep, keep=())
        try:
            J.run_report(records, args.name, args.output, args.decimal, **_params(args))
        except Exception as exc:  # report the failure through the exit status
            print(f"FAILED {args.name}: {str(exc).splitlines()[0] if str(exc) else type(exc).__name__}", file=sys.stderr)
            return 1
        print(f"written {args.name}: {args.output}")
        return 0
    if args.command == "ingest":
        out = J.ingest_trade_files(spark, _lines(spark, args.input, args.format), args.records, args.quarantine, args.sep)
        print(f"records snapshot {out.records_snapshot}; quarantine snapshot {out.quarantine_snapshot}")
        return 0
    if args.command == "build":
        state = build_trade_table(spark, _lines(spark, args.input, args.format), args.output, args.sep)
        print(f"published {state}; {read_quarantine(spark, args.output, state).count()} bad numbers set aside")
        return 0
    if args.command == "changes":
        names = [n for n in args.reports.split(",") if n]
        found = report_changes_since(
            _lines(spark, args.input, args.format), args.since, names, args.sep, args.decimal, **_params(args)
        )
        for row in found.rows.orderBy("report", "item").toLocalIterator():
            print("\t".join([row.report, row.item, row.old_value or "", row.new_value]))
        for name, error in found.failed.items():
            print(f"FAILED {name}: {error}", file=sys.stderr)
        return 1 if found.failed else 0
    if args.command == "compact":
        print(f"merged into {len(compact(spark, args.records, args.target_mb << 20))} snapshots")
        return 0
    checkpoint = args.checkpoint or f"{checkpoint_root(spark)}/tradestat-stream-{args.name}"
    timing = {"available_now": args.once, "processing_time": args.every}
    if args.landing_format == "text":
        if args.name == "ingest":
            query = start_text_ingest(
                spark, args.landing, f"{args.output}/records", f"{args.output}/quarantine", checkpoint, args.sep, args.max_files, **timing
            )
        elif args.name in TEXT_STREAM_REPORTS or args.name in LINE_REPORTS:
            query = start_text_report(
                spark, args.landing, args.name, args.output, checkpoint, args.sep, args.max_files, **timing, **_params(args)
            )
        return _await([query])
    lines = stream_lines(spark, args.landing, args.max_files)
    if args.name == "ingest":
        queries = list(
            start_ingest(lines, f"{args.output}/records", f"{args.output}/quarantine", checkpoint, args.sep, **timing)
        )
    else:
        queries = [start_report(lines, args.name, args.output, checkpoint, args.sep, **timing, **_params(args))]
    return _await(queries)


def _await(queries) -> int:
    status = 0
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            print(f"FAILED {q.name or q.id}: {q.exception()}", file=sys.stderr)
            status = 1
    return status


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    # Usage errors and --help end here, before a Spark session starts.
    _parser().parse_args(args)
    spark = build_session("tradestat")
    try:
        return run(spark, args)
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
