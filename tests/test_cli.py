"""The command line: reports from delivered files, exit status on failure."""

from __future__ import annotations

import os

from tests.sample import EXPECTED_REPORTS, HEADER, LINES
from tests.test_files import write_file
from tests.test_report_jobs import written_lines
from tradestat.cli import run
from tradestat.sources.files import scan_lines


def test_reports_from_text_files(spark, scratch):
    inbox = os.path.join(scratch, "in")
    os.makedirs(inbox)
    write_file(inbox, "a.csv", LINES)
    out = os.path.join(scratch, "out")
    assert run(spark, ["reports", "--input", inbox, "--output", out, "--reports", "flow_count_report,amount_range_report"]) == 0
    assert written_lines(os.path.join(out, "flow_count_report")) == EXPECTED_REPORTS["flow_count_report"]
    assert written_lines(os.path.join(out, "amount_range_report")) == EXPECTED_REPORTS["amount_range_report"]


def test_failed_report_gives_exit_status_one(spark, scratch):
    inbox = os.path.join(scratch, "in")
    os.makedirs(inbox)
    write_file(inbox, "a.csv", [HEADER, LINES[1].replace(";100;", ";abc;")] + LINES[2:])
    out = os.path.join(scratch, "out")
    assert run(spark, ["reports", "--input", inbox, "--output", out]) == 1
    assert written_lines(os.path.join(out, "year_count_report")) == EXPECTED_REPORTS["year_count_report"]


def test_stream_ingest_of_text_files(spark, scratch):
    from tradestat.sinks.tables import read_batches

    inbox = os.path.join(scratch, "in")
    os.makedirs(inbox)
    write_file(inbox, "a.csv", LINES)
    out = os.path.join(scratch, "stored")
    args = ["stream", "ingest", "--landing-format", "text", "--landing", inbox, "--output", out, "--once"]
    assert run(spark, args + ["--checkpoint", os.path.join(scratch, "ckpt")]) == 0
    assert read_batches(spark, os.path.join(out, "records")).count() == 13


def test_ingest_then_report_from_stored_records(spark, scratch):
    inbox = os.path.join(scratch, "in")
    os.makedirs(inbox)
    write_file(inbox, "a.csv", LINES)
    recs, quar, out = (os.path.join(scratch, d) for d in ("records", "quarantine", "out"))
    assert run(spark, ["ingest", "--input", inbox, "--records", recs, "--quarantine", quar]) == 0
    assert run(spark, ["reports", "--format", "records", "--input", recs, "--output", out]) == 0
    for name, expected in EXPECTED_REPORTS.items():
        assert written_lines(os.path.join(out, name)) == expected, name


def test_single_report_command_writes_exactly_the_given_folder(spark, scratch):
    inbox = os.path.join(scratch, "in")
    os.makedirs(inbox)
    write_file(inbox, "a.csv", LINES)
    out = os.path.join(scratch, "brazil")
    assert run(spark, ["report", "country_count_report", "--input", inbox, "--output", out]) == 0
    assert written_lines(out) == EXPECTED_REPORTS["country_count_report"]
    # The folder now exists: a second run fails and leaves the report as it was.
    assert run(spark, ["report", "country_count_report", "--input", inbox, "--output", out]) == 1
    assert written_lines(out) == EXPECTED_REPORTS["country_count_report"]
    bad = os.path.join(scratch, "bad")
    os.makedirs(bad)
    write_file(bad, "b.csv", [HEADER, LINES[1].replace(";100;", ";abc;")])
    assert run(spark, ["report", "country_mean_value_report", "--input", bad, "--output", os.path.join(scratch, "m")]) == 1
    assert not os.path.exists(os.path.join(scratch, "m"))


def test_reports_from_every_kind_of_store(spark, scratch):
    """Two files that arrive one after the other both count, however they were stored."""
    inbox, lines = os.path.join(scratch, "in"), os.path.join(scratch, "lines")
    os.makedirs(inbox)
    for n in (1, 2):
        write_file(inbox, f"{n}.csv", LINES)
        for kind, landing in (("text", inbox), ("lines", lines)):
            if kind == "lines":
                scan_lines(spark, os.path.join(inbox, f"{n}.csv")).write.mode("append").parquet(lines)
            args = ["stream", "ingest", "--landing-format", kind, "--landing", landing, "--once"]
            args += ["--output", os.path.join(scratch, kind), "--checkpoint", os.path.join(scratch, f"checkpoint-{kind}")]
            assert run(spark, args) == 0
    batch = ["ingest", "--input", inbox, "--records", os.path.join(scratch, "batch", "records")]
    assert run(spark, batch + ["--quarantine", os.path.join(scratch, "quarantine")]) == 0
    written = []
    for kind in ("batch", "text", "lines"):
        out = os.path.join(scratch, f"out-{kind}")
        args = ["reports", "--format", "records", "--input", os.path.join(scratch, kind, "records"), "--output", out]
        assert run(spark, args) == 0
        written.append({name: written_lines(os.path.join(out, name)) for name in EXPECTED_REPORTS})
    assert written[0] == written[1] == written[2]
    one = int(EXPECTED_REPORTS["country_count_report"][0].split("\t")[1])
    assert written[0]["country_count_report"] == [f"Brazil\t{2 * one}"]
