"""Report jobs: the exact text they write, their failures and their outputs."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.sample import EXPECTED_REPORTS, HEADER, LINES, lines_frame
from tradestat.plans import jobs as J
from tradestat.plans import reports as R
from tradestat.sources.lines import read_trade_files


def written_lines(folder: str) -> list[str]:
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    assert len(parts) == 1, parts
    with open(parts[0], "rb") as fh:
        data = fh.read()
    text = data.decode("utf-8")
    assert text == "" or text.endswith("\n")
    return text.splitlines()


@pytest.mark.parametrize("name", list(EXPECTED_REPORTS))
def test_report_text(spark, scratch, name):
    out = os.path.join(scratch, name)
    J.report_job(spark, lines_frame(spark), name, out)
    assert written_lines(out) == EXPECTED_REPORTS[name]


def test_output_folder_must_not_exist(spark, scratch):
    out = os.path.join(scratch, "flows")
    J.report_job(spark, lines_frame(spark), "flow_count_report", out)
    with pytest.raises(Exception):
        J.report_job(spark, lines_frame(spark), "flow_count_report", out)
    assert written_lines(out) == EXPECTED_REPORTS["flow_count_report"]


def test_decimal_separator_is_a_parameter(spark, scratch):
    out = os.path.join(scratch, "ranges")
    J.report_job(spark, lines_frame(spark), "amount_range_report", out, decimal=".")
    assert written_lines(out)[0] == "2015\tBrazil\tMin: 2.68, Max: 9.00"


def test_parameters_select_other_slices(spark, scratch):
    out = os.path.join(scratch, "chile")
    rows = J.report_job(spark, lines_frame(spark), "country_count_report", out, country="Chile").collect()
    assert [tuple(r) for r in rows] == [("Chile", 1)]
    assert written_lines(out) == ["Chile\t1"]


def test_all_reports_job_writes_each_report_once(spark, scratch):
    result = J.all_reports_job(spark, lines_frame(spark), scratch)
    assert result.ok and set(result.written) == set(J.REPORT_NAMES)
    lines = result.lines.orderBy("report", "line_no").collect()
    for name, expected in EXPECTED_REPORTS.items():
        got = [r.line for r in lines if r.report == name]
        assert got == expected
        assert written_lines(os.path.join(scratch, name)) == expected
        assert [r.line_no for r in lines if r.report == name] == list(range(1, len(expected) + 1))


def test_a_failing_report_writes_nothing_and_the_others_still_run(spark, scratch):
    # Line 2's value changed to text that is not a number.
    bad = [HEADER, LINES[1].replace(";100;", ";abc;")] + LINES[2:]
    result = J.all_reports_job(spark, lines_frame(spark, bad), scratch)
    assert set(result.failed) == {"country_mean_value_report", "country_value_extremes_report", "country_flow_mean_value_report"}
    assert not result.ok
    for name in result.failed:
        assert not glob.glob(os.path.join(scratch, name, "part-*"))
    assert written_lines(os.path.join(scratch, "amount_range_report")) == EXPECTED_REPORTS["amount_range_report"]
    assert set(r.report for r in result.lines.select("report").distinct().collect()) == set(result.written)


def test_bad_year_fails_only_the_numeric_year_report(spark, scratch):
    bad = [HEADER, LINES[1].replace(";2016;", ";20x6;")] + LINES[2:]
    result = J.all_reports_job(spark, lines_frame(spark, bad), scratch)
    assert set(result.failed) == {"amount_range_report"}
    years = written_lines(os.path.join(scratch, "year_count_report"))
    assert "20x6\t1" in years


def test_nan_value(spark):
    bad = [HEADER, LINES[1].replace(";100;", ";NaN;")] + LINES[2:]
    records = read_trade_files(lines_frame(spark, bad))
    extremes = {r.stat: r.value for r in R.value_extremes(records).collect()}
    assert extremes == {"Max": 185235399101.0, "Min": 5.0}
    means = {r.year: r.avg_value for r in R.avg_value_per_year(records).collect()}
    assert means["2015"] == 30.0 and means["2016"] != means["2016"]


def test_header_only_gives_no_rows(spark):
    records = read_trade_files(lines_frame(spark, [HEADER]))
    for name, (fn, _) in R.REPORTS.items():
        assert fn(records).count() == 0, name


def test_all_nan_group_gives_null_extremes(spark):
    lines = [HEADER, "Peru;2016;1;x;Export;NaN;1;kg;NaN;c"]
    records = read_trade_files(lines_frame(spark, lines))
    assert [r.value for r in R.value_extremes(records, country="Peru").collect()] == [None, None]
    row = R.amount_range_per_year_country(records).collect()[0]
    assert (row.min_amount, row.max_amount) == (None, None)


def test_true_maximum_of_negative_values(spark):
    lines = [HEADER, "Peru;2016;1;x;Export;-5;1;kg;-3;c", "Peru;2016;1;x;Export;-7;1;kg;-4;c"]
    records = read_trade_files(lines_frame(spark, lines))
    assert {r.stat: r.value for r in R.value_extremes(records, country="Peru").collect()} == {"Max": -5.0, "Min": -7.0}


def test_reports_from_stored_table_skip_rows_without_category(spark, scratch):
    from tradestat.sources.records import typed_trade_rows

    # A typed table holds numbers: the sample's one non-number value becomes 0.
    typed_lines = [line.replace(";n/a;", ";0;") for line in LINES]
    facts = typed_trade_rows(read_trade_files(lines_frame(spark, typed_lines)).drop("file_name", "line_no"))
    facts = facts.unionByName(facts.limit(1).withColumn("category", F.lit(None).cast("string")))
    result = J.reports_from_stored_table(spark, facts, scratch, reports=["category_count_report", "country_count_report"])
    assert written_lines(os.path.join(scratch, "category_count_report")) == EXPECTED_REPORTS["category_count_report"]
    assert written_lines(os.path.join(scratch, "country_count_report")) == EXPECTED_REPORTS["country_count_report"]
    assert result.ok


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_pass_job_equals_the_single_report_jobs(spark, data_dir, scratch, folder):
    from tradestat.sources.records import load_table

    lines = load_table(spark, f"{data_dir}/{folder}", "trade_lines")
    result = J.all_reports_job(spark, lines, os.path.join(scratch, "all"))
    assert result.ok
    returned = result.lines.orderBy("report", "line_no").collect()
    for name in J.REPORT_NAMES:
        single = os.path.join(scratch, "single", name)
        J.report_job(spark, lines, name, single)
        expected = written_lines(single)
        assert written_lines(os.path.join(scratch, "all", name)) == expected, name
        assert [r.line for r in returned if r.report == name] == expected, name


def test_stored_table_job_equals_single_reports_on_the_typed_table(spark, data_dir, scratch):
    from tradestat.sources.records import facts_as_records, load_table

    facts = load_table(spark, f"{data_dir}/sf0.01", "trade_facts")
    result = J.reports_from_stored_table(spark, facts, os.path.join(scratch, "all"))
    assert result.ok
    records = facts_as_records(facts).where(F.col("category").isNotNull())
    for name in J.REPORT_NAMES:
        single = os.path.join(scratch, "single", name)
        J.run_report(records, name, single)
        assert written_lines(os.path.join(scratch, "all", name)) == written_lines(single), name


def test_report_with_no_rows_writes_an_empty_file(spark, scratch):
    out = os.path.join(scratch, "nobody")
    rows = J.report_job(spark, lines_frame(spark), "country_count_report", out, country="Atlantis")
    assert rows.count() == 0
    assert written_lines(out) == []


def test_written_report_reads_back_with_line_numbers(spark, scratch):
    from tradestat.sinks.reports import read_report_lines

    out = os.path.join(scratch, "ranges")
    J.report_job(spark, lines_frame(spark), "amount_range_report", out)
    back = read_report_lines(spark, out, "amount_range_report").orderBy("line_no").collect()
    assert [r.line for r in back] == EXPECTED_REPORTS["amount_range_report"]
    assert [r.line_no for r in back] == list(range(1, len(back) + 1))
