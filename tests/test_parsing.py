"""Accepting and rejecting delivered lines."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.sample import ACCEPTED_LINES, LINES, lines_frame
from tradestat.sources.lines import field_count, parsed_lines, quarantined_lines, read_trade_files
from tradestat.schema import FIELDS


def python_field_count(line: str) -> int:
    """Fields after splitting at every ';' and removing empty trailing fields."""
    if line.endswith("\r"):
        line = line[:-1]
    parts = line.split(";")
    while parts and parts[-1] == "":
        parts.pop()
    return len(parts)


def test_sample_accepts_thirteen_lines(spark):
    records = read_trade_files(lines_frame(spark)).collect()
    assert len(records) == ACCEPTED_LINES
    assert [r.line_no for r in records] == [2, 3, 4, 5, 6, 7, 8, 9, 10, 13, 14, 15, 16]
    chile = [r for r in records if r.country == "Chile"][0]
    assert chile.trade_value == "n/a" and chile.category == "10_cereals"
    total = [r for r in records if r.commodity_code == "TOTAL"][0]
    assert total.weight is None and total.amount is None


def test_quarantine_reasons(spark):
    rows = {r.line_no: r for r in quarantined_lines(lines_frame(spark)).collect()}
    assert set(rows) == {11, 12, 17}
    assert (rows[11].n_fields, rows[11].reason) == (9, "too_few_fields")
    assert (rows[12].n_fields, rows[12].reason) == (11, "too_many_fields")
    assert (rows[17].n_fields, rows[17].reason) == (3, "too_few_fields")


def test_crlf_lines_give_the_same_records(spark):
    plain = read_trade_files(lines_frame(spark)).drop("file_name").collect()
    crlf = read_trade_files(lines_frame(spark, [line + "\r" for line in LINES])).drop("file_name").collect()
    assert plain == crlf


def test_header_line_is_skipped_whatever_it_holds(spark):
    # Line 1 holds a valid record; it is still the header.
    lines = [LINES[1]] + LINES[1:]
    assert read_trade_files(lines_frame(spark, lines)).count() == ACCEPTED_LINES


def test_two_files_each_lose_only_their_header(spark):
    both = lines_frame(spark).unionByName(lines_frame(spark, file_name="landing/copy.csv"))
    assert read_trade_files(both).count() == 2 * ACCEPTED_LINES


def test_every_data_line_is_accepted_or_quarantined(spark):
    lines = lines_frame(spark)
    assert read_trade_files(lines).count() + quarantined_lines(lines).count() == len(LINES) - 1


# Made-up lines mixing separators, blanks, quotes and carriage returns.
line_text = st.text(alphabet=st.sampled_from(list(";;;;ab \"\ré")), max_size=40)


@settings(max_examples=60, deadline=None)
@given(st.lists(line_text, min_size=1, max_size=30))
def test_field_count_and_status_match_a_plain_split(spark, texts):
    lines = lines_frame(spark, ["header"] + texts)
    counted = lines.where(F.col("line_no") > 1).select("line_no", field_count("line").alias("n")).collect()
    got = {r.line_no: r.n for r in counted}
    status = {r.line_no: r._status for r in parsed_lines(lines).collect()}
    for i, text in enumerate(texts, start=2):
        n = python_field_count(text)
        assert got[i] == n, (text, got[i], n)
        expected = "accepted" if n == 10 else ("too_few_fields" if n < 10 else "too_many_fields")
        assert status[i] == expected, (text, status[i])


def test_fields_are_exact_text_with_empty_as_null(spark):
    line = " Brazil ;02007;TOTAL;x, y;export;1.5E8;n/a;No quantity;;cat "
    rec = read_trade_files(lines_frame(spark, ["h", line])).collect()[0]
    assert [rec[f] for f in FIELDS] == [" Brazil ", "02007", "TOTAL", "x, y", "export", "1.5E8", "n/a", "No quantity", None, "cat "]


def test_separator_is_a_parameter_even_for_regex_characters(spark):
    expected = read_trade_files(lines_frame(spark)).collect()
    for sep in ("|", ".", "\t"):
        # The sample's commas and dots are first mapped away so only the separator changes.
        lines = [line.replace(sep, "#").replace(";", sep) for line in LINES]
        got = read_trade_files(lines_frame(spark, lines), sep=sep).collect()
        assert [r.line_no for r in got] == [r.line_no for r in expected], sep
        assert [r.country for r in got] == [r.country.replace(sep, "#") if r.country else None for r in expected], sep


def python_record(line: str) -> list | None:
    """The ten fields of an accepted data line, or None when it is rejected."""
    if line.endswith("\r"):
        line = line[:-1]
    parts = line.split(";")
    while parts and parts[-1] == "":
        parts.pop()
    if len(parts) != 10:
        return None
    return [p if p != "" else None for p in line.split(";")[:10]]


# Made-up field texts, including empty ones, blanks, quotes and non-ASCII letters.
field_text = st.text(alphabet=st.sampled_from(list("ab é\"'0.")), max_size=4)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(field_text, min_size=8, max_size=12).map(";".join), min_size=1, max_size=25))
def test_records_match_a_plain_reading(spark, texts):
    lines = ["header"] + [t + ("\r" if i % 3 == 0 else "") for i, t in enumerate(texts)]
    got = {r.line_no: [r[f] for f in FIELDS] for r in read_trade_files(lines_frame(spark, lines)).collect()}
    expected = {i: rec for i, text in enumerate(lines[1:], start=2) if (rec := python_record(text)) is not None}
    assert got == expected
