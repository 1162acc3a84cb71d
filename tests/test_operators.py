"""Building blocks: filters, projections, aggregates, sorts and text forms."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.sample import LINES, lines_frame
from tradestat.functions.formatting import format_double, format_line, format_range, stat_label, utf16_sort_key
from tradestat.functions.numbers import is_decimal_text, is_integer_text, parse_measure, parse_year
from tradestat.operators import (
    aggregate_slice,
    count_by,
    filter_equals,
    filter_field_count,
    filter_required,
    mean_by,
    min_max_by,
    project_fields,
    project_transaction,
    sort_by_key,
    sort_by_year_country,
    unpivot_stats,
)
from tradestat.functions.numbers import is_decimal_text, is_integer_text, parse_measure, parse_year
from tradestat.sources.lines import skip_header, split_fields


@pytest.fixture()
def split_lines(spark):
    return skip_header(lines_frame(spark)).select("line_no", split_fields("line").alias("f"))


def test_skip_header_drops_only_line_one(spark):
    assert [r.line_no for r in skip_header(lines_frame(spark)).collect()] == list(range(2, len(LINES) + 1))


def test_field_count_filter_and_positional_projection(split_lines):
    # A line may end in further empty fields, but not lack its last one.
    ten = filter_field_count(split_lines, "f", 10)
    assert sorted(r.line_no for r in ten.collect()) == [2, 3, 4, 5, 6, 7, 8, 9, 10, 13, 14, 15, 16]
    picked = project_fields(ten, {"country": 0, "amount": 8, "missing": 20}).collect()
    assert {r.country for r in picked} == {"Brazil", None, "brazil", "Côte d'Ivoire", "Czech Rep.", "Chile"}
    assert all(r.missing is None for r in picked)


def test_required_and_equals(spark):
    df = spark.createDataFrame([("a", ""), ("a", None), ("b", "x"), ("a", "y")], "k string, v string")
    assert filter_required(df, ["v"]).count() == 3
    assert filter_required(df, ["v"], empty_is_missing=True).count() == 2
    assert [tuple(r) for r in filter_equals(df, k="a", v="y").collect()] == [("a", "y")]


def test_aggregates(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", 3.0), ("a", float("nan")), ("b", -2.0), ("b", -1.0), ("c", float("nan"))], "k string, x double"
    )
    counts = {r.k: r.n for r in count_by(df, ["k"]).collect()}
    assert counts == {"a": 3, "b": 2, "c": 1}
    means = {r.k: r.avg_value for r in mean_by(df.where("k = 'b'"), ["k"], F.col("x")).collect()}
    assert means == {"b": -1.5}
    ranges = {r.k: (r.min_value, r.max_value) for r in min_max_by(df, ["k"], F.col("x")).collect()}
    assert ranges == {"a": (1.0, 3.0), "b": (-2.0, -1.0), "c": (None, None)}
    sliced = aggregate_slice(df, "all", [F.count(F.lit(1)).alias("n")]).collect()
    assert [tuple(r) for r in sliced] == [("all", 6)]
    assert aggregate_slice(df.where("false"), "all", [F.count(F.lit(1)).alias("n")]).count() == 0
    stats = unpivot_stats(min_max_by(df.where("k = 'b'"), ["k"], F.col("x"), "Min", "Max").select("k", "Max", "Min"), ["k"], ["Max", "Min"])
    assert [tuple(r) for r in stats.collect()] == [("b", "Max", -1.0), ("b", "Min", -2.0)]


def test_transaction_projection_and_parsing(spark):
    df = spark.createDataFrame([("2016", "Brazil", "1.5E8"), ("02007", "Chile", "NaN")], "year string, country string, trade_value string")
    rows = project_transaction(df).collect()
    assert rows[0].year == 2016 and rows[0].trade_value == 1.5e8
    assert rows[1].year == 2007 and rows[1].trade_value != rows[1].trade_value
    with pytest.raises(Exception, match="not a number in trade_value"):
        spark.createDataFrame([("abc",)], "v string").select(parse_measure("v", "trade_value")).collect()
    with pytest.raises(Exception, match="not an integer in year"):
        spark.createDataFrame([("20x6",)], "v string").select(parse_year("v")).collect()


def test_number_text_patterns(spark):
    texts = ["12", "-3", "+4", " 5", "1.5E8", "2.675", ".5", "5.", "1e-3", "NaN", "-Infinity", "n/a", "1,5", "", "1.2.3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: (r.i, r.d) for r in df.select("t", is_integer_text("t").alias("i"), is_decimal_text("t").alias("d")).collect()}
    assert [t for t in texts if got[t][0]] == ["12", "-3", "+4"]
    assert [t for t in texts if got[t][1]] == ["12", "-3", "+4", "1.5E8", "2.675", ".5", "5.", "1e-3", "NaN", "-Infinity"]


def test_sorts(spark):
    df = spark.createDataFrame(
        [("2016", "brazil"), ("2015", "Chile"), ("2016", "Côte d'Ivoire"), ("2016", "Czech Rep."), ("02016", "\U0001d400x"), ("2016", "Ａ")],
        "year string, country string",
    )
    by_key = [r.country for r in sort_by_key(df, "country").collect()]
    assert by_key == sorted(by_key, key=lambda s: s.encode("utf-8"))
    by_year = [(r.year, r.country) for r in sort_by_year_country(df).collect()]
    assert by_year[0] == ("2015", "Chile")
    rest = [c for _, c in by_year[1:]]
    assert rest == sorted(rest, key=lambda s: s.encode("utf-16-be"))
    # UTF-16 order puts the surrogate pair before U+FF21; UTF-8 order does not.
    assert rest.index("\U0001d400x") < rest.index("Ａ")


def test_text_forms(spark):
    df = spark.createDataFrame(
        [(1.85235399101e11, 2.675, 9.0, "Max"), (5.0, 0.0, None, "Min"), (1.6514942883511633e7, -2.0, -2.0, "Max")],
        "v double, lo double, hi double, stat string",
    )
    rows = df.select(
        format_double("v").alias("d"),
        format_range("lo", "hi").alias("r"),
        format_line(F.lit("2016"), "stat").alias("l"),
        stat_label("stat", F.lit("2016"), F.lit("Brazil")).alias("s"),
        utf16_sort_key("stat").alias("k"),
    ).collect()
    assert [r.d for r in rows] == ["1.85235399101E11", "5.0", "1.6514942883511633E7"]
    assert [r.r for r in rows] == ["Min: 2,68, Max: 9,00", "Min: 0,00, Max: NaN", "Min: -2,00, Max: -2,00"]
    assert rows[0].l == "2016\tMax" and rows[0].s == "Max Transaction in 2016 for Brazil"
    assert bytes(rows[0].k) == "Max".encode("utf-16-be")


# Made-up measures: whole numbers, values with few decimals and ties such as 2.675.
measure = st.one_of(
    st.integers(-10**12, 10**12).map(float),
    st.decimals(min_value=-10**6, max_value=10**6, places=3, allow_nan=False).map(float),
    st.floats(min_value=-1e9, max_value=1e9, allow_nan=False),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(measure, min_size=1, max_size=40))
def test_range_text_rounds_half_up_from_the_shortest_decimal(spark, values):
    from decimal import ROUND_HALF_UP, Decimal

    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(format_range("x", "x", ".").alias("t")).collect()]

    def two(v: float) -> str:
        text = str(Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        return "-" + text[1:] if text.startswith("-") else text

    assert got == [f"Min: {two(v)}, Max: {two(v)}" for v in values]


@pytest.mark.parametrize("text", [" 5 ", "5d", "0x1p3", "inf", " 2007 ", "2007\r", "5\u2028", ".", ""])
def test_unusual_numbers_fail(spark, text):
    rows = spark.createDataFrame([(text,)], "v string")
    for parse in (parse_measure, parse_year):
        with pytest.raises(Exception, match="not a"):
            rows.select(parse("v")).collect()
    assert not rows.select(is_decimal_text("v")).first()[0]
    assert not rows.select(is_integer_text("v")).first()[0]


def test_numbers_in_all_permitted_forms(spark):
    rows = spark.createDataFrame([("+1.5E8",), (".5",), ("5.",), ("-Infinity",), ("02007",)], "v string")
    assert [r[0] for r in rows.select(parse_measure("v")).collect()] == [1.5e8, 0.5, 5.0, float("-inf"), 2007.0]
