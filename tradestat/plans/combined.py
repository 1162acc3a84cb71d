"""All eight reports from one scan and one shuffle.

Each record is tagged once for every report whose filter it passes, with
that report's group key and measure; one grouped aggregate over the tags
computes every report at once.  The map side combines tags per task before
the shuffle, so the shuffle carries about one row per report group per task,
and nothing is written besides the reports themselves -- no staged copy of
the input.

A selected value that is not a number
marks its report's groups as bad, and only that report fails; the others
are still written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestat.functions.numbers import measure_or_null, nan_to_null, year_or_null
from tradestat.plans import reports as R


def _present(text_cols: set[str], *cols: str) -> Column:
    """All ``cols`` present: not NULL, and for text columns not empty."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
        if c in text_cols:
            cond = cond & (F.col(c) != F.lit(""))
    return cond


def _is(col: str, value: str) -> Column:
    return F.coalesce(F.col(col).cast("string") == F.lit(value), F.lit(False))


@dataclass(frozen=True)
class Params:
    country: str = R.DEFAULT_COUNTRY
    year: str = R.DEFAULT_YEAR
    flow: str = R.DEFAULT_FLOW


def _tags(p: Params, text_cols: set[str]) -> list[Column]:
    """One optional tag per report: (report, k1, k2, x, bad)."""

    def present(*cols: str) -> Column:
        return _present(text_cols, *cols)

    value = measure_or_null("trade_value")
    bad_value = F.col("trade_value").isNotNull() & value.isNull()
    amount = measure_or_null("amount")
    year_int = year_or_null("year")
    bad_amount = (F.col("amount").isNotNull() & amount.isNull()) | year_int.isNull()
    none_d = F.lit(None).cast("double")
    none_s = F.lit(None).cast("string")
    no = F.lit(False)
    year = F.col("year").cast("string")

    def tag(name: str, cond: Column, k1: Column, k2: Column, x: Column, bad: Column) -> Column:
        return F.when(
            cond,
            F.struct(
                F.lit(name).alias("report"),
                k1.cast("string").alias("k1"),
                k2.cast("string").alias("k2"),
                x.alias("x"),
                bad.alias("bad"),
            ),
        )

    return [
        tag("country_count_report", _is("country", p.country), F.col("country"), none_s, none_d, no),
        tag("year_count_report", present("country", "year"), year, none_s, none_d, no),
        tag("category_count_report", present("category"), F.col("category"), none_s, none_d, no),
        tag("flow_count_report", present("flow"), F.col("flow"), none_s, none_d, no),
        tag(
            "country_mean_value_report",
            _is("country", p.country) & present("year", "trade_value"),
            year,
            none_s,
            value,
            bad_value,
        ),
        tag(
            "country_value_extremes_report",
            _is("country", p.country) & _is("year", p.year) & present("trade_value"),
            F.col("country"),
            year,
            value,
            bad_value,
        ),
        tag(
            "country_flow_mean_value_report",
            _is("country", p.country) & _is("flow", p.flow) & present("year", "trade_value"),
            year,
            none_s,
            value,
            bad_value,
        ),
        tag(
            "amount_range_report",
            present("country", "year", "amount"),
            year_int,
            F.col("country"),
            amount,
            bad_amount,
        ),
    ]


def combined_aggregate(records: DataFrame, params: Params | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """``report, k1, k2, n, total, counted, mean, lo, hi, bad`` for every group of every report.

    With ``by``, groups are also told apart by these columns, which come first.

    ``total`` and ``counted`` (sum and count of the measure) let partial
    results of separate batches be combined later (see :func:`roll_up`).
    """
    text_cols = {name for name, kind in records.dtypes if kind == "string"}
    tags = records.select(*by, F.explode(F.array(*_tags(params or Params(), text_cols))).alias("t")).where(F.col("t").isNotNull())
    x = F.col("t.x")
    return tags.groupBy(*by, F.col("t.report").alias("report"), F.col("t.k1").alias("k1"), F.col("t.k2").alias("k2")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("total"),
        F.count(x).alias("counted"),
        F.avg(x).alias("mean"),
        F.min(nan_to_null(x)).alias("lo"),
        F.max(nan_to_null(x)).alias("hi"),
        F.max(F.col("t.bad").cast("int")).alias("bad"),
    )


def roll_up(partials: DataFrame) -> DataFrame:
    """Combine partial aggregates of separate batches into one row per report group.

    Counts and sums add up and extremes take the extreme of the extremes, so
    the result equals aggregating all the batches' records at once (a mean
    may differ in the last bits, as the sums are added in another order).
    """
    rolled = partials.groupBy("report", "k1", "k2").agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.sum("counted").alias("counted"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.max("bad").alias("bad"),
    )
    return rolled.withColumn("mean", F.col("total") / F.col("counted"))


def report_result(agg: DataFrame, name: str) -> DataFrame:
    """One report's rows, in the report's own columns, from the combined aggregate."""
    rows = agg.where(F.col("report") == name)
    if name == "country_count_report":
        return rows.select(F.col("k1").alias("country"), "n")
    if name == "year_count_report":
        return rows.select(F.col("k1").alias("year"), "n")
    if name == "category_count_report":
        return rows.select(F.col("k1").alias("category"), "n")
    if name == "flow_count_report":
        return rows.select(F.col("k1").alias("flow"), "n")
    if name in ("country_mean_value_report", "country_flow_mean_value_report"):
        return rows.select(F.col("k1").alias("year"), F.col("mean").alias("avg_value"))
    if name == "country_value_extremes_report":
        return rows.select(F.col("k1").alias("country"), F.col("k2").alias("year"), F.col("hi").alias("Max"), F.col("lo").alias("Min")).unpivot(
            ["country", "year"], ["Max", "Min"], "stat", "value"
        )
    if name == "amount_range_report":
        return rows.select(
            F.col("k1").cast("int").alias("year"),
            F.col("k2").alias("country"),
            F.col("lo").alias("min_amount"),
            F.col("hi").alias("max_amount"),
        )
    raise ValueError(f"unknown report {name!r}")
