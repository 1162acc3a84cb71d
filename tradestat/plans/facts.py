"""Analytics over a typed trade-fact table.

Input: a table with the typed columns of ``tradestat.schema.FACT_SCHEMA``
(for instance the output of :func:`tradestat.sources.typed_trade_rows`).
NULL is missing, text compares exactly and repeated rows count each time.

Each query is one grouped aggregate with built-in functions: partial
aggregation before one shuffle on the group key, so hot keys cost one row per
task.  The approximate queries keep fixed-size sketches per group (HyperLogLog
registers, quantile summaries) instead of shuffling distinct values or whole
groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradestat.functions.numbers import nan_to_null
from tradestat.operators.aggregates import count_by, mean_by, min_max_by
from tradestat.operators.filters import filter_required
from tradestat.schema import FIELDS

TOTAL_CODE = "TOTAL"

# Size of the distinct-count sketch as a power of two: a standard error of 0.6%, and
# exact as long as a group has few codes, when the sketch is small too.
DISTINCT_SIZE = 14

# Quantile summary accuracy: rank error at most n / accuracy.  The results
# must lie within 1% of the group size; 1,000 keeps a tenfold margin while the
# per-group summaries stay ten times smaller than at 10,000.
QUANTILE_ACCURACY = 1_000


def country_counts_all(facts: DataFrame) -> DataFrame:
    """Records per country, all countries in one pass."""
    return count_by(filter_required(facts, ["country"]), ["country"])


def count_by_country_year_flow(facts: DataFrame) -> DataFrame:
    """Records per (country, year, flow)."""
    return count_by(filter_required(facts, ["country", "year", "flow"]), ["country", "year", "flow"])


def category_year_counts(facts: DataFrame) -> DataFrame:
    """Records per (category, year)."""
    return count_by(filter_required(facts, ["category", "year"]), ["category", "year"])


def country_year_mean_value(facts: DataFrame) -> DataFrame:
    """Mean trade value per (country, year) over all flows."""
    rows = filter_required(facts, ["country", "year", "trade_value"])
    return mean_by(rows, ["country", "year"], F.col("trade_value"))


def country_flow_year_mean_value(facts: DataFrame) -> DataFrame:
    """Mean trade value per (country, flow, year)."""
    rows = filter_required(facts, ["country", "flow", "year", "trade_value"])
    return mean_by(rows, ["country", "flow", "year"], F.col("trade_value"))


def country_year_value_extremes(facts: DataFrame) -> DataFrame:
    """Max and Min trade value per (country, year) as two labelled rows."""
    rows = filter_required(facts, ["country", "year", "trade_value"])
    ranged = min_max_by(rows, ["country", "year"], F.col("trade_value"), lo="Min", hi="Max")
    return ranged.select("country", "year", "Max", "Min").unpivot(["country", "year"], ["Max", "Min"], "stat", "value")


def typed_amount_range_per_year_country(facts: DataFrame) -> DataFrame:
    """Smallest and largest amount per (year, country), NaN ignored."""
    rows = filter_required(facts, ["country", "year", "amount"])
    return min_max_by(rows, ["year", "country"], F.col("amount"), lo="min_amount", hi="max_amount")


def commodity_value_extremes(facts: DataFrame) -> DataFrame:
    """Min and max trade value per (commodity_code, year), with the group's row count."""
    rows = filter_required(facts, ["commodity_code", "year", "trade_value"])
    v = nan_to_null(F.col("trade_value"))
    return rows.groupBy("commodity_code", "year").agg(
        F.min(v).alias("min_value"), F.max(v).alias("max_value"), F.count(F.lit(1)).alias("n")
    )


def country_year_profile(facts: DataFrame) -> DataFrame:
    """Count, mean value, value range and amount range per (country, year), one scan."""
    rows = filter_required(facts, ["country", "year"])
    v = nan_to_null(F.col("trade_value"))
    a = nan_to_null(F.col("amount"))
    return rows.groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("trade_value").alias("avg_value"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.min(a).alias("min_amount"),
        F.max(a).alias("max_amount"),
    )


def year_flow_counts(facts: DataFrame) -> DataFrame:
    """Records per (year, flow) and each flow's share of its year's records.

    The share's denominator is a window over the aggregated rows (one per
    year and flow), not over the records.
    """
    counts = count_by(filter_required(facts, ["year", "flow"]), ["year", "flow"])
    per_year = Window.partitionBy("year")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(per_year))


def trade_balance(facts: DataFrame) -> DataFrame:
    """Export value, import value and their difference per (country, year)."""
    rows = facts.where(
        F.col("country").isNotNull()
        & F.col("year").isNotNull()
        & F.col("flow").isin("Export", "Import")
        & F.col("trade_value").isNotNull()
    )
    exp = F.coalesce(F.sum(F.when(F.col("flow") == "Export", F.col("trade_value"))), F.lit(0.0))
    imp = F.coalesce(F.sum(F.when(F.col("flow") == "Import", F.col("trade_value"))), F.lit(0.0))
    return rows.groupBy("country", "year").agg(exp.alias("export_value"), imp.alias("import_value")).withColumn(
        "balance", F.col("export_value") - F.col("import_value")
    )


def total_vs_detail_reconciliation(facts: DataFrame) -> DataFrame:
    """Sum of total rows against the sum of detail rows per (country, year, flow)."""
    rows = filter_required(facts, ["country", "year", "flow", "trade_value"])
    is_total = F.coalesce(F.col("commodity_code") == F.lit(TOTAL_CODE), F.lit(False))
    v = F.col("trade_value")
    return (
        rows.groupBy("country", "year", "flow")
        .agg(
            F.coalesce(F.sum(F.when(is_total, v)), F.lit(0.0)).alias("total_value"),
            F.coalesce(F.sum(F.when(~is_total, v)), F.lit(0.0)).alias("detail_value"),
            F.count(F.when(is_total, F.lit(1))).alias("n_totals"),
            F.count(F.when(~is_total, F.lit(1))).alias("n_details"),
        )
        .select(
            "country",
            "year",
            "flow",
            "total_value",
            "detail_value",
            (F.col("total_value") - F.col("detail_value")).alias("difference"),
            "n_totals",
            "n_details",
        )
    )


def duplicate_records_report(facts: DataFrame) -> DataFrame:
    """Records occurring more than once, with their multiplicity.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN.
    """
    return (
        facts.groupBy(*FIELDS)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def approx_distinct_commodities(facts: DataFrame, size: int = DISTINCT_SIZE) -> DataFrame:
    """Estimated distinct commodity codes per (country, year), by a HyperLogLog sketch."""
    rows = filter_required(facts, ["country", "year", "commodity_code"])
    return rows.groupBy("country", "year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("commodity_code", F.lit(size))).cast("long").alias("n_codes")
    )


def _present_values(facts: DataFrame, keys: list[str]) -> DataFrame:
    rows = filter_required(facts, [*keys, "trade_value"])
    return rows.where(~F.isnan("trade_value"))


def approx_value_median(facts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median trade value per (country, year); NaN left out."""
    rows = _present_values(facts, ["country", "year"])
    return rows.groupBy("country", "year").agg(
        F.percentile_approx("trade_value", 0.5, accuracy).alias("median_value")
    )


def approx_value_deciles_per_year(facts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate deciles (q = 1..9) of trade value per year; NaN left out."""
    rows = _present_values(facts, ["year"])
    probs = [q / 10 for q in range(1, 10)]
    deciles = rows.groupBy("year").agg(F.percentile_approx("trade_value", probs, accuracy).alias("_d"))
    return deciles.select("year", F.posexplode("_d").alias("_i", "value")).select(
        "year", (F.col("_i") + 1).cast("int").alias("q"), "value"
    )


def top_export_countries_per_year(facts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with the largest export value in each year.

    Export value is the sum of trade_value over records with flow exactly
    ``Export`` (NaN values skipped).  Ties are broken by country bytes.  The
    ranking window runs over one row per (country, year), already
    aggregated, so each year's partition holds at most one row per country.
    Returns ``year, rank, country, export_value``.
    """
    rows = facts.where(
        F.col("country").isNotNull() & F.col("year").isNotNull() & (F.col("flow") == "Export") & F.col("trade_value").isNotNull()
    )
    totals = rows.groupBy("year", "country").agg(F.sum(nan_to_null(F.col("trade_value"))).alias("export_value"))
    totals = totals.where(F.col("export_value").isNotNull())
    order = Window.partitionBy("year").orderBy(F.col("export_value").desc(), F.col("country"))
    return totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "year", "rank", "country", "export_value"
    )


def year_over_year_value_change(facts: DataFrame) -> DataFrame:
    """Total trade value per country and year, and its change from the country's previous year.

    Total value is the sum of trade_value over all flows (NaN values
    skipped).  The previous year is the latest earlier year with a total for
    that country, not necessarily the calendar year before.  ``change_ratio``
    is NULL when there is no previous year or its total is 0.  The window
    runs over one row per (country, year).
    Returns ``country, year, total_value, previous_year, previous_value,
    change, change_ratio``.
    """
    rows = filter_required(facts, ["country", "year", "trade_value"])
    totals = rows.groupBy("country", "year").agg(F.sum(nan_to_null(F.col("trade_value"))).alias("total_value"))
    totals = totals.where(F.col("total_value").isNotNull())
    by_year = Window.partitionBy("country").orderBy("year")
    prev_value = F.lag("total_value").over(by_year)
    out = totals.select(
        "country",
        "year",
        "total_value",
        F.lag("year").over(by_year).alias("previous_year"),
        prev_value.alias("previous_value"),
    )
    change = F.col("total_value") - F.col("previous_value")
    ratio = F.when(F.col("previous_value") != 0, change / F.col("previous_value"))
    return out.select("*", change.alias("change"), ratio.alias("change_ratio"))
