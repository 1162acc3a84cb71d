"""The eight trade reports over a ten-field record table.

Input: records with the ten fields (``tradestat.schema.FIELDS``) as text --
from :func:`tradestat.sources.read_trade_files`,
:func:`tradestat.sources.text_records` or
:func:`tradestat.sources.facts_as_records`.  A field that is NULL or empty
text is missing.  Each report filters on the exact text of its key fields
first, then parses the numbers it needs inside the aggregate, so a bad number
only fails the reports that select it.  Text is compared exactly: case,
blanks and Unicode form all matter.

Every field a report groups by or measures is either required or matched to
a non-empty parameter, so an empty text never reaches a result.  The filters
are plain column predicates on the stored columns, so on a parquet table the
equalities and presence tests are pushed into the scan.

Every report is one scan, a fused filter/project stage, a partial aggregate,
one shuffle on the group key and a final aggregate.  Group counts are small
(years, flows, categories, countries), so the shuffle carries at most one row
per key per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestat.functions.numbers import parse_measure, parse_year
from tradestat.operators.aggregates import count_by, mean_by, min_max_by, unpivot_stats
from tradestat.operators.filters import filter_equals, filter_required

DEFAULT_COUNTRY = "Brazil"
DEFAULT_YEAR = "2016"
DEFAULT_FLOW = "Export"


def _required(records: DataFrame, cols: list[str]) -> DataFrame:
    return filter_required(records, cols, empty_is_missing=True)


def _value():
    return parse_measure(F.col("trade_value"), "trade_value")


def country_transaction_count(records: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Records of one country (``country, n``); no match gives no row."""
    return count_by(filter_equals(records, country=country), ["country"])


def transactions_per_year(records: DataFrame) -> DataFrame:
    """Records per year text (``year, n``), counting only those with a country."""
    return count_by(_required(records, ["country", "year"]), ["year"])


def transactions_per_category(records: DataFrame) -> DataFrame:
    """Records per category text (``category, n``)."""
    return count_by(_required(records, ["category"]), ["category"])


def transactions_per_flow(records: DataFrame) -> DataFrame:
    """Records per flow text (``flow, n``); case matters."""
    return count_by(_required(records, ["flow"]), ["flow"])


def avg_value_per_year(records: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Mean trade value per year text for one country over all flows."""
    rows = _required(filter_equals(records, country=country), ["year", "trade_value"])
    return mean_by(rows, ["year"], _value())


def avg_flow_value_per_year(
    records: DataFrame, country: str = DEFAULT_COUNTRY, flow: str = DEFAULT_FLOW
) -> DataFrame:
    """Mean trade value per year text for one country and one flow."""
    rows = _required(filter_equals(records, country=country, flow=flow), ["year", "trade_value"])
    return mean_by(rows, ["year"], _value())


def value_extremes(records: DataFrame, country: str = DEFAULT_COUNTRY, year: str = DEFAULT_YEAR) -> DataFrame:
    """Largest and smallest trade value of one country and year, as two rows.

    Columns ``country, year, stat, value`` with ``stat`` ``Max`` then ``Min``.
    No matching record gives no rows; all-NaN values give NULL.
    """
    rows = _required(filter_equals(records, country=country, year=year), ["trade_value"])
    ranged = min_max_by(rows, ["country", "year"], _value(), lo="Min", hi="Max")
    return unpivot_stats(ranged.select("country", "year", "Max", "Min"), ["country", "year"], ["Max", "Min"])


def amount_range_per_year_country(records: DataFrame) -> DataFrame:
    """Smallest and largest amount per numeric year and country.

    Year is read as an integer, so ``02007`` and ``2007`` share a group.
    """
    rows = _required(records, ["country", "year", "amount"])
    return min_max_by(
        rows,
        [parse_year(F.col("year")).alias("year"), F.col("country")],
        parse_measure(F.col("amount"), "amount"),
        lo="min_amount",
        hi="max_amount",
    )


# The eight reports by name, with the parameters each one takes.
REPORTS = {
    "country_transaction_count": (country_transaction_count, ("country",)),
    "transactions_per_year": (transactions_per_year, ()),
    "transactions_per_category": (transactions_per_category, ()),
    "transactions_per_flow": (transactions_per_flow, ()),
    "avg_value_per_year": (avg_value_per_year, ("country",)),
    "value_extremes": (value_extremes, ("country", "year")),
    "avg_flow_value_per_year": (avg_flow_value_per_year, ("country", "flow")),
    "amount_range_per_year_country": (amount_range_per_year_country, ()),
}
