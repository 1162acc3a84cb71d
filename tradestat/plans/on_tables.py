"""Every query as a function of (spark, root), over the tables stored in ``root``.

``root`` is a folder holding the trade tables as parquet:
``trade_lines`` (delivered lines), ``feed_lines`` (lines of a feed that does not check number
text), ``trade_rows`` (ten text fields) and ``trade_facts`` (typed records).  Jobs that write files put them in a new
folder under the session's checkpoint folder (see
:func:`tradestat.session.work_root`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tradestat.plans import changes as C
from tradestat.plans import commodity_texts as CT
from tradestat.plans import deliveries as D
from tradestat.plans import facts as FA
from tradestat.plans import history as H
from tradestat.plans import jobs as J
from tradestat.plans import levels as LV
from tradestat.plans import prices as PR
from tradestat.plans import quality as Q
from tradestat.plans import outliers as O
from tradestat.plans import recovery as RC
from tradestat.plans import reports as R
from tradestat.plans import specialisation as SP
from tradestat.plans import trade_table as TT
from tradestat.plans import withdrawal as W
from tradestat.session import work_root
from tradestat.sources.lines import read_trade_files as _read_trade_files
from tradestat.sources.records import load_table, text_records
from tradestat.sources.records import typed_trade_rows as _typed_trade_rows


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "trade_lines")


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return text_records(load_table(spark, root, "trade_rows"))


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "trade_facts")


# Library reports on the ten-field record table.


def country_transaction_count(spark: SparkSession, root: str) -> DataFrame:
    """Records of country 'Brazil' in trade_rows: ``country, n``; no row if none."""
    return R.country_transaction_count(_rows(spark, root))


def transactions_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Records per year text in trade_rows, counting those with a country: ``year, n``."""
    return R.transactions_per_year(_rows(spark, root))


def transactions_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Records per category text in trade_rows: ``category, n``."""
    return R.transactions_per_category(_rows(spark, root))


def transactions_per_flow(spark: SparkSession, root: str) -> DataFrame:
    """Records per flow text in trade_rows (case matters): ``flow, n``."""
    return R.transactions_per_flow(_rows(spark, root))


def avg_value_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean trade value per year text of 'Brazil' over all flows in trade_rows: ``year, avg_value``."""
    return R.avg_value_per_year(_rows(spark, root))


def value_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Largest and smallest trade value of 'Brazil' in '2016' in trade_rows: ``country, year, stat, value``."""
    return R.value_extremes(_rows(spark, root))


def avg_flow_value_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean trade value per year text of 'Brazil' exports in trade_rows: ``year, avg_value``."""
    return R.avg_flow_value_per_year(_rows(spark, root))


def amount_range_per_year_country(spark: SparkSession, root: str) -> DataFrame:
    """Smallest and largest amount per numeric year and country in trade_rows."""
    return R.amount_range_per_year_country(_rows(spark, root))


def typed_trade_rows(spark: SparkSession, root: str) -> DataFrame:
    """trade_rows converted to typed records; fails on bad number text."""
    return _typed_trade_rows(load_table(spark, root, "trade_rows"))


# Reading and validating delivered files.


def read_trade_files(spark: SparkSession, root: str) -> DataFrame:
    """Accepted records of the delivered lines, keyed by ``file_name, line_no``."""
    return _read_trade_files(_lines(spark, root))


def ingest_trade_files(spark: SparkSession, root: str) -> DataFrame:
    """Store accepted records and quarantine rejected lines; returns the quarantine."""
    out = work_root(spark, "ingest")
    return J.ingest_trade_files(spark, _lines(spark, root), f"{out}/records", f"{out}/quarantine").quarantine


def rejected_line_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: data lines, accepted, too few and too many fields."""
    return Q.rejected_line_summary(_lines(spark, root))


def duplicate_lines_report(spark: SparkSession, root: str) -> DataFrame:
    """Records accepted more than once, with occurrences and number of files."""
    return Q.duplicate_lines_report(_lines(spark, root))


def resent_files(spark: SparkSession, root: str) -> DataFrame:
    """Files whose data lines repeat an earlier delivery exactly, with the original's name."""
    return Q.resent_files(_lines(spark, root))


def withdraw_files(spark: SparkSession, root: str) -> DataFrame:
    """Stored records of trade_lines after every re-sent file was withdrawn."""
    out = work_root(spark, "withdrawal")
    lines = _lines(spark, root)
    W.add_files(spark, lines, out)
    W.withdraw_files(spark, Q.resent_files(lines), out)
    return W.read_records(spark, out)


def number_text_check(spark: SparkSession, root: str) -> DataFrame:
    """Number fields of accepted records that are not valid numbers, per field and text."""
    return Q.number_text_check(_lines(spark, root))


def country_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Country texts that differ only in case, surrounding blanks or Unicode form."""
    return Q.country_name_variants(_lines(spark, root))


# Whole report jobs over delivered files: each writes its report file.


def country_count_report(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: count 'Brazil' records in the delivered files and write the report file."""
    return J.report_job(spark, _lines(spark, root), "country_count_report")


def year_count_report(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: records per year text, written as a year-sorted report file."""
    return J.report_job(spark, _lines(spark, root), "year_count_report")


def category_count_report(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: records per category, written as a sorted report file."""
    return J.report_job(spark, _lines(spark, root), "category_count_report")


def flow_count_report(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: records per flow, written as a sorted report file."""
    return J.report_job(spark, _lines(spark, root), "flow_count_report")


def country_mean_value_report(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: mean 'Brazil' trade value per year, written as a report file."""
    return J.report_job(spark, _lines(spark, root), "country_mean_value_report")


def country_value_extremes_report(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: largest and smallest 'Brazil' trade value in '2016', written as two lines."""
    return J.report_job(spark, _lines(spark, root), "country_value_extremes_report")


def country_flow_mean_value_report(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: mean 'Brazil' export value per year, written as a report file."""
    return J.report_job(spark, _lines(spark, root), "country_flow_mean_value_report")


def amount_range_report(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: smallest and largest amount per year and country, written as range lines."""
    return J.report_job(spark, _lines(spark, root), "amount_range_report")


def all_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """All eight report jobs from one parse and one pass; returns ``report, line_no, line``."""
    return J.all_reports_job(spark, _lines(spark, root), work_root(spark, "all-reports")).lines


def reports_from_stored_table(spark: SparkSession, root: str) -> DataFrame:
    """All eight report files from the typed table; returns ``report, line_no, line``."""
    return J.reports_from_stored_table(spark, _facts(spark, root), work_root(spark, "stored-reports")).lines


# Analytics on the typed fact table.


def country_counts_all(spark: SparkSession, root: str) -> DataFrame:
    """Records per country in trade_facts, all countries at once."""
    return FA.country_counts_all(_facts(spark, root))


def count_by_country_year_flow(spark: SparkSession, root: str) -> DataFrame:
    """Records per (country, year, flow) in trade_facts."""
    return FA.count_by_country_year_flow(_facts(spark, root))


def category_year_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per (category, year) in trade_facts."""
    return FA.category_year_counts(_facts(spark, root))


def country_year_mean_value(spark: SparkSession, root: str) -> DataFrame:
    """Mean trade value per (country, year) in trade_facts, all flows."""
    return FA.country_year_mean_value(_facts(spark, root))


def country_flow_year_mean_value(spark: SparkSession, root: str) -> DataFrame:
    """Mean trade value per (country, flow, year) in trade_facts."""
    return FA.country_flow_year_mean_value(_facts(spark, root))


def country_year_value_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Max and Min trade value per (country, year) in trade_facts, as labelled rows."""
    return FA.country_year_value_extremes(_facts(spark, root))


def typed_amount_range_per_year_country(spark: SparkSession, root: str) -> DataFrame:
    """Smallest and largest amount per (year, country) in trade_facts."""
    return FA.typed_amount_range_per_year_country(_facts(spark, root))


def commodity_value_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Smallest and largest trade value and row count per (commodity_code, year)."""
    return FA.commodity_value_extremes(_facts(spark, root))


def country_year_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean value, value range and amount range per (country, year), one scan."""
    return FA.country_year_profile(_facts(spark, root))


def year_flow_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per (year, flow) and each flow's share of its year."""
    return FA.year_flow_counts(_facts(spark, root))


def trade_balance(spark: SparkSession, root: str) -> DataFrame:
    """Export value, import value and their difference per (country, year)."""
    return FA.trade_balance(_facts(spark, root))


def total_vs_detail_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Sum of total rows against the sum of detail rows per (country, year, flow)."""
    return FA.total_vs_detail_reconciliation(_facts(spark, root))


def duplicate_records_report(spark: SparkSession, root: str) -> DataFrame:
    """Typed records occurring more than once, with their multiplicity."""
    return FA.duplicate_records_report(_facts(spark, root))


def approx_distinct_commodities(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct commodity codes per (country, year), within 5%."""
    return FA.approx_distinct_commodities(_facts(spark, root))


def approx_value_median(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median trade value per (country, year)."""
    return FA.approx_value_median(_facts(spark, root))


def approx_value_deciles_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Approximate trade value deciles per year."""
    return FA.approx_value_deciles_per_year(_facts(spark, root))


def top_export_countries_per_year(spark: SparkSession, root: str) -> DataFrame:
    """The ten countries with the largest export value in each year."""
    return FA.top_export_countries_per_year(_facts(spark, root))


def year_over_year_value_change(spark: SparkSession, root: str) -> DataFrame:
    """Total trade value per (country, year) and its change from the previous year."""
    return FA.year_over_year_value_change(_facts(spark, root))


def sort_transactions(spark: SparkSession, root: str) -> DataFrame:
    """All transactions numbered in (year, country, trade_value) order, written as ordered files."""
    out = f"{work_root(spark, 'sorted')}/transactions"
    return J.write_sorted_transactions(_facts(spark, root), out)


# Jobs that keep tables, and analytics built on them.


def build_trade_table(spark: SparkSession, root: str) -> DataFrame:
    """The typed trade table of feed_lines, published with its quarantine of bad numbers."""
    out = work_root(spark, "trade-table")
    return TT.read_trade_table(spark, out, TT.build_trade_table(spark, load_table(spark, root, "feed_lines"), out))


def report_changes_since(spark: SparkSession, root: str, since: dt.datetime = dt.datetime(2018, 7, 1)) -> DataFrame:
    """Lines of the eight reports that changed through files delivered since July 2018."""
    return C.report_changes_since(_lines(spark, root), since).rows


def record_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each trade record in trade_lines, with the time it was valid."""
    out = work_root(spark, "history")
    H.add_deliveries(spark, _lines(spark, root), out)
    return H.read_history(spark, out)


def unit_value_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Records of trade_facts whose value per kilogram is more than ten times off the median."""
    return O.unit_value_outliers(_facts(spark, root))


def revealed_comparative_advantage(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of a country's exports against its share of all exports, per year."""
    return SP.revealed_comparative_advantage(_facts(spark, root))


def similar_exporters(spark: SparkSession, root: str) -> DataFrame:
    """For each country and year the ten countries that export most alike."""
    return SP.similar_exporters(_facts(spark, root))


def trade_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Price and quantity index of each country's yearly trade in each direction."""
    return PR.trade_price_index(_facts(spark, root))


def value_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a country's mean trade value kept its level, with the change from the period before."""
    return LV.value_level_shifts(_facts(spark, root))


def commodity_text_variants(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of commodity texts that share at least four fifths of their words."""
    return CT.commodity_text_variants(_facts(spark, root))


def summaries_by_delivery(
    spark: SparkSession, root: str, first: dt.date = dt.date(2017, 7, 1), last: dt.date = dt.date(2018, 6, 1)
) -> DataFrame:
    """Country figures of the records delivered from July 2017 to June 2018, read from stored summaries of each month."""
    out = work_root(spark, "month-summaries")
    D.store_month_summaries(_lines(spark, root), out)
    return D.figures_of_months(D.read_month_summaries(spark, out), first, last)


def recover_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Records won back from rejected lines of trade_lines; lines that stay rejected are stored beside them."""
    out = work_root(spark, "recovered")
    return RC.read_recovered(spark, out, RC.recover_rejected_lines(spark, _lines(spark, root), out))
