"""Every query with reference SQL, compared with DuckDB on the stored tables."""

from __future__ import annotations

import pytest

from tests.compare import diff_rows, duckdb_rows
from tradestat.plans import on_tables as T
from tradestat.plans import reference_sql as SQL

# Query function and the reference SQL stating its result.
CASES = {
    "country_transaction_count": (T.country_transaction_count, SQL.COUNTRY_TRANSACTION_COUNT),
    "transactions_per_year": (T.transactions_per_year, SQL.TRANSACTIONS_PER_YEAR),
    "transactions_per_category": (T.transactions_per_category, SQL.TRANSACTIONS_PER_CATEGORY),
    "transactions_per_flow": (T.transactions_per_flow, SQL.TRANSACTIONS_PER_FLOW),
    "avg_value_per_year": (T.avg_value_per_year, SQL.AVG_VALUE_PER_YEAR),
    "value_extremes": (T.value_extremes, SQL.VALUE_EXTREMES),
    "avg_flow_value_per_year": (T.avg_flow_value_per_year, SQL.AVG_FLOW_VALUE_PER_YEAR),
    "amount_range_per_year_country": (T.amount_range_per_year_country, SQL.AMOUNT_RANGE_PER_YEAR_COUNTRY),
    "typed_trade_rows": (T.typed_trade_rows, SQL.TYPED_TRADE_ROWS),
    "read_trade_files": (T.read_trade_files, SQL.READ_TRADE_FILES),
    "ingest_trade_files": (T.ingest_trade_files, SQL.QUARANTINED_LINES),
    "rejected_line_summary": (T.rejected_line_summary, SQL.REJECTED_LINE_SUMMARY),
    "duplicate_lines_report": (T.duplicate_lines_report, SQL.DUPLICATE_LINES_REPORT),
    "resent_files": (T.resent_files, SQL.RESENT_FILES),
    "withdraw_files": (T.withdraw_files, SQL.RECORDS_WITHOUT_RESENT_FILES),
    "number_text_check": (T.number_text_check, SQL.NUMBER_TEXT_CHECK),
    "country_name_variants": (T.country_name_variants, SQL.COUNTRY_NAME_VARIANTS),
    "country_count_report": (T.country_count_report, SQL.COUNTRY_COUNT_REPORT),
    "year_count_report": (T.year_count_report, SQL.YEAR_COUNT_REPORT),
    "category_count_report": (T.category_count_report, SQL.CATEGORY_COUNT_REPORT),
    "flow_count_report": (T.flow_count_report, SQL.FLOW_COUNT_REPORT),
    "country_mean_value_report": (T.country_mean_value_report, SQL.COUNTRY_MEAN_VALUE_REPORT),
    "country_value_extremes_report": (T.country_value_extremes_report, SQL.COUNTRY_VALUE_EXTREMES_REPORT),
    "country_flow_mean_value_report": (T.country_flow_mean_value_report, SQL.COUNTRY_FLOW_MEAN_VALUE_REPORT),
    "amount_range_report": (T.amount_range_report, SQL.AMOUNT_RANGE_REPORT),
    "country_counts_all": (T.country_counts_all, SQL.COUNTRY_COUNTS_ALL),
    "count_by_country_year_flow": (T.count_by_country_year_flow, SQL.COUNT_BY_COUNTRY_YEAR_FLOW),
    "category_year_counts": (T.category_year_counts, SQL.CATEGORY_YEAR_COUNTS),
    "country_year_mean_value": (T.country_year_mean_value, SQL.COUNTRY_YEAR_MEAN_VALUE),
    "country_flow_year_mean_value": (T.country_flow_year_mean_value, SQL.COUNTRY_FLOW_YEAR_MEAN_VALUE),
    "country_year_value_extremes": (T.country_year_value_extremes, SQL.COUNTRY_YEAR_VALUE_EXTREMES),
    "typed_amount_range_per_year_country": (T.typed_amount_range_per_year_country, SQL.TYPED_AMOUNT_RANGE_PER_YEAR_COUNTRY),
    "commodity_value_extremes": (T.commodity_value_extremes, SQL.COMMODITY_VALUE_EXTREMES),
    "country_year_profile": (T.country_year_profile, SQL.COUNTRY_YEAR_PROFILE),
    "year_flow_counts": (T.year_flow_counts, SQL.YEAR_FLOW_COUNTS),
    "trade_balance": (T.trade_balance, SQL.TRADE_BALANCE),
    "total_vs_detail_reconciliation": (T.total_vs_detail_reconciliation, SQL.TOTAL_VS_DETAIL_RECONCILIATION),
    "duplicate_records_report": (T.duplicate_records_report, SQL.DUPLICATE_RECORDS_REPORT),
    "sort_transactions": (T.sort_transactions, SQL.SORT_TRANSACTIONS),
    "top_export_countries_per_year": (T.top_export_countries_per_year, SQL.TOP_EXPORT_COUNTRIES_PER_YEAR),
    "build_trade_table": (T.build_trade_table, SQL.TRADE_TABLE),
    "unit_value_outliers": (T.unit_value_outliers, SQL.UNIT_VALUE_OUTLIERS),
    "revealed_comparative_advantage": (T.revealed_comparative_advantage, SQL.REVEALED_COMPARATIVE_ADVANTAGE),
    "record_history": (T.record_history, SQL.RECORD_HISTORY),
    "similar_exporters": (T.similar_exporters, SQL.SIMILAR_EXPORTERS),
    "recover_rejected_lines": (T.recover_rejected_lines, SQL.RECOVERED_LINES),
    "trade_price_index": (T.trade_price_index, SQL.TRADE_PRICE_INDEX),
    "commodity_text_variants": (T.commodity_text_variants, SQL.COMMODITY_TEXT_VARIANTS),
    "year_over_year_value_change": (T.year_over_year_value_change, SQL.YEAR_OVER_YEAR_VALUE_CHANGE),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", list(CASES))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    fn, sql = CASES[name]
    df = fn(spark, root)
    got = [tuple(r) for r in df.collect()]
    cols, ref = duckdb_rows(root, sql)
    assert df.columns == cols
    assert not diff_rows(got, ref), diff_rows(got, ref)
