"""Reusable steps the reports are made of: filters, aggregates and sorts."""

from tradestat.operators.aggregates import (
    aggregate_slice,
    count_by,
    mean_by,
    min_max_by,
    unpivot_stats,
)
from tradestat.operators.filters import (
    filter_equals,
    filter_field_count,
    filter_required,
    project_fields,
    project_transaction,
)
from tradestat.operators.sorting import (
    sort_by_key,
    sort_by_year_country,
    sort_transactions,
)

__all__ = [
    "aggregate_slice",
    "count_by",
    "mean_by",
    "min_max_by",
    "unpivot_stats",
    "filter_equals",
    "filter_field_count",
    "filter_required",
    "project_fields",
    "project_transaction",
    "sort_by_key",
    "sort_by_year_country",
    "sort_transactions",
]
