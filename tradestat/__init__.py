"""tradestat: Spark-native reports over commodity-trade records.

The package reads delivered semicolon-separated trade files (or any table
with the same ten fields), validates them, and computes transaction counts,
mean trade values and value/quantity ranges per country, year, flow and
category.  Every computation is a declarative DataFrame plan, so Catalyst
prunes columns, pushes filters into the scan and aggregates partially on the
map side before the single shuffle each report needs.

Layout:

* ``tradestat.sources``   -- readers: raw text files, delivered line tables,
  ten-field record tables and typed fact tables.
* ``tradestat.functions`` -- column expressions: strict number parsing and
  the text forms used by the written reports.
* ``tradestat.operators`` -- reusable filter, aggregate and sort steps.
* ``tradestat.plans``     -- the reports, fact analytics, data-quality checks
  and whole jobs built from those steps.
* ``tradestat.sinks``     -- report writers and snapshot tables.
* ``tradestat.streaming`` -- the same work over files arriving as a stream.
"""

from tradestat.schema import FIELDS, LINE_COLUMNS

__all__ = ["FIELDS", "LINE_COLUMNS"]
