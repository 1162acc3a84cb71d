"""Reference SQL (DuckDB dialect) stating what each query returns.

Each constant is a complete statement over the tables registered as views
under their own names (``trade_lines``, ``trade_rows``, ``trade_facts``).  The
test suite runs them in DuckDB and compares the Spark queries with them.
They restate the rules in plain SQL, with no regard for scale.
"""

# Accepted ten-field records of delivered lines: line 1 of each file skipped,
# a final carriage return and trailing separators removed, exactly ten fields.
ACCEPTED_RECORDS_CTE = """
data AS (
  SELECT file_name, line_no,
         rtrim(CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END, ';') AS body
  FROM trade_lines WHERE line_no <> 1
), parts AS (
  SELECT file_name, line_no, string_split(body, ';') AS f FROM data WHERE body <> ''
), accepted AS (
  SELECT file_name, line_no,
         nullif(f[1], '') AS country, nullif(f[2], '') AS year, nullif(f[3], '') AS commodity_code,
         nullif(f[4], '') AS commodity, nullif(f[5], '') AS flow, nullif(f[6], '') AS trade_value,
         nullif(f[7], '') AS weight, nullif(f[8], '') AS unit, nullif(f[9], '') AS amount,
         nullif(f[10], '') AS category
  FROM parts WHERE len(f) = 10
)"""

# Ten-field records of a text record table: the empty string is missing.
RECORDS_FROM_ROWS_CTE = """
accepted AS (
  SELECT nullif(country, '') AS country, nullif(year, '') AS year, nullif(commodity_code, '') AS commodity_code,
         nullif(commodity, '') AS commodity, nullif(flow, '') AS flow, nullif(trade_value, '') AS trade_value,
         nullif(weight, '') AS weight, nullif(unit, '') AS unit, nullif(amount, '') AS amount,
         nullif(category, '') AS category
  FROM trade_rows
)"""

# Data lines with their field count after trailing empty fields are removed.
FIELD_COUNTS_CTE = """
counted AS (
  SELECT file_name, line_no, delivered_at,
         CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END AS text,
         CASE WHEN rtrim(CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END, ';') = ''
              THEN 0
              ELSE len(string_split(rtrim(CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END, ';'), ';'))
         END AS n_fields
  FROM trade_lines
)"""

# Report bodies over an ``accepted`` relation of ten text fields.
_NAN_FREE = "CASE WHEN isnan(CAST({x} AS DOUBLE)) THEN NULL ELSE CAST({x} AS DOUBLE) END"

COUNTRY_COUNT = "SELECT country, count(*) AS n FROM accepted WHERE country = 'Brazil' GROUP BY country"
YEAR_COUNT = "SELECT year, count(*) AS n FROM accepted WHERE country IS NOT NULL AND year IS NOT NULL GROUP BY year"
CATEGORY_COUNT = "SELECT category, count(*) AS n FROM accepted WHERE category IS NOT NULL GROUP BY category"
FLOW_COUNT = "SELECT flow, count(*) AS n FROM accepted WHERE flow IS NOT NULL GROUP BY flow"
COUNTRY_MEAN_VALUE = (
    "SELECT year, avg(CAST(trade_value AS DOUBLE)) AS avg_value FROM accepted "
    "WHERE country = 'Brazil' AND year IS NOT NULL AND trade_value IS NOT NULL GROUP BY year"
)
COUNTRY_FLOW_MEAN_VALUE = (
    "SELECT year, avg(CAST(trade_value AS DOUBLE)) AS avg_value FROM accepted "
    "WHERE country = 'Brazil' AND flow = 'Export' AND year IS NOT NULL AND trade_value IS NOT NULL GROUP BY year"
)
COUNTRY_VALUE_EXTREMES = (
    "SELECT country, year, stat, CASE stat WHEN 'Max' THEN max(" + _NAN_FREE.format(x="trade_value") + ") "
    "ELSE min(" + _NAN_FREE.format(x="trade_value") + ") END AS value "
    "FROM accepted CROSS JOIN (VALUES ('Max'), ('Min')) s(stat) "
    "WHERE country = 'Brazil' AND year = '2016' AND trade_value IS NOT NULL GROUP BY country, year, stat"
)
AMOUNT_RANGE = (
    "SELECT CAST(year AS INTEGER) AS year, country, min(" + _NAN_FREE.format(x="amount") + ") AS min_amount, "
    "max(" + _NAN_FREE.format(x="amount") + ") AS max_amount FROM accepted "
    "WHERE country IS NOT NULL AND year IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2"
)


def over_rows(body: str) -> str:
    """A report body over the text record table."""
    return f"WITH {RECORDS_FROM_ROWS_CTE}\n{body}"


def over_lines(body: str) -> str:
    """A report body over the accepted records of delivered lines."""
    return f"WITH {ACCEPTED_RECORDS_CTE}\n{body}"


# Library reports on the ten-field record table.
COUNTRY_TRANSACTION_COUNT = over_rows(COUNTRY_COUNT)
TRANSACTIONS_PER_YEAR = over_rows(YEAR_COUNT)
TRANSACTIONS_PER_CATEGORY = over_rows(CATEGORY_COUNT)
TRANSACTIONS_PER_FLOW = over_rows(FLOW_COUNT)
AVG_VALUE_PER_YEAR = over_rows(COUNTRY_MEAN_VALUE)
VALUE_EXTREMES = over_rows(COUNTRY_VALUE_EXTREMES)
AVG_FLOW_VALUE_PER_YEAR = over_rows(COUNTRY_FLOW_MEAN_VALUE)
AMOUNT_RANGE_PER_YEAR_COUNTRY = over_rows(AMOUNT_RANGE)

TYPED_TRADE_ROWS = over_rows(
    "SELECT country, CAST(year AS INTEGER) AS year, commodity_code, commodity, flow, "
    "CAST(trade_value AS DOUBLE) AS trade_value, weight, unit, CAST(amount AS DOUBLE) AS amount, category "
    "FROM accepted"
)

# The same reports over delivered files.
COUNTRY_COUNT_REPORT = over_lines(COUNTRY_COUNT)
YEAR_COUNT_REPORT = over_lines(YEAR_COUNT)
CATEGORY_COUNT_REPORT = over_lines(CATEGORY_COUNT)
FLOW_COUNT_REPORT = over_lines(FLOW_COUNT)
COUNTRY_MEAN_VALUE_REPORT = over_lines(COUNTRY_MEAN_VALUE)
COUNTRY_VALUE_EXTREMES_REPORT = over_lines(COUNTRY_VALUE_EXTREMES)
COUNTRY_FLOW_MEAN_VALUE_REPORT = over_lines(COUNTRY_FLOW_MEAN_VALUE)
AMOUNT_RANGE_REPORT = over_lines(AMOUNT_RANGE)

# Reading and validating delivered files.
READ_TRADE_FILES = over_lines("SELECT * FROM accepted")

QUARANTINED_LINES = (
    f"WITH {FIELD_COUNTS_CTE}\n"
    "SELECT file_name, line_no, text AS line, CAST(n_fields AS INTEGER) AS n_fields, "
    "CASE WHEN n_fields < 10 THEN 'too_few_fields' ELSE 'too_many_fields' END AS reason "
    "FROM counted WHERE line_no <> 1 AND n_fields <> 10"
)

REJECTED_LINE_SUMMARY = (
    f"WITH {FIELD_COUNTS_CTE}\n"
    "SELECT file_name, max(delivered_at) AS delivered_at, "
    "count(*) FILTER (WHERE line_no <> 1) AS data_lines, "
    "count(*) FILTER (WHERE line_no <> 1 AND n_fields = 10) AS accepted, "
    "count(*) FILTER (WHERE line_no <> 1 AND n_fields < 10) AS too_few, "
    "count(*) FILTER (WHERE line_no <> 1 AND n_fields > 10) AS too_many "
    "FROM counted GROUP BY file_name"
)

DUPLICATE_LINES_REPORT = over_lines(
    "SELECT country, year, commodity_code, commodity, flow, trade_value, weight, unit, amount, category, "
    "count(*) AS occurrences, count(DISTINCT file_name) AS files FROM accepted "
    "GROUP BY ALL HAVING count(*) > 1"
)

RESENT_FILES = (
    f"WITH {FIELD_COUNTS_CTE},\n"
    "contents AS (\n"
    "  SELECT file_name, max(delivered_at) AS delivered_at, count(*) FILTER (WHERE line_no <> 1) AS data_lines,\n"
    "         coalesce(list(text ORDER BY line_no) FILTER (WHERE line_no <> 1), []) AS content\n"
    "  FROM counted GROUP BY file_name\n"
    "), ranked AS (\n"
    "  SELECT *, first_value(file_name) OVER (PARTITION BY content ORDER BY delivered_at, file_name) AS copy_of,\n"
    "         count(*) OVER (PARTITION BY content) AS members\n"
    "  FROM contents\n"
    ")\n"
    "SELECT file_name, delivered_at, copy_of, data_lines FROM ranked WHERE members > 1 AND file_name <> copy_of"
)

NUMBER_TEXT_CHECK = over_lines(
    "SELECT field, value, count(*) AS n, count(DISTINCT file_name) AS files FROM (\n"
    "  SELECT file_name, 'year' AS field, year AS value FROM accepted\n"
    "    WHERE year IS NOT NULL AND NOT regexp_full_match(year, '[+-]?[0-9]+')\n"
    "  UNION ALL SELECT file_name, 'trade_value', trade_value FROM accepted\n"
    "    WHERE trade_value IS NOT NULL AND NOT regexp_full_match(trade_value, "
    "'[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)')\n"
    "  UNION ALL SELECT file_name, 'weight', weight FROM accepted\n"
    "    WHERE weight IS NOT NULL AND NOT regexp_full_match(weight, "
    "'[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)')\n"
    "  UNION ALL SELECT file_name, 'amount', amount FROM accepted\n"
    "    WHERE amount IS NOT NULL AND NOT regexp_full_match(amount, "
    "'[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)')\n"
    ") GROUP BY field, value"
)

COUNTRY_NAME_VARIANTS = over_lines(
    "SELECT folded, country, n FROM (\n"
    "  SELECT country, lower(regexp_replace(nfc_normalize(country), '^\\s+|\\s+$', '', 'g')) AS folded,\n"
    "         count(*) AS n FROM accepted WHERE country IS NOT NULL GROUP BY country\n"
    ") QUALIFY count(*) OVER (PARTITION BY folded) > 1"
)

DELIVERY_MONTH_LINE_COUNTS = (
    f"WITH {FIELD_COUNTS_CTE}\n"
    "SELECT date_trunc('month', delivered_at) AS month_start, count(DISTINCT file_name) AS files, "
    "count(*) FILTER (WHERE line_no <> 1 AND n_fields = 10) AS accepted, "
    "count(*) FILTER (WHERE line_no <> 1 AND n_fields <> 10) AS rejected "
    "FROM counted GROUP BY 1"
)

# Analytics on the typed fact table.
COUNTRY_COUNTS_ALL = "SELECT country, count(*) AS n FROM trade_facts WHERE country IS NOT NULL GROUP BY country"

COUNT_BY_COUNTRY_YEAR_FLOW = (
    "SELECT country, year, flow, count(*) AS n FROM trade_facts "
    "WHERE country IS NOT NULL AND year IS NOT NULL AND flow IS NOT NULL GROUP BY ALL"
)

CATEGORY_YEAR_COUNTS = (
    "SELECT category, year, count(*) AS n FROM trade_facts WHERE category IS NOT NULL AND year IS NOT NULL GROUP BY ALL"
)

COUNTRY_YEAR_MEAN_VALUE = (
    "SELECT country, year, avg(trade_value) AS avg_value FROM trade_facts "
    "WHERE country IS NOT NULL AND year IS NOT NULL AND trade_value IS NOT NULL GROUP BY ALL"
)

COUNTRY_FLOW_YEAR_MEAN_VALUE = (
    "SELECT country, flow, year, avg(trade_value) AS avg_value FROM trade_facts "
    "WHERE country IS NOT NULL AND flow IS NOT NULL AND year IS NOT NULL AND trade_value IS NOT NULL GROUP BY ALL"
)

# NaN is tested on the value's text: DuckDB folds isnan() to false on parquet
# columns whose statistics show no NaN, even when NaN values are present.
_FACT_VALUE = "CASE WHEN CAST(trade_value AS VARCHAR) = 'nan' THEN NULL ELSE trade_value END"
_FACT_AMOUNT = "CASE WHEN CAST(amount AS VARCHAR) = 'nan' THEN NULL ELSE amount END"

COUNTRY_YEAR_VALUE_EXTREMES = (
    f"SELECT country, year, stat, CASE stat WHEN 'Max' THEN max({_FACT_VALUE}) ELSE min({_FACT_VALUE}) END AS value "
    "FROM trade_facts CROSS JOIN (VALUES ('Max'), ('Min')) s(stat) "
    "WHERE country IS NOT NULL AND year IS NOT NULL AND trade_value IS NOT NULL GROUP BY country, year, stat"
)

TYPED_AMOUNT_RANGE_PER_YEAR_COUNTRY = (
    f"SELECT year, country, min({_FACT_AMOUNT}) AS min_amount, max({_FACT_AMOUNT}) AS max_amount FROM trade_facts "
    "WHERE country IS NOT NULL AND year IS NOT NULL AND amount IS NOT NULL GROUP BY year, country"
)

COMMODITY_VALUE_EXTREMES = (
    f"SELECT commodity_code, year, min({_FACT_VALUE}) AS min_value, max({_FACT_VALUE}) AS max_value, count(*) AS n "
    "FROM trade_facts WHERE commodity_code IS NOT NULL AND year IS NOT NULL AND trade_value IS NOT NULL "
    "GROUP BY commodity_code, year"
)

COUNTRY_YEAR_PROFILE = (
    "SELECT country, year, count(*) AS n, avg(trade_value) AS avg_value, "
    f"min({_FACT_VALUE}) AS min_value, max({_FACT_VALUE}) AS max_value, "
    f"min({_FACT_AMOUNT}) AS min_amount, max({_FACT_AMOUNT}) AS max_amount "
    "FROM trade_facts WHERE country IS NOT NULL AND year IS NOT NULL GROUP BY country, year"
)

YEAR_FLOW_COUNTS = (
    "SELECT year, flow, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY year) AS share "
    "FROM trade_facts WHERE year IS NOT NULL AND flow IS NOT NULL GROUP BY year, flow"
)

TRADE_BALANCE = (
    "SELECT country, year, "
    "coalesce(sum(trade_value) FILTER (WHERE flow = 'Export'), 0) AS export_value, "
    "coalesce(sum(trade_value) FILTER (WHERE flow = 'Import'), 0) AS import_value, "
    "coalesce(sum(trade_value) FILTER (WHERE flow = 'Export'), 0) "
    "- coalesce(sum(trade_value) FILTER (WHERE flow = 'Import'), 0) AS balance "
    "FROM trade_facts WHERE country IS NOT NULL AND year IS NOT NULL AND flow IN ('Export', 'Import') "
    "AND trade_value IS NOT NULL GROUP BY country, year"
)

TOTAL_VS_DETAIL_RECONCILIATION = (
    "SELECT country, year, flow, "
    "coalesce(sum(trade_value) FILTER (WHERE commodity_code = 'TOTAL'), 0) AS total_value, "
    "coalesce(sum(trade_value) FILTER (WHERE commodity_code IS DISTINCT FROM 'TOTAL'), 0) AS detail_value, "
    "coalesce(sum(trade_value) FILTER (WHERE commodity_code = 'TOTAL'), 0) "
    "- coalesce(sum(trade_value) FILTER (WHERE commodity_code IS DISTINCT FROM 'TOTAL'), 0) AS difference, "
    "count(*) FILTER (WHERE commodity_code = 'TOTAL') AS n_totals, "
    "count(*) FILTER (WHERE commodity_code IS DISTINCT FROM 'TOTAL') AS n_details "
    "FROM trade_facts WHERE country IS NOT NULL AND year IS NOT NULL AND flow IS NOT NULL "
    "AND trade_value IS NOT NULL GROUP BY country, year, flow"
)

DUPLICATE_RECORDS_REPORT = (
    "SELECT country, year, commodity_code, commodity, flow, trade_value, weight, unit, amount, category, "
    "count(*) AS occurrences FROM trade_facts GROUP BY ALL HAVING count(*) > 1"
)

SORT_TRANSACTIONS = (
    "SELECT row_number() OVER (ORDER BY year, country, trade_value) AS pos, year, country, trade_value "
    "FROM trade_facts WHERE year IS NOT NULL AND country IS NOT NULL AND trade_value IS NOT NULL"
)

TOP_EXPORT_COUNTRIES_PER_YEAR = (
    "SELECT year, rank, country, export_value FROM (\n"
    "  SELECT year, country, export_value,\n"
    "         row_number() OVER (PARTITION BY year ORDER BY export_value DESC, country) AS rank\n"
    "  FROM (\n"
    f"    SELECT year, country, sum({_FACT_VALUE}) AS export_value FROM trade_facts\n"
    "    WHERE country IS NOT NULL AND year IS NOT NULL AND flow = 'Export' AND trade_value IS NOT NULL\n"
    "    GROUP BY year, country\n"
    "  ) WHERE export_value IS NOT NULL\n"
    ") WHERE rank <= 10"
)

YEAR_OVER_YEAR_VALUE_CHANGE = (
    "WITH totals AS (\n"
    f"  SELECT country, year, sum({_FACT_VALUE}) AS total_value FROM trade_facts\n"
    "  WHERE country IS NOT NULL AND year IS NOT NULL AND trade_value IS NOT NULL GROUP BY country, year\n"
    "), present AS (SELECT * FROM totals WHERE total_value IS NOT NULL)\n"
    "SELECT country, year, total_value,\n"
    "  lag(year) OVER w AS previous_year, lag(total_value) OVER w AS previous_value,\n"
    "  total_value - lag(total_value) OVER w AS change,\n"
    "  CASE WHEN lag(total_value) OVER w <> 0 THEN (total_value - lag(total_value) OVER w) / lag(total_value) OVER w END AS change_ratio\n"
    "FROM present WINDOW w AS (PARTITION BY country ORDER BY year)"
)

# The same checks and files, for the feed that does not check number text.
FEED_NUMBER_TEXT_CHECK = NUMBER_TEXT_CHECK.replace("trade_lines", "feed_lines")

_NUMBER = "'[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)'"

TRADE_TABLE = over_lines(
    "SELECT file_name, line_no, country, CAST(year AS INTEGER) AS year, commodity_code, commodity, flow, "
    "CAST(trade_value AS DOUBLE) AS trade_value, "
    f"CASE WHEN regexp_full_match(weight, {_NUMBER}) THEN TRY_CAST(weight AS DOUBLE) END AS weight, unit, "
    "CAST(amount AS DOUBLE) AS amount, category FROM accepted\n"
    "WHERE (year IS NULL OR (regexp_full_match(year, '[+-]?[0-9]+') AND TRY_CAST(year AS INTEGER) IS NOT NULL))\n"
    f"  AND (trade_value IS NULL OR regexp_full_match(trade_value, {_NUMBER}))\n"
    f"  AND (amount IS NULL OR regexp_full_match(amount, {_NUMBER}))\n"
    f"  AND file_name NOT IN (SELECT file_name FROM ({RESENT_FILES}))"
).replace("trade_lines", "feed_lines")

UNIT_VALUE_OUTLIERS = """
WITH used AS (
  SELECT country, year, commodity_code, flow, trade_value, weight, trade_value / weight AS unit_value FROM trade_facts
  WHERE commodity_code IS NOT NULL AND year IS NOT NULL AND isfinite(trade_value) AND isfinite(weight)
    AND trade_value > 0 AND weight > 0
), rated AS (
  SELECT *, median(unit_value) OVER (PARTITION BY commodity_code, year) AS median_unit_value,
         count(*) OVER (PARTITION BY commodity_code, year) AS records
  FROM used
)
SELECT country, year, commodity_code, flow, trade_value, weight, unit_value, median_unit_value,
       unit_value / median_unit_value AS ratio, records
FROM rated WHERE unit_value > 10 * median_unit_value OR unit_value < median_unit_value / 10
"""

REVEALED_COMPARATIVE_ADVANTAGE = """
WITH sums AS (
  SELECT country, year, category, sum(trade_value) AS export_value FROM trade_facts
  WHERE flow = 'Export' AND country IS NOT NULL AND year IS NOT NULL AND category IS NOT NULL
    AND isfinite(trade_value) AND commodity_code IS DISTINCT FROM 'TOTAL'
  GROUP BY ALL
), shares AS (
  SELECT country, year, category, export_value,
         export_value / nullif(sum(export_value) OVER (PARTITION BY country, year), 0) AS country_share,
         sum(export_value) OVER (PARTITION BY category, year)
           / nullif(sum(export_value) OVER (PARTITION BY year), 0) AS world_share
  FROM sums
)
SELECT *, country_share / nullif(world_share, 0) AS advantage FROM shares
"""

SIMILAR_EXPORTERS = """
WITH sums AS (
  SELECT year, country, commodity_code, sum(trade_value) AS v FROM trade_facts
  WHERE flow = 'Export' AND country IS NOT NULL AND year IS NOT NULL AND commodity_code <> 'TOTAL'
    AND isfinite(trade_value) AND trade_value > 0
  GROUP BY ALL
), parts AS (
  SELECT year, country, commodity_code, v / sqrt(sum(v * v) OVER (PARTITION BY year, country)) AS p FROM sums
), pairs AS (
  SELECT a.year, a.country, b.country AS peer, round(sum(a.p * b.p), 6) AS similarity, count(*) AS shared
  FROM parts a JOIN parts b ON a.year = b.year AND a.commodity_code = b.commodity_code AND a.country <> b.country
  GROUP BY ALL
)
SELECT year, country, CAST(row_number() OVER (PARTITION BY year, country ORDER BY similarity DESC, peer) AS INTEGER) AS rank,
       peer, similarity, shared
FROM pairs QUALIFY rank <= 10
"""

RECORD_HISTORY = over_lines(
    "SELECT country, year, commodity_code, commodity, flow, trade_value, weight, unit, amount, category,\n"
    "  delivered_at AS valid_from, lead(delivered_at) OVER item AS valid_to FROM (\n"
    "    SELECT *, row(commodity, trade_value, weight, unit, amount, category)::VARCHAR AS state,\n"
    "      lag(state) OVER (PARTITION BY country, year, commodity_code, flow ORDER BY delivered_at) AS before FROM (\n"
    "        SELECT accepted.*, l.delivered_at FROM accepted JOIN trade_lines l USING (file_name, line_no)\n"
    "        WHERE country IS NOT NULL AND year IS NOT NULL AND commodity_code IS NOT NULL AND flow IS NOT NULL\n"
    "        QUALIFY row_number() OVER (PARTITION BY country, year, commodity_code, flow, l.delivered_at\n"
    "                                   ORDER BY file_name DESC, line_no DESC) = 1))\n"
    "WHERE before IS NULL OR before <> state WINDOW item AS (PARTITION BY country, year, commodity_code, flow ORDER BY delivered_at)"
)

TRADE_PRICE_INDEX = """
WITH sums AS (
  SELECT country, flow, year, commodity_code, sum(trade_value) AS v, sum(weight) AS w, v / w AS p FROM trade_facts
  WHERE country IS NOT NULL AND flow IS NOT NULL AND year IS NOT NULL AND commodity_code <> 'TOTAL'
    AND isfinite(trade_value) AND trade_value > 0 AND isfinite(weight) AND weight > 0
  GROUP BY country, flow, year, commodity_code
)
SELECT country, flow, b.year, count(*) AS commodities, sum(b.v) / sum(a.v) AS value_ratio,
       sqrt(sum(b.p * a.w) / sum(a.v) * sum(b.v) / sum(a.p * b.w)) AS price_index, value_ratio / price_index AS quantity_index
FROM sums a JOIN sums b USING (country, flow, commodity_code) WHERE b.year = a.year + 1 GROUP BY country, flow, b.year
"""

COMMODITY_TEXT_VARIANTS = r"""
WITH texts AS (
  SELECT commodity AS t, count(*) AS n,
         list_distinct(regexp_extract_all(nfc_normalize(lower(commodity)), '[\p{L}\p{M}\p{N}]+')) AS words
  FROM trade_facts WHERE commodity IS NOT NULL GROUP BY commodity
), pairs AS (
  SELECT a.t AS text_a, b.t AS text_b, len(list_intersect(a.words, b.words)) AS shared,
         shared / (len(a.words) + len(b.words) - shared) AS similarity, a.n AS n_a, b.n AS n_b
  FROM texts a JOIN texts b ON a.t < b.t WHERE len(a.words) > 0 AND len(b.words) > 0
)
SELECT text_a, text_b, similarity, n_a, n_b FROM pairs WHERE similarity >= 0.8
"""

RECOVERED_LINES = f"""
WITH {ACCEPTED_RECORDS_CTE}, {FIELD_COUNTS_CTE}, usual AS (
  SELECT commodity_code, category AS usual FROM accepted WHERE commodity_code IS NOT NULL GROUP BY commodity_code, category
  QUALIFY row_number() OVER (PARTITION BY commodity_code ORDER BY count(*) DESC, category) = 1
), split AS (
  SELECT file_name, line_no, list_transform(regexp_extract_all(text || ';', '((?:[^";]|"[^"]*")*);', 1),
           lambda x: nullif(CASE WHEN x LIKE '"%"' THEN x[2:-2] ELSE x END, '')) AS f
  FROM counted WHERE line_no <> 1 AND n_fields <> 10 AND length(replace(text, '"', '')) % 2 = length(text) % 2
)
SELECT file_name, line_no, f[1] AS country, f[2] AS year, f[3] AS commodity_code, f[4] AS commodity, f[5] AS flow,
       f[6] AS trade_value, f[7] AS weight, f[8] AS unit, f[9] AS amount, coalesce(f[10], usual) AS category,
       f[10] IS NULL AS category_filled
FROM split LEFT JOIN usual ON usual.commodity_code = f[3] WHERE len(f) = 10 AND coalesce(f[10], usual) IS NOT NULL
"""

RECORDS_WITHOUT_RESENT_FILES = (
    f"SELECT * FROM ({READ_TRADE_FILES})\n"
    f"WHERE file_name NOT IN (SELECT file_name FROM ({RESENT_FILES}))"
)
