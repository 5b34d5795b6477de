"""DuckDB reference SQL for the final output of the row-based streaming queries."""

from fundwatch.queries.alerts_sql import ALERT_BACKFILL
from fundwatch.queries.fundamentals_sql import METRIC_COLUMNS, VALID_REPORTS
from fundwatch.queries.quotes_sql import QUOTE_EXTRACT, QUOTE_LINE_PARSE
from fundwatch.queries.registry_sql import REGISTRY_CHANGE_LOG

STREAM_QUOTE_UPSERT = f"""
SELECT ticker, trade_date, open, high, low, close, trades, turnover, file_id, line_id
FROM (SELECT * FROM ({QUOTE_EXTRACT}) WHERE trade_date IS NOT NULL UNION ALL BY NAME SELECT * FROM stored_quotes)
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY file_id DESC NULLS LAST, line_id DESC) = 1
"""

STREAM_FEED_MONITOR = f"""
SELECT date_trunc('hour', landed_utc) AS hour_start, count(*) AS line_count, count(ticker) AS parsed_lines,
    count(*) FILTER (raw_line LIKE '01%') - count(ticker) AS dropped_lines,
    count(ticker) - count(trade_date) AS null_dates,
    count(*) FILTER (CAST(landed_utc AS DATE) - trade_date > 3) AS late_lines, max(trade_date) AS newest_session
FROM (SELECT *, make_timestamp(epoch_us(landed_at)) AS landed_utc FROM quote_lines)
LEFT JOIN ({QUOTE_LINE_PARSE}) USING (line_id) GROUP BY hour_start
"""

STREAM_ATTENTION_ALERTS = f"SELECT * EXCLUDE (price_to_book, dividend_yield, holders, message) FROM ({ALERT_BACKFILL})"

STREAM_REPORT_VERSIONS = f"""
SELECT class_cnpj, reference_date, version, {METRIC_COLUMNS}, count(*) OVER report AS submissions
FROM ({VALID_REPORTS}) WINDOW report AS (PARTITION BY class_cnpj, reference_date)
QUALIFY row_number() OVER (report ORDER BY version DESC, file_id DESC, row_ord DESC) = 1
"""

STREAM_REGISTRY_CHANGES = REGISTRY_CHANGE_LOG
