"""DuckDB reference SQL for the quote queries."""

from fundwatch.queries.listing_sql import CURRENT_LISTING
from fundwatch.queries.terms_sql import trim_whitespace


def _field(start: int, end: int) -> str:
    return trim_whitespace(f"raw_line[{start}:{end}]")


def _integer(start: int, end: int) -> str:
    return f"TRY_CAST(regexp_extract({_field(start, end)}, '^[+-]?[0-9]+$') AS BIGINT)"


def _amount(start: int, end: int) -> str:
    return (
        f"CAST(CAST({_integer(start, end)} AS DECIMAL(30,0)) * 0.01 AS DECIMAL(20,2))"
    )


QUOTE_LINE_PARSE = f"""
SELECT * FROM (
    SELECT line_id, file_id,
        CAST(try_strptime(regexp_extract(raw_line[3:10], '^[0-9]{{8}}$'), '%Y%m%d') AS DATE) AS trade_date,
        {_field(13, 24)} AS ticker, {_field(11, 12)} AS bdi_code, {_field(25, 27)} AS market_type,
        {_field(28, 39)} AS short_name, {_field(40, 49)} AS specification,
        {_amount(57, 69)} AS open, {_amount(70, 82)} AS high, {_amount(83, 95)} AS low, {_amount(109, 121)} AS close,
        {_integer(148, 152)} AS trades, {_amount(171, 188)} AS turnover
    FROM quote_lines WHERE raw_line LIKE '01%'
)
WHERE open + high + low + close + trades + turnover IS NOT NULL
"""

QUOTE_EXTRACT = (
    f"SELECT * FROM ({QUOTE_LINE_PARSE}) SEMI JOIN ({CURRENT_LISTING}) USING (ticker)"
)

QUOTE_FILE_GATE = f"""
SELECT file_id, count(*) AS line_count, count(*) FILTER (raw_line LIKE '01%' AND parsed IS NULL) AS dropped_lines,
    count(ticker) AS listed_rows, count(DISTINCT ticker) AS tickers, min(trade_date) AS first_date,
    max(trade_date) AS last_date, count(ticker) - count(trade_date) AS null_dates,
    count(trade_date) FILTER (copies > 1) AS repeated_rows, null_dates = 0 AND repeated_rows = 0 AS passed
FROM quote_lines
LEFT JOIN (SELECT line_id, true AS parsed FROM ({QUOTE_LINE_PARSE})) USING (line_id)
LEFT JOIN (SELECT line_id, ticker, trade_date, count(*) OVER (PARTITION BY file_id, ticker, trade_date) AS copies
    FROM ({QUOTE_EXTRACT})) USING (line_id)
GROUP BY file_id
"""

QUOTE_LOAD = f"""
WITH loaded AS (
    SELECT * FROM ({QUOTE_EXTRACT}) WHERE file_id IN (SELECT file_id FROM ({QUOTE_FILE_GATE}) WHERE passed)
    QUALIFY file_id = max(file_id) OVER (PARTITION BY ticker, trade_date)
)
SELECT ticker, trade_date, open, high, low, close, trades, turnover, file_id FROM loaded
UNION ALL
SELECT ticker, trade_date, open, high, low, close, trades, turnover, NULL
FROM stored_quotes ANTI JOIN loaded USING (ticker, trade_date)
"""

QUOTE_CORRECTIONS = f"""
SELECT * FROM (
    SELECT ticker, trade_date, file_id, unnest(['open', 'high', 'low', 'close', 'turnover', 'trades']) AS field,
        unnest(CAST([o.open, o.high, o.low, o.close, o.turnover] AS TEXT[]) || [CAST(o.trades AS TEXT)]) AS old_value,
        unnest(CAST([n.open, n.high, n.low, n.close, n.turnover] AS TEXT[]) || [CAST(n.trades AS TEXT)]) AS new_value
    FROM stored_quotes o JOIN ({QUOTE_LOAD}) n USING (ticker, trade_date)
)
WHERE old_value IS DISTINCT FROM new_value
"""

QUOTE_PREVIEW = f"""
SELECT CAST(row_number() OVER (ORDER BY file_id DESC, line_id DESC) AS INTEGER) AS position, *
FROM ({QUOTE_EXTRACT}) QUALIFY position <= 20
"""
