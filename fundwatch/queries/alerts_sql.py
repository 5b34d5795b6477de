"""DuckDB reference SQL for the alert queries."""

from fundwatch.queries.indicators_sql import INDICATOR_BUILD, SCORED_QUOTES
from fundwatch.queries.quotes_sql import QUOTE_LOAD
from fundwatch.queries.terms_sql import change_pct, round_decimal, substitute_tables


def _format_number(value: str, places: int = 2) -> str:
    return f"coalesce(CAST({round_decimal(value, places)} AS VARCHAR), 'N/D')"


IN_LATEST_SESSION = "trade_date = (SELECT max(trade_date) FROM stored_quotes)"
_ALERT_TYPE = """CASE
    WHEN round(abs(return_zscore), 9) >= 3 AND round(rel_turnover, 9) >= 2 AND round(rel_trades, 9) >= 2
        THEN 'MULTIPLOS_SINAIS'
    WHEN round(abs(return_zscore), 9) >= 3 THEN 'MOVIMENTO_ANORMAL'
    WHEN round(rel_turnover, 9) >= 3 AND round(rel_trades, 9) >= 2 THEN 'VOLUME_ANORMAL'
    WHEN round(rel_trades, 9) >= 3 THEN 'NEGOCIACAO_ANORMAL' ELSE 'ATENCAO_ELEVADA' END"""

ALERT_BACKFILL = f"""
SELECT ticker, trade_date, attention_score, attention_level, {_ALERT_TYPE} AS alert_type, return_pct, return_zscore,
    rel_turnover, rel_trades, liquidity_score, price_to_book, dividend_yield, holders,
    ticker || ' - ' || alert_type || ' | Score: ' || {_format_number("attention_score")} || ' | Nivel: ' || attention_level
        || ' | Variacao: ' || {_format_number("return_pct")} || '% | Z-score: ' || {_format_number("return_zscore")}
        || ' | Volume: ' || {_format_number("rel_turnover")} || 'x | Negocios: ' || {_format_number("rel_trades")}
        || 'x | P/VP: ' || {_format_number("price_to_book", 4)} AS message
FROM ({INDICATOR_BUILD}) WHERE attention_score >= 60
"""

ALERT_GENERATION = f"SELECT * FROM ({ALERT_BACKFILL}) WHERE {IN_LATEST_SESSION}"

ALERT_RERUN_UPSERT = f"""
WITH both_runs AS (
    SELECT 1 AS run, * FROM ({ALERT_GENERATION})
    UNION ALL SELECT 2, * FROM ({substitute_tables(ALERT_BACKFILL, stored_quotes=QUOTE_LOAD)}) WHERE {IN_LATEST_SESSION}
)
SELECT ticker, trade_date,
    CASE sum(run) OVER (PARTITION BY ticker) WHEN 1 THEN 'kept' WHEN 2 THEN 'inserted' ELSE 'replaced' END AS outcome,
    attention_score, attention_level, alert_type, message
FROM both_runs QUALIFY run = max(run) OVER (PARTITION BY ticker)
"""

DATABASE_PUBLISH = f"""
SELECT ticker, trade_date, attention_score, attention_level, alert_type, price_to_book, holders, message
FROM ({ALERT_BACKFILL})
"""

ATTENTION_EPISODES = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS nth,
        max(trade_date) OVER (PARTITION BY ticker) AS newest
    FROM ({SCORED_QUOTES})
)
SELECT ticker, min(trade_date) AS start_date, max(trade_date) AS end_date, count(*) AS quotes,
    max(attention_score) AS peak_score, first(trade_date ORDER BY attention_score DESC, trade_date) AS peak_date,
    {change_pct("last(close ORDER BY nth)", "first(prev_close ORDER BY nth)")} AS move_pct,
    max(trade_date) = max(newest) AS ongoing
FROM (SELECT *, nth - row_number() OVER (PARTITION BY ticker ORDER BY nth) AS run
    FROM numbered WHERE attention_score >= 60)
GROUP BY ticker, run
"""

ALERT_FOLLOWUP = f"""
WITH outcomes AS (
    SELECT CASE WHEN attention_score >= 60 THEN {_ALERT_TYPE} WHEN attention_score < 60 THEN 'NONE' END AS signal,
        horizon, {change_pct("lead(close, horizon) OVER history", "close")} AS forward_return,
        count(*) FILTER (attention_score >= 60)
            OVER (history ROWS BETWEEN 1 FOLLOWING AND horizon FOLLOWING) AS later_alerts
    FROM (SELECT *, unnest([1, 5, 20]) AS horizon FROM ({SCORED_QUOTES}))
    WINDOW history AS (PARTITION BY ticker, horizon ORDER BY trade_date)
)
SELECT signal, horizon, count(*) AS cases, avg(forward_return) AS mean_return,
    median(abs(forward_return)) AS median_abs_return, count(*) FILTER (later_alerts > 0) / count(*) AS repeat_share
FROM outcomes WHERE signal IS NOT NULL AND forward_return IS NOT NULL GROUP BY signal, horizon
"""
