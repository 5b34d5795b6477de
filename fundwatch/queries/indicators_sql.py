"""DuckDB reference SQL for the indicator queries."""

from fundwatch.queries.fundamentals_sql import FINITE_FUNDAMENTALS
from fundwatch.queries.quotes_sql import QUOTE_LOAD
from fundwatch.queries.terms_sql import change_pct, substitute_tables, round_double
from fundwatch.queries.valuation_sql import ASOF_VALUATION


def _capped_log_scale(value: str, cap: int) -> str:
    return f"CASE WHEN {value} IS NOT NULL THEN least(1, ln(1 + greatest({value}, 0)) / ln(1 + {cap})) END"


def scored_quotes(
    window_rows: int = 20,
    weights: tuple[int, int, int, int] = (50, 25, 15, 10),
    closes: tuple[str, str] = ("close", "prev_close"),
) -> str:
    """Build SQL that adds market metrics, score components, score and level to every stored quote.

    `closes` holds the current and previous close expressions used to compute the return.
    """
    move_weight, turnover_weight, trades_weight, liquidity_weight = weights
    score_expr = f"""{move_weight} * move_component + {turnover_weight} * turnover_component + {trades_weight} * trades_component
        + {liquidity_weight} * liquidity_component"""
    liquidity_expr = f"70 * {_capped_log_scale('avg_turnover', 1_000_000)} + 30 * {_capped_log_scale('avg_trades', 1_000)}"
    return f"""
    WITH returns AS (
        SELECT *, {change_pct(*closes)} AS return_pct
        FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_close FROM stored_quotes)
    ),
    averages AS (
        SELECT *, avg(turnover) OVER w AS avg_turnover, avg(trades) OVER w AS avg_trades,
            avg(return_pct) OVER w AS avg_return,
            stddev_samp(return_pct) OVER w * sign(max(return_pct) OVER w - min(return_pct) OVER w) AS stddev_return
        FROM returns
        WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN {window_rows} PRECEDING AND 1 PRECEDING)
    ),
    measures AS (
        SELECT *, turnover / nullif(avg_turnover, 0) AS rel_turnover, trades / nullif(avg_trades, 0) AS rel_trades,
            {round_double(liquidity_expr, 4)} AS liquidity_score, stddev_return * sqrt(252) AS volatility,
            (return_pct - avg_return) / nullif(stddev_return, 0) AS return_zscore
        FROM averages
    ),
    components AS (
        SELECT *, CASE WHEN return_zscore IS NOT NULL THEN least(1, abs(return_zscore) / 4) END AS move_component,
            coalesce({_capped_log_scale("rel_turnover", 10)}, 0) AS turnover_component,
            coalesce({_capped_log_scale("rel_trades", 10)}, 0) AS trades_component,
            coalesce(liquidity_score / 100, 0) AS liquidity_component
        FROM measures
    )
    SELECT *, CASE WHEN attention_score >= 80 THEN 'MUITO ALTO' WHEN attention_score >= 60 THEN 'ALTO'
        WHEN attention_score >= 40 THEN 'MODERADO' WHEN attention_score < 40 THEN 'BAIXO' END AS attention_level
    FROM (SELECT *, {round_double(score_expr, 4)} AS attention_score FROM components)
    """


SCORED_QUOTES = scored_quotes()
_MARKET_METRIC_COLUMNS = """ticker, trade_date, close, turnover, trades, prev_close, return_pct, avg_turnover, rel_turnover,
    avg_trades, rel_trades, liquidity_score, avg_return, stddev_return, volatility, return_zscore"""

MARKET_INDICATORS = f"SELECT {_MARKET_METRIC_COLUMNS} FROM ({SCORED_QUOTES})"

ATTENTION_SCORES = f"""
SELECT ticker, trade_date, move_component, turnover_component, trades_component, liquidity_component,
    attention_score, attention_level
FROM ({SCORED_QUOTES})
"""

INDICATOR_BUILD = f"""
SELECT {_MARKET_METRIC_COLUMNS}, fundamentals_date, nav_per_share, dividend_yield, holders, price_to_book,
    attention_score, attention_level
FROM ({SCORED_QUOTES}) JOIN ({ASOF_VALUATION}) USING (ticker, trade_date, close)
"""

INCREMENTAL_INDICATORS = f"""
SELECT ticker, trade_date, coalesce(own_change, 'downstream') AS change, close, return_pct, return_zscore,
    rel_turnover, rel_trades, liquidity_score, volatility, attention_score, attention_level
FROM (
    SELECT n.*, CASE WHEN o.close IS NULL THEN 'new' WHEN n.close <> o.close OR n.turnover IS DISTINCT FROM o.turnover
        OR n.trades IS DISTINCT FROM o.trades THEN 'corrected' END AS own_change
    FROM ({substitute_tables(SCORED_QUOTES, stored_quotes=QUOTE_LOAD)}) n LEFT JOIN stored_quotes o USING (ticker, trade_date)
)
QUALIFY count(own_change) OVER (PARTITION BY ticker ORDER BY trade_date ROWS 21 PRECEDING) > 0
"""

STORED_TABLE_SUMMARY = f"""
SELECT 'quotes' AS table_name, 'close' AS column_name, count(close) AS filled, count(*) AS row_count,
    count(DISTINCT ticker) AS entities, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM stored_quotes
UNION ALL
SELECT 'fundamentals', unnest(['nav_per_share', 'dividend_yield']),
    unnest([count(nav_per_share), count(dividend_yield)]),
    count(*), count(DISTINCT class_cnpj), min(reference_date), max(reference_date)
FROM ({FINITE_FUNDAMENTALS})
UNION ALL
SELECT 'indicators',
    unnest(['return_pct', 'rel_turnover', 'volatility', 'return_zscore', 'liquidity_score', 'nav_per_share',
        'price_to_book', 'dividend_yield', 'holders', 'fundamentals_date', 'attention_score']),
    unnest([count(return_pct), count(rel_turnover), count(volatility), count(return_zscore), count(liquidity_score),
        count(nav_per_share), count(price_to_book), count(dividend_yield), count(holders), count(fundamentals_date),
        count(attention_score)]),
    count(*), count(DISTINCT ticker), min(trade_date), max(trade_date)
FROM ({INDICATOR_BUILD})
"""
