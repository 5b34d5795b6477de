"""DuckDB reference SQL for the dashboard queries."""

from fundwatch.queries.alerts_sql import ALERT_GENERATION, IN_LATEST_SESSION
from fundwatch.queries.indicators_sql import INDICATOR_BUILD
from fundwatch.queries.terms_sql import round_double
from fundwatch.queries.valuation_sql import SOLE_CLASSES

_POSITION = "CAST(row_number() OVER (ORDER BY attention_score DESC, ticker) AS INTEGER) AS position"
_DISPLAY_SIGNAL_COLUMNS = f"""{round_double("return_pct", 2)} AS return_pct, {round_double("return_zscore", 2)} AS return_zscore,
    {round_double("rel_turnover", 2)} AS rel_turnover, {round_double("rel_trades", 2)} AS rel_trades,
    {round_double("liquidity_score", 2)} AS liquidity_score, {round_double("price_to_book", 4)} AS price_to_book"""

MARKET_RADAR = f"""
SELECT max(trade_date) AS trade_date, count(*) AS funds_analysed, count(attention_score) AS funds_scored,
    max(attention_score) AS top_score, count(*) FILTER (attention_score >= 60) AS alerts,
    count(*) FILTER (attention_score >= 80) AS very_high_alerts, alerts - very_high_alerts AS high_alerts
FROM (SELECT * FROM ({INDICATOR_BUILD}) WHERE {IN_LATEST_SESSION})
"""

FUND_PROFILE = f"""
SELECT ticker, trade_date, CAST(row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS INTEGER) AS recency,
    class_name, close, return_pct, rel_turnover, liquidity_score, price_to_book, attention_score, attention_level
FROM ({INDICATOR_BUILD}) LEFT JOIN ({SOLE_CLASSES}) USING (ticker)
"""

TOP_ATTENTION = f"""
SELECT position, ticker, trade_date, {round_double("attention_score", 2)} AS attention_score, attention_level,
    {_DISPLAY_SIGNAL_COLUMNS}, {round_double("100 * dividend_yield", 4)} AS dividend_yield_pct, holders
FROM (SELECT *, {_POSITION} FROM ({INDICATOR_BUILD}) WHERE attention_score IS NOT NULL AND {IN_LATEST_SESSION})
WHERE position <= 20
"""

TOP_ALERTS = f"""
SELECT position, ticker, {round_double("attention_score", 2)} AS attention_score, attention_level, alert_type,
    {_DISPLAY_SIGNAL_COLUMNS}, message
FROM (SELECT *, {_POSITION} FROM ({ALERT_GENERATION})) WHERE position <= 20
"""

ALERTS_BY_TYPE = f"""
SELECT alert_type, CAST(row_number() OVER (ORDER BY count(*) DESC, alert_type) AS INTEGER) AS position, trade_date,
    count(*) AS alerts, count(*) FILTER (attention_score >= 80) AS very_high_alerts,
    count(*) FILTER (attention_score < 80) AS high_alerts
FROM ({ALERT_GENERATION}) GROUP BY alert_type, trade_date
"""
