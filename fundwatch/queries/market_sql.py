"""DuckDB reference SQL for the market queries that have exact results."""

from fundwatch.queries.alerts_sql import IN_LATEST_SESSION
from fundwatch.queries.indicators_sql import SCORED_QUOTES, scored_quotes
from fundwatch.queries.terms_sql import (
    change_pct,
    substitute_tables,
    round_double,
    sum_or_zero,
)
from fundwatch.queries.valuation_sql import SOLE_CLASSES

LEVEL_DISTRIBUTION = f"""
SELECT attention_level, list_position(['MUITO ALTO', 'ALTO', 'MODERADO', 'BAIXO'], attention_level) AS severity,
    count(*) AS quotes
FROM ({SCORED_QUOTES}) WHERE attention_level IS NOT NULL GROUP BY attention_level
"""

SCORE_QUARTILES = f"""
SELECT max(trade_date) AS trade_date, count(attention_score) AS scored,
    {round_double("quantile_cont(attention_score, 0.25)", 2)} AS p25, {round_double("median(attention_score)", 2)} AS p50,
    {round_double("quantile_cont(attention_score, 0.75)", 2)} AS p75, {round_double("max(attention_score)", 2)} AS max_score
FROM (SELECT * FROM ({SCORED_QUOTES}) WHERE {IN_LATEST_SESSION})
"""

MARKET_BREADTH = f"""
SELECT trade_date, count(*) AS funds, count(*) FILTER (return_pct > 0) AS advancing,
    count(*) FILTER (return_pct < 0) AS declining, count(*) FILTER (return_pct = 0) AS unchanged,
    coalesce(sum(turnover), 0) AS turnover, {sum_or_zero("trades")} AS trades, median(return_pct) AS median_return,
    sum(return_pct * q.turnover) FILTER (q.turnover > 0)
        / sum(q.turnover) FILTER (q.turnover > 0 AND return_pct IS NOT NULL) AS weighted_return,
    count(*) FILTER (attention_score >= 60) AS alerts
FROM ({SCORED_QUOTES}) q GROUP BY trade_date
"""

ADMINISTRATOR_EXPOSURE = f"""
SELECT administrator, count(*) AS classes, coalesce(sum(r.net_assets), 0) AS net_assets,
    CAST(coalesce(sum(r.net_assets), 0) AS DOUBLE) / nullif(sum(sum(r.net_assets)) OVER (), 0) AS asset_share,
    count(raised) AS quoted_classes, coalesce(sum(traded), 0) AS turnover, {sum_or_zero("raised")} AS alerts
FROM stored_registry r LEFT JOIN (
    SELECT class_id, sum(turnover) AS traded, count(*) FILTER (attention_score >= 60) AS raised
    FROM ({SCORED_QUOTES}) JOIN ({SOLE_CLASSES}) USING (ticker) GROUP BY class_id
) USING (class_id)
WHERE is_present GROUP BY administrator
"""

TRADING_GAPS = f"""
SELECT ticker, min(s.trade_date) AS gap_start, max(s.trade_date) AS gap_end, count(*) AS sessions_missed,
    resumed_on, return_pct
FROM (
    SELECT ticker, trade_date, lead(trade_date) OVER history AS resumed_on,
        {change_pct("lead(close) OVER history", "close")} AS return_pct
    FROM stored_quotes WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
) q
JOIN (SELECT DISTINCT trade_date FROM stored_quotes) s
    ON s.trade_date > q.trade_date AND s.trade_date < coalesce(resumed_on, DATE '9999-12-31')
GROUP BY ticker, q.trade_date, resumed_on, return_pct
"""

_WEIGHTINGS = {
    "default": (50, 25, 15, 10),
    "price": (70, 15, 10, 5),
    "activity": (25, 35, 30, 10),
}
SCORE_SETTING_SWEEP = " UNION ALL ".join(f"""
    SELECT {window_rows} AS window_rows, '{name}' AS weights, count(attention_score) AS scored,
        avg(attention_score) AS mean_score, count(*) FILTER (attention_score >= 60) AS alerts,
        count(*) FILTER (attention_score >= 80) AS very_high_alerts,
        count(*) FILTER (attention_score >= 60 AND baseline >= 60) AS shared_alerts
    FROM ({scored_quotes(window_rows, weights)})
    JOIN (SELECT ticker, trade_date, attention_score AS baseline FROM ({SCORED_QUOTES})) USING (ticker, trade_date)
    """ for window_rows in (10, 20, 60) for name, weights in _WEIGHTINGS.items())

ROBUST_RETURN_BASELINE = f"""
WITH RECURSIVE passes(ticker, returns, rounds, kept) AS (
    SELECT ticker, count(*), 0, list(return_pct) FROM ({SCORED_QUOTES})
    WHERE return_pct IS NOT NULL GROUP BY ticker HAVING count(*) >= 20
    UNION ALL
    SELECT ticker, returns, rounds + 1, narrowed
    FROM (
        SELECT *, list_filter(kept, lambda value: abs(value - mean) <= 3 * deviation + 1e-9) AS narrowed
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM passes)
    )
    WHERE len(narrowed) < len(kept)
)
SELECT ticker, returns, returns - len(kept) AS outliers, rounds, list_avg(kept) AS mean_return,
    list_stddev_samp(kept) AS stddev_return
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY ticker)
"""

_SPLIT_DETECTION_QUOTES = """
SELECT ticker, trade_date, close, turnover, trades FROM stored_quotes
UNION ALL
SELECT ticker, trade_date, close, turnover, trades FROM extra_quotes ANTI JOIN stored_quotes USING (ticker, trade_date)
"""
_SCORED_SPLIT_DETECTION_QUOTES = substitute_tables(
    SCORED_QUOTES, stored_quotes=_SPLIT_DETECTION_QUOTES
)

SUSPECTED_SPLITS = f"""
SELECT ticker, trade_date, CASE WHEN close < prev_close THEN 'split' ELSE 'reverse_split' END AS event,
    {round_double("multiple", 0)} AS factor, prev_close, close, coalesce(attention_score >= 60, false) AS raised_alert
FROM (
    SELECT *, greatest(close, prev_close) / least(close, prev_close) AS multiple
    FROM ({_SCORED_SPLIT_DETECTION_QUOTES}) WHERE close > 0 AND prev_close > 0 OFFSET 0
)
WHERE factor >= 2 AND (abs(multiple - factor) < 0.1 + 1e-9
    OR factor IN (4, 5, 8, 10, 20, 25, 50, 100) AND abs(multiple / factor - 1) < 0.03 + 1e-9)
"""

_WITH_SHARES = f"""
SELECT q.*, CAST(CASE event WHEN 'split' THEN factor ELSE 1 END AS INTEGER) AS new_shares,
    CAST(CASE event WHEN 'reverse_split' THEN factor ELSE 1 END AS INTEGER) AS old_shares
FROM ({_SPLIT_DETECTION_QUOTES}) q LEFT JOIN ({SUSPECTED_SPLITS}) USING (ticker, trade_date)
"""
_ADJUSTED_SCORES = scored_quotes(
    closes=("close * new_shares", "prev_close * old_shares")
)

SPLIT_ADJUSTED_HISTORY = f"""
SELECT ticker, trade_date, close, adjustment, close * adjustment AS adjusted_close, return_pct, volatility,
    attention_score, unadjusted_score,
    CASE WHEN attention_score >= 60 AND unadjusted_score >= 60 THEN 'kept' WHEN attention_score >= 60 THEN 'hidden'
        WHEN unadjusted_score >= 60 THEN 'caused' END AS alert_effect
FROM (
    SELECT *, coalesce(product(old_shares / new_shares) OVER later, 1) AS adjustment
    FROM ({substitute_tables(_ADJUSTED_SCORES, stored_quotes=_WITH_SHARES)})
    WINDOW later AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
JOIN (SELECT ticker, trade_date, attention_score AS unadjusted_score FROM ({_SCORED_SPLIT_DETECTION_QUOTES}))
    USING (ticker, trade_date)
"""
