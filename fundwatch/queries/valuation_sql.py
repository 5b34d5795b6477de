"""DuckDB SQL equivalents of the valuation queries."""

from fundwatch.queries.fundamentals_sql import (
    FINITE_FUNDAMENTALS,
    FUNDAMENTALS_LOAD,
    VALID_REPORTS,
)
from fundwatch.queries.matching_sql import TICKER_ASSIGNMENT
from fundwatch.queries.terms_sql import (
    change_pct,
    blank_to_null,
    substitute_tables,
    round_double,
)

SOLE_CLASSES = """
SELECT ticker, class_id, class_cnpj, class_name, segment FROM stored_registry WHERE is_present
QUALIFY count(*) OVER (PARTITION BY ticker) = 1
"""

ASOF_VALUATION = f"""
SELECT ticker, trade_date, close, q.class_cnpj, reference_date AS fundamentals_date, nav_per_share, dividend_yield,
    holders, CAST(close AS DOUBLE) / nullif(nav_per_share, 0) AS price_to_book
FROM (SELECT * FROM stored_quotes LEFT JOIN ({SOLE_CLASSES}) USING (ticker)) q
ASOF LEFT JOIN ({FINITE_FUNDAMENTALS}) f ON q.class_cnpj = f.class_cnpj AND trade_date >= reference_date
"""

POINT_IN_TIME_VALUATION = f"""
SELECT ticker, trade_date, q.class_cnpj, reference_date AS fundamentals_date, filed_on, version, nav_per_share,
    CAST(close AS DOUBLE) / nullif(nav_per_share, 0) AS price_to_book
FROM (SELECT ticker, trade_date, close, class_cnpj FROM stored_quotes LEFT JOIN ({SOLE_CLASSES}) USING (ticker)) q
LEFT JOIN ({VALID_REPORTS}) r ON q.class_cnpj = r.class_cnpj AND reference_date <= trade_date AND filed_on <= trade_date
QUALIFY row_number() OVER (
    PARTITION BY ticker, trade_date ORDER BY reference_date DESC, version DESC, file_id DESC, row_ord DESC) = 1
"""

VALUATION_COVERAGE = f"""
SELECT trade_date,
    CASE WHEN class_cnpj IS NULL THEN 'no_class' WHEN fundamentals_date IS NULL THEN 'no_report'
        WHEN price_to_book IS NULL THEN 'no_nav' WHEN trade_date - fundamentals_date > 92 THEN 'stale'
        ELSE 'valued' END AS state,
    count(*) AS quotes, coalesce(sum(turnover), 0) AS turnover,
    count(*) / sum(count(*)) OVER (PARTITION BY trade_date) AS quote_share
FROM ({ASOF_VALUATION}) JOIN stored_quotes USING (ticker, trade_date) GROUP BY trade_date, state
"""

PRICE_TO_BOOK_QUARTILES = f"""
SELECT (SELECT max(trade_date) FROM stored_quotes) AS trade_date, count(*) AS funds,
    {round_double("quantile_cont(price_to_book, 0.25)", 4)} AS p25, {round_double("median(price_to_book)", 4)} AS p50,
    {round_double("quantile_cont(price_to_book, 0.75)", 4)} AS p75
FROM ({ASOF_VALUATION}) v WHERE price_to_book > 0 AND v.trade_date = (SELECT max(trade_date) FROM stored_quotes)
"""

SEGMENT_PEER_RANKS = f"""
SELECT *, count(*) OVER peer_group AS peers, rank() OVER (peer_group ORDER BY price_to_book) AS cheapness_rank,
    median(price_to_book) OVER peer_group AS segment_median,
    price_to_book / nullif(segment_median, 0) AS relative_value
FROM (
    SELECT ticker, trade_date, {blank_to_null("segment")} AS segment, {round_double("price_to_book", 4)} AS price_to_book
    FROM ({ASOF_VALUATION}) v JOIN ({SOLE_CLASSES}) USING (ticker) WHERE v.price_to_book > 0
)
WHERE segment IS NOT NULL WINDOW peer_group AS (PARTITION BY trade_date, segment)
"""

MONTHLY_MARKET_VS_REPORT = f"""
WITH bars AS (
    SELECT ticker, CAST(date_trunc('month', trade_date) AS DATE) AS month, count(*) AS sessions,
        first(open ORDER BY trade_date) AS open, max(high) AS high, min(low) AS low,
        last(close ORDER BY trade_date) AS close, sum(turnover) AS turnover
    FROM stored_quotes GROUP BY ALL
)
SELECT b.*, {change_pct("b.close", "earlier.close")} AS market_return_pct,
    100 * effective_return AS reported_return_pct,
    CAST(b.close AS DOUBLE) / nullif(nav_per_share, 0) AS price_to_book,
    CAST(b.turnover AS DOUBLE) / nullif(net_assets, 0) AS turnover_ratio
FROM bars b
LEFT JOIN bars earlier ON earlier.ticker = b.ticker AND earlier.month = b.month - INTERVAL 1 MONTH
LEFT JOIN ({SOLE_CLASSES}) c ON c.ticker = b.ticker
LEFT JOIN ({FINITE_FUNDAMENTALS}) f ON f.class_cnpj = c.class_cnpj AND date_trunc('month', reference_date) = b.month
QUALIFY row_number() OVER (PARTITION BY b.ticker, b.month ORDER BY reference_date DESC) = 1
"""

REGISTRY_WITH_TICKERS = f"""
SELECT r.* REPLACE (a.ticker AS ticker) FROM stored_registry r JOIN ({TICKER_ASSIGNMENT}) a USING (class_id)
"""
_REFRESHED = substitute_tables(
    ASOF_VALUATION,
    stored_registry=REGISTRY_WITH_TICKERS,
    stored_fundamentals=FUNDAMENTALS_LOAD,
)

VALUATION_REFRESH = f"""
SELECT ticker, trade_date, n.fundamentals_date, n.nav_per_share, n.dividend_yield, n.holders, n.price_to_book,
    o.fundamentals_date AS old_fundamentals_date, o.price_to_book AS old_price_to_book
FROM ({ASOF_VALUATION}) o JOIN ({_REFRESHED}) n USING (ticker, trade_date)
WHERE n.fundamentals_date IS DISTINCT FROM o.fundamentals_date OR n.nav_per_share IS DISTINCT FROM o.nav_per_share
    OR n.dividend_yield IS DISTINCT FROM o.dividend_yield OR n.holders IS DISTINCT FROM o.holders
"""
