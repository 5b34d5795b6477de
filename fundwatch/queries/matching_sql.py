"""What the matching queries return, in DuckDB SQL. Unlike the queries, it simply forms every pair."""

from fundwatch.queries.listing_sql import CLEANED_LISTINGS, CURRENT_LISTING
from fundwatch.queries.terms_sql import normalize_cnpj, blank_to_null

_CLASSES = f"""
SELECT *, {normalize_cnpj("class_cnpj")} AS own_cnpj, {normalize_cnpj("fund_cnpj")} AS parent_cnpj, {blank_to_null("ticker")} AS current_ticker
FROM stored_registry
"""
_MATCHES_OF_ALL_DATES = f"""
WITH listing AS ({CLEANED_LISTINGS}), present AS (SELECT * FROM ({_CLASSES}) WHERE is_present),
pairs AS (
    SELECT response_id, class_id, 'CNPJ_CLASSE' AS match_type FROM listing JOIN present ON clean_cnpj = own_cnpj
    UNION ALL
    SELECT response_id, class_id, 'CNPJ_FUNDO'
    FROM (SELECT * FROM listing ANTI JOIN present ON clean_cnpj = own_cnpj) JOIN present ON clean_cnpj = parent_cnpj
)
SELECT crawl_date, response_id, class_id, fund_id, clean_cnpj AS cnpj, l.ticker, match_type,
    class_name, p.fund_name, status, current_ticker, coalesce(current_ticker <> l.ticker, false) AS conflict,
    l.ticker IS NOT NULL AND count(DISTINCT class_id) OVER (PARTITION BY crawl_date, l.ticker) > 1 AS ambiguous,
    count(*) OVER (PARTITION BY crawl_date, class_id) > 1 AS class_repeated,
    l.ticker IS NOT NULL AND NOT ambiguous AS safe
FROM pairs JOIN listing l USING (response_id) JOIN present p USING (class_id)
"""
_MATCHES = f"SELECT * FROM ({_MATCHES_OF_ALL_DATES}) WHERE crawl_date = (SELECT max(crawl_date) FROM listing_details)"

LISTING_MATCHES = (
    f"SELECT response_id, class_id, fund_id, cnpj, ticker, match_type FROM ({_MATCHES})"
)

AMBIGUOUS_TICKERS = f"""
SELECT ticker, count(DISTINCT class_id) AS classes, count(DISTINCT cnpj) AS cnpjs, count(*) AS match_rows,
    array_to_string(list_sort(list(DISTINCT class_id)), ', ') AS class_ids
FROM ({_MATCHES}) WHERE ambiguous GROUP BY ticker
"""

TICKER_ASSIGNMENT = f"""
WITH safe_matches AS (SELECT * FROM ({_MATCHES}) WHERE safe),
judged AS (SELECT *, (SELECT count(*) = count(DISTINCT class_id) FROM safe_matches) AS applied FROM stored_registry)
SELECT class_id, is_present, r.ticker AS previous_ticker,
    CASE WHEN applied AND is_present THEN s.ticker ELSE r.ticker END AS ticker,
    CASE WHEN applied THEN match_type END AS match_type, applied
FROM judged r LEFT JOIN safe_matches s USING (class_id)
"""

TICKER_DRY_RUN = f"""
SELECT response_id, class_id, ticker, cnpj, match_type, class_name, fund_name, status, current_ticker,
    conflict, ambiguous, class_repeated,
    CASE WHEN bool_or(conflict OR ambiguous OR class_repeated) OVER () THEN 'NECESSITA REVISAO'
        ELSE 'APROVADO PARA PROXIMA ETAPA' END AS verdict
FROM ({_MATCHES}) QUALIFY ticker IS NOT NULL
"""

TICKER_REVIEW = f"""
SELECT crawl_date, count(*) FILTER (match_type = 'CNPJ_CLASSE') AS class_matches,
    count(*) FILTER (match_type = 'CNPJ_FUNDO') AS fund_matches, count(ticker) AS with_ticker,
    count(class_id) - count(ticker) AS without_ticker, count(DISTINCT ticker) FILTER (ambiguous) AS ambiguous_tickers,
    count(*) FILTER (safe) AS safe_matches, count(*) FILTER (conflict) AS conflicts,
    count(DISTINCT class_id) FILTER (class_repeated) AS repeated_classes,
    CASE WHEN conflicts + ambiguous_tickers + repeated_classes = 0 THEN 'APROVADO PARA PROXIMA ETAPA'
        ELSE 'NECESSITA REVISAO' END AS verdict,
    safe_matches = count(DISTINCT class_id) FILTER (safe) AS gate_passed
FROM (SELECT DISTINCT crawl_date FROM ({CLEANED_LISTINGS})) LEFT JOIN ({_MATCHES_OF_ALL_DATES}) USING (crawl_date)
GROUP BY crawl_date
"""

_REGISTRY_MATCH_FLAGS = f"""
coalesce(clean_cnpj IN (SELECT own_cnpj FROM ({_CLASSES})), false) AS by_class,
coalesce(clean_cnpj IN (SELECT parent_cnpj FROM ({_CLASSES})), false) AS by_fund
"""

LISTING_REGISTRY_AUDIT = f"""
SELECT response_id, id_fnet, acronym, trading_code, cnpj, clean_cnpj, fund_name
FROM (SELECT *, {_REGISTRY_MATCH_FLAGS} FROM ({CURRENT_LISTING})) WHERE NOT by_class AND NOT by_fund
"""

MATCH_COVERAGE = f"""
SELECT crawl_date, count(*) AS listing_rows, count(DISTINCT clean_cnpj) FILTER (by_class) AS found_by_class,
    count(DISTINCT clean_cnpj) FILTER (by_fund AND NOT by_class) AS found_by_fund,
    found_by_class + found_by_fund AS found_total, count(*) FILTER (NOT by_class AND NOT by_fund) AS unmatched_rows,
    100 * found_total / listing_rows AS coverage_pct
FROM (SELECT *, {_REGISTRY_MATCH_FLAGS} FROM ({CLEANED_LISTINGS})) GROUP BY crawl_date
"""

UNMATCHED_NAME_CANDIDATES = rf"""
WITH names AS (
    SELECT 'listing' AS side, response_id AS id, fund_name AS name FROM ({LISTING_REGISTRY_AUDIT})
    UNION ALL SELECT 'class', class_id, class_name FROM stored_registry
),
words AS (
    SELECT *, count(*) OVER (PARTITION BY side, id) AS size
    FROM (SELECT DISTINCT *, unnest(regexp_extract_all(upper(name), '[\pL\pN]+')) AS word FROM names)
    WHERE word NOT IN ('FUNDO', 'DE', 'INVESTIMENTO', 'IMOBILIÁRIO', 'FII', 'CLASSE')
),
pairs AS (
    SELECT l.id AS response_id, c.id AS class_id, count(*) / (l.size + c.size - count(*)) AS similarity,
        l.name AS fund_name, c.name AS class_name
    FROM words l JOIN words c USING (word) WHERE l.side = 'listing' AND c.side = 'class'
    GROUP BY l.id, c.id, l.size, c.size, l.name, c.name
)
SELECT response_id, class_id,
    CAST(row_number() OVER (PARTITION BY response_id ORDER BY similarity DESC, class_id) AS INTEGER) AS position,
    similarity, fund_name, class_name
FROM pairs WHERE similarity >= 0.6 QUALIFY position <= 3
"""

FUND_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE records AS (
    SELECT ['class ' || class_id, 'fund ' || fund_id, 'cnpj ' || own_cnpj, 'cnpj ' || parent_cnpj,
        'ticker ' || current_ticker] AS nodes FROM ({_CLASSES})
    UNION SELECT ['class ' || id_registro_classe, 'fund ' || id_registro_fundo, 'cnpj ' || {normalize_cnpj("cnpj_classe")}]
        FROM class_snapshots
    UNION SELECT ['fund ' || id_registro_fundo, 'cnpj ' || {normalize_cnpj("cnpj_fundo")}] FROM fund_snapshots
    UNION SELECT ['cnpj ' || clean_cnpj, 'ticker ' || ticker] FROM ({CLEANED_LISTINGS})
),
links AS MATERIALIZED (SELECT DISTINCT a, unnest(nodes) AS b FROM (SELECT unnest(nodes) AS a, nodes FROM records)),
reach(origin, node) AS (
    SELECT a, a FROM links WHERE a LIKE 'class %'
    UNION SELECT origin, b FROM reach JOIN links ON node = a
)
SELECT CAST(origin[7:] AS BIGINT) AS class_id,
    min(TRY_CAST(node[7:] AS BIGINT)) FILTER (node LIKE 'class %') AS cluster_id,
    count(DISTINCT node) FILTER (node LIKE 'class %') AS classes, count(*) FILTER (node LIKE 'fund %') AS funds,
    count(*) FILTER (node LIKE 'cnpj %') AS cnpjs, count(*) FILTER (node LIKE 'ticker %') AS tickers
FROM reach GROUP BY origin
"""

RENAMED_TICKERS = f"""
WITH sole AS (
    SELECT clean_cnpj AS cnpj, crawl_date, any_value(ticker) AS ticker FROM ({CLEANED_LISTINGS})
    GROUP BY clean_cnpj, crawl_date HAVING count(DISTINCT ticker) = 1
)
SELECT later.cnpj, later.crawl_date, earlier.ticker AS old_ticker, later.ticker AS new_ticker,
    (SELECT count(*) FROM stored_quotes q WHERE q.ticker = earlier.ticker) AS stranded_quotes
FROM sole later ASOF JOIN sole earlier ON later.cnpj = earlier.cnpj AND later.crawl_date > earlier.crawl_date
WHERE later.ticker <> earlier.ticker
"""
