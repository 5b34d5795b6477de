"""DuckDB reference SQL for the fundamentals queries."""

from fundwatch.queries.terms_sql import (
    parse_date,
    extract_digits,
    finite_or_null,
    parse_money,
    number,
    round_double,
    parse_integer,
)

METRIC_COLUMNS = """holders, total_assets, net_assets, shares_issued, nav_per_share, effective_return, nav_return,
    dividend_yield, amortization"""

FINITE_FUNDAMENTALS = f"""
SELECT class_cnpj, reference_date, holders, total_assets, net_assets, {finite_or_null("shares_issued")} AS shares_issued,
    {finite_or_null("nav_per_share")} AS nav_per_share, {finite_or_null("effective_return")} AS effective_return,
    {finite_or_null("nav_return")} AS nav_return, {finite_or_null("dividend_yield")} AS dividend_yield,
    {finite_or_null("amortization")} AS amortization
FROM stored_fundamentals
"""

_TYPED_REPORTS = f"""
SELECT row_ord, file_id, {extract_digits("cnpj_fundo_classe")} AS class_cnpj, {parse_date("data_referencia")} AS reference_date,
    coalesce({number("versao")}, 0) AS version, {parse_date("data_entrega")} AS filed_on,
    {parse_integer("total_numero_cotistas")} AS holders, {parse_money("valor_ativo")} AS total_assets,
    {parse_money("patrimonio_liquido")} AS net_assets, {number("cotas_emitidas")} AS shares_issued,
    {number("valor_patrimonial_cotas")} AS nav_per_share,
    {number("percentual_rentabilidade_efetiva_mes")} AS effective_return,
    {number("percentual_rentabilidade_patrimonial_mes")} AS nav_return,
    {number("percentual_dividend_yield_mes")} AS dividend_yield,
    {number("percentual_amortizacao_cotas_mes")} AS amortization
FROM monthly_reports
"""
VALID_REPORTS = f"SELECT * FROM ({_TYPED_REPORTS}) WHERE length(class_cnpj) = 14 AND reference_date IS NOT NULL"

DEDUPLICATED_REPORTS = f"""
SELECT *, CAST(net_assets AS DOUBLE) / nullif(shares_issued, 0) AS implied_nav,
    100 * abs(implied_nav - nav_per_share) / nullif(abs(nav_per_share), 0) AS deviation,
    {round_double("deviation", 6)} AS deviation_pct, deviation - 0.1 >= 1e-9 AS inconsistent
FROM ({VALID_REPORTS})
QUALIFY row_number() OVER (PARTITION BY file_id, class_cnpj, reference_date ORDER BY version DESC, row_ord DESC) = 1
"""

NAV_RECONCILIATION = f"""
SELECT file_id, class_cnpj, reference_date, net_assets, shares_issued, nav_per_share, implied_nav, deviation_pct,
    inconsistent
FROM ({DEDUPLICATED_REPORTS})
"""

FUNDAMENTALS_GATE = f"""
SELECT file_id, count(*) AS row_count, count(*) FILTER (length(class_cnpj) IS DISTINCT FROM 14) AS invalid_cnpjs,
    count(*) - count(reference_date) AS invalid_dates, count(kept) AS kept_rows,
    count(reference_date) FILTER (length(class_cnpj) = 14) - kept_rows AS superseded_rows,
    count(inconsistent) AS comparable_rows, count(*) FILTER (inconsistent) AS inconsistent_rows,
    100 * inconsistent_rows / nullif(comparable_rows, 0) AS inconsistent_pct,
    invalid_cnpjs = 0 AND invalid_dates = 0 AND 20 * inconsistent_rows <= comparable_rows AS passed
FROM ({_TYPED_REPORTS}) LEFT JOIN (SELECT row_ord, true AS kept, inconsistent FROM ({DEDUPLICATED_REPORTS})) USING (row_ord)
GROUP BY file_id
"""

FUNDAMENTALS_EXTRACT = f"""
SELECT file_id, class_cnpj, reference_date, version, {METRIC_COLUMNS}, passed AS file_passed
FROM ({DEDUPLICATED_REPORTS}) JOIN ({FUNDAMENTALS_GATE}) USING (file_id)
"""

FUNDAMENTALS_LOAD = f"""
WITH loaded AS (
    SELECT * FROM ({FUNDAMENTALS_EXTRACT}) WHERE file_passed
    QUALIFY file_id = max(file_id) OVER (PARTITION BY class_cnpj, reference_date)
)
SELECT class_cnpj, reference_date, {METRIC_COLUMNS}, file_id FROM loaded
UNION ALL
SELECT class_cnpj, reference_date, {METRIC_COLUMNS}, NULL
FROM ({FINITE_FUNDAMENTALS}) ANTI JOIN loaded USING (class_cnpj, reference_date)
"""

REPORT_FILE_PREVIEW = f"""
SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY class_cnpj) AS INTEGER) AS position, class_cnpj,
    reference_date, net_assets, shares_issued, nav_per_share, implied_nav, deviation_pct, dividend_yield, holders
FROM (SELECT * FROM ({DEDUPLICATED_REPORTS}) QUALIFY reference_date = max(reference_date) OVER (PARTITION BY file_id))
QUALIFY position <= 15
"""

REPORT_RESTATEMENTS = f"""
SELECT class_cnpj, reference_date, count(*) AS submissions, count(DISTINCT version) AS versions,
    min(version) AS original_version, max(version) AS final_version,
    first(nav_per_share ORDER BY version, file_id, row_ord) AS original_nav,
    last(nav_per_share ORDER BY version, file_id, row_ord) AS final_nav,
    first(net_assets ORDER BY version, file_id, row_ord) AS original_net_assets,
    last(net_assets ORDER BY version, file_id, row_ord) AS final_net_assets,
    100 * (final_nav - original_nav) / nullif(abs(original_nav), 0) AS nav_change_pct
FROM ({VALID_REPORTS}) GROUP BY class_cnpj, reference_date HAVING versions > 1
"""

LARGEST_FUNDS = f"""
SELECT CAST(row_number() OVER (ORDER BY net_assets DESC NULLS LAST, class_cnpj) AS INTEGER) AS position, class_cnpj,
    reference_date, net_assets, {round_double("nav_per_share", 4)} AS nav_per_share,
    {round_double("dividend_yield", 6)} AS dividend_yield, holders
FROM ({FINITE_FUNDAMENTALS}) WHERE reference_date = (SELECT max(reference_date) FROM stored_fundamentals)
QUALIFY position <= 15
"""

TRAILING_YIELD = f"""
WITH reports AS ({FINITE_FUNDAMENTALS})
SELECT r.class_cnpj, r.reference_date, count(*) AS reports, sum(past.dividend_yield) AS yield_12m,
    product(1 + past.effective_return) - 1 AS return_12m,
    r.holders - first(past.holders ORDER BY past.reference_date) AS holders_change
FROM reports r JOIN reports past ON past.class_cnpj = r.class_cnpj
    AND past.reference_date BETWEEN date_trunc('month', r.reference_date) - INTERVAL 11 MONTH AND r.reference_date
GROUP BY r.class_cnpj, r.reference_date, r.holders
"""

FILING_DELAYS = f"""
SELECT month, count(*) AS classes, count(*) - count(delay) AS undated_classes,
    count(*) FILTER (delay > 15) AS late_classes, avg(delay) AS mean_delay_days,
    CAST(max(delay) AS INTEGER) AS max_delay_days, avg(lookahead) AS mean_lookahead_days,
    CAST(max(lookahead) AS INTEGER) AS max_lookahead_days
FROM (
    SELECT CAST(date_trunc('month', reference_date) AS DATE) AS month,
        min(filed_on - last_day(reference_date)) AS delay, min(filed_on) - min(reference_date) AS lookahead
    FROM ({VALID_REPORTS}) GROUP BY class_cnpj, month
)
GROUP BY month
"""

OVERDUE_REPORTS = """
SELECT class_id, ticker, class_cnpj, max(reference_date) AS last_report,
    CAST(date_diff('month', last_report, (SELECT max(reference_date) FROM stored_fundamentals)) AS INTEGER)
        AS months_behind
FROM stored_registry LEFT JOIN stored_fundamentals USING (class_cnpj)
WHERE is_present AND ticker IS NOT NULL
GROUP BY class_id, ticker, class_cnpj
HAVING last_report IS NULL OR last_report < (SELECT date_trunc('month', max(reference_date)) FROM stored_fundamentals)
"""
