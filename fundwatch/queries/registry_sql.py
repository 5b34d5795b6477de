"""DuckDB reference SQL for the registry queries."""

from fundwatch.queries.listing_sql import CURRENT_LISTING
from fundwatch.queries.terms_sql import (
    IS_REAL_ESTATE,
    normalize_cnpj,
    parse_date,
    blank_to_null,
    select_latest,
    parse_money,
    trim_whitespace,
)

_CURRENT_CLASSES = select_latest("class_snapshots", "snapshot_date")
_CURRENT_FUNDS = select_latest("fund_snapshots", "snapshot_date")
_CLASS_COLUMNS = """class_id, fund_id, regulator_code, fund_cnpj, class_cnpj, fund_name, class_name, class_type,
    classification, anbima_classification, status, administrator, manager, net_assets, net_assets_date, start_date"""
_TRACKED_COLUMNS = "class_name, status, administrator, manager, net_assets"

_CLEANED_CLASSES = f"""
SELECT row_ord, snapshot_date, situacao, id_registro_classe AS class_id, id_registro_fundo AS fund_id,
    codigo_cvm AS regulator_code, {normalize_cnpj("cnpj_classe")} AS class_cnpj, {trim_whitespace("denominacao_social")} AS class_name,
    tipo_classe AS class_type, {trim_whitespace("classificacao")} AS classification,
    {trim_whitespace("classificacao_anbima")} AS anbima_classification, {trim_whitespace("situacao")} AS status,
    {parse_money("patrimonio_liquido")} AS net_assets, {parse_date("data_patrimonio_liquido")} AS net_assets_date,
    {parse_date("data_inicio")} AS start_date
FROM class_snapshots WHERE {IS_REAL_ESTATE}
"""

FUND_CONSOLIDATION = f"""
SELECT snapshot_date, fund_id, {normalize_cnpj("arg_min(cnpj_fundo, row_ord)")} AS fund_cnpj,
    {trim_whitespace("arg_min(denominacao_social, row_ord)")} AS fund_name,
    string_agg(admin, ' | ' ORDER BY row_ord) FILTER (admin_seen = 1) AS administrator,
    string_agg(firm, ' | ' ORDER BY row_ord) FILTER (firm_seen = 1) AS manager, count(*) AS source_rows
FROM (
    SELECT *, id_registro_fundo AS fund_id, {blank_to_null("administrador")} AS admin, {blank_to_null("gestor")} AS firm,
        row_number() OVER (PARTITION BY snapshot_date, fund_id, admin ORDER BY row_ord) AS admin_seen,
        row_number() OVER (PARTITION BY snapshot_date, fund_id, firm ORDER BY row_ord) AS firm_seen
    FROM fund_snapshots WHERE id_registro_fundo IS NOT NULL
)
GROUP BY snapshot_date, fund_id
"""

REGISTRY_SNAPSHOT = f"""
SELECT row_ord, snapshot_date, {_CLASS_COLUMNS}
FROM ({_CLEANED_CLASSES}) LEFT JOIN ({FUND_CONSOLIDATION}) USING (snapshot_date, fund_id)
"""

REGISTRY_GATE = f"""
SELECT snapshot_date, count(*) AS row_count, count(*) FILTER ({IS_REAL_ESTATE}) AS real_estate_rows,
    real_estate_rows - count(class_id) AS null_ids, count(DISTINCT class_id) FILTER (copies > 1) AS repeated_ids,
    count(class_id) - count(DISTINCT class_id) AS surplus_rows, null_ids = 0 AND repeated_ids = 0 AS passed
FROM (
    SELECT *, CASE WHEN {IS_REAL_ESTATE} THEN id_registro_classe END AS class_id,
        count(*) OVER (PARTITION BY snapshot_date, class_id) AS copies
    FROM class_snapshots
)
GROUP BY snapshot_date
"""

_ACCEPTED_SNAPSHOT_CTES = f"""
dates AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS nth FROM ({REGISTRY_GATE}) WHERE passed),
accepted AS (SELECT * FROM ({REGISTRY_SNAPSHOT}) JOIN dates USING (snapshot_date))
"""

REGISTRY_SYNC = f"""
WITH {_ACCEPTED_SNAPSHOT_CTES}
SELECT {_CLASS_COLUMNS}, ticker, segment, nth = (SELECT max(nth) FROM dates) AS is_present
FROM accepted LEFT JOIN (SELECT class_id, ticker, segment FROM stored_registry) USING (class_id)
QUALIFY nth = max(nth) OVER (PARTITION BY class_id)
UNION ALL
SELECT {_CLASS_COLUMNS}, ticker, segment, is_present AND NOT EXISTS (SELECT 1 FROM dates)
FROM stored_registry ANTI JOIN accepted USING (class_id)
"""

REGISTRY_CHANGE_LOG = f"""
WITH {_ACCEPTED_SNAPSHOT_CTES},
cells AS (
    SELECT snapshot_date, nth, class_id,
        unnest(['class_name', 'status', 'administrator', 'manager', 'net_assets']) AS field,
        unnest([class_name, status, administrator, manager, CAST(net_assets AS VARCHAR)]) AS value
    FROM (SELECT snapshot_date, nth, class_id, {_TRACKED_COLUMNS} FROM accepted
        UNION ALL SELECT NULL, 0, class_id, {_TRACKED_COLUMNS} FROM stored_registry)
)
SELECT later.snapshot_date, later.class_id, later.field, earlier.value AS old_value, later.value AS new_value
FROM cells later ASOF JOIN cells earlier
    ON later.class_id = earlier.class_id AND later.field = earlier.field AND later.nth > earlier.nth
WHERE earlier.value IS DISTINCT FROM later.value
"""

REGISTRY_SUMMARY = f"""
WITH {_ACCEPTED_SNAPSHOT_CTES}, changes AS ({REGISTRY_CHANGE_LOG}),
arrivals AS (
    SELECT class_id, min(nth) AS nth
    FROM (SELECT class_id, nth FROM accepted UNION ALL SELECT class_id, 0 FROM stored_registry) GROUP BY class_id
)
SELECT snapshot_date, total_classes, present_classes, total_classes - present_classes AS absent_classes,
    active_classes, new_classes, logged_changes
FROM (
    SELECT snapshot_date,
        (SELECT count(*) FROM arrivals a WHERE a.nth <= d.nth) AS total_classes,
        (SELECT count(*) FROM accepted a WHERE a.nth = d.nth) AS present_classes,
        (SELECT count(*) FROM accepted a WHERE a.nth = d.nth AND status = 'Em Funcionamento Normal') AS active_classes,
        (SELECT count(*) FROM arrivals a WHERE a.nth = d.nth) AS new_classes,
        (SELECT count(*) FROM changes c WHERE c.snapshot_date = d.snapshot_date) AS logged_changes
    FROM dates d
)
"""

REGISTRY_HISTORY = f"""
WITH {_ACCEPTED_SNAPSHOT_CTES},
runs AS (
    SELECT class_id, {_TRACKED_COLUMNS}, min(snapshot_date) AS valid_from, max(nth) + 1 AS nth
    FROM (SELECT *, nth - row_number() OVER (PARTITION BY class_id, {_TRACKED_COLUMNS} ORDER BY nth) AS run FROM accepted)
    GROUP BY class_id, {_TRACKED_COLUMNS}, run
)
SELECT class_id, valid_from, snapshot_date AS valid_to,
    CAST(row_number() OVER (PARTITION BY class_id ORDER BY valid_from) AS INTEGER) AS version, {_TRACKED_COLUMNS}
FROM runs LEFT JOIN dates USING (nth)
"""

REGISTRY_NEW_AND_MISSING = f"""
WITH {_ACCEPTED_SNAPSHOT_CTES}, newest AS (SELECT * FROM accepted WHERE nth = (SELECT max(nth) FROM dates))
SELECT class_id, 'new' AS change, class_cnpj, class_name, status, CAST(NULL AS BOOLEAN) AS was_present
FROM newest ANTI JOIN stored_registry USING (class_id)
UNION ALL
SELECT class_id, 'missing', class_cnpj, class_name, status, is_present
FROM stored_registry ANTI JOIN newest USING (class_id) WHERE EXISTS (SELECT 1 FROM dates)
"""

CLASSLESS_SYNC = f"""
WITH best AS (
    SELECT f.*, l.clean_cnpj, l.ticker, l.classification, l.segment
    FROM (SELECT * FROM fund_snapshots ANTI JOIN class_snapshots USING (snapshot_date, id_registro_fundo)) f
    JOIN ({CURRENT_LISTING}) l ON l.clean_cnpj = {normalize_cnpj("cnpj_fundo")}
    WHERE id_registro_fundo IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, clean_cnpj ORDER BY
        CASE situacao WHEN 'Em Funcionamento Normal' THEN 1 WHEN 'Fase Pré-Operacional' THEN 2
            WHEN 'Em Liquidação' THEN 3 WHEN 'Cancelado' THEN 4 ELSE 5 END,
        {parse_date("data_registro")} DESC NULLS LAST, row_ord, response_id) = 1
)
SELECT id_registro_fundo AS fund_id, clean_cnpj AS fund_cnpj, {blank_to_null("denominacao_social")} AS fund_name,
    {blank_to_null("situacao")} AS status, {blank_to_null("administrador")} AS administrator, {blank_to_null("gestor")} AS manager, ticker,
    {blank_to_null("classification")} AS exchange_classification, {blank_to_null("segment")} AS exchange_segment,
    snapshot_date = (SELECT max(snapshot_date) FROM fund_snapshots) AS is_present
FROM best QUALIFY row_number() OVER (PARTITION BY fund_id ORDER BY snapshot_date DESC, clean_cnpj DESC) = 1
"""

ACTIVE_CATALOG = f"""
SELECT row_ord AS class_row, fund_row, {_CLASS_COLUMNS}
FROM ({_CLEANED_CLASSES}) LEFT JOIN (
    SELECT snapshot_date, row_ord AS fund_row, id_registro_fundo AS fund_id, {normalize_cnpj("cnpj_fundo")} AS fund_cnpj,
        {trim_whitespace("denominacao_social")} AS fund_name, {trim_whitespace("administrador")} AS administrator,
        {trim_whitespace("gestor")} AS manager
    FROM fund_snapshots
) USING (snapshot_date, fund_id)
WHERE situacao = 'Em Funcionamento Normal' AND snapshot_date = (SELECT max(snapshot_date) FROM class_snapshots)
"""

CATALOG_COMPLETENESS = f"""
SELECT column_name, count(value) AS filled, count(*) - count(value) AS missing, count(DISTINCT value) AS distinct_values
FROM (SELECT CAST(COLUMNS(* EXCLUDE (class_row, fund_row)) AS VARCHAR) FROM ({ACTIVE_CATALOG}))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
"""

LEGACY_REAL_ESTATE_FUNDS = """
SELECT tp_fundo AS fund_type, cnpj_fundo AS fund_cnpj, denom_social AS fund_name, sit AS status,
    vl_patrim_liq AS net_assets, admin AS administrator, gestor AS manager
FROM legacy_funds WHERE regexp_matches(tp_fundo, '[Ff][Ii][Ii]')
"""

LEGACY_RECONCILIATION = f"""
SELECT cnpj, legacy_rows, coalesce(classes, 0) AS class_rows, coalesce(funds, 0) AS fund_rows,
    CASE WHEN real_estate THEN 'real_estate_class' WHEN classes > 0 THEN 'other_class'
        WHEN funds > 0 THEN 'fund_only' ELSE 'not_found' END AS outcome
FROM (SELECT {normalize_cnpj("fund_cnpj")} AS cnpj, count(*) AS legacy_rows FROM ({LEGACY_REAL_ESTATE_FUNDS}) GROUP BY ALL)
LEFT JOIN (SELECT {normalize_cnpj("cnpj_classe")} AS cnpj, count(*) AS classes, bool_or({IS_REAL_ESTATE}) AS real_estate
    FROM {_CURRENT_CLASSES} GROUP BY ALL) USING (cnpj)
LEFT JOIN (SELECT {normalize_cnpj("cnpj_fundo")} AS cnpj, count(*) AS funds FROM {_CURRENT_FUNDS} GROUP BY ALL) USING (cnpj)
WHERE cnpj IS NOT NULL
"""

REGISTRY_VALUE_COUNTS = f"""
SELECT profile,
    CAST(row_number() OVER (PARTITION BY profile ORDER BY count(*) DESC, value NULLS LAST) AS INTEGER) AS position,
    value, count(*) AS row_count
FROM (
    SELECT 'class_type' AS profile, tipo_classe AS value FROM {_CURRENT_CLASSES}
    UNION ALL SELECT 'class_status', situacao FROM {_CURRENT_CLASSES} WHERE {IS_REAL_ESTATE}
    UNION ALL SELECT 'legacy_type', tp_fundo FROM legacy_funds
    UNION ALL SELECT 'legacy_status', status FROM ({LEGACY_REAL_ESTATE_FUNDS})
)
GROUP BY profile, value
"""

WATCHLIST_SEARCH = f"""
SELECT watch_id, source_table, source_column, row_ord, ticker, {normalize_cnpj("found")} AS cnpj,
    fund_id, class_id, name, class_type, status, registered
FROM watchlist w JOIN (
    SELECT 'class_snapshots' AS source_table, 'cnpj_classe' AS source_column, cnpj_classe AS found, row_ord,
        id_registro_fundo AS fund_id, id_registro_classe AS class_id, denominacao_social AS name,
        tipo_classe AS class_type, situacao AS status, data_registro AS registered
    FROM {_CURRENT_CLASSES}
    UNION ALL
    SELECT 'fund_snapshots', 'cnpj_fundo', cnpj_fundo, row_ord, id_registro_fundo, NULL, denominacao_social, NULL,
        situacao, data_registro
    FROM {_CURRENT_FUNDS}
) ON {normalize_cnpj("found")} = {normalize_cnpj("w.cnpj")}
"""

WATCHLIST_STATUS = f"""
SELECT watch_id, w.ticker, {normalize_cnpj("w.cnpj")} AS cnpj, count(row_ord) AS hits,
    count(*) FILTER (source_table = 'class_snapshots') AS class_hits,
    count(*) FILTER (source_table = 'fund_snapshots') AS fund_hits,
    CASE WHEN hits > 0 THEN 'ENCONTRADO' ELSE 'NAO ENCONTRADO' END AS status
FROM watchlist w LEFT JOIN ({WATCHLIST_SEARCH}) USING (watch_id) GROUP BY watch_id, w.ticker, w.cnpj
"""

WATCHLIST_CLASSES = f"""
WITH ids AS (
    SELECT DISTINCT watch_id,
        TRY_CAST(regexp_extract({trim_whitespace("typed")}, '^([0-9]+)([.]0)?$', 1) AS BIGINT) AS id_registro_fundo
    FROM (SELECT watch_id, unnest(fund_ids) AS typed FROM watchlist)
)
SELECT watch_id, row_ord, ticker, coalesce(array_to_string(fund_ids, ', '), '') AS fund_ids,
    count(row_ord) OVER (PARTITION BY watch_id) AS classes_found, id_registro_fundo AS fund_id,
    id_registro_classe AS class_id, cnpj_classe AS class_cnpj, tipo_classe AS class_type, situacao AS status
FROM watchlist LEFT JOIN (SELECT * FROM ids JOIN {_CURRENT_CLASSES} USING (id_registro_fundo)) USING (watch_id)
"""
