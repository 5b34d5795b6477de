"""DuckDB reference SQL for the listing queries."""

from fundwatch.queries.terms_sql import normalize_cnpj, blank_to_null, sum_or_zero

_JSON_BODY = "CASE WHEN json_valid(body) THEN CAST(body AS JSON) END"
_RESPONSES = f"""
SELECT *, coalesce(fetch_error IS NULL AND json_type(doc) = 'OBJECT' AND len(json_keys(doc)) > 0, false) AS succeeded
FROM (SELECT *, {_JSON_BODY} AS doc FROM listing_details)
"""

LISTING_EXTRACT = f"""
SELECT response_id, crawl_date, doc->>'idFNET' AS id_fnet, doc->>'typeFNET' AS type_fnet, doc->>'type' AS type,
    doc->>'typeName' AS type_name, doc->>'acronym' AS acronym, doc->>'tradingName' AS trading_name,
    doc->>'tradingCode' AS trading_code, doc->>'tradingCodeOthers' AS trading_code_others, doc->>'cnpj' AS cnpj,
    doc->>'classification' AS classification, doc->>'webSite' AS website, doc->>'fundAddress' AS fund_address,
    doc->>'fundPhoneNumberDDD' AS fund_phone_ddd, doc->>'fundPhoneNumber' AS fund_phone,
    doc->>'positionManager' AS position_manager, doc->>'managerName' AS manager_name,
    doc->>'fundName' AS fund_name, doc->>'quotaCount' AS quota_count,
    doc->>'quotaDateApproved' AS quota_date_approved, doc->>'segment' AS segment,
    doc->>'$.shareHolder.shareHolderName' AS share_holder_name,
    doc->>'$.shareHolder.shareHolderEmail' AS share_holder_email
FROM ({_RESPONSES}) WHERE succeeded
"""

CLEANED_LISTINGS = f"""
SELECT *, {normalize_cnpj("cnpj")} AS clean_cnpj, {blank_to_null("trading_code")} AS ticker FROM ({LISTING_EXTRACT})
"""
CURRENT_LISTING = f"SELECT * FROM ({CLEANED_LISTINGS}) WHERE crawl_date = (SELECT max(crawl_date) FROM listing_details)"

LISTING_FAILURES = f"""
SELECT response_id, crawl_date, id_fnet, acronym,
    CASE WHEN fetch_error IS NOT NULL THEN 'fetch_error'
        WHEN {blank_to_null("body")} IS NULL OR CAST(json(doc) AS VARCHAR) IN ('null', 'false', '0', '0.0', '""', '[]', '{{}}')
        THEN 'empty' ELSE 'invalid' END AS reason,
    CASE WHEN reason = 'fetch_error' THEN fetch_error WHEN reason = 'empty' THEN 'Resposta vazia'
        WHEN json_valid(body) THEN 'The body is JSON but not an object' ELSE 'The body is not valid JSON' END AS error
FROM ({_RESPONSES}) WHERE NOT succeeded
"""

LISTING_PAGE_ENTRIES = f"""
SELECT page_id, CAST(position AS INTEGER) AS position, crawl_id, page_number,
    entry->>'$.id' AS id_fnet, entry->>'$.acronym' AS acronym
FROM (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position
    FROM (SELECT *, json_extract({_JSON_BODY}, '$.results[*]') AS entries FROM listing_pages)
)
"""

CRAWL_RECONCILIATION = f"""
WITH entries AS ({LISTING_PAGE_ENTRIES}), responses AS ({_RESPONSES}),
declarations AS (SELECT crawl_id, json_extract({_JSON_BODY}, '$.page.totalRecords') AS declared FROM listing_pages),
undetailed AS (SELECT * FROM entries ANTI JOIN (SELECT * FROM responses WHERE succeeded) USING (crawl_id, id_fnet))
SELECT *, coalesce(listed_funds = declared_records AND funds_without_detail = 0, false) AS complete
FROM (
    SELECT crawl_id,
        (SELECT max(TRY_CAST(declared AS BIGINT)) FROM declarations d
            WHERE d.crawl_id = c.crawl_id AND json_type(declared) IN ('BIGINT', 'UBIGINT')) AS declared_records,
        (SELECT count(*) FROM entries e WHERE e.crawl_id = c.crawl_id) AS listed_entries,
        (SELECT count(DISTINCT id_fnet) FROM entries e WHERE e.crawl_id = c.crawl_id) AS listed_funds,
        (SELECT count(*) FROM responses r WHERE r.crawl_id = c.crawl_id AND succeeded) AS details,
        (SELECT count(*) FROM responses r WHERE r.crawl_id = c.crawl_id AND NOT succeeded) AS failures,
        (SELECT count(DISTINCT id_fnet) FROM undetailed u WHERE u.crawl_id = c.crawl_id) AS funds_without_detail
    FROM (SELECT crawl_id FROM listing_pages UNION SELECT crawl_id FROM listing_details) c
)
"""

LISTING_TICKER_ISSUES = f"""
SELECT response_id, CASE WHEN ticker IS NULL THEN 'missing' ELSE 'duplicate' END AS issue, ticker,
    nullif(count(ticker) OVER (PARTITION BY ticker), 0) AS ticker_rows, id_fnet, acronym, cnpj, fund_name
FROM ({CURRENT_LISTING}) QUALIFY ticker IS NULL OR ticker_rows > 1
"""

LISTING_COLUMN_PROFILE = f"""
SELECT crawl_date, column_name, {sum_or_zero("n", "value IS NOT NULL")} AS filled, {sum_or_zero("n", "value IS NULL")} AS missing,
    count(value) AS distinct_values, count(*) FILTER (n > 1) AS repeated_values,
    {sum_or_zero("n", "n > 1")} AS repeated_rows, {sum_or_zero("n - 1")} AS surplus_rows
FROM (
    SELECT crawl_date, column_name, value, count(*) AS n
    FROM ({LISTING_EXTRACT})
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (response_id, crawl_date))))
    GROUP BY ALL
)
GROUP BY ALL
"""

HANDOFF_CSV_ROUND_TRIP = f"""
SELECT response_id, crawl_date, nullif(id_fnet, '') AS id_fnet, nullif(trading_code, '') AS trading_code,
    nullif(trading_code_others, '') AS trading_code_others, nullif(cnpj, '') AS cnpj,
    nullif(fund_name, '') AS fund_name, nullif(fund_address, '') AS fund_address, nullif(segment, '') AS segment,
    nullif(share_holder_name, '') AS share_holder_name
FROM ({LISTING_EXTRACT})
"""
