"""DuckDB reference SQL for the daily refresh. Each step reads the results of the preceding steps."""

from fundwatch.functions.text import MISSING_TOKENS
from fundwatch.queries.alerts_sql import ALERT_GENERATION, IN_LATEST_SESSION
from fundwatch.queries.fundamentals_sql import (
    FUNDAMENTALS_EXTRACT,
    FUNDAMENTALS_GATE,
    FUNDAMENTALS_LOAD,
    DEDUPLICATED_REPORTS,
)
from fundwatch.queries.indicators_sql import INDICATOR_BUILD
from fundwatch.queries.matching_sql import TICKER_DRY_RUN
from fundwatch.queries.quotes_sql import QUOTE_EXTRACT, QUOTE_FILE_GATE, QUOTE_LOAD
from fundwatch.queries.registry_sql import (
    CLASSLESS_SYNC,
    REGISTRY_CHANGE_LOG,
    REGISTRY_GATE,
    REGISTRY_SYNC,
)
from fundwatch.queries.terms_sql import (
    IS_REAL_ESTATE,
    parse_date,
    extract_digits,
    blank_to_null,
    parse_money,
    number,
    substitute_tables,
    sum_or_zero,
    parse_integer,
)
from fundwatch.queries.valuation_sql import REGISTRY_WITH_TICKERS


def with_refreshed_tables(query: str) -> str:
    """Rewrite the query to read the post-refresh registry, quotes and fundamentals."""
    registry = substitute_tables(REGISTRY_WITH_TICKERS, stored_registry=REGISTRY_SYNC)
    return substitute_tables(
        query,
        stored_registry=registry,
        stored_quotes=QUOTE_LOAD,
        stored_fundamentals=FUNDAMENTALS_LOAD,
    )


def _table_summary_sql(
    name: str, rows: str, entity_column: str, date_expr: str = "CAST(NULL AS DATE)"
) -> str:
    return f"""
    SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT {entity_column}) AS entities,
        min({date_expr}) AS first_date, max({date_expr}) AS last_date
    FROM {rows}
    """


def _checks_sql(gate: str, rows: str, blocking: bool, **violations: str) -> str:
    return f"""
    SELECT '{gate}' AS gate, unnest({list(violations)}) AS "check",
        unnest([{", ".join(violations.values())}]) AS violations, {blocking} AS blocking
    FROM ({rows})
    """


def _rejection_checks_sql(gate: str, gate_query: str, *count_columns: str) -> str:
    sums = {name: sum_or_zero(name) for name in count_columns}
    return _checks_sql(
        gate,
        gate_query,
        blocking=False,
        rejected="count(*) FILTER (NOT passed)",
        **sums,
    )


def _monthly_summary_sql(
    name: str, rows: str, entity_column: str, date_expr: str, aggregates: str
) -> str:
    return f"""
    SELECT '{name}' AS table_name, month, count(*) AS row_count, count(DISTINCT {entity_column}) AS entities,
        min({date_expr}) AS first_date, max({date_expr}) AS last_date, {aggregates}
    FROM (SELECT *, CAST(date_trunc('month', {date_expr}) AS DATE) AS month FROM ({rows})) GROUP BY ROLLUP (month)
    """


DAILY_REFRESH = with_refreshed_tables(f"""
SELECT ticker, trade_date, close, return_pct, return_zscore, rel_turnover, rel_trades, liquidity_score,
    fundamentals_date, nav_per_share, dividend_yield, holders, price_to_book, attention_score, attention_level,
    alert_type, message
FROM (SELECT * FROM ({INDICATOR_BUILD}) WHERE {IN_LATEST_SESSION})
LEFT JOIN (SELECT ticker, alert_type, message FROM ({ALERT_GENERATION})) USING (ticker)
""")

_LOADED_TABLE_SUMMARIES = [
    _table_summary_sql("registry", "stored_registry", "class_id"),
    _table_summary_sql("quotes", "stored_quotes", "ticker", "trade_date"),
    _table_summary_sql(
        "fundamentals", "stored_fundamentals", "class_cnpj", "reference_date"
    ),
    _table_summary_sql("indicators", f"({INDICATOR_BUILD})", "ticker", "trade_date"),
    _table_summary_sql("alerts", f"({ALERT_GENERATION})", "ticker", "trade_date"),
]
DAILY_REFRESH_RESTART = f"""
SELECT * FROM ({with_refreshed_tables("UNION ALL".join(_LOADED_TABLE_SUMMARIES))})
UNION ALL {_table_summary_sql("registry_changes", f"({REGISTRY_CHANGE_LOG})", "class_id", "snapshot_date")}
UNION ALL {_table_summary_sql("classless_funds", f"({CLASSLESS_SYNC})", "fund_id")}
"""

_GATE_QUERIES = [
    _rejection_checks_sql("registry", REGISTRY_GATE, "null_ids", "repeated_ids"),
    _rejection_checks_sql("quote", QUOTE_FILE_GATE, "null_dates", "repeated_rows"),
    _rejection_checks_sql(
        "fundamentals", FUNDAMENTALS_GATE, "invalid_cnpjs", "invalid_dates"
    ),
    _checks_sql(
        "fundamentals",
        FUNDAMENTALS_GATE,
        blocking=False,
        inconsistent_nav_files="count(*) FILTER (20 * inconsistent_rows > comparable_rows)",
    ),
    _checks_sql(
        "ticker",
        f"""SELECT count(*) AS matches FROM ({substitute_tables(TICKER_DRY_RUN, stored_registry=REGISTRY_SYNC)})
        WHERE NOT ambiguous GROUP BY class_id""",
        blocking=True,
        classes_matched_twice="count(*) FILTER (matches > 1)",
    ),
    _checks_sql(
        "ticker",
        f"""SELECT count(*) AS matches, count(DISTINCT class_id) AS classes
        FROM ({substitute_tables(TICKER_DRY_RUN, stored_registry=REGISTRY_SYNC)}) WHERE NOT ambiguous GROUP BY ticker""",
        blocking=True,
        assigned_differs_from_safe=sum_or_zero("matches - classes"),
        tickers_on_several_classes="count(*) FILTER (classes > 1)",
    ),
    _checks_sql(
        "quote_load",
        QUOTE_LOAD,
        blocking=True,
        row_count_differs_from_keys="count(*) - count(DISTINCT (ticker, trade_date))",
    ),
    _checks_sql(
        "fundamentals_load",
        f"SELECT * FROM ({FUNDAMENTALS_EXTRACT}) WHERE file_passed",
        blocking=True,
        invalid_cnpjs="count(*) FILTER (length(class_cnpj) <> 14)",
        invalid_dates="count(*) - count(reference_date)",
        repeated_keys="count(*) - count(DISTINCT (file_id, class_cnpj, reference_date))",
    ),
    _checks_sql(
        "indicator",
        with_refreshed_tables(
            f"SELECT *, (SELECT count(*) FROM stored_quotes) AS quotes FROM ({INDICATOR_BUILD})"
        ),
        blocking=True,
        row_count_differs_from_quotes="abs(count(*) - coalesce(max(quotes), 0))",
        report_dated_after_quote="count(*) FILTER (fundamentals_date > trade_date)",
        score_out_of_range="count(*) FILTER (attention_score NOT BETWEEN 0 AND 100)",
    ),
    _checks_sql(
        "alert", QUOTE_LOAD, blocking=True, no_indicators="CAST(count(*) = 0 AS BIGINT)"
    ),
    _checks_sql(
        "alert",
        with_refreshed_tables(ALERT_GENERATION),
        blocking=True,
        alert_without_score="count(*) - count(attention_score)",
        alert_below_top_levels="count(*) FILTER (attention_level NOT IN ('ALTO', 'MUITO ALTO'))",
    ),
]
QUALITY_REPORT = (
    f"SELECT *, violations = 0 AS passed FROM ({'UNION ALL'.join(_GATE_QUERIES)})"
)


def _unpivot_sql(table: str, *excluded_columns: str) -> str:
    return f"""
    SELECT '{table}' AS source_table, * FROM (
        UNPIVOT (SELECT * EXCLUDE ({", ".join(excluded_columns)}) FROM {table})
        ON COLUMNS(* EXCLUDE (row_ord)) INTO NAME column_name VALUE raw_value
    )
    """


_UNPIVOT_QUERIES = [
    _unpivot_sql(
        "class_snapshots",
        "snapshot_date",
        "id_registro_classe",
        "id_registro_fundo",
        "codigo_cvm",
    ),
    _unpivot_sql("fund_snapshots", "snapshot_date", "id_registro_fundo"),
    _unpivot_sql("monthly_reports", "file_id", "file_name"),
]
SOURCE_VALUE_AUDIT = f"""
SELECT source_table, row_ord, column_name,
    CASE WHEN raw_value IN {MISSING_TOKENS} THEN 'marker' WHEN CASE
        WHEN starts_with(column_name, 'data_') THEN {parse_date("raw_value")} IS NULL
        WHEN column_name = 'cnpj_fundo_classe' THEN length({extract_digits("raw_value")}) <> 14
        WHEN starts_with(column_name, 'cnpj_') THEN {extract_digits("raw_value")} = ''
        WHEN column_name IN ('patrimonio_liquido', 'valor_ativo') THEN {parse_money("raw_value")} IS NULL
        WHEN column_name = 'total_numero_cotistas' THEN {parse_integer("raw_value")} IS NULL
        WHEN source_table = 'monthly_reports' THEN {number("raw_value")} IS NULL
    END THEN 'unreadable' END AS reason, raw_value
FROM ({"UNION ALL".join(_UNPIVOT_QUERIES)})
WHERE reason IS NOT NULL AND {blank_to_null("raw_value")} IS NOT NULL
"""

_TURNOVER = "coalesce(sum(turnover), if(month IS NULL, 0, NULL)) AS turnover"
_NON_NULL_COUNTS = (
    "count(nav_per_share) AS filled_navs, count(dividend_yield) AS filled_yields"
)
MONTHLY_LOAD_SUMMARY = f"""
{_monthly_summary_sql("quotes", QUOTE_LOAD, "ticker", "trade_date", _TURNOVER)}
UNION ALL BY NAME {_monthly_summary_sql("fundamentals", FUNDAMENTALS_LOAD, "class_cnpj", "reference_date", _NON_NULL_COUNTS)}
"""

REJECTED_DELIVERY_EXPORT = f"""
SELECT 'quotes' AS kind, CAST(file_id AS TEXT) AS delivery, line_id AS row_id, ticker AS entity,
    CASE WHEN trade_date IS NULL THEN 'null_date'
        WHEN count(*) OVER (PARTITION BY file_id, ticker, trade_date) > 1 THEN 'repeated_key' END AS fault
FROM ({QUOTE_EXTRACT}) WHERE file_id IN (SELECT file_id FROM ({QUOTE_FILE_GATE}) WHERE NOT passed)
UNION ALL
SELECT 'reports', CAST(file_id AS TEXT), row_ord, nullif(cnpj_fundo_classe, ''),
    CASE WHEN length({extract_digits("cnpj_fundo_classe")}) IS DISTINCT FROM 14 THEN 'invalid_cnpj'
        WHEN {parse_date("data_referencia")} IS NULL THEN 'invalid_date'
        WHEN row_ord IN (SELECT row_ord FROM ({DEDUPLICATED_REPORTS}) WHERE inconsistent) THEN 'inconsistent_nav' END
FROM monthly_reports WHERE file_id IN (SELECT file_id FROM ({FUNDAMENTALS_GATE}) WHERE NOT passed)
UNION ALL
SELECT 'registry', CAST(snapshot_date AS TEXT), row_ord, CAST(id_registro_classe AS TEXT),
    CASE WHEN id_registro_classe IS NULL THEN 'null_id'
        WHEN count(*) OVER (PARTITION BY snapshot_date, id_registro_classe) > 1 THEN 'repeated_key' END
FROM class_snapshots
WHERE {IS_REAL_ESTATE} AND snapshot_date IN (SELECT snapshot_date FROM ({REGISTRY_GATE}) WHERE NOT passed)
"""
