"""DuckDB expressions for the cleaning, parsing and rounding rules shared by the `_sql` modules."""

IS_REAL_ESTATE = "tipo_classe = 'Classes de Cotas de Fundos FII'"

_WHITESPACE_PATTERN = r"[\t\n\v\f\r\x{85}\p{Z}]"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def trim_whitespace(expr: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def blank_to_null(expr: str) -> str:
    """Trim whitespace and convert empty strings to null."""
    return f"nullif({trim_whitespace(expr)}, '')"


def extract_digits(expr: str) -> str:
    """Remove all characters except ASCII digits."""
    return f"regexp_replace({expr}, '[^0-9]', '', 'g')"


def normalize_cnpj(expr: str) -> str:
    """Extract the digits of a CNPJ and zero-pad them to 14, yielding null if there are none."""
    return f"(repeat('0', 14 - length({extract_digits(expr)})) || nullif({extract_digits(expr)}, ''))"


def finite_or_null(expr: str) -> str:
    """Replace NaN and infinity with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def number(expr: str) -> str:
    """Parse a string as a finite double, yielding null if invalid."""
    return finite_or_null(_cast_if_matches(expr, _NUMBER_PATTERN, "DOUBLE"))


def parse_money(expr: str) -> str:
    """Parse a monetary amount as DECIMAL(20,2), yielding null if invalid."""
    return _cast_if_matches(expr, _NUMBER_PATTERN, "DECIMAL(20,2)")


def parse_integer(expr: str) -> str:
    """Parse a string as a BIGINT, yielding null if invalid or fractional."""
    return f"CASE WHEN {number(expr)} % 1 = 0 THEN {_cast_if_matches(expr, _NUMBER_PATTERN, 'BIGINT')} END"


def parse_date(expr: str) -> str:
    """Parse a yyyy-MM-dd date, yielding null if invalid."""
    return _cast_if_matches(expr, "[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE")


def round_double(expr: str, scale: int) -> str:
    """Round half away from zero and cast the result to a double."""
    return f"CAST({round_decimal(expr, scale)} AS DOUBLE)"


def round_decimal(expr: str, scale: int) -> str:
    """Cast to a decimal to remove floating-point noise, then round half away from zero."""
    return f"round(CAST({expr} AS DECIMAL(38,12)), {scale})"


def change_pct(new: str, old: str) -> str:
    """Compute the percentage change between two amounts."""
    return f"(CAST(({new} - {old}) * 10000 AS DOUBLE) / nullif(CAST({old} * 100 AS DOUBLE), 0))"


def select_latest(table: str, date_column: str) -> str:
    """Select a table's rows for its latest date."""
    return f"(SELECT * FROM {table} WHERE {date_column} = (SELECT max({date_column}) FROM {table}))"


def sum_or_zero(count_expr: str, where: str = "true") -> str:
    """Sum counts, defaulting to 0 when no rows match."""
    return f"CAST(coalesce(sum({count_expr}) FILTER ({where}), 0) AS BIGINT)"


def substitute_tables(query: str, **tables: str) -> str:
    """Wrap the query in CTEs that replace the named tables with the given subqueries."""
    materialized_ctes = ", ".join(
        f"next_{name} AS MATERIALIZED ({subquery})" for name, subquery in tables.items()
    )
    alias_ctes = ", ".join(f"{name} AS (SELECT * FROM next_{name})" for name in tables)
    return f"WITH {materialized_ctes} SELECT * FROM (WITH {alias_ctes} SELECT * FROM ({query}))"


def _cast_if_matches(expr: str, pattern: str, dtype: str) -> str:
    return f"CASE WHEN regexp_full_match({trim_whitespace(expr)}, '{pattern}') THEN TRY_CAST({trim_whitespace(expr)} AS {dtype}) END"
