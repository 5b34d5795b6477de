"""Audit the regulator's files for values that would be silently converted to null on load."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct, when

from fundwatch.functions.parsing import parse_date, parse_number
from fundwatch.functions.text import (
    blank_to_null,
    cleaned_cnpj,
    column_named,
    missing_to_null,
    whole_cnpj,
)
from fundwatch.operators.profiling import union_by_name
from fundwatch.plans.fundamentals import METRIC_SOURCES

_PARSERS = {
    "cnpj_fundo_classe": whole_cnpj,
    "versao": parse_number,
    **{source: parse for parse, source in METRIC_SOURCES.values()},
}
_PARSERS_BY_PREFIX = {"data_": parse_date, "cnpj_": cleaned_cnpj}


def find_unparsed_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return (source_table, row_ord, column_name, reason, raw_value) for each null marker or unparseable string."""
    return union_by_name(
        table.select(
            lit(name).alias("source_table"),
            "row_ord",
            inline(array(*map(_audit_cell, _text_columns(table)))),
        )
        for name, table in tables.items()
    ).dropna(subset="reason")


def _text_columns(table: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in table.dtypes
        if dtype == "string" and name.lower() != "file_name"
    ]


def _audit_cell(column: str) -> Column:
    name, value = column.lower(), column_named(column)
    reason = when(value.isNotNull() & missing_to_null(value).isNull(), "marker")
    prefix_parsers = (
        parse for prefix, parse in _PARSERS_BY_PREFIX.items() if name.startswith(prefix)
    )
    if parse := _PARSERS.get(name) or next(prefix_parsers, None):
        reason = reason.when(
            parse(value).isNull() & blank_to_null(value).isNotNull(), "unreadable"
        )
    return struct(
        lit(name).alias("column_name"), reason.alias("reason"), value.alias("raw_value")
    )
