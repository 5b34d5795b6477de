"""Diagnostics for the regulator's raw files: legacy registry reconciliation, value counts and watchlist lookups."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)

from fundwatch.functions.parsing import parse_id
from fundwatch.functions.text import cleaned_cnpj, column_named
from fundwatch.operators.joins import join_lookup
from fundwatch.operators.profiling import union_by_name, value_counts
from fundwatch.plans.registry import is_real_estate
from fundwatch.vocabulary import FOUND, NOT_FOUND

_LEGACY_COLUMN_MAP = {
    "tp_fundo": "fund_type",
    "cnpj_fundo": "fund_cnpj",
    "denom_social": "fund_name",
    "sit": "status",
    "vl_patrim_liq": "net_assets",
    "admin": "administrator",
    "gestor": "manager",
}
_HIT_COLUMN_MAP = {
    "row_ord": "row_ord",
    "id_registro_fundo": "fund_id",
    "id_registro_classe": "class_id",
    "denominacao_social": "name",
    "tipo_classe": "class_type",
    "situacao": "status",
    "data_registro": "registered",
}
_WATCHLIST_CLASS_COLUMN_MAP = {
    "id_registro_fundo": "fund_id",
    "id_registro_classe": "class_id",
    "cnpj_classe": "class_cnpj",
    "tipo_classe": "class_type",
    "situacao": "status",
}


def filter_legacy_real_estate(legacy: DataFrame) -> DataFrame:
    """Return legacy registry rows whose type contains FII (case-insensitive). Columns are renamed but not cleaned."""
    return (
        legacy.filter(col("tp_fundo").rlike("(?i)FII"))
        .select(*_LEGACY_COLUMN_MAP)
        .withColumnsRenamed(_LEGACY_COLUMN_MAP)
    )


def profile_registries(classes: DataFrame, legacy: DataFrame) -> DataFrame:
    """Count rows by type in both registries, and their real-estate funds by status."""
    profiles = {
        "class_type": classes.select("tipo_classe"),
        "class_status": classes.filter(is_real_estate()).select("situacao"),
        "legacy_type": legacy.select("tp_fundo"),
        "legacy_status": filter_legacy_real_estate(legacy).select("status"),
    }
    values = union_by_name(
        df.toDF("value").withColumn("profile", lit(name))
        for name, df in profiles.items()
    )
    return value_counts(values, "value", by=["profile"])


def reconcile_legacy(
    legacy: DataFrame, classes: DataFrame, funds: DataFrame
) -> DataFrame:
    """Classify each real-estate CNPJ in the legacy registry by how it appears in the current registry."""

    def select_cnpjs(
        df: DataFrame, column: str, source_flag: str, *extra_columns: Column
    ) -> DataFrame:
        return df.select(
            cleaned_cnpj(column).alias("cnpj"),
            lit(1).alias(source_flag),
            *extra_columns
        )

    occurrences = union_by_name(
        [
            select_cnpjs(filter_legacy_real_estate(legacy), "fund_cnpj", "legacy_rows"),
            select_cnpjs(
                classes,
                "cnpj_classe",
                "class_rows",
                is_real_estate().alias("is_real_estate"),
            ),
            select_cnpjs(funds, "cnpj_fundo", "fund_rows"),
        ]
    )
    outcome = (
        when(bool_or("is_real_estate"), "real_estate_class")
        .when(count("class_rows") > 0, "other_class")
        .when(count("fund_rows") > 0, "fund_only")
        .otherwise("not_found")
    )
    counts = [
        count(name).alias(name) for name in ("legacy_rows", "class_rows", "fund_rows")
    ]
    return (
        occurrences.groupBy("cnpj")
        .agg(*counts, outcome.alias("outcome"))
        .filter("cnpj IS NOT NULL AND legacy_rows > 0")
    )


def search_cnpjs(watchlist: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per occurrence of a watchlist CNPJ in any column whose name contains "cnpj"."""
    occurrences = []
    for table_name, table in tables.items():
        cnpj_structs = [
            struct(
                lit(column.lower()).alias("source_column"),
                cleaned_cnpj(column_named(column).cast("string")).alias("cnpj"),
            )
            for column in table.columns
            if "cnpj" in column.lower()
        ]
        details = [
            col(source).alias(name)
            for source, name in _HIT_COLUMN_MAP.items()
            if source in table.columns
        ]
        occurrences.append(
            table.select(
                lit(table_name).alias("source_table"),
                inline(array(*cnpj_structs)),
                *details
            )
        )
    hits = union_by_name(occurrences).join(_clean_watchlist(watchlist), "cnpj")
    leading_columns = [
        "watch_id",
        "source_table",
        "source_column",
        "row_ord",
        "ticker",
        "cnpj",
    ]
    return hits.select(
        *leading_columns,
        *[name for name in hits.columns if name not in leading_columns]
    )


def count_watchlist_hits(
    watchlist: DataFrame, hits: DataFrame, class_table: str
) -> DataFrame:
    """Count each watchlist entry's hits in `class_table` and in the other tables."""
    is_class_hit = col("source_table") == class_table
    counts = hits.groupBy("watch_id").agg(
        count("*").alias("hits"),
        count_if(is_class_hit).alias("class_hits"),
        count_if(~is_class_hit).alias("fund_hits"),
    )
    return (
        _clean_watchlist(watchlist)
        .join(counts, "watch_id", "left")
        .fillna(0, ["hits", "class_hits", "fund_hits"])
        .withColumn("status", when(col("hits") > 0, FOUND).otherwise(NOT_FOUND))
    )


def get_watchlist_classes(watchlist: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the classes matching each watchlist entry's fund IDs. An entry with no matches appears once."""
    fund_id = explode(array_distinct(transform("fund_ids", parse_id))).alias("fund_id")
    matched = classes.withColumnsRenamed(_WATCHLIST_CLASS_COLUMN_MAP).join(
        watchlist.select("watch_id", fund_id), "fund_id"
    )
    entries = watchlist.join(
        matched.groupBy("watch_id").count(), "watch_id", "left"
    ).select(
        "watch_id",
        "ticker",
        concat_ws(", ", "fund_ids").alias("fund_ids"),
        zeroifnull("count").alias("classes_found"),
    )
    result = union_by_name(
        [
            join_lookup(matched, entries, ["watch_id"], "inner"),
            entries.filter("classes_found = 0"),
        ]
    )
    return result.select(
        "watch_id",
        "row_ord",
        "ticker",
        "fund_ids",
        "classes_found",
        *_WATCHLIST_CLASS_COLUMN_MAP.values()
    )


def _clean_watchlist(watchlist: DataFrame) -> DataFrame:
    return watchlist.select("watch_id", "ticker", cleaned_cnpj("cnpj").alias("cnpj"))
