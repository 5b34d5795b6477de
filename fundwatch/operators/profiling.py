"""Data profiling with exact counts: value frequencies, duplicates, completeness and date coverage."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    length,
    lit,
    row_number,
    trunc,
    when,
)

from fundwatch.functions.numbers import sum_counts
from fundwatch.operators.selection import alias_columns


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def value_counts(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Count each value of a categorical column per group, including null, and rank by descending frequency."""
    rank_window = Window.partitionBy(*by).orderBy(
        desc("row_count"), asc_nulls_last(column)
    )
    counts = df.groupBy(*by, column).agg(count("*").alias("row_count"))
    return counts.select(
        *by, row_number().over(rank_window).alias("position"), column, "row_count"
    )


def duplicate_counts(group_size: Column) -> list[Column]:
    """Build aggregates that count duplicate groups, their total rows, and their rows beyond the first."""
    duplicate_group_size = when(group_size > 1, group_size)
    return [
        count(duplicate_group_size).alias("repeated_values"),
        sum_counts(duplicate_group_size).alias("repeated_rows"),
        sum_counts(duplicate_group_size - 1).alias("surplus_rows"),
    ]


def duplicate_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row of `duplicate_counts` for the given keys. Nulls are treated as equal."""
    return df.groupBy(*keys).count().agg(*duplicate_counts(col("count")))


def column_profile(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Count non-null, null, distinct and duplicate values per column in one pass. Each row counts `weight` times."""
    values = [col(name).cast("string") for name in columns]
    weighted = df.select(
        *by, (lit(1) if weight is None else weight).alias("_weight"), *values
    )
    unpivoted = weighted.unpivot(
        [*by, "_weight"], list(columns), "column_name", "value"
    )
    row_count = col("count")
    is_missing = col("value").isNull()
    return (
        unpivoted.groupBy(*by, "column_name", "value")
        .agg(F.sum("_weight").alias("count"))
        .groupBy(*by, "column_name")
        .agg(
            sum_counts(when(~is_missing, row_count)).alias("filled"),
            sum_counts(when(is_missing, row_count)).alias("missing"),
            count("value").alias("distinct_values"),
            *duplicate_counts(row_count),
        )
    )


def column_stats(df: DataFrame) -> DataFrame:
    """Return (column_name, row_count, filled, distinct_values, max_length) per column, even for an empty table.

    `distinct_values` is null for double columns, and `max_length` is computed only for string columns.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    values = {name: col(name).cast("string") for name in df.columns}
    stringified = df.withColumns(
        values | {name: when(isnotnull(name), "") for name in double_columns}
    )
    counts = (
        stringified.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    column_names = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    name = col("column_name")
    return (
        union_by_name([counts, column_names])
        .groupBy(name)
        .agg(
            sum_counts("count").alias("row_count"),
            sum_counts(when(isnotnull("value"), col("count"))).alias("filled"),
            when(~name.isin(double_columns), count("value")).alias("distinct_values"),
            when(name.isin(string_columns), F.max(length("value")))
            .cast("bigint")
            .alias("max_length"),
        )
    )


def table_summary(
    df: DataFrame,
    entity_key: str,
    date_column: str | None,
    count_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row with the row count, distinct entity count, date range and non-null counts of `count_columns`."""
    date = col(date_column) if date_column else lit(None).cast("date")
    return df.agg(
        count("*").alias("row_count"),
        count_distinct(entity_key).alias("entities"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        *[count(name).alias(name) for name in count_columns],
    )


def summary_by_month(
    df: DataFrame, entity_key: str, date_column: str, metrics: Mapping[str, Column]
) -> DataFrame:
    """Compute the `table_summary` columns per `month`, plus `metrics` that are additive across months."""
    return df.groupBy(trunc(date_column, "month").alias("month")).agg(
        count("*").alias("row_count"),
        count_distinct(entity_key).alias("entities"),
        F.min(date_column).alias("first_date"),
        F.max(date_column).alias("last_date"),
        *alias_columns(metrics),
    )


def summary_rollup_aggregates(metric_names: Iterable[str]) -> dict[str, Column]:
    """Build aggregates that roll `summary_by_month` up to table level. Distinct entity counts cannot be rolled up."""
    rollup = {
        "row_count": sum_counts("row_count"),
        "first_date": F.min("first_date"),
        "last_date": F.max("last_date"),
    }
    return rollup | {name: sum_counts(name) for name in metric_names}
