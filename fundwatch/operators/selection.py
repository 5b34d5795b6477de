"""Row selection operators: latest date, top-k per key and global top-k."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, row_number, struct

SortOrder = Sequence[Column | str]


def global_max(df: DataFrame, column: str) -> Column:
    """Return the table-wide maximum of a column as a scalar subquery."""
    return df.agg(F.max(column)).scalar()


def filter_latest_date(df: DataFrame, date_column: str) -> DataFrame:
    """Return the rows with the latest date in the table."""
    return df.filter(col(date_column) == global_max(df, date_column))


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the first `k` rows per key in the given order, with a one-based `position` column.

    Spark applies the limit in every task before the shuffle, so each task shuffles at most `k` rows
    per key, regardless of skew.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_k_per_key(df, keys, order_by, 1).drop("position")


def top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the first `k` rows in the given order, with a leading one-based `position` column."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(position.alias("position"), "*")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Spark inlines an ordinary column's expression into every filter and join condition that
    references it. Producing the columns through a generator prevents this.
    """
    return df.select("*", inline(array(struct(*alias_columns(columns)))))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on computed columns without predicate pushdown inlining their expressions into the condition."""
    return with_columns_once(df, {"_keep": condition}).filter("_keep").drop("_keep")
