"""Exact percentiles and ranks within groups of any size.

Spark's `percentile` and `rank` process each group in a single task. These operators check group sizes
first, use the built-ins if every group fits in a task, and otherwise split the groups into bins by value.
Group columns must not be null, and values must be finite doubles. The input is read more than once, so
pass a stored or checkpointed DataFrame.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    floor,
    inline,
    lit,
    log1p,
    percentile,
    rank,
    signum,
    spark_partition_id,
    struct,
    when,
    width_bucket,
)

from fundwatch.operators.joins import join_lookup, composite_key
from fundwatch.sources.scratch import materialize

MAX_ROWS_PER_TASK = 250_000
_BINS_PER_RANGE = 4096
_BINS_PER_LOG_UNIT = 256
_TARGET_COLUMNS = ("_name", "_side", "_weight")


def aggregate_with_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    fractions: Mapping[str, float],
    aggregates: Sequence[Column],
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Compute `aggregates` per group, plus a linearly interpolated percentile of `value_column` for each fraction."""
    if _groups_within_limit(df, keys, max_rows_per_task):
        percentiles = percentile(value_column, list(fractions.values()))
        return df.groupBy(*keys).agg(
            *aggregates,
            *[percentiles[index].alias(name) for index, name in enumerate(fractions)],
        )
    values = df.select(*keys, col(value_column).alias("_value")).dropna(subset="_value")
    neighbours = _values_at_ranks(
        values, _interpolation_ranks(values, keys, fractions), keys, max_rows_per_task
    )
    weighted_value = col("_value") * col("_weight")
    interpolated = neighbours.groupBy(*keys).agg(
        *[
            F.sum(when(col("_name") == name, weighted_value)).alias(name)
            for name in fractions
        ]
    )
    return df.groupBy(*keys).agg(*aggregates).join(interpolated, list(keys), "left")


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    output_column: str,
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Add each row's ascending rank within its group, as in SQL `RANK`. `value_column` must not contain nulls."""
    if _groups_within_limit(df, keys, max_rows_per_task):
        return df.withColumn(
            output_column,
            rank().over(Window.partitionBy(*keys).orderBy(value_column)).cast("bigint"),
        )
    # Log-scale bins preserve the sort order and keep the number of bins bounded.
    value_bin = floor(
        signum(value_column) * log1p(F.abs(value_column)) * _BINS_PER_LOG_UNIT
    )
    bin_keys = [*keys, "_slice"]
    counts = (
        df.groupBy(*keys, value_column)
        .agg(count("*").alias("_size"))
        .withColumn("_slice", value_bin)
    )
    offsets = (
        counts.groupBy(*bin_keys)
        .agg(F.sum("_size").alias("_size"))
        .select(*bin_keys, _preceding_row_count(keys, "_slice").alias("_offset"))
    )
    ranks = counts.join(offsets, bin_keys).select(
        *keys,
        value_column,
        (col("_offset") + _preceding_row_count(bin_keys, value_column) + 1).alias(
            output_column
        ),
    )
    return join_lookup(df, ranks, [*keys, value_column]).select(
        *df.columns, output_column
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: str, value_column: str, output_column: str
) -> DataFrame:
    """Add the running total of `value_column`, excluding the current row. `order_by` values must be unique.

    Each range partition is summed in its own task, and only the subtotals are shuffled to a single partition.
    """
    partitioned = df.repartitionByRange(order_by).withColumn(
        "_slice", spark_partition_id()
    )
    partitioned = materialize(partitioned.withColumn("_size", col(value_column)))
    subtotals = partitioned.groupBy("_slice").agg(F.sum("_size").alias("_size"))
    offsets = broadcast(
        subtotals.select("_slice", _preceding_row_count([], "_slice").alias("_offset"))
    )
    prefix_sum = col("_offset") + _preceding_row_count(["_slice"], order_by)
    return partitioned.join(offsets, "_slice").select(
        *df.columns, prefix_sum.alias(output_column)
    )


def _groups_within_limit(df: DataFrame, keys: Sequence[str], max_rows: int) -> bool:
    max_group_size = df.groupBy(*keys).count().agg(F.max("count")).first()[0]
    return (max_group_size or 0) <= max_rows


def _preceding_row_count(keys: Sequence[str], order_by: str) -> Column:
    """Sum `_size` over the preceding rows in the group."""
    return F.sum("_size").over(Window.partitionBy(*keys).orderBy(order_by)) - col(
        "_size"
    )


def _value_range_aggregates() -> list[Column]:
    return [
        count("*").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    ]


def _interpolation_ranks(
    values: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Return the one or two zero-based ranks that bracket each percentile, with their interpolation weights."""
    neighbours = []
    for name, fraction in fractions.items():
        position = (col("_size") - 1) * fraction
        lower_rank = floor(position)
        for side, weight in enumerate(
            [1 - (position - lower_rank), position - lower_rank]
        ):
            labels = [lit(name).alias("_name"), lit(side).alias("_side")]
            neighbours.append(
                struct(
                    *labels, weight.alias("_weight"), (lower_rank + side).alias("_rank")
                )
            )
    ranges = values.groupBy(*keys).agg(*_value_range_aggregates())
    return ranges.select("*", inline(array(*neighbours))).filter("_weight > 0")


def _values_at_ranks(
    values: DataFrame, targets: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Find the `_value` that has rank `_rank` within each target's range from `_low` to `_high`.

    Each pass builds a histogram of the range and keeps the bin containing the target rank. Once every
    range fits in a task, a final pass uses one bin per distinct value.
    """

    def narrow_ranges(ranges: DataFrame, value_bin: Column) -> DataFrame:
        bins = (
            values.join(ranges, list(keys))
            .filter("_value BETWEEN _low AND _high")
            .groupBy(
                composite_key(*keys),
                *_TARGET_COLUMNS,
                "_rank",
                value_bin.alias("_slice"),
            )
            .agg(*_value_range_aggregates())
            .select("_key.*", "*")
            .drop("_key")
        )
        rank_in_bin = col("_rank") - _preceding_row_count(
            [*keys, *_TARGET_COLUMNS], "_slice"
        )
        return bins.withColumn("_rank", rank_in_bin).filter(
            "_rank >= 0 AND _rank < _size"
        )

    targets = materialize(targets)
    while not targets.filter(
        (col("_size") > max_rows) & (col("_low") < col("_high"))
    ).isEmpty():
        targets = materialize(
            narrow_ranges(
                targets, width_bucket("_value", "_low", "_high", _BINS_PER_RANGE)
            )
        )
    return narrow_ranges(targets, col("_value")).withColumnRenamed("_low", "_value")
