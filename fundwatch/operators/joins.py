"""Join operators that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, inline, last, lit, max_by, struct


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to a `lookup` table aggregated by those keys.

    Adaptive query execution (AQE) broadcasts the lookup if its runtime size allows, and otherwise splits
    the skewed partitions of `df`. AQE cannot split them when the lookup's aggregation shares a stage with
    the join, so the keys are passed through a generator to hide their partitioning from the planner.
    """
    value_columns = [name for name in lookup.columns if name not in keys]
    return df.join(
        lookup.select(inline(array(struct(*keys))), *value_columns), list(keys), how
    )


def composite_key(*columns: Column | str) -> Column:
    """Pack columns into a `_key` struct to group by after joining on a subset of them.

    Grouping by the plain columns would reuse the join's partitioning, including any skew.
    """
    return struct(*columns).alias("_key")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    priority_columns: Sequence[str] = (),
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time.

    If `priority_columns` is given, the eligible right row that is greatest in those columns is used instead.
    All values come from that single row, including nulls. Unmatched left rows get nulls.

    Both sides are unioned and the right row is forward-filled per key, which takes one shuffle and avoids
    a range join. Each key is sorted in a single task, so both sides should have at most one row per key
    and date. This bounds the window partition size by the number of dates.
    """
    value_columns = [name for name in right.columns if name != key]
    candidates = right.filter(
        col(key).isNotNull() & col(right_time).isNotNull()
    ).select(
        key,
        col(right_time).alias(left_time),
        lit(False).alias("_is_left"),
        struct(*value_columns).alias("_offer"),
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy(left_time, "_is_left")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    if priority_columns:
        best_match = max_by(
            "_offer",
            struct(*[f"_offer.{name}" for name in priority_columns], ~col("_is_left")),
        )
    else:
        best_match = last("_offer", ignorenulls=True)
    return (
        left.withColumn("_is_left", lit(True))
        .unionByName(candidates, allowMissingColumns=True)
        .withColumn("_best", best_match.over(running_window))
        .filter("_is_left")
        .select(*left.columns, "_best.*")
    )
