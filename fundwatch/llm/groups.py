"""Salted aggregation for skewed keys, where a single group may hold a large share of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, pmod, xxhash64


def add_salt(df: DataFrame, id_column: str) -> DataFrame:
    """Add a `salt` that splits each group into as many buckets as shuffle partitions. Equal ids get the same salt."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn("salt", pmod(xxhash64(id_column), n_partitions).cast("int"))


def group_totals(df: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Return (*keys, salt, first_id, group_size) for each salt bucket, with aggregates over the whole group.

    Joining back on the keys and salt attaches the totals to every row without sending a whole group to one task.
    """
    partials = df.groupBy(*keys, "salt").agg(
        F.min(id_column).alias("first_id"), count("*").alias("group_size")
    )
    window = Window.partitionBy(*keys)
    return partials.withColumns(
        {
            "first_id": F.min("first_id").over(window),
            "group_size": F.sum("group_size").over(window),
        }
    )
