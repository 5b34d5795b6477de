"""Helpers for inspecting the physical plans Spark would produce for large, skewed data."""

from pyspark.sql.functions import col, when

# Simulate large data on small test inputs: disable automatic broadcast joins and lower the skew threshold to a few KB.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()


def make_skewed_df(spark):
    """Build a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5_000)
    return spark.range(0, 90_000, numPartitions=8).withColumn("key", key)
