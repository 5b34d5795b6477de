"""Metrics observed during a write, to avoid a second scan of the data."""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation

from fundwatch.operators.selection import alias_columns


class WriteMetrics:
    """Named aggregates collected during a single write.

    Call `watch` last, with no shuffle between it and the write. Spark counts each task of a job's final stage
    once regardless of retries, so the metrics are then exact even if executors are lost.
    """

    def __init__(self, **aggregates: Column):
        self._aggregates = aggregates
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach the observation to `df`, leaving its rows unchanged."""
        return df.observe(self._observation, *alias_columns(self._aggregates))

    def result(self) -> dict[str, Any]:
        """Return the metrics by name. Call only after the observed DataFrame has been written."""
        return self._observation.get
