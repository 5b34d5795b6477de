"""Materializes intermediate results in the cluster's shared checkpoint folder, so that they survive executor loss."""

import re
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, octet_length

from fundwatch.operators.metrics import WriteMetrics
from fundwatch.sources.filesystem import FileSystem, ScratchFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Parquet options for small row groups, so that a single task's output can be read in parallel.
SPLITTABLE = {"parquet.block.row.count.limit": "100000"}
# Memory limit for broadcast keys, and the estimated overhead per key on top of its string length.
_BROADCAST_BYTES, _BYTES_PER_KEY = 96 << 20, 64

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`, or else Hadoop's working folder on the default file system."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        tmp_dir = sc._jsc.hadoopConfiguration().get("hadoop.tmp.dir")
        folder = FileSystem(spark, tmp_dir).qualified(tmp_dir)
        if folder.startswith("file:") and not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/fundwatch/{label}-{uuid4().hex}"


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, so that it can be reused without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Like `checkpoint_df`, but uses Parquet for accurate size statistics, column pruning and splittable files."""
    return _materialize_to_folder(df, _new_scoped_folder(df.sparkSession))


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and return it with the named aggregates, which are computed during the write."""
    metrics = WriteMetrics(**aggregates)
    return materialize(metrics.watch(df)), metrics.result()


def materialize_lookup_keys(df: DataFrame) -> DataFrame:
    """Materialize keys for a join with much wider rows, with a broadcast hint if their measured size fits in memory.

    Spark's broadcast threshold ignores the cost of shuffling the other side. No hint is added if the keys exceed
    the size limit or the session has disabled broadcast joins.
    """
    key_text = concat_ws("", *(col(name).cast("string") for name in df.columns))
    keys_df, metrics = materialize_with_metrics(
        df, bytes=F.sum(octet_length(key_text) + _BYTES_PER_KEY)
    )
    broadcast_disabled = df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return (
        keys_df
        if broadcast_disabled or (metrics["bytes"] or 0) > _BROADCAST_BYTES
        else broadcast(keys_df)
    )


def materialize_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, then delete any intermediate results that it materialized."""
    folder = _new_scoped_folder(spark)
    with scratch_scope():
        return _materialize_to_folder(compute(), folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized within the block on exit. Outside a scope, data is kept until the application ends."""
    with ExitStack() as cleanup_stack:
        token = _scope.set(cleanup_stack)
        try:
            yield
        finally:
            _scope.reset(token)


@contextmanager
def staging(df: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but deletes the files on exit, so that they do not accumulate in a streaming job."""
    with scratch_folder(df.sparkSession) as folder:
        yield _materialize_to_folder(df, folder)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder inside the shared folder and delete it on exit."""
    folder = _new_scratch_folder(spark)
    try:
        yield folder.location
    finally:
        folder.remove()


def _new_scratch_folder(spark: SparkSession) -> ScratchFolder:
    return ScratchFolder(spark, f"{get_shared_folder(spark)}/fundwatch")


def _new_scoped_folder(spark: SparkSession) -> str:
    folder = _new_scratch_folder(spark)
    if cleanup_stack := _scope.get():
        cleanup_stack.callback(folder.remove)
    return folder.location


def _materialize_to_folder(df: DataFrame, folder: str) -> DataFrame:
    location = f"{folder}/rows"
    df.write.options(**SPLITTABLE).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
