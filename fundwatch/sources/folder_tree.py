"""List a directory tree breadth-first on the executors, without collecting the file list to the driver."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, lit

from fundwatch.operators.profiling import union_by_name
from fundwatch.sources.filesystem import FileSystem
from fundwatch.sources.scratch import materialize_with_metrics
from fundwatch.sources.task_files import expand_rows, list_entries

_ENTRY_SCHEMA = (
    "path string, is_folder boolean, size_bytes bigint, modified_at timestamp"
)
_FOLDERS_PER_TASK = 256


def list_files_recursive(
    spark: SparkSession, path: str, skip_hidden: bool = False
) -> DataFrame:
    """Return (path, size_bytes, modified_at) for a file, or for all files under a directory, including empty files.

    With `skip_hidden`, files and directories whose names start with a dot or an underscore are skipped.
    """
    fs = FileSystem(spark, path)
    if not fs.exists(path):
        raise FileNotFoundError(path)
    pending_dirs = spark.range(1).select(lit(fs.qualified(path)).alias("path"))
    num_pending = 1
    levels = []
    while num_pending:
        num_partitions = -(-num_pending // _FOLDERS_PER_TASK)
        repartitioned = (
            pending_dirs.repartition(num_partitions)
            if num_partitions > 1
            else pending_dirs.coalesce(1)
        )
        listing = expand_rows(
            repartitioned, partial(list_entries, skip_hidden), _ENTRY_SCHEMA
        )
        entries, metrics = materialize_with_metrics(
            listing, folders=count_if("is_folder")
        )
        levels.append(entries)
        pending_dirs = entries.filter("is_folder").select("path")
        num_pending = metrics["folders"]
    return union_by_name(levels).filter("NOT is_folder").drop("is_folder")
