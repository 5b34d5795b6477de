"""A change log of the keys affected by each table update, stored as plain Parquet in the table's `changes` folder.

Writers log their keys before publishing. A failure between the two steps leaves entries for unchanged keys, which
only causes redundant work downstream. Each downstream consumer tracks the last version it processed and reads the
keys changed since then.
"""

from pyspark.sql import DataFrame

from fundwatch.schemas import Columns, to_ddl
from fundwatch.sources.filesystem import FileSystem
from fundwatch.sources.tables import Table, create_empty_df


def write_changed_keys(table: Table, keys_df: DataFrame) -> None:
    """Log the keys changed by the table's next version. Publish that version with the result of `build_next_marks`."""
    keys_df.write.mode("append").parquet(_changes_folder(table, table.version + 1))


def build_next_marks(table: Table) -> dict:
    """Return the table's progress marks, with the contiguous range of logged versions extended to the next version."""
    version = table.version
    first_logged, last_logged = table.marks.get("journal", (None, None))
    return table.marks | {
        "journal": [
            first_logged if last_logged == version else version + 1,
            version + 1,
        ]
    }


def read_changes_since(
    table: Table, version: int | None, columns: Columns
) -> DataFrame | None:
    """Return the keys logged after `version`, possibly with duplicates.

    Return None if the log is incomplete, because a writer skipped logging or old entries were deleted. The caller
    must then treat every row as changed.
    """
    current_version = table.version
    if version == current_version:
        return create_empty_df(table.spark, columns)
    first_logged, last_logged = table.marks.get("journal", (None, None))
    if (
        version is None
        or last_logged != current_version
        or not first_logged <= version + 1 <= current_version
    ):
        return None
    folders = [
        _changes_folder(table, number)
        for number in range(version + 1, current_version + 1)
    ]
    if not all(map(FileSystem(table.spark, table.location).exists, folders)):
        return None
    return table.spark.read.schema(to_ddl(columns)).parquet(*folders).select(*columns)


def _changes_folder(table: Table, version: int) -> str:
    return f"{table.location}/changes/version={version}"
