"""Keyed merges that compute a table's next state from its existing and incoming rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    desc,
    lit,
    struct,
    when,
)

from fundwatch.operators.selection import first_per_key


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    newest: Sequence[str] = (),
) -> DataFrame:
    """Insert or replace whole rows by key, including null values. The merge is idempotent and never deletes.

    Without `newest`, incoming keys must be unique and incoming rows always replace existing ones. With `newest`,
    the row that is greatest in those columns is kept for each key, and incoming rows take precedence on ties.
    """
    incoming = incoming.selectExpr(*existing.columns)
    if not newest:
        return (
            existing.join(incoming, list(keys), "left_anti")
            .selectExpr(*existing.columns)
            .union(incoming)
        )
    combined = existing.withColumn("_incoming", lit(False)).union(
        incoming.withColumn("_incoming", lit(True))
    )
    return first_per_key(
        combined, keys, [desc(name) for name in (*newest, "_incoming")]
    ).drop("_incoming")


def merge_snapshot(
    existing: DataFrame, snapshot: DataFrame, key: str, preserve: Sequence[str] = ()
) -> DataFrame:
    """Merge full source snapshots into a table that tracks soft deletes with an `is_present` flag.

    `snapshot` holds the latest snapshot row per key, with its own `is_present`. It overwrites the existing row
    except for the `preserve` columns. Rows missing from `snapshot` keep their values and are marked not present.
    """
    update_columns = [
        name for name in existing.columns if name != key and name not in preserve
    ]
    joined = existing.withColumn("is_present", lit(False)).join(
        snapshot.select(key, struct(*update_columns).alias("_seen")), key, "full"
    )
    values = coalesce("_seen", struct(*update_columns))
    return joined.select(
        *[
            values[name].alias(name) if name in update_columns else name
            for name in existing.columns
        ]
    )


def changed_fields(old: Column, new: Column, fields: Iterable[str]) -> Column:
    """Return an array of (field, old_value, new_value), as strings, for the fields that differ between two structs.

    Values are compared in their original type using null-safe equality.
    """
    changes = [
        when(
            ~old[field].eqNullSafe(new[field]),
            struct(
                lit(field).alias("field"),
                old[field].cast("string").alias("old_value"),
                new[field].cast("string").alias("new_value"),
            ),
        )
        for field in fields
    ]
    return array_compact(array(*changes))
