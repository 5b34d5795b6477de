"""Tracks each row's latest source file separately from its values, so that a redelivery rewrites no data.

A stored row references the file that supplied its values. A later file that redelivers the row unchanged is recorded
in the lineage table: as a narrow row of key and file, or as a single `MonthLineage` if it redelivered a whole month.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    greatest,
    isnull,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
    when,
)

from fundwatch.schemas import TableSpec
from fundwatch.sources.tables import Table, to_month_period


class MonthLineage(NamedTuple):
    """Lineage of one month: `digest` fingerprints its rows from `file_id`, last delivered by `newest_file_id`."""

    file_id: int
    newest_file_id: int
    digest: str | None


def origin(spec: TableSpec) -> Column:
    """Return a row's origin as a struct that sorts from oldest to newest.

    A quote with a null `line_id` is a manual correction and takes precedence over every line of its file.
    """
    line_order = (
        [isnull("line_id").alias("by_hand"), "line_id"]
        if "line_id" in spec.origin
        else []
    )
    return struct("file_id", *line_order)


def collect_month_lineage(lineage: Table) -> dict[int, MonthLineage]:
    """Return the month-level lineage by month. The result is small, with at most one entry per calendar month."""
    return {
        int(month): MonthLineage(*entry)
        for month, entry in lineage.marks.get("months", {}).items()
    }


def with_lineage(
    df: DataFrame, spec: TableSpec, lineage: Table, months: Sequence[int] | None = None
) -> DataFrame:
    """Set each row's origin to the latest file that delivered it. Pass `months` if `df` covers only those months.

    A month redelivered in full is not compared line by line, so its `line_id` is 0. Spark optimizes the join away
    if the query uses neither `file_id` nor `line_id`.
    """
    if lineage.periods:
        lineage_df = lineage.read() if months is None else lineage.read_months(months)
        latest_df = lineage_df.groupBy(*spec.key).agg(
            F.max(origin(spec)).alias("_noted")
        )
        latest_origin = greatest(origin(spec), "_noted")
        joined_df = df.join(latest_df, list(spec.key), "left")
        df = joined_df.withColumns(
            {name: latest_origin[name] for name in spec.origin}
        ).select(*df.columns)

    redeliveries = {
        f"{month}/{first}": last
        for month, (first, last, _) in collect_month_lineage(lineage).items()
        if last != first
    }
    if not redeliveries:
        return df
    file_id_map = map_from_arrays(
        lit(list(redeliveries)), lit(list(redeliveries.values()))
    )
    latest_file_id = try_element_at(
        file_id_map, concat_ws("/", to_month_period(spec.dated_by), "file_id")
    )
    overrides = {
        "file_id": latest_file_id,
        "line_id": when(latest_file_id.isNotNull(), 0),
    }
    return df.withColumns(
        {name: coalesce(overrides[name], name) for name in spec.origin}
    )
