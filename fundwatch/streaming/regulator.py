"""Streaming jobs that track the latest report versions and registry changes in the regulator's feeds."""

from pyspark.sql import DataFrame

from fundwatch.jobs.registry import sync_registry
from fundwatch.jobs.run import Run, concurrently
from fundwatch.plans.fundamentals import (
    SUBMISSION_ORDER,
    is_valid,
    merge_submissions,
    get_latest_submissions,
    with_keys,
)
from fundwatch.schemas import (
    CLASS_SNAPSHOTS,
    MONTHLY_REPORTS,
    REPORT_HANDOFF,
    REPORT_KEY,
    TableSpec,
)
from fundwatch.streaming.runner import StreamJob, append_once, is_batch_pending

REPORT_VERSIONS = TableSpec(
    "report_versions",
    {**REPORT_HANDOFF, "row_ord": "bigint", "submissions": "bigint"},
    key=tuple(REPORT_KEY),
    source="CVM_INF_MENSAL",
    dated_by="reference_date",
)
INVALID_REPORTS = TableSpec(
    "invalid_reports",
    MONTHLY_REPORTS.columns,
    key=("file_id", "row_ord"),
    source="CVM_INF_MENSAL",
)


def keep_newest_versions(run: Run, reports: DataFrame, batch_id: int) -> None:
    """Merge a batch of raw reports by version, so a redelivered older version never overwrites a newer one."""
    table = run.table(REPORT_VERSIONS)
    incoming_df = get_latest_submissions(reports, [], SUBMISSION_ORDER).filter(
        is_valid()
    )
    valid_df = with_keys(reports).filter(is_valid())
    invalid_df = with_keys(reports).filter(~is_valid())

    def merge_with_existing(existing_df: DataFrame) -> DataFrame:
        return run.stamped(merge_submissions(existing_df, incoming_df), REPORT_VERSIONS)

    def merge_if_pending() -> None:
        if is_batch_pending(table, batch_id):
            table.merge(
                table.months_of(valid_df), merge_with_existing, progress=batch_id
            )

    concurrently(
        run.spark,
        merge_if_pending,
        lambda: append_once(run, INVALID_REPORTS, invalid_df, batch_id),
    )


def apply_snapshots(run: Run, classes: DataFrame, _batch_id: int) -> None:
    """Validate, log and apply a batch of full snapshots. The ledger tracks which were already processed."""
    sync_registry(run, classes)


REPORT_VERSIONING = StreamJob(
    "report_versions", MONTHLY_REPORTS.columns, keep_newest_versions
)
REGISTRY_FEED = StreamJob("registry_changes", CLASS_SNAPSHOTS.columns, apply_snapshots)
