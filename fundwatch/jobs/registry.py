"""Steps that maintain the registry, its change log, funds without classes, and ticker assignments."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit
from fundwatch.jobs.listing import listing_digest
from fundwatch.jobs.run import Run, concurrently, once_per_run, step
from fundwatch.operators.gates import GateError, enforce
from fundwatch.operators.merge import merge_snapshot
from fundwatch.operators.metrics import WriteMetrics
from fundwatch.plans import listing, matching, registry, valuation
from fundwatch.schemas import (
    CHANGE_HISTORY,
    CLASS_HISTORY,
    CLASS_SNAPSHOTS,
    CLASSLESS_FUNDS,
    CLASSLESS_HISTORY,
    FUND_SNAPSHOTS,
    INDICATORS,
    LISTING_DETAILS,
    REGISTRY,
    REGISTRY_CHANGES,
    REGISTRY_START,
)
from fundwatch.sources import journal
from fundwatch.sources.scratch import checkpoint_df, materialize
from fundwatch.sources.tables import Audit


@once_per_run
def safe_matches(run: Run) -> DataFrame:
    """Return the unambiguous matches between the current listing and the run's registry."""
    clean_listing_df = listing.with_clean_identifiers(
        listing.get_current_listing(
            run.inputs[LISTING_DETAILS], matching.LISTING_COLUMNS
        )
    )
    return checkpoint_df(
        matching.find_unambiguous_matches(clean_listing_df, run.table(REGISTRY).read())
    )


@step("ticker_assignment")
def assign_tickers(run: Run) -> None:
    """Assign tickers to the current classes, preserving other columns. Nothing changes if a quality gate fails."""
    _assign_tickers(run, {})


@step("ticker_assignment")
def update_tickers(run: Run) -> None:
    """Like `assign_tickers`, but skipped if the registry and the listing are both unchanged since the last update."""
    table = run.table(REGISTRY)
    if table.marks.get("assigned") == [table.version, listing_digest(run)]:
        run.report(inputs_unchanged=True)
    else:
        _assign_tickers(run, {"assigned": [table.version + 1, listing_digest(run)]})


def try_assign_tickers(run: Run) -> bool:
    """Run `assign_tickers` and return whether it succeeded instead of raising `GateError`."""
    try:
        assign_tickers(run)
    except GateError:
        return False
    return True


def _save_initial_state(run: Run) -> date:
    """Save the registry's state from before any snapshot was applied, and return the date of its latest change."""
    initial_table = run.table(REGISTRY_START)
    if not initial_table.exists:
        latest_change = (
            run.rows(REGISTRY_CHANGES).orderBy(desc("snapshot_date")).first()
        )
        initial_table.replace(
            run.table(REGISTRY).read(),
            progress=(
                latest_change.snapshot_date if latest_change else date.min
            ).isoformat(),
        )
    return date.fromisoformat(initial_table.progress)


def _append_class_history(run: Run, classes_df: DataFrame, load_id: str) -> None:
    run.table(CLASS_HISTORY).append(classes_df.withColumn("reading", lit(load_id)))


def _assign_tickers(run: Run, metadata: dict) -> None:
    matches_df = safe_matches(run)
    concurrently(
        run.spark,
        lambda: enforce("ticker", matching.check_unambiguous_matches(matches_df)),
        lambda: run.report(safe_matches=matches_df.count()),
    )
    assigned_df = matching.assign_tickers(run.table(REGISTRY).read(), matches_df)
    _replace_registry(
        run,
        assigned_df,
        metadata,
        lambda written_df: enforce(
            "ticker", matching.check_assignment(written_df, matches_df)
        ),
    )


def _replace_registry(
    run: Run, registry_df: DataFrame, metadata: dict, audit: Audit | None = None
) -> None:
    """Publish a new registry. If the indicators table exists, journal the tickers whose valuation is affected."""
    table = run.table(REGISTRY)
    has_indicators = run.table(INDICATORS).exists

    def audit_and_record_changes(written_df: DataFrame) -> None:
        if audit:
            audit(written_df)
        if has_indicators:
            journal.write_changed_keys(
                table, valuation.find_remapped_tickers(table.read(), written_df)
            )

    table.replace(
        registry_df,
        audit_and_record_changes,
        (journal.build_next_marks(table) if has_indicators else table.marks) | metadata,
    )
