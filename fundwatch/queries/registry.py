"""Queries over the regulator's registry of classes and funds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from fundwatch.jobs.run import Run
from fundwatch.operators.selection import filter_latest_date
from fundwatch.plans import diagnostics, registry
from fundwatch.schemas import (
    CLASS_SNAPSHOTS,
    CLASSLESS_FUNDS,
    FUND_SNAPSHOTS,
    LEGACY_FUNDS,
    REGISTRY,
    REGISTRY_CHANGES,
    WATCHLIST,
    SourceSpec,
)
from fundwatch.sources.inputs import Inputs


def registry_sync(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Merge the snapshots into the registry, preserving tickers and marking missing classes as absent.

    Snapshots are applied oldest first, skipping any that fail `registry_gate`. Each class takes all values from its
    latest snapshot; `ticker` and `segment` are preserved because the regulator does not supply them. Classes are
    only soft-deleted, so historical quotes remain traceable. Returns the written table, one row per class.
    """
    run = Run(spark, input_dir, output_dir, run_time)
    return run.rows(REGISTRY)


def registry_change_log(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Sync the registry and return the change log for name, status, administrator, manager and net assets.

    The registry holds only current values, so this is the audit trail. Returns one row per snapshot, class and
    field, with old and new values as strings. A class that reappears is compared with its last known values;
    additions and removals are not logged.
    """
    run = Run(spark, input_dir, output_dir, run_time)
    return run.rows(REGISTRY_CHANGES)


def fund_consolidation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate to one row per snapshot and fund, concatenating its administrators and managers.

    The regulator repeats a fund for each manager, which would cause fan-out when joining to classes. The CNPJ and
    name take the first non-null value; firms are deduplicated and listed in file order.
    """
    return registry.deduplicate_funds(Inputs(spark, input_dir)[FUND_SNAPSHOTS])


def registry_snapshot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the cleaned, typed real-estate classes of every snapshot, joined to their funds.

    This is the input to `registry_sync` before validation: one row per class file row, including duplicates and
    null ids. Unparseable amounts and dates become null, and classes with no matching fund are kept.
    """
    inputs = Inputs(spark, input_dir)
    return registry.build_snapshot_classes(
        inputs[CLASS_SNAPSHOTS], inputs[FUND_SNAPSHOTS]
    )


def registry_gate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate each snapshot's class ids to determine whether it can be loaded.

    Returns one row per snapshot. A null or duplicate real-estate class id would make the merge ambiguous and
    fails the whole snapshot. Classes of other types are counted but not validated.
    """
    return registry.validate_snapshots(Inputs(spark, input_dir)[CLASS_SNAPSHOTS])


def registry_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the registry's size and changes as they would be after each accepted snapshot.

    Returns one row per accepted snapshot, with counts of total, present, active and new classes and logged changes.
    A sudden drop in present classes suggests a truncated download. No table is modified.
    """
    inputs = Inputs(spark, input_dir)
    accepted_dates = registry.get_accepted_dates(inputs[CLASS_SNAPSHOTS])
    accepted_df = registry.get_accepted_classes(
        inputs[CLASS_SNAPSHOTS], inputs[FUND_SNAPSHOTS], accepted_dates
    )
    return registry.summarise_snapshots(
        registry.build_class_timeline(inputs[REGISTRY], accepted_df), accepted_dates
    )


def registry_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build SCD Type 2 validity periods for point-in-time lookups of each class.

    Returns one row per class and run of consecutive accepted snapshots with unchanged tracked fields. A period
    ends when a field changes or the class is absent. `valid_to` is exclusive, and null for the current period.
    """
    inputs = Inputs(spark, input_dir)
    accepted_dates = registry.get_accepted_dates(inputs[CLASS_SNAPSHOTS])
    accepted_df = registry.get_accepted_classes(
        inputs[CLASS_SNAPSHOTS], inputs[FUND_SNAPSHOTS], accepted_dates
    )
    return registry.build_validity_periods(accepted_df, accepted_dates)


def registry_new_and_missing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find classes that are new in the current snapshot and stored classes that are missing from it.

    Previews the additions and removals from loading the latest accepted snapshot. Returns one row per class found
    on only one side; `was_present` distinguishes newly missing classes from those already absent. The result is
    empty if no snapshot is accepted.
    """
    inputs = Inputs(spark, input_dir)
    classes_df = inputs[CLASS_SNAPSHOTS]
    return registry.find_new_and_missing_classes(
        inputs[REGISTRY], classes_df, registry.get_accepted_dates(classes_df)
    )


def active_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a cleaned catalog of active real-estate classes, with one row per class and fund record.

    Uses the latest snapshot and, unlike the registry, keeps a fund's managers on separate rows to allow filtering
    by firm. A class with no matching fund appears once, with null fund details.
    """
    inputs = Inputs(spark, input_dir)
    return registry.active_catalog(inputs[CLASS_SNAPSHOTS], inputs[FUND_SNAPSHOTS])


def catalog_completeness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the non-null, null and distinct values in each column of the active catalog.

    Returns one row per column. A sudden spike in nulls usually means that the regulator changed its format.
    """
    inputs = Inputs(spark, input_dir)
    profile_df = registry.catalog_profile(
        inputs[CLASS_SNAPSHOTS], inputs[FUND_SNAPSHOTS]
    )
    return profile_df.select("column_name", "filled", "missing", "distinct_values")


def legacy_real_estate_funds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the real-estate funds in the regulator's legacy registry.

    Funds that predate share classes are listed only there. Matches any type containing FII, case-insensitively.
    Columns are renamed, but values and duplicate rows are kept as published.
    """
    return diagnostics.filter_legacy_real_estate(Inputs(spark, input_dir)[LEGACY_FUNDS])


def legacy_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the legacy registry's real-estate funds against the current registry.

    Returns one row per normalized CNPJ, with its row count in each file. `outcome` is the best match in the latest
    snapshot: a real-estate class, another class, a fund only, or no match.
    """
    inputs = Inputs(spark, input_dir)
    classes_df = _current(inputs, CLASS_SNAPSHOTS)
    funds_df = _current(inputs, FUND_SNAPSHOTS)
    return diagnostics.reconcile_legacy(inputs[LEGACY_FUNDS], classes_df, funds_df)


def registry_value_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rows by fund type in both registries, and by status for real-estate funds.

    The loads filter on exact strings, so a new spelling silently drops funds; here it appears as a separate value.
    Returns one row per profile and raw value, including null, ranked by descending frequency.
    """
    inputs = Inputs(spark, input_dir)
    return diagnostics.profile_registries(
        _current(inputs, CLASS_SNAPSHOTS), inputs[LEGACY_FUNDS]
    )


def watchlist_search(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find every occurrence of a watchlist CNPJ in the current class and fund files.

    Useful for diagnosing why a listed fund has no class. Searches every column whose name indicates a CNPJ, in
    rows of any type, ignoring punctuation. Returns one row per watchlist entry and hit.
    """
    return _search_watchlist(Inputs(spark, input_dir))


def watchlist_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each watchlist CNPJ appears in the current class and fund files.

    Aggregates `watchlist_search` to one row per watchlist entry, including entries with no hits or no CNPJ.
    """
    inputs = Inputs(spark, input_dir)
    return diagnostics.count_watchlist_hits(
        inputs[WATCHLIST], _search_watchlist(inputs), CLASS_SNAPSHOTS.name
    )


def watchlist_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Look up the classes of each watchlist ticker by its fund ids.

    The ids are entered manually, so whitespace and a trailing .0 from spreadsheets are stripped, and non-numeric
    values are ignored. Returns one row per entry and matching class row in the latest snapshot; an entry with no
    match appears once.
    """
    inputs = Inputs(spark, input_dir)
    return diagnostics.get_watchlist_classes(
        inputs[WATCHLIST], _current(inputs, CLASS_SNAPSHOTS)
    )


def _current(inputs: Inputs, spec: SourceSpec) -> DataFrame:
    return filter_latest_date(inputs[spec], "snapshot_date")


def _search_watchlist(inputs: Inputs) -> DataFrame:
    specs = (CLASS_SNAPSHOTS, FUND_SNAPSHOTS)
    tables = {
        spec.name: filter_latest_date(inputs.with_all_columns(spec), "snapshot_date")
        for spec in specs
    }
    return diagnostics.search_cnpjs(inputs[WATCHLIST], tables)
