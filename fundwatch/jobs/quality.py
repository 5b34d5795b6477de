"""Dry-run report of all quality gates in the daily refresh. No tables are modified."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from fundwatch.functions.numbers import sum_counts
from fundwatch.functions.scoring import should_alert
from fundwatch.jobs.fundamentals import judge_files
from fundwatch.jobs.quotes import parse_listed_quotes
from fundwatch.jobs.run import Run, concurrently
from fundwatch.operators.gates import count_violations
from fundwatch.operators.merge import merge_snapshot, upsert
from fundwatch.operators.profiling import union_by_name
from fundwatch.operators.selection import filter_latest_date
from fundwatch.plans import (
    alerts,
    fundamentals,
    indicators,
    listing,
    matching,
    quotes,
    registry,
)
from fundwatch.schemas import (
    CLASS_SNAPSHOTS,
    FUND_SNAPSHOTS,
    FUNDAMENTALS,
    LISTING_DETAILS,
    MONTHLY_REPORTS,
    QUOTE_LINES,
    QUOTES,
    REGISTRY,
    SCORE,
)
from fundwatch.sources.scratch import materialize


def build_quality_report(run: Run) -> DataFrame:
    """Return one row per quality check on the raw sources and the simulated post-refresh tables.

    A failed `blocking` check would abort the refresh. Other failures would only skip the invalid snapshots or files.
    """
    listed_df, validated_reports, classes_df = concurrently(
        run.spark,
        lambda: parse_listed_quotes(run, run.inputs[QUOTE_LINES]),
        lambda: judge_files(run, run.inputs[MONTHLY_REPORTS]),
        lambda: _preview_synced_registry(run),
    )
    clean_listing_df = listing.with_clean_identifiers(
        listing.get_current_listing(
            run.inputs[LISTING_DETAILS], matching.LISTING_COLUMNS
        )
    )
    matches_df = materialize(
        matching.find_unambiguous_matches(clean_listing_df, classes_df)
    )
    invalid_files_df = materialize(quotes.find_invalid_files(listed_df))
    assigned_df = matching.assign_tickers(classes_df, matches_df)
    accepted_df = listed_df.join(invalid_files_df, "file_id", "left_anti")

    existing_df = run.rows(QUOTES)
    merged_df = materialize(
        indicators.activity(
            upsert(existing_df, accepted_df, QUOTES.key, newest=["file_id"])
        )
    )
    first_load_dfs = (
        (merged_df, accepted_df)
        if existing_df.isEmpty()
        else (merged_df.limit(0), accepted_df.limit(0))
    )
    fundamentals_df = upsert(
        run.rows(FUNDAMENTALS),
        validated_reports.accepted,
        FUNDAMENTALS.key,
        newest=["file_id"],
    )
    indicators_df = indicators.build(
        merged_df, assigned_df, fundamentals_df, run.scoring
    )
    indicators_df = materialize(
        indicators_df.select("trade_date", "fundamentals_date", *SCORE)
    )
    session_df = filter_latest_date(indicators_df, "trade_date")

    non_blocking_checks = [
        (
            "registry",
            _summarize_failures(
                registry.validate_snapshots(run.inputs[CLASS_SNAPSHOTS]),
                "null_ids",
                "repeated_ids",
            ),
        ),
        (
            "quote",
            _summarize_failures(
                invalid_files_df.withColumn("passed", lit(False)),
                "null_dates",
                "repeated_rows",
            ),
        ),
        (
            "fundamentals",
            _summarize_failures(
                validated_reports.verdicts, "invalid_cnpjs", "invalid_dates"
            ),
        ),
        (
            "fundamentals",
            count_violations(
                validated_reports.verdicts,
                inconsistent_nav_files=count_if(
                    fundamentals.exceeds_nav_mismatch_limit()
                ),
            ),
        ),
    ]
    blocking_checks = [
        ("ticker", matching.check_unambiguous_matches(matches_df)),
        ("ticker", matching.check_assignment(assigned_df, matches_df)),
        ("quote_load", quotes.check_first_load(*first_load_dfs)),
        ("fundamentals_load", fundamentals.check_loadable(validated_reports.accepted)),
        ("indicator", indicators.check(indicators_df, merged_df)),
        ("alert", alerts.check_session(session_df)),
        ("alert", alerts.check_alerts(session_df.filter(should_alert()))),
    ]
    return union_by_name(
        results_df.select(
            lit(gate_name).alias("gate"),
            "*",
            lit(checks is blocking_checks).alias("blocking"),
        )
        for checks in (non_blocking_checks, blocking_checks)
        for gate_name, results_df in checks
    ).withColumn("passed", col("violations") == 0)


def _preview_synced_registry(run: Run) -> DataFrame:
    """Return the registry as it would be after merging the snapshots that pass validation."""
    existing_df = run.rows(REGISTRY)
    accepted_dates = registry.get_accepted_dates(run.inputs[CLASS_SNAPSHOTS])
    if not accepted_dates:
        return existing_df
    accepted_df = registry.get_accepted_classes(
        run.inputs[CLASS_SNAPSHOTS], run.inputs[FUND_SNAPSHOTS], accepted_dates
    )
    latest_df = registry.get_latest_class_state(
        registry.build_class_timeline(existing_df, accepted_df), accepted_dates[-1]
    )
    return materialize(
        merge_snapshot(
            existing_df, latest_df, "class_id", preserve=("ticker", "segment")
        )
    )


def _summarize_failures(results_df: DataFrame, *count_columns: str) -> DataFrame:
    return count_violations(
        results_df,
        rejected=count_if(~col("passed")),
        **{name: sum_counts(name) for name in count_columns}
    )
