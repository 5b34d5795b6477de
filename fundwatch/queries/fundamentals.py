"""Queries over the funds' monthly reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fundwatch.jobs.fundamentals import (
    extract_fundamentals,
    judge_files,
    load_fundamentals,
)
from fundwatch.jobs.run import Run
from fundwatch.plans import fundamentals
from fundwatch.schemas import FUNDAMENTALS, MONTHLY_REPORTS, REGISTRY, REPORT_KEY
from fundwatch.sources.inputs import Inputs

_NAV_CHECK = (
    "net_assets",
    "shares_issued",
    "nav_per_share",
    "implied_nav",
    "deviation_pct",
)


def fundamentals_extract(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the reports, deduplicate them within each file, and write the valid files as hand-off CSV.

    Returns one row per file, class and report date: the highest version, or the later row on a tie. Rows without
    a complete CNPJ or a date are dropped. Rows from files that fail validation have `file_passed` set to false.
    """
    run = Run(spark, input_dir, output_dir)
    validation = judge_files(run, run.inputs[MONTHLY_REPORTS])
    extract_fundamentals(run, validation)
    return validation.judged


def fundamentals_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Validate each report file and upsert the valid ones into the fundamentals table.

    A report overwrites all metrics for its class and date. The last file to arrive takes precedence, regardless of
    report version. Returns the written table, where `file_id` is null for rows carried over from the initial state.
    """
    run = Run(spark, input_dir, output_dir, run_time)
    load_fundamentals(run)
    return run.rows(FUNDAMENTALS)


def fundamentals_gate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each report file for valid keys and NAVs that reconcile with net assets before loading.

    Returns one row per file. A file fails if any CNPJ or date is invalid, or if `nav_reconciliation` flags more
    than 5% of its comparable reports, which suggests a unit change rather than isolated filing errors.
    """
    return fundamentals.validate_files(
        fundamentals.get_latest_per_file(Inputs(spark, input_dir)[MONTHLY_REPORTS])
    )


def nav_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each report's NAV per share with its net assets divided by shares issued.

    Returns one row per file, class and report date. `inconsistent` is true if the two differ by more than 0.1%,
    and null if a value is missing or a divisor is zero. An incorrect NAV would distort the price-to-book ratio.
    """
    return _load_nav_checked_reports(spark, input_dir).select(
        "file_id", *REPORT_KEY, *_NAV_CHECK, "inconsistent"
    )


def report_file_preview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first 15 reports of each file's latest month, with their NAV checks, for manual review.

    Reports are ranked by CNPJ. Files that fail validation are included.
    """
    preview_df = fundamentals.preview_files(_load_nav_checked_reports(spark, input_dir))
    return preview_df.select(
        "file_id", "position", *REPORT_KEY, *_NAV_CHECK, "dividend_yield", "holders"
    )


def report_restatements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find restated reports and compute the change in their NAV.

    Returns one row per class and report date with more than one version across all files, with the values of
    its first and last submissions. Large changes mean that past valuations were wrong.
    """
    return fundamentals.find_restatements(
        fundamentals.parse_valid_reports(Inputs(spark, input_dir)[MONTHLY_REPORTS])
    )


def filing_delays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise filing delays to measure the look-ahead bias of valuing funds by report month.

    Returns one row per month. The delay runs from month end to each class's first filing; over 15 days is late.
    The look-ahead is measured from the report's reference date, when the daily valuation starts using it.
    """
    return fundamentals.filing_delays(
        fundamentals.parse_valid_reports(Inputs(spark, input_dir)[MONTHLY_REPORTS])
    )


def overdue_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find listed classes with overdue monthly reports.

    Their quotes are still valued using the latest report, however stale. Returns one row per class, with that
    report's date and the months missed since; both are null if the class never reported.
    """
    inputs = Inputs(spark, input_dir)
    return fundamentals.overdue_reports(inputs[REGISTRY], inputs[FUNDAMENTALS])


def largest_funds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the 15 largest funds by net assets in the latest reported month.

    Classes that have not yet filed for that month are excluded, and ties are broken by CNPJ. NAV and yield are
    rounded for display.
    """
    return fundamentals.largest_funds(Inputs(spark, input_dir)[FUNDAMENTALS])


def trailing_yield(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the trailing 12-month dividend yield, compounded return and change in holders.

    Returns one row per stored report, covering its calendar month and the preceding 11. Missing months are not
    filled, so check `reports` before comparing funds. Yield and return are fractions.
    """
    return fundamentals.compute_trailing_year_metrics(
        Inputs(spark, input_dir)[FUNDAMENTALS]
    )


def _load_nav_checked_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    latest_df = fundamentals.get_latest_per_file(
        Inputs(spark, input_dir)[MONTHLY_REPORTS]
    )
    return fundamentals.with_nav_check(latest_df.filter(fundamentals.is_valid()))
