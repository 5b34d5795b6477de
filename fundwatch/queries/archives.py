"""Inspect and ingest the historical ZIP archives published by the exchange and the regulator."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fundwatch.jobs.archives import ingest_archives
from fundwatch.jobs.back_files import load_back_files, with_source_archives
from fundwatch.jobs.indicators import update_indicators
from fundwatch.jobs.run import Run
from fundwatch.schemas import LANDED_ARCHIVES, QUOTE_KEY, SCORE
from fundwatch.settings import DEFAULT_SCORING, Scoring
from fundwatch.sources import archives
from fundwatch.sources.inputs import Inputs


def archive_members(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the members of every landed archive.

    Returns one row per directory entry without extracting anything. A file that is not a readable ZIP yields one
    row with `readable` set to false instead of failing the query.
    """
    return archives.list_members(Inputs(spark, input_dir)[LANDED_ARCHIVES])


def archive_schema_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that each landed archive contains the expected member with all required columns.

    The file name determines the archive kind and expected member. Returns one row per archive, with a `status` of
    unreadable, missing_member, missing_columns or ok. Only archives with status ok are ingested.
    """
    return archives.inspect(Inputs(spark, input_dir)[LANDED_ARCHIVES])


def archive_quote_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Backfill typed quotes from the exchange's yearly archives.

    Returns one row per archive and valid quote record, for all instruments, parsed as in `quote_line_parse`.
    Unusable archives are recorded with the run, and previously ingested archives are skipped.
    """
    return _ingest(Run(spark, input_dir, output_dir, run_time), "quotes")


def archive_registry_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Backfill typed classes from the regulator's registry archives.

    Returns one row per archive and class record, of any type, with the count of matching fund records in that archive.
    Columns are resolved by name, since their order has varied. Unusable archives are recorded with the run.
    """
    return _ingest(Run(spark, input_dir, output_dir, run_time), "registry")


def archive_report_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Backfill typed monthly reports from the regulator's yearly archives.

    Returns the highest version per archive, class and report date. Records without a valid key are dropped,
    but no file-level quality gate is applied. Unusable archives are recorded with the run.
    """
    return _ingest(Run(spark, input_dir, output_dir, run_time), "reports")


def archive_history_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    scoring: Scoring = DEFAULT_SCORING,
) -> DataFrame:
    """Backfill scored history: validate the yearly archives, merge them into the tables and update the indicators.

    Each archive is one delivery with the same quality gate as a daily file, and the last to land takes precedence.
    `archive_files` records each outcome. Returns one row per quote with its score, its valuation and the source
    archives of the quote and its report.
    """
    run = Run(spark, input_dir, output_dir, run_time, scoring)
    landing_dir = run.path("landing")
    archives.land_archives(run.inputs[LANDED_ARCHIVES], landing_dir)
    load_back_files(run, landing_dir)
    update_indicators(run)
    metric_columns = (
        "close",
        "return_pct",
        "fundamentals_date",
        "nav_per_share",
        "price_to_book",
        *SCORE,
    )
    return with_source_archives(run).select(
        *QUOTE_KEY, *metric_columns, "quote_archive_id", "report_archive_id"
    )


def _ingest(run: Run, kind: str) -> DataFrame:
    """Write the stored archives of the given kind to a landing directory and ingest them from there."""
    landing_dir = run.path("landing")
    archives.land_archives(
        run.inputs[LANDED_ARCHIVES].filter(archives.archive_kind() == kind), landing_dir
    )
    return ingest_archives(run, landing_dir, kind)
