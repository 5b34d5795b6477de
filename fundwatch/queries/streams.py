"""Streaming jobs, backfilled in batches from a landed table. Each run processes only new rows."""

from pyspark.sql import DataFrame, SparkSession

from fundwatch.jobs.run import Run
from fundwatch.schemas import (
    CLASS_SNAPSHOTS,
    LANDED_ARCHIVES,
    MONTHLY_REPORTS,
    QUOTE_LINES,
    QUOTES,
    REGISTRY_CHANGES,
    REPORT_FIGURES,
    REPORT_KEY,
)
from fundwatch.settings import DEFAULT_SCORING, Scoring
from fundwatch.sources.archives import land_archives, read_landing_folder
from fundwatch.streaming import alerts, archives, quotes, regulator


def stream_quote_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming lines into the quotes table, handling duplicates, late rows and corrections.

    Lines are applied on arrival without file validation, and those with a null date go to `undated_quotes`. For each
    ticker and date, the latest file and line takes precedence regardless of arrival order. Returns the written table.
    """
    run = Run(spark, input_dir, output_dir)
    quotes.QUOTE_UPSERT.backfill(run, run.inputs[QUOTE_LINES], order="file_id")
    return run.rows(QUOTES)


def stream_feed_monitor(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the quote feed's hourly volume, malformed lines and late quotes.

    Returns one row per UTC hour in which lines landed, stored in `feed_hours`. A quote is late if it lands more
    than three days after its session. Hourly windows are never finalized, so late-arriving lines are still counted.
    """
    run = Run(spark, input_dir, output_dir)
    quotes.FEED_MONITOR.backfill(run, run.inputs[QUOTE_LINES], order="file_id")
    return run.rows(quotes.FEED_HOURS)


def stream_attention_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    scoring: Scoring = DEFAULT_SCORING,
) -> DataFrame:
    """Score quotes as each trading session arrives and emit alerts immediately.

    Spark's state store holds each ticker's last 21 quotes, so the alerts match those of `alert_backfill`. Duplicate
    quotes are dropped, and other late-arriving quotes go to `late_quotes`. Returns `live_alerts`.
    """
    run = Run(spark, input_dir, output_dir, scoring=scoring)
    alerts.ATTENTION_ALERTS.backfill(run, run.inputs[QUOTES], order="trade_date")
    return run.rows(alerts.LIVE_ALERTS)


def stream_report_versions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the latest version of each monthly report, regardless of arrival order.

    Unlike in `fundamentals_load`, a resent older version never overwrites a newer one. Rows without a valid key
    go to `invalid_reports`. Returns one row per class and report date, with its submission count.
    """
    run = Run(spark, input_dir, output_dir)
    regulator.REPORT_VERSIONING.backfill(
        run, run.inputs[MONTHLY_REPORTS], order="row_ord"
    )
    return run.rows(regulator.REPORT_VERSIONS).select(
        *REPORT_KEY, "version", *REPORT_FIGURES, "submissions"
    )


def stream_registry_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log field-level changes to classes as each registry snapshot lands.

    Snapshots may arrive in any order, but each must be complete. They are validated and applied as in
    `registry_sync`, so the returned log matches `registry_change_log`.
    """
    run = Run(spark, input_dir, output_dir)
    regulator.REGISTRY_FEED.backfill(
        run, run.inputs[CLASS_SNAPSHOTS], order="snapshot_date", whole_groups=True
    )
    return run.rows(REGISTRY_CHANGES)


def stream_archive_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Watch a landing folder, extract each distinct archive once and quarantine corrupt ones.

    Archives with the same name and content are deduplicated into one document. Records are routed to the table for
    their type, and unusable archives to `broken_archives`. Returns one row per document, with its delivery count,
    status and record count.
    """
    run = Run(spark, input_dir, output_dir)
    landing_folder = run.path("landing")
    land_archives(run.inputs[LANDED_ARCHIVES], landing_folder)
    archives.ARCHIVE_INGEST.backfill(
        run, read_landing_folder(spark, landing_folder), order="archive_id"
    )
    return archives.summarize_documents(run.rows(archives.DELIVERY_LEDGER))
