"""Backfill quotes and reports from yearly ZIP archives, applying the quality gate for each archive kind."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, struct, when

from fundwatch.jobs.fundamentals import judge_files, load_accepted
from fundwatch.jobs.loading import load_rows
from fundwatch.jobs.quotes import parse_listed_quotes, record_rejected_files
from fundwatch.jobs.run import Run, concurrently, step
from fundwatch.operators.order_statistics import with_exclusive_prefix_sum
from fundwatch.operators.profiling import union_by_name
from fundwatch.plans.valuation import map_tickers_to_classes
from fundwatch.schemas import (
    ARCHIVE_FILES,
    FUNDAMENTALS,
    INDICATORS,
    QUOTE_KEY,
    QUOTES,
    REGISTRY,
)
from fundwatch.sources.archives import (
    archive_kind,
    read_landing_folder,
    select_records,
    unpack,
    verdicts,
)
from fundwatch.sources.scratch import materialize, materialize_with_metrics

# Archive file ids start here, so a backfill can overwrite existing rows but never those from a daily file.
FIRST_FILE_ID = -(1 << 62)
_OUTCOMES = ("loaded", "rejected", "broken", "other kind")


@step("archive_history_load")
def load_back_files(run: Run, landing_folder: str) -> None:
    """Upsert the quote and report archives that pass their quality gates. The latest to land takes precedence.

    `ARCHIVE_FILES` records each archive's outcome: loaded, rejected, broken or other kind. No outcome fails the step.
    Later runs skip loaded archives and retry rejected or broken ones with their original precedence.
    """
    pending_df = _get_pending_archives(
        run, read_landing_folder(run.spark, landing_folder)
    )
    is_supported = archive_kind().isin("quotes", "reports")
    file_ids_df = pending_df.select("archive_id", "file_id")
    unpacked_df = unpack(pending_df.filter(is_supported))

    def get_records(part: str, position_column: str) -> DataFrame:
        return (
            select_records(unpacked_df, part)
            .join(file_ids_df, "archive_id")
            .withColumnRenamed("record_number", position_column)
        )

    def load_quote_archives() -> DataFrame:
        quotes_df = parse_listed_quotes(run, get_records("quotes", "line_id"))
        rejected_df = record_rejected_files(run, quotes_df)
        load_rows(run, QUOTES, quotes_df.join(rejected_df, "file_id", "left_anti"))
        return rejected_df

    def load_report_archives() -> DataFrame:
        validation_result = judge_files(run, get_records("reports", "row_ord"))
        load_accepted(run, validation_result)
        return validation_result.rejected

    failed_df = union_by_name(
        concurrently(run.spark, load_quote_archives, load_report_archives)
    )
    outcome = (
        when(~is_supported, "other kind")
        .when(col("status") != "ok", "broken")
        .when(col("failed"), "rejected")
    )
    outcomes_df, counts = materialize_with_metrics(
        pending_df.join(
            verdicts(unpacked_df).select("archive_id", "status"), "archive_id", "left"
        )
        .join(failed_df.select("file_id", lit(True).alias("failed")), "file_id", "left")
        .withColumn("outcome", outcome.otherwise("loaded")),
        **{name: count_if(col("outcome") == name) for name in _OUTCOMES},
    )
    run.table(ARCHIVE_FILES).upsert(run.stamped(outcomes_df, ARCHIVE_FILES))
    run.report(archives=counts)


def with_source_archives(run: Run) -> DataFrame:
    """Return the indicators with the source archive ids of each quote and report, or null for non-archive sources."""
    archives_df = run.rows(ARCHIVE_FILES).select("file_id", "archive_id")
    quotes_df = (
        run.rows(QUOTES)
        .join(archives_df, "file_id")
        .selectExpr(*QUOTE_KEY, "archive_id AS quote_archive_id")
    )
    reports_df = (
        run.rows(FUNDAMENTALS)
        .join(archives_df, "file_id")
        .join(map_tickers_to_classes(run.rows(REGISTRY), "class_cnpj"), "class_cnpj")
        .selectExpr(
            "ticker",
            "reference_date AS fundamentals_date",
            "archive_id AS report_archive_id",
        )
    )
    indicators_df = run.rows(INDICATORS).join(quotes_df, [*QUOTE_KEY], "left")
    return indicators_df.join(reports_df, ["ticker", "fundamentals_date"], "left")


def _get_pending_archives(run: Run, landed_df: DataFrame) -> DataFrame:
    """Return pending archives with their `file_id`. New ones get the next ids by landing time, then archive id."""
    load_log_df = run.rows(ARCHIVE_FILES)
    failed_df = load_log_df.filter("outcome IN ('rejected', 'broken')").select(
        "archive_id", "file_id"
    )
    new_df = landed_df.join(load_log_df, "archive_id", "left_anti")
    queued_df = new_df.withColumns(
        {"turn": struct("landed_at", "archive_id"), "places": lit(1)}
    )
    file_id = col("ahead") + (FIRST_FILE_ID + load_log_df.count())
    numbered_df = with_exclusive_prefix_sum(
        queued_df, "turn", "places", "ahead"
    ).select(*landed_df.columns, file_id.alias("file_id"))
    return materialize(numbered_df.unionByName(landed_df.join(failed_df, "archive_id")))
