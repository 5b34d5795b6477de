"""Ingest a cumulative feed that resends the full year, logging each delivery's changes per month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays, try_element_at, zeroifnull

from fundwatch.jobs.indicators import update_indicators
from fundwatch.jobs.loading import Effect, load_rows
from fundwatch.jobs.quotes import record_rejected_files
from fundwatch.jobs.run import Run, concurrently, step
from fundwatch.jobs.summaries import monthly_summaries
from fundwatch.schemas import FEED_LOG, INDICATORS, QUOTES
from fundwatch.sources.scratch import scratch_scope
from fundwatch.sources.tables import to_month_period


def ingest_delivery(run: Run, delivery: int, quotes: DataFrame) -> DataFrame:
    """Validate and load one delivery of listed quotes, update the affected scores, and return the full feed log.

    Deliveries are numbered in arrival order, and that number serves as the file ID for precedence. The log has one
    row per delivery and month that contains quotes after the load. Each row holds the delivery's inserted, corrected
    and unchanged counts, plus the month's total quotes, tickers, turnover and alert-level scores. A rejected
    delivery has zero inserted, corrected and unchanged quotes.
    """
    with scratch_scope():
        changes_by_month = _load(
            run, quotes.withColumn("file_id", lit(delivery).cast("bigint"))
        )
        update_indicators(run)
        _log_months(run, delivery, changes_by_month)
    return run.rows(FEED_LOG)


@step("quote_load")
def _load(run: Run, quotes: DataFrame) -> dict[int, Effect]:
    table = run.table(QUOTES)
    if not table.exists:
        table.create(by_month=table.months_of(quotes))
    is_valid = record_rejected_files(run, quotes).isEmpty()
    run.report(rejected_files=int(not is_valid))
    return load_rows(run, QUOTES, quotes) if is_valid else {}


@step("feed_log")
def _log_months(run: Run, delivery: int, effects: dict[int, Effect]) -> None:
    def get_monthly_count(*change_types: str) -> Column:
        counts = [
            sum(getattr(effect, change_type) for change_type in change_types)
            for effect in effects.values()
        ]
        counts_by_month = map_from_arrays(
            lit(list(effects)).cast("array<int>"), lit(counts).cast("array<bigint>")
        )
        return zeroifnull(try_element_at(counts_by_month, to_month_period("month")))

    quote_summary_df, score_summary_df = concurrently(
        run.spark,
        lambda: monthly_summaries(run, QUOTES),
        lambda: monthly_summaries(run, INDICATORS),
    )
    log_df = quote_summary_df.join(
        score_summary_df.select("month", "high_scores"), "month"
    ).withColumns(
        {
            "delivery": lit(delivery),
            "inserted": get_monthly_count("inserted"),
            "corrected": get_monthly_count("corrected"),
            "unchanged": get_monthly_count("unchanged", "superseded"),
            "quotes": col("row_count"),
            "tickers": col("entities"),
        }
    )
    run.table(FEED_LOG).upsert(run.stamped(log_df, FEED_LOG))
