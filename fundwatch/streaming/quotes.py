"""Streaming jobs that maintain the current quotes table and hourly feed metrics from incoming quote lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from fundwatch.jobs.listing import listed_tickers
from fundwatch.jobs.loading import load_rows
from fundwatch.jobs.run import Run, concurrently
from fundwatch.plans import quotes
from fundwatch.schemas import QUOTE_HANDOFF, QUOTE_LINES, QUOTES, TableSpec
from fundwatch.sources.scratch import checkpoint_df, staging
from fundwatch.streaming.runner import StreamJob, append_once

UNDATED_QUOTES = TableSpec(
    "undated_quotes", QUOTE_HANDOFF, key=("file_id", "line_id"), source="B3"
)

_FEED_COUNTS = (
    "line_count",
    "parsed_lines",
    "dropped_lines",
    "null_dates",
    "late_lines",
)
FEED_HOURS = TableSpec(
    "feed_hours",
    {
        "hour_start": "timestamp",
        **dict.fromkeys(_FEED_COUNTS, "bigint"),
        "newest_session": "date",
    },
    key=("hour_start",),
)


def upsert_lines(run: Run, lines: DataFrame, batch_id: int) -> None:
    """Upsert a batch's quotes for listed tickers and quarantine those with a null trade date.

    Each row records its source file and line, and is only overwritten by a later line. The upsert is
    therefore idempotent and independent of arrival order.
    """
    with staging(
        quotes.listed_quotes(
            lines.select("line_id", "file_id", "raw_line"), listed_tickers(run)
        )
    ) as listed_df:
        concurrently(
            run.spark,
            lambda: load_rows(
                run, QUOTES, listed_df.dropna(subset="trade_date"), whole_files=False
            ),
            lambda: append_once(
                run, UNDATED_QUOTES, listed_df.filter(isnull("trade_date")), batch_id
            ),
        )


def store_hours(run: Run, hours: DataFrame, _batch_id: int) -> None:
    """Upsert the hourly aggregates updated by a batch. They are running totals, so replays are idempotent."""
    run.table(FEED_HOURS).upsert(run.stamped(checkpoint_df(hours), FEED_HOURS))


QUOTE_UPSERT = StreamJob("quote_upsert", QUOTE_LINES.columns, upsert_lines)
FEED_MONITOR = StreamJob(
    "feed_monitor",
    QUOTE_LINES.columns,
    store_hours,
    lambda _, lines: quotes.summarise_hourly_feed(lines),
)
