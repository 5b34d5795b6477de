"""Steps that extract and load quotes for listed funds from the exchange's files."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from fundwatch.jobs.intake import (
    Arrivals,
    find_arrivals,
    keep_dropped_rows,
    record_files,
)
from fundwatch.jobs.listing import listed_tickers
from fundwatch.jobs.loading import load_rows
from fundwatch.jobs.run import Run, concurrently, once_per_run, step
from fundwatch.jobs.summaries import table_totals
from fundwatch.operators.gates import enforce
from fundwatch.operators.profiling import duplicate_profile, table_summary
from fundwatch.operators.selection import first_per_key
from fundwatch.plans import quotes
from fundwatch.schemas import QUOTE_FILE_TICKERS, QUOTE_FILES, QUOTE_LINES, QUOTES
from fundwatch.sources.scratch import materialize


def parse_listed_quotes(run: Run, lines_df: DataFrame) -> DataFrame:
    """Parse the listed funds' quotes from raw lines and materialize them for reuse."""
    return materialize(
        quotes.listed_quotes(
            lines_df.select("line_id", "file_id", "raw_line"), listed_tickers(run)
        )
    )


@once_per_run
def quote_arrivals(run: Run) -> Arrivals:
    """Return the input files, marking as pending those that are new, modified or affected by a listing change."""

    def mark_for_reload(files_df: DataFrame) -> DataFrame:
        index_df = run.rows(QUOTE_FILE_TICKERS).filter(
            col("file_id") >= lines_df.agg(F.min("file_id")).scalar()
        )
        return quotes.mark_files_for_reload(files_df, index_df, listed_tickers(run))

    lines_df = run.inputs[QUOTE_LINES]
    return find_arrivals(run, QUOTE_FILES, lines_df, ["raw_line"], mark_for_reload)


def get_accepted_quotes(run: Run) -> DataFrame:
    """Return the listed quotes from all input files that pass validation."""
    listed = parse_listed_quotes(run, run.inputs[QUOTE_LINES])
    return listed.join(record_rejected_files(run, listed), "file_id", "left_anti")


def get_incoming_quotes(run: Run) -> DataFrame:
    """Deduplicate the accepted quotes by ticker and date, keeping the row from the latest file."""
    return first_per_key(get_accepted_quotes(run), QUOTES.key, [desc("file_id")])


def record_rejected_files(run: Run, listed: DataFrame) -> DataFrame:
    """Save the list of invalid files and their validation errors with the run, and return it."""
    return run.keep("rejected_quote_files", quotes.find_invalid_files(listed))


@step("quote_extract")
def extract_quotes(run: Run, listed: DataFrame | None = None) -> None:
    """Export listed quotes to CSV without validation, one directory per source file. Defaults to the pending files."""
    if listed is None and not quote_arrivals(run).any_due:
        run.report(row_count=0)
        return
    listed = _get_pending_quotes(run) if listed is None else listed
    concurrently(
        run.spark,
        lambda: run.hand_on("quotes", listed, delivery="file_id"),
        lambda: run.report(
            table_summary(listed, "ticker", "trade_date"),
            duplicate_profile(listed, QUOTES.key),
        ),
    )


@step("quote_load")
def load_quotes(
    run: Run, arrivals: Arrivals | None = None, listed: DataFrame | None = None
) -> DataFrame:
    """Upsert the pending files that pass validation, record all files in the ledger, and return each file's status.

    Files come from the input directory unless `arrivals` and their `listed` quotes are provided.
    """
    arrivals = arrivals or quote_arrivals(run)
    if not arrivals.any_due:
        run.report(**table_totals(run, QUOTES))
        return record_files(run, QUOTE_FILES, arrivals)
    listed, load_id = (
        _get_pending_quotes(run) if listed is None else listed
    ), uuid4().hex
    rejected_df, is_first_load = concurrently(
        run.spark,
        lambda: record_rejected_files(run, listed),
        lambda: _has_no_quotes(run),
    )
    accepted_df = listed.join(rejected_df, "file_id", "left_anti")

    def audit_first_load(loaded_df: DataFrame) -> None:
        enforce("quote", quotes.check_first_load(loaded_df, accepted_df))

    def index_tickers() -> None:
        index_df = quotes.build_ticker_index(
            arrivals.rows,
            listed.join(rejected_df, "file_id", "left_semi"),
            listed_tickers(run),
        )
        entries_df = index_df.withColumn("reading", lit(load_id))
        run.table(QUOTE_FILE_TICKERS).append(
            run.stamped(entries_df, QUOTE_FILE_TICKERS)
        )

    audit = audit_first_load if is_first_load else None
    concurrently(
        run.spark, lambda: load_rows(run, QUOTES, accepted_df, audit), index_tickers
    )
    if arrivals.any_repaired:
        existing_df = run.rows(QUOTES).join(listed_tickers(run), "ticker", "left_semi")
        keep_dropped_rows(run, QUOTES, arrivals, existing_df, listed)
    file_status_df, totals = concurrently(
        run.spark,
        lambda: record_files(run, QUOTE_FILES, arrivals, rejected_df, load_id),
        lambda: table_totals(run, QUOTES),
    )
    run.report(**totals)
    return file_status_df


@once_per_run
def _get_pending_quotes(run: Run) -> DataFrame:
    return parse_listed_quotes(run, quote_arrivals(run).rows)


def _has_no_quotes(run: Run) -> bool:
    table = run.table(QUOTES)
    return not table.periods if table.exists else table.read().isEmpty()
