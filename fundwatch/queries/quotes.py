"""Queries that parse, validate and load the exchange's quote files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from fundwatch.jobs.listing import listed_tickers
from fundwatch.jobs.quotes import (
    extract_quotes,
    get_incoming_quotes,
    load_quotes,
    parse_listed_quotes,
)
from fundwatch.jobs.run import Run
from fundwatch.operators.selection import top_k
from fundwatch.plans import quotes
from fundwatch.schemas import QUOTE_LINES, QUOTES
from fundwatch.sources.inputs import Inputs


def quote_line_parse(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the fixed-width quote records of all instruments into typed columns.

    Returns one row per quote record, with cents converted to decimal amounts. Headers, trailers and records with
    an unparseable number are dropped. Records with an invalid date are kept with a null date so that file
    validation can detect them.
    """
    return quotes.parse_lines(
        Inputs(spark, input_dir)[QUOTE_LINES].select("line_id", "file_id", "raw_line")
    )


def quote_file_gate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate each landed quote file and report its line counts.

    Returns one row per file. A file fails if a listed fund's quote has a null date or a duplicate key, since the
    correct row cannot be determined. Other instruments and dropped lines do not fail validation.
    """
    run = Run(spark, input_dir)
    return quotes.file_gate(run.inputs[QUOTE_LINES], listed_tickers(run))


def quote_extract(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the listed funds' quotes from the files and export them to CSV.

    The files cover the whole exchange; only tickers in the current listing are kept. Returns one row per line,
    without file validation or deduplication. The run logs the row count, date range and duplicate keys.
    """
    run = Run(spark, input_dir, output_dir)
    listed_quotes_df = parse_listed_quotes(run, run.inputs[QUOTE_LINES])
    extract_quotes(run, listed_quotes_df)
    return listed_quotes_df


def quote_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Validate each quote file and upsert the valid files into the quotes table.

    The exchange resends and corrects past sessions, so the latest file takes precedence for each ticker and date.
    Invalid files are skipped entirely and recorded with the run. A file is reparsed only if its content changed.
    Returns the written table, in which `file_id` is null for rows from the initial state.
    """
    run = Run(spark, input_dir, output_dir, run_time)
    load_quotes(run)
    return run.rows(QUOTES).drop("line_id")


def quote_corrections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find stored quote values that loading the landed files would overwrite, without modifying any table.

    Returns one row per ticker, date and field, with the old value, new value and source file. Useful for
    explaining why a historical score would change.
    """
    run = Run(spark, input_dir)
    return quotes.find_corrections(run.inputs[QUOTES], get_incoming_quotes(run))


def quote_preview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the 20 most recently landed quotes of listed funds, newest first, for spot checks.

    Implausible names or prices are the quickest sign that the exchange has changed its record layout.
    """
    run = Run(spark, input_dir)
    lines_df = run.inputs[QUOTE_LINES].select("line_id", "file_id", "raw_line")
    return top_k(
        quotes.listed_quotes(lines_df, listed_tickers(run)),
        [desc("file_id"), desc("line_id")],
        20,
    )


def approx_market_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the raw quote files by market and month, with approximate instrument counts and median turnover.

    Returns one row per market type and month, plus a rollup across all months. Line counts and turnover are exact.
    Both estimates use sketches, so the totals need no second scan of the lines.
    """
    return quotes.market_profile(quote_line_parse(spark, input_dir))
