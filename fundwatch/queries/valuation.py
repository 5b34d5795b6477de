"""Valuation queries that compare quotes with the funds' monthly reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fundwatch.jobs.fundamentals import load_fundamentals
from fundwatch.jobs.indicators import build_indicators, refresh_valuation
from fundwatch.jobs.registry import try_assign_tickers
from fundwatch.jobs.run import Run
from fundwatch.operators.selection import filter_latest_date
from fundwatch.plans import fundamentals, market, valuation
from fundwatch.schemas import (
    FUNDAMENTALS,
    INDICATORS,
    MONTHLY_REPORTS,
    QUOTE_KEY,
    QUOTES,
    REGISTRY,
    VALUATION,
)
from fundwatch.settings import DEFAULT_SCORING, Scoring
from fundwatch.sources.inputs import Inputs


def asof_valuation(spark: SparkSession, input_dir: str) -> DataFrame:
    """As-of join each quote to its class's latest monthly report and compute price to book.

    A ticker maps to a class only if exactly one present class has it. All metrics come from a single report, however
    old, and are null if there is none. Price to book below 1 means the market values the fund below its net assets.
    """
    return _build_valuation_with_class(Inputs(spark, input_dir), "class_cnpj").select(
        *QUOTE_KEY, "close", "class_cnpj", *VALUATION
    )


def point_in_time_valuation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Value each quote using only report versions filed by its trade date, avoiding look-ahead bias.

    Use this for backtests: `asof_valuation` applies a report from its reference month, weeks before it was
    published. Returns one row per quote, using the latest version of the latest available month.
    """
    inputs = Inputs(spark, input_dir)
    reports = fundamentals.parse_valid_reports(inputs[MONTHLY_REPORTS])
    return valuation.with_point_in_time_valuation(
        inputs[QUOTES], inputs[REGISTRY], reports
    )


def valuation_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize how much of the market lacks a usable valuation in each trading session, and why.

    Returns one row per session and state, with quote count and turnover. A quote may lack a class, report or NAV,
    or use a stale report (over 92 days old). Each state points to a different source to investigate.
    """
    return valuation.compute_valuation_coverage(
        _build_valuation_with_class(Inputs(spark, input_dir), "class_cnpj")
    )


def price_to_book_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute price-to-book quartiles for the latest trading session.

    Always returns one row, with exact, interpolated quartiles of the positive ratios. A median below 1 means that
    the typical fund trades at a discount.
    """
    inputs = Inputs(spark, input_dir)
    latest_quotes = filter_latest_date(inputs[QUOTES], "trade_date")
    return market.price_to_book_quartiles(
        valuation.with_valuation(latest_quotes, inputs[REGISTRY], inputs[FUNDAMENTALS])
    )


def segment_peer_ranks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank funds by price to book within each segment and trading session.

    Discounts vary by segment, so funds are comparable only with their peers. Returns one row per quote with a
    segment and a positive ratio. Rank 1 is the cheapest, and ratios equal to four decimal places share a rank.
    """
    return valuation.rank_against_peers(
        _build_valuation_with_class(Inputs(spark, input_dir), "segment")
    )


def monthly_market_vs_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each ticker's monthly market performance with the fund's report for that month.

    Returns one row per ticker and month, with prices, turnover and month-over-month return. Only a report for the
    same month is joined, so that the market and reported returns cover the same period.
    """
    inputs = Inputs(spark, input_dir)
    return valuation.monthly_comparison(
        inputs[QUOTES], inputs[REGISTRY], inputs[FUNDAMENTALS]
    )


def valuation_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    scoring: Scoring = DEFAULT_SCORING,
) -> DataFrame:
    """Load new reports and tickers, recompute the indicators' valuation columns, and return the changes.

    Scores do not depend on reports, so they are unchanged. A quote that no longer has a class or report gets nulls.
    Returns one row per quote whose matched report or reported values changed.
    """
    run = Run(spark, input_dir, output_dir, run_time, scoring)
    if not run.table(INDICATORS).exists:
        build_indicators(run)
    load_fundamentals(run)
    try_assign_tickers(run)
    return refresh_valuation(run)


def _build_valuation_with_class(inputs: Inputs, class_column: str) -> DataFrame:
    valued_quotes = valuation.with_valuation(
        inputs[QUOTES], inputs[REGISTRY], inputs[FUNDAMENTALS]
    )
    return valuation.with_class(valued_quotes, inputs[REGISTRY], class_column)
