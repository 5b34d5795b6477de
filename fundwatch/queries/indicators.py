"""Queries for market metrics and attention scores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fundwatch.functions.scoring import COMPONENTS
from fundwatch.jobs.indicators import (
    build_indicators,
    build_market_scores,
    update_market_scores,
)
from fundwatch.jobs.quotes import get_incoming_quotes
from fundwatch.jobs.run import Run
from fundwatch.plans import indicators
from fundwatch.schemas import (
    ACTIVITY,
    FUNDAMENTALS,
    INDICATORS,
    MARKET_MEASURES,
    MARKET_SCORES,
    QUOTE_KEY,
    QUOTES,
    REGISTRY,
    SCORE,
    SIGNALS,
)
from fundwatch.settings import DEFAULT_SCORING, Scoring
from fundwatch.sources.inputs import Inputs


def indicator_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    scoring: Scoring = DEFAULT_SCORING,
) -> DataFrame:
    """Recompute, validate and write the indicators for the full history.

    Returns one row per quote, joining `market_indicators`, `asof_valuation` and `attention_scores`. The table is
    overwritten only if no quote was dropped or duplicated, no report postdates its quote, and all scores are in range.
    """
    run = Run(spark, input_dir, output_dir, run_time, scoring)
    build_indicators(run)
    return run.rows(INDICATORS)


def incremental_indicators(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    scoring: Scoring = DEFAULT_SCORING,
) -> DataFrame:
    """Incrementally update scores for new, late-arriving and corrected quotes, and return only the affected rows.

    Maintains the `market_scores` table, which is built from the stored quotes on first use. A changed quote affects
    its own score and the next 21 for its ticker; `change` marks each row as new, corrected or downstream. The
    resulting table matches a full recomputation.
    """
    run = Run(spark, input_dir, output_dir, run_time, scoring)
    if not run.table(MARKET_SCORES).exists:
        build_market_scores(run, run.inputs[QUOTES])
    affected_df = update_market_scores(run, get_incoming_quotes(run))
    return affected_df.select(
        *QUOTE_KEY, "change", "close", *SIGNALS, "volatility", *SCORE
    )


def market_indicators(
    spark: SparkSession, input_dir: str, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Compute each quote's return, trailing averages, relative activity, liquidity, volatility and z-score.

    The baseline is a rolling window of the fund's 20 preceding quotes, regardless of date gaps, which makes activity
    comparable across fund sizes. A metric is null if history is insufficient or its divisor is zero or null.
    """
    metrics_df = indicators.with_market_metrics(
        Inputs(spark, input_dir)[QUOTES], scoring
    )
    return metrics_df.selectExpr(*QUOTE_KEY, *ACTIVITY, *MARKET_MEASURES)


def attention_scores(
    spark: SparkSession, input_dir: str, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Compute each quote's attention score from 0 to 100, with its components and level.

    An unusual price move contributes up to 50 points, turnover 25, trades 15 and liquidity 10. The score is null
    rather than low when the return z-score is undefined, as it is for a ticker's first three quotes.
    """
    return indicators.with_scores(Inputs(spark, input_dir)[QUOTES], scoring).select(
        *QUOTE_KEY, *COMPONENTS, *SCORE
    )


def stored_table_summary(
    spark: SparkSession, input_dir: str, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Profile the size, date range and completeness of the quotes, fundamentals and derived indicators.

    Returns one row per table and profiled column, with the table's totals repeated. Quote and indicator totals
    must match; a low non-null count in the valuation columns suggests missing tickers or reports.
    """
    inputs = Inputs(spark, input_dir)
    quotes_df = inputs[QUOTES]
    fundamentals_df = inputs[FUNDAMENTALS]
    indicators_df = indicators.build(
        quotes_df, inputs[REGISTRY], fundamentals_df, scoring
    )
    return indicators.profile_completeness(quotes_df, fundamentals_df, indicators_df)
