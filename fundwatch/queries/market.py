"""Queries for market-wide aggregates and fund behaviour analysis."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fundwatch.jobs.indicators import get_latest_scores
from fundwatch.jobs.learning import train_next_alert_model
from fundwatch.jobs.run import Run
from fundwatch.operators.merge import upsert
from fundwatch.plans import learning, market, research, splits
from fundwatch.plans.indicators import activity, with_scores
from fundwatch.schemas import (
    ADJUSTED_HISTORY,
    EXTRA_QUOTES,
    INDICATORS,
    QUOTES,
    REGISTRY,
)
from fundwatch.settings import DEFAULT_SCORING, Scoring
from fundwatch.sources.inputs import Inputs


def level_distribution(
    spark: SparkSession, input_dir: str, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Count scored quotes by attention level over the full history.

    Returns one row per observed level. If the top levels are not rare, their thresholds are too low.
    """
    inputs = Inputs(spark, input_dir)
    scored_df = (
        inputs[INDICATORS]
        if inputs.written(INDICATORS)
        else with_scores(inputs[QUOTES], scoring)
    )
    return market.level_distribution(scored_df)


def score_quartiles(
    spark: SparkSession, input_dir: str, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Compute exact attention score quartiles for the latest session.

    Returns exactly one row with the count, interpolated quartiles and maximum, which shows whether a high score
    is an outlier or scores are elevated across the market.
    """
    return market.score_quartiles(
        get_latest_scores(Run(spark, input_dir, scoring=scoring))
    )


def approx_score_percentiles(
    spark: SparkSession, input_dir: str, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Compute approximate score percentiles for each session to calibrate the level thresholds.

    Returns one row per session with a score. The count and maximum are exact; the percentiles have a relative
    rank error of at most 0.001.
    """
    return market.score_percentile_sketches(
        with_scores(Inputs(spark, input_dir)[QUOTES], scoring)
    )


def market_breadth(
    spark: SparkSession, input_dir: str, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Aggregate advancing and declining fund counts, turnover and returns by session.

    Returns one row per session, with the exact median return, turnover-weighted return and alert count.
    Use it to check whether a fund moved independently or with the market.
    """
    return market.compute_market_breadth(
        with_scores(Inputs(spark, input_dir)[QUOTES], scoring)
    )


def administrator_exposure(
    spark: SparkSession, input_dir: str, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Aggregate classes, net assets, turnover and alerts by administrator to measure concentration risk.

    Returns one row per administrator of the stored classes marked `is_present`, with null administrators as one
    group. Quotes are counted only if their ticker maps to a single class.
    """
    inputs = Inputs(spark, input_dir)
    return market.administrator_exposure(
        inputs[REGISTRY], with_scores(inputs[QUOTES], scoring)
    )


def trading_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find gaps in each ticker's trading history, where a multi-day return looks like a one-day move.

    Returns one row per ticker and gap. Only days on which at least one fund traded count, so holidays are not
    gaps. `resumed_on` is null for an ongoing gap.
    """
    return market.trading_gaps(Inputs(spark, input_dir)[QUOTES])


def score_setting_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest a grid of three window sizes and three weightings against the default score.

    Returns nine rows, each with the number of alerts that configuration would have raised over the full history
    and how many overlap with the default's. Use it to evaluate a configuration change before applying it.
    """
    return research.sweep_settings(Inputs(spark, input_dir)[QUOTES])


def robust_return_baseline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each fund's returns, excluding splits and other outliers.

    Uses iterative sigma clipping: returns more than three standard deviations from the mean are removed until no
    outliers remain. The result has one row per ticker with at least 20 returns.
    """
    return research.compute_robust_baselines(Inputs(spark, input_dir)[QUOTES])


def suspected_splits(
    spark: SparkSession, input_dir: str, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Detect price jumps that look like share splits and flag those that raised an alert.

    Prices are unadjusted, so a split looks like a crash. Returns one row per quote whose close is approximately the
    previous close multiplied or divided by an integer. Checks the stored quotes and any `extra_quotes` in `input_dir`.
    """
    return splits.find_suspected_splits(
        with_scores(_load_split_detection_quotes(Inputs(spark, input_dir)), scoring)
    )


def split_adjusted_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    scoring: Scoring = DEFAULT_SCORING,
) -> DataFrame:
    """Write a price history adjusted for suspected splits, and flag the alerts they caused or suppressed.

    Returns one row per quote that `suspected_splits` checks, rescaled to the share basis of its ticker's latest
    close and scored with and without the adjustment. A split triggers an alert that day and suppresses later ones
    by inflating the standard deviation. Overwrites the `adjusted_history` table; the stored quotes are unchanged.
    """
    run = Run(spark, input_dir, output_dir, run_time, scoring)
    adjusted_df = splits.build_adjusted_history(
        _load_split_detection_quotes(run.inputs), scoring
    )
    run.table(ADJUSTED_HISTORY).replace(run.stamped(adjusted_df, ADJUSTED_HISTORY))
    return run.rows(ADJUSTED_HISTORY)


def correlated_fund_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find funds with correlated returns over the last 60 sessions, whose alerts can be treated as one event.

    Returns one row per pair of tickers that traded throughout and have a correlation of at least 0.9. Candidate
    pairs are generated by hashing, so about 0.5% of borderline pairs are missed; the reported correlations are exact.
    """
    return research.find_correlated_tickers(Inputs(spark, input_dir)[QUOTES])


def fund_behaviour_clusters(
    spark: SparkSession, input_dir: str, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Cluster funds into up to five peer groups by liquidity, volatility, attention and trading frequency.

    Runs k-means on the four standardised features and returns one row per ticker with at least ten scores. The
    `cluster` IDs are arbitrary and may differ between runs.
    """
    quotes_df = Inputs(spark, input_dir)[QUOTES]
    return learning.cluster_peer_groups(
        learning.build_behaviour_features(with_scores(quotes_df, scoring), quotes_df)
    )


def next_attention_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    scoring: Scoring = DEFAULT_SCORING,
) -> DataFrame:
    """Train a model to predict whether a fund's next quote raises an alert, holding out the last 20 sessions.

    A logistic regression is fitted on the earlier sessions and saved to the run's output. Returns one row per
    held-out quote, with its actual label and predicted probability. Logs a comparison against the raw attention
    score and the base rate.
    """
    run = Run(spark, input_dir, output_dir, scoring=scoring)
    return train_next_alert_model(run, run.rows(QUOTES))


def _load_split_detection_quotes(inputs: Inputs) -> DataFrame:
    """Merge the stored quotes with any extra quotes, preferring the stored row for the same ticker and date."""
    stored_df = activity(inputs[QUOTES])
    return (
        upsert(inputs[EXTRA_QUOTES], stored_df, QUOTES.key)
        if inputs.has(EXTRA_QUOTES.name)
        else stored_df
    )
