"""Analyses for tuning and interpreting the score: parameter sweeps, robust baselines and correlated funds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from fundwatch.functions.clipping import sigma_clip
from fundwatch.functions.scoring import attention_score, score_components
from fundwatch.operators.correlation import find_correlated_pairs
from fundwatch.operators.selection import alias_columns
from fundwatch.plans.indicators import (
    activity,
    relative_metrics,
    trailing_averages,
    with_returns,
)
from fundwatch.plans.market import build_trading_calendar
from fundwatch.settings import DEFAULT_SCORING, Scoring, Weights

WEIGHTINGS = {
    "default": Weights(),
    "price": Weights(70, 15, 10, 5),
    "activity": Weights(25, 35, 30, 10),
}


def sweep_settings(
    quotes: DataFrame,
    window_lengths: Sequence[int] = (10, 20, 60),
    weightings: Mapping[str, Weights] = WEIGHTINGS,
    baseline: Scoring = DEFAULT_SCORING,
) -> DataFrame:
    """Score all quotes under each window length and weighting, and compare the alerts with the baseline's.

    The baseline must be in the parameter grid. All combinations are computed in one pass over the sorted quotes.
    """
    averages = {
        f"averages_{length}": struct(*alias_columns(trailing_averages(length)))
        for length in window_lengths
    }
    scored, score_columns = with_returns(activity(quotes)).withColumns(averages), {}
    for length in window_lengths:
        scores = {
            f"score_{length}_{name}": attention_score(weights)
            for name, weights in weightings.items()
        }
        score_columns |= {
            (length, name): col(column) for name, column in zip(weightings, scores)
        }
        scored = (
            scored.select("*", f"averages_{length}.*")
            .withColumns(relative_metrics(baseline))
            .withColumns(score_components(baseline))
            .select(*scored.columns, *alias_columns(scores))
        )
    baseline_name = next(
        name for name, weights in weightings.items() if weights == baseline.weights
    )
    is_baseline_alert = (
        score_columns[baseline.window_rows, baseline_name] >= baseline.high_from
    )
    summaries = [
        struct(
            lit(length).alias("window_rows"),
            lit(name).alias("weights"),
            count(score).alias("scored"),
            avg(score).alias("mean_score"),
            count_if(score >= baseline.high_from).alias("alerts"),
            count_if(score >= baseline.very_high_from).alias("very_high_alerts"),
            count_if((score >= baseline.high_from) & is_baseline_alert).alias(
                "shared_alerts"
            ),
        )
        for (length, name), score in score_columns.items()
    ]
    return scored.agg(array(*summaries).alias("settings")).select(inline("settings"))


def compute_robust_baselines(
    quotes: DataFrame, sigmas: float = 3, min_returns: int = 20
) -> DataFrame:
    """Compute each ticker's mean return and standard deviation, sigma-clipped to exclude splits and abnormal moves.

    Each ticker's returns are collected into one array, which holds at most one double per session.
    """
    return (
        with_returns(quotes)
        .dropna(subset="return_pct")
        .groupBy("ticker")
        .agg(count("*").alias("returns"), _returns_in_date_order().alias("values"))
        .filter(col("returns") >= min_returns)
        .withColumn("clipped", sigma_clip(col("values"), sigmas))
        .selectExpr(
            "ticker",
            "returns",
            "returns - clipped.kept AS outliers",
            "clipped.rounds",
            "clipped.mean AS mean_return",
            "clipped.stddev AS stddev_return",
        )
    )


def find_correlated_tickers(
    quotes: DataFrame, lookback_sessions: int = 60, threshold: float = 0.9
) -> DataFrame:
    """Find pairs of tickers with highly correlated returns, among those that traded in every lookback session."""
    recent_sessions = (
        build_trading_calendar(quotes)
        .filter(col("age") < lookback_sessions)
        .select("trade_date")
    )
    series = (
        with_returns(quotes)
        .dropna(subset="return_pct")
        .join(broadcast(recent_sessions), "trade_date")
        .groupBy(col("ticker").alias("id"))
        .agg(_returns_in_date_order().alias("values"))
        .filter(
            (size("values") == lookback_sessions)
            & (array_min("values") < array_max("values"))
        )
    )
    return find_correlated_pairs(series, lookback_sessions, threshold).toDF(
        "ticker_a", "ticker_b", "correlation"
    )


def _returns_in_date_order() -> Column:
    return sort_array(collect_list(struct("trade_date", "return_pct")))["return_pct"]
