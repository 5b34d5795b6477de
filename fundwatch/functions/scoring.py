"""Column expressions for liquidity scores, attention scores and alerts on the indicators table."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, lit, log1p, when

from fundwatch import vocabulary
from fundwatch.functions.numbers import at_least, format_fixed, round_half_up
from fundwatch.settings import Scoring, Weights

COMPONENTS = (
    "move_component",
    "turnover_component",
    "trades_component",
    "liquidity_component",
)
# Template for the one-line alert message shown on the dashboard.
ALERT_MESSAGE = "%s - %s | Score: %s | Nivel: %s | Variacao: %s%% | Z-score: %s | Volume: %sx | Negocios: %sx | P/VP: %s"


def log_scale(column_name: str, cap: float) -> Column:
    """Log-scale a column to [0, 1], returning 0 at or below zero and 1 at or above `cap`. Nulls are preserved."""
    value = col(column_name)
    return (
        when(value <= 0, 0.0)
        .when(value >= cap, 1.0)
        .otherwise(log1p(value) / math.log1p(cap))
    )


def liquidity_score(scoring: Scoring) -> Column:
    """Score a fund's liquidity from 0 to 100 based on its average turnover and trade count."""
    turnover_points = (
        log_scale("avg_turnover", scoring.liquid_turnover)
        * scoring.liquid_turnover_points
    )
    trades_points = (
        log_scale("avg_trades", scoring.liquid_trades) * scoring.liquid_trades_points
    )
    return round_half_up(turnover_points + trades_points, 4)


def score_components(scoring: Scoring) -> dict[str, Column]:
    """Return the four attention score components, each in [0, 1]. Only the price move component is nullable."""
    scaled_zscore = F.abs("return_zscore") / scoring.zscore_cap
    zero = lit(0.0)
    return {
        "move_component": when(scaled_zscore > 1, 1.0).otherwise(scaled_zscore),
        "turnover_component": coalesce(
            log_scale("rel_turnover", scoring.activity_cap), zero
        ),
        "trades_component": coalesce(
            log_scale("rel_trades", scoring.activity_cap), zero
        ),
        "liquidity_component": coalesce(col("liquidity_score") / 100, zero),
    }


def attention_score(weights: Weights) -> Column:
    """Return the weighted sum of the components. The score is null, not 0, when the price move component is null."""
    return round_half_up(
        col("move_component") * weights.move
        + col("turnover_component") * weights.turnover
        + col("trades_component") * weights.trades
        + col("liquidity_component") * weights.liquidity,
        4,
    )


def attention_level(scoring: Scoring) -> Column:
    """Bucket the attention score into a level, or return null if the score is null."""
    score = col("attention_score")
    return (
        when(score >= scoring.very_high_from, vocabulary.VERY_HIGH)
        .when(score >= scoring.high_from, vocabulary.HIGH)
        .when(score >= scoring.moderate_from, vocabulary.MODERATE)
        .when(score.isNotNull(), vocabulary.LOW)
    )


def should_alert() -> Column:
    """Check whether the attention level triggers an alert. Never returns null."""
    return coalesce(col("attention_level").isin(*vocabulary.ALERT_LEVELS), lit(False))


def alert_type(scoring: Scoring) -> Column:
    """Classify an alert by the first matching rule. A null signal never satisfies a rule."""
    has_abnormal_move = at_least(F.abs("return_zscore"), scoring.abnormal_zscore)
    has_elevated_turnover = at_least("rel_turnover", scoring.raised_activity)
    has_elevated_trades = at_least("rel_trades", scoring.raised_activity)
    return (
        when(
            has_abnormal_move & has_elevated_turnover & has_elevated_trades,
            vocabulary.MULTIPLE_SIGNALS,
        )
        .when(has_abnormal_move, vocabulary.ABNORMAL_MOVE)
        .when(
            at_least("rel_turnover", scoring.abnormal_activity) & has_elevated_trades,
            vocabulary.ABNORMAL_TURNOVER,
        )
        .when(
            at_least("rel_trades", scoring.abnormal_activity),
            vocabulary.ABNORMAL_TRADING,
        )
        .otherwise(vocabulary.RAISED_ATTENTION)
    )


def alert_message() -> Column:
    """Format the human-readable alert message."""
    return format_string(
        ALERT_MESSAGE,
        "ticker",
        "alert_type",
        format_fixed("attention_score", 2),
        "attention_level",
        *[
            format_fixed(signal, 2)
            for signal in ("return_pct", "return_zscore", "rel_turnover", "rel_trades")
        ],
        format_fixed("price_to_book", 4),
    )
