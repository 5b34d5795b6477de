"""Alert generation, validation and outcome analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    inline,
    isnull,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from fundwatch.functions.numbers import change_pct
from fundwatch.functions.scoring import alert_message, alert_type, should_alert
from fundwatch.operators.gates import count_violations
from fundwatch.operators.order_statistics import aggregate_with_percentiles
from fundwatch.operators.selection import filter_without_pushdown
from fundwatch.plans.indicators import activity, ticker_window, with_scores
from fundwatch.plans.valuation import with_valuation
from fundwatch.schemas import ALERTS
from fundwatch.settings import DEFAULT_SCORING, Scoring
from fundwatch.sources.scratch import materialize

NO_SIGNAL = "NONE"


def classify_alerts(scored: DataFrame, scoring: Scoring = DEFAULT_SCORING) -> DataFrame:
    """Keep the scored rows whose level triggers an alert and add their `alert_type`."""
    return filter_without_pushdown(scored, should_alert()).withColumn(
        "alert_type", alert_type(scoring)
    )


def build_alerts(
    indicators: DataFrame, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Build alerts from indicator rows, each with a type and a message."""
    return (
        classify_alerts(indicators, scoring)
        .withColumn("message", alert_message())
        .selectExpr(*ALERTS.columns)
    )


def build_alerts_from_quotes(
    quotes: DataFrame,
    registry: DataFrame,
    fundamentals: DataFrame,
    scoring: Scoring = DEFAULT_SCORING,
) -> DataFrame:
    """Build alerts for the full quote history.

    Reports do not affect the score, so valuation is computed only for quotes that trigger an alert.
    """
    alerting_quotes = filter_without_pushdown(
        with_scores(activity(quotes), scoring), should_alert()
    )
    return build_alerts(
        with_valuation(alerting_quotes, registry, fundamentals), scoring
    )


def check_session(session_indicators: DataFrame) -> DataFrame:
    """Check that the trading session has indicators to generate alerts from."""
    return count_violations(
        session_indicators, no_indicators=(count("*") == 0).cast("bigint")
    )


def check_alerts(alerts: DataFrame) -> DataFrame:
    """Check that every alert has a score and one of the two highest levels."""
    return count_violations(
        alerts,
        alert_without_score=count_if(isnull("attention_score")),
        alert_below_top_levels=count_if(~should_alert()),
    )


def with_rerun_outcome(
    alerts: DataFrame, first_run: DataFrame, second_run: DataFrame
) -> DataFrame:
    """Add an `outcome` column showing whether the second run "inserted", "replaced" or "kept" each alert."""
    join_keys = list(ALERTS.key)
    outcome = (
        when(isnull("in_first"), "inserted")
        .when(isnull("in_second"), "kept")
        .otherwise("replaced")
    )
    return (
        alerts.join(
            first_run.select(*join_keys, lit(True).alias("in_first")), join_keys, "left"
        )
        .join(
            second_run.select(*join_keys, lit(True).alias("in_second")),
            join_keys,
            "left",
        )
        .select(*alerts.columns, outcome.alias("outcome"))
    )


def group_alert_episodes(scored: DataFrame) -> DataFrame:
    """Collapse each ticker's consecutive alerts into one row per episode, so each event is investigated once."""
    window = ticker_window()
    with_episodes = scored.withColumns(
        {
            # Gaps and islands: the running count of non-alert rows is constant within an episode and unique to it.
            "episode": count_if(~should_alert()).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "is_last": lead("trade_date").over(window).isNull(),
        }
    )
    return (
        with_episodes.filter(should_alert())
        .groupBy("ticker", "episode")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            count("*").alias("quotes"),
            F.max("attention_score").alias("peak_score"),
            min_by("trade_date", struct(-col("attention_score"), "trade_date")).alias(
                "peak_date"
            ),
            change_pct(
                max_by("close", "trade_date"), min_by("prev_close", "trade_date")
            ).alias("move_pct"),
            bool_or("is_last").alias("ongoing"),
        )
        .drop("episode")
    )


def summarise_alert_outcomes(
    scored: DataFrame,
    horizons: Sequence[int] = (1, 5, 20),
    scoring: Scoring = DEFAULT_SCORING,
) -> DataFrame:
    """Summarise forward returns and repeat alert rates by alert type and horizon.

    Horizons are measured in rows. Quotes without an alert are included as a baseline.
    """
    window = ticker_window()
    running_alert_count = count_if(should_alert()).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    outcomes = [
        struct(
            lit(horizon).alias("horizon"),
            change_pct(lead("close", horizon).over(window), "close").alias(
                "forward_return"
            ),
            (lead("alerts_so_far", horizon).over(window) > col("alerts_so_far")).alias(
                "repeated"
            ),
        )
        for horizon in horizons
    ]
    signal = when(should_alert(), alert_type(scoring)).otherwise(NO_SIGNAL)
    observations = materialize(
        scored.withColumn("alerts_so_far", running_alert_count)
        .withColumns({"signal": signal, "outcomes": array(*outcomes)})
        .dropna(subset="attention_score")
        .select("signal", inline("outcomes"))
        .dropna(subset="forward_return")
    )
    summary = aggregate_with_percentiles(
        observations.withColumn("abs_return", F.abs("forward_return")),
        ["signal", "horizon"],
        "abs_return",
        {"median_abs_return": 0.5},
        [
            count("*").alias("cases"),
            avg("forward_return").alias("mean_return"),
            avg(col("repeated").cast("int")).alias("repeat_share"),
        ],
    )
    return summary.select(
        "signal", "horizon", "cases", "mean_return", "median_abs_return", "repeat_share"
    )
