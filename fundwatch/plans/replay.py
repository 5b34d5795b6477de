"""Point-in-time replay of any number of daily runs in a single pass.

Incoming quotes have a `file_id` that sets their precedence and the `day` on which they became available. The run
calendar maps each `run` day to the latest `session` known on that day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    dense_rank,
    desc,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    reverse,
    sequence,
    when,
)

from fundwatch.operators.profiling import union_by_name
from fundwatch.operators.selection import first_per_key, global_max
from fundwatch.plans import indicators
from fundwatch.schemas import ACTIVITY, QUOTE_KEY, SCORE
from fundwatch.settings import DEFAULT_SCORING, Scoring


def build_run_calendar(
    files: DataFrame, stored: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return (run, session) for each `day` in `files`, including days on which every file failed."""
    latest = (
        union_by_name([files.select("day"), incoming])
        .groupBy("day")
        .agg(F.max("trade_date").alias("latest"))
    )
    session = greatest(
        F.max("latest").over(Window.orderBy("day")), global_max(stored, "trade_date")
    )
    return latest.select(col("day").alias("run"), session.alias("session"))


def scores_by_run(
    stored: DataFrame,
    incoming: DataFrame,
    calendar: Sequence[tuple[date, date]],
    scoring: Scoring = DEFAULT_SCORING,
) -> DataFrame:
    """Score the session of each `run` using the quote versions available on its day.

    Each ticker's final history is scored once. A score is reused by every run that already had the final version of
    all quotes in its lookback window. Quote versions are replicated only for runs that scored a ticker while one of
    those quotes was missing or not yet corrected. Cost thus scales with the quote count, plus one window per such run.
    """
    days, sessions = (
        lit([entry[i] for entry in calendar]).cast("array<date>") for i in (0, 1)
    )
    required_rows = scoring.history_rows + 1
    run_count = lit(len(calendar))
    columns = [*QUOTE_KEY, *ACTIVITY, "file_id"]
    versions = indicators.get_latest_quotes(
        stored.select(*columns), required_rows
    ).withColumn("known_from", lit(0))
    versions = versions.union(
        incoming.select(*columns, (array_position(days, col("day")) - 1).cast("int"))
    )
    versions = first_per_key(
        versions, [*QUOTE_KEY, "known_from"], [desc("file_id")]
    ).repartition("ticker")

    by_precedence = Window.partitionBy(*QUOTE_KEY).orderBy(
        desc("file_id"), desc("known_from")
    )
    corrected_from = F.min("known_from").over(
        by_precedence.rowsBetween(Window.unboundedPreceding, -1)
    )
    versions = versions.withColumns(
        {
            "corrected_from": coalesce(corrected_from, run_count),
            "first_known": F.min("known_from").over(Window.partitionBy(*QUOTE_KEY)),
            "place": dense_rank().over(indicators.ticker_window()),
        }
    )
    by_position = Window.partitionBy("ticker").orderBy("place")
    lookahead = by_position.rangeBetween(1, required_rows)
    evicted_from = when(
        F.max("place").over(lookahead) == col("place") + required_rows,
        F.max("first_known").over(lookahead),
    )
    is_final = col("corrected_from") == run_count
    lookback = by_position.rangeBetween(-scoring.history_rows, 0)
    settled_from = when(
        is_final, F.max(when(is_final, col("known_from"))).over(lookback)
    ).otherwise(run_count)
    # Session dates are non-decreasing, so runs that share a session are contiguous.
    first_pos, reverse_pos = (
        array_position(dates, col("trade_date")).cast("int")
        for dates in (sessions, reverse(sessions))
    )
    versions = versions.withColumns(
        {
            "last_run": least("corrected_from", evicted_from) - 1,
            "settled_from": settled_from,
            "scored_from": greatest("known_from", first_pos - 1),
            "scored_to": when(
                reverse_pos > 0,
                least(col("corrected_from") - 1, run_count - reverse_pos),
            ).otherwise(-1),
        }
    )
    settled_runs = _run_sequence(
        greatest("scored_from", "settled_from"), col("scored_to")
    )
    final_scores = indicators.with_scores(
        versions.filter(is_final).select(*columns[:-1], settled_runs.alias("run")),
        scoring,
    )

    provisional_runs = _run_sequence(
        col("scored_from"), least("scored_to", col("settled_from") - 1)
    )
    versions = versions.withColumn(
        "too_early",
        flatten(collect_list(provisional_runs).over(Window.partitionBy("ticker"))),
    )
    versions_by_run = versions.withColumn("run", explode("too_early")).filter(
        "run BETWEEN known_from AND last_run"
    )
    provisional_scores = indicators.score_latest_quotes(
        versions_by_run.select(*columns[:-1], "run"), "run", scoring
    )
    return (
        final_scores.withColumn("run", explode("run"))
        .unionByName(provisional_scores)
        .withColumn("run", get(days, col("run")))
    )


def merge_runs(existing_runs: DataFrame, new_alerts: DataFrame) -> DataFrame:
    """Return the first and last `run` that raised each alert, across existing runs and new alerts."""
    combined = union_by_name(
        [
            existing_runs,
            new_alerts.select(
                *QUOTE_KEY, col("run").alias("first_run"), col("run").alias("last_run")
            ),
        ]
    )
    return combined.groupBy(*QUOTE_KEY).agg(
        F.min("first_run").alias("first_run"), F.max("last_run").alias("last_run")
    )


def with_final_outcome(
    alerts: DataFrame, runs: DataFrame, final_indicators: DataFrame, scoring: Scoring
) -> DataFrame:
    """Add each alert's first and last run, its final score, and whether that score still meets the alert threshold."""
    scores = final_indicators.select(
        *QUOTE_KEY, col("attention_score").alias("final_score")
    )
    confirmed = coalesce(col("final_score") >= scoring.high_from, lit(False)).alias(
        "confirmed"
    )
    return (
        alerts.join(runs, list(QUOTE_KEY), "left")
        .join(scores, list(QUOTE_KEY), "left")
        .select(
            *QUOTE_KEY,
            "first_run",
            "last_run",
            *SCORE,
            "alert_type",
            "message",
            "final_score",
            confirmed
        )
    )


def _run_sequence(first: Column, last: Column) -> Column:
    """Return the run indices from `first` to `last` inclusive, or null if the range is empty."""
    return when(first <= last, sequence(first, last))
