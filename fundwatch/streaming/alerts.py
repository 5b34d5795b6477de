"""A streaming job that scores quotes and emits alerts as each trading session arrives."""

from pyspark.sql import DataFrame

from fundwatch.jobs.run import Run, concurrently, step
from fundwatch.plans import alerts, indicators
from fundwatch.schemas import ACTIVITY, QUOTE_KEY, SCORE, SIGNALS, TableSpec
from fundwatch.sources.scratch import materialize
from fundwatch.streaming.runner import StreamJob, append_once
from fundwatch.streaming.ticker_history import with_history

LIVE_ALERTS = TableSpec(
    "live_alerts",
    {**QUOTE_KEY, **SCORE, "alert_type": "string", **SIGNALS},
    key=tuple(QUOTE_KEY),
    source="fundwatch",
)
LATE_QUOTES = TableSpec("late_quotes", QUOTE_KEY | ACTIVITY, key=())


def carry_history(run: Run, quotes: DataFrame) -> DataFrame:
    """Add each ticker's earlier quotes to the micro-batch, limited to the lookback that scoring needs."""
    return with_history(quotes, run.scoring.history_rows)


@step("stream_attention_alerts")
def score_sessions(run: Run, timeline: DataFrame, batch_id: int) -> None:
    """Score a micro-batch's new quotes with the same logic as the batch jobs, and append the resulting alerts.

    Late-arriving quotes are written to a separate table and counted in the log.
    """
    # Computing the batch updates the streaming state, so it must run once even if the batch was already written.
    timeline = materialize(timeline)
    on_time_df = timeline.filter("arrival IN ('held', 'new')")
    scored_df = indicators.with_scores(on_time_df, run.scoring).filter(
        "arrival = 'new'"
    )
    concurrently(
        run.spark,
        lambda: append_once(
            run, LIVE_ALERTS, alerts.classify_alerts(scored_df, run.scoring), batch_id
        ),
        lambda: append_once(
            run, LATE_QUOTES, timeline.filter("arrival = 'late'"), batch_id
        ),
        lambda: run.report(
            quotes=dict(timeline.groupBy("arrival").sum("copies").collect())
        ),
    )


ATTENTION_ALERTS = StreamJob(
    "attention_alerts", QUOTE_KEY | ACTIVITY, score_sessions, stateful=carry_history
)
