"""Backfill a backlog of quote files by simulating one run per arrival date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, desc

from fundwatch.functions.parsing import utc_date
from fundwatch.functions.scoring import should_alert
from fundwatch.jobs.indicators import update_indicators
from fundwatch.jobs.quotes import load_quotes, parse_listed_quotes, quote_arrivals
from fundwatch.jobs.run import Run, concurrently, step
from fundwatch.operators.gates import enforce
from fundwatch.operators.selection import first_per_key
from fundwatch.plans import alerts, quotes, replay, valuation
from fundwatch.schemas import (
    ALERT_RUNS,
    ALERTS,
    FUNDAMENTALS,
    QUOTE_FILES,
    QUOTES,
    REGISTRY,
    REPLAYED_FILES,
)
from fundwatch.sources.scratch import materialize


def replay_days(run: Run) -> None:
    """Generate daily alerts from unprocessed files, load those files, and update the indicators.

    Alerts are generated first, before the quotes table contains data from later days. The files are then recorded as
    replayed, so a retry after an interruption only finishes loading them. Reloading a file does not replay its day.
    """
    arrivals = quote_arrivals(run)
    if run.table(REPLAYED_FILES).exists or run.table(QUOTE_FILES).exists:
        processed_files_df = (
            run.rows(REPLAYED_FILES)
            .select("file_id")
            .union(run.rows(QUOTE_FILES).select("file_id"))
        )
        known_arrivals, arrivals = (
            arrivals.among(processed_files_df, join_type)
            for join_type in ("left_semi", "left_anti")
        )
        if known_arrivals.any_due:
            load_quotes(
                run, known_arrivals, parse_listed_quotes(run, known_arrivals.rows)
            )
    if arrivals.any_due and not arrivals.rows.isEmpty():
        listed = parse_listed_quotes(run, arrivals.rows)
        _raise_daily_alerts(run, arrivals.rows, listed)
        load_quotes(run, arrivals, listed)
    run.table(ALERTS).create()
    update_indicators(run)


@step("daily_alerts")
def _raise_daily_alerts(run: Run, lines: DataFrame, listed: DataFrame) -> None:
    file_dates_df = materialize(
        lines.groupBy("file_id").agg(utc_date(F.max("landed_at")).alias("day"))
    )
    valid_files_df = materialize(
        file_dates_df.join(quotes.find_invalid_files(listed), "file_id", "left_anti")
    )
    existing_quotes_df = run.rows(QUOTES)
    incoming_quotes_df = listed.join(valid_files_df, "file_id")
    calendar = sorted(
        replay.build_run_calendar(
            file_dates_df, existing_quotes_df, incoming_quotes_df
        ).collect()
    )
    scored_df = replay.scores_by_run(
        existing_quotes_df, incoming_quotes_df, calendar, run.scoring
    )
    scored_df = materialize(
        scored_df.select(
            "run",
            "close",
            *(name for name in ALERTS.columns if name in scored_df.columns)
        )
    )
    triggered_df = scored_df.filter(should_alert())

    def write_alerts() -> None:
        latest_df = first_per_key(triggered_df, ALERTS.key, [desc("run")])
        valued_df = valuation.with_valuation(
            latest_df, run.rows(REGISTRY), run.rows(FUNDAMENTALS)
        )
        alerts_df = materialize(alerts.build_alerts(valued_df, run.scoring))
        enforce("alert", alerts.check_alerts(alerts_df))
        run.table(ALERTS).upsert(run.stamped(alerts_df, ALERTS))

    def write_alert_runs() -> None:
        runs_table = run.table(ALERT_RUNS)
        runs_table.merge(
            runs_table.months_of(triggered_df),
            lambda existing_df: run.stamped(
                replay.merge_runs(existing_df, triggered_df), ALERT_RUNS
            ),
        )

    def report_daily_metrics() -> None:
        metrics = {
            "quotes": count("*"),
            "scored": count("attention_score"),
            "alerts": count_if(should_alert()),
        }
        counts_by_run = {
            run_key: values
            for run_key, *values in scored_df.groupBy("run")
            .agg(*metrics.values())
            .collect()
        }
        run.report(
            days=[
                entry.asDict()
                | dict(zip(metrics, counts_by_run.get(entry.run, (0, 0, 0))))
                for entry in calendar
            ]
        )

    concurrently(run.spark, write_alerts, write_alert_runs, report_daily_metrics)
    run.table(REPLAYED_FILES).append(run.stamped(file_dates_df, REPLAYED_FILES))
