"""Queries for the dashboard's market page and fund page.

Given a previous run's output directory, these reports read the persisted indicators and alerts, so they include alerts
retained after a correction. Given a plain input directory, they compute scores from the stored quotes.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fundwatch.jobs.alerts import session_alerts
from fundwatch.jobs.dashboard import (
    publish_fund_page,
    publish_market_page,
    publish_reports,
)
from fundwatch.jobs.indicators import (
    get_current_indicators,
    get_latest_indicators,
    get_latest_scores,
)
from fundwatch.jobs.replay import replay_days
from fundwatch.jobs.run import Run
from fundwatch.plans import alerts, dashboard
from fundwatch.schemas import FUND_PROFILE, INDICATORS, QUOTE_LINES
from fundwatch.settings import DEFAULT_SCORING, Scoring


def market_radar(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    scoring: Scoring = DEFAULT_SCORING,
) -> DataFrame:
    """Write the market page's three tables for the latest session, and return its summary metrics.

    The summary is exactly one row with the fund count, top score and alert counts (zero if there are no alerts).
    The top funds and alert reasons are derived from the same rows, so the tables are mutually consistent.
    """
    return publish_market_page(Run(spark, input_dir, output_dir, run_time, scoring))


def session_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    scoring: Scoring = DEFAULT_SCORING,
) -> DataFrame:
    """Write all dashboard reports from the persisted tables, and return each session's validation metrics.

    Returns one row per session summarizing its quotes, indicators, scores and alerts. An alert is outdated if the
    corrected quotes no longer trigger it, and missed if they trigger one that no run raised. Scores are not recomputed
    and the source tables are not modified. If no indicators exist yet, `daily_replay` builds the tables first.
    """
    run = Run(spark, input_dir, output_dir, run_time, scoring)
    if not run.written(INDICATORS) and run.inputs.has(QUOTE_LINES.name):
        replay_days(run)
    return publish_reports(run)


def fund_profile(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    scoring: Scoring = DEFAULT_SCORING,
) -> DataFrame:
    """Write every ticker's history to the fund page table read by `fund_lookup`, and return it.

    Returns one row per quote with the class name. `recency` is 1 on each ticker's latest row, so a fund that
    did not trade in the latest session still has current metrics.
    """
    run = Run(spark, input_dir, output_dir, run_time, scoring)
    publish_fund_page(run, get_current_indicators(run))
    return run.rows(FUND_PROFILE)


def top_attention(
    spark: SparkSession, input_dir: str, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Return the 20 funds with the highest attention scores in the latest session.

    Funds are included whether or not they raised an alert. They are ranked by unrounded score, then by ticker;
    values are rounded for display only after ranking.
    """
    return dashboard.top_attention(
        get_latest_indicators(Run(spark, input_dir, scoring=scoring))
    )


def top_alerts(
    spark: SparkSession, input_dir: str, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Return the latest session's 20 highest-scoring alerts, with their signals and messages.

    Alerts are ranked by unrounded score, then by ticker. Values are rounded as in the message. No tables are modified.
    """
    run = Run(spark, input_dir, scoring=scoring)
    return dashboard.top_alerts(session_alerts(run, get_latest_indicators(run)))


def alerts_by_type(
    spark: SparkSession, input_dir: str, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Count the latest session's alerts by type and level.

    Returns one row per alert type present, most frequent first, to distinguish days driven by price moves from
    days of heavy trading. A session without alerts returns no rows.
    """
    run = Run(spark, input_dir, scoring=scoring)
    latest_scores = get_latest_scores(run)
    latest_alerts = (
        session_alerts(run, latest_scores)
        if run.written(INDICATORS)
        else alerts.classify_alerts(latest_scores, scoring)
    )
    return dashboard.alerts_by_type(latest_alerts)
