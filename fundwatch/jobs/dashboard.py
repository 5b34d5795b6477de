"""Steps that write the tables for the dashboard's market and fund pages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, inline, sort_array, struct

from fundwatch.jobs.alerts import session_alerts
from fundwatch.jobs.indicators import get_current_indicators, get_latest_indicators
from fundwatch.jobs.run import Run, concurrently, step
from fundwatch.plans import dashboard, market
from fundwatch.schemas import ALERTS, FUND_PROFILE, QUOTES, REGISTRY
from fundwatch.sources.inputs import Inputs
from fundwatch.sources.scratch import materialize


@step("market_radar")
def publish_market_page(run: Run) -> DataFrame:
    """Write the latest session's headline metrics, top funds and alert reasons, and return the headline metrics."""
    session_df = materialize(get_latest_indicators(run))
    return _publish(
        run, _build_market_page(session_df, session_alerts(run, session_df))
    )["market_radar"]


@step("session_report")
def publish_reports(run: Run) -> DataFrame:
    """Write the market page and all other reports from the stored tables, and return per-session metrics."""
    history_df = get_current_indicators(run)
    session_df = materialize(get_latest_indicators(run))
    alerts_df = session_alerts(run, session_df)
    reports = _build_market_page(session_df, alerts_df) | {
        "top_alerts": dashboard.top_alerts(alerts_df),
        "level_distribution": market.level_distribution(history_df),
        "score_quartiles": market.score_quartiles(session_df),
        "session_report": dashboard.session_figures(
            run.rows(QUOTES), history_df, run.rows(ALERTS), run.scoring.high_from
        ),
    }
    return _publish(run, reports)["session_report"]


@step("fund_profile")
def publish_fund_page(run: Run, indicators: DataFrame) -> None:
    """Write every ticker's history, bucketed so that a single-ticker lookup reads only one file."""
    histories_df = dashboard.fund_histories(indicators, run.rows(REGISTRY))
    run.table(FUND_PROFILE).replace(run.stamped(histories_df, FUND_PROFILE))


def fund_lookup(spark: SparkSession, input_dir: str, ticker: str) -> DataFrame:
    """Return one ticker's history, sorted by date, from the output directory of the `fund_profile` step."""
    history_df = Inputs(spark, input_dir)[FUND_PROFILE].filter(col("ticker") == ticker)
    # Sort within the bucket to avoid a shuffle. The collected array holds at most one row per session.
    sorted_rows = sort_array(collect_list(struct(*list(FUND_PROFILE.columns)[1:])))
    return (
        history_df.groupBy("ticker")
        .agg(sorted_rows.alias("rows"))
        .select("ticker", inline("rows"))
        .coalesce(1)
    )


def _build_market_page(
    session_df: DataFrame, alerts_df: DataFrame
) -> dict[str, DataFrame]:
    return {
        "market_radar": dashboard.headline(session_df, alerts_df),
        "top_attention": dashboard.top_attention(session_df),
        "alerts_by_type": dashboard.alerts_by_type(alerts_df),
    }


def _publish(run: Run, reports: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return dict(
        zip(
            reports,
            concurrently(
                run.spark,
                *(partial(run.publish, *report) for report in reports.items())
            ),
        )
    )
