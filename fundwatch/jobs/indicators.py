"""Steps that write indicators, either as a full rebuild or incrementally from upstream table changes."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    greatest,
    lit,
    trunc,
)

from fundwatch.jobs import ticker_state
from fundwatch.jobs.run import Run, concurrently, step
from fundwatch.jobs.summaries import monthly_summaries
from fundwatch.operators.gates import enforce_counts
from fundwatch.operators.merge import upsert
from fundwatch.operators.metrics import WriteMetrics
from fundwatch.operators.profiling import union_by_name
from fundwatch.operators.selection import filter_latest_date
from fundwatch.plans import indicators, valuation
from fundwatch.schemas import (
    CORRECTED_FIELDS,
    FUNDAMENTALS,
    INDICATORS,
    MARKET_SCORES,
    QUOTE_KEY,
    QUOTES,
    REGISTRY,
    REPORT_KEY,
    VALUING_FIGURES,
    TableSpec,
)
from fundwatch.sources import journal
from fundwatch.sources.scratch import (
    materialize,
    materialize_lookup_keys,
    materialize_with_metrics,
)
from fundwatch.sources.tables import create_empty_df, to_month_period

_SOURCES = (QUOTES, REGISTRY, FUNDAMENTALS)
# Changes below this row count or table fraction are always merged. These thresholds affect cost, never results.
_MANY_ROWS, _LARGE_SHARE = 20_000, 0.02


def compute_all_indicators(run: Run) -> DataFrame:
    """Compute the full indicator history from the current state of the run's tables."""
    return indicators.build(
        run.rows(QUOTES), run.rows(REGISTRY), run.rows(FUNDAMENTALS), run.scoring
    )


def get_current_indicators(run: Run) -> DataFrame:
    """Read the full indicator history, or compute it if the table does not exist."""
    table = run.written(INDICATORS)
    return table.read() if table else compute_all_indicators(run)


def get_latest_indicators(run: Run) -> DataFrame:
    """Read the latest session's indicators, or compute them if the table does not exist."""
    table = run.written(INDICATORS)
    if table:
        return filter_latest_date(table.read_latest_period(), "trade_date")
    return valuation.with_valuation(
        get_latest_scores(run), run.rows(REGISTRY), run.rows(FUNDAMENTALS)
    )


def get_latest_scores(run: Run) -> DataFrame:
    """Like `get_latest_indicators`, but skip computing valuations to avoid reading the registry and reports."""
    if run.written(INDICATORS):
        return get_latest_indicators(run)
    quotes = run.rows(QUOTES) if run.written(QUOTES) else run.inputs[QUOTES]
    return indicators.score_session(quotes, scoring=run.scoring)


def compute_session_indicators(
    run: Run, quotes: DataFrame, session_date: datetime.date | None = None
) -> DataFrame:
    """Compute one session's indicators directly from quotes, for use when the indicators table is unavailable."""
    scored_df = indicators.score_session(quotes, session_date, run.scoring)
    return materialize(
        valuation.with_valuation(scored_df, run.rows(REGISTRY), run.rows(FUNDAMENTALS))
    )


@step("indicator_build")
def build_indicators(run: Run) -> None:
    """Rebuild the full indicator history and publish it only if it passes the quality gate."""
    _replace_indicators(run, compute_all_indicators(run), _get_dependencies(run))


@step("indicator_build")
def update_indicators(run: Run) -> None:
    """Update the indicators incrementally to match `build_indicators`, rewriting only months with changed rows.

    The table records the quotes, registry and fundamentals versions it was computed from. The update joins the keys
    journaled since those versions, so it also catches up after an interruption. It falls back to a full rebuild if
    the journal is missing a change, the scoring config differs, or many rows across the history are affected.
    """
    for spec in _SOURCES:
        run.table(spec).create()
    previous_deps = run.table(INDICATORS).marks.get("basis", {})
    current_deps = _get_dependencies(run)
    if previous_deps == current_deps:
        run.report(rows_written=0)
        return
    affected_df, unprocessed_df = _get_affected_rows(run, previous_deps, current_deps)
    if affected_df is None:
        concurrently(
            run.spark,
            lambda: _replace_indicators(run, compute_all_indicators(run), current_deps),
            lambda: ticker_state.recent_quotes(run).advance(unprocessed_df),
            lambda: ticker_state.recent_reports(run).advance(None),
        )
    else:
        _upsert_indicators(run, affected_df, current_deps)
        ticker_state.recent_quotes(run).advance(unprocessed_df)


@step("valuation_refresh")
def refresh_valuation(run: Run) -> DataFrame:
    """Recompute only the valuation columns of the stored indicators and return the rows whose report changed."""
    previous_df = run.rows(INDICATORS)
    deps = run.table(INDICATORS).marks.get("basis", {}) | _get_table_versions(
        run, REGISTRY, FUNDAMENTALS
    )
    _replace_indicators(
        run,
        valuation.with_valuation(
            previous_df, run.rows(REGISTRY), run.rows(FUNDAMENTALS)
        ),
        deps,
    )
    return valuation.find_valuation_changes(previous_df, run.rows(INDICATORS))


@step("market_score_build")
def build_market_scores(run: Run, quotes: DataFrame) -> None:
    """Write market metrics and scores for all quotes as the baseline for incremental updates."""
    scored_df = indicators.with_scores(indicators.activity(quotes), run.scoring)
    run.table(MARKET_SCORES).replace(run.stamped(scored_df, MARKET_SCORES))


@step("market_score_update")
def update_market_scores(run: Run, incoming: DataFrame) -> DataFrame:
    """Upsert only the scores that the incoming quotes can affect, and return those rows.

    The update is idempotent because the table stores the quotes it was computed from.
    """
    table = run.table(MARKET_SCORES)
    affected_df = materialize(
        indicators.rescore_changes(table.read(), incoming, run.scoring)
    )
    table.upsert(run.stamped(affected_df, MARKET_SCORES))
    return affected_df


def _get_dependencies(run: Run) -> dict:
    """Return the source table versions and scoring config that the indicators depend on."""
    return _get_table_versions(run, *_SOURCES) | {"scoring": repr(run.scoring)}


def _get_table_versions(run: Run, *specs: TableSpec) -> dict[str, int]:
    return {spec.name: run.table(spec).version for spec in specs}


def _get_affected_rows(
    run: Run, previous_deps: dict, current_deps: dict
) -> tuple[DataFrame | None, DataFrame | None]:
    """Return the indicator rows changed since `previous_deps` and the quotes not yet applied to the ticker state.

    Either value is None if the corresponding table needs a full rebuild.
    """
    state = ticker_state.recent_quotes(run)
    if (
        previous_deps.get("scoring") != current_deps["scoring"]
        or state.version is None
        or state.version > previous_deps[QUOTES.name]
    ):
        return None, None
    remapped_df = journal.read_changes_since(
        run.table(REGISTRY), previous_deps[REGISTRY.name], {"ticker": "string"}
    )
    changed_reports_df = journal.read_changes_since(
        run.table(FUNDAMENTALS),
        previous_deps[FUNDAMENTALS.name],
        REPORT_KEY | CORRECTED_FIELDS,
    )
    if (
        remapped_df is None
        or changed_reports_df is None
        or (unprocessed_df := state.unseen()) is None
    ):
        return None, None
    candidates_df = _find_revaluation_candidates(
        run,
        remapped_df,
        changed_reports_df.filter(indicators.is_inserted_or_corrected(VALUING_FIGURES)),
    )
    if _should_rebuild(
        run,
        unprocessed_df.select("trade_date").union(candidates_df.select("trade_date")),
    ):
        return None, unprocessed_df
    rescored_df, _ = concurrently(
        run.spark,
        lambda: materialize(ticker_state.rescore(run, unprocessed_df)),
        lambda: ticker_state.recent_reports(run).catch_up(),
    )
    combined_df = union_by_name(
        [
            rescored_df.withColumn("is_rescored", lit(True)),
            candidates_df.join(rescored_df, [*QUOTE_KEY], "left_anti"),
        ]
    )
    combined_df = materialize(combined_df)
    revalued_df = valuation.refresh_valuations(
        combined_df, run.rows(REGISTRY), ticker_state.reports_for(run, combined_df)
    )
    return revalued_df.filter("differs OR is_rescored"), unprocessed_df


def _should_rebuild(run: Run, affected_df: DataFrame) -> bool:
    """Return whether the affected rows reach both size thresholds and their months contain most of the table.

    A merge would shuffle and rewrite the wide rows in those months, while a rebuild shuffles only narrow quote rows.
    """
    affected_by_month = dict(
        affected_df.groupBy(trunc("trade_date", "month")).count().collect()
    )
    if (affected_count := sum(affected_by_month.values())) < _MANY_ROWS:
        return False
    total_by_month = dict(
        monthly_summaries(run, QUOTES).select("month", "row_count").collect()
    )
    total_count = sum(total_by_month.values())
    rewrite_count = sum(total_by_month.get(month, 0) for month in affected_by_month)
    return (
        affected_count >= _LARGE_SHARE * total_count and 2 * rewrite_count > total_count
    )


def _find_revaluation_candidates(
    run: Run, remapped_df: DataFrame, changed_reports_df: DataFrame
) -> DataFrame:
    """Return stored indicator rows whose valuation may be stale after a class or report change, pruning older files."""
    stale_df = valuation.find_stale_tickers(
        remapped_df, run.rows(REGISTRY), changed_reports_df
    )
    stale_df = stale_df.join(ticker_state.first_dates(run, stale_df), "ticker")
    since = col("since")
    stale_df, date_bounds = materialize_with_metrics(
        stale_df.select("ticker", greatest(since, "first_date").alias("since")),
        is_unbounded=count_if(since.isNull()) > 0,
        earliest=F.min(since),
    )
    if not any(date_bounds.values()):
        return create_empty_df(run.spark, INDICATORS.columns)
    table = run.table(INDICATORS)
    existing_df = (
        table.read()
        if date_bounds["is_unbounded"]
        else table.read_from(date_bounds["earliest"])
    )
    return existing_df.join(materialize_lookup_keys(stale_df), "ticker").filter(
        since.isNull() | (col("trade_date") >= since)
    )


def _upsert_indicators(run: Run, updates_df: DataFrame, deps: dict) -> None:
    table = run.table(INDICATORS)
    validator = _IndicatorValidator(run)
    months_agg = collect_set(to_month_period("trade_date"))
    changed_df, metrics = materialize_with_metrics(
        updates_df, months=months_agg, **indicators.write_metric_aggregates()
    )
    months = sorted(metrics.pop("months"))
    journal.write_changed_keys(table, changed_df.select(*QUOTE_KEY))
    table.merge(
        months,
        lambda existing_df: validator.watch(
            upsert(existing_df, run.stamped(changed_df, INDICATORS), INDICATORS.key)
        ),
        audit=lambda _: validator.enforce(months),
        progress=journal.build_next_marks(table) | {"basis": deps},
    )
    run.report(**metrics)


def _replace_indicators(run: Run, indicators_df: DataFrame, deps: dict) -> None:
    validator = _IndicatorValidator(run)
    metrics = WriteMetrics(**indicators.write_metric_aggregates())
    observed_df = validator.watch(metrics.watch(run.stamped(indicators_df, INDICATORS)))
    latest_period = run.table(QUOTES).periods[-1:]
    run.table(INDICATORS).replace(
        observed_df,
        lambda _: validator.enforce(),
        {"basis": deps},
        by_month=latest_period,
    )
    run.report(**metrics.result())


class _IndicatorValidator(WriteMetrics):
    """Quality gate for indicators that counts violations during the write."""

    def __init__(self, run: Run):
        super().__init__(rows=count("*"), **indicators.violation_aggregates())
        self._quotes = run.table(QUOTES)

    def enforce(self, months: Sequence[int] | None = None) -> None:
        """Raise `GateError` if the written rows (the full table, or only `months`) fail validation."""
        violations = self.result()
        quotes = (
            self._quotes.read() if months is None else self._quotes.read_months(months)
        )
        row_count_diff = violations.pop("rows") - quotes.count()
        enforce_counts(
            "indicator",
            {"row_count_differs_from_quotes": abs(row_count_diff), **violations},
        )
