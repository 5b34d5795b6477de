"""Trailing market metrics and the attention score for each quote.

Quotes are keyed by ticker and date, so a ticker's window partition is bounded by the number of trading days:
about 25,000 rows per century. The table grows with the number of tickers, which are distributed across tasks.
All windows in this module and the as-of join share one shuffle and one sort.
"""

import datetime
import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    asc_nulls_first,
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    date_sub,
    desc,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from fundwatch.functions import scoring as formulas
from fundwatch.functions.numbers import to_cents, cents_change_pct, safe_divide
from fundwatch.operators.gates import count_violations
from fundwatch.operators.profiling import union_by_name, table_summary
from fundwatch.operators.selection import first_per_key, global_max, top_k_per_key
from fundwatch.plans.valuation import with_valuation
from fundwatch.schemas import ACTIVITY, INDICATORS, MARKET_SCORES, QUOTE_KEY, VALUATION
from fundwatch.settings import DEFAULT_SCORING, Scoring
from fundwatch.sources.scratch import materialize

# These control the lookback shared by all tickers and affect only performance, never results: the calendar
# days to read per history row, and the fraction of tickers whose changes may start before the common cutoff.
DAYS_PER_ROW = 2
_UNUSUAL_SHARE = 0.1


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by ascending trade date."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def activity(quotes: DataFrame) -> DataFrame:
    """Select the quote columns that indicators depend on."""
    return quotes.selectExpr(*QUOTE_KEY, *ACTIVITY)


def with_returns(quotes: DataFrame, history: WindowSpec | None = None) -> DataFrame:
    """Add amounts in cents, the ticker's previous close (regardless of date gaps) and the percentage return."""
    history = history or ticker_window()
    lag_cols = {
        "prev_close": lag("close").over(history),
        "prev_cents": lag("close_cents").over(history),
    }
    # Wide decimals are slow to shuffle and copy. Using cents lets Spark prune them unless the output needs them.
    return (
        quotes.withColumns(
            {"close_cents": to_cents("close"), "turnover_cents": to_cents("turnover")}
        )
        .withColumns(lag_cols)
        .withColumn(
            "return_pct", cents_change_pct(col("close_cents"), col("prev_cents"))
        )
    )


def trailing_averages(window_rows: int) -> dict[str, Column]:
    """Return rolling statistics per ticker over up to `window_rows` preceding rows of `with_returns` output."""
    return _window_averages(ticker_window().rowsBetween(-window_rows, -1))


def relative_metrics(scoring: Scoring) -> dict[str, Column]:
    """Return the metrics derived from a quote and its `trailing_averages`."""
    return {
        "rel_turnover": safe_divide(col("turnover_cents") / 100, "avg_turnover"),
        "rel_trades": safe_divide("trades", "avg_trades"),
        "liquidity_score": formulas.liquidity_score(scoring),
        "volatility": col("stddev_return") * math.sqrt(scoring.sessions_per_year),
        "return_zscore": try_divide(
            col("return_pct") - col("avg_return"), "stddev_return"
        ),
    }


def with_market_metrics(
    quotes: DataFrame, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Add each quote's return, the ticker's trailing averages, and the metrics relative to those averages."""
    return (
        with_returns(quotes)
        .withColumns(trailing_averages(scoring.window_rows))
        .withColumns(relative_metrics(scoring))
    )


def with_scores(quotes: DataFrame, scoring: Scoring = DEFAULT_SCORING) -> DataFrame:
    """Add the market metrics, score components, attention score and attention level."""
    return score_returns(with_returns(quotes), scoring)


def score_returns(returns: DataFrame, scoring: Scoring = DEFAULT_SCORING) -> DataFrame:
    """Add the `with_scores` columns to `with_returns` output, whose returns may have been adjusted."""
    return _apply_scoring(
        returns.withColumns(trailing_averages(scoring.window_rows)), scoring
    )


def score_latest_quotes(
    quotes: DataFrame, group_col: str, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Score only the latest quote per ticker and `group_col`, with the same result as `with_scores`.

    Spark recomputes a sliding window for every row. Here each group is trimmed to one window and aggregated once.
    """
    group_window = Window.partitionBy("ticker", group_col).orderBy("trade_date")
    lead_offsets = {"_next": 1, "_beyond": scoring.window_rows + 1}
    lead_dates = {
        name: lead("trade_date", offset).over(group_window)
        for name, offset in lead_offsets.items()
    }
    recent_quotes = (
        with_returns(quotes, group_window)
        .withColumns(lead_dates)
        .filter(isnull("_beyond"))
    )
    with_averages = recent_quotes.withColumns(
        _window_averages(group_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    return _apply_scoring(
        with_averages.filter(isnull("_next")).drop(*lead_offsets), scoring
    )


def build(
    quotes: DataFrame,
    registry: DataFrame,
    fundamentals: DataFrame,
    scoring: Scoring = DEFAULT_SCORING,
) -> DataFrame:
    """Build the indicators table: one row per quote, with its score and valuation. Fundamentals never affect the score."""
    valued_quotes = with_valuation(activity(quotes), registry, fundamentals)
    return with_scores(valued_quotes, scoring).selectExpr(*INDICATORS.columns)


def get_latest_quotes(quotes: DataFrame, count: int) -> DataFrame:
    """Return the latest `count` rows for each ticker."""
    return top_k_per_key(quotes, ["ticker"], [desc("trade_date")], count).drop(
        "position"
    )


def score_session(
    quotes: DataFrame,
    on_date: datetime.date | None = None,
    scoring: Scoring = DEFAULT_SCORING,
) -> DataFrame:
    """Score the quotes of one trading session, by default the latest.

    The quotes are scanned once, and each task emits only as many rows per ticker as scoring requires.
    """
    in_session = col("trade_date") == (
        lit(on_date) if on_date else global_max(quotes, "trade_date")
    )
    quotes_as_of = quotes.filter(col("trade_date") <= on_date) if on_date else quotes
    return with_scores(
        get_latest_quotes(activity(quotes_as_of), scoring.history_rows + 1), scoring
    ).filter(in_session)


def detect_quote_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Set `change` to "new" or "corrected" on the `incoming` quotes (one row per key), dropping unchanged rows."""
    overlapping = existing.filter(
        col("trade_date") >= incoming.agg(F.min("trade_date")).scalar()
    )
    values = struct(*ACTIVITY)
    change_type = when(isnull("stored"), "new").when(
        values != col("stored"), "corrected"
    )
    return (
        incoming.join(
            overlapping.select(*QUOTE_KEY, values.alias("stored")),
            list(QUOTE_KEY),
            "left",
        )
        .select(*QUOTE_KEY, *ACTIVITY, change_type.alias("change"))
        .dropna(subset="change")
    )


def rescore_changes(
    existing: DataFrame, incoming: DataFrame, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Rescore only the quotes that `incoming` (one row per key) can affect, and label each with its `change` type.

    A quote is "new" or "corrected" if it changed, or "downstream" if a changed quote is in its lookback
    window. A correction to a very old session pulls in the older history of that ticker only.
    """
    changed = materialize(detect_quote_changes(existing, incoming))
    first_changes = changed.groupBy("ticker").agg(F.min("trade_date").alias("since"))
    cutoff_date = first_changes.agg(percentile_approx("since", _UNUSUAL_SHARE)).first()[
        0
    ]
    combined = union_by_name([activity(existing), changed])
    required_history = _filter_required_history(
        combined, isnotnull("change"), lit(cutoff_date).cast("date"), scoring
    )

    dedup_window = Window.partitionBy("ticker").orderBy(
        "trade_date", asc_nulls_first("change")
    )
    is_replaced = lead("trade_date").over(dedup_window).eqNullSafe(col("trade_date"))
    deduplicated = (
        required_history.withColumn("is_replaced", is_replaced)
        .filter("NOT is_replaced")
        .drop("is_replaced")
    )
    follows_change = (
        F.count("change").over(ticker_window().rowsBetween(-scoring.history_rows, -1))
        > 0
    )
    return (
        with_scores(deduplicated, scoring)
        .withColumn("change", coalesce("change", when(follows_change, "downstream")))
        .dropna(subset="change")
    )


def is_inserted_or_corrected(figures: Iterable[str]) -> Column:
    """Return a predicate for keys in a load's change log that were inserted or had any `figures` column corrected."""
    return isnull("corrected_fields") | arrays_overlap(
        "corrected_fields", lit(list(figures))
    )


def build_change_timeline(
    recent: DataFrame, changed: DataFrame, retained_rows: int, scoring: Scoring
) -> DataFrame:
    """Union `changed` quotes with their tickers' `recent` quotes (`retained_rows` each, or the full history if shorter).

    Adds `is_changed`, `since` (the ticker's earliest change date) and `reaches_back` (rescoring needs older history).
    """
    by_ticker = Window.partitionBy("ticker")
    is_changed = col("is_changed")
    date = col("trade_date")
    combined = (
        activity(recent)
        .withColumn("is_changed", lit(False))
        .union(activity(changed).select("*", lit(True)))
    )
    has_older = count_if(~is_changed).over(by_ticker) >= retained_rows
    rows_before = count_if(date < col("since")).over(by_ticker)
    timeline = combined.withColumn(
        "since", F.min(when(is_changed, date)).over(by_ticker)
    )
    return timeline.withColumn(
        "reaches_back", has_older & (rows_before < scoring.history_rows)
    )


def score_changes(history: DataFrame, scoring: Scoring) -> DataFrame:
    """Score quotes that are flagged `is_changed` or have such a quote in their lookback. Changed rows replace old versions."""
    deduplicated = first_per_key(
        history.repartition("ticker"), [*QUOTE_KEY], [desc("is_changed")]
    )
    is_affected = bool_or("is_changed").over(
        ticker_window().rowsBetween(-scoring.history_rows, 0)
    )
    scored = with_scores(deduplicated, scoring).withColumn("is_affected", is_affected)
    return scored.filter("is_affected").select(*MARKET_SCORES.columns)


def compare_with_previous(indicators: DataFrame, previous: DataFrame) -> DataFrame:
    """Join each row's close, valuation and score to their `previous` values. Unmatched rows are flagged `recovered`."""
    comparison_cols = ("close", "nav_per_share", "attention_score")
    previous_values = previous.select(*QUOTE_KEY, struct(*comparison_cols).alias("old"))
    return indicators.join(previous_values, [*QUOTE_KEY], "left").select(
        *QUOTE_KEY,
        *(
            "close",
            "fundamentals_date",
            "nav_per_share",
            "price_to_book",
            "attention_score",
        ),
        *[col("old")[name].alias(f"old_{name}") for name in comparison_cols],
        isnull("old").alias("recovered"),
    )


def violation_aggregates() -> dict[str, Column]:
    """Return data quality aggregates that count reports dated after their quote and scores outside 0 to 100."""
    return {
        "report_dated_after_quote": count_if(
            col("fundamentals_date") > col("trade_date")
        ),
        "score_out_of_range": count_if(~col("attention_score").between(0, 100)),
    }


def check(indicators: DataFrame, quotes: DataFrame) -> DataFrame:
    """Check that the indicator and quote row counts match and that all `violation_aggregates` are zero."""
    row_count_diff = F.count("*") - quotes.agg(F.count("*")).scalar()
    return count_violations(
        indicators,
        row_count_differs_from_quotes=F.abs(row_count_diff),
        **violation_aggregates(),
    )


def write_metric_aggregates() -> dict[str, Column]:
    """Return aggregates for the indicator row count, date range, and counts of non-null scores and valuations."""
    return {
        "rows_written": F.count("*"),
        "first_date": F.min("trade_date"),
        "last_date": F.max("trade_date"),
        "scored": F.count("attention_score"),
        "valued": F.count("price_to_book"),
    }


def profile_completeness(
    quotes: DataFrame, fundamentals: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Return non-null and total row counts for the main columns of each of the three tables."""
    fundamental_cols = ["nav_per_share", "dividend_yield"]
    indicator_cols = [
        "return_pct",
        "rel_turnover",
        "volatility",
        "return_zscore",
        "liquidity_score",
        "attention_score",
    ]
    summaries = {
        "quotes": table_summary(quotes, "ticker", "trade_date", ["close"]),
        "fundamentals": table_summary(
            fundamentals, "class_cnpj", "reference_date", fundamental_cols
        ),
        "indicators": table_summary(
            indicators, "ticker", "trade_date", [*indicator_cols, *VALUATION]
        ),
    }
    table_stat_cols = ["row_count", "entities", "first_date", "last_date"]
    return union_by_name(
        summary.unpivot(table_stat_cols, None, "column_name", "filled").withColumn(
            "table_name", lit(name)
        )
        for name, summary in summaries.items()
    ).select("table_name", "column_name", "filled", *table_stat_cols)


def _window_averages(window: WindowSpec) -> dict[str, Column]:
    return {
        "avg_turnover": avg("turnover_cents").over(window) / 100,
        "avg_trades": avg("trades").over(window),
        "avg_return": avg("return_pct").over(window),
        "stddev_return": stddev_samp("return_pct").over(window),
    }


def _apply_scoring(quotes_with_averages: DataFrame, scoring: Scoring) -> DataFrame:
    return (
        quotes_with_averages.withColumns(relative_metrics(scoring))
        .withColumns(formulas.score_components(scoring))
        .withColumn("attention_score", formulas.attention_score(scoring.weights))
        .withColumn("attention_level", formulas.attention_level(scoring))
    )


def _filter_required_history(
    quotes: DataFrame, is_target: Column, cutoff_date: Column, scoring: Scoring
) -> DataFrame:
    """Filter quotes to the history needed to score each ticker exactly from its first target row onwards.

    For most tickers that row is on or after `cutoff_date`, so a lookback of a few weeks is enough and the date
    filter is pushed down to the scan. Older history is searched only for the remaining tickers. That ticker
    list is materialized so Spark can tell whether it is small enough to broadcast, in which case old rows for
    all other tickers are dropped without a shuffle.
    """
    date = col("trade_date")
    is_recent = date >= date_sub(cutoff_date, scoring.history_rows * DAYS_PER_ROW)
    first_target_date = col("since")
    rows_before = col("rows_before")
    full_history_tickers = (
        quotes.filter(is_recent | is_target)
        .groupBy("ticker")
        .agg(
            F.min(when(is_target, date)).alias("since"),
            count_if(date < cutoff_date).alias("rows_before"),
        )
        .filter(
            first_target_date.isNotNull()
            & ((first_target_date < cutoff_date) | (rows_before < scoring.history_rows))
        )
        .select("ticker")
    )
    older_quotes = quotes.filter(~is_recent).join(
        materialize(full_history_tickers), "ticker", "left_semi"
    )
    return quotes.filter(is_recent).unionByName(older_quotes)
