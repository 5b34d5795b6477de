"""Market-wide aggregates: distributions, breadth, concentration and trading gaps."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    when,
)

from fundwatch.functions.numbers import (
    change_pct,
    sum_money,
    safe_divide,
    round_half_up,
    sum_counts,
)
from fundwatch.functions.scoring import should_alert
from fundwatch.functions.text import position_in
from fundwatch.operators.order_statistics import aggregate_with_percentiles
from fundwatch.operators.profiling import union_by_name
from fundwatch.operators.selection import alias_columns
from fundwatch.plans.indicators import ticker_window
from fundwatch.plans.valuation import map_tickers_to_classes
from fundwatch.sources.scratch import checkpoint_df
from fundwatch.vocabulary import LEVELS

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def build_trading_calendar(quotes: DataFrame) -> DataFrame:
    """Return each trade date with its previous and next sessions and its `age` (0 for the latest).

    The calendar has at most one row per day, so it is safe to use an unpartitioned window and to broadcast it.
    """
    date_desc_window = Window.orderBy(desc("trade_date"))
    return (
        quotes.select("trade_date")
        .distinct()
        .select(
            "trade_date",
            (row_number().over(date_desc_window) - 1).alias("age"),
            lead("trade_date").over(date_desc_window).alias("session_before"),
            lag("trade_date").over(date_desc_window).alias("session_after"),
            F.max("trade_date").over(date_desc_window).alias("latest_session"),
        )
    )


def level_distribution(scored: DataFrame) -> DataFrame:
    """Count the scored quotes per attention level, with `severity` 1 for the highest level."""
    counts = scored.groupBy("attention_level").agg(
        count("attention_level").alias("quotes")
    )
    severity = position_in("attention_level", LEVELS)
    return counts.filter("quotes > 0").select(
        "attention_level", severity.alias("severity"), "quotes"
    )


def score_quartiles(session_quotes: DataFrame) -> DataFrame:
    """Return exactly one row with the count, quartiles and maximum of a session's attention scores."""
    return _summarise_distribution(
        session_quotes,
        col("attention_score"),
        "scored",
        QUARTILES | {"max_score": 1.0},
        places=2,
    )


def price_to_book_quartiles(session_quotes: DataFrame) -> DataFrame:
    """Return exactly one row with the count and quartiles of a session's positive price-to-book ratios."""
    positive_ratio = when(col("price_to_book") > 0, col("price_to_book"))
    return _summarise_distribution(
        session_quotes, positive_ratio, "funds", QUARTILES, places=4
    )


def score_percentile_sketches(scored: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate each session's score percentiles in one pass, with a rank error of at most 1 / `accuracy`."""
    quantiles = QUARTILES | {"p99": 0.99}
    percentiles = percentile_approx(
        "attention_score", list(quantiles.values()), accuracy
    )
    return (
        scored.groupBy("trade_date")
        .agg(
            count("attention_score").alias("scored"),
            F.max("attention_score").alias("max_score"),
            *[percentiles[index].alias(name) for index, name in enumerate(quantiles)],
        )
        .filter("scored > 0")
    )


def compute_market_breadth(scored: DataFrame) -> DataFrame:
    """Compute advance/decline counts, trading totals, median and weighted returns, and alerts per session."""
    quotes = checkpoint_df(
        scored.select(
            "trade_date",
            "return_pct",
            "turnover",
            "trades",
            should_alert().alias("alert"),
        )
    )
    return_pct = col("return_pct")
    weight = when(
        return_pct.isNotNull() & (col("turnover") > 0), col("turnover").cast("double")
    )
    total_aggs = {
        "funds": count("*"),
        "advancing": count_if(return_pct > 0),
        "declining": count_if(return_pct < 0),
        "unchanged": count_if(return_pct == 0),
        "turnover": sum_money("turnover"),
        "trades": sum_counts("trades"),
    }
    sentiment_aggs = {
        "weighted_return": try_divide(F.sum(return_pct * weight), F.sum(weight)),
        "alerts": count_if("alert"),
    }
    daily = aggregate_with_percentiles(
        quotes,
        ["trade_date"],
        "return_pct",
        {"median_return": 0.5},
        alias_columns(total_aggs | sentiment_aggs),
    )
    return daily.select("trade_date", *total_aggs, "median_return", *sentiment_aggs)


def administrator_exposure(registry: DataFrame, scored: DataFrame) -> DataFrame:
    """Aggregate classes, net assets, turnover and alerts per administrator, pre-aggregating quotes by ticker."""
    present_classes = registry.filter("is_present")
    ticker_activity = (
        scored.groupBy("ticker")
        .agg(
            F.sum("turnover").alias("turnover"),
            count_if(should_alert()).alias("alerts"),
        )
        .join(map_tickers_to_classes(registry, "administrator"), "ticker")
    )
    return (
        union_by_name(
            [
                present_classes.select("administrator", "class_id", "net_assets"),
                ticker_activity,
            ]
        )
        .groupBy("administrator")
        .agg(
            count("class_id").alias("classes"),
            sum_money("net_assets").alias("net_assets"),
            safe_divide(
                sum_counts("net_assets"),
                present_classes.agg(F.sum("net_assets")).scalar(),
            ).alias("asset_share"),
            count("ticker").alias("quoted_classes"),
            sum_money("turnover").alias("turnover"),
            sum_counts("alerts").alias("alerts"),
        )
    )


def trading_gaps(quotes: DataFrame) -> DataFrame:
    """Find each run of sessions a ticker missed after its first quote, with the return across the gap.

    Gaps are derived from consecutive quotes, which avoids a cross join of tickers and sessions.
    """
    with_calendar = quotes.select("ticker", "trade_date", "close").join(
        broadcast(build_trading_calendar(quotes)), "trade_date"
    )
    next_quote = lead(struct("trade_date", "close", "age", "session_before")).over(
        ticker_window()
    )
    sessions_missed = col("age") - coalesce(col("next.age") + 1, lit(0))
    return (
        with_calendar.withColumn("next", next_quote)
        .filter(sessions_missed > 0)
        .select(
            "ticker",
            col("session_after").alias("gap_start"),
            coalesce("next.session_before", "latest_session").alias("gap_end"),
            sessions_missed.cast("bigint").alias("sessions_missed"),
            col("next.trade_date").alias("resumed_on"),
            change_pct("next.close", "close").alias("return_pct"),
        )
    )


def _summarise_distribution(
    session_quotes: DataFrame,
    value: Column,
    count_name: str,
    quantiles: Mapping[str, float],
    places: int,
) -> DataFrame:
    values = checkpoint_df(session_quotes.select("trade_date", value.alias("value")))
    summary = aggregate_with_percentiles(
        values, ["trade_date"], "value", quantiles, [count("value").alias("n")]
    )
    return summary.agg(
        F.max("trade_date").alias("trade_date"),
        sum_counts("n").alias(count_name),
        *[round_half_up(F.max(name), places).alias(name) for name in quantiles],
    )
