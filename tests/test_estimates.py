"""Test approximate queries and ML models against exact reference values and holdout metrics."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from fundwatch.jobs.learning import train_next_alert_model
from fundwatch.jobs.run import Run
from fundwatch.plans import indicators, learning
from fundwatch.queries import market, quotes
from fundwatch.queries.indicators_sql import SCORED_QUOTES
from fundwatch.queries.quotes_sql import QUOTE_LINE_PARSE
from fundwatch.schemas import QUOTES
from tests.support.builders import make_input_df, quote, write_inputs
from tests.support.compare import assert_same_rows, query_duckdb, rows, collect_tuples


@pytest.fixture(params=["sample", "odd"])
def folder(request, folders):
    return folders[request.param]


def assert_near_rank(value, values, quantile):
    sorted_values, n = sorted(values), len(values)
    min_rank = max(1, math.floor((quantile - 0.01) * n))
    max_rank = min(n, math.ceil((quantile + 0.01) * n) + 1)
    assert sorted_values[min_rank - 1] <= value <= sorted_values[max_rank - 1]


def roc_area(labels: pd.Series, scores: pd.Series) -> float:
    pairwise_diffs = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return float(np.mean((pairwise_diffs > 0) + 0.5 * (pairwise_diffs == 0)))


def log_loss(labels: pd.Series, probability) -> float:
    return float(-np.mean(np.log(np.where(labels, probability, 1 - probability))))


def test_score_percentiles_are_within_rank_tolerance(spark, folder):
    scores_by_date = defaultdict(list)
    for row in query_duckdb(
        folder, f"SELECT * FROM ({SCORED_QUOTES}) WHERE attention_score IS NOT NULL"
    ):
        scores_by_date[row["trade_date"]].append(row["attention_score"])
    result = rows(market.approx_score_percentiles(spark, folder))
    assert sorted(row["trade_date"] for row in result) == sorted(scores_by_date)
    for row in result:
        values = scores_by_date[row["trade_date"]]
        assert (row["scored"], row["max_score"]) == (len(values), max(values))
        assert row["p25"] <= row["p50"] <= row["p75"] <= row["p99"]
        for percentile in (25, 50, 75, 99):
            assert_near_rank(row[f"p{percentile}"], values, percentile / 100)


def test_market_profile_is_within_error_bounds(spark, folder):
    groups = defaultdict(list)
    for row in query_duckdb(
        folder, f"SELECT * FROM ({QUOTE_LINE_PARSE}) WHERE trade_date IS NOT NULL"
    ):
        for period in (f"{row['trade_date']:%Y-%m}", "all"):
            groups[row["market_type"], period].append(row)
    result = rows(quotes.approx_market_profile(spark, folder))
    assert sorted((row["market_type"], row["period"]) for row in result) == sorted(
        groups
    )
    for row in result:
        lines = groups[row["market_type"], row["period"]]
        ticker_count = len({line["ticker"] for line in lines})
        assert (row["line_count"], row["turnover"]) == (
            len(lines),
            sum(line["turnover"] for line in lines),
        )
        assert abs(row["tickers"] - ticker_count) <= max(2, 0.05 * ticker_count)
        assert_near_rank(
            row["median_turnover"], [float(line["turnover"]) for line in lines], 0.5
        )


def test_correlated_pairs_have_exact_values_and_high_recall(spark, folder):
    returns = pd.DataFrame(query_duckdb(folder, SCORED_QUOTES)).pivot(
        index="trade_date", columns="ticker", values="return_pct"
    )
    matrix = returns.tail(60).dropna(axis="columns").corr()
    expected_pairs = {
        (a, b): matrix[a][b]
        for a in matrix
        for b in matrix
        if a < b and matrix[a][b] >= 0.9
    }
    actual_pairs = collect_tuples(market.correlated_fund_pairs(spark, folder))
    assert expected_pairs
    assert (
        len({(a, b) for a, b, _ in actual_pairs})
        == len(actual_pairs)
        >= 0.9 * len(expected_pairs)
    )
    for a, b, correlation in actual_pairs:
        assert correlation == pytest.approx(expected_pairs[a, b], abs=1e-9)


def test_behaviour_clusters_have_low_within_cluster_variance(spark, folder):
    result_df = market.fund_behaviour_clusters(spark, folder)
    features_sql = f"""
        SELECT ticker, avg(coalesce(liquidity_score, 0)) FILTER (attention_score IS NOT NULL) AS mean_liquidity,
            ln(1 + avg(volatility) FILTER (attention_score IS NOT NULL)) AS log_volatility,
            avg(attention_score) AS mean_score,
            count(*) / (SELECT count(DISTINCT trade_date) FROM stored_quotes) AS traded_share
        FROM ({SCORED_QUOTES}) GROUP BY ticker HAVING count(attention_score) >= 10"""
    assert_same_rows(
        rows(result_df.drop("cluster")), query_duckdb(folder, features_sql)
    )

    clusters = pd.DataFrame(rows(result_df)).sort_values(["mean_liquidity", "ticker"])
    points = clusters[list(learning.BEHAVIOUR_FEATURES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels, assignments = np.unique(clusters["cluster"], return_inverse=True)
    centroids = np.array(
        [points[assignments == index].mean(axis=0) for index in range(len(labels))]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    baseline_inertia = sum(
        ((bucket - bucket.mean(axis=0)) ** 2).sum()
        for bucket in np.array_split(points, 5)
    )
    assert set(labels) <= set(range(5))
    assert np.mean(squared_distances.argmin(axis=1) == assignments) >= 0.95
    assert (
        squared_distances[np.arange(len(points)), assignments].sum() <= baseline_inertia
    )


def test_next_alert_predictions_cover_holdout_sessions(spark, folder):
    result_df = market.next_attention_model(spark, folder)
    examples_sql = f"""
        SELECT ticker, trade_date, lead(trade_date) OVER history AS next_date, attention_score,
            lead(attention_score) OVER history >= 60 AS label
        FROM ({SCORED_QUOTES}) WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
        QUALIFY attention_score IS NOT NULL AND label IS NOT NULL
            AND next_date IN (SELECT DISTINCT trade_date FROM stored_quotes ORDER BY trade_date DESC LIMIT 20)"""
    assert_same_rows(
        rows(result_df.drop("probability")), query_duckdb(folder, examples_sql)
    )
    assert all(
        0 < probability < 1
        for (probability,) in collect_tuples(result_df, "probability")
    )


def test_next_alert_model_meets_both_baselines_within_tolerance(spark, folders):
    run = Run(spark, folders["large"])
    predictions = pd.DataFrame(rows(train_next_alert_model(run, run.rows(QUOTES))))
    metrics = run.log()[0]["figures"]
    assert metrics["roc_area"] == pytest.approx(
        roc_area(predictions.label, predictions.probability), abs=1e-4
    )
    assert metrics["score_roc_area"] == pytest.approx(
        roc_area(predictions.label, predictions.attention_score)
    )
    assert metrics["log_loss"] == pytest.approx(
        log_loss(predictions.label, predictions.probability)
    )
    assert metrics["roc_area"] >= metrics["score_roc_area"] - 0.01
    assert metrics["log_loss"] <= 1.01 * metrics["base_rate_log_loss"]


def test_features_have_no_lookahead_bias(spark):
    history = [
        quote("AAAA11", number, 100 + number**2 % 7, 1000 * number, number)
        for number in range(1, 31)
    ]

    def build_features(known_quotes):
        known_quotes = make_input_df(spark, "stored_quotes", known_quotes)
        return collect_tuples(
            learning.build_next_alert_examples(
                indicators.with_scores(known_quotes), known_quotes
            ),
            "trade_date",
            "inputs",
        )

    early_features = build_features(history[:15])
    assert (
        early_features
        and early_features == build_features(history)[: len(early_features)]
    )


@pytest.mark.parametrize(("tickers", "sessions"), [(0, 0), (1, 15), (3, 40)])
def test_ml_queries_handle_empty_and_small_inputs(spark, tmp_path, tickers, sessions):
    quote_rows = [
        quote(f"T{index}", number, 100 + number % 3)
        for index in range(tickers)
        for number in range(sessions)
    ]
    folder = write_inputs(tmp_path, stored_quotes=quote_rows)
    assert (
        collect_tuples(market.fund_behaviour_clusters(spark, folder), "cluster")
        == [(0,)] * tickers
    )
    assert market.correlated_fund_pairs(spark, folder).isEmpty()
    assert all(
        0 < probability < 1
        for (probability,) in collect_tuples(
            market.next_attention_model(spark, folder), "probability"
        )
    )
