"""Test that a replay matches the scores of separate daily runs without rescoring a lookback window for each run."""

from random import Random

import pytest
from pyspark.sql.functions import col, concat_ws, lit

from fundwatch.plans import indicators, replay
from fundwatch.settings import Scoring
from tests.support.builders import day, make_input_df, quote
from tests.support.compare import collect_tuples

COMPARED_COLUMNS = (
    "trade_date",
    "close",
    "prev_close",
    "avg_turnover",
    "stddev_return",
    "attention_score",
)


def make_quote_versions_df(spark, versions):
    """Build a quotes DataFrame from (ticker, session, close, file_id, arrival day) tuples."""
    rows = [
        (ticker, day(session), close, file_id, day(arrival_day))
        for ticker, session, close, file_id, arrival_day in versions
    ]
    base_df = spark.createDataFrame(
        rows, "ticker string, trade_date date, close long, file_id long, day date"
    )
    amount_columns = {
        "close": col("close").cast("decimal(20,2)"),
        "turnover": lit(1000).cast("decimal(20,2)"),
    }
    return base_df.withColumns(amount_columns | {"trades": lit(10).cast("long")})


def test_on_time_quotes_are_scored_once(spark, monkeypatch):
    def spy_with_returns(quotes_df, *args):
        row_counts.append(quotes_df.count())
        return original_with_returns(quotes_df, *args)

    row_counts = []
    original_with_returns = indicators.with_returns
    monkeypatch.setattr(indicators, "with_returns", spy_with_returns)
    incoming_df = make_quote_versions_df(
        spark, [("A", n, 100 + n**2 % 13, n, n) for n in range(60)]
    )
    scores_df = replay.scores_by_run(
        incoming_df.limit(0), incoming_df, [(day(n), day(n)) for n in range(60)]
    )
    assert scores_df.count() == 60
    assert sum(row_counts) == 60


@pytest.mark.parametrize("window_rows", [3, 20])
def test_late_and_corrected_quotes_are_scored_as_of_each_run_date(spark, window_rows):
    rng = Random(window_rows)
    scoring = Scoring(window_rows=window_rows)
    stored = [
        (ticker, n, rng.randint(90, 110), None, 0)
        for ticker in "ABCDE"
        for n in range(-30, 1)
    ]
    file_ids = iter(rng.sample(range(1, 10_000), 9_999))
    incoming = [
        (
            ticker,
            n,
            rng.randint(90, 110),
            next(file_ids),
            max(n, 1) + rng.choice([0] * 12 + [1, 2, 9]),
        )
        for ticker in "BCDEFGH"
        for n in range(-3, 45)
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3]) if n % 7 > 1 else 0)
    ]
    calendar, snapshot_rows = [], []
    for run in sorted({version[4] for version in incoming}):
        available_versions = stored + sorted(
            (version for version in incoming if version[4] <= run),
            key=lambda version: version[3],
        )
        closes = {(ticker, n): close for ticker, n, close, _, _ in available_versions}
        calendar.append((day(run), day(max(n for _, n in closes))))
        snapshot_rows += [
            quote(f"{ticker} {day(run)}", n, close)
            for (ticker, n), close in closes.items()
        ]

    session_by_run = {str(run): session for run, session in calendar}
    snapshot_scores = collect_tuples(
        indicators.with_scores(
            make_input_df(spark, "stored_quotes", snapshot_rows), scoring
        ),
        "ticker",
        *COMPARED_COLUMNS,
    )
    expected = [
        row for row in snapshot_scores if row[1] == session_by_run[row[0].split()[1]]
    ]
    scores_df = replay.scores_by_run(
        make_quote_versions_df(spark, stored),
        make_quote_versions_df(spark, incoming),
        calendar,
        scoring,
    )
    assert len(expected) > 150
    assert (
        collect_tuples(
            scores_df.withColumn("ticker", concat_ws(" ", "ticker", "run")),
            "ticker",
            *COMPARED_COLUMNS,
        )
        == expected
    )
