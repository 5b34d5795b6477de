"""Test indicators, scores, valuations and alerts against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundwatch.functions import scoring
from fundwatch.plans import alerts, indicators, valuation
from fundwatch.schemas import MARKET_SCORES
from fundwatch.settings import DEFAULT_SCORING
from tests.support.builders import (
    day,
    make_input_df,
    quote,
    stored_class,
    stored_report,
)
from tests.support.compare import rows, collect_tuples

SIX_SESSIONS = [
    quote("AAAA11", 1, 100, 100_000, 100),
    quote("AAAA11", 2, 101, 120_000, 110),
    quote("AAAA11", 3, 100, 80_000, 90),
    quote("AAAA11", 4, 102, 100_000, 100),
    quote("AAAA11", 5, 90, 500_000, 400),
    quote("AAAA11", 6, 90, 0, 0),
]


def build_indicators(spark, quotes, classes=(), reports=()):
    tables = {
        "stored_quotes": quotes,
        "stored_registry": classes,
        "stored_fundamentals": reports,
    }
    return indicators.build(
        *[make_input_df(spark, name, list(table)) for name, table in tables.items()]
    )


def make_quote_history(closes):
    return [quote("AAAA11", day_num, close) for day_num, close in enumerate(closes, 1)]


def test_indicators_match_expected_values_over_six_sessions(spark):
    result = rows(build_indicators(spark, SIX_SESSIONS).orderBy("trade_date"))
    expected = {
        "return_pct": [None, 1.0, -0.9901, 2.0, -11.7647, 0.0],
        "return_zscore": [None, None, None, 1.4177, -8.1693, 0.3846],
        "volatility": [None, None, None, 22.3388, 24.1630, 100.6497],
        "rel_turnover": [None, 1.2, 0.7273, 1.0, 5.0, 0.0],
        "rel_trades": [None, 1.1, 0.8571, 1.0, 4.0, 0.0],
        "liquidity_score": [None, 78.3737, 79.0664, 78.3737, 78.3737, 83.3766],
        "attention_score": [None, None, None, 37.1216, 86.5857, 13.1456],
        "attention_level": [None, None, None, "BAIXO", "MUITO ALTO", "BAIXO"],
    }
    for name, values in expected.items():
        assert [row[name] for row in result] == pytest.approx(values, abs=5e-5), name


def test_window_covers_twenty_preceding_rows_regardless_of_date_gaps(spark):
    quotes = [quote("AAAA11", index * 9, 100, turnover=index) for index in range(1, 23)]
    assert (
        collect_tuples(build_indicators(spark, quotes), "trade_date", "avg_turnover")[
            -1
        ][1]
        == sum(range(2, 22)) / 20
    )


@pytest.mark.parametrize("closes", [[100, 100, 100, 150], [100, 110, 121, 133.1, 140]])
def test_score_is_null_when_prior_returns_have_zero_variance(spark, closes):
    last_row = rows(
        build_indicators(spark, make_quote_history(closes)).orderBy("trade_date")
    )[-1]
    assert (last_row["stddev_return"], last_row["attention_score"]) == (0.0, None)


def test_return_is_null_after_zero_close(spark):
    returns = collect_tuples(
        build_indicators(spark, make_quote_history([5, 0, 5])),
        "trade_date",
        "return_pct",
    )
    assert returns == [(day(1), None), (day(2), -100), (day(3), None)]


def test_attention_level_thresholds_are_inclusive(spark):
    scores_df = spark.createDataFrame(
        [(39.9999,), (40.0,), (60.0,), (80.0,), (None,)], "attention_score double"
    )
    levels = [
        level
        for (level,) in scores_df.select(
            scoring.attention_level(DEFAULT_SCORING)
        ).collect()
    ]
    assert levels == ["BAIXO", "MODERADO", "ALTO", "MUITO ALTO", None]


def test_alert_type_uses_first_matching_rule(spark):
    cases = {
        (-3.0, 2.0, 0.6 / 0.3 - 4e-16): "MULTIPLOS_SINAIS",
        (3.0, None, 9.0): "MOVIMENTO_ANORMAL",
        (2.9, 3.0, 3.0): "VOLUME_ANORMAL",
        (2.9, 2.9, 3.0): "NEGOCIACAO_ANORMAL",
        (2.9, 9.0, 1.9): "ATENCAO_ELEVADA",
    }
    signals_df = spark.createDataFrame(
        list(cases), "return_zscore double, rel_turnover double, rel_trades double"
    )
    assert [
        alert_type
        for (alert_type,) in signals_df.select(
            scoring.alert_type(DEFAULT_SCORING)
        ).collect()
    ] == list(cases.values())


def test_alert_message(spark):
    assert collect_tuples(
        alerts.build_alerts(build_indicators(spark, SIX_SESSIONS)),
        "trade_date",
        "message",
    ) == [
        (
            day(5),
            "AAAA11 - MULTIPLOS_SINAIS | Score: 86.59 | Nivel: MUITO ALTO | Variacao: -11.76% | Z-score: -8.17"
            " | Volume: 5.00x | Negocios: 4.00x | P/VP: N/D",
        )
    ]


def test_score_session_supports_historical_dates(spark):
    quotes_df = make_input_df(spark, "stored_quotes", SIX_SESSIONS)
    assert collect_tuples(indicators.score_session(quotes_df), "attention_score") == [
        (13.1456,)
    ]
    assert collect_tuples(
        indicators.score_session(quotes_df, day(5)), "attention_score"
    ) == [(86.5857,)]


def test_score_session_uses_history_regardless_of_age(spark):
    trading_days = {
        "DAILY11": range(0, 900),
        "THIN11": range(29, 900, 30),
        "BACK11": [*range(30), 899],
        "GONE11": range(50),
    }
    quotes = [
        quote(ticker, day_num, 100 + day_num**2 % 13, day_num)
        for ticker in trading_days
        for day_num in trading_days[ticker]
    ]
    activity_df = indicators.activity(make_input_df(spark, "stored_quotes", quotes))
    expected = collect_tuples(
        indicators.with_scores(activity_df).filter(activity_df.trade_date == day(899))
    )
    assert len(expected) == 3
    assert collect_tuples(indicators.score_session(activity_df)) == expected


def test_valuation_uses_latest_report_as_of_trade_date_without_filling_nulls(spark):
    nav_by_month = {1: 100.0, 2: None, 3: 0.0, 4: -50.0}
    expected = [
        (date(2023, 12, 29), None, None),
        (date(2024, 1, 1), date(2024, 1, 1), 0.9),
        (date(2024, 1, 31), date(2024, 1, 1), 0.9),
        (date(2024, 2, 15), date(2024, 2, 1), None),
        (date(2024, 3, 15), date(2024, 3, 1), None),
        (date(2024, 4, 15), date(2024, 4, 1), -1.8),
    ]
    result_df = build_indicators(
        spark,
        [
            quote("AAAA11", 1, 90) | {"trade_date": trade_date}
            for trade_date, _, _ in expected
        ],
        [stored_class(1, ticker="AAAA11", class_cnpj="1")],
        [
            stored_report("1", date(2024, month, 1), nav_per_share=nav)
            for month, nav in nav_by_month.items()
        ],
    )
    assert (
        collect_tuples(result_df, "trade_date", "fundamentals_date", "price_to_book")
        == expected
    )


def test_ticker_mapping_requires_exactly_one_present_class(spark):
    classes = [
        stored_class(1, ticker="SOLE11"),
        stored_class(2, ticker="SOLE11", is_present=False),
        stored_class(3, ticker="BOTH11"),
        stored_class(4, ticker="BOTH11"),
    ]
    assert collect_tuples(
        valuation.map_tickers_to_classes(
            make_input_df(spark, "stored_registry", classes), "class_id"
        )
    ) == [("SOLE11", 1)]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    changes=st.dictionaries(
        st.integers(1, 130), st.integers(0, 20_000), min_size=1, max_size=3
    )
)
def test_rescoring_affected_rows_matches_full_recompute(spark, changes):
    stored = {
        day_num: quote("AAAA11", day_num, 100 + day_num**2 % 11, day_num, day_num)
        for day_num in range(2, 121, 2)
    }
    incoming = {
        day_num: quote("AAAA11", day_num, Decimal(cents) / 100)
        for day_num, cents in changes.items()
    }

    def make_quotes_df(quotes):
        return make_input_df(spark, "stored_quotes", list(quotes.values()))

    def collect_by_date(scores_df):
        return {
            row[1]: row for row in collect_tuples(scores_df, *MARKET_SCORES.columns)
        }

    rescored = collect_by_date(
        indicators.rescore_changes(make_quotes_df(stored), make_quotes_df(incoming))
    )
    before, after = (
        collect_by_date(indicators.with_scores(make_quotes_df(quotes)))
        for quotes in (stored, stored | incoming)
    )
    assert before | rescored == after
    assert len(rescored) <= 22 * len(changes)


def test_late_correction_in_daily_batch_rescores_dependent_rows(spark):
    def make_quote(ticker, day_num):
        return quote(f"T{ticker}", day_num, 100 + (ticker + day_num**2) % 13, day_num)

    stored = {
        (ticker, day_num): make_quote(ticker, day_num)
        for ticker in range(30)
        for day_num in range(1, 150)
    }
    incoming = {
        (ticker, day_num): make_quote(ticker, day_num)
        for ticker in range(30)
        for day_num in (149, 150)
    }
    incoming[0, 40] = quote("T0", 40, 55)
    stored_df, incoming_df, merged_df = (
        make_input_df(spark, "stored_quotes", list(quotes.values()))
        for quotes in (stored, incoming, stored | incoming)
    )
    is_affected = (merged_df.trade_date == day(150)) | (
        (merged_df.ticker == "T0") & merged_df.trade_date.between(day(40), day(61))
    )
    expected = collect_tuples(
        indicators.with_scores(merged_df).filter(is_affected), *MARKET_SCORES.columns
    )
    assert (
        collect_tuples(
            indicators.rescore_changes(stored_df, incoming_df), *MARKET_SCORES.columns
        )
        == expected
    )
