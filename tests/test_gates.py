"""Test that each data quality gate rejects invalid input."""

import pytest
from pyspark.sql.functions import lit

from fundwatch.jobs.indicators import build_indicators
from fundwatch.jobs.run import Run
from fundwatch.operators.gates import GateError, enforce
from fundwatch.plans import alerts, fundamentals, indicators, matching, quotes
from fundwatch.queries.fundamentals import fundamentals_gate, fundamentals_load
from fundwatch.queries.quotes import quote_load
from fundwatch.schemas import INDICATORS, SCORE, to_ddl
from fundwatch.settings import Scoring, Weights
from tests.support import builders
from tests.support.builders import (
    day,
    make_input_df,
    line_row,
    quote,
    quote_record,
    report_row,
    response_row,
    write_inputs,
)
from tests.support.compare import collect_tuples


def failures(results):
    with pytest.raises(GateError, match="test gate failed") as exc_info:
        enforce("test", results)
    return exc_info.value.failures


def test_invalid_quote_file_loads_no_rows(spark, tmp_path):
    files = {
        1: [
            quote_record("AAAA11", close=100),
            *[quote_record("OTHER3", "20250231")] * 2,
        ],
        2: [quote_record("AAAA11", close=200), quote_record("AAAA11", "20250231")],
        3: [
            quote_record("AAAA11", close=300),
            *[quote_record("AAAA11", "20250103")] * 2,
        ],
    }
    lines = [
        line_row(file_id, record)
        for file_id, records in files.items()
        for record in records
    ]
    folder = write_inputs(
        tmp_path, quote_lines=lines, listing_details=[response_row(ticker="AAAA11")]
    )
    assert collect_tuples(quote_load(spark, folder), "close", "file_id") == [(1, 1)]


def test_fundamentals_gate_allows_up_to_five_percent_inconsistent_reports(
    spark, tmp_path
):
    reports = [
        report_row(
            inconsistent_count,
            f"{index:014}",
            net_assets="1002.00" if index < inconsistent_count else "1001.00",
        )
        for inconsistent_count in (1, 2)
        for index in range(20)
    ]
    reports += [report_row(3, "1" * 14, shares="0"), report_row(4, "191")]
    folder = write_inputs(tmp_path, monthly_reports=reports)
    results = collect_tuples(
        fundamentals_gate(spark, folder), "file_id", "inconsistent_pct", "passed"
    )
    assert results == [
        (1, 5.0, True),
        (2, 10.0, False),
        (3, None, True),
        (4, None, False),
    ]


def test_deduplicates_by_version_within_file_and_landing_order_across_files(
    spark, tmp_path
):
    def make_report(file_id, month, version, nav):
        return report_row(file_id, "1" * 14, month, version, nav, shares=None)

    january = [
        make_report(1, "2025-01-01", *pair)
        for pair in [("10", "1"), ("10", "2"), ("2", "3"), ("x", "4")]
    ]
    february = [
        make_report(1, "2025-02-01", "9", "5"),
        make_report(2, "2025-02-01", "1", "6"),
    ]
    loaded_df = fundamentals_load(
        spark, write_inputs(tmp_path, monthly_reports=january + february)
    )
    assert collect_tuples(loaded_df, "nav_per_share") == [(2.0,), (6.0,)]


def test_first_load_gate(spark):
    loaded_df = make_input_df(
        spark, "stored_quotes", [quote("A", 1, 1), quote("A", 1, 2), quote("A", 2, 1)]
    )
    assert failures(quotes.check_first_load(loaded_df, loaded_df)) == {
        "row_count_differs_from_keys": 1
    }


def test_fundamentals_load_gate(spark):
    keys = [
        (1, "191", day(1)),
        (1, None, day(1)),
        (1, "1" * 14, None),
        *[(1, "1" * 14, day(1))] * 2,
    ]
    reports_df = spark.createDataFrame(
        keys, "file_id bigint, class_cnpj string, reference_date date"
    )
    expected = {"invalid_cnpjs": 2, "invalid_dates": 1, "repeated_keys": 1}
    assert failures(fundamentals.check_loadable(reports_df)) == expected


def test_assignment_gate(spark):
    registry_df = make_input_df(
        spark,
        "stored_registry",
        [builders.stored_class(class_id, ticker="A") for class_id in (1, 2)],
    )
    safe_matches_df = spark.createDataFrame(
        [("A", 1)], "ticker string, match_rows bigint"
    )
    expected = {"assigned_differs_from_safe": 1, "tickers_on_several_classes": 1}
    assert failures(matching.check_assignment(registry_df, safe_matches_df)) == expected


def test_indicator_gate(spark):
    quotes_df = make_input_df(
        spark, "stored_quotes", [quote("A", 1, 1), quote("A", 2, 1)]
    )
    invalid_df = quotes_df.limit(1).withColumns(
        {"fundamentals_date": lit(day(9)), "attention_score": lit(100.5)}
    )
    expected = {
        "row_count_differs_from_quotes": 1,
        "report_dated_after_quote": 1,
        "score_out_of_range": 1,
    }
    assert failures(indicators.check(invalid_df, quotes_df)) == expected


def test_indicators_are_not_published_when_gate_fails(spark, folders):
    run = Run(spark, folders["odd"], scoring=Scoring(weights=Weights(move=500)))
    with pytest.raises(GateError, match="indicator gate failed: score_out_of_range"):
        build_indicators(run)
    assert not run.table(INDICATORS).exists
    assert run.log()[0]["outcome"] == "failed"


def test_alert_gate(spark):
    alerts_df = spark.createDataFrame(
        [(None, "ALTO"), (50.0, "MODERADO")], to_ddl(SCORE)
    )
    assert failures(alerts.check_alerts(alerts_df)) == {
        "alert_without_score": 1,
        "alert_below_top_levels": 1,
    }
