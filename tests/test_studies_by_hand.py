"""Test the market analysis queries on small datasets against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest
from pytest import approx

from fundwatch.queries import fundamentals, market, registry, valuation
from tests.support.builders import (
    class_row,
    day,
    fund_row,
    quote,
    report_row,
    stored_class,
    stored_report,
    write_inputs,
)
from tests.support.compare import collect_tuples

A, B, C, D = (digit * 14 for digit in "1234")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write the shared input tables and return their folder.

    Fund A scores 33.83 on day 4 and 66.10 when its price drops on day 5. No other quote has a score.
    """
    quotes = [
        quote("A", *day_and_close)
        for day_and_close in enumerate([100, 101, 100, 102, 90], 1)
    ]
    quotes += [quote("B", -3, 50), quote("B", 5, 55, turnover=3000, trades=None)]
    quotes += [quote("C", 5, 20, turnover=None), quote("D", 5, 10), quote("E", 5, 10)]
    classes = [
        stored_class(
            1,
            ticker="A",
            class_cnpj=A,
            administrator="X",
            net_assets=Decimal(600),
            segment="Shops",
        ),
        stored_class(2, ticker="B", class_cnpj=B, administrator="X", segment=" Shops "),
        stored_class(
            3, ticker="C", class_cnpj=C, net_assets=Decimal(200), segment="Shops"
        ),
        stored_class(4, ticker="D", class_cnpj=D),
        stored_class(
            5, ticker="E", administrator="Y", net_assets=Decimal(900), is_present=False
        ),
    ]
    reports = [
        stored_report(
            A,
            day(1),
            nav_per_share=100.0,
            net_assets=Decimal(10_000),
            effective_return=0.02,
        ),
        stored_report(B, date(2024, 10, 1), nav_per_share=50.0),
        stored_report(C, day(1), nav_per_share=0.0),
    ]
    tables = {
        "stored_quotes": quotes,
        "stored_registry": classes,
        "stored_fundamentals": reports,
    }
    return write_inputs(tmp_path_factory.mktemp("studies"), **tables)


def test_administrator_exposure_does_not_double_count_assets(spark, folder):
    expected = [("X", 2, 600, 0.75, 2, 9000, 1), (None, 2, 200, 0.25, 2, 1000, 0)]
    assert collect_tuples(market.administrator_exposure(spark, folder)) == expected


def test_market_breadth_aggregates_by_session(spark, folder):
    decline_pct = -1200 / 102
    expected = (
        day(5),
        5,
        1,
        1,
        0,
        6000,
        40,
        approx((decline_pct + 10) / 2),
        approx((decline_pct + 3 * 10) / 4),
        1,
    )
    assert collect_tuples(market.market_breadth(spark, folder))[-1] == expected


def test_valuation_coverage_classifies_every_quote(spark, folder):
    actual = collect_tuples(valuation.valuation_coverage(spark, folder))[-5:]
    turnover_by_status = {
        "no_class": 1000,
        "no_nav": 0,
        "no_report": 1000,
        "stale": 3000,
        "valued": 1000,
    }
    assert actual == [
        (day(5), status, 1, turnover, 0.2)
        for status, turnover in turnover_by_status.items()
    ]


def test_peer_ranks_group_by_trimmed_segment_and_require_positive_ratio(spark, folder):
    assert collect_tuples(
        valuation.segment_peer_ranks(spark, folder).filter("peers > 1")
    ) == [
        ("A", day(5), "Shops", 0.9, 2, 1, approx(1), approx(0.9)),
        ("B", day(5), "Shops", 1.1, 2, 2, approx(1), approx(1.1)),
    ]


def test_monthly_market_data_joins_only_same_month_report(spark, folder):
    actual = collect_tuples(valuation.monthly_market_vs_report(spark, folder))
    assert actual[0] == (
        "A",
        day(1),
        5,
        100,
        102,
        90,
        90,
        5000,
        None,
        approx(2),
        0.9,
        0.5,
    )
    assert actual[2] == (
        "B",
        day(1),
        1,
        55,
        55,
        55,
        55,
        3000,
        approx(10),
        None,
        None,
        None,
    )


def test_score_weights_affect_which_quotes_trigger_alerts(spark, folder):
    assert collect_tuples(market.score_setting_sweep(spark, folder))[:3] == [
        (10, "activity", 2, approx((32.19 + 48.33) / 2, abs=0.01), 0, 0, 0),
        (10, "default", 2, approx((33.83 + 66.10) / 2, abs=0.01), 1, 0, 1),
        (10, "price", 2, approx((34.31 + 79.50) / 2, abs=0.01), 1, 0, 1),
    ]


def test_report_restatement_requires_different_version(spark, tmp_path):
    restated = [
        report_row(2, A, version="x", nav="-50"),
        report_row(1, A, version="10", nav="25"),
        report_row(1, A),
    ]
    resubmitted = [
        report_row(1, B, version="2"),
        report_row(2, B, version="2.0", nav="7"),
    ]
    restatements_df = fundamentals.report_restatements(
        spark, write_inputs(tmp_path, monthly_reports=restated + resubmitted)
    )
    assert collect_tuples(restatements_df) == [
        (A, day(1), 3, 3, 0, 10, -50, 25, 1000, 1000, 150)
    ]


def test_legacy_funds_are_reconciled_against_latest_snapshots(spark, tmp_path):
    tables = {
        "legacy_funds": [
            {"cnpj_fundo": cnpj, "tp_fundo": "FII"}
            for cnpj in ("1", "0.001", "2", "3", "4", None)
        ],
        "class_snapshots": [
            class_row(2, 1, cnpj_classe="01"),
            class_row(2, 2, cnpj_classe="2", tipo_classe="Outra"),
            class_row(1, 4, cnpj_classe="4"),
        ],
        "fund_snapshots": [
            fund_row(1, 1, cnpj_fundo="1"),
            *[fund_row(1, 3, cnpj_fundo="3")] * 2,
        ],
    }
    reconciled_df = registry.legacy_reconciliation(
        spark, write_inputs(tmp_path, **tables)
    )
    expected = [
        (2, 1, 1, "real_estate_class"),
        (1, 1, 0, "other_class"),
        (1, 0, 2, "fund_only"),
        (1, 0, 0, "not_found"),
    ]
    assert collect_tuples(reconciled_df) == [
        (f"{number:014}", *row) for number, row in enumerate(expected, 1)
    ]
