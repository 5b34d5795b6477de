"""Test registry sync, funds without classes and ticker matching against hand-computed results."""

from datetime import UTC, datetime

import pytest
from fundwatch.jobs.run import Run
from fundwatch.operators.gates import MissingColumnsError
from fundwatch.plans import listing
from fundwatch.queries import matching, registry
from fundwatch.schemas import REGISTRY, REGISTRY_CHANGES
from fundwatch.vocabulary import OPERATING
from tests.support.builders import (
    class_row,
    make_input_df,
    fund_row,
    response_row,
    stored_class,
    write_inputs,
)
from tests.support.compare import rows, collect_tuples
from tests.support.faults import SimulatedCrash, crash_before_publishing

CLASSES = [
    stored_class(1, class_cnpj="1", fund_cnpj="1", ticker="OLDD11"),
    stored_class(2, class_cnpj="2", fund_cnpj="20"),
    stored_class(3, class_cnpj="3", fund_cnpj="30"),
    stored_class(4, class_cnpj="4", fund_cnpj="30"),
    stored_class(5, class_cnpj="5", fund_cnpj="5", ticker="GONE11", is_present=False),
    stored_class(6, class_cnpj="6", fund_cnpj="6", ticker="DROP11"),
]
TICKER_BY_CNPJ = {
    "1": "AAAA11",
    "20": "BBBB11",
    "30": "CCCC11",
    "5": "EEEE11",
    "6": None,
    "99": "ZZZZ11",
}
LISTING = [response_row(cnpj, ticker) for cnpj, ticker in TICKER_BY_CNPJ.items()]


@pytest.fixture
def one_snapshot(tmp_path):
    return write_inputs(
        tmp_path / "in",
        stored_registry=[
            stored_class(1, status=OPERATING, manager="X", ticker="AAAA11"),
            stored_class(2, status=OPERATING, manager="X"),
            stored_class(3, status=OPERATING, manager="X"),
            stored_class(5, status=OPERATING, is_present=False),
        ],
        class_snapshots=[
            class_row(9, class_id, fund_id=class_id) for class_id in (1, 2, 4, 5)
        ],
        fund_snapshots=[fund_row(9, 1, gestor="Y")],
    )


def test_fund_consolidation_keeps_first_non_null_name_and_manager_order(
    spark, tmp_path
):
    fields = [(None, "Zeta"), ("Fund A", " Alfa"), ("Fund B", "Zeta ")]
    funds = [
        fund_row(1, 7, denominacao_social=name, gestor=manager)
        for name, manager in fields
    ]
    consolidated_df = registry.fund_consolidation(
        spark, write_inputs(tmp_path, fund_snapshots=funds)
    )
    assert collect_tuples(consolidated_df, "fund_name", "administrator", "manager") == [
        ("Fund A", None, "Zeta | Alfa")
    ]


def test_crash_before_registry_commit_does_not_duplicate_change_log_entries(
    spark, one_snapshot, tmp_path
):
    with crash_before_publishing(REGISTRY), pytest.raises(SimulatedCrash):
        registry.registry_sync(spark, one_snapshot, tmp_path / "out")
    for _ in range(2):
        assert collect_tuples(
            registry.registry_change_log(spark, one_snapshot, tmp_path / "out"),
            "class_id",
        ) == [(1,), (2,)]


def test_only_unambiguous_matches_are_assigned(spark, tmp_path):
    folder = write_inputs(
        tmp_path / "in", stored_registry=CLASSES, listing_details=LISTING
    )
    expected = [
        (1, "AAAA11"),
        (2, "BBBB11"),
        (3, None),
        (4, None),
        (5, "GONE11"),
        (6, None),
    ]
    assert (
        collect_tuples(
            matching.ticker_assignment(spark, folder, tmp_path / "out"),
            "class_id",
            "ticker",
        )
        == expected
    )
    registry_df = Run(spark, folder, tmp_path / "out").table(REGISTRY).read()
    assert collect_tuples(registry_df, "class_id", "ticker") == expected
    assert collect_tuples(registry_df.drop("ticker")) == collect_tuples(
        make_input_df(spark, "stored_registry", CLASSES).drop("ticker")
    )


def test_match_audits_report_review_counts_unmatched_listings_and_coverage(
    spark, tmp_path
):
    folder = write_inputs(tmp_path, stored_registry=CLASSES, listing_details=LISTING)
    [review] = rows(matching.ticker_review(spark, folder).drop("crawl_date"))
    assert list(review.values()) == [2, 3, 4, 1, 1, 2, 1, 0, "NECESSITA REVISAO", True]
    assert collect_tuples(matching.listing_registry_audit(spark, folder), "cnpj") == [
        ("99",)
    ]
    coverage = collect_tuples(
        matching.match_coverage(spark, folder),
        "found_by_class",
        "found_by_fund",
        "coverage_pct",
    )
    assert coverage == [(3, 2, pytest.approx(500 / 6))]


def test_dry_run_approves_conflict_free_assignment(spark, tmp_path):
    folder = write_inputs(
        tmp_path, stored_registry=CLASSES, listing_details=[response_row("2", "BBBB11")]
    )
    assert collect_tuples(matching.ticker_dry_run(spark, folder), "verdict") == [
        ("APROVADO PARA PROXIMA ETAPA",)
    ]


@pytest.mark.parametrize("second_ticker", ["AAAA11", "AAAA12"])
def test_duplicate_class_match_leaves_all_tickers_unchanged(
    spark, tmp_path, second_ticker
):
    folder = write_inputs(
        tmp_path,
        stored_registry=CLASSES,
        listing_details=[*LISTING, response_row("1", second_ticker)],
    )
    result = rows(matching.ticker_assignment(spark, folder))
    assert len(result) == len(CLASSES)
    for row in result:
        assert (row["ticker"], row["match_type"], row["applied"]) == (
            row["previous_ticker"],
            None,
            False,
        )
