"""Test queries on small synthetic datasets against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx

from fundwatch.catalog import QUERIES
from fundwatch.plans.learning import evaluate_next_alert
from fundwatch.settings import Scoring
from fundwatch.vocabulary import OPERATING, REAL_ESTATE_CLASS
from tests.support import builders
from tests.support.builders import (
    class_row,
    day,
    fund_row,
    line_row,
    quote,
    quote_record,
    report_row,
    response_row,
    stored_class,
    stored_report,
)
from tests.support.compare import collect_tuples

CNPJ = "1" * 14
STABLE_CLOSES = [100, 101, 100, 102]


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a query and collects the selected columns as sorted tuples.

    If no tables are passed, the query reads the previously written inputs.
    """

    def run_query(query_name, columns="", **tables):
        folder = builders.write_inputs(tmp_path, **tables) if tables else str(tmp_path)
        return collect_tuples(QUERIES[query_name](spark, folder), *columns.split())

    return run_query


def make_quote_history(ticker, closes):
    return [
        quote(ticker, day_number, close)
        for day_number, close in enumerate(closes, 1)
        if close is not None
    ]


def page_row(body, crawl_id=1):
    return {"crawl_id": crawl_id, "crawl_date": day(1), "page_number": 1, "body": body}


def test_listing_extract_preserves_raw_json_values(result):
    body = r"""{"idFNET": 12345678.50, "quotaCount": 1e3, "type": -0, "cnpj": 7, "acronym": "a \" 1.50, b\\",
        "segment": [1.50,{"x":2E+2}], "shareHolder": {"shareHolderName": 0.10}}"""
    malformed_bodies = ['{"idFNET": 01.5}', '{"type": 1, 1.5: 2}', '{"idFNET": 1.}']
    responses = [response_row() | {"body": text} for text in [body, *malformed_bodies]]
    columns = "id_fnet quota_count type cnpj acronym segment share_holder_name"
    assert result("listing_extract", columns, listing_details=responses) == [
        ("12345678.50", "1e3", "-0", "7", 'a " 1.50, b\\', '[1.50,{"x":2E+2}]', "0.10")
    ]
    assert result("listing_failures", "response_id") == [(2,), (3,), (4,)]


def test_listing_failures_report_first_matching_reason(result):
    bodies = [" ", "0", "{}", "[1]", '{"a": 1', '{"a": 1}']
    responses = [response_row() | {"body": body} for body in bodies] + [
        response_row() | {"fetch_error": "timeout"}
    ]
    failures = result(
        "listing_failures", "response_id reason error", listing_details=responses
    )
    assert [reason for _, reason, _ in failures] == [
        *["empty"] * 3,
        *["invalid"] * 2,
        "fetch_error",
    ]
    assert (failures[0][2], failures[-1][2]) == ("Resposta vazia", "timeout")


def test_listing_pages_yield_fund_ids_only_from_json_objects(result):
    body = r'{"page": {"totalRecords": 2}, "results": ["{\"id\":7}", {"id": 12345678.0}, null, {"id": "8"}, {"id": 8}]}'
    details = [
        response_row() | {"id_fnet": "8"},
        response_row() | {"id_fnet": "12345678.0", "body": ""},
    ]
    pages = [page_row(body), page_row(body[:-1], crawl_id=2)]
    entries = result(
        "listing_page_entries",
        "position id_fnet",
        listing_pages=pages,
        listing_details=details,
    )
    assert entries == [(1, None), (2, "12345678.0"), (3, None), (4, "8"), (5, "8")]
    assert result("crawl_reconciliation") == [
        (1, 2, 5, 2, 1, 1, 1, False),
        (2, None, 0, 0, 0, 0, 0, False),
    ]


def test_detects_duplicate_missing_ambiguous_and_renamed_tickers(result):
    previous = [response_row("1", "OLD", 1), response_row("2", "A", 1)]
    current = [
        response_row("1", " A", 2),
        response_row("2", "A", 2),
        response_row("3", "a", 2),
        response_row("4", " ", 2),
    ]
    classes = [
        stored_class(10, class_cnpj="1"),
        stored_class(9, fund_cnpj="2"),
        stored_class(8, class_cnpj="3"),
    ]
    tables = {
        "listing_details": previous + current,
        "stored_registry": classes,
        "stored_quotes": make_quote_history("OLD", STABLE_CLOSES),
    }
    issues = result("listing_ticker_issues", "response_id issue ticker_rows", **tables)
    assert issues == [(3, "duplicate", 2), (4, "duplicate", 2), (6, "missing", None)]
    assert result("ambiguous_tickers") == [("A", 2, 2, 2, "9, 10")]
    assert result("renamed_tickers") == [("1".zfill(14), day(2), "OLD", "A", 4)]


def test_watchlist_search_checks_all_cnpj_columns(result, tmp_path):
    watchlist = [
        {"cnpj": "7", "fund_ids": [" 5.0", "5", "x", None]},
        {"cnpj": "8", "fund_ids": []},
    ]
    classes = [
        class_row(1, 1, 5, cnpj_classe="8"),
        class_row(2, 2, 5, cnpj_classe="0.007"),
    ]
    actual = result(
        "watchlist_classes",
        "fund_ids classes_found class_id",
        watchlist=watchlist,
        class_snapshots=classes,
    )
    assert actual == [("", 0, None), (" 5.0, 5, x", 1, 2)]

    funds = builders.make_arrow_table("fund_snapshots", [fund_row(2, 5)]).append_column(
        "CNPJ_Administrador", pa.array([7])
    )
    pq.write_table(funds, tmp_path / "fund_snapshots.parquet")
    hits = result("watchlist_search", "watch_id source_column row_ord")
    assert hits == [(1, "cnpj_administrador", 1), (1, "cnpj_classe", 2)]
    assert result("watchlist_status", "class_hits fund_hits status") == [
        (0, 0, "NAO ENCONTRADO"),
        (1, 1, "ENCONTRADO"),
    ]


def test_registry_history_closes_versions_on_gap_or_change_and_skips_invalid_snapshots(
    result,
):
    class_1_rows = [class_row(day_number, 1) for day_number in (1, 2, 2, 3, 5)]
    class_2_rows = [class_row(1, 2), class_row(3, 2), class_row(4, 2, situacao="X")]
    stored_classes = [stored_class(2), stored_class(3, is_present=False)]
    tables = {
        "class_snapshots": class_1_rows + class_2_rows,
        "stored_registry": stored_classes,
    }
    assert result(
        "registry_history", "class_id version valid_from valid_to", **tables
    ) == [
        *[(1, 1, day(1), day(4)), (1, 2, day(5), None)],
        *[(2, 1, day(1), day(4)), (2, 2, day(4), day(5))],
    ]
    changes = result("registry_new_and_missing", "class_id change was_present")
    assert changes == [(1, "new", None), (2, "missing", True), (3, "missing", False)]


def test_active_catalog_left_joins_operating_classes_to_funds(result):
    classes = [
        class_row(1, 1, 5),
        class_row(1, 2, 5),
        class_row(1, 3),
        class_row(1, 4, 5, situacao=f" {OPERATING}"),
    ]
    funds = [
        fund_row(1, 5, gestor=" X "),
        fund_row(1, 5, gestor="Y"),
        fund_row(1, None, gestor="Z"),
    ]
    catalog = result(
        "active_catalog",
        "class_id manager",
        class_snapshots=classes,
        fund_snapshots=funds,
    )
    assert catalog == [(1, "X"), (1, "Y"), (2, "X"), (2, "Y"), (3, None)]
    assert {("class_id", 5, 0, 3), ("fund_id", 4, 1, 1), ("manager", 4, 1, 2)} < set(
        result("catalog_completeness")
    )


def test_legacy_fund_type_filter_and_registry_value_counts(result):
    legacy_funds = [
        {"tp_fundo": fund_type, "sit": "A"}
        for fund_type in ("fii", "FIIM", "FIIM", "F.I.I.", None)
    ]
    tables = {
        "legacy_funds": legacy_funds,
        "class_snapshots": [class_row(1, 1, tipo_classe="old"), class_row(2, 1)],
    }
    assert result("legacy_real_estate_funds", "fund_type", **tables) == [
        ("FIIM",),
        ("FIIM",),
        ("fii",),
    ]
    assert result("registry_value_counts") == [
        *[
            ("class_status", 1, OPERATING, 1),
            ("class_type", 1, REAL_ESTATE_CLASS, 1),
            ("legacy_status", 1, "A", 3),
        ],
        *[("legacy_type", 1, "FIIM", 2), ("legacy_type", 2, "F.I.I.", 1)],
        *[("legacy_type", 3, "fii", 1), ("legacy_type", 4, None, 1)],
    ]


def test_point_in_time_valuation_uses_latest_report_month_filed_as_of_trade_date(
    result,
):
    filings = [
        ("2025-01-01", "1", "100", 41),
        ("2025-01-01", "2", "50", 45),
        ("2025-02-01", "1", "200", 70),
    ]
    filings += [("2025-01-01", "3", "10", 75)]
    reports = [
        report_row(1, CNPJ, *report_args) | {"data_entrega": str(day(filing_day))}
        for *report_args, filing_day in filings
    ]
    tables = {
        "monthly_reports": reports,
        "stored_registry": [stored_class(1, ticker="A", class_cnpj=CNPJ)],
        "stored_quotes": [
            quote("A", day_number, 100) for day_number in (40, 41, 45, 70, 75)
        ],
    }
    valuations = result("point_in_time_valuation", "trade_date price_to_book", **tables)
    assert [ratio for _, ratio in valuations] == [None, 1, 2, 0.5, 0.5]
    assert result("filing_delays", "month max_delay_days max_lookahead_days") == [
        (day(1), 10, 40),
        (day(32), 11, 38),
    ]
    assert result(
        "report_file_preview", "position reference_date implied_nav deviation_pct"
    ) == [(1, day(32), 100, 50)]


def test_trailing_yield_overdue_reports_and_largest_funds(result):
    def make_report(cnpj, month, holders, rate, net_assets=None):
        metrics = {
            "holders": holders,
            "dividend_yield": rate,
            "effective_return": rate,
            "net_assets": net_assets,
        }
        return stored_report(cnpj, month, **metrics)

    reports = [
        make_report("1", date(2024, 1, 1), 10, 0.5),
        make_report("1", date(2024, 2, 1), 14, 0.25),
    ]
    reports += [
        make_report("1", day(1), 20, 0.5),
        make_report("2", day(1), None, None, Decimal(5)),
    ]
    reports += [make_report("3", date(2024, 11, 1), 1, 0.0, Decimal(900))]
    classes = [
        stored_class(class_id, ticker=f"T{class_id}", class_cnpj=str(class_id))
        for class_id in (1, 3, 4)
    ]
    assert result(
        "trailing_yield", stored_fundamentals=reports, stored_registry=classes
    )[1:4] == [
        ("1", date(2024, 2, 1), 2, 0.75, 0.875, 4),
        ("1", day(1), 2, 0.75, 0.875, 6),
        ("2", day(1), 1, None, None, None),
    ]
    assert result("overdue_reports", "class_id months_behind") == [(3, 2), (4, None)]
    assert result("largest_funds", "position class_cnpj") == [(1, "2"), (2, "1")]


def test_trading_gaps_exclude_non_trading_days(result):
    quotes = make_quote_history("A", [1, 1, None, 1, 1, 1]) + make_quote_history(
        "B", [100, None, None, None, 110]
    )
    assert result("trading_gaps", stored_quotes=quotes) == [
        ("B", day(2), day(4), 2, day(5), 10),
        ("B", day(6), day(6), 1, None, None),
    ]


def test_valuation_refresh_reflects_new_reports_and_unmatched_tickers(result):
    tables = {
        "stored_registry": [
            stored_class(1, ticker="A", class_cnpj=CNPJ),
            stored_class(2, ticker="B", class_cnpj="2"),
        ],
        "stored_fundamentals": [
            stored_report(cnpj, day(1), nav_per_share=50.0) for cnpj in (CNPJ, "2")
        ],
        "stored_quotes": [quote("A", 31, 100), quote("A", 32, 100), quote("B", 1, 100)],
        "monthly_reports": [report_row(1, CNPJ, "2025-02-01")],
        "listing_details": [response_row(CNPJ, "A")],
    }
    changes = result(
        "valuation_refresh",
        "ticker trade_date old_price_to_book price_to_book",
        **tables,
    )
    assert changes == [("A", day(32), 2, 1), ("B", day(1), 2, None)]


def test_price_crash_is_not_flagged_as_split(result):
    closes = {
        "CRASH": 7.41,
        "THIRTEEN": 7.69,
        "TEN": 9.8,
        "NINE": 10.8,
        "REVERSE": 204,
        "ZERO": 0,
        "FLAT": 100,
    }
    quotes = [
        row
        for ticker, close in closes.items()
        for row in make_quote_history(ticker, [100, close])
    ]
    splits = result(
        "suspected_splits",
        "ticker event factor",
        stored_quotes=quotes[:6],
        extra_quotes=quotes[4:],
    )
    assert splits == [
        ("REVERSE", "reverse_split", 2),
        ("TEN", "split", 10),
        ("THIRTEEN", "split", 13),
    ]


def test_split_adjustment_identifies_false_and_masked_alerts(result):
    columns = "trade_date adjustment adjusted_close return_pct alert_effect"
    adjusted = result(
        "split_adjusted_history",
        columns,
        extra_quotes=make_quote_history("A", [*STABLE_CLOSES, 10.2, 9, 18]),
    )
    assert [row[1:] for row in adjusted[3:]] == [
        (0.2, approx(20.4), 2, None),
        (2, 20.4, 0, "caused"),
        (2, 18, approx(-200 / 17), "hidden"),
        (1, 18, 0, None),
    ]


@pytest.mark.parametrize(
    "name", ["attention_scores", "market_breadth", "score_quartiles"]
)
def test_scoring_settings_propagate_to_queries(spark, folders, name):
    query = QUERIES[name]
    assert collect_tuples(
        query(spark, folders["odd"], scoring=Scoring(window_rows=3))
    ) != collect_tuples(query(spark, folders["odd"]))


def test_roc_auc_distinguishes_nearly_equal_probabilities(spark):
    rows = [
        (0.5, 50.0, False),
        (0.5 + 1e-9, 50.0, True),
        (0.5 + 2e-9, 50.0, False),
        (0.9, 70.0, True),
    ]
    predictions_df = spark.createDataFrame(
        rows, "probability double, attention_score double, label boolean"
    )
    assert collect_tuples(
        evaluate_next_alert(predictions_df, 0.5), "roc_area", "score_roc_area"
    ) == [(0.75, 0.75)]
    assert collect_tuples(
        evaluate_next_alert(predictions_df.limit(2), 0.5), "roc_area", "score_roc_area"
    ) == [(1, 0.5)]
