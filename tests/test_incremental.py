"""Test that incremental updates scale with each day's data and match a full rebuild."""

from random import Random

import pytest
from fundwatch.jobs.indicators import compute_all_indicators, update_indicators
from fundwatch.jobs.run import Run
from fundwatch.queries.quotes_sql import QUOTE_LOAD
from fundwatch.schemas import FUNDAMENTALS, INDICATORS, QUOTES, REGISTRY
from fundwatch.settings import Scoring
from tests.support.builders import (
    day,
    quote,
    response_row,
    stored_class,
    stored_report,
    write_inputs,
)
from tests.support.compare import collect_tuples
from tests.support.runs import figures, make_quote_line

CNPJ_A, CNPJ_B = "1" * 14, "2" * 14


def test_class_deletions_and_settings_changes_apply_to_full_history(
    spark, folders, tmp_path
):
    run = Run(spark, folders["odd"], tmp_path)
    update_indicators(run)
    run.table(REGISTRY).replace(run.table(REGISTRY).read().filter("class_id > 5"))
    for run in (
        run,
        Run(spark, folders["odd"], tmp_path, scoring=Scoring(window_rows=5)),
    ):
        update_indicators(run)
        assert collect_tuples(run.rows(INDICATORS)) == collect_tuples(
            compute_all_indicators(run)
        )


@pytest.fixture(scope="module")
def corrected_market(spark, tmp_path_factory):
    """Write inputs where A's day 5 price drop is corrected on day 7 and B's day 5 drop arrives late, on day 8."""
    lines = [
        make_quote_line(1, "A", 5, 9_000, landed_on=5),
        make_quote_line(1, "B", 5, 10_250, landed_on=5),
        *[make_quote_line(2, "A", 6, 1, landed_on=6)] * 2,
        make_quote_line(3, "A", 5, 10_250, landed_on=7),
        make_quote_line(4, "B", 5, 9_000, landed_on=8),
        make_quote_line(4, "B", 8, 9_000, landed_on=8),
    ]
    tables = {
        "stored_quotes": [
            quote(ticker, *pair)
            for ticker in "AB"
            for pair in enumerate([100, 101, 100, 102], 1)
        ],
        "listing_details": [response_row(ticker=ticker) for ticker in "AB"],
    }
    return [
        write_inputs(tmp_path_factory.mktemp("in"), quote_lines=lines[:count], **tables)
        for count in (5, 7)
    ]
