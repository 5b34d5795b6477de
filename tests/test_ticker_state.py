"""Test that indicators updated incrementally from each ticker's latest quotes match a full rebuild."""

from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import col

from fundwatch.jobs.cumulative import ingest_delivery
from fundwatch.jobs.indicators import compute_all_indicators
from fundwatch.jobs.registry import assign_tickers
from fundwatch.jobs.run import Run
from fundwatch.schemas import FUNDAMENTALS, INDICATORS, QUOTES
from tests.support.builders import (
    day,
    make_input_df,
    quote,
    response_row,
    stored_class,
    stored_report,
    write_inputs,
)
from tests.support.compare import collect_tuples
from tests.support.runs import list_table_files, periods

CNPJ, OTHER_CNPJ = "1" * 14, "2" * 14
TWO_CLASSES = [
    stored_class(1, class_cnpj=CNPJ, ticker="A"),
    stored_class(2, class_cnpj=OTHER_CNPJ, ticker="B"),
]


def report(cnpj, month, nav):
    """Build a stored report row for `month`, where 1 is January 2025."""
    year_offset, month_index = divmod(month - 1, 12)
    return stored_report(
        cnpj, date(2025 + year_offset, month_index + 1, 1), nav_per_share=nav
    )


def assert_matches_full_rebuild(run):
    assert collect_tuples(run.rows(INDICATORS)) == collect_tuples(
        compute_all_indicators(run)
    )


def test_cumulative_feed_logs_by_month_and_writes_only_changed_partitions(
    spark, tmp_path
):
    folder = write_inputs(
        tmp_path / "in",
        stored_quotes=[quote("A", 30, 100), quote("A", 31, 101), quote("B", 32, 5)],
    )
    ytd_quotes = [
        quote("A", day_number, close)
        for day_number, close in enumerate([100, 101, 100, 102, 90], 30)
    ]
    corrected_quotes = [
        *ytd_quotes[:-1],
        ytd_quotes[-1] | {"open": ytd_quotes[0]["open"]},
    ]
    written_partitions = []
    for delivery_number, quotes in enumerate(
        [ytd_quotes[:-1], ytd_quotes, ytd_quotes, ytd_quotes * 2, corrected_quotes], 1
    ):
        run = Run(spark, folder, tmp_path)
        files_before = list_table_files(run, QUOTES, INDICATORS)
        log_df = ingest_delivery(
            run,
            delivery_number,
            make_input_df(spark, "stored_quotes", quotes).selectExpr(
                "*", "1L AS line_id"
            ),
        )
        written_partitions.append(
            [
                periods(list_table_files(run, spec) - files_before)
                for spec in (QUOTES, INDICATORS)
            ]
        )
    assert written_partitions[1:] == [
        [{202502}, {202502}],
        [set(), set()],
        [set(), set()],
        [{202502}, set()],
    ]
    assert collect_tuples(log_df.filter(col("month") == day(32)).drop("month")) == [
        (1, 2, 0, 0, 3, 2, 3000, 0),
        (2, 1, 0, 2, 4, 2, 4000, 1),
        (3, 0, 0, 3, 4, 2, 4000, 1),
        (4, 0, 0, 0, 4, 2, 4000, 1),
        (5, 0, 1, 2, 4, 2, 4000, 1),
    ]
    assert_matches_full_rebuild(run)
