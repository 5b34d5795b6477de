"""Test that landed files are identified by content digest and that loads read and write only changed data."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from fundwatch.functions.digests import content_digest
from fundwatch.jobs.quotes import load_quotes
from fundwatch.jobs.run import Run
from fundwatch.schemas import FUNDAMENTALS, QUOTES, to_ddl
from tests.support.builders import day, quote, report_row, response_row, write_inputs
from tests.support.compare import collect_tuples
from tests.support.runs import figures, make_quote_line, periods


@pytest.fixture
def load(spark, tmp_path):
    """Provide a function that loads quote lines for the listed tickers and returns the run and each file's status."""

    def run_load(lines, listed_tickers="AB", **tables):
        responses = [response_row(ticker=ticker) for ticker in listed_tickers]
        folder = write_inputs(
            tmp_path / "in", quote_lines=lines, listing_details=responses, **tables
        )
        run = Run(spark, folder, tmp_path)
        return run, dict(collect_tuples(load_quotes(run), "file_id", "status"))

    return run_load


def make_parsed_quotes_df(spark, file_id, closes: dict[int, int]):
    """Build one file's parsed quotes for a single ticker from its daily closing prices."""
    values = [
        ("A", day(n), *[Decimal(close)] * 4, None, None, file_id, n)
        for n, close in closes.items()
    ]
    return (
        spark.createDataFrame(values, to_ddl(QUOTES.columns)).coalesce(1).checkpoint()
    )


def test_digest_ignores_row_order_and_detects_content_changes(spark):
    contents = map(
        str.split, ["ab cd", "cd ab", "ab ce", "ab ab", "cd cd", "a-", "-a", "ab cd cd"]
    )
    rows = [
        (file_id, *(cell.strip("-") or None for cell in row))
        for file_id, file_rows in enumerate(contents)
        for row in file_rows
    ]
    digests_df = (
        spark.createDataFrame(rows, "file int, x string, y string")
        .groupBy("file")
        .agg(content_digest("x", "y"))
    )
    first, *others = (digest for _, digest in collect_tuples(digests_df))
    assert first == others[0] and len(set(others)) == len(others)


def test_corrected_file_with_same_row_count_reloads_without_overwriting_newer_data(
    load,
):
    newer_lines = [make_quote_line(3, "A", 2, 300)]
    uncorrected_lines = [make_quote_line(4, "B", 1, 1)] * 2
    duplicate_key_lines = [
        make_quote_line(1, "A", 1, 100),
        make_quote_line(1, "A", 1, 200),
    ]
    incorrect_lines = [make_quote_line(2, "B", 5, 500), make_quote_line(2, "B", 6, 700)]
    _, status = load(
        [*duplicate_key_lines, *incorrect_lines, *newer_lines, *uncorrected_lines]
    )
    assert status == {1: "rejected", 2: "loaded", 3: "loaded", 4: "rejected"}
    run, status = load(
        [
            make_quote_line(1, "A", 1, 100),
            make_quote_line(1, "A", 2, 200),
            make_quote_line(2, "B", 5, 600),
            *newer_lines,
            *uncorrected_lines,
        ]
    )
    assert status == {
        1: "loaded again",
        2: "loaded again",
        3: "unchanged",
        4: "still rejected",
    }
    assert collect_tuples(run.rows(QUOTES), "ticker", "close", "file_id") == [
        ("A", 1, 1),
        ("A", 3, 3),
        ("B", 6, 2),
        ("B", 7, 2),
    ]
    assert collect_tuples(
        run.spark.read.parquet(figures(run, "quote_load")["quotes_no_longer_sent"]),
        "close",
    ) == [(7,)]


def test_listing_change_reprocesses_only_affected_files(load):
    tickers_by_file = {1: "AB", 2: "ABC", 3: "BD", 4: "ABBC"}
    lines = [
        make_quote_line(file_id, ticker, file_id, 100)
        for file_id, tickers in tickers_by_file.items()
        for ticker in tickers
    ]
    assert load(lines, "AB")[1] == {
        1: "loaded",
        2: "loaded",
        3: "loaded",
        4: "rejected",
    }

    run, status = load(lines, "ABC")
    assert status == {
        1: "unchanged",
        2: "loaded again",
        3: "unchanged",
        4: "still rejected",
    }
    assert figures(run, "quote_load")["files_read"] == 1
    assert figures(load(lines, "BC")[0], "quote_load")["files_read"] == 0

    run, status = load(lines, "C")
    assert status == {1: "unchanged", 2: "unchanged", 3: "unchanged", 4: "loaded again"}
    assert collect_tuples(run.rows(QUOTES).filter(col("ticker") == "C"), "file_id") == [
        (2,),
        (4,),
    ]
