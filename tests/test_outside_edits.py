"""Test loading external edits from manually corrected files and a relational database. All data is synthetic."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest

from fundwatch.cli import load_corrections
from fundwatch.jobs.corrections import load_corrected_files
from fundwatch.jobs.run import Run
from fundwatch.operators.gates import MissingColumnsError
from fundwatch.queries.quotes import quote_load
from fundwatch.schemas import QUOTES, REPORT_FIGURES
from tests.support.builders import (
    class_row,
    day,
    line_row,
    quote,
    quote_record,
    response_row,
    stored_class,
    write_inputs,
)
from tests.support.compare import collect_tuples

QUOTE_HEADER = "file_id,ticker,trade_date,open,high,low,close,trades,turnover"
REPORT_HEADER = ",".join(["file_id", "class_cnpj", "reference_date", *REPORT_FIGURES])


def write_files(folder, **files):
    folder.mkdir()
    for name, lines in files.items():
        (folder / f"{name}.csv").write_text(
            "\n".join(lines), "utf-8-sig", newline="\r\n" if name == "a" else "\n"
        )
    return str(folder)


def test_each_edited_file_uses_its_own_header_and_is_validated_independently(
    spark, tmp_path
):
    reordered_header = (
        "Note,Turnover,Trades,Close,Low,High,Open,Trade_Date,Ticker,File_Id"
    )
    quotes_folder = write_files(
        tmp_path / "quotes",
        a=[
            QUOTE_HEADER,
            "1,A,2025-01-01,1,1,1,1.5,N/A,oops",
            "1,A,2025-01-02,1,1,1,2,3,4",
        ],
        b=[reordered_header, '"two\nlines",,7.0,9,1,1,1,2025-01-02,A,2'],
        no_close=[
            QUOTE_HEADER,
            "3,A,2025-01-03,1,1,1,5,1,1",
            "3,A,2025-01-04,1,1,1,NaN,1,1",
        ],
        repeated=[QUOTE_HEADER, *["4,A,2025-01-05,1,1,1,5,1,1"] * 2],
    )
    reports_folder = write_files(
        tmp_path / "reports",
        a=[REPORT_HEADER, "5,11.111.111/1111-11,2025-01-01,12,1,1000,10,1e2,,,,"],
        short_cnpj=[REPORT_HEADER, "6,191,2025-01-01,1,1,1,1,1,1,1,1,1"],
    )
    folder = write_inputs(
        tmp_path / "in", stored_quotes=[quote("A", 1, 50), quote("B", 1, 60)]
    )
    for _ in range(2):
        loaded_df = load_corrections(
            spark,
            folder,
            tmp_path / "out",
            datetime(2025, 2, 1, tzinfo=UTC),
            quotes_folder,
            reports_folder,
        )
        assert collect_tuples(loaded_df) == [
            ("fundamentals", "1" * 14, day(1), 100, 1000, 12, 5),
            ("quotes", "A", day(1), 1.5, None, None, 1),
            ("quotes", "A", day(2), 9, None, 7, 2),
            ("quotes", "B", day(1), 60, 1000, 10, None),
        ]
    corrected_df = (
        Run(spark, folder, tmp_path / "out").table(QUOTES).read().filter("ticker = 'A'")
    )
    assert (
        collect_tuples(corrected_df, "source", "updated_at")
        == [("B3", datetime(2025, 2, 1))] * 2
    )


def test_missing_columns_are_reported_and_nothing_is_written(spark, folders, tmp_path):
    quotes_folder = write_files(
        tmp_path / "quotes", a=[QUOTE_HEADER, "1,A,2025-01-01,1,1,1,1,1,1"]
    )
    reports_folder = write_files(
        tmp_path / "reports",
        a=[REPORT_HEADER],
        b=[REPORT_HEADER.replace("holders", "owners")],
    )
    run = Run(spark, folders["empty"])
    with pytest.raises(MissingColumnsError, match="lacks required columns: holders$"):
        load_corrected_files(run, quotes_folder, reports_folder)
    assert not run.table(QUOTES).exists


def test_correction_is_preserved_when_source_file_is_reprocessed(spark, tmp_path):
    lines = [line_row(1, quote_record(ticker, close=100)) for ticker in "AB"]
    output = tmp_path / "out"
    folder = write_inputs(
        tmp_path / "in", quote_lines=lines, listing_details=[response_row(ticker="A")]
    )
    quote_load(spark, folder, output)
    corrections_folder = write_files(
        tmp_path / "quotes", a=[QUOTE_HEADER, "1,A,2025-01-02,1,1,1,1.25,1,1"]
    )
    load_corrections(spark, folder, output, None, corrections_folder, None)
    write_inputs(
        tmp_path / "in",
        quote_lines=lines,
        listing_details=[response_row(ticker=ticker) for ticker in "AB"],
    )
    assert collect_tuples(quote_load(spark, folder, output), "ticker", "close") == [
        ("A", Decimal("1.25")),
        ("B", 1),
    ]
