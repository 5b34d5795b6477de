"""Test CSV export, manual correction and reloading of rejected deliveries. All data is synthetic."""

import csv

from fundwatch.cli import main
from fundwatch.jobs.corrections import load_corrected_files
from fundwatch.jobs.quotes import extract_quotes, parse_listed_quotes
from fundwatch.jobs.run import Run
from fundwatch.queries.quotes_sql import QUOTE_LOAD
from fundwatch.schemas import FUNDAMENTALS, QUOTE_LINES, QUOTES, REGISTRY
from fundwatch.sources import text_files
from tests.support.builders import class_row, report_row, response_row, write_inputs
from tests.support.compare import assert_same_rows, query_duckdb, rows
from tests.support.runs import make_quote_line

LANDED_INPUTS = {
    "listing_details": [response_row(ticker="A")],
    "quote_lines": [
        make_quote_line(1, "A", 1, 100),
        make_quote_line(1, "A", 1, 200),
        make_quote_line(1, "A", 2, 300),
        make_quote_line(2, "A", 3, 400),
    ],
    "monthly_reports": [
        report_row(7, "N/A"),
        report_row(7, "2" * 14),
        report_row(8, "3" * 14, nav="1"),
    ],
    "class_snapshots": [
        class_row(9, None),
        class_row(9, 5, denominacao_social='"N/A",\nFII'),
        class_row(8, 6),
    ],
}


def read_csv_rows(path) -> list[dict]:
    assert path.read_bytes().startswith(b"\xef\xbb\xbf")
    with path.open(encoding="utf-8-sig", newline="") as file:
        return list(csv.DictReader(file))


def fix_first_invalid_row(folder, **values):
    """Simulate a manual correction by updating the first invalid row of an exported delivery."""
    [path] = folder.glob("*.csv")
    records = read_csv_rows(path)
    next(record for record in records if record["fault"]).update(values)
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows(
            [records[0], *(record.values() for record in records)]
        )


def test_exports_requested_delivery_even_when_valid(spark, tmp_path):
    command = [
        "export_delivery",
        "--input",
        write_inputs(tmp_path / "in", **LANDED_INPUTS),
        "--to",
        str(tmp_path / "export"),
    ]
    assert main([*command, "--kind", "quotes", "--delivery", "2"]) == 0
    [path] = (tmp_path / "export").rglob("*.csv")
    assert [(record["close"], record["fault"]) for record in read_csv_rows(path)] == [
        ("4.00", "")
    ]


def test_handoff_is_partitioned_by_delivery_and_reload_matches_direct_load(
    spark, folders, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_files, "HANDOFF_ROWS_PER_FILE", 2)
    run = Run(spark, folders["odd"], tmp_path)
    extract_quotes(run, parse_listed_quotes(run, run.inputs[QUOTE_LINES]))
    file_ids_per_csv = [
        {record["file_id"] for record in read_csv_rows(path)}
        for path in tmp_path.rglob("*.csv")
    ]
    assert all(len(file_ids) == 1 for file_ids in file_ids_per_csv) and len(
        file_ids_per_csv
    ) > len(set.union(*file_ids_per_csv))
    load_corrected_files(run, run.log()[0]["figures"]["quotes_csv"], None)
    assert_same_rows(
        rows(run.rows(QUOTES).drop("line_id")), query_duckdb(folders["odd"], QUOTE_LOAD)
    )
