"""Test distributed file listing, CSV splitting and ZIP decompression. All files are synthetic."""

import csv
import io
import zipfile
from random import Random
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from fundwatch.sources import csv_ranges, unzip
from fundwatch.sources.archives import select_records, unpack, verdicts
from fundwatch.sources.folder_tree import list_files_recursive
from fundwatch.sources.text_files import (
    HANDOFF_CSV,
    REGULATOR_CSV,
    read_csv,
    read_edited_handoff,
    write_handoff,
)
from tests.support.builders import archive_row, make_input_df, quote_record, make_zip
from tests.support.compare import collect_tuples


def parse_with_python_csv(body: str, delimiter: str) -> list[tuple]:
    rows = filter(None, csv.reader(io.StringIO(body, newline=""), delimiter=delimiter))
    return [tuple(value or None for value in [*row, "", ""][:3]) for row in rows]


@settings(deadline=None, max_examples=250)
@given(st.text('""",,\n\n\raé ', max_size=50), st.integers(1, 12))
def test_byte_range_parsing_matches_python_csv_for_any_size_and_quoting(
    tmp_path_factory, body, range_bytes
):
    path = tmp_path_factory.getbasetemp() / "ranges.csv"
    size = path.write_bytes(f'\n"X",y,z\r\n{body}'.encode("utf-8-sig"))
    actual, is_quoted = [], False
    for start in range(0, size, range_bytes):
        byte_range = {
            "path": f"file:{path}",
            "start": start,
            "end": min(start + range_bytes, size),
            "starts_quoted": is_quoted,
        }
        actual += [
            row[2:]
            for row in csv_ranges.records(HANDOFF_CSV, ["x", "y", "z"], byte_range)
        ]
        is_quoted = next(csv_ranges.scan_quotes(HANDOFF_CSV, byte_range))[3 + is_quoted]
    assert actual == parse_with_python_csv(body, ",")


def test_read_csv_splits_file_across_partitions_with_ordered_offsets(spark, tmp_path):
    rng = Random(3)
    fields = [
        "plain",
        "",
        '5" disk',
        '"a;b"',
        '"two\r\nlines"',
        '"say ""é""\n"',
        '"' + "x;y\n" * 90 + '"',
        '"odd"end"',
    ]
    body = "".join(
        ";".join(rng.choices(fields, k=rng.randint(1, 4))) + "\r\n" for _ in range(40)
    )
    (tmp_path / "one.csv").write_bytes(f"x;y;z\r\n{body}".encode("latin-1"))
    csv_df = read_csv(
        spark, str(tmp_path), REGULATOR_CSV, ["x", "y", "z"], range_bytes=200
    )
    actual = collect_tuples(
        csv_df.select("source_offset", spark_partition_id(), "x", "y", "z")
    )
    assert [row[2:] for row in actual] == parse_with_python_csv(body, ";")
    assert len({partition_id for _, partition_id, *_ in actual}) > 8


def test_wide_handoff_round_trips_edge_case_text(spark, tmp_path):
    texts = [
        "a\r\nb",
        "a\rb",
        "\n",
        " padded\t",
        '"',
        'say "a", b\\',
        "ação",
        "a\0b",
        "x" * 200_000,
        None,
    ]
    texts_df = spark.createDataFrame(
        [(text,) for text in texts], "ticker string"
    ).coalesce(1)
    write_handoff(
        texts_df.selectExpr(*[f"{n} AS c{n}" for n in range(300)], "ticker"),
        str(tmp_path / "csv"),
    )
    assert [
        row[1]
        for row in collect_tuples(
            read_edited_handoff(spark, str(tmp_path), ["ticker"]).drop("source_file")
        )
    ] == texts


def test_recursive_listing_includes_empty_files(spark, tmp_path):
    sizes = {"a.zip": 0, "x/b.zip": 2, "x/y/z/c d%20.zip": 3, "_hidden/d.zip": 4}
    for name, size in sizes.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(bytes(size))
    (tmp_path / "empty").mkdir()
    files_df = list_files_recursive(spark, str(tmp_path))
    assert {
        path.removeprefix(f"file:{tmp_path}/"): size
        for path, size, _ in collect_tuples(files_df)
    } == sizes
    assert "LocalRelation" not in files_df._jdf.queryExecution().analyzed().toString()
    with pytest.raises(FileNotFoundError):
        list_files_recursive(spark, str(tmp_path / "nowhere"))


def test_unzip_decompresses_requested_member_once_and_skips_others():
    member = {
        "part": "reports",
        "name": "b.csv",
        "suffix": None,
        "columns": ["y"],
        "required": ["y"],
    }
    archive = {"archive_id": 1, "place": 0, "kind": "reports", "member": member}
    archive["content"] = make_zip({"a.csv": "x\n1", "b.csv": "X;Y\n2;3"})
    with patch.object(
        zipfile.ZipFile, "open", autospec=True, side_effect=zipfile.ZipFile.open
    ) as mock_open:
        assert [row[-1] for row in unzip.contents(archive, with_records=True)] == [
            ["3"],
            ["reports", "ok", "b.csv"],
        ]
    assert [call.args[1].filename for call in mock_open.call_args_list] == ["b.csv"]


def test_partial_records_from_corrupt_archive_are_excluded(spark):
    """The second archive's last line is deliberately corrupted, many blocks after its first."""
    valid_zip = make_zip(
        {"a.TXT": "\n".join([quote_record("AAAA11")] * 500 + ["99TRAILER"])},
        zipfile.ZIP_STORED,
    )
    archive_rows = [
        archive_row("COTAHIST_A2025.ZIP", content)
        for content in (valid_zip, valid_zip.replace(b"TRAILER", b"TRAITOR"))
    ]
    unpacked_df = unpack(make_input_df(spark, "landed_archives", archive_rows))
    assert collect_tuples(verdicts(unpacked_df), "archive_id", "status") == [
        (1, "ok"),
        (2, "unreadable"),
    ]
    assert collect_tuples(
        select_records(unpacked_df, "quotes").groupBy("archive_id").count()
    ) == [(1, 501)]
