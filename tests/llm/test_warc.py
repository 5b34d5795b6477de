import gzip
import io
import json
import zipfile

import pyarrow as pa
import pytest

from fundwatch.llm.warc_reader import locate_records, read_records, resolve_revisits
from fundwatch.llm.warc_writer import with_first_occurrence, write_packages
from fundwatch.llm.zip_directory import (
    ArchiveError,
    get_data_offset,
    read_central_directory,
    stream_member,
)
from fundwatch.sources.scratch import materialize
from tests.llm.corpora import make_edge_case_rows, with_colliding_columns
from tests.support.compare import collect_tuples

# All URLs and archives in these tests are synthetic, and some archives are deliberately corrupted.
PAGES_SCHEMA = "page_id long, url string, html string"


def record(body):
    block = b"HTTP/1.1 404 Not Found\r\nServer: x\r\n\r\n" + body
    header = (
        b"WARC/1.0\r\nwarc-type: response\r\nContent-Type:\r\n application/http\r\nContent-Length: %d"
        % len(block)
    )
    return b"%b\r\n\r\n%b\r\n\r\n" % (header, block)


def make_zip(members, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, content, method in members:
            archive.writestr(name, content, method)
    return buffer.getvalue()


def write_and_read_records(spark, tmp_path, **packages):
    for name, content in packages.items():
        (tmp_path / name).write_bytes(content)
    paths = [(f"file:{tmp_path / name}",) for name in packages]
    return read_records(
        locate_records(spark.createDataFrame([*paths, *paths, (None,)], "path string"))
    )


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_central_directory_written_by_zipfile(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 3)
    members = [
        ("a.txt", b"stored", 0),
        ("pasta/ç.txt", b"deflated" * 500_000, 8),
        ("empty", b"", 0),
    ]
    content = make_zip(members, comment=b"a false end: PK\x05\x06" + bytes(30))
    assert (b"PK\x06\x06" in content) == zip64
    file = pa.BufferReader(content)
    directory = read_central_directory(file)
    assert [
        (member.name, b"".join(stream_member(file, member)), member.method)
        for member in directory
    ] == members
    assert file.read_at(6, get_data_offset(file, directory[0])) == b"stored"


def test_reads_member_count_above_16_bit_limit():
    content = make_zip((str(i), b"", 0) for i in range(66_000))
    assert read_central_directory(pa.BufferReader(content))[-1].name == "65999"


@pytest.mark.parametrize(
    "content",
    [b"", b"no archive" * 9, make_zip([])[:-1], make_zip([("a", b"b", 0)])[9:]],
)
def test_corrupt_central_directory_raises_archive_error(content):
    with pytest.raises(ArchiveError):
        read_central_directory(pa.BufferReader(content))


def test_reads_members_by_index_and_falls_back_to_sequential_scan(spark, tmp_path):
    indexed = gzip.compress(record(b"indexed"))
    unindexed = gzip.compress(record(b"not in the index"))
    entry = {
        "filename": "a.warc.gz",
        "offset": str(len(unindexed)),
        "length": str(len(indexed)),
    }
    index = gzip.compress(b"!meta 0 {}\n") + gzip.compress(
        f"test,example)/ 2020 {json.dumps(entry)}".encode()
    )
    large_payload = bytes(range(256)) * 300 + b"\r\n\r\nWARC/1.0"
    members = [
        ("archive/a.warc.gz", unindexed + indexed, 0),
        ("archive/b.warc", record(large_payload) + record(b"plain"), 0),
        (
            "archive/c.warc.gz",
            gzip.compress(record(large_payload), 0) + gzip.compress(record(b"walked")),
            0,
        ),
        ("indexes/index.cdx.gz", index, 0),
    ]
    records_df = write_and_read_records(spark, tmp_path, package=make_zip(members))
    payloads = [large_payload, large_payload, b"indexed", b"plain", b"walked"]
    assert collect_tuples(records_df, "payload", "http_status", "error") == [
        (payload, 404, None) for payload in payloads
    ]


def test_reports_read_errors_without_affecting_valid_records(spark, tmp_path):
    valid = gzip.compress(record(b"sound"))
    index_lines = [
        f'x 1 {{"filename": "a.warc.gz", "offset": {offset}, "length": {len(valid)}}}\n'
        for offset in (0, len(valid))
    ]
    rows = write_and_read_records(
        spark,
        tmp_path,
        flipped=make_zip(
            [
                ("a.warc.gz", valid[:-5] + b"?" + valid[-4:] + valid, 0),
                ("i.cdxj", "".join(index_lines), 8),
            ]
        ),
        deflated=make_zip([("a.warc", record(b"out of reach"), 8)]),
        empty=b"",
    ).collect()
    assert sorted(row.path.rpartition("/")[2] for row in rows if row.error) == [
        "deflated",
        "empty",
        "flipped",
    ]
    assert [row.payload for row in rows if not row.error] == [b"sound"]


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    duplicate_html, small_html = "é" * 50, "e" * 99
    rows = [
        (page_id, f"https://www.example.test/{page_id}", html)
        for page_id, html in make_edge_case_rows()
    ]
    rows += [(page_id, None, duplicate_html) for page_id in (9, 3, 3, 5, None)]
    rows += [
        (page_id, "http://example.test/a b\r\nWARC-Type: x", small_html)
        for page_id in (20, 21)
    ]
    pages_df = with_colliding_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    packages_df = write_packages(pages_df, str(tmp_path / "crawl"), package_bytes=1_000)
    records_df = materialize(
        read_records(locate_records(packages_df), split_bytes=100_000)
    )

    revisits_df = records_df.filter("record_type = 'revisit'")
    assert collect_tuples(revisits_df, "page_id", "payload") == [
        ("5", None),
        ("9", None),
        (None, None),
    ]
    assert collect_tuples(records_df.filter("page_id = 20"), "url") == [
        ("http://example.test/a%20b%0D%0AWARC-Type:%20x",)
    ]
    resolved_df = resolve_revisits(records_df, ["payload"]).selectExpr(
        "CAST(page_id AS long)", "CAST(payload AS string)"
    )
    assert collect_tuples(resolved_df) == collect_tuples(
        pages_df.selectExpr("page_id", "coalesce(html, '')")
    )
    for (path,) in packages_df.select("path").collect():
        with zipfile.ZipFile(path.removeprefix("file:")) as archive:
            assert archive.testzip() is None
            assert gzip.decompress(archive.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )

    single_page_df = read_records(
        locate_records(packages_df).filter("url = 'https://www.example.test/1005'")
    )
    assert collect_tuples(single_page_df, "payload") == [(b"one",)]


def test_shuffles_only_duplicate_payloads(spark, configured):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    payload_expr = "CAST(CAST(IF(id % 3 = 1, -1, id) AS string) AS binary) AS payload"
    result_df = with_first_occurrence(
        spark.range(0, 300, numPartitions=3).selectExpr("id AS page_id", payload_expr),
        min_bytes=1,
    )
    rows = result_df.selectExpr(
        "page_id", "first_id", "spark_partition_id() AS task"
    ).collect()
    assert sorted(row[:2] for row in rows) == [
        (page_id, 1 if page_id % 3 == 1 else None) for page_id in range(300)
    ]
    partition_pairs = {
        (row.page_id // 100, row.task) for row in rows if row.first_id is None
    }
    assert (
        len(partition_pairs)
        == len({partition_id for _, partition_id in partition_pairs})
        == 3
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    packages_df = write_packages(
        spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "crawl")
    )
    assert read_records(locate_records(packages_df)).collect() == []
