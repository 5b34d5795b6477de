"""Test archive jobs against a reference implementation, and test raw file format handling."""

import csv
import datetime
import hashlib
import io
import os
import re
import zipfile
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from fundwatch.jobs.archives import RECORD_TABLES, ingest_archives, prepare_inputs
from fundwatch.jobs.run import Run
from fundwatch.queries import archives, streams
from fundwatch.queries.fundamentals_sql import (
    METRIC_COLUMNS,
    FUNDAMENTALS_LOAD,
    VALID_REPORTS,
)
from fundwatch.queries.indicators_sql import INDICATOR_BUILD
from fundwatch.queries.quotes_sql import QUOTE_LINE_PARSE, QUOTE_LOAD
from fundwatch.queries.terms_sql import (
    normalize_cnpj,
    parse_date,
    parse_money,
    substitute_tables,
    trim_whitespace,
)
from fundwatch.schemas import (
    ARCHIVE_FILES,
    CLASS_FILE,
    CLASS_SNAPSHOTS,
    FUND_FILE,
    QUOTE_LINES,
    REPORT_FILE,
)
from fundwatch.sources.archives import land_archives
from fundwatch.sources.text_files import read_handoff
from fundwatch.streaming.archives import BROKEN_ARCHIVES
from tests.support.builders import (
    STORED_AT,
    archive_row,
    class_row,
    make_input_df,
    fund_row,
    quote_record,
    make_regulator_csv,
    response_row,
    write_inputs,
    make_zip,
)
from tests.support.compare import assert_same_rows, query_duckdb, rows, collect_tuples

REQUIRED_COLUMNS = {
    "registry": set(CLASS_FILE) - {"data_registro"},
    "reports": set(REPORT_FILE) - {"data_entrega"},
}
TYPED_RECORDS_SQL = {
    "quotes": f"""
        SELECT file_id AS archive_id, line_id AS line_number, * EXCLUDE (file_id, line_id)
        FROM ({QUOTE_LINE_PARSE})""",
    "registry": f"""
        SELECT codigo_cvm AS archive_id, row_ord AS record_number, id_registro_classe AS class_id,
            id_registro_fundo AS fund_id, {normalize_cnpj("cnpj_classe")} AS class_cnpj,
            {trim_whitespace("denominacao_social")} AS class_name, {trim_whitespace("tipo_classe")} AS class_type,
            {trim_whitespace("situacao")} AS status, {parse_money("patrimonio_liquido")} AS net_assets,
            {parse_date("data_inicio")} AS start_date, CAST(data_registro AS BIGINT) AS fund_records
        FROM class_snapshots""",
    "reports": f"""
        SELECT file_id AS archive_id, class_cnpj, reference_date, row_ord AS record_number, version, {METRIC_COLUMNS}
        FROM ({VALID_REPORTS}) QUALIFY row_number() OVER (
            PARTITION BY file_id, class_cnpj, reference_date ORDER BY version DESC, row_ord DESC) = 1""",
}


def parse_csv_records(text: str) -> tuple[list[str], list[dict]]:
    header, *records = [
        row for row in csv.reader(io.StringIO(text, newline=""), delimiter=";") if row
    ] or [[]]
    header = [name.lower() for name in header]
    return header, [
        {name: value for name, value in zip(header, record) if value}
        for record in records
    ]


def parse_numeric_id(text: str | None) -> int | None:
    match = re.fullmatch(r"([0-9]{1,18})(\.0)?", (text or "").strip())
    return int(match[1]) if match else None


def inspect(archive: dict) -> tuple[dict, dict[str, str]]:
    """Return an archive's validation result and the decoded text of its relevant members."""
    name = archive["file_name"]
    patterns = {
        "quotes": (r"COTAHIST_A\d{4}\.ZIP", r"(?i).*\.txt"),
        "registry": (r"registro_fundo_classe\.zip", r"registro_classe\.csv"),
        "reports": (
            r"inf_mensal_fii_\d{4}\.zip",
            re.escape(f"inf_mensal_fii_complemento_{name[-8:-4]}.csv"),
        ),
        "unknown": (".*", "(?!)"),
    }
    kind = next(
        kind for kind, (pattern, _) in patterns.items() if re.fullmatch(pattern, name)
    )

    def make_result(status, member=None, missing=None):
        details = {"status": status, "member_name": member, "missing_columns": missing}
        return {"archive_id": archive["archive_id"], "kind": kind} | details

    try:
        zip_file = zipfile.ZipFile(io.BytesIO(archive["content"]))
        matched_members = [
            member
            for member in zip_file.namelist()
            if re.fullmatch(patterns[kind][1], member)
        ][:1]
        extra_members = {"registro_fundo.csv"} & set(zip_file.namelist())
        texts = {
            member: zip_file.read(member).decode("latin-1")
            for member in [*matched_members, *extra_members]
        }
    except (zipfile.BadZipFile, zlib.error):
        return make_result("unreadable"), {}
    if not matched_members:
        return make_result("missing_member"), {}
    missing = (
        sorted(
            REQUIRED_COLUMNS[kind]
            - set(parse_csv_records(texts[matched_members[0]])[0])
        )
        if kind in REQUIRED_COLUMNS
        else []
    )
    return (
        make_result(
            "missing_columns" if missing else "ok",
            matched_members[0],
            ", ".join(missing) or None,
        ),
        texts,
    )


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, folders):
    return folders[request.param]


@pytest.fixture(scope="module")
def landed(folder):
    return pq.read_table(f"{folder}/landed_archives.parquet").to_pylist()


@pytest.fixture(scope="module")
def unpacked_tables(landed):
    """Extract the records of valid archives into landing tables using plain Python."""
    lines, classes, reports = [], [], []
    for result, texts in map(inspect, landed):
        if result["status"] != "ok":
            continue
        archive_id, text = result["archive_id"], texts[result["member_name"]]
        if result["kind"] == "quotes":
            numbered_lines = enumerate(re.split(r"\r?\n", text), 1)
            lines += [
                {"line_id": number, "file_id": archive_id, "raw_line": line}
                for number, line in numbered_lines
            ]
        elif result["kind"] == "reports":
            reports += [
                row | {"row_ord": n, "file_id": archive_id}
                for n, row in enumerate(parse_csv_records(text)[1], 1)
            ]
        else:
            fund_rows = parse_csv_records(texts.get("registro_fundo.csv", ""))[1]
            fund_counts = Counter(
                parse_numeric_id(row.get("id_registro_fundo")) for row in fund_rows
            )
            del fund_counts[None]
            for number, row in enumerate(parse_csv_records(text)[1], 1):
                ids = {
                    name: parse_numeric_id(row.get(name))
                    for name in ("id_registro_classe", "id_registro_fundo")
                }
                # Reuse two columns absent from the output to pass the archive ID and the fund's record count.
                metadata = {
                    "codigo_cvm": archive_id,
                    "data_registro": str(fund_counts[ids["id_registro_fundo"]]),
                }
                classes.append(row | ids | metadata | {"row_ord": number})
    return {
        "quote_lines": lines,
        "class_snapshots": classes,
        "monthly_reports": reports,
    }


@pytest.fixture(scope="module")
def expected_records(unpacked_tables, tmp_path_factory):
    """Return the expected typed records for each archive kind, computed with DuckDB."""
    input_dir = write_inputs(tmp_path_factory.mktemp("unpacked"), **unpacked_tables)
    return {
        kind: query_duckdb(input_dir, sql) for kind, sql in TYPED_RECORDS_SQL.items()
    }


def test_lists_archive_members(spark, folder, landed):
    expected = []
    for archive in landed:
        archive_id, name = archive["archive_id"], archive["file_name"]
        try:
            entries = enumerate(
                zipfile.ZipFile(io.BytesIO(archive["content"])).infolist(), 1
            )
            expected += [
                (archive_id, index, name, entry.filename, entry.file_size, True)
                for index, entry in entries
            ]
        except zipfile.BadZipFile:
            expected.append((archive_id, 0, name, None, None, False))
    assert collect_tuples(archives.archive_members(spark, folder)) == sorted(expected)


def test_schema_check_reports_status_per_archive(spark, folder, landed):
    assert_same_rows(
        rows(archives.archive_schema_check(spark, folder)),
        [inspect(archive)[0] for archive in landed],
    )


@pytest.mark.parametrize(
    ("kind", "ingest"),
    [
        ("quotes", archives.archive_quote_ingest),
        ("registry", archives.archive_registry_ingest),
        ("reports", archives.archive_report_ingest),
    ],
)
def test_ingest_returns_typed_records(spark, folder, expected_records, kind, ingest):
    assert expected_records[kind]
    assert_same_rows(rows(ingest(spark, folder)), expected_records[kind])


def test_history_load_matches_loading_files_in_landing_order(
    spark, folder, landed, unpacked_tables, tmp_path
):
    ordered_ids = [
        row["archive_id"]
        for row in sorted(landed, key=lambda row: (row["landed_at"], row["archive_id"]))
    ]
    unchanged_tables = [
        "listing_details",
        "stored_quotes",
        "stored_registry",
        "stored_fundamentals",
    ]
    tables = {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in unchanged_tables
    }
    for name, order_column in [
        ("quote_lines", "line_id"),
        ("monthly_reports", "row_ord"),
    ]:
        numbered_rows = enumerate(unpacked_tables[name])
        tables[name] = [
            row | {order_column: n, "file_id": ordered_ids.index(row["file_id"]) + 1}
            for n, row in numbered_rows
        ]
    history_sql = f"""
        SELECT ticker, trade_date, i.close, return_pct, fundamentals_date, i.nav_per_share, price_to_book,
            attention_score, attention_level, {ordered_ids}[q.file_id] AS quote_archive_id,
            {ordered_ids}[f.file_id] AS report_archive_id
        FROM ({INDICATOR_BUILD}) i JOIN stored_quotes q USING (ticker, trade_date)
        LEFT JOIN (SELECT ticker, max(class_cnpj) AS cnpj FROM stored_registry WHERE is_present GROUP BY 1)
            USING (ticker)
        LEFT JOIN stored_fundamentals f ON f.class_cnpj = cnpj AND f.reference_date = fundamentals_date"""
    expected_sql = substitute_tables(
        history_sql, stored_quotes=QUOTE_LOAD, stored_fundamentals=FUNDAMENTALS_LOAD
    )
    assert_same_rows(
        rows(archives.archive_history_load(spark, folder)),
        query_duckdb(write_inputs(tmp_path, **tables), expected_sql),
    )


def test_history_load_records_every_outcome_and_prefers_latest_valid_archive(
    spark, tmp_path
):
    def make_quote_archive(*closes, days_late=0):
        content = make_zip(
            {"a.TXT": "\n".join(quote_record("A", close=close) for close in closes)}
        )
        return archive_row("COTAHIST_A2025.ZIP", content) | {
            "landed_at": STORED_AT + datetime.timedelta(days_late)
        }

    landed = [
        make_quote_archive(200, days_late=1),
        make_quote_archive(100),
        make_quote_archive(300, 300, days_late=2),
    ]
    landed += [
        archive_row("COTAHIST_A2024.ZIP", b""),
        archive_row("notes.zip", make_zip({})),
    ]
    folder = write_inputs(
        tmp_path / "in",
        landed_archives=landed,
        listing_details=[response_row(ticker="A")],
    )
    for _ in range(2):
        assert collect_tuples(
            archives.archive_history_load(spark, folder, tmp_path),
            "close",
            "quote_archive_id",
        ) == [(2, 1)]
        outcomes = collect_tuples(
            Run(spark, folder, tmp_path).rows(ARCHIVE_FILES), "archive_id", "outcome"
        )
        assert outcomes == list(
            enumerate(["loaded", "loaded", "rejected", "broken", "other kind"], 1)
        )


def test_stream_deduplicates_archives_by_name_and_content(
    spark, folder, landed, expected_records, tmp_path
):
    record_counts = Counter(
        row["archive_id"] for records in expected_records.values() for row in records
    )
    results_by_key = defaultdict(list)
    for archive in sorted(landed, key=lambda archive: archive["archive_id"]):
        results_by_key[
            archive["file_name"], hashlib.sha256(archive["content"]).hexdigest()
        ].append(inspect(archive)[0])
    expected = sorted(
        (
            *key,
            first["archive_id"],
            1 + len(duplicates),
            first["kind"],
            first["status"],
            record_counts[first["archive_id"]],
        )
        for key, (first, *duplicates) in results_by_key.items()
    )

    assert (
        collect_tuples(streams.stream_archive_ingest(spark, folder, str(tmp_path)))
        == expected
    )
    run = Run(spark, folder, tmp_path)
    assert sum(run.rows(spec).count() for spec, _ in RECORD_TABLES.values()) == sum(
        row[-1] for row in expected
    )
    assert run.rows(BROKEN_ARCHIVES).count() == sum(row[-2] != "ok" for row in expected)


def test_ingest_reports_invalid_archives_and_skips_already_processed(spark, tmp_path):
    valid_archive = archive_row(
        "COTAHIST_A2025.ZIP", make_zip({"a.TXT": quote_record("AAAA11")})
    )
    invalid_archives = [
        archive_row("COTAHIST_A2024.ZIP", b""),
        archive_row("COTAHIST_A2023.ZIP", make_zip({"a.dat": ""})),
    ]
    land_archives(
        make_input_df(spark, "landed_archives", [valid_archive, *invalid_archives]),
        str(tmp_path / "landing"),
    )
    run = Run(spark, tmp_path / "in", tmp_path / "out")

    for _ in range(2):
        assert collect_tuples(
            ingest_archives(run, str(tmp_path / "landing"), "quotes"), "ticker"
        ) == [("AAAA11",)]
    errors_path = run.log()[0]["figures"]["archive_errors_csv"]
    errors_df = read_handoff(
        spark, errors_path, {"archive_id": "bigint", "status": "string"}
    )
    assert collect_tuples(errors_df) == [(2, "unreadable"), (3, "missing_member")]


@pytest.mark.parametrize(
    "compression", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
)
def test_corrupt_bytes_do_not_fail_job_or_produce_invalid_records(
    spark, tmp_path, compression
):
    """Each copy of a synthetic archive has one byte deliberately corrupted."""
    valid_zip = make_zip({"a.TXT": quote_record("AAAA11")}, compression)
    corrupt_zips = [
        valid_zip[:offset] + bytes([valid_zip[offset] ^ 0xFF]) + valid_zip[offset + 1 :]
        for offset in range(len(valid_zip))
    ]
    folder = write_inputs(
        tmp_path,
        landed_archives=[
            archive_row("COTAHIST_A2025.ZIP", content) for content in corrupt_zips
        ],
    )

    statuses = dict(
        collect_tuples(
            archives.archive_schema_check(spark, folder), "archive_id", "status"
        )
    )
    ingested = collect_tuples(
        archives.archive_quote_ingest(spark, folder), "archive_id", "ticker", "trades"
    )
    assert len(statuses) == len(corrupt_zips)
    assert ingested == [
        (archive_id, "AAAA11", 10)
        for archive_id, status in statuses.items()
        if status == "ok"
    ]


def test_invalid_downloads_are_skipped_and_reported_and_line_ids_are_contiguous(
    spark, tmp_path
):
    """The registry archives are synthetic, and all but the last are deliberately corrupt or incomplete."""
    class_members = {
        "registro_classe.csv": make_regulator_csv(CLASS_FILE, [class_row(1, 1, 10)])
    }
    funds_csv = make_regulator_csv(FUND_FILE, [fund_row(1, 10, gestor="Manager")])
    valid_zip = make_zip(
        class_members | {"registro_fundo.csv": funds_csv}, zipfile.ZIP_STORED
    )
    downloads = [
        ("registro_fundo_classe.zip", valid_zip.replace(b"Manager", b"Mangler")),
        ("registro_fundo_classe.zip", make_zip(class_members)),
        (
            "registro_fundo_classe.zip",
            make_zip(
                class_members
                | {"registro_fundo.csv": funds_csv.replace("Gestor", "Outro")}
            ),
        ),
        ("registro_fundo_classe.zip", valid_zip),
        ("COTAHIST_A2023.ZIP", b""),
        (
            "COTAHIST_A2024.ZIP",
            make_zip(
                {
                    "a.TXT": "\r\n".join(
                        quote_record(f"T{number}") for number in range(200)
                    )
                }
            ),
        ),
        ("COTAHIST_A2025.ZIP", make_zip({"a.TXT": "first\n\nlast\n"})),
    ]
    for number, (name, content) in enumerate(downloads):
        path = tmp_path / "downloads" / str(number) / name
        path.parent.mkdir(parents=True)
        path.write_bytes(content)
        os.utime(path, (number * 86_400,) * 2)
    run = Run(spark, tmp_path / "in")
    prepare_inputs(run, str(tmp_path / "downloads"))

    errors_df = read_handoff(
        spark,
        run.log()[0]["figures"]["archive_errors_csv"],
        {"path": "string", "status": "string"},
    )
    assert [status for _, status in collect_tuples(errors_df)] == [
        "unreadable",
        "missing_member",
        "missing_columns",
        "unreadable",
    ]
    assert collect_tuples(run.inputs[CLASS_SNAPSHOTS], "snapshot_date") == [
        (datetime.date(1970, 1, 4),)
    ]
    lines = [
        *(quote_record(f"T{number}") for number in range(200)),
        "first",
        "",
        "last",
    ]
    assert collect_tuples(run.inputs[QUOTE_LINES], "line_id", "raw_line") == list(
        enumerate(lines, 1)
    )
