"""Test the daily refresh on synthetic raw files across multiple days, interruptions and reruns."""

import json
import os
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from fundwatch.cli import main
from fundwatch.queries.dashboard import top_alerts
from fundwatch.schemas import (
    CLASS_FILE,
    FUND_FILE,
    FUNDAMENTALS,
    QUOTES,
    REGISTRY,
    REPORT_FILE,
)
from tests.support import builders
from tests.support.builders import (
    class_row,
    day,
    fund_row,
    make_regulator_csv,
    response_row,
    write_inputs,
    make_zip,
)
from tests.support.compare import collect_tuples

CNPJ = "11222333000144"


def write_source_files(
    folder, day_number: int, manager: str, closes: list[int]
) -> list[str]:
    """Write one day's files in their source formats and return the CLI options that point to them."""
    funds = [
        fund_row(day_number, 10, gestor=manager),
        fund_row(day_number, 11, cnpj_fundo="55"),
    ]
    lines = [
        builders.quote_record("AAAA11", f"{day(n):%Y%m%d}", close)
        for n, close in enumerate(closes, 1)
    ]
    reports_csv = make_regulator_csv(REPORT_FILE, [builders.report_row(1, CNPJ)])
    archives = {
        "registro_fundo_classe.zip": {
            "registro_classe.csv": make_regulator_csv(
                CLASS_FILE, [class_row(day_number, 1, 10, cnpj_classe=CNPJ)]
            ),
            "registro_fundo.csv": make_regulator_csv(FUND_FILE, funds),
        },
        "COTAHIST_A2025.ZIP": {
            "COTAHIST_A2025.TXT": "\r\n".join(["00HEADER", *lines, "99TRAILER"])
        },
        "inf_mensal_fii_2025.zip": {"inf_mensal_fii_complemento_2025.csv": reports_csv},
    }
    folder.mkdir()
    landed_at = datetime(2025, 1, day_number, 20, tzinfo=UTC).timestamp()
    for name, members in archives.items():
        (folder / name).write_bytes(make_zip(members))
        os.utime(folder / name, (landed_at, landed_at))
    listings = enumerate([(CNPJ, "AAAA11"), ("55", "BBBB11")])
    details = [
        response_row(cnpj, ticker, day_number) | {"response_id": index}
        for index, (cnpj, ticker) in listings
    ]
    (folder / "details.jsonl").write_text(
        "\n".join(json.dumps(detail, default=str) for detail in details)
    )
    return ["--archives", str(folder), "--responses", str(folder / "details.jsonl")]


def test_loads_scoring_settings_from_file(spark, folders, tmp_path):
    settings_path = tmp_path / "scoring.toml"
    output_path = str(tmp_path / "top")
    command = [
        "top_attention",
        "--input",
        folders["odd"],
        "--scoring",
        str(settings_path),
        "--save",
        output_path,
    ]
    settings_path.write_text(
        "window_rows = 5\n[weights]\nmove = 7\nturnover = 0\ntrades = 0\nliquidity = 0\n"
    )
    assert main(command) == 0
    assert collect_tuples(spark.read.parquet(output_path), "attention_score")[-1] == (
        7,
    )

    settings_path.write_text("window = 5\n")
    with pytest.raises(SystemExit):
        main(command)
