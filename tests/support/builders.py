"""Builders for small test inputs. All funds, numbers and names are synthetic."""

import io
import json
import zipfile
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fundwatch import schemas
from fundwatch.vocabulary import OPERATING, REAL_ESTATE_CLASS

STORED_AT = datetime(2025, 1, 1, tzinfo=UTC)
INPUT_TABLES = {
    **{
        spec.name: spec.columns
        for spec in vars(schemas).values()
        if isinstance(spec, schemas.SourceSpec)
    },
    **{
        f"stored_{spec.name}": {
            name: dtype
            for name, dtype in spec.stored_columns.items()
            if name not in ("file_id", "line_id")
        }
        for spec in (schemas.REGISTRY, schemas.QUOTES, schemas.FUNDAMENTALS)
    },
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
    schemas.MONEY: pa.decimal128(20, 2),
}
_ROW_NUMBER_COLUMNS = (
    "row_ord",
    "line_id",
    "page_id",
    "response_id",
    "archive_id",
    "watch_id",
)


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 2025-01-01."""
    return date(2025, 1, 1) + timedelta(number - 1)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow input table. Omitted columns are null, except a leading row number column, which counts from 1."""
    columns = INPUT_TABLES[name]
    first_column = next(iter(columns))
    numbered = [
        ({first_column: number} if first_column in _ROW_NUMBER_COLUMNS else {}) | row
        for number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(
        numbered,
        pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}),
    )


def make_input_df(spark, name: str, rows: list[dict]):
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_inputs(input_dir: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet and return the directory path. Omitted tables are written empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


def quote(ticker, number, close, turnover=1000, trades=10) -> dict:
    return {
        "ticker": ticker,
        "trade_date": day(number),
        **dict.fromkeys(["open", "high", "low", "close"], Decimal(str(close))),
        "turnover": None if turnover is None else Decimal(str(turnover)),
        "trades": trades,
        "source": "B3",
        "updated_at": STORED_AT,
    }


def stored_class(class_id, **fields) -> dict:
    return {
        "class_id": class_id,
        "is_present": True,
        "source": "CVM",
        "updated_at": STORED_AT,
    } | fields


def stored_report(cnpj, reference_date, **figures) -> dict:
    key = {"class_cnpj": cnpj, "reference_date": reference_date}
    return key | {"source": "CVM_INF_MENSAL", "updated_at": STORED_AT} | figures


def class_row(number, class_id, fund_id=None, **fields) -> dict:
    ids = {
        "snapshot_date": day(number),
        "id_registro_classe": class_id,
        "id_registro_fundo": fund_id,
    }
    return ids | {"tipo_classe": REAL_ESTATE_CLASS, "situacao": OPERATING} | fields


def fund_row(number, fund_id, **fields) -> dict:
    return {"snapshot_date": day(number), "id_registro_fundo": fund_id} | fields


def report_row(
    file_id,
    cnpj,
    month="2025-01-01",
    version="1",
    nav="100",
    net_assets="1000",
    shares="10",
) -> dict:
    return {
        "file_id": file_id,
        "file_name": "reports.csv",
        "cnpj_fundo_classe": cnpj,
        "data_referencia": month,
        "versao": version,
        "valor_patrimonial_cotas": nav,
        "patrimonio_liquido": net_assets,
        "cotas_emitidas": shares,
    }


def response_row(cnpj=None, ticker=None, number=1, **fields) -> dict:
    body = json.dumps({"cnpj": cnpj, "tradingCode": ticker, **fields})
    return {"crawl_id": number, "crawl_date": day(number), "body": body}


def quote_record(
    ticker,
    session="20250102",
    close=10_000,
    trades=10,
    turnover=100_000,
    name="FII",
    opening=None,
) -> str:
    """Build a 245-character fixed-width quote line. Amounts are in cents; strings in numeric fields are only padded."""

    def format_number(value, width):
        return f"{value:0{width}d}" if isinstance(value, int) else value.rjust(width)

    price = format_number(close, 13)
    prefix = f"01{session}12{ticker:<12}010{name:<12}{'CI':<10}   R$  "
    prices = (price if opening is None else format_number(opening, 13)) + price * 6
    return (
        prefix
        + prices
        + format_number(trades, 5)
        + "0" * 18
        + format_number(turnover, 18)
    ).ljust(245, "0")


def line_row(file_id, raw_line, landed_at=STORED_AT) -> dict:
    return {
        "file_id": file_id,
        "file_name": "quotes.txt",
        "landed_at": landed_at,
        "raw_line": raw_line,
    }


def make_zip(members: dict[str, str], compression=zipfile.ZIP_DEFLATED) -> bytes:
    """Build a ZIP archive with each member encoded as Latin-1."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(zipfile.ZipInfo(name), text.encode("latin-1"), compression)
    return buffer.getvalue()


def archive_row(file_name, content) -> dict:
    return {"file_name": file_name, "landed_at": STORED_AT, "content": content}


def make_regulator_csv(columns, rows: list[dict], line_terminator="\n") -> str:
    """Build semicolon-delimited CSV text with a mixed-case header."""

    def format_field(value):
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set(';"\r\n') else text
        )

    header = ";".join(name.title() for name in columns)
    records = [
        ";".join(format_field(row.get(name)) for name in columns) for row in rows
    ]
    return line_terminator.join([header, *records]) + line_terminator
