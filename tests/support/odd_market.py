"""Generate a small random market dataset of mostly edge cases. All data, including the corrupted text, is synthetic."""

import json
import math
from datetime import date, timedelta
from decimal import Decimal
from random import Random

from fundwatch.schemas import CLASS_FILE, FUND_FILE, REPORT_FILE
from fundwatch.vocabulary import REAL_ESTATE_CLASS, STATUSES
from tests.support import builders
from tests.support.builders import STORED_AT, day

TICKERS = [*(f"FUND{letter}11" for letter in "ABCDEFGHIJKLMNOP"), "funda11", "AÇÃO11"]
WORDS = ["ALFA", "BETA", "Torre", "LOGÍSTICA", "renda", "Sul", "2", "FUNDO DE", "-"]
COMPANY_NAMES = [None, "", " ", "Alfa", " Alfa\xa0", "alfa", "Zeta", "Ômega"]
BAD_NUMBERS = [None, "", "NaN", "N/A", "1,5", "1d", "Infinity", "1e999", "0x10", "- 1"]
AMOUNTS = [
    "10.5",
    "10.50",
    " 1e3\t",
    "0.005",
    "-0.005",
    "+7.",
    ".5",
    "1e30",
    *BAD_NUMBERS[:4],
]
DATES = [
    "2020-01-15",
    "\xa02022-03-01 ",
    "2024-02-29",
    "2023-02-29",
    "2020-1-5",
    "2020-01-15T00",
    "",
    None,
]
MALFORMED_BODIES = [
    None,
    "",
    " \n",
    "null",
    "false",
    "0",
    '""',
    "[ ]",
    "{ }",
    "1",
    '"x"',
    "[{}]",
    '{"cnpj": "1"',
    "<p>",
]


def generate_edge_case_market(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    classes, funds = _make_snapshots(rng)
    lines = _make_quote_lines(rng)
    reports = _make_monthly_reports(rng)
    return {
        "class_snapshots": classes,
        "fund_snapshots": funds,
        "quote_lines": lines,
        "monthly_reports": reports,
        "legacy_funds": _make_legacy_funds(rng),
        "listing_details": _make_responses(rng),
        "listing_pages": _make_pages(rng),
        "landed_archives": _make_archives(classes, funds, lines, reports),
        "watchlist": _make_watchlist(),
        "stored_registry": _make_stored_registry(rng),
        "stored_quotes": _make_stored_quotes(rng),
        "stored_fundamentals": _make_stored_fundamentals(rng),
    }


def _make_cnpj(index: int) -> str:
    return f"{index + 1:014}"


def _random_cnpj_format(rng: Random, index: int) -> str:
    digits = _make_cnpj(index)
    return rng.choice(
        [digits, digits.lstrip("0"), f"{digits[:8]}/{digits[8:12]}-{digits[12:]} "]
    )


def _random_name(rng: Random) -> str | None:
    return rng.choice(
        [None, "", *[" ".join(rng.choices(WORDS, k=rng.randint(1, 6)))] * 8]
    )


def _make_snapshots(rng: Random) -> tuple[list[dict], list[dict]]:
    classes, funds = [], []
    for day_number in (10, 20, 30, 50, 60):
        for class_id in rng.sample(range(26), 21):
            class_rng = rng if class_id % 2 else Random(class_id)
            fields = {
                "cnpj_classe": _random_cnpj_format(rng, class_id),
                "denominacao_social": _random_name(class_rng),
                "tipo_classe": rng.choice(
                    [*[REAL_ESTATE_CLASS] * 12, REAL_ESTATE_CLASS + " ", None]
                ),
                "situacao": class_rng.choice(
                    [*STATUSES, STATUSES[0], f"\t{STATUSES[0]}", None]
                ),
                "patrimonio_liquido": class_rng.choice(AMOUNTS),
                "data_inicio": rng.choice(DATES),
            }
            classes.append(
                builders.class_row(
                    day_number,
                    class_id,
                    class_rng.choice([class_id // 2, None]),
                    **fields,
                )
            )
        for _ in range(60):
            fields = {
                "cnpj_fundo": rng.choice(
                    [
                        None,
                        "n/d",
                        *[_random_cnpj_format(rng, 200 + rng.randrange(5))] * 4,
                    ]
                ),
                "denominacao_social": _random_name(rng),
                "administrador": rng.choice(COMPANY_NAMES),
                "gestor": rng.choice(COMPANY_NAMES),
                "situacao": rng.choice([*STATUSES, " Cancelado", None]),
                "data_registro": rng.choice(DATES),
            }
            funds.append(
                builders.fund_row(day_number, rng.choice([None, *range(19)]), **fields)
            )
    invalid_key_rows = [builders.class_row(30, 1)] * 2 + [builders.class_row(30, None)]
    other_type_rows = [builders.class_row(40, 90, tipo_classe="Outra")] * 2
    return classes + invalid_key_rows + other_type_rows, funds


def _make_stored_registry(rng: Random) -> list[dict]:
    return [
        builders.stored_class(
            class_id,
            fund_id=rng.choice([class_id // 2, None]),
            class_cnpj=rng.choice([*[_make_cnpj(class_id)] * 7, _make_cnpj(0), None]),
            fund_cnpj=_random_cnpj_format(rng, 100 + class_id // 2),
            class_name=_random_name(rng),
            administrator=rng.choice(COMPANY_NAMES),
            net_assets=rng.choice([None, Decimal("10.50"), Decimal("-3.00")]),
            ticker=(
                TICKERS[class_id]
                if class_id < len(TICKERS)
                else rng.choice([None, " ", " X ", TICKERS[3]])
            ),
            segment=rng.choice([None, "", "Lajes", "Lajes", " Lajes ", "Papel"]),
            is_present=rng.random() < 0.85,
        )
        for class_id in range(23)
    ]


def _make_responses(rng: Random) -> list[dict]:
    def make_detail(crawl_id: int, cnpj: str | None, ticker: str | None) -> dict:
        fields = {
            "idFNET": rng.choice([7, "007", None, 1.5, True]),
            "fundName": _random_name(rng),
            "segment": rng.choice(["Lajes", "", " Papel ", None]),
            "fundAddress": rng.choice(
                ['Rua "A", 1\r\n2º', "C:\\x\\", "N/A", " \t", "a\rb"]
            ),
            "shareHolder": rng.choice(
                [{"shareHolderName": "Banco"}, "text", [1], None, {}]
            ),
            "TradingCode": "WRONG11",
        }
        return builders.response_row(cnpj, ticker, crawl_id, **fields) | {
            "id_fnet": rng.choice([None, *"123"])
        }

    # The previous crawl has duplicate class matches. The current crawl has none, so that the daily refresh succeeds.
    cnpj_indices = [*range(8), *range(100, 112)]
    previous = [
        make_detail(
            1,
            _random_cnpj_format(rng, rng.choice(cnpj_indices)),
            rng.choice([*TICKERS, None]),
        )
        for _ in range(30)
    ]
    current = [
        make_detail(2, _random_cnpj_format(rng, index), f" {ticker}\xa0")
        for index, ticker in enumerate(TICKERS[:-2])
    ]
    current += [
        make_detail(2, _random_cnpj_format(rng, 109), "AÇÃO11"),
        make_detail(2, _random_cnpj_format(rng, 111), "funda11"),
    ]
    current += [
        make_detail(
            2, _random_cnpj_format(rng, 200 + index % 4), rng.choice([None, " "])
        )
        for index in range(6)
    ]
    current += [
        make_detail(2, rng.choice([None, "x", "9" * 15]), "SHARED11") for _ in range(12)
    ]
    malformed = [
        builders.response_row(number=rng.choice([1, 2])) | {"body": body}
        for body in MALFORMED_BODIES
    ]
    return [
        *previous,
        *current,
        *malformed,
        make_detail(2, "1", "LOST11") | {"fetch_error": "timeout"},
    ]


def _make_pages(rng: Random) -> list[dict]:
    entries = [
        {"id": 1, "acronym": " A "},
        {"id": "2"},
        {"id": 4, "acronym": 5},
        {"id": None},
        {},
        None,
        3,
        "x",
        [1],
    ]
    results = [*(rng.choices(entries, k=5) for _ in range(4)), [], None, "x", {"id": 1}]
    bodies = [
        json.dumps(
            {"page": {"totalRecords": rng.choice([2, 3, "9", 9.5])}, "results": r}
        )
        for r in results
    ]
    bodies += [
        bodies[0][:-2],
        bodies[0] + "}",
        '{"page": 1, "results": [{"id": 1}]}',
        *MALFORMED_BODIES,
    ]
    return [
        {
            "crawl_id": rng.choice([2, 3]),
            "crawl_date": day(2),
            "page_number": page_number,
            "body": body,
        }
        for page_number, body in enumerate(bodies)
    ]


def _make_stored_quotes(rng: Random) -> list[dict]:
    """Generate price histories that are flat, hit zero, have gaps, start late or correlate, with a volatile last day."""
    quotes = []
    for index, ticker in enumerate([*TICKERS, TICKERS[0] + " "]):
        close_cents = 10_000 + 37 * (index // 8)
        price_rng = Random(index % 8)
        for day_number in range(66 if index % 7 == 6 else 1, 71):
            if index % 4 == 3 and rng.random() < 0.4:
                continue
            baseline_weight = 1 if day_number == 70 else 10
            price_factor = price_rng.choice(
                [
                    *[price_rng.uniform(0.98, 1.02)] * baseline_weight,
                    1,
                    0.5,
                    2.5 if day_number == 70 else 1.6,
                ]
            )
            close_cents = (
                close_cents
                if index == 1 and day_number < 70
                else round(close_cents * price_factor)
            )
            close = (
                0 if index == 2 and day_number % 17 == 0 else Decimal(close_cents) / 100
            )
            turnover = rng.choice(
                [
                    *[1000.10] * baseline_weight,
                    2000.20,
                    9e6 / baseline_weight,
                    0,
                    None,
                    -5 if index == 5 else 5,
                ]
            )
            trades = rng.choice(
                [*[10] * baseline_weight, 20, 9_000 // baseline_weight, 0, None]
            )
            quotes.append(builders.quote(ticker, day_number, close, turnover, trades))
    return rng.sample(quotes, len(quotes))


def _make_stored_fundamentals(rng: Random) -> list[dict]:
    dates = [
        date(2023, 12, 1),
        date(2024, 2, 29),
        date(2024, 3, 1),
        day(1),
        day(15),
        day(32),
        day(45),
        day(90),
    ]
    return [
        builders.stored_report(
            _make_cnpj(class_id),
            reference_date,
            holders=rng.choice([None, 5, 80]),
            net_assets=rng.choice([None, Decimal(0), Decimal(500), Decimal(500)]),
            nav_per_share=rng.choice(
                [100.0, 100.0, 80.0, 73.12345, 0.0, -50.0, None, math.nan]
            ),
            effective_return=rng.choice([0.01, -1.0, -2.5, None, math.inf]),
            dividend_yield=rng.choice([0.0056785, 0.01, None, math.nan]),
        )
        for class_id in range(16)
        for reference_date in rng.sample(dates, rng.randint(1, 7))
    ]


def _make_quote_lines(rng: Random) -> list[dict]:
    lines = []
    for file_id in rng.sample(range(1, 10), 9):
        keys = rng.sample(
            [(ticker, n) for ticker in [*TICKERS, "OTHER3", ""] for n in range(64, 75)],
            50,
        )
        records = [
            builders.quote_record(
                ticker,
                f"{day(day_number):%Y%m%d}",
                close=rng.choice(
                    [
                        10_000,
                        10_000,
                        rng.randrange(5_000, 20_000),
                        "+9900",
                        "9900\xa0\t",
                    ]
                ),
                trades=rng.choice([10, 10, 300, " 12", "-3"]),
                turnover=rng.choice([100_010, 100_010, 10**11]),
                name=rng.choice(["FII", "AÇÃO", "", "\N{HOUSE BUILDING}"]),
                opening=rng.choice(
                    [
                        *[None] * 20,
                        "",
                        "1 2",
                        "1.0",
                        "\x0112",
                        "\N{ARABIC-INDIC DIGIT ONE}",
                        "+",
                    ]
                ),
            )
            for ticker, day_number in keys
        ]
        records[0] = records[0][: rng.choice([2, 24, 170, 180])]
        invalid_by_file = {
            3: [builders.quote_record(TICKERS[0])] * 3,
            7: [builders.quote_record(TICKERS[0], "20250231")],
        }
        extras = [
            None,
            "",
            "00HEADER",
            builders.quote_record("OTHER3", "2025-1-1"),
            *invalid_by_file.get(file_id, []),
        ]
        landed_at = STORED_AT + timedelta(days=70, minutes=35 * file_id - 100)
        lines += [
            builders.line_row(file_id, record, landed_at) for record in records + extras
        ]
    return lines


def _make_monthly_reports(rng: Random) -> list[dict]:
    def make_report(file_id: int) -> dict:
        row = builders.report_row(
            file_id,
            rng.choice(["{}", " {}.", "CNPJ {}"]).format(_make_cnpj(rng.randrange(20))),
            month=rng.choice(["2024-12-01", " 2025-01-01", "2025-02-01", "2025-02-01"]),
            version=rng.choice(["1", "2", "2.0", "10", "x", "-1", None]),
            nav=rng.choice(
                [
                    *["100"] * 9,
                    "0",
                    *BAD_NUMBERS[:3],
                    *(["1", "-100"] if file_id == 2 else []),
                ]
            ),
            net_assets=rng.choice(["1000", "1000.50", "1001", rng.choice(BAD_NUMBERS)]),
            shares=rng.choice(["10", "1e1", "10", "0"]),
        )
        return row | {
            "data_entrega": rng.choice(
                ["2025-01-20", "2025-02-10", "2025-03-01", "soon"]
            ),
            "total_numero_cotistas": rng.choice(
                ["12", "12.0", "12.5", "1e2", "1e30", *BAD_NUMBERS]
            ),
            "valor_ativo": rng.choice(AMOUNTS),
        }

    invalid = [
        builders.report_row(4, "191"),
        builders.report_row(4, None, None),
        builders.report_row(6, "1" * 14, ""),
    ]
    return [make_report(rng.randint(1, 5)) for _ in range(300)] + invalid


def _make_legacy_funds(rng: Random) -> list[dict]:
    return [
        {
            "cnpj_fundo": rng.choice(
                [
                    None,
                    *[_random_cnpj_format(rng, rng.choice([1, 2, 3, 4, 200, 999]))] * 5,
                ]
            ),
            "tp_fundo": rng.choice(
                [
                    "FII",
                    "fii",
                    "FIIM",
                    "F.I.I.",
                    "f\N{LATIN SMALL LETTER DOTLESS I}i",
                    None,
                ]
            ),
            "sit": rng.choice([None, "", "A", "a"]),
        }
        for _ in range(40)
    ]


def _make_watchlist() -> list[dict]:
    entry = {
        "ticker": "FUNDA11",
        "cnpj": "2",
        "fund_ids": [" 1 ", "1", "2.0", "3.0.0", None, "n/d", "9" * 20, "-4"],
    }
    return [
        entry,
        entry,
        {"cnpj": "2.01", "fund_ids": []},
        {"ticker": "X", "cnpj": "none"},
    ]


def _make_archives(
    classes: list[dict], funds: list[dict], lines: list[dict], reports: list[dict]
) -> list[dict]:
    quotes = (
        "\r\n".join(row["raw_line"] or "" for row in lines[:150])
        .encode("latin-1", "replace")
        .decode("latin-1")
    )
    spreadsheet_row = {
        "id_registro_classe": " 7.0",
        "id_registro_fundo": "1.0",
        "denominacao_social": 'A;"B"\nC',
    }
    class_csv = (
        builders.make_regulator_csv(
            [*reversed(CLASS_FILE), "extra"], [*classes, spreadsheet_row]
        )
        + "\nshort;row\n"
    )
    fund_csv = builders.make_regulator_csv(FUND_FILE, funds, "\r\n")
    report_csv = builders.make_regulator_csv(REPORT_FILE, reports)
    quotes_zip = builders.make_zip(
        {"docs/": "", "year.txt": quotes, "SECOND.TXT": quotes}
    )
    registry_zip = builders.make_zip(
        {"registro_fundo.csv": fund_csv, "registro_classe.csv": class_csv}
    )
    archives = [
        ("COTAHIST_A2025.ZIP", quotes_zip),
        ("COTAHIST_A2024.ZIP", quotes_zip[:200] + b"damage" + quotes_zip[206:]),
        ("COTAHIST_A2023.ZIP", quotes_zip[:-30]),
        ("COTAHIST_A2022.ZIP", b""),
        ("COTAHIST_A2021.ZIP", builders.make_zip({})),
        ("../cotahist_a2020.zip", quotes_zip),
        ("other.zip", b"not an archive"),
        ("registro_fundo_classe.zip", registry_zip),
        (
            "registro_fundo_classe.zip",
            builders.make_zip({"registro_classe.csv": class_csv}),
        ),
        (
            "registro_fundo_classe.zip",
            builders.make_zip({"registro_classe.csv": "Situacao;x\n1;2\n"}),
        ),
        ("registro_fundo_classe.zip", builders.make_zip({"registro_classe.csv": ""})),
        (
            "inf_mensal_fii_2025.zip",
            builders.make_zip({"inf_mensal_fii_complemento_2025.csv": report_csv}),
        ),
        (
            "inf_mensal_fii_2024.zip",
            builders.make_zip({"inf_mensal_fii_complemento_2025.csv": report_csv}),
        ),
        ("COTAHIST_A2025.ZIP", quotes_zip),
        ("COTAHIST_A2025.ZIP", quotes_zip),
    ]
    return [builders.archive_row(name, content) for name, content in archives]
