"""Schemas of the landed sources, hand-off files and stored tables, as name-to-type mappings."""

from dataclasses import dataclass

Columns = dict[str, str]

MONEY = "decimal(20,2)"
MONEY_TOTAL = "decimal(38,2)"


def to_ddl(columns: Columns) -> str:
    """Format the columns as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def _columns_of_type(kind: str, names: str) -> Columns:
    return dict.fromkeys(names.split(), kind)


# Landed sources. Column names match the regulator's files, in lowercase.

CLASS_FILE = {
    **_columns_of_type("bigint", "id_registro_classe id_registro_fundo codigo_cvm"),
    **_columns_of_type(
        "string",
        "cnpj_classe denominacao_social tipo_classe classificacao classificacao_anbima",
    ),
    **_columns_of_type(
        "string",
        "situacao patrimonio_liquido data_patrimonio_liquido data_inicio data_registro",
    ),
}
FUND_FILE = {
    "id_registro_fundo": "bigint",
    **_columns_of_type(
        "string",
        "cnpj_fundo denominacao_social administrador gestor situacao data_registro",
    ),
}
REPORT_FILE = _columns_of_type(
    "string",
    """cnpj_fundo_classe data_referencia versao data_entrega total_numero_cotistas valor_ativo
    patrimonio_liquido cotas_emitidas valor_patrimonial_cotas percentual_rentabilidade_efetiva_mes
    percentual_rentabilidade_patrimonial_mes percentual_dividend_yield_mes
    percentual_amortizacao_cotas_mes""",
)
LEGACY_FILE = _columns_of_type(
    "string", "cnpj_fundo tp_fundo denom_social sit vl_patrim_liq admin gestor"
)


@dataclass(frozen=True)
class SourceSpec:
    """Schema of a landed table. Missing `optional` columns are read as null; any other missing column is an error."""

    name: str
    columns: Columns
    optional: tuple[str, ...] = ()


_SNAPSHOT_ROW = {"row_ord": "bigint", "snapshot_date": "date"}
_DELIVERY = {"file_id": "bigint", "file_name": "string"}
_CRAWL = {"crawl_id": "bigint", "crawl_date": "date"}

CLASS_SNAPSHOTS = SourceSpec(
    "class_snapshots", _SNAPSHOT_ROW | CLASS_FILE, ("data_registro",)
)
FUND_SNAPSHOTS = SourceSpec(
    "fund_snapshots", _SNAPSHOT_ROW | FUND_FILE, ("situacao", "data_registro")
)
LEGACY_FUNDS = SourceSpec("legacy_funds", LEGACY_FILE)
MONTHLY_REPORTS = SourceSpec(
    "monthly_reports",
    {"row_ord": "bigint", **_DELIVERY, **REPORT_FILE},
    ("data_entrega",),
)
QUOTE_LINES = SourceSpec(
    "quote_lines",
    {"line_id": "bigint", **_DELIVERY, "landed_at": "timestamp", "raw_line": "string"},
)
LISTING_PAGES = SourceSpec(
    "listing_pages",
    {"page_id": "bigint", **_CRAWL, "page_number": "int", "body": "string"},
)
LISTING_DETAILS = SourceSpec(
    "listing_details",
    {
        "response_id": "bigint",
        **_CRAWL,
        **_columns_of_type("string", "id_fnet acronym body fetch_error"),
    },
)
LANDED_ARCHIVES = SourceSpec(
    "landed_archives",
    {
        "archive_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp",
        "content": "binary",
    },
)
WATCHLIST = SourceSpec(
    "watchlist",
    {
        "watch_id": "bigint",
        "ticker": "string",
        "cnpj": "string",
        "fund_ids": "array<string>",
    },
)

# Column groups shared by several outputs.

QUOTE_KEY = {"ticker": "string", "trade_date": "date"}
QUOTE_FIGURES = {
    **_columns_of_type(MONEY, "open high low close"),
    "trades": "bigint",
    "turnover": MONEY,
}
QUOTE_RECORD = {
    "trade_date": "date",
    **_columns_of_type(
        "string", "ticker bdi_code market_type short_name specification"
    ),
    **QUOTE_FIGURES,
}
QUOTE_HANDOFF = {"line_id": "bigint", "file_id": "bigint", **QUOTE_RECORD}

REPORT_KEY = {"class_cnpj": "string", "reference_date": "date"}
REPORT_FIGURES = {
    "holders": "bigint",
    **_columns_of_type(MONEY, "total_assets net_assets"),
    **_columns_of_type(
        "double",
        "shares_issued nav_per_share effective_return nav_return dividend_yield amortization",
    ),
}
REPORT_HANDOFF = {
    "file_id": "bigint",
    **REPORT_KEY,
    "version": "double",
    **REPORT_FIGURES,
}

CLASS_RECORD = {
    **_columns_of_type("bigint", "class_id fund_id regulator_code"),
    **_columns_of_type(
        "string", "fund_cnpj class_cnpj fund_name class_name class_type classification"
    ),
    **_columns_of_type("string", "anbima_classification status administrator manager"),
    "net_assets": MONEY,
    **_columns_of_type("date", "net_assets_date start_date"),
}

ACTIVITY = {"close": MONEY, "turnover": MONEY, "trades": "bigint"}
MARKET_MEASURES = {
    "prev_close": MONEY,
    **_columns_of_type(
        "double",
        "return_pct avg_turnover rel_turnover avg_trades rel_trades liquidity_score",
    ),
    **_columns_of_type("double", "avg_return stddev_return volatility return_zscore"),
}
VALUATION = {
    "fundamentals_date": "date",
    **_columns_of_type("double", "nav_per_share dividend_yield"),
    "holders": "bigint",
    "price_to_book": "double",
}
SCORE = {"attention_score": "double", "attention_level": "string"}
SIGNALS = _columns_of_type(
    "double", "return_pct return_zscore rel_turnover rel_trades liquidity_score"
)

# Change log column listing the fields that a load corrected. Null for inserted rows.
CORRECTED_FIELDS = {"corrected_fields": "array<string>"}

# Optional quotes for additional tickers, used alongside the stored quotes for stock split detection.
EXTRA_QUOTES = SourceSpec("extra_quotes", QUOTE_KEY | ACTIVITY)

# Stored tables.


@dataclass(frozen=True)
class TableSpec:
    """Schema and storage layout of a table maintained by the jobs.

    `source` is an optional source tag added to each row. `dated_by` is the date column used to partition the
    files, so that an update rewrites only the affected periods. For tables loaded from files, the `origin`
    columns record each row's position in the source files. `bucketed_by` is the column used to bucket the table
    for point lookups. An `inherited` table is initialized from the copy in the input directory, if any.
    """

    name: str
    columns: Columns
    key: tuple[str, ...]
    source: str | None = None
    dated_by: str | None = None
    origin: tuple[str, ...] = ()
    bucketed_by: str | None = None
    inherited: bool = True

    @property
    def figures(self) -> list[str]:
        """The value columns: all except the key and origin columns."""
        return [name for name in self.columns if name not in (*self.key, *self.origin)]

    @property
    def lineage(self) -> "TableSpec":
        """The spec of the lineage table, which tracks files that redelivered unchanged rows."""
        columns = {name: self.columns[name] for name in (*self.key, *self.origin)}
        return TableSpec(
            f"{self.name}_lineage",
            columns,
            self.key,
            dated_by=self.dated_by,
            inherited=False,
        )

    @property
    def stored_columns(self) -> Columns:
        """The data columns followed by the audit columns."""
        return (
            self.columns
            | ({"source": "string"} if self.source else {})
            | {"updated_at": "timestamp"}
        )


REGISTRY = TableSpec(
    "registry",
    {**CLASS_RECORD, "ticker": "string", "segment": "string", "is_present": "boolean"},
    key=("class_id",),
    source="CVM",
)
REGISTRY_CHANGES = TableSpec(
    "registry_changes",
    {
        "snapshot_date": "date",
        "class_id": "bigint",
        **_columns_of_type("string", "field old_value new_value"),
    },
    key=("snapshot_date", "class_id", "field"),
    source="CVM",
)
# The baseline registry before any snapshot, the snapshots received since, and the classes in each applied snapshot.
REGISTRY_START = TableSpec(
    "registry_start", REGISTRY.columns, REGISTRY.key, source="CVM"
)
REGISTRY_ARRIVALS = TableSpec(
    "registry_arrivals",
    {
        "arrival": "int",
        "snapshot_date": "date",
        **_columns_of_type("string", "digest outcome reading"),
    },
    key=("arrival", "snapshot_date"),
    inherited=False,
)
_READING = {"snapshot_date": "date", "reading": "string"}
CLASS_HISTORY = TableSpec(
    "class_history",
    _READING | CLASS_RECORD,
    key=(*_READING, "class_id"),
    source="CVM",
    inherited=False,
)
CHANGE_HISTORY = TableSpec(
    "registry_change_history",
    REGISTRY_CHANGES.columns | _columns_of_type("int", "recorded_in retracted_in"),
    key=(*REGISTRY_CHANGES.key, "recorded_in"),
    source="CVM",
    inherited=False,
)
CLASSLESS_FUNDS = TableSpec(
    "classless_funds",
    {
        "fund_id": "bigint",
        **_columns_of_type(
            "string", "fund_cnpj fund_name status administrator manager"
        ),
        **_columns_of_type("string", "ticker exchange_classification exchange_segment"),
        "is_present": "boolean",
    },
    key=("fund_id",),
    source="CVM+B3",
)
CLASSLESS_HISTORY = TableSpec(
    "classless_history",
    _READING
    | {
        name: dtype
        for name, dtype in CLASSLESS_FUNDS.columns.items()
        if name != "is_present"
    },
    key=(*_READING, "fund_id"),
    source="CVM+B3",
    inherited=False,
)
QUOTES = TableSpec(
    "quotes",
    {**QUOTE_KEY, **QUOTE_FIGURES, "file_id": "bigint", "line_id": "bigint"},
    key=tuple(QUOTE_KEY),
    source="B3",
    dated_by="trade_date",
    origin=("file_id", "line_id"),
)
FUNDAMENTALS = TableSpec(
    "fundamentals",
    {**REPORT_KEY, **REPORT_FIGURES, "file_id": "bigint"},
    key=tuple(REPORT_KEY),
    source="CVM_INF_MENSAL",
    dated_by="reference_date",
    origin=("file_id",),
)
INDICATORS = TableSpec(
    "indicators",
    QUOTE_KEY | ACTIVITY | MARKET_MEASURES | VALUATION | SCORE,
    key=tuple(QUOTE_KEY),
    dated_by="trade_date",
)
RECENT_QUOTES = TableSpec(
    "recent_quotes",
    {**QUOTE_KEY, **ACTIVITY, "quotes_version": "bigint"},
    key=(*QUOTE_KEY, "quotes_version"),
)
VALUING_FIGURES = {
    name: REPORT_FIGURES[name]
    for name in ("nav_per_share", "dividend_yield", "holders")
}
RECENT_REPORTS = TableSpec(
    "recent_reports",
    {**REPORT_KEY, **VALUING_FIGURES, "fundamentals_version": "bigint"},
    key=(*REPORT_KEY, "fundamentals_version"),
)
MARKET_SCORES = TableSpec(
    "market_scores",
    QUOTE_KEY | ACTIVITY | MARKET_MEASURES | SCORE,
    key=tuple(QUOTE_KEY),
    dated_by="trade_date",
)
ALERTS = TableSpec(
    "alerts",
    {
        **QUOTE_KEY,
        **SCORE,
        "alert_type": "string",
        **SIGNALS,
        **_columns_of_type("double", "price_to_book dividend_yield"),
        "holders": "bigint",
        "message": "string",
    },
    key=tuple(QUOTE_KEY),
    source="fundwatch",
    dated_by="trade_date",
)
FUND_PROFILE = TableSpec(
    "fund_profile",
    {
        **QUOTE_KEY,
        "recency": "int",
        "class_name": "string",
        "close": MONEY,
        **_columns_of_type(
            "double", "return_pct rel_turnover liquidity_score price_to_book"
        ),
        **SCORE,
    },
    key=tuple(QUOTE_KEY),
    bucketed_by="ticker",
)
ALERT_RUNS = TableSpec(
    "alert_runs",
    {**QUOTE_KEY, **_columns_of_type("date", "first_run last_run")},
    key=tuple(QUOTE_KEY),
    dated_by="trade_date",
)
ADJUSTED_HISTORY = TableSpec(
    "adjusted_history",
    {
        **QUOTE_KEY,
        "close": MONEY,
        **_columns_of_type(
            "double",
            "adjustment adjusted_close return_pct volatility attention_score unadjusted_score",
        ),
        "alert_effect": "string",
    },
    key=tuple(QUOTE_KEY),
    dated_by="trade_date",
)
# Ingestion ledgers for landed files. A quote file's `reading` identifies the ticker index entries from its last load.
_LEDGER = {"file_id": "bigint", "digest": "string", "outcome": "string"}
QUOTE_FILES = TableSpec(
    "quote_files", _LEDGER | {"reading": "string"}, key=("file_id",)
)
QUOTE_FILE_TICKERS = TableSpec(
    "quote_file_tickers",
    {
        "ticker": "string",
        "file_id": "bigint",
        "reading": "string",
        "is_faulty": "boolean",
    },
    key=("ticker", "file_id", "reading"),
)
REPORT_FILES = TableSpec("report_files", _LEDGER, key=("file_id",))
ARCHIVE_FILES = TableSpec(
    "archive_files",
    {
        **_columns_of_type("bigint", "archive_id file_id"),
        **_columns_of_type("string", "file_name status outcome"),
    },
    key=("archive_id",),
)
FEED_LOG = TableSpec(
    "feed_log",
    {
        "delivery": "int",
        "month": "date",
        **_columns_of_type("bigint", "inserted corrected unchanged quotes tickers"),
        "turnover": MONEY_TOTAL,
        "high_scores": "bigint",
    },
    key=("delivery", "month"),
)
REPLAYED_FILES = TableSpec(
    "replayed_files", {"file_id": "bigint", "day": "date"}, key=("file_id",)
)
ARCHIVE_QUOTES = TableSpec(
    "archive_quotes",
    {"archive_id": "bigint", "line_number": "bigint", **QUOTE_RECORD},
    key=("archive_id", "line_number"),
    source="B3",
)
ARCHIVE_CLASSES = TableSpec(
    "archive_classes",
    {
        **_columns_of_type("bigint", "archive_id record_number class_id fund_id"),
        **_columns_of_type("string", "class_cnpj class_name class_type status"),
        "net_assets": MONEY,
        "start_date": "date",
        "fund_records": "bigint",
    },
    key=("archive_id", "record_number"),
    source="CVM",
)
ARCHIVE_REPORTS = TableSpec(
    "archive_reports",
    {
        "archive_id": "bigint",
        **REPORT_KEY,
        "record_number": "bigint",
        "version": "double",
        **REPORT_FIGURES,
    },
    key=("archive_id", *REPORT_KEY),
    source="CVM_INF_MENSAL",
)
