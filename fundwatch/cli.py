"""Command-line interface: `python -m fundwatch <query> --input FOLDER ...`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id

from fundwatch.catalog import QUERIES
from fundwatch.jobs import archives, back_files, corrections, cumulative, daily, exports
from fundwatch.jobs.dashboard import fund_lookup
from fundwatch.jobs.indicators import update_indicators
from fundwatch.jobs.quotes import parse_listed_quotes
from fundwatch.jobs.run import Run
from fundwatch.jobs.snapshots import change_history, registry_as_of
from fundwatch.operators.gates import GateError, MissingColumnsError
from fundwatch.plans.quotes import parse_lines
from fundwatch.schemas import ARCHIVE_FILES
from fundwatch.session import build_session
from fundwatch.settings import DEFAULT_SCORING, Scoring, read_scoring
from fundwatch.sources.tables import unused_folders
from fundwatch.sources.text_files import read_quote_lines


def prepare_inputs(
    spark: SparkSession,
    input_dir: str,
    landing_folder: str,
    responses: str | None,
    pages: str | None,
    legacy_csv: str | None,
    output_dir: str | None,
) -> None:
    """Populate a new input folder from downloaded ZIP archives and saved listing responses."""
    archives.prepare_inputs(
        Run(spark, input_dir, output_dir), landing_folder, responses, pages, legacy_csv
    )


def load_corrections(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    run_time: datetime | None,
    quote_folder: str | None,
    report_folder: str | None,
) -> DataFrame:
    """Validate and load manually corrected quote or report CSV files to recover rejected deliveries.

    Edit the files written by `quote_extract` or `fundamentals_extract`. The next refresh updates the indicators.
    """
    run = Run(spark, input_dir, output_dir, run_time)
    corrections.load_corrected_files(run, quote_folder, report_folder)
    return corrections.key_figures(run)


def export_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    kind: str,
    delivery: str,
    export_folder: str | None,
) -> DataFrame:
    """Export one quote file, report file or registry snapshot as CSV for correction, flagging invalid rows."""
    run = Run(spark, input_dir, output_dir)
    return exports.export_named(
        run, export_folder or run.path("exported"), kind, delivery
    )


def load_exported(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    run_time: datetime | None,
    corrected_folder: str,
) -> None:
    """Validate and load the corrected deliveries in an export folder. The next refresh scores the changed data."""
    exports.load_exported(Run(spark, input_dir, output_dir, run_time), corrected_folder)


def refresh_and_compare(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    run_time: datetime | None,
    scoring: Scoring,
) -> DataFrame:
    """Run the daily refresh, e.g. after correcting files, and compare each indicator row with its previous values."""
    return daily.refresh_and_compare(
        Run(spark, input_dir, output_dir, run_time, scoring)
    )


def load_yearly_file(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    text_files: str,
    number: int,
    scoring: Scoring,
) -> DataFrame:
    """Update quotes and scores from the exchange's extracted year-to-date file, writing only the changes."""
    run = Run(spark, input_dir, output_dir, scoring=scoring)
    lineage_columns = {"file_id": lit(number), "line_id": monotonically_increasing_id()}
    lines_df = read_quote_lines(spark, text_files).withColumns(lineage_columns)
    return cumulative.ingest_delivery(run, number, parse_listed_quotes(run, lines_df))


def load_archives(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    landing_folder: str,
    scoring: Scoring,
) -> DataFrame:
    """Backfill quotes and reports from downloaded yearly archives, update scores, and show each archive's outcome."""
    run = Run(spark, input_dir, output_dir, scoring=scoring)
    back_files.load_back_files(run, landing_folder)
    update_indicators(run)
    return run.rows(ARCHIVE_FILES).drop("file_id")


def inspect_quote_files(spark: SparkSession, text_files: str) -> DataFrame:
    """Preview the exchange's extracted quote files as typed records without loading them."""
    return parse_lines(read_quote_lines(spark, text_files))


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# Maps each command function parameter to its CLI flag and argparse settings.
_OPTIONS = {
    "input_dir": (
        "--input",
        {
            "required": True,
            "help": "folder of landed tables, or an earlier output folder",
        },
    ),
    "output_dir": (
        "--output",
        {"help": "folder of the tables to keep; by default a new scratch folder"},
    ),
    "run_time": (
        "--run-time",
        {"type": _instant, "help": "ISO time to stamp rows with, UTC unless stated"},
    ),
    "resume": (
        "--resume",
        {
            "action": "store_true",
            "help": "continue the last run after its finished steps",
        },
    ),
    "on_date": (
        "--on-date",
        {"type": date.fromisoformat, "help": "the day; by default the latest"},
    ),
    "scoring": (
        "--scoring",
        {
            "type": read_scoring,
            "default": DEFAULT_SCORING,
            "help": "TOML file of score settings",
        },
    ),
    "ticker": ("--ticker", {"required": True, "help": "the fund's ticker"}),
    "database_url": (
        "--database-url",
        {"help": "JDBC URL of the dashboard's database"},
    ),
    "landing_folder": (
        "--archives",
        {"required": True, "help": "folder of downloaded ZIP archives"},
    ),
    "responses": (
        "--responses",
        {"help": "JSON Lines files of the exchange's fund detail responses"},
    ),
    "pages": (
        "--pages",
        {"help": "JSON Lines files of the pages of the exchange's fund list"},
    ),
    "legacy_csv": (
        "--legacy-csv",
        {"help": "the CSV file of the regulator's older registry"},
    ),
    "quote_folder": ("--quotes", {"help": "folder of corrected quote CSV files"}),
    "report_folder": ("--reports", {"help": "folder of corrected report CSV files"}),
    "text_files": (
        "--files",
        {"required": True, "help": "a fixed-width quote file, or a folder of them"},
    ),
    "number": (
        "--number",
        {
            "type": int,
            "required": True,
            "help": "the delivery's number, higher than the last",
        },
    ),
    "kind": (
        "--kind",
        {
            "required": True,
            "choices": list(exports.DELIVERY_KINDS),
            "help": "the kind of delivery",
        },
    ),
    "delivery": (
        "--delivery",
        {"required": True, "help": "its file id, or its snapshot date"},
    ),
    "export_folder": (
        "--to",
        {
            "help": "a new folder for the CSV files; by default one among the run's files"
        },
    ),
    "corrected_folder": (
        "--from",
        {"required": True, "help": "the export folder with the corrected files"},
    ),
    "arrival": (
        "--arrival",
        {"type": int, "help": "the last arrival of snapshots to count; by default all"},
    ),
    "keep_versions": (
        "--keep-versions",
        {"type": int, "default": 30, "help": "versions of each table to keep"},
    ),
}
_TOOLS = (
    prepare_inputs,
    load_archives,
    load_yearly_file,
    export_delivery,
    load_exported,
    load_corrections,
    refresh_and_compare,
    inspect_quote_files,
    fund_lookup,
    registry_as_of,
    change_history,
    unused_folders,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fundwatch", description="Monitor exchange-listed real-estate funds."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in ({tool.__name__: tool for tool in _TOOLS} | QUERIES).items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters)[1:]:
            flag, settings = _OPTIONS[parameter]
            subparser.add_argument(flag, dest=parameter, **settings)
        if function not in (prepare_inputs, load_exported):
            subparser.add_argument(
                "--save", help="write the whole result as Parquet to this new folder"
            )
            subparser.add_argument(
                "--rows",
                type=int,
                default=20,
                help="rows to print when the result is not saved",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if a quality gate fails or an input is missing columns."""
    options = vars(_build_parser().parse_args(argv))
    function = options.pop("function")
    save_path = options.pop("save", None)
    num_rows = options.pop("rows", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger = logging.getLogger("fundwatch")
    logger.setLevel(logging.INFO)
    try:
        result_df = function(build_session(), **options)
    except (GateError, MissingColumnsError) as error:
        logger.error("%s", error)
        return 1
    if save_path:
        result_df.write.parquet(save_path)
    elif result_df is not None:
        result_df.show(num_rows, truncate=False)
    return 0
