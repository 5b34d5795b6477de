"""Export rejected deliveries to CSV with their validation errors, and reload them after correction.

An export directory has one subdirectory per delivery kind, each containing one subdirectory per delivery.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit

from fundwatch.functions.parsing import parse_date, parse_id
from fundwatch.jobs.corrections import load_corrected_files
from fundwatch.jobs.fundamentals import judge_files, load_accepted
from fundwatch.jobs.quotes import parse_listed_quotes
from fundwatch.jobs.registry import sync_registry
from fundwatch.jobs.run import Run, concurrently, step
from fundwatch.operators.gates import enforce_counts
from fundwatch.operators.profiling import union_by_name
from fundwatch.plans import fundamentals, quotes, registry
from fundwatch.schemas import CLASS_SNAPSHOTS, MONTHLY_REPORTS, QUOTE_LINES, SourceSpec
from fundwatch.sources.filesystem import FileSystem
from fundwatch.sources.scratch import materialize, materialize_with_metrics
from fundwatch.sources.text_files import HANDOFF_CSV, read_csv, write_handoff


class _DeliveryKind(NamedTuple):
    """The source, identifier columns (delivery, row and entity) and validator for one kind of delivery.

    `inspect` takes source rows and returns the rows to export, with a `fault` column, and the rejected deliveries.
    """

    source: SourceSpec
    delivery: str
    row_id: str
    entity: str
    inspect: Callable[[Run, DataFrame], tuple[DataFrame, DataFrame]]


def _validate_quotes(run: Run, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    listed_df = parse_listed_quotes(run, lines)
    return quotes.with_faults(listed_df), quotes.find_invalid_files(listed_df)


def _validate_reports(_run: Run, reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    latest_df = materialize(fundamentals.get_latest_per_file(reports))
    return fundamentals.with_validation_errors(
        reports, latest_df
    ), fundamentals.validate_files(latest_df).filter("NOT passed")


def _validate_snapshots(_run: Run, classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    return registry.with_faults(classes), registry.validate_snapshots(classes).filter(
        "NOT passed"
    )


DELIVERY_KINDS = {
    "quotes": _DeliveryKind(
        QUOTE_LINES, "file_id", "line_id", "ticker", _validate_quotes
    ),
    "reports": _DeliveryKind(
        MONTHLY_REPORTS, "file_id", "row_ord", "cnpj_fundo_classe", _validate_reports
    ),
    "registry": _DeliveryKind(
        CLASS_SNAPSHOTS,
        "snapshot_date",
        "row_ord",
        "id_registro_classe",
        _validate_snapshots,
    ),
}


@step("delivery_export")
def export_rejected(run: Run, folder: str) -> DataFrame:
    """Export all deliveries that fail validation and return the written (kind, delivery, row_id, entity, fault) rows."""
    return union_by_name(
        concurrently(
            run.spark,
            *(partial(_export, run, folder, name, None) for name in DELIVERY_KINDS),
        )
    )


@step("delivery_export")
def export_named(run: Run, folder: str, kind: str, delivery: str) -> DataFrame:
    """Export one delivery by file ID or snapshot date, valid or not, in the same format as `export_rejected`."""
    return _export(run, folder, kind, delivery)


def load_exported(run: Run, folder: str) -> None:
    """Revalidate the deliveries in an export directory and load those that now pass.

    Each one replaces the original delivery identified by its rows. Deliveries that still fail are logged.
    """
    fs = FileSystem(run.spark, folder)
    loaders = {
        "registry": lambda path: sync_registry(
            run, _read_source(run, path, DELIVERY_KINDS["registry"])
        ),
        "quotes": lambda path: load_corrected_files(run, path, None),
        "reports": partial(_load_reports, run),
    }
    for name, loader in loaders.items():
        if fs.exists(f"{folder}/{name}"):
            loader(f"{folder}/{name}")


def _export(run: Run, folder: str, name: str, delivery: str | None) -> DataFrame:
    kind = DELIVERY_KINDS[name]
    path = f"{folder}/{name}"
    source_df = run.inputs[kind.source]
    if delivery is None:
        export_df, rejected_df = kind.inspect(run, source_df)
        export_df = export_df.join(
            materialize(rejected_df.select(kind.delivery)), kind.delivery, "left_semi"
        ).select(*export_df.columns)
    else:
        is_requested = col(kind.delivery) == lit(delivery).cast(
            kind.source.columns[kind.delivery]
        )
        export_df, _ = kind.inspect(run, source_df.filter(is_requested))

    write_handoff(export_df, path, kind.delivery)
    run.report(**{f"{name}_csv": path})
    written_df = read_csv(
        run.spark, path, HANDOFF_CSV, [kind.delivery, kind.row_id, kind.entity, "fault"]
    )
    result_df = written_df.select(
        lit(name), kind.delivery, col(kind.row_id).cast("bigint"), kind.entity, "fault"
    )
    return result_df.toDF("kind", "delivery", "row_id", "entity", "fault")


@step("corrected_file_load")
def _load_reports(run: Run, path: str) -> None:
    validated_files = judge_files(
        run, _read_source(run, path, DELIVERY_KINDS["reports"])
    )
    load_accepted(run, validated_files)
    run.report(rejected_files=validated_files.rejected.count())


def _read_source(run: Run, path: str, kind: _DeliveryKind) -> DataFrame:
    """Read exported regulator rows back into their source schema. Raw values remain strings, as delivered."""
    columns = kind.source.columns
    parsers = {"bigint": parse_id, "date": parse_date}
    parsed_columns = {
        name: parsers[type_name](name)
        for name, type_name in columns.items()
        if type_name in parsers
    }
    source_df = (
        read_csv(run.spark, path, HANDOFF_CSV, list(columns))
        .withColumns(parsed_columns)
        .select(*columns)
    )
    source_df, violations = materialize_with_metrics(
        source_df, rows_of_no_delivery=count_if(isnull(kind.delivery))
    )
    enforce_counts("export", violations)
    return source_df
