"""ZIP archive ingestion steps: backfill typed tables and prepare a run's input folder."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, desc

from fundwatch.functions.parsing import utc_date
from fundwatch.functions.text import MISSING_TOKENS
from fundwatch.jobs.run import Run, step
from fundwatch.operators.joins import join_lookup
from fundwatch.operators.order_statistics import with_exclusive_prefix_sum
from fundwatch.operators.selection import first_per_key
from fundwatch.plans import archives as typed
from fundwatch.schemas import (
    ARCHIVE_CLASSES,
    ARCHIVE_QUOTES,
    ARCHIVE_REPORTS,
    CLASS_SNAPSHOTS,
    FUND_SNAPSHOTS,
    LEGACY_FUNDS,
    LISTING_DETAILS,
    LISTING_PAGES,
    MONTHLY_REPORTS,
    QUOTE_LINES,
    to_ddl,
)
from fundwatch.sources.archives import (
    archive_kind,
    read_landing_folder,
    select_records,
    unpack,
    verdicts,
)
from fundwatch.sources.scratch import materialize
from fundwatch.sources.text_files import read_regulator_csv

# Maps each archive kind to its target table and record parser.
RECORD_TABLES = {
    "quotes": (ARCHIVE_QUOTES, typed.quote_records),
    "registry": (ARCHIVE_CLASSES, typed.class_records),
    "reports": (ARCHIVE_REPORTS, typed.report_records),
}


@step("archive_ingest")
def ingest_archives(run: Run, landing_folder: str, kind: str) -> DataFrame:
    """Append records from archives of the given kind to their target table, and return the table.

    Previously ingested archives are skipped. Invalid archives are recorded in the run's output and do not fail it.
    """
    spec, parse_records = RECORD_TABLES[kind]
    table = run.table(spec)
    archives_df = read_landing_folder(run.spark, landing_folder).filter(
        archive_kind() == kind
    )
    unpacked_df = unpack(
        archives_df.join(
            table.read().select("archive_id").distinct(), "archive_id", "left_anti"
        )
    )
    run.hand_on("archive_errors", verdicts(unpacked_df).filter("status != 'ok'"))
    table.append(run.stamped(parse_records(unpacked_df), spec))
    return table.read().selectExpr(*spec.columns)


@step("input_preparation")
def prepare_inputs(
    run: Run,
    landing_folder: str,
    responses: str | None = None,
    pages: str | None = None,
    legacy_csv: str | None = None,
) -> None:
    """Populate the run's empty input folder from the raw files published by the regulator and the exchange.

    Each archive is one delivery, and each table's rows are numbered consecutively from 1. Archives with a missing or
    corrupt member are skipped and reported. A registry archive is the snapshot for its UTC landing date; if several
    share a date, the last one is used. `responses` and `pages` are paths to JSON Lines files with the schemas of
    `listing_details` and `listing_pages`; `legacy_csv` is the path to the legacy registry file.
    """
    archives_df = read_landing_folder(run.spark, landing_folder)
    unpacked_df = unpack(archives_df)
    errors_df = verdicts(unpacked_df, all_members=True).filter("status != 'ok'")
    run.hand_on(
        "archive_errors",
        errors_df.join(archives_df.select("archive_id", "path"), "archive_id"),
    )
    run.report(errors_df.agg(count_distinct("archive_id").alias("rejected_archives")))
    deliveries_df = materialize(
        verdicts(unpacked_df)
        .join(errors_df, "archive_id", "left_anti")
        .join(archives_df.select("archive_id", "file_name", "landed_at"), "archive_id")
        .withColumn("file_id", col("archive_id"))
        .withColumn("snapshot_date", utc_date("landed_at"))
    )
    snapshots_df = materialize(
        first_per_key(
            deliveries_df.filter("kind = 'registry'"),
            ["snapshot_date"],
            [desc("archive_id")],
        )
    )
    tables = [
        (
            CLASS_SNAPSHOTS,
            typed.extract_class_rows(unpacked_df).join(snapshots_df, "archive_id"),
        ),
        (
            FUND_SNAPSHOTS,
            typed.extract_fund_rows(unpacked_df).join(snapshots_df, "archive_id"),
        ),
        (
            QUOTE_LINES,
            select_records(unpacked_df, "quotes").join(deliveries_df, "archive_id"),
        ),
        (
            MONTHLY_REPORTS,
            select_records(unpacked_df, "reports").join(deliveries_df, "archive_id"),
        ),
    ]
    for spec, df in tables:
        _numbered(df, next(iter(spec.columns))).select(*spec.columns).write.parquet(
            run.inputs.path(spec.name)
        )
    for spec, path in [(LISTING_DETAILS, responses), (LISTING_PAGES, pages)]:
        if path:
            run.spark.read.json(
                path, to_ddl(spec.columns), mode="FAILFAST"
            ).write.parquet(run.inputs.path(spec.name))
    if legacy_csv:
        legacy_df = read_regulator_csv(
            run.spark, legacy_csv, list(LEGACY_FUNDS.columns), MISSING_TOKENS
        )
        legacy_df.select(*LEGACY_FUNDS.columns).write.parquet(
            run.inputs.path(LEGACY_FUNDS.name)
        )


def _numbered(df: DataFrame, output_column: str) -> DataFrame:
    """Assign consecutive row numbers across all archives, ordered by archive id."""
    offsets_df = with_exclusive_prefix_sum(
        df.groupBy("archive_id").count(), "archive_id", "count", "records_before"
    )
    return join_lookup(df, offsets_df, ["archive_id"]).withColumn(
        output_column, col("records_before") + col("record_number")
    )
