"""Parse unpacked archives into typed records, using the same rules as the landed tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, zeroifnull

from fundwatch.functions.parsing import parse_id
from fundwatch.operators.joins import join_lookup
from fundwatch.operators.selection import alias_columns
from fundwatch.plans import fundamentals, quotes, registry
from fundwatch.schemas import (
    ARCHIVE_CLASSES,
    ARCHIVE_REPORTS,
    CLASS_FILE,
    FUND_FILE,
    Columns,
)
from fundwatch.sources.archives import select_records


def quote_records(unpacked: DataFrame) -> DataFrame:
    """Return valid quote records for all instruments, with their line numbers in the archive member."""
    return quotes.parse_lines(
        select_records(unpacked, "quotes").withColumnRenamed(
            "record_number", "line_number"
        )
    )


def class_records(unpacked: DataFrame) -> DataFrame:
    """Return class records of every type, each with the count of matching fund records in the same archive."""
    classes = extract_class_rows(unpacked).select(
        "archive_id", "record_number", *alias_columns(registry.class_columns())
    )
    fund_counts = (
        extract_fund_rows(unpacked)
        .groupBy("archive_id", col("id_registro_fundo").alias("fund_id"))
        .count()
    )
    joined = join_lookup(classes, fund_counts, ["archive_id", "fund_id"])
    return joined.withColumn("fund_records", zeroifnull("count")).selectExpr(
        *ARCHIVE_CLASSES.columns
    )


def report_records(unpacked: DataFrame) -> DataFrame:
    """Return the latest version of each monthly report per archive, dropping those that are invalid."""
    latest = fundamentals.get_latest_submissions(
        select_records(unpacked, "reports"),
        ["archive_id"],
        ["version", "record_number"],
    )
    return latest.filter(fundamentals.is_valid()).selectExpr(*ARCHIVE_REPORTS.columns)


def extract_class_rows(unpacked: DataFrame) -> DataFrame:
    """Return the raw rows of the class files, with IDs parsed as numbers."""
    return _with_numeric_ids(select_records(unpacked, "classes"), CLASS_FILE)


def extract_fund_rows(unpacked: DataFrame) -> DataFrame:
    """Return the raw rows of the fund files, with IDs parsed as numbers."""
    return _with_numeric_ids(select_records(unpacked, "funds"), FUND_FILE)


def _with_numeric_ids(df: DataFrame, schema: Columns) -> DataFrame:
    return df.withColumns(
        {name: parse_id(name) for name, dtype in schema.items() if dtype == "bigint"}
    )
