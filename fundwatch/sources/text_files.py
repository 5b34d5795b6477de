"""CSV and fixed-width file I/O: Latin-1 source files, and the UTF-8 hand-off files passed between steps."""

from collections.abc import Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    count_if,
    decode,
    explode,
    isnotnull,
    least,
    lit,
    min_by,
    regexp_replace,
    sequence,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import IntegralType

from fundwatch.functions.text import column_named, missing_to_null
from fundwatch.operators.gates import MissingColumnsError, require_columns
from fundwatch.schemas import Columns, to_ddl
from fundwatch.sources import csv_ranges
from fundwatch.sources.csv_ranges import Dialect
from fundwatch.sources.filesystem import FileSystem
from fundwatch.sources.folder_tree import list_files_recursive
from fundwatch.sources.scratch import materialize_with_metrics
from fundwatch.sources.task_files import expand_rows, write_lines

LATIN_1 = "ISO-8859-1"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
REGULATOR_CSV = Dialect(";", LATIN_1)
HANDOFF_CSV = Dialect(",", "utf-8")
# Roughly the row limit of a spreadsheet.
HANDOFF_ROWS_PER_FILE = 1_000_000
RANGE_BYTES = 16 << 20
_DELIVERY = "delivery"
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_HANDOFF_FORMAT = {
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On a local disk, Hadoop would write a hidden checksum next to each file and fail to read the file after a manual edit.
_WITHOUT_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_RANGES_PER_TASK = 64


def write_handoff(
    df: DataFrame, folder: str, delivery: str | None = None, null_value: str = ""
) -> None:
    """Write UTF-8 CSV files to a new folder, each with the byte order mark that spreadsheets need.

    If a `delivery` column is given, the output is partitioned by it, so that no file mixes deliveries. Rebalancing
    distributes small deliveries across tasks, one file each, and splits large ones.
    """
    options = _HANDOFF_FORMAT | {"nullValue": null_value}
    files = FileSystem(df.sparkSession, folder)
    output_df = df.withColumn(_DELIVERY, col(delivery)) if delivery else df
    output_df = output_df.withColumnRenamed(
        df.columns[0], BYTE_ORDER_MARK + df.columns[0]
    )
    has_integer_key = delivery and isinstance(
        output_df.schema[_DELIVERY].dataType, IntegralType
    )
    if (
        has_integer_key
        and files.qualified(folder).startswith("file:")
        and not files.exists(folder)
    ):
        _write_numbered_deliveries(output_df, files, files.qualified(folder), options)
        return
    writer = (
        output_df.hint("rebalance", _DELIVERY).write.partitionBy(_DELIVERY)
        if delivery
        else output_df.write
    )
    writer = writer.options(
        maxRecordsPerFile=HANDOFF_ROWS_PER_FILE, **options, **_WITHOUT_CHECKSUMS
    )
    writer.csv(folder, header=True)


def _write_numbered_deliveries(
    rows: DataFrame, files: FileSystem, folder: str, options: dict[str, str]
) -> None:
    """Format and rebalance integer-keyed deliveries in Spark, then write them to a mounted disk directly from tasks.

    On such disks, Hadoop spawns a process to set permissions on every folder and file, and the driver then commits
    the folders sequentially. With many small deliveries, that overhead far exceeds the cost of writing the rows.
    """
    names = [name for name in rows.columns if name != _DELIVERY]
    header = (
        rows.sparkSession.range(1)
        .select(to_csv(struct(*map(lit, names)), options))
        .first()[0]
    )
    partition_value = coalesce(col(_DELIVERY).cast("string"), lit(_NULL_FOLDER))
    lines_df = rows.select(
        concat(lit(f"{_DELIVERY}="), partition_value).alias("folder"),
        to_csv(struct(*map(column_named, names)), options).alias("line"),
    )
    write_id = uuid4().hex
    temp_folder = f"{folder.rpartition('/')[0]}/_draft-{write_id}"
    write_lines(
        lines_df.hint("rebalance", "folder"),
        temp_folder,
        f"-{write_id}.csv",
        header,
        HANDOFF_ROWS_PER_FILE,
    )
    files.create_text(f"{temp_folder}/_SUCCESS", "")
    files.move(temp_folder, folder)


def delivery_path() -> Column:
    """Return the path under which a `source_file` is validated: its delivery folder if any, otherwise the file."""
    return regexp_replace("source_file", rf"(/{_DELIVERY}=[^/]*)/[^/]*\z", "$1")


def read_handoff(spark: SparkSession, folder: str, columns: Columns) -> DataFrame:
    """Read the given columns from unedited hand-off files, matched by header name. Empty strings are read as null.

    A missing column, or a value that does not match its declared type, raises an error.
    """
    options = {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "recursiveFileLookup": True,
    }
    header_df = spark.read.csv(folder, **options)
    require_columns(header_df, columns, folder)
    schema = {name: columns.get(name.lower(), "string") for name in header_df.columns}
    typed_df = spark.read.csv(
        folder, to_ddl(schema), enforceSchema=False, mode="FAILFAST", **options
    )
    return typed_df.select(*columns)


def read_csv(
    spark: SparkSession,
    path: str,
    dialect: Dialect,
    required: Sequence[str],
    all_columns: bool = False,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read a CSV file or folder tree of any size and width as (source_file, source_offset, *required), values as text.

    Files are split across tasks by byte range, even with multiline fields. A first pass determines how each range
    changes the quote state, and a prefix scan over those results lets each range locate its first record.
    Records match those of Python's `csv` module with empty lines skipped, and their offsets define their order.

    Columns are matched case-insensitively against each file's own header. A missing required column raises an error.
    With `all_columns`, the result includes every column of the first file.
    """
    starts = explode(sequence(lit(0), col("size_bytes") - 1, lit(range_bytes))).alias(
        "start"
    )
    end = least(col("start") + range_bytes, "size_bytes")
    files_df = list_files_recursive(spark, path, skip_hidden=True).filter(
        "size_bytes > 0"
    )
    ranges_df, size_metrics = materialize_with_metrics(
        files_df.select("*", starts).select("path", "start", end.alias("end")),
        ranges=count("*"),
        bytes=F.sum(col("end") - col("start")),
    )
    num_partitions = max(
        1,
        size_metrics["ranges"] // _RANGES_PER_TASK,
        (size_metrics["bytes"] or 0) // range_bytes,
    )

    scan_schema = "path string, start bigint, end bigint, from_outside boolean, from_inside boolean, header array<string>"
    scanned_df, header_metrics = materialize_with_metrics(
        expand_rows(
            ranges_df.repartition(num_partitions),
            partial(csv_ranges.scan_quotes, dialect),
            scan_schema,
        ),
        first=min_by("header", when(isnotnull("header"), col("path"))),
        lacking=array(
            *[count_if(~array_contains("header", name.lower())) for name in required]
        ),
    )
    if missing := [
        name
        for name, file_count in zip(required, header_metrics["lacking"])
        if file_count
    ]:
        raise MissingColumnsError(path, missing)

    names = [name.lower() for name in required]
    names = list(
        dict.fromkeys(
            [*(header_metrics["first"] or []), *names] if all_columns else names
        )
    )
    schema = to_ddl(
        {
            "path": "string",
            "offset": "bigint",
            **{f"field{index}": "string" for index in range(len(names))},
        }
    )
    splits_df = _with_quote_state(scanned_df).repartition(num_partitions)
    records_df = expand_rows(
        splits_df, partial(csv_ranges.records, dialect, names), schema
    )
    return records_df.toDF("source_file", "source_offset", *names)


def read_edited_handoff(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Read possibly hand-edited hand-off files with `read_csv`, converting missing-value markers to null."""
    return read_csv(spark, folder, HANDOFF_CSV, columns).withColumns(
        {name: missing_to_null(name) for name in columns}
    )


def read_regulator_csv(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = (),
    missing_tokens: Sequence[str] = (),
) -> DataFrame:
    """Read the regulator's extracted files as string columns with lowercase names.

    `source_file` and `row_ord` record each row's position, since file order is the tiebreaker between a fund's
    rows. Values in `missing_tokens` become null.
    """
    df = read_csv(spark, path, REGULATOR_CSV, required, all_columns=True)
    value_columns = [
        missing_to_null(column_named(name), missing_tokens).alias(name)
        for name in df.columns[2:]
    ]
    return df.select(
        "source_file", col("source_offset").alias("row_ord"), *value_columns
    )


def read_quote_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the exchange's extracted quote files as (source_file, raw_line). Large files are split across tasks."""
    # The text reader ignores its encoding option but preserves the raw bytes.
    raw_line = decode(col("value").cast("binary"), LATIN_1)
    return spark.read.text(path).select(
        col("_metadata.file_path").alias("source_file"), raw_line.alias("raw_line")
    )


def _with_quote_state(scanned_df: DataFrame) -> DataFrame:
    """Derive `starts_quoted` from the quote parity since the last range whose end state is independent of its start."""
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts_df = scanned_df.withColumn(
        "flips", count_if("from_outside").over(preceding_window)
    )
    flips_at_reset = F.max(
        when(col("from_outside") == col("from_inside"), col("flips"))
    ).over(preceding_window)
    is_quoted = (col("flips") - coalesce(flips_at_reset, lit(0))) % 2 == 1
    return counts_df.select("path", "start", "end", is_quoted.alias("starts_quoted"))
