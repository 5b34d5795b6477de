"""Read ZIP archives into DataFrames, extracting in parallel across archives and their members.

An archives DataFrame has `archive_id`, `file_name`, `landed_at` and either the bytes in `content` or a `path`
that tasks open directly. A landing directory used as a streaming source holds a Parquet receipt for each ZIP file,
because Spark's file listing skips empty files, which must be reported as corrupt deliveries.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    format_string,
    get,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract,
    sha2,
    shiftleft,
    split,
    struct,
    substring_index,
    unix_seconds,
    when,
    xxhash64,
)

from fundwatch.schemas import (
    CLASS_FILE,
    CLASS_SNAPSHOTS,
    FUND_FILE,
    FUND_SNAPSHOTS,
    MONTHLY_REPORTS,
    REPORT_FILE,
    to_ddl,
)
from fundwatch.sources import unzip
from fundwatch.sources.filesystem import FileSystem
from fundwatch.sources.folder_tree import list_files_recursive
from fundwatch.sources.scratch import materialize, materialize_with_metrics
from fundwatch.sources.task_files import expand_rows

RECEIPT_COLUMNS = {
    "archive_id": "bigint",
    "file_name": "string",
    "landed_at": "timestamp",
    "size_bytes": "bigint",
    "content_sha256": "string",
    "path": "string",
}
# String columns extracted from each CSV part of an archive. The "quotes" part holds blocks of raw lines instead.
PART_COLUMNS = {
    "classes": list(CLASS_FILE),
    "funds": list(FUND_FILE),
    "reports": list(REPORT_FILE),
}
_OPTIONAL_COLUMNS = {
    "classes": CLASS_SNAPSHOTS.optional,
    "funds": FUND_SNAPSHOTS.optional,
    "reports": MONTHLY_REPORTS.optional,
}

# File name patterns of the archives published by the exchange and the regulator.
_QUOTE_ARCHIVE_PATTERN = r"\ACOTAHIST_A[0-9]{4}\.ZIP\z"
_REGISTRY_ARCHIVE_PATTERN = r"\Aregistro_fundo_classe\.zip\z"
_REPORT_ARCHIVE_PATTERN = r"\Ainf_mensal_fii_([0-9]{4})\.zip\z"

# Compressed bytes per task: the minimum that justifies the task overhead, and the target size.
_MIN_TASK_BYTES = 256 << 10
_TARGET_TASK_BYTES = 16 << 20


def land_archives(archives: DataFrame, landing_dir: str) -> None:
    """Write each archive's `content` to a landing directory as a ZIP file, along with its receipt."""
    archives_with_metadata = archives.select(
        "archive_id",
        "file_name",
        "landed_at",
        length("content").cast("bigint").alias("size_bytes"),
        sha2("content", 256).alias("content_sha256"),
        "content",
    )
    files_uri = FileSystem(archives.sparkSession, landing_dir).qualified(
        f"{landing_dir}/files"
    )
    receipts = archives_with_metadata.mapInArrow(
        partial(unzip.save, files_uri), to_ddl(RECEIPT_COLUMNS)
    )
    receipts.write.mode("append").parquet(receipts_folder(landing_dir))


def receipts_folder(landing_dir: str) -> str:
    """Return the receipts path for a landing directory."""
    return f"{landing_dir}/receipts"


def read_landing_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the archives in a landing directory.

    Without receipts, fall back to a recursive search for ZIP files, whose IDs then increase with modification
    time (to the second). Files are listed and opened on the executors, so there is no limit on their number or size.
    """
    if FileSystem(spark, landing_dir).exists(receipts_folder(landing_dir)):
        return spark.read.schema(to_ddl(RECEIPT_COLUMNS)).parquet(
            receipts_folder(landing_dir)
        )
    zip_files = list_files_recursive(spark, landing_dir).filter(
        lower("path").endswith(".zip")
    )
    archive_id = shiftleft(unix_seconds("modified_at"), 31) + pmod(
        xxhash64("path"), 1 << 31
    )
    return zip_files.select(
        archive_id.alias("archive_id"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modified_at").alias("landed_at"),
        "size_bytes",
        "path",
    )


def archive_kind() -> Column:
    """Classify an archive by matching its full `file_name` against the known patterns."""
    name = col("file_name")
    return (
        when(name.rlike(_QUOTE_ARCHIVE_PATTERN), "quotes")
        .when(name.rlike(_REGISTRY_ARCHIVE_PATTERN), "registry")
        .when(name.rlike(_REPORT_ARCHIVE_PATTERN), "reports")
        .otherwise("unknown")
    )


def list_members(archives: DataFrame) -> DataFrame:
    """List the members of each archive. An unreadable archive yields a single row with `readable` set to false."""
    schema = """archive_id bigint, member_index int, file_name string, member_name string,
        size_bytes bigint, readable boolean"""
    return _expand_archives(archives, ["file_name"], unzip.directory, schema)


def inspect(archives: DataFrame) -> DataFrame:
    """Validate the archives without extracting records. See `verdicts` for the result."""
    return verdicts(
        _read_members(
            archives, F.slice(_members_to_extract(), 1, 1), with_records=False
        )
    )


def unpack(archives: DataFrame) -> DataFrame:
    """Validate each archive and extract its members. Split the result with `verdicts` and `select_records`.

    Only the expected members are decompressed, each once and by a single task. A member's records are staged so they
    can be parsed in parallel, and are dropped if its checksum fails or the archive's first member is invalid.
    """
    status = when(col("part") == unzip.VERDICT, get("fields", 1))
    is_failure = when(col("place") == 0, status != "ok").otherwise(
        status == "unreadable"
    )
    unpacked, metrics = materialize_with_metrics(
        _read_members(archives, _members_to_extract(), with_records=True),
        spoilt=count_if(is_failure),
    )
    if not metrics["spoilt"]:
        return unpacked
    failed_members = materialize(
        unpacked.filter(is_failure).selectExpr(
            "archive_id AS spoilt_id", "place AS spoilt_place"
        )
    )
    failed_index = col("spoilt_place")
    should_drop = when(
        col("place") == failed_index, col("part") != unzip.VERDICT
    ).otherwise(failed_index == 0)
    return unpacked.join(
        failed_members,
        (col("archive_id") == col("spoilt_id")) & should_drop,
        "left_anti",
    )


def verdicts(unpacked: DataFrame, all_members: bool = False) -> DataFrame:
    """Return each archive's validation result: whether it has the expected member, with all required columns.

    With `all_members`, a valid registry archive has a second row for its fund file.
    """
    is_selected = lit(all_members) | (col("place") == 0)
    return unpacked.filter((col("part") == unzip.VERDICT) & is_selected).selectExpr(
        "archive_id",
        "fields[0] AS kind",
        "fields[1] AS status",
        "get(fields, 2) AS member_name",
        "nullif(array_join(slice(fields, 4, size(fields)), ', '), '') AS missing_columns",
    )


def select_records(unpacked: DataFrame, part: str) -> DataFrame:
    """Return one part's records as string columns, with `record_number` giving their order in the member."""
    part_rows = unpacked.filter(col("part") == part)
    if part == "quotes":
        lines = part_rows.select("*", posexplode(split(col("fields")[0], "\n")))
        return lines.selectExpr(
            "archive_id", "record_number + pos AS record_number", "col AS raw_line"
        )
    columns = [
        f"fields[{index}] AS {name}" for index, name in enumerate(PART_COLUMNS[part])
    ]
    return part_rows.selectExpr("archive_id", "record_number", *columns)


def _members_to_extract() -> Column:
    """Build the array of member specs for each archive. The first member determines whether the archive is valid."""
    year = regexp_extract("file_name", _REPORT_ARCHIVE_PATTERN, 1)
    classes = _csv_member_spec("classes", lit("registro_classe.csv"))
    funds = _csv_member_spec("funds", lit("registro_fundo.csv"))
    reports = _csv_member_spec(
        "reports", format_string("inf_mensal_fii_complemento_%s.csv", year)
    )
    kind = archive_kind()
    return (
        when(kind == "quotes", array(_member_spec("quotes", lit(None), suffix=".TXT")))
        .when(kind == "registry", array(classes, funds))
        .when(kind == "reports", array(reports))
        .otherwise(array(_member_spec("unknown", lit(None))))
    )


def _csv_member_spec(part: str, name: Column) -> Column:
    required = [
        column for column in PART_COLUMNS[part] if column not in _OPTIONAL_COLUMNS[part]
    ]
    return _member_spec(part, name, columns=PART_COLUMNS[part], required=required)


def _member_spec(
    part: str,
    name: Column,
    suffix: str | None = None,
    columns: Sequence[str] = (),
    required: Sequence[str] = (),
) -> Column:
    return struct(
        lit(part).alias("part"),
        name.cast("string").alias("name"),
        lit(suffix).cast("string").alias("suffix"),
        lit(list(columns)).cast("array<string>").alias("columns"),
        lit(list(required)).cast("array<string>").alias("required"),
    )


def _read_members(
    archives: DataFrame, member_specs: Column, with_records: bool
) -> DataFrame:
    members = archives.withColumn("kind", archive_kind()).select(
        "*", posexplode(member_specs).alias("place", "member")
    )
    schema = "archive_id bigint, place int, part string, record_number bigint, fields array<string>"
    return _expand_archives(
        members,
        ["place", "kind", "member"],
        partial(unzip.contents, with_records=with_records),
        schema,
    )


def _expand_archives(
    archives: DataFrame, extra_columns: list[str], expand_fn: Callable, schema: str
) -> DataFrame:
    if "content" in archives.columns:
        return expand_rows(
            archives.select("archive_id", "content", *extra_columns), expand_fn, schema
        )
    # Receipts are tiny, so Spark would put them all in one partition; repartition based on total archive size.
    compressed_bytes = archives.agg(F.sum("size_bytes")).first()[0] or 0
    cores = archives.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1,
        min(cores, compressed_bytes // _MIN_TASK_BYTES),
        compressed_bytes // _TARGET_TASK_BYTES,
    )
    repartitioned = archives.select("archive_id", "path", *extra_columns).repartition(
        num_partitions, "archive_id", *extra_columns
    )
    return expand_rows(repartitioned, expand_fn, schema)
