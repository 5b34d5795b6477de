"""Load manually corrected CSV files to recover rejected deliveries."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    when,
)

from fundwatch.functions.numbers import sum_counts
from fundwatch.functions.parsing import (
    parse_count,
    parse_date,
    parse_money,
    parse_number,
)
from fundwatch.functions.text import blank_to_null, whole_cnpj
from fundwatch.jobs.loading import load_rows
from fundwatch.jobs.run import Run, concurrently, step
from fundwatch.operators.profiling import union_by_name
from fundwatch.operators.selection import first_per_key
from fundwatch.schemas import FUNDAMENTALS, MONEY, QUOTES, TableSpec
from fundwatch.sources.scratch import materialize
from fundwatch.sources.text_files import delivery_path, read_edited_handoff

_PARSERS = {
    "string": blank_to_null,
    "date": parse_date,
    "bigint": parse_count,
    "double": parse_number,
    MONEY: parse_money,
}
# Columns that must be non-null in every row of a file.
_REQUIRED_COLUMNS = {
    QUOTES.name: (*QUOTES.key, "file_id", "close"),
    FUNDAMENTALS.name: (*FUNDAMENTALS.key, "file_id"),
}


@step("corrected_file_load")
def load_corrected_files(
    run: Run, quote_folder: str | None, report_folder: str | None
) -> None:
    """Upsert corrected quote and report extracts, atomically per table.

    Unparseable values become null. A file with a duplicate key, an incomplete key or a missing close price is rejected
    entirely and recorded in the run's output; files in the same delivery folder are validated together. A corrected
    file takes its precedence from the `file_id` in its rows, so it overwrites rows from that delivery and older ones,
    but not newer ones. Missing columns fail the step before any table is modified.
    """
    sources = [
        (spec, folder)
        for spec, folder in [(QUOTES, quote_folder), (FUNDAMENTALS, report_folder)]
        if folder
    ]
    typed_dfs = concurrently(
        run.spark, *(partial(_read_typed, run, *source) for source in sources)
    )
    concurrently(
        run.spark,
        *(
            partial(_load, run, spec, rows)
            for (spec, _), rows in zip(sources, typed_dfs)
        ),
    )


def key_figures(run: Run) -> DataFrame:
    """Union quotes and fundamentals into a common schema with a per-share value, amount, count and source file id."""
    table_metrics = [
        (QUOTES, ["CAST(close AS double)", "turnover", "trades"]),
        (FUNDAMENTALS, ["nav_per_share", "net_assets", "holders"]),
    ]
    output_columns = [
        "table_name",
        "entity",
        "row_date",
        "unit_value",
        "amount",
        "quantity",
        "file_id",
    ]
    return union_by_name(
        run.rows(spec)
        .selectExpr(f"'{spec.name}'", *spec.key, *metrics, "file_id")
        .toDF(*output_columns)
        for spec, metrics in table_metrics
    )


def _read_typed(run: Run, spec: TableSpec, folder: str) -> DataFrame:
    parsers = {
        name: _PARSERS[dtype]
        for name, dtype in spec.columns.items()
        if name != "line_id"
    }
    if "class_cnpj" in parsers:
        parsers["class_cnpj"] = whole_cnpj
    typed_columns = {name: parse(name) for name, parse in parsers.items()} | {
        "line_id": lit(None).cast("bigint")
    }
    return materialize(
        read_edited_handoff(run.spark, folder, list(parsers)).withColumns(
            typed_columns | {"source_file": delivery_path()}
        )
    )


def _load(run: Run, spec: TableSpec, rows: DataFrame) -> None:
    rejected_df = run.keep(
        f"rejected_{spec.name}_files",
        _find_invalid_files(rows, spec.key, _REQUIRED_COLUMNS[spec.name]),
    )
    accepted_df = rows.join(rejected_df, "source_file", "left_anti")
    load_rows(
        run,
        spec,
        materialize(
            first_per_key(accepted_df, spec.key, [desc("file_id"), desc("source_file")])
        ),
    )
    run.report(rejected_df.agg(count("*").alias(f"rejected_{spec.name}_count")))


def _find_invalid_files(
    rows: DataFrame, key_columns: Sequence[str], required_columns: Sequence[str]
) -> DataFrame:
    """Return the files that fail the quality gate because of duplicate keys or nulls in required columns."""
    is_incomplete = array_contains(array(*map(isnull, required_columns)), True)
    key_counts_df = rows.groupBy("source_file", *key_columns).agg(
        count("*").alias("rows"), count_if(is_incomplete).alias("gaps")
    )
    file_counts_df = key_counts_df.groupBy("source_file").agg(
        F.sum("gaps").alias("incomplete_rows"),
        sum_counts(when(col("rows") > 1, col("rows"))).alias("repeated_rows"),
    )
    return file_counts_df.filter("incomplete_rows + repeated_rows > 0")
