"""Readers for the input folder: raw source tables and the initial state for a first run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fundwatch.functions.numbers import finite
from fundwatch.operators.gates import require_columns
from fundwatch.schemas import SourceSpec, TableSpec
from fundwatch.sources.buckets import get_table_class
from fundwatch.sources.filesystem import FileSystem
from fundwatch.sources.lineage import with_lineage
from fundwatch.sources.tables import Table, create_empty_df


def conform_to_schema(
    df: DataFrame, spec: SourceSpec, keep_others: bool = False
) -> DataFrame:
    """Conform a DataFrame to its declared columns and types. NaN and infinite doubles become null."""
    require_columns(
        df, [name for name in spec.columns if name not in spec.optional], spec.name
    )
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    casts = {}
    for name, dtype in spec.columns.items():
        if name not in actual_types:
            casts[name] = lit(None).cast(dtype)
        elif dtype == "double":
            casts[name] = finite(col(name).cast(dtype))
        elif actual_types[name] != dtype:
            casts[name] = col(name).cast(dtype)
    typed_df = df.withColumns(casts) if casts else df
    return (
        typed_df
        if keep_others or typed_df.columns == list(spec.columns)
        else typed_df.selectExpr(*spec.columns)
    )


class Inputs:
    """The tables in an input folder. Each table is loaded and its columns validated on first access.

    A raw source is a Parquet file or folder named `<name>.parquet`. A table managed by the jobs is read
    from `stored_<name>.parquet`, unless the input folder is the output folder of earlier runs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, spec: SourceSpec | TableSpec) -> DataFrame:
        self.require(spec)
        return self._opened[spec.name]

    def require(self, *specs: SourceSpec | TableSpec) -> None:
        """Load the tables up front, so that a missing table or column fails the job before it writes anything."""
        for spec in specs:
            if spec.name not in self._opened:
                self._opened[spec.name] = (
                    self._stored(spec)
                    if isinstance(spec, TableSpec)
                    else self._landed(spec)
                )

    def supply(self, spec: SourceSpec, df: DataFrame) -> None:
        """Register `df` as a source table, overriding any copy in the folder."""
        self._opened[spec.name] = conform_to_schema(df, spec)

    def with_all_columns(self, spec: SourceSpec) -> DataFrame:
        """Read a source table, including any columns that its schema does not declare."""
        return conform_to_schema(
            self.spark.read.parquet(self.path(spec.name)), spec, keep_others=True
        )

    def has(self, name: str) -> bool:
        """Return whether the named source table exists."""
        return FileSystem(self.spark, self.folder).exists(self.path(name))

    def written(self, spec: TableSpec) -> Table | None:
        """Return the managed table if earlier runs wrote it to this folder, otherwise None."""
        table = get_table_class(spec)(self.spark, f"{self.folder}/{spec.name}", spec)
        return table if table.exists else None

    def path(self, name: str) -> str:
        """Return the path of the named source table."""
        return f"{self.folder}/{name}.parquet"

    def starting_state(self, spec: TableSpec) -> DataFrame:
        """Return the folder's copy of an inherited table if there is one, otherwise an empty DataFrame."""
        if spec.inherited and (self.has(f"stored_{spec.name}") or self.written(spec)):
            return self[spec]
        return create_empty_df(self.spark, spec.stored_columns)

    def _landed(self, spec: SourceSpec) -> DataFrame:
        return conform_to_schema(self.spark.read.parquet(self.path(spec.name)), spec)

    def _stored(self, spec: TableSpec) -> DataFrame:
        if table := self.written(spec):
            lineage = self.written(spec.lineage) if spec.origin else None
            return (
                with_lineage(table.read(), spec, lineage) if lineage else table.read()
            )
        return self._landed(
            SourceSpec(
                f"stored_{spec.name}",
                spec.stored_columns,
                optional=("file_id", "line_id"),
            )
        )
