"""Versioned Parquet tables with atomic updates, using the write-audit-publish pattern.

Spark cannot overwrite a Parquet folder that it is reading, and a failed overwrite loses the old rows. Each
change is therefore written to a new folder under `data/`, audited, and published by creating the next
manifest under `versions/`, which lists the table's current folders. Files are never modified or deleted,
so a DataFrame read earlier stays valid. A table supports one writer at a time.

Dated tables are partitioned by period. History is partitioned by year, which produces large files without a
shuffle. An updated year is split into monthly partitions, so that later updates rewrite less data.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from fundwatch.operators.merge import upsert
from fundwatch.schemas import Columns, TableSpec, to_ddl
from fundwatch.sources.filesystem import FileSystem

Audit = Callable[[DataFrame], None]
Progress = int | str | dict | Callable[[], dict] | None

# A period is an integer such as 202503 for a month, or 202500 for a whole year.
_PERIOD_COLUMN = "period"
# Only the latest years affected by an update are split into months, so a long backfill stays partitioned by year.
_YEARS_SPLIT = 2
# Every version is retained, so use stronger compression than Spark's default unless the session sets a codec.
_CODEC = "zstd"


class _TableVersion(NamedTuple):
    number: int
    folders: list[str]
    progress: Progress


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create a DataFrame with the given columns that the optimizer knows is empty."""
    typed_nulls = [
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    ]
    return spark.range(0).selectExpr(*typed_nulls).limit(0)


def to_month_period(column: str) -> Column:
    """Convert a date column to a yyyyMM integer period."""
    return F.year(column) * 100 + F.month(column)


class Table:
    """A versioned Parquet table. Until its first version is published, it contains the rows returned by `seed`.

    Each write takes two options. `audit` receives the table as it would be after the write, and can reject it by
    raising. `progress` is saved with the version, so that a writer can resume after a restart;
    if it is callable, it is evaluated after the rows are written.
    The `before_publishing` hook runs last, and can delay any change by blocking or reject it by raising.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec,
        seed: Callable[[], DataFrame] | None = None,
        before_publishing: Callable[[], None] | None = None,
    ):
        self.spark = spark
        self.location = location
        self.spec = spec
        self._seed = seed
        self._before_publishing = before_publishing
        self._files = FileSystem(spark, location)

    @property
    def exists(self) -> bool:
        """Whether any version has been published."""
        return self._files.exists(self._version_file(1))

    @property
    def progress(self) -> Progress:
        """The most recently saved progress mark."""
        return self._current().progress

    @property
    def marks(self) -> dict:
        """The named progress marks, for tables whose writers save progress as a dict."""
        return self.progress or {}

    @property
    def version(self) -> int:
        """The current version number, or 0 if no version has been published."""
        return self._current().number

    @property
    def periods(self) -> list[int]:
        """The yearly and monthly partitions of a dated table, oldest first."""
        return sorted(set(map(_parse_folder_period, self._current().folders)))

    def read(self) -> DataFrame:
        """Read all rows."""
        current = self._current()
        return (
            self._seed()
            if self._seed and not current.number
            else self._scan(current.folders)
        )

    def read_latest_period(self) -> DataFrame:
        """Read the latest yearly or monthly partition of a dated table, pruning older partitions."""
        return self._read_periods(self.periods[-1:])

    def read_months(self, months: Sequence[int]) -> DataFrame:
        """Read the given months of a dated table, pruning other partitions."""
        return self._read_periods(months).filter(
            to_month_period(self.spec.dated_by).isin(months)
        )

    def read_from(self, start_date: date) -> DataFrame:
        """Read the rows of a dated table on or after `start_date`, pruning older partitions."""
        later_periods = [
            period
            for period in self.periods
            if period >= start_date.year * 100 + start_date.month
        ]
        return self._read_periods([start_date.year * 100, *later_periods]).filter(
            col(self.spec.dated_by) >= start_date
        )

    def months_of(self, df: DataFrame) -> list[int]:
        """Collect the distinct months in `df`, based on the table's date column."""
        return [
            month
            for (month,) in df.select(to_month_period(self.spec.dated_by))
            .distinct()
            .collect()
        ]

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List the data folders that no retained version references, including those of any write in progress."""
        retained_versions = range(self.version, 0, -1)[: max(keep_versions, 1)]
        referenced = {
            folder
            for number in retained_versions
            for folder in self._numbered(number).folders
        }
        write_folders = [
            f"data/{name}" for name in self._files.names(f"{self.location}/data")
        ]
        folders = [
            folder
            for parent in write_folders
            for folder in self._period_folders(parent) or [parent]
        ]
        return [
            f"{self.location}/{folder}"
            for folder in folders
            if folder not in referenced
        ]

    def advance(self, progress: Progress) -> None:
        """Save a progress mark without modifying any data."""
        current = self._current()
        if progress != current.progress:
            self._publish(current, current.folders, None, progress)

    def create(self, by_month: Sequence[int] = ()) -> None:
        """Publish the seed data as the first version if the table does not exist."""
        if not self.exists:
            self.replace(self.read(), by_month=by_month)

    def replace(
        self,
        df: DataFrame,
        audit: Audit | None = None,
        progress: Progress = None,
        by_month: Sequence[int] = (),
    ) -> None:
        """Overwrite the table with `df`. The latest years covered by `by_month` are partitioned by month up front."""
        self._publish(self._current(), self._write(df, by_month), audit, progress)

    def append(
        self, df: DataFrame, audit: Audit | None = None, progress: Progress = None
    ) -> None:
        """Append `df` without rewriting existing rows."""
        current = self._current()
        new_df = df if current.number else self.read().unionByName(self._stored(df))
        self._publish(current, current.folders + self._write(new_df), audit, progress)

    def upsert(
        self,
        df: DataFrame,
        newest: Sequence[str] = (),
        audit: Audit | None = None,
        progress: Progress = None,
        months: Sequence[int] | None = None,
    ) -> None:
        """Upsert `df` by key, keeping the row that sorts highest on `newest`. Passing `months` saves a scan of `df`."""
        if self.spec.dated_by:
            months = self.months_of(df) if months is None else months
            self.merge(
                months,
                lambda existing_df: upsert(existing_df, df, self.spec.key, newest),
                audit,
                progress,
            )
        else:
            self.replace(
                upsert(self.read(), df, self.spec.key, newest), audit, progress
            )

    def merge(
        self,
        months: Sequence[int],
        merge_fn: Callable[[DataFrame], DataFrame],
        audit: Audit | None = None,
        progress: Progress = None,
    ) -> None:
        """Rewrite the given months of a dated table by applying `merge_fn` to their existing rows.

        Rows from other months are never passed to `merge_fn`. They are copied if they share a yearly partition or
        the seed data with the given months, and are otherwise left untouched.
        """
        current = self._current()
        if current.number and not months:
            self.advance(current.progress if progress is None else progress)
            return
        monthly = _filter_folders_by_period(months, current.folders)
        yearly = _filter_folders_by_period(_to_year_periods(months), current.folders)
        unsplit_df = self._scan(yearly) if current.number else self._stored(self.read())
        is_affected = to_month_period(self.spec.dated_by).isin(months)
        merged_df = merge_fn(self._scan(monthly).union(unsplit_df.filter(is_affected)))
        new_folders = self._write(
            self._stored(merged_df).union(unsplit_df.filter(~is_affected)), months
        )
        unchanged_folders = [
            folder for folder in current.folders if folder not in monthly + yearly
        ]
        self._publish(current, unchanged_folders + new_folders, audit, progress)

    def _version_file(self, number: int) -> str:
        return f"{self.location}/versions/{number:010}.json"

    def _current(self) -> _TableVersion:
        """Find the latest version by binary search, since streaming creates too many versions to list on every call."""

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._version_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
        return (
            self._numbered(latest)
            if latest
            else _TableVersion(number=0, folders=[], progress=None)
        )

    def _numbered(self, number: int) -> _TableVersion:
        return _TableVersion(
            **json.loads(self._files.read_text(self._version_file(number)))
        )

    def _read_periods(self, periods: Sequence[int]) -> DataFrame:
        return self._scan(
            _filter_folders_by_period(
                [*periods, *_to_year_periods(periods)], self._current().folders
            )
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.spec.stored_columns)
        reader = self.spark.read.schema(to_ddl(self.spec.stored_columns))
        return reader.parquet(*[f"{self.location}/{folder}" for folder in folders])

    def _stored(self, df: DataFrame) -> DataFrame:
        casts = [
            f"CAST(`{name}` AS {dtype})"
            for name, dtype in self.spec.stored_columns.items()
        ]
        return df.selectExpr(*casts)

    def _write(self, df: DataFrame, by_month: Sequence[int] = ()) -> list[str]:
        """Write `df` to a new folder and return the folders that contain its data files."""
        folder = f"data/{uuid4().hex}"
        path = f"{self.location}/{folder}"
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", _CODEC)
        if not self.spec.dated_by:
            self._stored(df).write.parquet(path, compression=codec)
            return [folder]
        year = F.year(self.spec.dated_by) * 100
        period = when(
            year.isin(_to_year_periods(by_month)[-_YEARS_SPLIT:]),
            to_month_period(self.spec.dated_by),
        ).otherwise(year)
        self._stored(df).withColumn(_PERIOD_COLUMN, period).write.partitionBy(
            _PERIOD_COLUMN
        ).parquet(path, compression=codec)
        return self._period_folders(folder)

    def _period_folders(self, folder: str) -> list[str]:
        names = self._files.names(f"{self.location}/{folder}")
        return [
            f"{folder}/{name}"
            for name in names
            if name.startswith(f"{_PERIOD_COLUMN}=")
        ]

    def _publish(
        self,
        previous: _TableVersion,
        folders: list[str],
        audit: Audit | None,
        progress: Progress,
    ) -> None:
        if audit:
            audit(self._scan(folders))
        if self._before_publishing:
            self._before_publishing()
        progress = progress() if callable(progress) else progress
        version = _TableVersion(
            previous.number + 1,
            folders,
            previous.progress if progress is None else progress,
        )
        self._files.create_text(
            self._version_file(version.number),
            json.dumps(version._asdict(), default=str),
        )


def unused_folders(
    spark: SparkSession, input_dir: str, keep_versions: int
) -> DataFrame:
    """List the data folders that no retained version references, for every table in an output folder.

    Nothing is deleted here: pass the result to your own retention job while no run is writing.
    """
    rows = []
    for name in FileSystem(spark, input_dir).names(input_dir):
        table = Table(spark, f"{input_dir}/{name}", TableSpec(name, columns={}, key=()))
        if table.exists:
            rows += [(name, folder) for folder in table.unused_folders(keep_versions)]
    return spark.createDataFrame(rows, "table_name string, folder string")


def _parse_folder_period(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _filter_folders_by_period(
    periods: Sequence[int], folders: Sequence[str]
) -> list[str]:
    return [folder for folder in folders if _parse_folder_period(folder) in periods]


def _to_year_periods(periods: Sequence[int]) -> list[int]:
    return sorted({period - period % 100 for period in periods})
