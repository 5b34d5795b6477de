"""Tables bucketed by a lookup key, so that a point lookup reads a single bucket."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame

from fundwatch.operators.profiling import union_by_name
from fundwatch.schemas import TableSpec, to_ddl
from fundwatch.sources.tables import Table


class BucketedTable(Table):
    """A table hash-bucketed on its `bucketed_by` column, with one sorted file per shuffle partition.

    Spark keeps bucketing metadata only in the catalog, so each directory is registered as an external table just
    while it is written or opened. The directory name ends in the bucket count, so any session can register it.
    """

    def _write(self, df: DataFrame, by_month: Sequence[int] = ()) -> list[str]:
        bucket_spec = (
            int(self.spark.conf.get("spark.sql.shuffle.partitions")),
            self.spec.bucketed_by,
        )
        data_dir = f"data/{uuid4().hex}_{bucket_spec[0]}"
        writer = (
            self._stored(df)
            .repartition(*bucket_spec)
            .write.bucketBy(*bucket_spec)
            .sortBy(*self.spec.key)
        )
        with self._catalog_name() as table_name:
            writer.saveAsTable(table_name, format="parquet", path=self._uri(data_dir))
        return [data_dir]

    def _scan(self, data_dirs: Sequence[str]) -> DataFrame:
        return (
            union_by_name(map(self._open, data_dirs))
            if data_dirs
            else super()._scan(data_dirs)
        )

    def _open(self, data_dir: str) -> DataFrame:
        location = self._uri(data_dir).replace("\\", "\\\\").replace("'", "\\'")
        with self._catalog_name() as table_name:
            self.spark.sql(f"""
                CREATE TABLE {table_name} ({to_ddl(self.spec.stored_columns)}) USING parquet
                CLUSTERED BY ({self.spec.bucketed_by}) INTO {data_dir.rpartition("_")[2]} BUCKETS LOCATION '{location}'
            """)
            return self.spark.table(table_name)

    def _uri(self, data_dir: str) -> str:
        return self._files.qualified(f"{self.location}/{data_dir}")

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        table_name = f"fundwatch_{uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def get_table_class(spec: TableSpec) -> type[Table]:
    """Return the table class that implements the spec's storage layout."""
    return BucketedTable if spec.bucketed_by else Table
