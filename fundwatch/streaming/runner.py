"""Run a micro-batch handler over a streaming file source with exactly-once semantics.

On recovery from a checkpoint, Spark replays at most the interrupted batch, with the same batch id. Each table
commits the last batch id together with the version that batch produced, so handlers can skip tables that have
already committed it. There is no watermark, so late data is never dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from fundwatch.functions.digests import content_digest, row_hash
from fundwatch.jobs.run import Run
from fundwatch.operators.joins import join_lookup
from fundwatch.schemas import Columns, TableSpec, to_ddl
from fundwatch.sources.filesystem import FileSystem
from fundwatch.sources.scratch import SPLITTABLE, scratch_scope, materialize
from fundwatch.sources.tables import Table

BACKFILL_BATCHES = 3
# By default Spark ignores a new file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"
# Column holding the row or group hash, which a backfill writes alongside the schema columns.
_ROW_HASH = "row_hash"


@dataclass(frozen=True)
class StreamJob:
    """A streaming job, defined by its name, input schema and micro-batch handler.

    If a `stateful` operator is set, Spark manages its state and each batch contains its output for the updated keys.
    The `incidental` columns are ignored when a backfill deduplicates against previously delivered rows.
    """

    name: str
    columns: Columns
    handle: Callable[[Run, DataFrame, int], None]
    stateful: Callable[[Run, DataFrame], DataFrame] | None = None
    incidental: tuple[str, ...] = ()

    def start(
        self,
        run: Run,
        inbox: str,
        trigger_interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start a query that processes the Parquet files added to `inbox` since the last run, then stops.

        If `trigger_interval` is set (e.g. "1 minute"), the query keeps running instead. Files that must be
        processed in the same batch should be moved into the inbox as a single directory.
        """
        reader = run.spark.readStream.schema(to_ddl(self.columns)).options(
            recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        stream_df = reader.parquet(inbox)
        if self.stateful:
            stream_df = self.stateful(run, stream_df)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.handle(run, batch_df, batch_id)

        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{run.output}/checkpoints/{self.name}")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .start()
        )

    def backfill(
        self, run: Run, source_df: DataFrame, order: str, whole_groups: bool = False
    ) -> None:
        """Write undelivered rows to the inbox in batches by ascending `order`, running the stream after each.

        Rows are deduplicated against the job's inbox, so the result is unaffected by the source's file layout, by
        appended or overlapping source data, or by where an earlier call stopped. With `whole_groups`, all rows
        sharing an `order` value are redelivered whenever any of them is inserted, updated or deleted.
        """
        fs = FileSystem(run.spark, run.output)
        inbox = f"{run.output}/inboxes/{self.name}"
        fs.make_folder(inbox)
        dedup_columns = [name for name in self.columns if name not in self.incidental]
        if whole_groups:
            digests_df = source_df.groupBy(order).agg(
                row_hash(content_digest(*dedup_columns)).alias(_ROW_HASH)
            )
            rows = join_lookup(source_df.select(*self.columns), digests_df, [order])
        else:
            rows = source_df.select(
                *self.columns, row_hash(*dedup_columns).alias(_ROW_HASH)
            )
        if fs.names(inbox):
            join_keys = [dedup_columns[0], _ROW_HASH]
            delivered_df = run.spark.read.schema(rows.select(join_keys).schema).parquet(
                inbox, recursiveFileLookup=True
            )
            rows = rows.join(
                materialize(
                    rows.join(delivered_df, join_keys, "left_anti")
                    .select(join_keys)
                    .distinct()
                ),
                join_keys,
                "left_semi",
            )

        backfill_id = uuid4().hex
        staging_dir = f"{run.output}/drafts/{self.name}-{backfill_id}"
        batched_df = rows.withColumn("delivery", assign_delivery_number(rows, order))
        batched_df.write.partitionBy("delivery").options(**SPLITTABLE).parquet(
            staging_dir
        )
        partition_dirs = [
            name for name in fs.names(staging_dir) if name.startswith("delivery=")
        ]
        for index, partition_dir in enumerate(partition_dirs):
            fs.move(f"{staging_dir}/{partition_dir}", f"{inbox}/{backfill_id}-{index}")
            self.start(run, inbox).awaitTermination()
        if not partition_dirs:
            self.start(run, inbox).awaitTermination()


def assign_delivery_number(
    df: DataFrame, order: str, num_batches: int = BACKFILL_BATCHES
) -> Column:
    """Return each row's zero-based batch number by approximate quantile of `order`. Equal values share a batch."""
    quantiles = [index / num_batches for index in range(1, num_batches)]
    bounds = df.agg(percentile_approx(order, quantiles, 100)).first()[0] or []
    return sum(((col(order) > bound).cast("int") for bound in bounds), lit(0))


def is_batch_pending(table: Table, batch_id: int) -> bool:
    """Return True if this batch has not yet been committed to the table."""
    last_batch_id = table.progress
    return last_batch_id is None or last_batch_id < batch_id


def append_once(run: Run, spec: TableSpec, rows: DataFrame, batch_id: int) -> None:
    """Append a batch's rows to a table, skipping the write if the batch is already committed."""
    table = run.table(spec)
    if is_batch_pending(table, batch_id):
        table.append(run.stamped(rows, spec), progress=batch_id)
