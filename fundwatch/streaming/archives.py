"""Streaming ingestion of archive receipts from a landing directory. Each distinct archive is unpacked once."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, struct

from fundwatch.functions.numbers import sum_counts
from fundwatch.jobs.archives import RECORD_TABLES
from fundwatch.jobs.run import Run, concurrently
from fundwatch.operators.profiling import union_by_name
from fundwatch.schemas import TableSpec
from fundwatch.sources.archives import RECEIPT_COLUMNS, unpack, verdicts
from fundwatch.sources.scratch import checkpoint_df
from fundwatch.streaming.runner import StreamJob, append_once, is_batch_pending

# Deduplication key: archives with the same file name and content hash are the same document.
DOCUMENT_KEY = {"file_name": "string", "content_sha256": "string"}
DELIVERY_LEDGER = TableSpec(
    "archive_deliveries",
    {
        **DOCUMENT_KEY,
        **dict.fromkeys(["archive_id", "deliveries", "records"], "bigint"),
        **dict.fromkeys(["kind", "status"], "string"),
    },
    key=("archive_id",),
)
BROKEN_ARCHIVES = TableSpec(
    "broken_archives",
    {
        "archive_id": "bigint",
        **DOCUMENT_KEY,
        **dict.fromkeys(["path", "kind", "status", "missing_columns"], "string"),
    },
    key=("archive_id",),
)


def ingest_receipts(run: Run, receipts: DataFrame, batch_id: int) -> None:
    """Unpack the batch's documents that are not yet in the ledger, then record all of its deliveries.

    The ledger is written last, so a replayed batch identifies the same documents as new.
    """
    ledger = run.table(DELIVERY_LEDGER)
    if not is_batch_pending(ledger, batch_id):
        return
    documents_df = checkpoint_df(
        receipts.groupBy(*DOCUMENT_KEY)
        .agg(
            F.min(struct("archive_id", "path", "size_bytes")).alias("first"),
            count("*").alias("deliveries"),
        )
        .join(
            ledger.read().dropna(subset="status").select(*DOCUMENT_KEY, "status"),
            list(DOCUMENT_KEY),
            "left",
        )
        .select(
            *DOCUMENT_KEY, "first.*", "deliveries", isnull("status").alias("is_new")
        )
    )
    unpacked_df = unpack(documents_df.filter("is_new"))
    typed_outputs = [
        (spec, cast_records(unpacked_df))
        for spec, cast_records in RECORD_TABLES.values()
    ]
    status_df = documents_df.join(verdicts(unpacked_df), "archive_id", "left")
    outputs = [*typed_outputs, (BROKEN_ARCHIVES, status_df.filter("status != 'ok'"))]
    concurrently(
        run.spark,
        *[partial(append_once, run, spec, df, batch_id) for spec, df in outputs]
    )

    counts_df = (
        union_by_name(df.select("archive_id") for _, df in typed_outputs)
        .groupBy("archive_id")
        .count()
    )
    entries_df = status_df.join(
        counts_df.withColumnRenamed("count", "records"), "archive_id", "left"
    )
    append_once(run, DELIVERY_LEDGER, entries_df, batch_id)


def summarize_documents(ledger_df: DataFrame) -> DataFrame:
    """Return one row per document with its delivery count, validation status and record count."""
    return ledger_df.groupBy(*DOCUMENT_KEY).agg(
        F.min("archive_id").alias("first_archive_id"),
        F.sum("deliveries").alias("deliveries"),
        F.max("kind").alias("kind"),
        F.max("status").alias("status"),
        sum_counts("records").alias("records"),
    )


ARCHIVE_INGEST = StreamJob(
    "archive_ingest", RECEIPT_COLUMNS, ingest_receipts, incidental=("path",)
)
