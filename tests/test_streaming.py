"""Test that streaming results are unaffected by batch boundaries and mid-batch crashes."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from fundwatch.jobs.run import Run
from fundwatch.queries import streams, streams_sql
from fundwatch.schemas import (
    ARCHIVE_QUOTES,
    CLASS_SNAPSHOTS,
    LANDED_ARCHIVES,
    MONTHLY_REPORTS,
    QUOTE_LINES,
    QUOTES,
    REGISTRY,
    REGISTRY_CHANGES,
)
from fundwatch.sources.archives import land_archives, receipts_folder
from fundwatch.streaming import alerts, archives, quotes, regulator
from fundwatch.streaming.runner import assign_delivery_number
from tests.support.builders import (
    make_arrow_table,
    class_row,
    day,
    make_input_df,
    line_row,
    quote,
    stored_class,
    write_inputs,
)
from tests.support.compare import assert_same_rows, query_duckdb, rows, collect_tuples
from tests.support.faults import crash_before_publishing


@pytest.fixture
def run(spark, folders, tmp_path):
    return Run(spark, folders["odd"], tmp_path)


def split_into_deliveries(df, order_col, num_deliveries):
    delivery_number = assign_delivery_number(df, order_col, num_deliveries)
    return [df.filter(delivery_number == index) for index in range(num_deliveries)]


def run_stream_job(job, run, inbox, crash_at=None):
    """Run the job with a fresh `Run` to simulate an application restart.

    If `crash_at` is set, first make an attempt that crashes before publishing that table.
    """
    restarted_run = Run(run.spark, run.inputs.folder, run.output)
    if crash_at:
        with crash_before_publishing(crash_at), pytest.raises(
            StreamingQueryException, match="crashed"
        ):
            job.start(run, inbox).awaitTermination()
    job.start(restarted_run, inbox).awaitTermination()


def deliver_and_run(job, run, deliveries, crash_at):
    """Write and process each delivery in turn, injecting a crash in the last one if `crash_at` is set."""
    inbox = f"{run.output}/inbox"
    for number, delivery_df in enumerate(deliveries, 1):
        delivery_df.write.parquet(f"{inbox}/delivery{number}")
        run_stream_job(job, run, inbox, crash_at if number == len(deliveries) else None)


def read_alert_state(run, **options):
    return run.spark.read.load(
        f"{run.output}/checkpoints/{alerts.ATTENTION_ALERTS.name}",
        "statestore",
        **options,
    )


def assert_table_matches_sql(run, spec, sql):
    expected = query_duckdb(run.inputs.folder, sql)
    assert_same_rows(rows(run.rows(spec).select(*expected[0])), expected)


def test_quote_upsert_does_not_overwrite_newer_rows_with_late_data(run):
    newest_first = split_into_deliveries(run.inputs[QUOTE_LINES], "file_id", 2)[::-1]
    deliver_and_run(quotes.QUOTE_UPSERT, run, newest_first, crash_at=QUOTES)
    assert_table_matches_sql(run, QUOTES, streams_sql.STREAM_QUOTE_UPSERT)
    assert collect_tuples(run.rows(quotes.UNDATED_QUOTES), "file_id") == [(7,)]


def test_feed_monitor_uses_utc_and_is_idempotent_on_batch_replay(run, configured):
    configured({"spark.sql.session.timeZone": "Asia/Kolkata"})
    deliveries = split_into_deliveries(run.inputs[QUOTE_LINES], "line_id", 2)
    deliver_and_run(quotes.FEED_MONITOR, run, deliveries, crash_at=quotes.FEED_HOURS)
    # Delete the checkpoint commit file so Spark replays the last batch, which is already in the table.
    for commit_file in Path(
        run.output, "checkpoints", quotes.FEED_MONITOR.name, "commits"
    ).glob("*1*"):
        commit_file.unlink()
    run_stream_job(quotes.FEED_MONITOR, run, f"{run.output}/inbox")
    assert_table_matches_sql(run, quotes.FEED_HOURS, streams_sql.STREAM_FEED_MONITOR)


def test_files_with_old_modification_times_are_processed(run):
    inbox = Path(run.output, "inbox")
    for number, delivery_df in enumerate(
        split_into_deliveries(run.inputs[QUOTE_LINES], "line_id", 2)
    ):
        delivery_df.write.parquet(str(inbox / str(number)))
        for path in inbox.glob("1/*"):
            os.utime(path, (1e9, 1e9))
        run_stream_job(quotes.FEED_MONITOR, run, str(inbox))
    assert_table_matches_sql(run, quotes.FEED_HOURS, streams_sql.STREAM_FEED_MONITOR)


def test_backfill_processes_rows_exactly_once_after_crash_and_rerun(run):
    with crash_before_publishing(quotes.FEED_HOURS), pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        streams.stream_feed_monitor(run.spark, run.inputs.folder, run.output)
    for _ in range(2):
        streams.stream_feed_monitor(run.spark, run.inputs.folder, run.output)
        assert_table_matches_sql(
            run, quotes.FEED_HOURS, streams_sql.STREAM_FEED_MONITOR
        )


@pytest.mark.parametrize("partition_by", [[], ["file_id"]])
def test_backfill_is_independent_of_input_file_layout(run, tmp_path, partition_by):
    folder = tmp_path / "landed"
    run.inputs[QUOTE_LINES].repartition(2).write.parquet(
        f"{folder}/quote_lines.parquet", partitionBy=partition_by
    )
    for input_folder in (str(folder), run.inputs.folder):
        streams.stream_feed_monitor(run.spark, input_folder, run.output)
        assert_table_matches_sql(
            run, quotes.FEED_HOURS, streams_sql.STREAM_FEED_MONITOR
        )


def test_rows_are_counted_once_when_files_are_extended_or_added(spark, tmp_path):
    lines = make_arrow_table("quote_lines", [line_row(1, "00HEADER")] * 20)
    table_path = tmp_path / "quote_lines.parquet"
    table_path.mkdir()
    for name, content, expected in [
        ("a", lines[:10], 10),
        ("a", lines[:15], 15),
        ("b", lines[15:], 20),
    ]:
        pq.write_table(content, table_path / f"{name}.parquet")
        hourly_df = streams.stream_feed_monitor(spark, str(tmp_path), tmp_path / "out")
        assert collect_tuples(hourly_df, "line_count") == [(expected,)]


def test_overlapping_deliveries_deduplicate_alerts_and_quarantine_late_quotes(
    spark, run
):
    history = [
        quote("A", day_number, close)
        for day_number, close in enumerate([100, 101, 100, 102, 90, 20], 1)
    ]
    deliveries = [history[:5], [*history, history[-1], quote("A", 2, 55)]]
    deliver_and_run(
        alerts.ATTENTION_ALERTS,
        run,
        [make_input_df(spark, "stored_quotes", delivery) for delivery in deliveries],
        crash_at=None,
    )
    assert collect_tuples(run.rows(alerts.LIVE_ALERTS), "trade_date") == [
        (day(5),),
        (day(6),),
    ]
    assert collect_tuples(run.rows(alerts.LATE_QUOTES), "trade_date", "close") == [
        (day(2), 55)
    ]


def test_corrected_snapshot_is_redelivered_in_full(spark, tmp_path):
    stored_classes = [stored_class(class_id, status="Old") for class_id in (1, 2)]
    for class_ids, expected in [([1, 1], []), ([1, 2], [(1,), (2,)]), ([1], [(1,)])]:
        snapshot = [class_row(9, class_id) for class_id in class_ids]
        folder = write_inputs(
            tmp_path / "in", stored_registry=stored_classes, class_snapshots=snapshot
        )
        assert (
            collect_tuples(
                streams.stream_registry_changes(spark, folder, tmp_path / "out"),
                "class_id",
            )
            == expected
        )


def test_backfills_accumulate_across_input_folders(run, tmp_path):
    for number, delivery_df in enumerate(
        split_into_deliveries(run.inputs[QUOTE_LINES], "line_id", 2)
    ):
        delivery_df.repartition(2 - number).write.parquet(
            f"{tmp_path}/day{number}/quote_lines.parquet"
        )
        streams.stream_feed_monitor(run.spark, f"{tmp_path}/day{number}", run.output)
    assert_table_matches_sql(run, quotes.FEED_HOURS, streams_sql.STREAM_FEED_MONITOR)


def test_alerts_are_emitted_exactly_once_with_bounded_state(run):
    deliveries = split_into_deliveries(run.inputs[QUOTES], "trade_date", 5)
    deliver_and_run(
        alerts.ATTENTION_ALERTS, run, deliveries, crash_at=alerts.LATE_QUOTES
    )
    assert_table_matches_sql(
        run, alerts.LIVE_ALERTS, streams_sql.STREAM_ATTENTION_ALERTS
    )
    assert collect_tuples(
        read_alert_state(run).agg(F.max(size("value.groupState.days")))
    ) == [(21,)]


def test_batch_updates_state_only_for_tickers_with_new_quotes(spark, run):
    deliveries = [
        [quote(ticker, 1, 100) for ticker in "ABC"],
        [quote("B", 2, 101), quote("C", 1, 100)],
    ]
    deliver_and_run(
        alerts.ATTENTION_ALERTS,
        run,
        [make_input_df(spark, "stored_quotes", delivery) for delivery in deliveries],
        crash_at=None,
    )
    assert collect_tuples(
        read_alert_state(run, readChangeFeed=True, changeStartBatchId=1), "key.ticker"
    ) == [("B",)]


def test_out_of_order_report_submissions_are_counted_once(run):
    newest_first = split_into_deliveries(run.inputs[MONTHLY_REPORTS], "file_id", 2)[
        ::-1
    ]
    deliver_and_run(
        regulator.REPORT_VERSIONING,
        run,
        newest_first,
        crash_at=regulator.INVALID_REPORTS,
    )
    assert_table_matches_sql(
        run, regulator.REPORT_VERSIONS, streams_sql.STREAM_REPORT_VERSIONS
    )
    assert collect_tuples(run.rows(regulator.INVALID_REPORTS), "file_id") == [
        (4,),
        (4,),
        (6,),
    ]


def test_registry_changes_are_logged_once(run):
    deliveries = split_into_deliveries(run.inputs[CLASS_SNAPSHOTS], "snapshot_date", 2)
    deliver_and_run(regulator.REGISTRY_FEED, run, deliveries, crash_at=REGISTRY)
    assert_table_matches_sql(run, REGISTRY_CHANGES, streams_sql.STREAM_REGISTRY_CHANGES)


def test_duplicate_archive_is_extracted_once_regardless_of_arrival_order(spark, run):
    landing_folder = f"{run.output}/landing"
    for delivery_df in split_into_deliveries(
        run.inputs[LANDED_ARCHIVES], "archive_id", 2
    )[::-1]:
        land_archives(delivery_df, landing_folder)
        run_stream_job(
            archives.ARCHIVE_INGEST,
            run,
            receipts_folder(landing_folder),
            crash_at=archives.DELIVERY_LEDGER,
        )
    documents_df = archives.summarize_documents(run.rows(archives.DELIVERY_LEDGER))
    assert collect_tuples(documents_df) == collect_tuples(
        streams.stream_archive_ingest(spark, run.inputs.folder)
    )
    assert [(run.rows(ARCHIVE_QUOTES).count(),)] == collect_tuples(
        documents_df.filter("kind = 'quotes'").agg(F.sum("records"))
    )
