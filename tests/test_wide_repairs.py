"""Test that filtering lines by key and applying corrections across the history do not shuffle wide rows."""

import pytest
from fundwatch.jobs.listing import listed_tickers
from fundwatch.jobs.run import Run
from fundwatch.plans.quotes import listed_quotes
from fundwatch.schemas import QUOTE_LINES
from fundwatch.sources import scratch
from tests.support.builders import quote, response_row, write_inputs
from tests.support.compare import collect_tuples
from tests.support.plans import get_final_plan
from tests.support.runs import make_quote_line
from tests.test_ticker_state import report


def test_listed_quotes_does_not_shuffle_raw_lines(spark, configured, tmp_path):
    configured({"spark.sql.autoBroadcastJoinThreshold": "1"})
    lines = [make_quote_line(1, ticker, 1, 100) for ticker in "AB"]
    run = Run(
        spark,
        write_inputs(
            tmp_path, quote_lines=lines, listing_details=[response_row(ticker="A")]
        ),
    )
    listed_df = listed_quotes(run.inputs[QUOTE_LINES], listed_tickers(run))
    assert "hashpartitioning" not in get_final_plan(listed_df)
    assert collect_tuples(listed_df, "ticker") == [("A",)]


@pytest.mark.parametrize(
    ("threshold", "width", "is_broadcast"),
    [("1", 1, True), ("1", 500, False), ("-1", 1, False)],
)
def test_lookup_keys_are_broadcast_only_when_enabled_and_within_size_limit(
    spark, configured, monkeypatch, threshold, width, is_broadcast
):
    configured({"spark.sql.autoBroadcastJoinThreshold": threshold})
    monkeypatch.setattr(scratch, "_BROADCAST_BYTES", 1_000)
    source_df, keys_df = (
        spark.range(count).selectExpr(f"repeat(string(id), {width}) AS key")
        for count in (9, 3)
    )
    matched_df = source_df.join(
        scratch.materialize_lookup_keys(keys_df), "key", "left_semi"
    )
    assert ("BroadcastHashJoin" in get_final_plan(matched_df)) == is_broadcast
    assert matched_df.count() == 3
