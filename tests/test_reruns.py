"""Test the persisted output and idempotency of queries that write to tables."""

import pytest

from fundwatch.jobs.dashboard import fund_lookup
from fundwatch.jobs.run import Run
from fundwatch.queries import dashboard, indicators, valuation
from fundwatch.queries.indicators_sql import INDICATOR_BUILD, SCORED_QUOTES
from fundwatch.queries.quotes_sql import QUOTE_LOAD
from fundwatch.queries.terms_sql import substitute_tables
from fundwatch.schemas import INDICATORS, MARKET_SCORES, VALUATION
from tests.support.compare import assert_same_rows, query_duckdb, rows
from tests.support.plans import get_final_plan


@pytest.fixture
def run(spark, folders, tmp_path):
    return Run(spark, folders["odd"], tmp_path)


def call_query(query, run):
    return query(run.spark, run.inputs.folder, run.output)


def test_incremental_update_matches_full_recompute_and_is_idempotent(run):
    assert not call_query(indicators.incremental_indicators, run).isEmpty()
    assert call_query(indicators.incremental_indicators, run).isEmpty()
    recompute_sql = f"SELECT {', '.join(MARKET_SCORES.columns)} FROM ({substitute_tables(SCORED_QUOTES, stored_quotes=QUOTE_LOAD)})"
    assert_same_rows(
        rows(run.rows(MARKET_SCORES)), query_duckdb(run.inputs.folder, recompute_sql)
    )


def test_valuation_refresh_preserves_other_columns(run):
    call_query(valuation.valuation_refresh, run)
    other_columns_sql = (
        f"SELECT * EXCLUDE ({', '.join(VALUATION)}) FROM ({INDICATOR_BUILD})"
    )
    assert_same_rows(
        rows(run.rows(INDICATORS).drop(*VALUATION)),
        query_duckdb(run.inputs.folder, other_columns_sql),
    )


def test_fund_lookup_reads_history_in_date_order_from_one_bucket(run, configured):
    call_query(dashboard.fund_profile, run)
    configured({"spark.sql.shuffle.partitions": "3"})
    history_df = fund_lookup(run.spark, run.output, "FUNDA11")
    assert [row["recency"] for row in rows(history_df)] == list(range(70, 0, -1))
    assert "SelectedBucketsCount: 1 out of 8" in get_final_plan(
        history_df
    ) and "Exchange" not in get_final_plan(history_df)
    assert run.spark.catalog.listTables() == []
