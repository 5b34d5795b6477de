"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql.functions import col, lit, overlay

from fundwatch.operators.joins import join_lookup
from fundwatch.operators.merge import upsert
from fundwatch.plans import indicators, quotes, research
from fundwatch.schemas import FUNDAMENTALS, QUOTES, REGISTRY
from fundwatch.sources.inputs import Inputs
from fundwatch.sources.scratch import materialize
from tests.support.builders import day, quote_record
from tests.support.plans import LARGE_DATA_CONF, get_final_plan, make_skewed_df


@pytest.fixture
def inputs(spark, folders):
    return Inputs(spark, folders["sample"])


def test_indicators_shuffle_and_sort_quotes_once(inputs):
    plan = get_final_plan(
        indicators.build(inputs[QUOTES], inputs[REGISTRY], inputs[FUNDAMENTALS])
    )
    plan_above_union = plan[: plan.index("Union")]
    assert plan_above_union.count("Exchange") == plan_above_union.count("Sort [") == 1
    assert not re.search("Python|NestedLoop|Cartesian", plan)


def test_parameter_sweep_uses_single_sort(inputs):
    assert get_final_plan(research.sweep_settings(inputs[QUOTES])).count("Sort [") == 1


def test_scoring_prunes_unused_columns(inputs):
    plan = get_final_plan(
        indicators.with_scores(inputs[QUOTES]).select("attention_score")
    )
    scanned_columns = re.search(r"FileScan parquet \[(.*?)\]", plan)[1]
    assert set(re.findall(r"(\w+)#", scanned_columns)) == {
        "ticker",
        "trade_date",
        "close",
        "turnover",
        "trades",
    }


def test_score_session_shuffles_only_latest_rows_per_ticker(inputs):
    plan = get_final_plan(indicators.score_session(inputs[QUOTES], day(10)))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*22, Partial", plan)


def test_upsert_drops_superseded_rows_before_shuffle(spark):
    plan = get_final_plan(
        upsert(make_skewed_df(spark), make_skewed_df(spark), ["key"], newest=["id"])
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_lookup_uses_skew_join_for_hot_key(spark, configured, how):
    configured(LARGE_DATA_CONF)
    assert "skew=true" in get_final_plan(
        join_lookup(
            make_skewed_df(spark),
            make_skewed_df(spark).groupBy("key").count(),
            ["key"],
            how,
        )
    )


@pytest.mark.parametrize("job", [quotes.listed_quotes, quotes.file_gate])
def test_quote_jobs_use_skew_join_for_hot_ticker(spark, configured, job):
    configured(LARGE_DATA_CONF)
    raw_line = overlay(lit(quote_record("")), col("key").cast("string"), 13)
    lines_df = materialize(
        make_skewed_df(spark).select(
            col("id").alias("file_id"), raw_line.alias("raw_line")
        )
    )
    tickers_df = materialize(
        spark.range(4_000).select(col("id").cast("string").alias("ticker"))
    )
    assert "skew=true" in get_final_plan(job(lines_df, tickers_df))
