"""Tests for the physical plan properties that the corpus operators rely on at scale."""

import re

import pytest
from pyspark.sql.functions import col

from fundwatch.llm import byte_bpe, exact_dedup, line_dedup, simhash, substring_dedup
from fundwatch.llm.groups import group_totals, add_salt
from fundwatch.llm.token_cache import tokenizer_file
from fundwatch.sources.scratch import materialize
from tests.llm.corpora import make_corpus_df, generate_text
from tests.support.plans import LARGE_DATA_CONF, get_final_plan, make_skewed_df


@pytest.fixture(scope="module")
def docs(spark):
    return materialize(
        make_corpus_df(
            spark, [(doc_id, generate_text(doc_id % 10, 60, 9)) for doc_id in range(80)]
        )
    )


def count_text_shuffles(df) -> int:
    """Execute the query and count the shuffle stages that include full document text."""
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return len(
        re.findall(
            r"\) ShuffleQueryStage\nOutput \[\d+\]: \[[^\n]*\b(?:row|text)#", plan
        )
    )


@pytest.mark.parametrize(
    "operator",
    [
        exact_dedup.drop_copies,
        substring_dedup.remove_repeats,
        lambda docs: line_dedup.apply_bitmaps(
            docs, line_dedup.build_keep_bitmaps(docs)
        ),
    ],
)
def test_dedup_shuffles_document_text_once(docs, configured, operator):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert count_text_shuffles(operator(docs)) == 1


def test_encoding_does_not_shuffle(docs):
    encoded_df = byte_bpe.encode(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    assert "Exchange" not in encoded_df._jdf.queryExecution().executedPlan().toString()


def test_hot_key_is_aggregated_across_salt_buckets(spark):
    salted_df = add_salt(make_skewed_df(spark), "id")
    hot_key_rows = group_totals(salted_df, ["key"], "id").filter("key = 0").collect()
    assert len(hot_key_rows) == 8 and {
        (row.first_id, row.group_size) for row in hot_key_rows
    } == {(0, salted_df.filter("key = 0").count())}


def test_hot_fingerprint_triggers_skew_join(spark, configured):
    skewed_df = make_skewed_df(spark).select(
        col("id").alias("doc_id"), col("key").cast("string").alias("text")
    )
    result_df = simhash.find_near_duplicates(skewed_df)
    configured(LARGE_DATA_CONF)
    assert "skew=true" in get_final_plan(result_df)
