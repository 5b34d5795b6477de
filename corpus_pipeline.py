"""Build packed training sequences from raw documents: `spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR`.

Each stage consumes the previous stage's output. Results are written as Parquet to the shared checkpoint directory and
read back, so losing an executor recomputes at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from fundwatch.llm import exact_dedup, packing, simhash, substring_dedup, toxicity
from fundwatch.llm.corpus import read_table
from fundwatch.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    PASSAGE_UNITS,
    toxicity_model,
)
from fundwatch.llm.token_cache import tokenizer_file
from fundwatch.session import build_session
from fundwatch.sources.scratch import materialize_and_cleanup


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled documents in `sf_dir`.

    Null or empty text has no toxicity features, so its probability depends only on the intercept.
    """
    return toxicity.drop_toxic(docs, toxicity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace, keeping the smallest id. Null is treated as empty."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Texts without words form a single cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen lines and passages, keeping every row. Update `n_chars` for modified texts."""
    return substring_dedup.deduplicate_substrings(
        docs, PASSAGE_UNITS, length_column="n_chars"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all document chunks with their ids and positions in 4,096-token sequences. Null is treated as empty."""
    chunks_df = packing.pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    checksum = crc32("payload").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "payload",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Pass the result to `packing.assemble_sequences` for padded sequences."""
    return _run_stages(spark, sf_dir, STAGES)


def _run_stages(spark: SparkSession, sf_dir: str, stages: list) -> DataFrame:
    """Materialize and return the last stage's output, then delete the previous output and other intermediate data."""
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream, (_, stage) = stages
    return materialize_and_cleanup(
        spark, lambda: stage(spark, _run_stages(spark, sf_dir, upstream), sf_dir)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "input_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the packed pieces")
    folders = parser.parse_args()
    run(build_session(), folders.input_dir).write.parquet(folders.output_dir)
