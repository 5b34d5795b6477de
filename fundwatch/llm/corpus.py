"""Corpus column expressions, and helpers that join operator results back to their documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from fundwatch.sources.scratch import materialize

# Cap on 64-bit words in the `prefilter_by_hash` bitmap, as it is broadcast. False positives increase as it fills.
_BITMAP_WORDS = 1 << 21


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from an input directory."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def version(*version_cols: Column) -> Column:
    """Hash the text and any `version_cols`, so that rows with duplicate or null ids match their own annotations."""
    return xxhash64(text_or_empty(), *version_cols).alias("version")


def join_annotations(
    docs: DataFrame, annotations: DataFrame, *version_cols: Column
) -> DataFrame:
    """Left join each document, packed in the struct `row`, to its single annotation row on (doc_id, version)."""
    return (
        _key_documents(docs, *version_cols)
        .join(_key_annotations(annotations), "key", "left")
        .drop("key")
    )


def with_result_columns(joined: DataFrame, results: dict[str, Column]) -> DataFrame:
    """Unpack the document columns from `join_annotations` and add `results`, replacing columns of the same name."""
    pending = {name.lower(): column for name, column in results.items()}
    cols = [
        pending.pop(name.lower(), col("row")[name]).alias(name)
        for name in joined.schema["row"].dataType.names
    ]
    return joined.select(
        *cols, *(column.alias(name) for name, column in pending.items())
    )


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents flagged as `kept`, given (doc_id, version, kept) for every row.

    Rows are deduplicated on (doc_id, version). Only candidates for removal are shuffled.
    """
    counts = keep_flags.groupBy("doc_id", "version").agg(
        count("*").alias("rows"), bool_or("kept").alias("kept")
    )
    id_hash = xxhash64("key.doc_id")
    flagged_keys = materialize(
        _key_annotations(counts.filter("rows > 1 OR NOT kept")).withColumn(
            "hash", id_hash
        )
    )
    keyed_docs = _key_documents(docs).withColumn("hash", id_hash)
    candidates = (
        prefilter_by_hash(keyed_docs, flagged_keys)
        .join(flagged_keys, "key", "left")
        .filter("kept IS NOT FALSE")
    )
    dedup_window = Window.partitionBy("key").orderBy(
        xxhash64(col("row").cast("string"))
    )
    deduplicated = candidates.withColumn(
        "copy", row_number().over(dedup_window)
    ).filter("copy = 1")
    return (
        prefilter_by_hash(keyed_docs, flagged_keys, "left_anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def prefilter_by_hash(
    df: DataFrame, hashes: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose `hash` is in `hashes`, plus false positives, without a shuffle. "left_anti" returns the rest."""
    word = pmod(xxhash64("hash"), _BITMAP_WORDS)
    bit = expr("shiftleft(1L, pmod(hash(hash), 64))")
    bitmap = broadcast(
        hashes.groupBy(word.alias("word")).agg(bit_or(bit).alias("bits"))
    )
    return df.join(
        bitmap, (word == col("word")) & (col("bits").bitwiseAND(bit) != 0), how
    )


def _key_documents(docs: DataFrame, *version_cols: Column) -> DataFrame:
    return docs.select(_key(doc_id(), version(*version_cols)), struct("*").alias("row"))


def _key_annotations(annotations: DataFrame) -> DataFrame:
    return annotations.select(_key("doc_id", "version"), "*").drop("doc_id", "version")


def _key(*cols: Column | str) -> Column:
    """Build a null-safe struct join key. Using one type on both sides keeps the join output partitioned by it."""
    return struct(*cols).cast("struct<doc_id: long, version: long>").alias("key")
