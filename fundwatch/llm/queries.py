"""Queries that run each corpus operator with production settings on a full table in an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    raise_error,
    sha2,
    size,
    struct,
    when,
)

from fundwatch.llm import (
    byte_bpe,
    exact_dedup,
    licences,
    line_dedup,
    model_files,
    neighbours,
    packing,
    quality,
    simhash,
    spelling,
    substring_dedup,
    toxicity,
    vector_codes,
    warc_reader,
    warc_writer,
)
from fundwatch.llm.boosted_trees import Forest
from fundwatch.llm.corpus import doc_id, read_table
from fundwatch.llm.token_cache import tokenizer_file
from fundwatch.operators.joins import join_lookup
from fundwatch.sources.scratch import scratch_folder, materialize

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
PASSAGE_UNITS = substring_dedup.UnitConfig(min_line_words=1)


def archived_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write `pages` to ZIP-packaged WARC files, read them back with range reads, and return metadata for each page.

    Sizes and digests are computed from the payloads read back; a revisit record inherits them from the response it
    refers to. An unreadable record fails the query.
    """
    with scratch_folder(spark) as scratch_dir:
        packages = warc_writer.write_packages(
            read_table(spark, input_dir, "pages"), scratch_dir
        )
        records = warc_reader.read_records(warc_reader.locate_records(packages))
        error = col("error")
        page_id = when(error.isNull(), col("page_id").cast("long")).otherwise(
            raise_error(error)
        )
        metadata = materialize(
            records.select(
                page_id.alias("page_id"),
                page_id.alias("response_id"),
                length("payload").cast("long").alias("payload_bytes"),
                sha2("payload", 256).alias("payload_digest"),
                "record_type",
                "record_id",
                "refers_to_record",
            )
        )
    resolved = warc_reader.resolve_revisits(
        metadata, ["response_id", "payload_bytes", "payload_digest"]
    )
    refers_to = when(col("record_type") == "revisit", col("response_id")).alias(
        "refers_to"
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def shared_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate lines found in five or more documents; return line counts and a digest of each remaining text."""
    docs = _documents(spark, input_dir)
    deduped = line_dedup.apply_bitmaps(
        docs, line_dedup.build_keep_bitmaps(docs, min_length=40, min_documents=5)
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and token id checksum."""
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.pack_documents(
        _documents(spark, input_dir), tokenizer_path, END_OF_DOCUMENT, payload=crc32
    )
    return pieces.withColumnRenamed("payload", "ids_crc32")


def token_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded text."""
    encoded = byte_bpe.round_trip(
        _documents(spark, input_dir), tokenizer_file(BYTE_RANKS, tokenizer_dir)
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find exact duplicates after whitespace normalisation and map each document to the one kept from its group."""
    return exact_dedup.find_exact_duplicates(_documents(spark, input_dir)).drop(
        "version"
    )


def licence_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each document against the full texts and notices of well-known licences."""
    return licences.scan_licences(
        _documents(spark, input_dir), licences.built_in_licences(spark)
    )


def nearest_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Search for the 20 nearest neighbours by inner product of each embedding whose id is divisible by 20."""
    vectors = read_table(spark, input_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors.filter(col("vec_id") % 20 == 0), vectors, k=20
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove lines and passages that occur earlier in the corpus, and report the spans removed from each document."""
    return substring_dedup.remove_repeats(_documents(spark, input_dir), PASSAGE_UNITS)


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and whether it was held out from training."""
    scored = toxicity.with_scores(
        _documents(spark, input_dir), toxicity_model(spark, input_dir)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def near_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its component (Hamming distance <= 3)."""
    groups = simhash.find_near_duplicates(
        _documents(spark, input_dir), shingle_words=3, max_distance=3
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def word_forms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each long word in the corpus to its likely correct spelling: a far more frequent word one edit away."""
    words = spelling.extract_words(
        _documents(spark, input_dir), spelling.SpellingConfig.min_length
    )
    return spelling.group_variants(words)


def compressed_vectors(
    spark: SparkSession, input_dir: str, model_file: str | None = None
) -> DataFrame:
    """Quantize each finite vector in `embeddings` to four bytes, with its squared error and its label's total error.

    Decoding requires the original codebooks. They are saved to `model_file`, which is reused as is if it exists.
    """
    vectors = read_table(spark, input_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    from_record = vector_codes.Codebooks.from_record
    codebooks = model_files.load_or_fit(
        spark, from_record, model_file, lambda: vector_codes.fit(vectors)
    )
    # Wrap the label in a struct to make the join null-safe.
    join_key = struct("label").alias("key")
    encoded = materialize(
        vector_codes.encode(vectors, codebooks).select(
            "vec_id", "code", "error", join_key
        )
    )
    total_error = F.sum(col("error").cast("decimal(38,0)")).try_cast("long")
    label_errors = encoded.groupBy("key").agg(total_error.alias("label_error"))
    code = lower(F.hex("code")).alias("code")
    digest = lit(codebooks.digest()).alias("codebooks_sha256")
    return join_lookup(encoded, label_errors, ["key"]).select(
        "vec_id", code, "error", "label_error", digest
    )


def quality_verdicts(
    spark: SparkSession, input_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's text statistics, whether it passes the rules and the model, and any rejection reason.

    The model is trained on 80% of `labels` and saved to `model_file`. If that file exists, no labels are read.
    """

    def fit() -> Forest:
        return quality.fit(docs, _training_labels(spark, input_dir, "quality"))

    docs = _documents(spark, input_dir)
    scored = quality.assess_quality(
        docs, model_files.load_or_fit(spark, Forest.from_record, model_file, fit)
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select(
        "doc_id",
        *counts,
        "base_failed",
        "kept",
        "score",
        _is_held_out().alias("held_out"),
        "reason"
    )


def toxicity_model(spark: SparkSession, input_dir: str) -> toxicity.Model:
    """Train the toxicity classifier on the labelled documents, excluding the 20% holdout set."""
    return toxicity.fit(
        _documents(spark, input_dir), _training_labels(spark, input_dir, "toxic")
    )


def _training_labels(spark: SparkSession, input_dir: str, column: str) -> DataFrame:
    return (
        read_table(spark, input_dir, "labels")
        .select(doc_id(), col(column).alias("label"))
        .filter(~_is_held_out())
    )


def _documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "documents").select(doc_id(), "text")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
