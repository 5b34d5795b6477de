import zlib
from hashlib import sha256
from itertools import count, cycle, product
from pathlib import Path
from random import Random

import numpy as np
import pytest
import tiktoken
from pyspark.sql.functions import expr, length
from tokenizers import Tokenizer
from xxhash import xxh64_hexdigest

import corpus_pipeline
from fundwatch.llm import queries, queries_sql, toxicity
from fundwatch.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from fundwatch.llm.corpus import read_table
from fundwatch.llm.token_cache import tokenizer_file
from fundwatch.sources.scratch import get_shared_folder, materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_text,
    with_colliding_columns,
)
from tests.support.compare import assert_same_rows, query_duckdb, rows, collect_tuples


def write_corpus_inputs(spark, folder, documents, toxicity_labels):
    docs = with_colliding_columns(make_corpus_df(spark, documents)).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(
        list(toxicity_labels.items()), "doc_id long, toxic int"
    ).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    """Write duplicated edge-case texts as documents and as pages with synthetic and malformed URLs."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{generate_text(1, 9)}\n{generate_text(seed, 30, 8)}" for seed in range(3)),
    ] * 3
    folder = write_corpus_inputs(
        spark, tmp_path_factory.mktemp("corpus"), list(enumerate(texts, -5)), {}
    )
    urls = cycle([None, "", "!meta 0 {}", "http://é.test/a\nb", "{"])
    pages_df = spark.createDataFrame(
        list(zip(count(-5), urls, texts)), "page_id long, url string, html string"
    )
    with_colliding_columns(pages_df).write.parquet(f"{folder}/pages.parquet")
    return folder


@pytest.mark.parametrize("name", ["archived_pages", "shared_lines", "exact_copies"])
@pytest.mark.parametrize("data", ["sample", "odd"])
def test_queries_match_reference_sql(spark, folders, odd_folder, name, data):
    folder = odd_folder if data == "odd" else folders[data]
    assert_same_rows(
        rows(getattr(queries, name)(spark, folder)),
        query_duckdb(folder, getattr(queries_sql, name.upper())),
    )


def test_token_digests_match_reference_tokenizers(spark, odd_folder):
    texts = {
        row.doc_id: row.text or ""
        for row in read_table(spark, odd_folder, "documents").collect()
    }
    ranks = read_ranks(tokenizer_file(queries.BYTE_RANKS))
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for doc_id, n_tokens, *digests in queries.token_round_trip(
        spark, odd_folder
    ).collect():
        token_ids = reference_encoding.encode_ordinary(texts[doc_id])
        assert n_tokens == len(token_ids)
        assert digests == [
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), texts[doc_id])
        ]

    tokenizer = Tokenizer.from_file(tokenizer_file(queries.PACKING_TOKENIZER))
    for chunk in queries.packed_pieces(spark, odd_folder).collect():
        token_ids = np.array(
            [*tokenizer.encode(texts[chunk.doc_id], add_special_tokens=False).ids, 2],
            "<u4",
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, folders):
    scores_df = queries.toxicity_scores(spark, folders["large"])
    predictions = scores_df.join(
        read_table(spark, folders["large"], "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert (
        np.mean([row.predicted for row in predictions if row.held_out and row.toxic])
        >= 0.85
    )
    assert (
        np.mean(
            [row.predicted for row in predictions if row.held_out and not row.toxic]
        )
        <= 0.01
    )


def test_keeps_long_clean_texts_and_drops_long_toxic_texts(spark, folders):
    docs, labels_df = (
        read_table(spark, folders["large"], name) for name in ("documents", "labels")
    )
    held_out = (
        docs.join(labels_df, "doc_id")
        .filter("crc32(string(doc_id)) % 5 = 0")
        .orderBy("doc_id")
        .collect()
    )
    cases = list(product([0, 1], [10_000, 20_000, 100_000] * 3))

    def build_long_text(seed, toxic, num_words):
        texts = [row.text for row in held_out if row.toxic == toxic and row.text]
        words = " ".join(Random(seed).sample(texts, len(texts))).split()
        return " ".join(words[index % len(words)] for index in range(num_words))

    long_docs = make_corpus_df(
        spark,
        [(doc_id, build_long_text(doc_id, *case)) for doc_id, case in enumerate(cases)],
    )
    filtered_df = toxicity.drop_toxic(
        long_docs, queries.toxicity_model(spark, folders["large"])
    )
    assert {row.doc_id for row in filtered_df.collect()} == {
        doc_id for doc_id, (toxic, _) in enumerate(cases) if not toxic
    }


def test_toxicity_recall_is_robust_to_sharding_and_clean_padding(spark, folders):
    docs, labels_df = (
        read_table(spark, folders["large"], name) for name in ("documents", "labels")
    )
    is_held_out = expr("crc32(string(doc_id)) % 5 = 0")
    held_out = (
        docs.join(labels_df, "doc_id").filter(is_held_out).orderBy("doc_id").collect()
    )
    toxic_texts = [row.text for row in held_out if row.toxic]
    clean_words = " ".join(row.text for row in held_out if not row.toxic).split()
    padded_texts = [
        " ".join([*clean_words[2_000 * index :][:2_000], text])
        for index, text in enumerate(toxic_texts)
    ]

    def count_false_negatives(texts, model):
        return toxicity.drop_toxic(
            make_corpus_df(spark, list(enumerate(texts))), model
        ).count()

    baseline_model = queries.toxicity_model(spark, folders["large"])
    train_labels_df = labels_df.filter(~is_held_out).withColumnRenamed("toxic", "label")
    sharded_model = toxicity.fit(
        docs, train_labels_df, training=toxicity.TrainingConfig(shard_bytes=1 << 20)
    )
    assert (
        abs(
            count_false_negatives(toxic_texts, sharded_model)
            - count_false_negatives(toxic_texts, baseline_model)
        )
        <= 2
    )
    assert (
        count_false_negatives(padded_texts, baseline_model)
        <= count_false_negatives(toxic_texts, baseline_model) + 4
    )


def test_archived_pages_match_reference_implementation(spark, odd_folder):
    first_ids, expected = {}, []
    for page_id, html in collect_tuples(
        read_table(spark, odd_folder, "pages"), "page_id", "html"
    ):
        payload = (html or "").encode()
        first_id = (
            first_ids.setdefault(payload, page_id) if len(payload) >= 100 else page_id
        )
        record = ("response", None) if first_id == page_id else ("revisit", first_id)
        expected.append((page_id, len(payload), sha256(payload).hexdigest(), *record))
    assert collect_tuples(queries.archived_pages(spark, odd_folder)) == expected


def test_fingerprints_are_16_hex_digits_and_licence_notices_are_detected(
    spark, tmp_path
):
    texts = [*(f"word{index}" for index in range(40)), "SPDX-License-Identifier: MIT"]
    folder = write_corpus_inputs(spark, tmp_path, [*enumerate(texts), (99, None)], {})
    expected = [
        (doc_id, xxh64_hexdigest(text.lower().encode(), 42))
        for doc_id, text in enumerate(texts)
    ]
    assert collect_tuples(
        queries.near_copies(spark, folder), "doc_id", "fingerprint"
    ) == [*expected, (99, "0" * 16)]
    matched_df = queries.licence_matches(spark, folder).dropna(subset="category")
    assert collect_tuples(matched_df, "doc_id", "licence", "category") == [
        (40, "MIT", "permissive")
    ]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = [
        doc_id for doc_id in range(200) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    folder = write_corpus_inputs(
        spark,
        tmp_path,
        [(doc_id, "blorp") for doc_id in held_out_ids],
        dict.fromkeys(held_out_ids, 1),
    )
    assert collect_tuples(
        queries.toxicity_scores(spark, folder)
        .select("held_out", "predicted")
        .distinct()
    ) == [(True, 0)]


def test_vector_search_has_high_recall_against_brute_force(spark, folders):
    ground_truth = query_duckdb(
        folders["large"],
        """SELECT q.vec_id AS query_id, c.vec_id FROM embeddings q JOIN embeddings c ON q.vec_id <> c.vec_id
        WHERE q.vec_id % 20 = 0
        QUALIFY row_number() OVER (PARTITION BY q.vec_id ORDER BY -list_dot_product(q.embedding, c.embedding)) <= 20""",
    )
    retrieved = set(
        collect_tuples(
            queries.nearest_vectors(spark, folders["large"]), "query_id", "vec_id"
        )
    )
    assert (
        len(retrieved) == len(ground_truth)
        and np.mean([tuple(pair.values()) in retrieved for pair in ground_truth])
        >= 0.95
    )


def test_removes_later_duplicate_lines_regardless_of_length(spark, tmp_path):
    line = generate_text(1, 25)
    documents = [
        (1, f"{line}\nfirst\nbye"),
        (2, f"second\n{line}\nown\nbye"),
        (3, f"third {line} bye"),
    ]
    folder = write_corpus_inputs(spark, tmp_path, documents, {})
    expected = [documents[0], (2, "second\nown\n"), documents[2]]
    pipeline_df = corpus_pipeline.cut_repeated_passages(
        spark, read_table(spark, folder, "documents"), folder
    )
    for result_df in (queries.repeated_passages(spark, folder), pipeline_df):
        assert collect_tuples(result_df, "doc_id", "text") == expected


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    # "blorp" is a synthetic toxic term for this test.
    labelled_rows = [
        (doc_id, generate_text(doc_id, 40) + " blorp" * (doc_id % 3 == 0))
        for doc_id in range(150)
    ]
    long_text = generate_text(200, 120_000, 25)
    passage = generate_text(201, 80)
    test_case_rows = [
        (200, long_text),
        (201, f"{generate_text(202, 30)} blorp"),
        (202, long_text.replace(" ", "  ")),
        (203, f"{long_text} more"),
        (204, f"{generate_text(203, 300)} {passage} {generate_text(204, 9)}"),
        (205, f"{generate_text(205, 200)} {passage} {generate_text(206, 90)}"),
        *[(206, None), (207, ""), (None, "no id")] * 2,
    ]
    folder = write_corpus_inputs(
        spark,
        tmp_path,
        labelled_rows + test_case_rows,
        {doc_id: int(doc_id % 3 == 0) for doc_id in range(150)},
    )

    docs, affected_ids = read_table(spark, folder, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_docs.dtypes
        affected_ids.append(
            {row.doc_id for row in set(input_docs.collect()) - set(docs.collect())}
        )
    assert affected_ids == [{*range(0, 150, 3), 201}, {202, 207}, {203}, {205}]
    assert docs.filter("n_chars != length(text)").count() == 0

    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"), "fundwatch")
    existing_paths = set(scratch_dir.iterdir())
    chunks_df = corpus_pipeline.run(spark, folder)
    assert len(set(scratch_dir.iterdir()) - existing_paths) == 1
    assert collect_tuples(chunks_df.filter("start = 0"), "doc_id") == collect_tuples(
        docs, "doc_id"
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus_inputs(spark, tmp_path, [], {})
        ).collect()
        == []
    )
