import random
from collections import defaultdict
from itertools import islice

import pytest

from fundwatch.llm.line_dedup import apply_bitmaps, build_keep_bitmaps, read_bitmap
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support.compare import collect_tuples

SHARED_LINE = "This sentence is forty code points long."


def brute_force_line_dedup(rows, min_documents):
    doc_ids_by_key = defaultdict(set)
    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_lines = [
        (doc_id, [(line, line.encode().strip().lower()) for line in lines])
        for doc_id, lines in doc_lines
    ]
    for doc_id, lines in doc_lines:
        for _, key in lines:
            doc_ids_by_key[key].add(doc_id)

    def should_keep(doc_id, key):
        return (
            len(key.decode()) < 40
            or len(doc_ids_by_key[key]) < min_documents
            or doc_id == max(doc_ids_by_key[key])
        )

    deduped = [
        (doc_id, len(lines), [line for line, key in lines if should_keep(doc_id, key)])
        for doc_id, lines in doc_lines
    ]
    return sorted(
        (doc_id, "\n".join(lines), n_original, n_original - len(lines))
        for doc_id, n_original, lines in deduped
    )


def run_line_dedup(docs, **options):
    return apply_bitmaps(docs, build_keep_bitmaps(docs, **options))


@pytest.mark.parametrize(
    ("min_documents", "partitions", "batch_rows"),
    [(5, 40, 3), (2, 7, 1), (9, 3, 10_000)],
)
def test_matches_brute_force_across_batch_and_partition_boundaries(
    spark, configured, min_documents, partitions, batch_rows
):
    rng = random.Random(min_documents)
    line_pool = [generate_text(seed, 9) for seed in range(70)] + [SHARED_LINE] * 30
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(1, 12))))
        for doc_id in range(70)
    ]
    rows += make_edge_case_rows()[: None if batch_rows > 3 else -1]
    docs = make_corpus_df(spark, rows)
    configured(
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
        }
    )
    assert collect_tuples(
        run_line_dedup(docs, min_documents=min_documents)
    ) == brute_force_line_dedup(rows, min_documents)


def test_keys_ignore_ascii_case_and_surrounding_whitespace_and_count_code_points(spark):
    short_line = "é" * 39
    variants = [
        SHARED_LINE,
        SHARED_LINE.upper(),
        f" \t{SHARED_LINE}\r",
        SHARED_LINE.lower(),
        f"{SHARED_LINE}\n{SHARED_LINE}",
    ]
    rows = [
        (doc_id, f"{short_line}\n{line}\nend") for doc_id, line in enumerate(variants)
    ]
    bitmaps = build_keep_bitmaps(
        make_corpus_df(spark, [*rows, (-1, f" {SHARED_LINE}")])
    ).collect()
    assert {
        row.doc_id: list(islice(read_bitmap(row.keep_bitmap), 3)) for row in bitmaps
    } == {doc_id: [1, 0, 1] for doc_id in range(4)}


def test_duplicate_and_null_ids_count_as_one_document_each(spark):
    rows = [
        (1, SHARED_LINE),
        (1, SHARED_LINE),
        (1, f"own\n{SHARED_LINE}"),
        (None, SHARED_LINE),
        (None, SHARED_LINE),
        (2, SHARED_LINE),
    ]
    docs = with_colliding_columns(make_corpus_df(spark, rows))
    assert build_keep_bitmaps(docs, min_documents=4).count() == 0
    result = run_line_dedup(docs, min_documents=3)
    assert result.columns == docs.columns
    assert collect_tuples(result, "doc_id", "text", "n_dropped") == [
        *[(1, "", 1), (1, "", 1), (1, "own", 1)],
        *[(2, SHARED_LINE, 0), (None, "", 1), (None, "", 1)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(make_corpus_df(spark, [])).count() == 0
