import hashlib
import re
from collections import defaultdict

import pytest

from fundwatch.llm.exact_dedup import drop_copies, find_exact_duplicates
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support.compare import collect_tuples


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted(
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


@pytest.mark.parametrize("hash_bits", [128, 4])
def test_duplicate_groups_match_brute_force_despite_hash_collisions(spark, hash_bits):
    rows = (
        [(doc_id, generate_text(doc_id % 40, 12)) for doc_id in range(100)]
        + make_edge_case_rows()
        + make_edge_case_rows(2_000)
    )
    rows += [
        (-1, "a  b\t\nc"),
        (-2, "a b c"),
        (-3, " a b c"),
        (-4, "A b c"),
        (-5, "a b c"),
    ]
    assert collect_tuples(
        find_exact_duplicates(make_corpus_df(spark, rows), hash_bits).drop("version")
    ) == brute_force_dedup(rows)


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, "a"),
        (None, "c"),
        (None, "c"),
        (2, "d  e"),
        (2, "d e"),
    ]
    docs = with_colliding_columns(make_corpus_df(spark, rows))
    retained_df = find_exact_duplicates(docs).filter("kept")
    assert collect_tuples(retained_df, "doc_id", "keep_id", "group_size") == [
        (1, 1, 1),
        (1, 1, 3),
        (2, 2, 2),
        (None, None, 2),
    ]
    deduplicated_df = drop_copies(docs)
    assert deduplicated_df.schema.simpleString() == docs.schema.simpleString()
    assert collect_tuples(deduplicated_df, "doc_id", "key") == [
        (1, "key"),
        (1, "key"),
        (2, "key"),
        (None, "key"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_copies(make_corpus_df(spark, [])).count() == 0
