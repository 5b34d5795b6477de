import re
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from fundwatch.llm.queries import PASSAGE_UNITS
from fundwatch.llm.substring_dedup import (
    UnitConfig,
    remove_repeats,
    deduplicate_substrings,
)
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support.compare import collect_tuples

PLAIN_LINES = UnitConfig(min_words=1, inside_lines=False)


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_removes_duplicate_lines_and_reports_original_code_point_offsets(spark):
    rows = [
        (1, "Só one\nshared  LINE"),
        (2, "çà\n  Shared line\nown\nown\n"),
        (3, "só\tONE"),
    ]
    result = collect_by_doc_id(remove_repeats(make_corpus_df(spark, rows), PLAIN_LINES))
    assert [result[doc_id].text for doc_id in (1, 2, 3)] == [
        rows[0][1],
        "çà\n  own\n",
        "",
    ]
    assert [tuple(span) for span in result[2].removed_spans] == [(5, 17), (21, 25)]
    assert result[2].removed_words == 3


def test_deduplicates_paragraphs_with_custom_rank(spark):
    rows = [(1, "a b\nc\n\nd"), (2, "a\nb c\n \ne\nd")]
    config = UnitConfig(paragraphs=True, min_words=1, inside_lines=False)
    result = remove_repeats(make_corpus_df(spark, rows), config, rank=-col("doc_id"))
    assert collect_tuples(result, "doc_id", "text") == [(1, "d"), rows[1]]


@pytest.mark.parametrize("partitions", [1, 5])
def test_keeps_inline_passage_only_in_first_document(spark, partitions):
    passage = generate_text(500, 51)
    short_passage = generate_text(501, 39)
    passage_rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 17 + doc_id)} {passage} {generate_text(100 + doc_id, 23)}",
        )
        for doc_id in range(12)
    ]
    control_rows = [
        (doc_id, f"{generate_text(doc_id, 80, 20)}\n{short_passage}")
        for doc_id in range(20, 30)
    ] + make_edge_case_rows()
    result = collect_by_doc_id(
        remove_repeats(make_corpus_df(spark, passage_rows + control_rows, partitions))
    )

    repetitive_id = next(
        doc_id
        for doc_id, text in control_rows
        if (text or "").startswith("the same again")
    )
    assert (
        result[repetitive_id].text.startswith("the same again")
        and result[repetitive_id].removed_words > 570
    )
    assert all(
        result[doc_id].text == text
        for doc_id, text in [passage_rows[0], *control_rows]
        if doc_id != repetitive_id
    )
    for doc_id, text in passage_rows[1:]:
        ((start, end),) = result[doc_id].removed_spans
        # By chance, documents 3 and 11 also share the word before the passage.
        duplicate = f"kasa {passage}" if doc_id == 11 else passage
        assert any(
            f" {duplicate} " in earlier_text
            for _, earlier_text in passage_rows[:doc_id]
        )
        assert text[start:end] == f"{duplicate} " and result[
            doc_id
        ].removed_words == len(duplicate.split())
        assert result[doc_id].text == text[:start] + text[end:]


def test_removes_all_duplicate_50_grams_and_preserves_unique_text(spark):
    passages = [generate_text(700 + i, 50 + 7 * i) for i in range(20)]
    rows = [
        (
            i,
            f"{generate_text(i, i % 13)} {passages[i % 20]} {generate_text(900 + i, 5)}",
        )
        for i in range(60)
    ]
    rows.append(
        (99, rows[0][1].upper().replace("É", "é").replace("Ü", "ü").replace(" ", "\n"))
    )
    result = collect_by_doc_id(remove_repeats(make_corpus_df(spark, rows)))
    seen = set()
    for doc_id, text in rows:
        words = result[doc_id].text.lower().split()
        ngrams = {tuple(words[pos : pos + 50]) for pos in range(len(words) - 49)}
        assert not ngrams & seen
        seen |= ngrams
        for start, end in result[doc_id].removed_spans:
            removed = " ".join(text[start:end].lower().split())
            assert any(
                removed in earlier_text
                for other_id, earlier_text in rows
                if other_id < doc_id
            )


@pytest.mark.parametrize(("partitions", "batch_rows"), [(1, 2), (61, 1_000)])
def test_removes_full_passages_that_overlap_multiple_earlier_documents(
    spark, configured, partitions, batch_rows
):
    configured(
        {
            "spark.sql.shuffle.partitions": str(partitions),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
        }
    )
    source_words = [f"é{pos}" for pos in range(150)]
    rng = Random(1)
    rows, expected, seen = [], [], set()
    for doc_id in range(40):
        passage = source_words[
            50 - rng.randint(0, doc_id) : 100 + rng.randint(0, doc_id)
        ]
        words = [
            *[f"before{doc_id}"] * (doc_id % 13),
            *passage,
            *[f"after{doc_id}"] * (doc_id % 3),
        ]
        rows.append((doc_id, " ".join(words)))
        expected.append([word for word in words if word not in seen])
        seen.update(passage)
    assert [
        text.split()
        for _, text in collect_tuples(
            remove_repeats(make_corpus_df(spark, rows)), "doc_id", "text"
        )
    ] == expected


@pytest.mark.parametrize("partitions", [1, 4])
def test_identical_rows_keep_their_text_and_null_ids_rank_last(spark, partitions):
    text = generate_text(1, 60, 7)
    docs = with_colliding_columns(
        make_corpus_df(
            spark,
            [(5, text), (5, text), (None, text), (6, text), (7, None)],
            partitions,
        )
    )
    docs = docs.withColumn("n_chars", lit(-1))
    result = deduplicate_substrings(docs, length_column="n_chars")
    assert result.dtypes == docs.dtypes
    assert collect_tuples(result, "doc_id", "text", "n_chars", "cut") == [
        *[(5, text, -1, "cut")] * 2,
        *[(6, "", 0, "cut"), (7, None, -1, "cut"), (None, "", 0, "cut")],
    ]


@pytest.mark.parametrize(("partitions", "batch_rows"), [(1, 1), (23, 3), (150, 1_000)])
def test_keeps_frequent_lines_once_regardless_of_partitioning(
    spark, configured, partitions, batch_rows
):
    configured(
        {
            "spark.sql.shuffle.partitions": str(partitions),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
        }
    )
    rows = [
        (doc_id, f"everywhere\nline {doc_id % 7}\nown {doc_id}\neverywhere\n")
        for doc_id in range(40)
    ]
    seen, expected = set(), []
    for doc_id, text in rows:
        unseen_lines = [
            line
            for line in dict.fromkeys(text.splitlines(keepends=True))
            if line not in seen
        ]
        seen.update(unseen_lines)
        expected.append((doc_id, "".join(unseen_lines)))
    assert (
        collect_tuples(
            remove_repeats(make_corpus_df(spark, rows[::-1]), PLAIN_LINES),
            "doc_id",
            "text",
        )
        == expected
    )


def test_top_ranked_row_keeps_text_when_duplicated_with_worse_rank(spark):
    top_ranked_df = spark.createDataFrame(
        [(1, "shared", 0)], "doc_id long, text string, tier int"
    )
    duplicates_df = spark.createDataFrame(
        [(2, "shared", 1), (1, "shared", 2), (0, "shared", None)], top_ranked_df.schema
    )
    result = remove_repeats(
        top_ranked_df.union(duplicates_df.repartition(1)), PLAIN_LINES, rank=col("tier")
    )
    assert collect_tuples(result, "doc_id", "tier", "text") == [
        (0, None, ""),
        (1, 0, "shared"),
        (1, 2, ""),
        (2, 1, ""),
    ]


def test_line_and_passage_removal_matches_reference_across_lengths(spark):
    rng = Random(7)
    source_words = generate_text(1, 400).split()
    rows = [
        (0, " ".join(source_words)),
        (1, "}\n— —\n日本語\nbye\n}\n— —\n日本語\nBYE"),
    ]
    for length in [*range(36, 64)] * 3:
        start = rng.randrange(300)
        words = [
            *generate_text(len(rows), length % 12).split(),
            *source_words[start : start + length],
            f"own{len(rows)}",
            "}",
            "bye",
        ]
        rows.append(
            (len(rows), "".join(word + rng.choice(" " * 12 + "\n") for word in words))
        )

    seen, expected = set(), []
    for _, text in rows:
        words, units, pos = text.lower().split(), [], 0
        for line in text.split("\n"):
            units += [("line", pos, pos + len(line.split()))] * bool(
                re.search(r"[^\W_]", line)
            )
            pos += len(line.split())
        removed_positions = set()
        for kind, start, end in units + [
            ("run", start, start + 50) for start in range(len(words) - 49)
        ]:
            removed_positions.update(
                range(start, end) if (kind, *words[start:end]) in seen else ()
            )
            seen.add((kind, *words[start:end]))
        expected.append(
            [
                word
                for pos, word in enumerate(text.split())
                if pos not in removed_positions
            ]
        )
    assert expected[1] == ["}", "—", "—", "日本語", "bye", "}", "—", "—"]
    result = remove_repeats(make_corpus_df(spark, rows), PASSAGE_UNITS)
    assert [
        text.split() for _, text in collect_tuples(result, "doc_id", "text")
    ] == expected


def test_text_without_dedup_units_is_unchanged(spark):
    assert collect_tuples(
        remove_repeats(make_corpus_df(spark, [(1, "}\n}")], 1), PASSAGE_UNITS), "text"
    ) == [("}\n}",)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_corpus_df(spark, [])).collect() == []
