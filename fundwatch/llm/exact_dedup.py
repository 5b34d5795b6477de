"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group.

Only built-in functions are used. Texts with a unique hash need no comparison. The rest are selected in a second
scan using a bitmap of their hashes, so few other texts are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    regexp_replace,
    row_number,
    sha2,
    substring,
    unhex,
)

from fundwatch.llm.corpus import (
    doc_id,
    filter_kept_documents,
    prefilter_by_hash,
    version,
    text_or_empty,
)
from fundwatch.llm.groups import group_totals, add_salt
from fundwatch.operators.selection import with_columns_once
from fundwatch.sources.scratch import materialize

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_IRREGULAR_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def collapse_white_space(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space, without trimming the ends."""
    return regexp_replace(text, _IRREGULAR_SPACE, " ")


def find_exact_duplicates(docs: DataFrame, hash_bits: int = 128) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, text_sha256, version) for every row.

    Texts are duplicates if they are identical after `collapse_white_space`; the smallest doc_id in each group is
    kept. The content hash is the first `hash_bits` of `text_sha256`. Collisions cost time but cause no false matches.

    Null and empty texts form one group. Exactly one row per group is `kept`, even if its id is duplicated. Null
    ids sort last, so `keep_id` is null only if every id in the group is null.
    """
    texts = docs.select(
        doc_id(),
        version(),
        collapse_white_space(text_or_empty()).cast("binary").alias("content"),
    )
    hashed = add_salt(
        with_columns_once(texts, {"text_sha256": sha2("content", 256)}), "doc_id"
    )
    hashed = hashed.withColumn(
        "hash", unhex(substring("text_sha256", 1, hash_bits // 4))
    )

    digests = materialize(hashed.drop("content"))
    dup_keys = materialize(
        group_totals(digests, ["hash"], "doc_id")
        .filter("group_size > 1")
        .select("hash", "salt")
    )
    singletons = digests.join(dup_keys, ["hash", "salt"], "left_anti").withColumns(
        {
            "first_id": col("doc_id"),
            "group_size": lit(1).cast("long"),
            "kept": lit(True),
        }
    )
    resolved = _resolve_hash_collisions(
        materialize(
            prefilter_by_hash(hashed, dup_keys).join(
                dup_keys, ["hash", "salt"], "left_semi"
            )
        )
    )

    columns = [
        "doc_id",
        col("first_id").alias("keep_id"),
        "group_size",
        "kept",
        "text_sha256",
        "version",
    ]
    return singletons.select(columns).union(resolved.select(columns))


def drop_copies(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all their columns unchanged."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def _resolve_hash_collisions(candidates: DataFrame) -> DataFrame:
    """Regroup rows that share a hash by their content, and flag one row per group as `kept`."""
    keys = ["hash", "content", "salt"]
    is_first = (
        row_number().over(
            Window.partitionBy(keys).orderBy(asc_nulls_last("doc_id"), "version")
        )
        == 1
    )
    totals = group_totals(candidates, ["hash", "content"], "doc_id")
    return candidates.join(totals, keys).withColumn(
        "kept", is_first & col("doc_id").eqNullSafe(col("first_id"))
    )
