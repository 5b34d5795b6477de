"""Licence detection by canonical digest: normalise a text, hash it, and look up the hash among known licences.

Uses only built-in Spark functions. Matching is exact after normalisation, so modified licence terms do not match.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    create_map,
    explode,
    get,
    inline,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    split,
    struct,
    try_element_at,
    when,
)

from fundwatch.llm import licence_texts as known
from fundwatch.llm.corpus import doc_id, version, text_or_empty
from fundwatch.operators.selection import with_columns_once
from fundwatch.sources.scratch import materialize

MAX_BROADCAST_DIGESTS = 200_000
# A copyright statement ends mid-line at a keyword that signals a licence condition, or at a new sentence. A period
# after an initial or title, or within a company name, is not a sentence boundary.
_STATEMENT_END = (
    r"\b(?:all rights|some rights|is|are|must|shall|not?|only|use|forbidden|prohibited)\b"
    r"|(?<!\b(?:\p{L}|dr|mr|ms|st))[.;!?]\h++(?!(?:and|or|et|inc|ltd|llc)\b)\p{L}"
)
# Starts a line, after any comment markers: the copyright symbol, or "copyright" plus a year, symbol or placeholder.
_COPYRIGHT_STATEMENT = (
    r"[^\p{L}\p{N}\n]{0,40}?(?:©|\(c\)\h*+\d{4}|copyright[\h:]*+(?:©|\(c\)|\d{4}|[<\[{]))"
    rf"(?:<[^<>\s]*+>|(?!{_STATEMENT_END}).)*+"
)
# A numbered or lettered list marker, such as "1." or "a)".
_LIST_MARKER = r"[^\p{L}\p{N}\n]{0,40}+(?:\d{1,2}|[a-z])[.)](?=\h)"


def canonical_lines(text: Column) -> Column:
    """Normalise case and spelling, strip copyright statements and list markers, and keep each line's alphanumerics."""
    text = regexp_replace(
        lower(text), rf"(?m)^(?:{_COPYRIGHT_STATEMENT}|{_LIST_MARKER})", ""
    )
    text = _replace_all(text, known.EQUIVALENT_SPELLINGS | {" ": ""})
    return regexp_replace(text, r"[^a-z\n\p{L}\p{N}]++", "")


def canonical_digest(lines: Column) -> Column:
    """Return the SHA-256 hex digest of `canonical_lines` output, ignoring line breaks."""
    return sha2(_replace_all(lines, {"\n": ""} | known.EQUIVALENT_PHRASES), 256)


def built_in_licences(spark: SparkSession) -> DataFrame:
    """Return (licence, category, digest) for common licence texts, with or without titles, and one-line notices."""
    entries = [
        struct(
            lit(licence).alias("licence"),
            lit(category).alias("category"),
            lit([licence, *aliases]).alias("names"),
            lit(known.TEXTS.get(licence)).cast("string").alias("body"),
            lit(known.DIGESTS.get(licence)).cast("array<string>").alias("digests"),
        )
        for licence, (category, aliases) in known.LICENCES.items()
    ]
    licences_df = spark.range(1, numPartitions=1).select(inline(array(*entries)))
    names_df = licences_df.withColumn("name", explode("names"))
    name = col("name")
    body = col("body")
    suffixes = known.NOTICE_ENDINGS
    with_body_df = names_df.dropna(subset="body")
    rights_notices = ["", known.TEXTS[known.ALL_RIGHTS_RESERVED]]
    texts_df = (
        _generate_text_variants(names_df, *known.NOTICE_OPENINGS, [name], suffixes)
        .union(_generate_text_variants(names_df, known.NOTICE_TAGS, [name], suffixes))
        .union(_generate_text_variants(with_body_df, rights_notices, [body]))
        .union(
            _generate_text_variants(
                with_body_df,
                ["", "The"],
                [name],
                suffixes,
                ["", col("licence")],
                rights_notices,
                [body],
            )
        )
    )
    return compute_licence_digests(texts_df).union(
        licences_df.select("licence", "category", explode("digests"))
    )


def read_licences(spark: SparkSession, directory: str) -> DataFrame:
    """Return (licence, category, digest) for a directory of files named by licence, such as the SPDX list."""
    files_df = spark.read.text(directory, wholetext=True)
    licence = regexp_replace("_metadata.file_name", r"\.txt$", "")
    category_map = create_map(
        *(
            lit(item)
            for name, (category_name, _) in known.LICENCES.items()
            for item in (name, category_name)
        )
    )
    category = try_element_at(category_map, licence)
    return compute_licence_digests(
        files_df.select(
            licence.alias("licence"),
            category.alias("category"),
            col("value").alias("text"),
        )
    )


def compute_licence_digests(texts_df: DataFrame) -> DataFrame:
    """Convert (licence, category, text) rows to (licence, category, digest), dropping texts that normalise to empty."""
    lines_df = with_columns_once(
        texts_df, {"lines": canonical_lines(col("text"))}
    ).filter(col("lines").rlike(r"[^\n]"))
    return lines_df.select(
        "licence", "category", canonical_digest(col("lines")).alias("digest")
    )


def scan_licences(docs_df: DataFrame, licences_df: DataFrame) -> DataFrame:
    """Match documents against a (licence, category, digest) lookup table.

    Returns (doc_id, canonical_sha256, licence, notices, category) for each document. `licence` is the full-text
    match, or null. `notices` is the sorted list of licences matched by individual lines. `category` is the category
    of `licence`, falling back to the most restrictive among the notices. If several licences share a digest, the
    first by name is used.

    Null or empty text never matches. Rows are deduplicated by id and text, with null treated as a regular id.
    """
    lines_df = docs_df.select(
        doc_id(), version(), canonical_lines(text_or_empty()).alias("lines")
    )
    segments_df = lines_df.select(
        "doc_id", "version", posexplode(concat(array("lines"), split("lines", "\n")))
    )
    digests_df = segments_df.select(
        "doc_id", "version", "pos", canonical_digest(col("col")).alias("digest")
    )

    is_full_text = col("pos") == 0
    licence = col("licence")
    matches_df = digests_df.join(
        _build_digest_lookup(licences_df), "digest", "left"
    ).filter(is_full_text | licence.isNotNull())
    strictness = coalesce(
        F.max(when(is_full_text, col("strictness"))), F.max("strictness")
    )
    result_df = matches_df.groupBy("doc_id", "version").agg(
        F.max(when(is_full_text, col("digest"))).alias("canonical_sha256"),
        F.max(when(is_full_text, licence)).alias("licence"),
        array_sort(collect_set(when(~is_full_text, licence))).alias("notices"),
        get(lit(list(known.CATEGORIES)), strictness).alias("category"),
    )
    return result_df.drop("version")


def _build_digest_lookup(licences_df: DataFrame) -> DataFrame:
    """Build a (digest, licence, strictness) lookup with one row per digest, broadcasting it if small enough."""
    strictness = (
        array_position(lit(list(known.CATEGORIES)), col("category")) - 1
    ).cast("int")
    by_digest = licences_df.dropna(subset="licence").groupBy("digest")
    lookup_df = materialize(
        by_digest.agg(
            F.min("licence").alias("licence"), F.max(strictness).alias("strictness")
        )
    )
    return (
        broadcast(lookup_df)
        if lookup_df.count() <= MAX_BROADCAST_DIGESTS
        else lookup_df
    )


def _generate_text_variants(df: DataFrame, *parts: list[Column | str]) -> DataFrame:
    """Return (licence, category, text) for the Cartesian product of the options in `parts`."""
    for index, part in enumerate(parts):
        df = df.withColumn(f"part{index}", explode(array(*map(lit, part))))
    text = concat_ws(" ", *(f"part{index}" for index in range(len(parts))))
    return df.select("licence", "category", text.alias("text"))


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text
