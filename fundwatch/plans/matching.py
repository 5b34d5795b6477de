"""Exact matching of exchange tickers to registry classes, using the CNPJ as the join key.

Unless stated otherwise, `listing` is the output of `listing.with_clean_identifiers`. The join is many-to-many
and a single CNPJ can fan out heavily, so only functions that return listing-class pairs build them. The others
pre-aggregate both sides to counts per CNPJ.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from fundwatch.functions.numbers import sum_counts
from fundwatch.functions.text import blank_to_null, cleaned_cnpj
from fundwatch.operators.gates import count_violations
from fundwatch.operators.joins import join_lookup
from fundwatch.operators.profiling import union_by_name
from fundwatch.sources.scratch import checkpoint_df, materialize
from fundwatch.vocabulary import APPROVED, BY_CLASS_CNPJ, BY_FUND_CNPJ, NEEDS_REVIEW

LISTING_COLUMNS = ("cnpj", "trading_code")
_CLASS_DETAIL_COLUMNS = ("class_name", "fund_name", "status")


def match_listings(listing: DataFrame, registry: DataFrame) -> DataFrame:
    """Join listing rows to present classes on the class CNPJ, falling back to the fund CNPJ."""
    return join_lookup(
        listing.select("response_id", "cnpj", "ticker"),
        _match_candidates(registry),
        ["cnpj"],
        "inner",
    )


def ambiguous_tickers(listing: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the tickers that match multiple classes, with the matching class IDs."""
    class_ids = sort_array(collect_set("class_id"))
    return (
        join_lookup(
            _count_ticker_cnpj_pairs(listing),
            _match_candidates(registry),
            ["cnpj"],
            "inner",
        )
        .groupBy("ticker")
        .agg(
            size(class_ids).cast("bigint").alias("classes"),
            count_distinct("cnpj").alias("cnpjs"),
            F.sum("rows").alias("match_rows"),
            array_join(class_ids.cast("array<string>"), ", ").alias("class_ids"),
        )
        .filter("classes > 1")
    )


def find_unambiguous_matches(listing: DataFrame, registry: DataFrame) -> DataFrame:
    """Return (ticker, class_id, match_type, match_rows) for each ticker that matches exactly one class."""
    return (
        join_lookup(
            _count_ticker_cnpj_pairs(listing),
            _summarise_matches_by_cnpj(_filter_present(registry)),
            ["cnpj"],
            "inner",
        )
        .groupBy("ticker")
        .agg(
            F.min("first_class").alias("class_id"),
            F.max("last_class").alias("last_class"),
            _match_type(bool_or("by_class")).alias("match_type"),
            F.sum("rows").alias("match_rows"),
        )
        .filter("class_id = last_class")
        .drop("last_class")
    )


def check_unambiguous_matches(matches: DataFrame) -> DataFrame:
    """Check that no class is matched more than once, even by the same ticker."""
    per_class = matches.groupBy("class_id").agg(F.sum("match_rows").alias("rows"))
    return count_violations(per_class, classes_matched_twice=count_if(col("rows") > 1))


def assign_tickers(
    registry: DataFrame, matches: DataFrame, applied: bool = True
) -> DataFrame:
    """Return the registry with `previous_ticker`, the new `ticker`, its `match_type` and the `applied` flag.

    If applied, each present class gets the ticker of its unambiguous match, or null if it has none. Absent
    classes keep their tickers, as do all classes if the assignment is not applied.
    """
    is_applied = lit(applied)
    proposed_tickers = matches.filter(is_applied).select(
        "class_id", col("ticker").alias("offered"), "match_type"
    )
    ticker = when(is_applied & col("is_present"), col("offered")).otherwise(
        col("ticker")
    )
    return (
        registry.join(proposed_tickers, "class_id", "left")
        .withColumns(
            {"previous_ticker": col("ticker"), "ticker": ticker, "applied": is_applied}
        )
        .drop("offered")
    )


def check_assignment(registry: DataFrame, matches: DataFrame) -> DataFrame:
    """Check that the tickers of present classes are unique and equal in number to the unambiguous matches."""
    assigned = (
        _filter_present(registry).dropna(subset="ticker").select("ticker", "class_id")
    )
    per_ticker = (
        union_by_name([assigned, matches.select("ticker", "match_rows")])
        .groupBy("ticker")
        .agg(
            count("class_id").alias("classes"),
            sum_counts("match_rows").alias("expected"),
        )
    )
    return count_violations(
        per_ticker,
        assigned_differs_from_safe=F.abs(
            sum_counts("classes") - sum_counts("expected")
        ),
        tickers_on_several_classes=count_if(col("classes") > 1),
    )


def preview_assignment(listing: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each proposed ticker assignment with its validation flags and the overall review status.

    The flags are computed from aggregates on each side, so the listing-class pairs are never materialized.
    """
    listing = materialize(listing.select("response_id", "cnpj", "ticker"))
    candidates = materialize(_match_candidates(registry))
    class_id_bounds = candidates.groupBy("cnpj").agg(
        F.min("class_id").alias("first"), F.max("class_id").alias("last")
    )
    ambiguity_flags = join_lookup(listing, class_id_bounds, ["cnpj"], "inner").groupBy(
        "ticker"
    )
    ambiguity_flags = ambiguity_flags.agg(
        (F.min("first") != F.max("last")).alias("ambiguous")
    )
    duplicate_flags = join_lookup(
        candidates, listing.groupBy("cnpj").count(), ["cnpj"], "inner"
    ).groupBy("class_id")
    duplicate_flags = duplicate_flags.agg((F.sum("count") > 1).alias("class_repeated"))
    has_conflict = coalesce(col("current_ticker") != col("ticker"), lit(False))
    pairs = join_lookup(listing, ambiguity_flags, ["ticker"]).join(
        candidates.join(duplicate_flags, "class_id"), "cnpj"
    )
    flagged = pairs.withColumn("conflict", has_conflict)
    needs_review = col("conflict") | col("ambiguous") | col("class_repeated")
    return flagged.dropna(subset="ticker").select(
        "response_id",
        "class_id",
        "ticker",
        "cnpj",
        "match_type",
        *_CLASS_DETAIL_COLUMNS,
        "current_ticker",
        "conflict",
        "ambiguous",
        "class_repeated",
        _review_status(flagged.agg(count_if(needs_review)).scalar()).alias("verdict"),
    )


def summarise_assignment(listing: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the `preview_assignment` counts and review status per crawl date, and whether validation would pass."""
    listing_counts = checkpoint_df(
        listing.groupBy("crawl_date", "cnpj", "ticker").agg(count("*").alias("rows"))
    )
    candidates = checkpoint_df(
        _match_candidates(registry).select(
            "cnpj", "class_id", "match_type", "current_ticker"
        )
    )
    per_ticker = _match_counts(listing_counts, candidates)
    count_columns = [
        name
        for name in per_ticker.columns
        if name not in ("crawl_date", "ticker", "class_id")
    ]
    per_cnpj = listing_counts.groupBy("crawl_date", "cnpj").agg(
        F.sum("rows").alias("rows")
    )
    class_rows = join_lookup(candidates, per_cnpj, ["cnpj"], "inner").select(
        "crawl_date", "class_id", "rows"
    )
    per_date = (
        union_by_name([per_ticker, class_rows])
        .groupBy("crawl_date", "class_id")
        .agg(*[F.sum(name).alias(name) for name in (*count_columns, "rows")])
        .groupBy("crawl_date")
        .agg(
            *[sum_counts(name).alias(name) for name in count_columns],
            count_if(col("rows") > 1).alias("repeated_classes"),
            (count_if(col("safe_matches") > 1) == 0).alias("gate_passed"),
        )
    )
    review_status = _review_status(
        col("conflicts") + col("ambiguous_tickers") + col("repeated_classes")
    )
    return per_date.select(
        "crawl_date",
        *count_columns,
        "repeated_classes",
        review_status.alias("verdict"),
        "gate_passed",
    )


def find_unmatched_listings(listing: DataFrame, registry: DataFrame) -> DataFrame:
    """Return raw listing rows whose CNPJ, added as `clean_cnpj`, matches no class or fund, present or absent."""
    known_cnpjs = (
        _index_classes_by_cnpj(registry)
        .select(col("cnpj").alias("clean_cnpj"))
        .distinct()
    )
    return join_lookup(
        listing.withColumn("clean_cnpj", cleaned_cnpj("cnpj")),
        known_cnpjs,
        ["clean_cnpj"],
        "left_anti",
    )


def compute_match_coverage(listing: DataFrame, registry: DataFrame) -> DataFrame:
    """Count the listing CNPJs found in the registry per crawl date, including matches to absent classes."""
    matched_count = count("by_class")
    return (
        listing.groupBy("crawl_date", "cnpj")
        .agg(count("*").alias("rows"))
        .join(_summarise_matches_by_cnpj(registry), "cnpj", "left")
        .groupBy("crawl_date")
        .agg(
            F.sum("rows").alias("listing_rows"),
            count_if("by_class").alias("found_by_class"),
            count_if(~col("by_class")).alias("found_by_fund"),
            matched_count.alias("found_total"),
            sum_counts(when(isnull("by_class"), col("rows"))).alias("unmatched_rows"),
            (100 * matched_count / F.sum("rows")).alias("coverage_pct"),
        )
    )


def renamed_tickers(listing: DataFrame, quotes: DataFrame) -> DataFrame:
    """Find the crawl dates on which a CNPJ's only ticker changed, with the quote count for the old ticker.

    Dates on which the CNPJ has zero or multiple tickers are skipped. That leaves one row per CNPJ and date, so
    each window partition is bounded by the number of dates.
    """
    single_tickers = (
        listing.dropna(subset="cnpj")
        .groupBy("cnpj", "crawl_date")
        .agg(
            when(F.min("ticker") == F.max("ticker"), F.min("ticker")).alias(
                "new_ticker"
            )
        )
        .dropna(subset="new_ticker")
    )
    old_ticker = lag("new_ticker").over(
        Window.partitionBy("cnpj").orderBy("crawl_date")
    )
    renames = single_tickers.withColumn("old_ticker", old_ticker).filter(
        "old_ticker != new_ticker"
    )
    quote_counts = quotes.groupBy(col("ticker").alias("old_ticker")).count()
    return join_lookup(renames, quote_counts, ["old_ticker"]).select(
        "cnpj",
        "crawl_date",
        "old_ticker",
        "new_ticker",
        zeroifnull("count").alias("stranded_quotes"),
    )


def _count_ticker_cnpj_pairs(listing: DataFrame) -> DataFrame:
    """Count the listing `rows` for each distinct (ticker, cnpj) pair."""
    return (
        listing.dropna(subset="ticker")
        .groupBy("ticker", "cnpj")
        .agg(count("*").alias("rows"))
    )


def _filter_present(registry: DataFrame) -> DataFrame:
    return registry.filter("is_present")


def _index_classes_by_cnpj(registry: DataFrame) -> DataFrame:
    """Explode each class into one row for its own cleaned `cnpj` (`is_own` is true) and one for its fund's."""
    cnpj_keys = [
        struct(
            cleaned_cnpj(column).alias("cnpj"),
            lit(column == "class_cnpj").alias("is_own"),
        )
        for column in ("class_cnpj", "fund_cnpj")
    ]
    return registry.select("*", inline(array(*cnpj_keys))).dropna(subset="cnpj")


def _summarise_matches_by_cnpj(registry: DataFrame) -> DataFrame:
    """Return whether each CNPJ matches `by_class`, and its minimum and maximum matching class IDs."""
    direct_match_id = when(col("is_own"), col("class_id"))
    return (
        _index_classes_by_cnpj(registry)
        .groupBy("cnpj")
        .agg(
            bool_or("is_own").alias("by_class"),
            coalesce(F.min(direct_match_id), F.min("class_id")).alias("first_class"),
            coalesce(F.max(direct_match_id), F.max("class_id")).alias("last_class"),
        )
    )


def _match_candidates(registry: DataFrame) -> DataFrame:
    """Return the present classes that a listing row would match for each `cnpj`."""
    present_classes = _filter_present(registry)
    return (
        join_lookup(
            _index_classes_by_cnpj(present_classes),
            _summarise_matches_by_cnpj(present_classes),
            ["cnpj"],
            "inner",
        )
        .filter("is_own = by_class")
        .withColumns(
            {
                "current_ticker": blank_to_null("ticker"),
                "match_type": _match_type(col("by_class")),
            }
        )
        .select(
            "cnpj",
            "class_id",
            "fund_id",
            *_CLASS_DETAIL_COLUMNS,
            "current_ticker",
            "match_type",
        )
    )


def _match_counts(listing_counts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the minimum class ID and match counts (listing rows times classes) per crawl date and ticker."""
    per_cnpj = candidates.groupBy("cnpj", "match_type").agg(
        count("*").alias("classes"),
        count("current_ticker").alias("taken"),
        F.min("class_id").alias("first_class"),
        F.max("class_id").alias("last_class"),
    )
    current_ticker_counts = (
        candidates.groupBy("cnpj", "current_ticker")
        .count()
        .toDF("cnpj", "ticker", "agreeing")
    )
    pair_count = col("rows") * col("classes")
    conflict_count = col("rows") * (col("taken") - zeroifnull("agreeing"))
    has_ticker = isnotnull("ticker")
    is_ambiguous = F.min("first_class") != F.max("last_class")
    return (
        join_lookup(
            join_lookup(listing_counts, per_cnpj, ["cnpj"]),
            current_ticker_counts,
            ["cnpj", "ticker"],
        )
        .groupBy("crawl_date", "ticker")
        .agg(
            F.min("first_class").alias("class_id"),
            F.sum(when(col("match_type") == BY_CLASS_CNPJ, pair_count)).alias(
                "class_matches"
            ),
            F.sum(when(col("match_type") == BY_FUND_CNPJ, pair_count)).alias(
                "fund_matches"
            ),
            when(has_ticker, F.sum(pair_count)).alias("with_ticker"),
            when(~has_ticker, F.sum(pair_count)).alias("without_ticker"),
            when(has_ticker & is_ambiguous, 1).alias("ambiguous_tickers"),
            when(has_ticker & ~is_ambiguous, F.sum(pair_count)).alias("safe_matches"),
            when(has_ticker, F.sum(conflict_count)).alias("conflicts"),
        )
    )


def _match_type(by_class: Column) -> Column:
    return when(by_class, BY_CLASS_CNPJ).otherwise(BY_FUND_CNPJ)


def _review_status(issue_count: Column) -> Column:
    return when(issue_count == 0, APPROVED).otherwise(NEEDS_REVIEW)
