"""Queries that match exchange tickers to registry classes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fundwatch.jobs.registry import safe_matches, try_assign_tickers
from fundwatch.jobs.run import Run
from fundwatch.plans import identity, listing, matching
from fundwatch.schemas import (
    CLASS_SNAPSHOTS,
    FUND_SNAPSHOTS,
    LISTING_DETAILS,
    QUOTES,
    REGISTRY,
)
from fundwatch.sources.inputs import Inputs
from fundwatch.sources.scratch import checkpoint_df


def ticker_assignment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Assign unambiguously matched tickers and return each class with its previous and new ticker.

    A wrong ticker would value a fund using another fund's reports, so a ticker that matches multiple classes is
    not assigned, and a present class without an unambiguous match has its ticker cleared. If any class is matched
    more than once, nothing is updated and `applied` is false. Returns one row per class.
    """
    run = Run(spark, input_dir, output_dir, run_time)
    previous_registry_df = run.table(REGISTRY).read()
    applied = try_assign_tickers(run)
    assigned_df = matching.assign_tickers(
        previous_registry_df, safe_matches(run), applied
    )
    return assigned_df.select(
        "class_id", "is_present", "previous_ticker", "ticker", "match_type", "applied"
    )


def ticker_dry_run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a CSV preview of the ticker assignment, with conflicts and verdict, without modifying any table.

    Returns one row per proposed ticker-class pair, flagged if it would overwrite a different ticker, the ticker is
    ambiguous, or the class is matched more than once. Any flag requires manual review.
    """
    run = Run(spark, input_dir, output_dir)
    preview_df = matching.preview_assignment(
        _current_identifiers(run.inputs), run.inputs[REGISTRY]
    )
    run.hand_on("ticker_preview", preview_df)
    return preview_df


def listing_registry_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export current listings with no registry match to CSV without modifying any table.

    Returns one row per listing whose CNPJ is missing or matches no class or fund, present or absent. These are
    classless funds or data errors; `unmatched_name_candidates` suggests possible matches.
    """
    run = Run(spark, input_dir, output_dir)
    identifier_columns = ["id_fnet", "acronym", "trading_code", "cnpj"]
    listing_df = listing.get_current_listing(
        run.inputs[LISTING_DETAILS], [*identifier_columns, "fund_name"]
    )
    unmatched_df = matching.find_unmatched_listings(listing_df, run.inputs[REGISTRY])
    audit_df = checkpoint_df(
        unmatched_df.select(
            "response_id", *identifier_columns, "clean_cnpj", "fund_name"
        )
    )
    run.hand_on("unmatched_listings", audit_df)
    return audit_df


def listing_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join current listings to classes on class CNPJ, falling back to fund CNPJ.

    The exchange may publish either CNPJ. Returns one row per listing and present class before validation,
    including duplicates and rows with missing or ambiguous tickers.
    """
    inputs = Inputs(spark, input_dir)
    matches_df = matching.match_listings(_current_identifiers(inputs), inputs[REGISTRY])
    return matches_df.select(
        "response_id", "class_id", "fund_id", "cnpj", "ticker", "match_type"
    )


def ambiguous_tickers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find tickers that match multiple classes and are therefore never assigned automatically.

    This happens when a listed fund has multiple classes, or when listings share a ticker. Returns one row per
    ticker, with the candidate class ids for manual resolution.
    """
    inputs = Inputs(spark, input_dir)
    return matching.ambiguous_tickers(_current_identifiers(inputs), inputs[REGISTRY])


def match_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the share of listings that match the registry for each crawl date.

    Returns one row per crawl date, matching against both present and absent classes. `coverage_pct` is distinct
    matched CNPJs as a percentage of listing rows, so duplicate listings lower it.
    """
    inputs = Inputs(spark, input_dir)
    return matching.compute_match_coverage(_all_identifiers(inputs), inputs[REGISTRY])


def ticker_review(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize match counts, review status and the validation result for each crawl date.

    Returns the totals for `ticker_dry_run`, one row per crawl date. `verdict` is the stricter check and requires
    review on any conflict; `gate_passed` indicates whether `ticker_assignment` would apply the matches.
    """
    inputs = Inputs(spark, input_dir)
    return matching.summarise_assignment(_all_identifiers(inputs), inputs[REGISTRY])


def renamed_tickers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find funds whose ticker changed between crawls.

    Quotes are keyed by ticker, so a rename resets the fund's scoring history and leaves its older quotes without
    a valuation. Returns one row per CNPJ and crawl date, with the number of stored quotes orphaned by the rename.
    """
    inputs = Inputs(spark, input_dir)
    return matching.renamed_tickers(_all_identifiers(inputs), inputs[QUOTES])


def unmatched_name_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return up to three similarly named classes for each listing with no CNPJ match.

    Names are compared as token sets, excluding stop words common to fund names, and need a Jaccard similarity of
    at least 0.6. The ranking is exact. Candidates are for manual review only; no ticker is assigned.
    """
    inputs = Inputs(spark, input_dir)
    unmatched_df = matching.find_unmatched_listings(
        listing.get_current_listing(inputs[LISTING_DETAILS], ["cnpj", "fund_name"]),
        inputs[REGISTRY],
    )
    return identity.find_name_candidates(unmatched_df, inputs[REGISTRY])


def fund_identity_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster classes into connected components linked by shared fund ids, CNPJs or reused tickers.

    Links are followed transitively across the registry and all snapshots and crawls. Returns one row per class,
    with its cluster's minimum class id and size. Large clusters help explain ambiguous tickers.
    """
    inputs = Inputs(spark, input_dir)
    listing_df = listing.parse_responses(
        inputs[LISTING_DETAILS], matching.LISTING_COLUMNS
    )
    return identity.build_identity_clusters(
        inputs[REGISTRY], inputs[CLASS_SNAPSHOTS], inputs[FUND_SNAPSHOTS], listing_df
    )


def _current_identifiers(inputs: Inputs) -> DataFrame:
    return listing.with_clean_identifiers(
        listing.get_current_listing(inputs[LISTING_DETAILS], matching.LISTING_COLUMNS)
    )


def _all_identifiers(inputs: Inputs) -> DataFrame:
    return listing.with_clean_identifiers(
        listing.parse_responses(inputs[LISTING_DETAILS], matching.LISTING_COLUMNS)
    )
