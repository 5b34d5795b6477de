"""Queries over the exchange's fund listing and its source crawls."""

from pyspark.sql import DataFrame, SparkSession

from fundwatch.jobs.listing import extract_listing
from fundwatch.jobs.run import Run
from fundwatch.operators.profiling import column_profile
from fundwatch.plans import listing
from fundwatch.schemas import LISTING_DETAILS, LISTING_PAGES
from fundwatch.sources.inputs import Inputs
from fundwatch.sources.text_files import read_handoff

# Identifier and free-text columns that incorrect CSV options would corrupt.
_FRAGILE_COLUMNS = (
    "id_fnet",
    "trading_code",
    "trading_code_others",
    "cnpj",
    "fund_name",
    "fund_address",
    "segment",
    "share_holder_name",
)


def listing_extract(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the fund detail responses into the listing file and quarantine failed responses.

    Returns one row per response containing a valid, non-empty JSON object, with its values as unmodified strings.
    The listing and failures are written as CSV to the run's output. Rows with the latest crawl date form the
    current listing, which the ticker and quote steps depend on.
    """
    return extract_listing(Run(spark, input_dir, output_dir))


def listing_failures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the failed, empty and malformed fund detail responses, each with its failure reason.

    These are exactly the responses that `listing_extract` excludes, listed so that the requests can be retried.
    A failure is included even if a later retry succeeded.
    """
    return listing.failures(Inputs(spark, input_dir)[LISTING_DETAILS])


def listing_page_entries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode the exchange's paginated fund list into individual entries.

    Returns one row per page and position, including duplicates. A truncated page produces no rows, since its
    missing entries cannot be determined.
    """
    return listing.explode_page_entries(Inputs(spark, input_dir)[LISTING_PAGES])


def crawl_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each crawl's counts of declared funds, listed funds, fetched details and failures.

    A fund missing from the listing loses its ticker and quotes, so check this before a refresh. Returns one row per
    crawl; `complete` is true if the listed count matches the exchange's declared total and every fund has details.
    """
    inputs = Inputs(spark, input_dir)
    return listing.reconcile_crawls(inputs[LISTING_PAGES], inputs[LISTING_DETAILS])


def listing_ticker_issues(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find current listings with a missing or duplicate ticker.

    Returns one row per affected listing, including every occurrence of a duplicate ticker. A fund without a ticker
    gets no quotes, and a duplicate ticker may be left unassigned.
    """
    columns = ["trading_code", "id_fnet", "acronym", "cnpj", "fund_name"]
    return listing.find_ticker_issues(
        listing.get_current_listing(Inputs(spark, input_dir)[LISTING_DETAILS], columns)
    )


def listing_column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile every listing column for completeness and duplicates, by crawl date.

    Returns one row per crawl date and column, based on the raw extracted values. Comparing dates reveals schema
    drift, such as a dropped or renamed field. Duplicate counts treat all nulls as one value.
    """
    parsed_df = listing.parse_responses(Inputs(spark, input_dir)[LISTING_DETAILS])
    return column_profile(parsed_df, list(listing.DETAIL_KEYS), by=["crawl_date"])


def handoff_csv_round_trip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the listing as hand-off CSV and read it back as a downstream consumer would.

    Returns the identifier and free-text columns as read from the files. Quote characters, line breaks, accents,
    padding and leading zeros are preserved; the only change is that empty strings become null.
    """
    run = Run(spark, input_dir, output_dir)
    handoff_dir = run.hand_on(
        "listing", listing.parse_responses(run.inputs[LISTING_DETAILS])
    )
    return read_handoff(spark, handoff_dir, listing.LISTING_HANDOFF_SCHEMA).select(
        "response_id", "crawl_date", *_FRAGILE_COLUMNS
    )
