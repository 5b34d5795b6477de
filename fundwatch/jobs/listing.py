"""Step that extracts the listing file from the exchange's responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from fundwatch.functions.digests import content_digest
from fundwatch.jobs.run import Run, concurrently, once_per_run, step
from fundwatch.operators.profiling import column_profile
from fundwatch.plans import listing
from fundwatch.schemas import LISTING_DETAILS, TableSpec
from fundwatch.sources.scratch import checkpoint_df, materialize_lookup_keys

_REPORTED_COLUMNS = ("id_fnet", "trading_code", "cnpj", "segment")
# Metadata-only table: records the digest of the last exported responses and the run that exported them.
_HANDOFF_TABLE = TableSpec("listing_handoff", columns={}, key=())


@step("listing_extract")
def extract_listing(run: Run) -> DataFrame:
    """Write the flattened listing and the failed responses to separate outputs, and return the listing."""
    return _hand_off_listing(run)


@step("listing_extract")
def update_listing(run: Run) -> None:
    """Extract the listing unless an earlier run exported identical responses, in which case log that run's ID."""
    handoff_table = run.table(_HANDOFF_TABLE)
    if handoff_table.exists and handoff_table.marks["digest"] == listing_digest(run):
        run.report(inputs_unchanged=True, handed_on_by=handoff_table.marks["run"])
    else:
        concurrently(
            run.spark, lambda: _hand_off_listing(run), lambda: listing_digest(run)
        )
        handoff_table.advance({"digest": listing_digest(run), "run": run.id})


@once_per_run
def listing_digest(run: Run) -> str:
    """Return the content digest of the exchange's responses in the input directory."""
    return (
        run.inputs[LISTING_DETAILS]
        .agg(content_digest(*LISTING_DETAILS.columns))
        .first()[0]
    )


@once_per_run
def listed_tickers(run: Run) -> DataFrame:
    """Return the currently listed tickers, materialized so that quote lines can be joined to them without a shuffle."""
    return materialize_lookup_keys(
        listing.get_distinct_tickers(
            listing.get_current_listing(run.inputs[LISTING_DETAILS], ["trading_code"])
        )
    )


def _hand_off_listing(run: Run) -> DataFrame:
    responses_df = run.inputs[LISTING_DETAILS]
    listing_df = checkpoint_df(listing.parse_responses(responses_df))
    totals_df = listing_df.agg(
        count("*").alias("collected"),
        (responses_df.agg(count("*")).scalar() - count("*")).alias("failed"),
    )
    profile_df = column_profile(listing_df, _REPORTED_COLUMNS)
    concurrently(
        run.spark,
        lambda: run.hand_on("listing", listing_df),
        lambda: run.hand_on("listing_failures", listing.failures(responses_df)),
        lambda: run.report(totals_df),
        lambda: run.report(columns=[row.asDict() for row in profile_df.collect()]),
    )
    return listing_df
