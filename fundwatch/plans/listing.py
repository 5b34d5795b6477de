"""The exchange's fund listing, flattened from the JSON responses of a crawl."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from fundwatch.functions.json_text import (
    is_empty_json,
    is_valid_json,
    object_flags,
    parse_object,
    quote_numbers,
    unquote_numbers,
)
from fundwatch.functions.numbers import sum_counts
from fundwatch.functions.text import blank_to_null, cleaned_cnpj
from fundwatch.operators.joins import join_lookup
from fundwatch.operators.profiling import union_by_name
from fundwatch.operators.selection import filter_latest_date, with_columns_once
from fundwatch.vocabulary import EMPTY_RESPONSE

# Maps each listing column to its JSON key in the exchange's fund detail response.
DETAIL_KEYS = {
    "id_fnet": "idFNET",
    "type_fnet": "typeFNET",
    "type": "type",
    "type_name": "typeName",
    "acronym": "acronym",
    "trading_name": "tradingName",
    "trading_code": "tradingCode",
    "trading_code_others": "tradingCodeOthers",
    "cnpj": "cnpj",
    "classification": "classification",
    "website": "webSite",
    "fund_address": "fundAddress",
    "fund_phone_ddd": "fundPhoneNumberDDD",
    "fund_phone": "fundPhoneNumber",
    "position_manager": "positionManager",
    "manager_name": "managerName",
    "fund_name": "fundName",
    "quota_count": "quotaCount",
    "quota_date_approved": "quotaDateApproved",
    "segment": "segment",
    "share_holder_name": "shareHolder.shareHolderName",
    "share_holder_email": "shareHolder.shareHolderEmail",
}
_SHAREHOLDER_SCHEMA = "struct<shareHolderName: string, shareHolderEmail: string>"
LISTING_HANDOFF_SCHEMA = {
    "response_id": "bigint",
    "crawl_date": "date",
    **dict.fromkeys(DETAIL_KEYS, "string"),
}


def parse_responses(
    responses: DataFrame, columns: Sequence[str] = tuple(DETAIL_KEYS)
) -> DataFrame:
    """Flatten each successful response into one row, parsing only the JSON keys needed for `columns`."""
    keys = [DETAIL_KEYS[name] for name in columns]
    fields = {
        key.partition(".")[0]: _SHAREHOLDER_SCHEMA if "." in key else "string"
        for key in keys
    }
    fetched = responses.filter(isnull("fetch_error")).withColumn(
        "body", quote_numbers("body")
    )
    parsed = with_columns_once(
        fetched, {"detail": parse_object("body", fields)}
    ).filter(isnotnull("detail"))
    flattened_cols = [
        unquote_numbers(f"detail.{key}").alias(name) for name, key in zip(columns, keys)
    ]
    return parsed.select("response_id", "crawl_date", *flattened_cols)


def get_current_listing(responses: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the current listing, parsed from the successful responses of the latest crawl date."""
    return parse_responses(filter_latest_date(responses, "crawl_date"), columns)


def with_clean_identifiers(listing: DataFrame) -> DataFrame:
    """Clean `cnpj` and replace `trading_code` with a trimmed `ticker`, which is null if blank."""
    cleaned = with_columns_once(
        listing,
        {"clean_cnpj": cleaned_cnpj("cnpj"), "ticker": blank_to_null("trading_code")},
    )
    return cleaned.drop("cnpj", "trading_code").withColumnRenamed("clean_cnpj", "cnpj")


def get_distinct_tickers(listing: DataFrame) -> DataFrame:
    """Return the distinct non-blank tickers in the listing."""
    return (
        listing.select(blank_to_null("trading_code").alias("ticker"))
        .dropna()
        .distinct()
    )


def failures(responses: DataFrame) -> DataFrame:
    """Return exactly the responses that `parse_responses` drops, each with its failure reason."""
    has_fetch_error = isnotnull("fetch_error")
    is_empty = is_empty_json("body")
    error = (
        when(has_fetch_error, col("fetch_error"))
        .when(is_empty, EMPTY_RESPONSE)
        .when(is_valid_json("body"), "The body is JSON but not an object")
        .otherwise("The body is not valid JSON")
    )
    return responses.filter(~_is_successful_response()).select(
        "response_id",
        "crawl_date",
        "id_fnet",
        "acronym",
        when(has_fetch_error, "fetch_error")
        .when(is_empty, "empty")
        .otherwise("invalid")
        .alias("reason"),
        error.alias("error"),
    )


def explode_page_entries(pages: DataFrame) -> DataFrame:
    """Explode each fund list page's `results` array into one row per entry. Truncated pages produce no rows."""
    page = parse_object("quoted", {"results": "array<string>"})
    parsed = with_columns_once(
        pages.withColumn("quoted", quote_numbers("body")),
        {"page": page, "objects": object_flags("body", "results")},
    )
    exploded = parsed.select("*", posexplode("page.results").alias("index", "entry"))
    entry = when(
        get("objects", col("index")), from_json("entry", "id string, acronym string")
    )
    return exploded.withColumn("entry", entry).select(
        "page_id",
        (col("index") + 1).alias("position"),
        "crawl_id",
        "page_number",
        unquote_numbers("entry.id").alias("id_fnet"),
        unquote_numbers("entry.acronym").alias("acronym"),
    )


def reconcile_crawls(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Check that each crawl listed the declared number of funds and got a successful detail response for each one."""
    declared_count = parse_object("body", {"page": "struct<totalRecords: bigint>"})[
        "page"
    ]["totalRecords"]
    events = union_by_name(
        [
            pages.select("crawl_id", declared_count.alias("declared")),
            explode_page_entries(pages).select(
                "crawl_id", "id_fnet", lit(1).alias("entry")
            ),
            responses.select(
                "crawl_id",
                "id_fnet",
                _is_successful_response().cast("int").alias("success"),
            ),
        ]
    )
    per_fund = events.groupBy("crawl_id", "id_fnet").agg(
        F.max("declared").alias("declared"),
        count("entry").alias("entries"),
        sum_counts("success").alias("details"),
        count("success").alias("responses"),
    )
    is_listed = isnotnull("id_fnet") & (col("entries") > 0)
    per_crawl = per_fund.groupBy("crawl_id").agg(
        F.max("declared").alias("declared_records"),
        F.sum("entries").alias("listed_entries"),
        count_if(is_listed).alias("listed_funds"),
        F.sum("details").alias("details"),
        F.sum(col("responses") - col("details")).alias("failures"),
        count_if(is_listed & (col("details") == 0)).alias("funds_without_detail"),
    )
    all_listed = col("listed_funds").eqNullSafe(col("declared_records"))
    return per_crawl.withColumn(
        "complete", all_listed & (col("funds_without_detail") == 0)
    )


def find_ticker_issues(listing: DataFrame) -> DataFrame:
    """Return the listing rows with a missing or duplicate ticker."""
    with_ticker = listing.withColumn("ticker", blank_to_null("trading_code"))
    duplicate_tickers = (
        with_ticker.groupBy("ticker")
        .agg(count("*").alias("ticker_rows"))
        .filter("ticker_rows > 1")
    )
    issue = when(isnull("ticker"), "missing").when(
        isnotnull("ticker_rows"), "duplicate"
    )
    return (
        join_lookup(with_ticker, duplicate_tickers, ["ticker"])
        .withColumn("issue", issue)
        .dropna(subset="issue")
        .select(
            "response_id",
            "issue",
            "ticker",
            "ticker_rows",
            "id_fnet",
            "acronym",
            "cnpj",
            "fund_name",
        )
    )


def _is_successful_response() -> Column:
    return isnull("fetch_error") & parse_object("body", {}).isNotNull()
