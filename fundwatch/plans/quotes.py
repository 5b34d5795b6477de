"""Parse the exchange's fixed-width quote files, filter them to listed funds and validate each file.

`tickers` should be a materialized DataFrame. Spark then knows its actual size and broadcasts it only if it is
small; otherwise Spark can split the skewed partitions of a ticker that dominates the feed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    struct,
    substring,
    timestamp_seconds,
    trim,
    trunc,
    unhex,
    unix_date,
    unix_seconds,
    when,
    xxhash64,
)

from fundwatch.functions.numbers import sum_money, sum_counts
from fundwatch.functions.parsing import money_from_cents, parse_compact_date
from fundwatch.functions.text import trimmed
from fundwatch.operators.gates import count_violations
from fundwatch.operators.joins import join_lookup
from fundwatch.operators.merge import changed_fields
from fundwatch.operators.selection import with_columns_once
from fundwatch.schemas import QUOTE_FIGURES, QUOTE_KEY, QUOTE_RECORD

QUOTE_RECORD_TYPE = "01"
# Start position (1-based) and width of each field in the exchange's record layout.
DATE_FIELD = (3, 8)
TEXT_FIELDS = {
    "bdi_code": (11, 2),
    "ticker": (13, 12),
    "market_type": (25, 3),
    "short_name": (28, 12),
    "specification": (40, 10),
}
NUMBER_FIELDS = {
    "open": (57, 13),
    "high": (70, 13),
    "low": (83, 13),
    "close": (109, 13),
    "trades": (148, 5),
    "turnover": (171, 18),
}
# Each line is split once into a prefix containing the text fields and the numeric section that follows it.
_PREFIX_WIDTH = NUMBER_FIELDS["open"][0] - 1
_NUMBERS_WIDTH = sum(NUMBER_FIELDS["turnover"]) - 1 - _PREFIX_WIDTH
# Matches text whose only whitespace is the ASCII space.
_PLAIN_TEXT_PATTERN = r"\A[ -~À-ÿ]*+\z"

LATE_AFTER_DAYS = 3


def decode_lines(lines: DataFrame) -> DataFrame:
    """Replace `raw_line` with the twelve typed fields, keeping every line.

    `is_quote` flags quote records, and `is_parsed` flags those whose six numeric fields are all valid. An invalid
    date becomes null and does not affect `is_parsed`.
    """
    split_lines = lines.withColumn(
        "_head", substring("raw_line", 1, _PREFIX_WIDTH)
    ).withColumns(
        {
            **{
                name: trim(substring("_head", *span))
                for name, span in TEXT_FIELDS.items()
            },
            "_date": substring("_head", *DATE_FIELD),
            "_numbers": _number_bytes(col("raw_line"), col("_head")),
            "_is_plain": col("_head").rlike(_PLAIN_TEXT_PATTERN),
        }
    )
    numeric_fields = {
        name: substring("_numbers", start - _PREFIX_WIDTH, width)
        .cast("string")
        .try_cast("bigint")
        for name, (start, width) in NUMBER_FIELDS.items()
    }
    fields = {
        "trade_date": parse_compact_date("_date"),
        # Trimming all Unicode whitespace is slow, so only do it for the rare lines that may need it.
        **{
            name: when(col("_is_plain"), col(name)).otherwise(trimmed(name))
            for name in TEXT_FIELDS
        },
        **{
            name: col(name) if name == "trades" else money_from_cents(col(name))
            for name in numeric_fields
        },
    }
    is_parsed = is_quote = coalesce(_is_quote("_head"), lit(False))
    for name in numeric_fields:
        is_parsed &= isnotnull(name)
    return with_columns_once(split_lines, numeric_fields).select(
        *[name for name in lines.columns if name != "raw_line"],
        *[fields[name].alias(name) for name in QUOTE_RECORD],
        is_quote.alias("is_quote"),
        is_parsed.alias("is_parsed"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Return the successfully parsed quote records as typed fields, preserving the other columns of `lines`."""
    return (
        decode_lines(lines.filter(_is_quote("raw_line")))
        .filter("is_parsed")
        .drop("is_quote", "is_parsed")
    )


def listed_quotes(lines: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return the parsed quote records for the given tickers, filtering out other instruments before parsing."""
    ticker = trimmed(substring("raw_line", *TEXT_FIELDS["ticker"]))
    return parse_lines(lines.join(tickers, ticker == tickers["ticker"], "left_semi"))


def file_gate(lines: DataFrame, tickers: DataFrame) -> DataFrame:
    """Compute validation metrics per file. A file fails if a listed quote has a null date or a duplicate key."""
    decoded = decode_lines(lines).join(
        tickers.withColumn("is_listed", lit(True)), "ticker", "left"
    )
    is_listed_quote = col("is_parsed") & col("is_listed")
    per_quote = decoded.groupBy(
        "file_id",
        when(is_listed_quote, col("ticker")).alias("ticker"),
        when(is_listed_quote, col("trade_date")).alias("trade_date"),
    ).agg(
        count("*").alias("lines"),
        count_if(col("is_quote") & ~col("is_parsed")).alias("dropped"),
    )
    line_count = col("lines")
    is_listed = isnotnull("ticker")
    has_date = isnotnull("trade_date")
    return (
        per_quote.groupBy("file_id")
        .agg(
            F.sum(line_count).alias("line_count"),
            F.sum("dropped").alias("dropped_lines"),
            sum_counts(when(is_listed, line_count)).alias("listed_rows"),
            count_distinct("ticker").alias("tickers"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            sum_counts(when(is_listed & ~has_date, line_count)).alias("null_dates"),
            sum_counts(when(has_date & (line_count > 1), line_count)).alias(
                "repeated_rows"
            ),
        )
        .withColumn("passed", col("null_dates") + col("repeated_rows") == 0)
    )


def find_invalid_files(quotes: DataFrame) -> DataFrame:
    """Find the files that fail `file_gate`, using only their listed quotes. No rows are loaded from these files."""
    row_count = col("count")
    has_date = isnotnull("trade_date")
    error_counts = [
        sum_counts(when(~has_date, row_count)).alias("null_dates"),
        sum_counts(when(has_date, row_count)).alias("repeated_rows"),
    ]
    return _find_invalid_keys(quotes).groupBy("file_id").agg(*error_counts)


def with_faults(quotes: DataFrame) -> DataFrame:
    """Add each listed quote's file validation error as `fault`: "null_date", "repeated_key" or null."""
    joined = join_lookup(quotes, _find_invalid_keys(quotes), ["file_id", *QUOTE_KEY])
    validation_error = when(isnull("trade_date"), "null_date").when(
        isnotnull("count"), "repeated_key"
    )
    return joined.select(*quotes.columns, validation_error.alias("fault"))


def build_ticker_index(
    lines: DataFrame, rejected_quotes: DataFrame, tickers: DataFrame
) -> DataFrame:
    """Build an inverted index (ticker, file_id, is_faulty) of tickers whose listing status affects a file's load.

    It covers unlisted tickers that were skipped and listed tickers that caused their file to fail validation.
    """
    file_tickers = lines.filter(_is_quote("raw_line")).select(
        "file_id", substring("raw_line", *TEXT_FIELDS["ticker"])
    )
    file_tickers = (
        file_tickers.toDF("file_id", "ticker")
        .distinct()
        .withColumn("ticker", trimmed("ticker"))
    )
    unlisted_tickers = file_tickers.join(tickers, "ticker", "left_anti").withColumn(
        "is_faulty", lit(False)
    )
    failed_tickers = (
        _find_invalid_keys(rejected_quotes)
        .select("ticker", "file_id", lit(True).alias("is_faulty"))
        .distinct()
    )
    return failed_tickers.unionByName(unlisted_tickers)


def mark_files_for_reload(
    files: DataFrame, ticker_index: DataFrame, tickers: DataFrame
) -> DataFrame:
    """Set `is_due` for files affected by changes to the listed tickers. `files` includes their ledger entries.

    A loaded file is due if it has a newly listed ticker, and a rejected file if no failed ticker is still listed.
    """
    listed_by_file = ticker_index.join(tickers, "ticker", "left_semi").groupBy(
        "file_id", "reading"
    )
    file_flags = listed_by_file.agg(
        bool_or("is_faulty").alias("fails"), bool_or(~col("is_faulty")).alias("gains")
    )
    needs_reload = when(
        col("outcome") == "rejected", expr("fails IS NOT TRUE")
    ).otherwise(expr("gains IS TRUE"))
    joined = files.join(file_flags, ["file_id", "reading"], "left")
    return joined.withColumn("is_due", col("is_due") | needs_reload).select(
        *files.columns
    )


def check_first_load(table: DataFrame, loaded: DataFrame) -> DataFrame:
    """Check that a previously empty table has exactly one row per loaded key."""
    key_count = loaded.agg(count_distinct("ticker", "trade_date")).scalar()
    return count_violations(
        table, row_count_differs_from_keys=F.abs(count("*") - key_count)
    )


def find_corrections(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return one row per stored quote value that `incoming` would change. `incoming` must have one row per key."""
    values = struct(*QUOTE_FIGURES)
    joined = stored.select(*QUOTE_KEY, values.alias("old")).join(
        incoming.select(*QUOTE_KEY, "file_id", values.alias("new")), list(QUOTE_KEY)
    )
    return joined.select(
        *QUOTE_KEY,
        "file_id",
        inline(changed_fields(col("old"), col("new"), QUOTE_FIGURES)),
    )


def summarise_hourly_feed(lines: DataFrame) -> DataFrame:
    """Count total, malformed and late lines per UTC landing hour, regardless of the Spark session time zone."""
    landed_seconds = unix_seconds("landed_at")
    landed_epoch_day = floor(landed_seconds / 86_400)
    trade_date = when(col("is_parsed"), col("trade_date"))
    return (
        decode_lines(lines)
        .groupBy(
            timestamp_seconds(landed_seconds - pmod(landed_seconds, 3_600)).alias(
                "hour_start"
            )
        )
        .agg(
            count("*").alias("line_count"),
            count_if("is_parsed").alias("parsed_lines"),
            count_if(col("is_quote") & ~col("is_parsed")).alias("dropped_lines"),
            count_if(col("is_parsed") & trade_date.isNull()).alias("null_dates"),
            count_if(landed_epoch_day - unix_date(trade_date) > LATE_AFTER_DAYS).alias(
                "late_lines"
            ),
            F.max(trade_date).alias("newest_session"),
        )
    )


def market_profile(quotes: DataFrame) -> DataFrame:
    """Compute line counts, distinct tickers, and total and median turnover per market, monthly and overall.

    Quotes are scanned once into monthly sketches, which are merged for the totals. Distinct counts are accurate
    to about 1 percent, and the median's rank error is a small fraction of a percent.
    """
    monthly = (
        quotes.groupBy("market_type", trunc("trade_date", "month").alias("month"))
        .agg(
            count("trade_date").alias("line_count"),
            F.sum("turnover").alias("turnover"),
            # Hash first because the HLL sketch ignores empty strings.
            hll_sketch_agg(xxhash64("ticker"), 14).alias("tickers"),
            kll_sketch_agg_double(col("turnover").cast("double"), 2_000).alias(
                "turnovers"
            ),
        )
        .filter("line_count > 0")
    )
    periods = array(substring(col("month").cast("string"), 1, 7), lit("all"))
    median = kll_sketch_get_quantile_double(
        kll_merge_agg_double("turnovers", 2_000), lit(0.5)
    )
    return (
        monthly.withColumn("period", explode(periods))
        .groupBy("market_type", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            sum_money("turnover").alias("turnover"),
            hll_sketch_estimate(hll_union_agg("tickers")).alias("tickers"),
            median.alias("median_turnover"),
        )
    )


def _find_invalid_keys(quotes: DataFrame) -> DataFrame:
    return (
        quotes.groupBy("file_id", *QUOTE_KEY)
        .count()
        .filter("trade_date IS NULL OR count > 1")
    )


def _is_quote(line_column: str) -> Column:
    return col(line_column).startswith(QUOTE_RECORD_TYPE)


def _number_bytes(line: Column, prefix: Column) -> Column:
    """Return the numeric section after the prefix with one byte per character, so slicing needs no UTF-8 scan.

    The section is almost always all digits, which `unhex` checks much faster than a regex, and the raw bytes
    are used as is. Otherwise whitespace is normalized to a space and any other character except digits and
    signs becomes a question mark, so that a cast succeeds only for valid numbers.
    """
    raw_bytes = substring(line.cast("binary"), octet_length(prefix) + 1, _NUMBERS_WIDTH)
    text = substring(line, _PREFIX_WIDTH + 1, _NUMBERS_WIDTH)
    cleaned = regexp_replace(regexp_replace(text, r"(?U)\s", " "), r"[^0-9+\- ]", "?")
    return when(unhex(raw_bytes.cast("string")).isNotNull(), raw_bytes).otherwise(
        cleaned.cast("binary")
    )
