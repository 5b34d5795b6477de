"""Join quotes to fund reports to compute price-to-book and related valuation metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_first,
    col,
    count,
    datediff,
    desc,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    trunc,
    when,
    zeroifnull,
)

from fundwatch.functions.numbers import (
    change_pct,
    finite,
    sum_money,
    safe_divide,
    round_half_up,
)
from fundwatch.functions.parsing import parse_date
from fundwatch.functions.text import blank_to_null
from fundwatch.operators.joins import asof_join, join_lookup
from fundwatch.operators.order_statistics import aggregate_with_percentiles, with_rank
from fundwatch.operators.selection import first_per_key
from fundwatch.plans.fundamentals import SUBMISSION_ORDER
from fundwatch.schemas import MONEY_TOTAL, QUOTE_KEY, VALUATION
from fundwatch.sources.scratch import checkpoint_df

STALE_AFTER_DAYS = 92


def map_tickers_to_classes(registry: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of each ticker's class, excluding tickers that map to multiple present classes."""
    return (
        registry.filter(col("is_present") & isnotnull("ticker"))
        .groupBy("ticker")
        .agg(
            count("*").alias("classes"), *[F.max(name).alias(name) for name in columns]
        )
        .filter("classes = 1")
        .drop("classes")
    )


def with_class(quotes: DataFrame, registry: DataFrame, *columns: str) -> DataFrame:
    """Add the given columns of each row's class; null if its ticker has no class."""
    return quotes.join(map_tickers_to_classes(registry, *columns), "ticker", "left")


def with_valuation(
    quotes: DataFrame, registry: DataFrame, fundamentals: DataFrame
) -> DataFrame:
    """Set the five valuation columns from the class's latest report dated on or before each quote.

    Existing values are overwritten, so none can go stale. A report is effective from its reference date;
    use `with_point_in_time_valuation` to account for the filing date.

    The join key is the ticker rather than the CNPJ. This lets the join share its single shuffle with the
    per-ticker windows, and avoids skew from null CNPJs or CNPJs with many tickers.
    """
    reports = _join_tickers(fundamentals, registry).selectExpr(
        "ticker",
        "reference_date AS fundamentals_date",
        "nav_per_share",
        "dividend_yield",
        "holders",
    )
    joined = asof_join(
        quotes.drop(*VALUATION), reports, "ticker", "trade_date", "fundamentals_date"
    )
    return joined.withColumn("price_to_book", _price_to_book())


def find_remapped_tickers(old_registry: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the tickers whose class CNPJ was added, removed or changed between two versions of the registry."""
    old_mapping = map_tickers_to_classes(old_registry, "class_cnpj")
    new_mapping = map_tickers_to_classes(registry, "class_cnpj")
    joined = old_mapping.toDF("ticker", "old_cnpj").join(new_mapping, "ticker", "full")
    return joined.filter("NOT old_cnpj <=> class_cnpj").select("ticker")


def find_stale_tickers(
    remapped_tickers: DataFrame, registry: DataFrame, changed_reports: DataFrame
) -> DataFrame:
    """Return (ticker, since) for tickers whose valuations may have changed on or after `since`.

    A remapped ticker's entire history is stale, so its `since` is null.
    """
    report_dates = _join_tickers(changed_reports, registry).select(
        "ticker", "reference_date"
    )
    invalidations = report_dates.union(
        remapped_tickers.select("ticker", lit(None))
    ).toDF("ticker", "since")
    return first_per_key(invalidations, ["ticker"], [asc_nulls_first("since")])


def get_quoted_classes(quotes: DataFrame, registry: DataFrame) -> DataFrame:
    """Return (class_cnpj, since) for each class with quotes, where `since` is its earliest trade date."""
    tickers = quotes.groupBy("ticker").agg(F.min("trade_date").alias("since"))
    joined = tickers.join(map_tickers_to_classes(registry, "class_cnpj"), "ticker")
    return joined.groupBy("class_cnpj").agg(F.min("since").alias("since"))


def build_report_timeline(
    recent_reports: DataFrame, classes: DataFrame, max_reports: int
) -> DataFrame:
    """Return the recent reports for the classes from `get_quoted_classes`.

    `recent_reports` has `max_reports` rows per class, or all of its reports if it has fewer. `reaches_back` flags
    classes whose quotes need older reports for valuation.
    """
    by_class = Window.partitionBy("class_cnpj")
    may_have_older = count("*").over(by_class) >= max_reports
    starts_after_first_quote = F.min("reference_date").over(by_class) > col("since")
    return recent_reports.join(classes, "class_cnpj").withColumn(
        "reaches_back", may_have_older & starts_after_first_quote
    )


def refresh_valuations(
    indicators: DataFrame, registry: DataFrame, fundamentals: DataFrame
) -> DataFrame:
    """Recompute each row's valuation and set `differs` to whether it changed."""
    tickers = registry.join(
        indicators.select("ticker").distinct(), "ticker", "left_semi"
    )
    refreshed = with_valuation(
        indicators.withColumn("old", struct(*VALUATION)), tickers, fundamentals
    )
    return refreshed.withColumn("differs", struct(*VALUATION) != col("old")).drop("old")


def find_valuation_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the indicator rows whose report columns differ between two versions of the table."""
    report = struct("fundamentals_date", "nav_per_share", "dividend_yield", "holders")
    old_valuations = before.select(
        *QUOTE_KEY, report.alias("old"), col("price_to_book").alias("old_price_to_book")
    )
    return (
        after.join(old_valuations, list(QUOTE_KEY))
        .filter(report != col("old"))
        .selectExpr(
            *QUOTE_KEY,
            *VALUATION,
            "old.fundamentals_date AS old_fundamentals_date",
            "old_price_to_book",
        )
    )


def with_point_in_time_valuation(
    quotes: DataFrame, registry: DataFrame, reports: DataFrame
) -> DataFrame:
    """Value each quote using only the typed report versions filed on or before its trade date.

    Reports are ranked by reference date, then version, so a late restatement never supersedes a newer month.
    """
    precedence = ["fundamentals_date", *SUBMISSION_ORDER]
    filings = reports.select(
        "class_cnpj",
        col("reference_date").alias("fundamentals_date"),
        parse_date("data_entrega").alias("filed_on"),
        *SUBMISSION_ORDER,
        "nav_per_share",
    ).dropna(subset="filed_on")
    latest_per_day = first_per_key(
        filings.withColumn("usable_from", greatest("fundamentals_date", "filed_on")),
        ["class_cnpj", "usable_from"],
        [desc(name) for name in precedence],
    )
    candidates = _join_tickers(latest_per_day, registry).drop("class_cnpj")
    valuations = asof_join(
        quotes.select(*QUOTE_KEY, "close"),
        candidates,
        "ticker",
        "trade_date",
        "usable_from",
        precedence,
    )
    return (
        with_class(valuations, registry, "class_cnpj")
        .withColumn("price_to_book", _price_to_book())
        .select(
            *QUOTE_KEY,
            "class_cnpj",
            "fundamentals_date",
            "filed_on",
            "version",
            "nav_per_share",
            "price_to_book",
        )
    )


def compute_valuation_coverage(valuations: DataFrame) -> DataFrame:
    """Aggregate each session's quote count and turnover by state: valued, or the reason for having no valuation."""
    state = (
        when(isnull("class_cnpj"), "no_class")
        .when(isnull("fundamentals_date"), "no_report")
        .when(zeroifnull("nav_per_share") == 0, "no_nav")
        .when(datediff("trade_date", "fundamentals_date") > STALE_AFTER_DAYS, "stale")
        .otherwise("valued")
    )
    return (
        valuations.groupBy("trade_date", state.alias("state"))
        .agg(count("*").alias("quotes"), sum_money("turnover").alias("turnover"))
        .withColumn(
            "quote_share",
            col("quotes") / F.sum("quotes").over(Window.partitionBy("trade_date")),
        )
    )


def rank_against_peers(valuations: DataFrame) -> DataFrame:
    """Rank positive price-to-book ratios within each session and `segment`, and compare them with the median."""
    peer_group = ["trade_date", "segment"]
    ratios = checkpoint_df(
        valuations.filter("price_to_book > 0")
        .withColumns(
            {
                "segment": blank_to_null("segment"),
                "price_to_book": round_half_up("price_to_book", 4),
            }
        )
        .select(*QUOTE_KEY, "segment", "price_to_book")
        .dropna(subset="segment")
    )
    medians = aggregate_with_percentiles(
        ratios,
        peer_group,
        "price_to_book",
        {"segment_median": 0.5},
        [count("*").alias("peers")],
    )
    return (
        join_lookup(
            with_rank(ratios, peer_group, "price_to_book", "cheapness_rank"),
            medians,
            peer_group,
        )
        .select(*ratios.columns, "peers", "cheapness_rank", "segment_median")
        .withColumn("relative_value", safe_divide("price_to_book", "segment_median"))
    )


def monthly_comparison(
    quotes: DataFrame, registry: DataFrame, fundamentals: DataFrame
) -> DataFrame:
    """Join each ticker's monthly OHLC bar and return to the fund's report for the same month."""
    bars = quotes.groupBy("ticker", trunc("trade_date", "month").alias("month")).agg(
        count("*").alias("sessions"),
        min_by("open", "trade_date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "trade_date").alias("close"),
        F.sum("turnover").cast(MONEY_TOTAL).alias("turnover"),
    )
    by_month = Window.partitionBy("ticker").orderBy("month")
    is_consecutive = lag("month").over(by_month) == add_months("month", -1)
    market_return = when(
        is_consecutive, change_pct("close", lag("close").over(by_month))
    )
    reports = first_per_key(
        _join_tickers(fundamentals, registry).withColumn(
            "month", trunc("reference_date", "month")
        ),
        ["ticker", "month"],
        [desc("reference_date")],
    )
    return (
        bars.withColumn("market_return_pct", market_return)
        .join(reports, ["ticker", "month"], "left")
        .select(
            *bars.columns,
            "market_return_pct",
            (100 * col("effective_return")).alias("reported_return_pct"),
            _price_to_book().alias("price_to_book"),
            safe_divide("turnover", "net_assets").alias("turnover_ratio"),
        )
    )


def _join_tickers(reports: DataFrame, registry: DataFrame) -> DataFrame:
    return reports.join(map_tickers_to_classes(registry, "class_cnpj"), "class_cnpj")


def _price_to_book() -> Column:
    return finite(safe_divide("close", "nav_per_share"))
