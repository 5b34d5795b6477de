"""Monthly fund reports: parsing, restatements, NAV validation and trailing metrics."""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    desc_nulls_last,
    isnotnull,
    isnull,
    last_day,
    least,
    lit,
    max_by,
    month,
    months_between,
    product,
    struct,
    trunc,
    try_divide,
    when,
    year,
    zeroifnull,
)

from fundwatch.functions.numbers import (
    exceeds,
    finite,
    safe_divide,
    round_half_up,
    sum_counts,
)
from fundwatch.functions.parsing import (
    parse_count,
    parse_date,
    parse_money,
    parse_number,
)
from fundwatch.functions.text import CNPJ_LENGTH, whole_cnpj
from fundwatch.operators.gates import count_violations
from fundwatch.operators.joins import join_lookup, composite_key
from fundwatch.operators.profiling import union_by_name
from fundwatch.operators.selection import (
    global_max,
    filter_latest_date,
    alias_columns,
    top_k,
    top_k_per_key,
    with_columns_once,
)
from fundwatch.schemas import REPORT_FIGURES, REPORT_HANDOFF, REPORT_KEY
from fundwatch.settings import DEFAULT_NAV_TOLERANCE, NavTolerance

# Maps each metric to its parser and its source column in the regulator's report file.
METRIC_SOURCES = {
    "holders": (parse_count, "total_numero_cotistas"),
    "total_assets": (parse_money, "valor_ativo"),
    "net_assets": (parse_money, "patrimonio_liquido"),
    "shares_issued": (parse_number, "cotas_emitidas"),
    "nav_per_share": (parse_number, "valor_patrimonial_cotas"),
    "effective_return": (parse_number, "percentual_rentabilidade_efetiva_mes"),
    "nav_return": (parse_number, "percentual_rentabilidade_patrimonial_mes"),
    "dividend_yield": (parse_number, "percentual_dividend_yield_mes"),
    "amortization": (parse_number, "percentual_amortizacao_cotas_mes"),
}
# Sort key for a report's submissions. The highest value identifies the latest one.
SUBMISSION_ORDER = ("version", "file_id", "row_ord")


def with_keys(reports: DataFrame) -> DataFrame:
    """Add the parsed key and version columns to raw report rows.

    A CNPJ without exactly 14 digits becomes null rather than being padded, so that validation catches it. A
    missing or invalid version defaults to 0.
    """
    keys = {
        "class_cnpj": whole_cnpj("cnpj_fundo_classe"),
        "reference_date": parse_date("data_referencia"),
        "version": coalesce(parse_number("versao"), lit(0.0)),
    }
    return with_columns_once(reports, keys)


def with_metrics(reports: DataFrame) -> DataFrame:
    """Add the nine parsed metric columns to raw report rows."""
    return reports.withColumns(
        {name: parse(source) for name, (parse, source) in METRIC_SOURCES.items()}
    )


def is_valid() -> Column:
    """Return a predicate that is true when both parsed key columns are non-null."""
    return isnotnull("class_cnpj") & isnotnull("reference_date")


def parse_valid_reports(reports: DataFrame) -> DataFrame:
    """Parse the raw report rows that have a valid key, across all files and versions."""
    return with_metrics(with_keys(reports).filter(is_valid()))


def get_latest_submissions(
    reports: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate raw reports to the latest row by `order_cols` per report key and `group_cols`, then parse it.

    All metrics come from that row and are parsed only after deduplication. `submissions` counts the report's
    input rows. Invalid rows are retained, grouped under their null keys.
    """
    raw_cols = [source for _, source in METRIC_SOURCES.values()]
    return with_metrics(
        _deduplicate_reports(
            with_keys(reports), group_cols, order_cols, raw_cols, count("*")
        )
    ).drop(*raw_cols)


def get_latest_per_file(reports: DataFrame) -> DataFrame:
    """Return the latest version of each raw report within each file."""
    return get_latest_submissions(reports, ["file_id"], ["version", "row_ord"])


def merge_submissions(*partial_results: DataFrame) -> DataFrame:
    """Merge `get_latest_submissions` results across all files, as if their inputs were deduplicated together."""
    return _deduplicate_reports(
        union_by_name(partial_results),
        [],
        SUBMISSION_ORDER,
        list(REPORT_FIGURES),
        F.sum("submissions"),
    )


def with_nav_check(
    reports: DataFrame, tolerance: NavTolerance = DEFAULT_NAV_TOLERANCE
) -> DataFrame:
    """Compare the reported NAV per share with net assets divided by shares issued, to detect scaling errors."""
    abs_diff = F.abs(col("implied_nav") - col("nav_per_share"))
    check_cols = {
        "deviation_pct": round_half_up("deviation", 6),
        "inconsistent": exceeds("deviation", tolerance.deviation_pct),
    }
    return (
        reports.withColumn(
            "implied_nav", finite(safe_divide("net_assets", "shares_issued"))
        )
        .withColumn(
            "deviation", finite(100 * try_divide(abs_diff, F.abs("nav_per_share")))
        )
        .withColumns(check_cols)
        .drop("deviation")
    )


def validate_files(
    latest_reports: DataFrame, tolerance: NavTolerance = DEFAULT_NAV_TOLERANCE
) -> DataFrame:
    """Validate `get_latest_per_file` output. A file passes if all keys are valid and NAV mismatches are within tolerance."""
    submission_count = col("submissions")
    inconsistent = when(is_valid(), col("inconsistent"))
    per_file = (
        with_nav_check(latest_reports, tolerance)
        .groupBy("file_id")
        .agg(
            F.sum(submission_count).alias("row_count"),
            sum_counts(when(isnull("class_cnpj"), submission_count)).alias(
                "invalid_cnpjs"
            ),
            sum_counts(when(isnull("reference_date"), submission_count)).alias(
                "invalid_dates"
            ),
            count_if(is_valid()).alias("kept_rows"),
            sum_counts(when(is_valid(), submission_count - 1)).alias("superseded_rows"),
            count(inconsistent).alias("comparable_rows"),
            count_if(inconsistent).alias("inconsistent_rows"),
            safe_divide(100 * count_if(inconsistent), count(inconsistent)).alias(
                "inconsistent_pct"
            ),
        )
    )
    keys_valid = col("invalid_cnpjs") + col("invalid_dates") == 0
    return per_file.withColumn(
        "passed", keys_valid & ~exceeds_nav_mismatch_limit(tolerance)
    )


def exceeds_nav_mismatch_limit(
    tolerance: NavTolerance = DEFAULT_NAV_TOLERANCE,
) -> Column:
    """Return a predicate for `validate_files` rows whose NAV mismatch rate exceeds the tolerance."""
    return exceeds(zeroifnull("inconsistent_pct"), tolerance.inconsistent_pct)


def with_file_status(
    latest_reports: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return the valid rows from `get_latest_per_file` with a `file_passed` flag."""
    file_status = validation_results.select(
        "file_id", col("passed").alias("file_passed")
    )
    return join_lookup(
        latest_reports.filter(is_valid()), file_status, ["file_id"]
    ).selectExpr(*REPORT_HANDOFF, "file_passed")


def with_validation_errors(reports: DataFrame, latest_reports: DataFrame) -> DataFrame:
    """Add each raw row's first validation error as `fault`. NAV is checked only for rows from `get_latest_per_file`."""
    nav_mismatches = (
        with_nav_check(latest_reports)
        .filter(is_valid() & col("inconsistent"))
        .select("row_ord", "inconsistent")
    )
    error = (
        when(isnull("class_cnpj"), "invalid_cnpj")
        .when(isnull("reference_date"), "invalid_date")
        .when(col("inconsistent"), "inconsistent_nav")
    )
    return (
        with_keys(reports)
        .join(nav_mismatches, "row_ord", "left")
        .select(*reports.columns, error.alias("fault"))
    )


def check_loadable(reports: DataFrame) -> DataFrame:
    """Check before loading that reports have a full CNPJ and a date, and that keys are unique within each file."""
    per_key = (
        reports.groupBy(composite_key("file_id", *REPORT_KEY))
        .count()
        .select("_key.*", "count")
    )
    return count_violations(
        per_key,
        invalid_cnpjs=count("*")
        - count_if(col("class_cnpj").rlike(rf"\A[0-9]{{{CNPJ_LENGTH}}}\z")),
        invalid_dates=count_if(isnull("reference_date")),
        repeated_keys=count_if(col("count") > 1),
    )


def preview_files(checked_reports: DataFrame, k: int = 15) -> DataFrame:
    """Return the first `k` reports, ordered by CNPJ, from each file's latest month."""
    top_reports = top_k_per_key(
        checked_reports, ["file_id"], [desc("reference_date"), "class_cnpj"], k
    )
    latest_month = F.max("reference_date").over(Window.partitionBy("file_id"))
    return (
        top_reports.withColumn("latest", latest_month)
        .filter("reference_date = latest")
        .drop("latest")
    )


def find_restatements(reports: DataFrame) -> DataFrame:
    """Return the parsed reports that were filed in multiple versions, with their original and final values."""
    submission = struct(*SUBMISSION_ORDER, "nav_per_share", "net_assets")
    per_report = (
        reports.groupBy(*REPORT_KEY)
        .agg(
            count("*").alias("submissions"),
            count_distinct("version").alias("versions"),
            F.min(submission).alias("original"),
            F.max(submission).alias("final"),
        )
        .filter("versions > 1")
    )
    comparison_cols = {
        f"{prefix}_{name}": col(f"{prefix}.{field}")
        for name, field in {
            "version": "version",
            "nav": "nav_per_share",
            "net_assets": "net_assets",
        }.items()
        for prefix in ("original", "final")
    }
    nav_change = try_divide(
        comparison_cols["final_nav"] - comparison_cols["original_nav"],
        F.abs(comparison_cols["original_nav"]),
    )
    return per_report.select(
        *REPORT_KEY,
        "submissions",
        "versions",
        *alias_columns(comparison_cols),
        finite(100 * nav_change).alias("nav_change_pct"),
    )


def filing_delays(reports: DataFrame, due_days: int = 15) -> DataFrame:
    """Summarise by month the days from month end, and from the reference date, to each parsed report's first filing."""
    first_filings = reports.groupBy(
        "class_cnpj", trunc("reference_date", "month").alias("month")
    ).agg(
        F.min(parse_date("data_entrega")).alias("filed_on"),
        F.min("reference_date").alias("used_from"),
    )
    delay = datediff("filed_on", last_day("month"))
    lookahead = datediff("filed_on", "used_from")
    return first_filings.groupBy("month").agg(
        count("*").alias("classes"),
        count_if(delay.isNull()).alias("undated_classes"),
        count_if(delay > due_days).alias("late_classes"),
        avg(delay).alias("mean_delay_days"),
        F.max(delay).alias("max_delay_days"),
        avg(lookahead).alias("mean_lookahead_days"),
        F.max(lookahead).alias("max_lookahead_days"),
    )


def overdue_reports(registry: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Return the currently registered classes with a ticker but no report for the latest month reported by any class."""
    listed = registry.filter(col("is_present") & isnotnull("ticker"))
    last_reports = fundamentals.groupBy("class_cnpj").agg(
        F.max("reference_date").alias("last_report")
    )
    latest_month = trunc(global_max(fundamentals, "reference_date"), "month")
    months_behind = months_between(latest_month, trunc("last_report", "month")).cast(
        "int"
    )
    return (
        join_lookup(listed, last_reports, ["class_cnpj"])
        .select(
            "class_id",
            "ticker",
            "class_cnpj",
            "last_report",
            months_behind.alias("months_behind"),
        )
        .filter(isnull("last_report") | (col("months_behind") > 0))
    )


def compute_trailing_year_metrics(fundamentals: DataFrame) -> DataFrame:
    """Compute each report's yield, compounded return and change in holders over the trailing twelve calendar months.

    The period starts on a month boundary but ends on the report date, so it is split into two window frames: the
    previous eleven months, and the current month to date. A class has at most one report per date.
    """
    with_month = fundamentals.withColumn(
        "month", year("reference_date") * 12 + month("reference_date")
    )
    frames = (
        Window.partitionBy("class_cnpj").orderBy("month").rangeBetween(-11, -1),
        Window.partitionBy("class_cnpj", "month").orderBy("reference_date"),
    )

    def aggregate_trailing_year(
        aggregate: Column, combine: Callable[[Column, Column], Column]
    ) -> Column:
        prior_months, current_month = (aggregate.over(frame) for frame in frames)
        return coalesce(
            combine(prior_months, current_month), prior_months, current_month
        )

    earliest = aggregate_trailing_year(
        F.min(struct("reference_date", "holders")), least
    )
    return with_month.select(
        *REPORT_KEY,
        aggregate_trailing_year(count("*"), operator.add).alias("reports"),
        aggregate_trailing_year(F.sum("dividend_yield"), operator.add).alias(
            "yield_12m"
        ),
        (
            aggregate_trailing_year(product(1 + col("effective_return")), operator.mul)
            - 1
        ).alias("return_12m"),
        (col("holders") - earliest["holders"]).alias("holders_change"),
    )


def largest_funds(fundamentals: DataFrame, k: int = 15) -> DataFrame:
    """Return the `k` largest classes by net assets in the latest reported month, rounded for display."""
    latest = filter_latest_date(fundamentals, "reference_date")
    return top_k(latest, [desc_nulls_last("net_assets"), "class_cnpj"], k).select(
        "position",
        *REPORT_KEY,
        "net_assets",
        round_half_up("nav_per_share", 4).alias("nav_per_share"),
        round_half_up("dividend_yield", 6).alias("dividend_yield"),
        "holders",
    )


def _deduplicate_reports(
    reports: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    count_expr: Column,
) -> DataFrame:
    latest = max_by(struct(*order_cols, *value_cols), struct(*order_cols))
    return (
        reports.groupBy(*group_cols, *REPORT_KEY)
        .agg(latest.alias("newest"), count_expr.alias("submissions"))
        .select(*group_cols, *REPORT_KEY, "newest.*", "submissions")
    )
