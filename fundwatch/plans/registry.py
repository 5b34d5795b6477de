"""Clean and validate the regulator's registry snapshots, and detect changes between them.

Any number of snapshots is processed in one pass. A validated snapshot has one row per class, so window
partitions by class and lists of snapshot dates are both bounded by the number of calendar days.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from fundwatch.functions.numbers import sum_counts
from fundwatch.functions.parsing import parse_date, parse_money
from fundwatch.functions.text import blank_to_null, cleaned_cnpj, trimmed
from fundwatch.operators.joins import join_lookup
from fundwatch.operators.merge import changed_fields
from fundwatch.operators.profiling import column_profile, union_by_name
from fundwatch.operators.selection import global_max, alias_columns
from fundwatch.schemas import CLASS_RECORD
from fundwatch.vocabulary import OPERATING, REAL_ESTATE_CLASS

TRACKED_FIELDS = ("class_name", "status", "administrator", "manager", "net_assets")
NAME_SEPARATOR = " | "


def is_real_estate() -> Column:
    """Return a predicate for class file rows whose type exactly matches the real-estate type."""
    return col("tipo_classe") == REAL_ESTATE_CLASS


def class_columns() -> dict[str, Column]:
    """Return the expressions that clean and parse the class file's columns, keyed by output name."""
    return {
        "class_id": col("id_registro_classe"),
        "fund_id": col("id_registro_fundo"),
        "regulator_code": col("codigo_cvm"),
        "class_cnpj": cleaned_cnpj("cnpj_classe"),
        "class_name": trimmed("denominacao_social"),
        "class_type": trimmed("tipo_classe"),
        "classification": trimmed("classificacao"),
        "anbima_classification": trimmed("classificacao_anbima"),
        "status": trimmed("situacao"),
        "net_assets": parse_money("patrimonio_liquido"),
        "net_assets_date": parse_date("data_patrimonio_liquido"),
        "start_date": parse_date("data_inicio"),
    }


def deduplicate_funds(funds: DataFrame) -> DataFrame:
    """Return one row per snapshot and fund: its first CNPJ and name, and concatenated administrators and managers.

    Rows are pre-aggregated to each fund's distinct administrators and managers, so a single task collects only
    the output names, regardless of how many rows the fund has.
    """
    is_manager = col("role") == 1

    def first_non_null(column: str) -> Column:
        return F.min(
            when(
                is_manager & isnotnull(column),
                struct("row_ord", col(column).alias("value")),
            )
        )

    def concat_firms_in_order(has_role: Column) -> Column:
        entry = when(has_role & isnotnull("firm"), struct("row_ord", "firm"))
        return when(
            count(entry) > 0,
            array_join(sort_array(collect_list(entry))["firm"], NAME_SEPARATOR),
        )

    firms = posexplode(
        array(blank_to_null("administrador"), blank_to_null("gestor"))
    ).alias("role", "firm")
    per_firm = (
        funds.dropna(subset="id_registro_fundo")
        .select("*", firms)
        .groupBy(
            "snapshot_date", col("id_registro_fundo").alias("fund_id"), "role", "firm"
        )
        .agg(
            F.min("row_ord").alias("row_ord"),
            first_non_null("cnpj_fundo").alias("cnpj"),
            first_non_null("denominacao_social").alias("name"),
            count_if(is_manager).alias("rows"),
        )
    )
    return per_firm.groupBy("snapshot_date", "fund_id").agg(
        cleaned_cnpj(F.min("cnpj")["value"]).alias("fund_cnpj"),
        trimmed(F.min("name")["value"]).alias("fund_name"),
        concat_firms_in_order(~is_manager).alias("administrator"),
        concat_firms_in_order(is_manager).alias("manager"),
        F.sum("rows").alias("source_rows"),
    )


def build_snapshot_classes(classes: DataFrame, funds: DataFrame) -> DataFrame:
    """Clean each snapshot's real-estate classes and left join them to the deduplicated funds."""
    cleaned = classes.filter(is_real_estate()).select(
        "row_ord", "snapshot_date", *alias_columns(class_columns())
    )
    joined = join_lookup(
        cleaned, deduplicate_funds(funds), ["snapshot_date", "fund_id"]
    )
    return joined.selectExpr("row_ord", "snapshot_date", *CLASS_RECORD)


def active_catalog(classes: DataFrame, funds: DataFrame) -> DataFrame:
    """Left join the latest snapshot's operating real-estate classes to all of their fund rows."""
    class_rows, fund_rows = _catalog_join_inputs(classes, funds)
    return class_rows.join(fund_rows, "fund_id", "left").selectExpr(
        "class_row", "fund_row", *CLASS_RECORD
    )


def catalog_profile(classes: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute the active catalog's `column_profile`, weighting rows by match count to avoid the join fan-out."""
    class_rows, fund_rows = _catalog_join_inputs(classes, funds)
    class_side = join_lookup(
        class_rows, fund_rows.groupBy("fund_id").count(), ["fund_id"]
    )
    fund_side = join_lookup(
        fund_rows, class_rows.groupBy("fund_id").count(), ["fund_id"], "inner"
    )
    unmatched_classes = class_side.filter(isnull("count")).select("count")
    class_fields = [name for name in CLASS_RECORD if name in class_rows.columns]
    fund_fields = [name for name in CLASS_RECORD if name not in class_fields]
    sides = [
        (class_side, class_fields),
        (union_by_name([fund_side, unmatched_classes]), fund_fields),
    ]
    return union_by_name(
        column_profile(df, fields, weight=coalesce("count", lit(1)))
        for df, fields in sides
    )


def validate_snapshots(classes: DataFrame) -> DataFrame:
    """Check that real-estate class IDs are non-null and unique within each snapshot."""
    per_id = classes.groupBy(
        "snapshot_date",
        is_real_estate().alias("is_real_estate"),
        when(is_real_estate(), col("id_registro_classe")).alias("class_id"),
    ).count()
    row_count = col("count")
    has_id = isnotnull("class_id")
    return (
        per_id.groupBy("snapshot_date")
        .agg(
            F.sum(row_count).alias("row_count"),
            sum_counts(when(col("is_real_estate"), row_count)).alias(
                "real_estate_rows"
            ),
            sum_counts(when(col("is_real_estate") & ~has_id, row_count)).alias(
                "null_ids"
            ),
            count_if(has_id & (row_count > 1)).alias("repeated_ids"),
            sum_counts(when(has_id, row_count - 1)).alias("surplus_rows"),
        )
        .withColumn("passed", col("null_ids") + col("repeated_ids") == 0)
    )


def with_faults(classes: DataFrame) -> DataFrame:
    """Return real-estate rows with their snapshot validation error as `fault`: "null_id", "repeated_key" or null."""
    class_rows = classes.filter(is_real_estate())
    key = ["snapshot_date", "id_registro_classe"]
    validation_error = when(isnull("id_registro_classe"), "null_id").when(
        isnotnull("count"), "repeated_key"
    )
    return join_lookup(
        class_rows, class_rows.groupBy(key).count().filter("count > 1"), key
    ).select(*class_rows.columns, validation_error.alias("fault"))


def get_accepted_dates(classes: DataFrame) -> list[date]:
    """Return the dates of the snapshots that pass validation, oldest first."""
    return sorted(
        row.snapshot_date
        for row in validate_snapshots(classes).filter("passed").collect()
    )


def get_accepted_classes(
    classes: DataFrame, funds: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Run `build_snapshot_classes` for the accepted dates. The date filter is pushed down to the scan."""
    is_accepted = col("snapshot_date").isin(*dates)
    return build_snapshot_classes(
        classes.filter(is_accepted), funds.filter(is_accepted)
    )


def build_class_timeline(registry: DataFrame, accepted_classes: DataFrame) -> DataFrame:
    """Union each class's existing row (null date) with its snapshot rows, adding `changes` from the previous row.

    `get_latest_class_state`, `build_change_log` and `summarise_snapshots` share this single shuffle by class.
    """
    timeline = union_by_name(
        [accepted_classes, registry.select("class_id", *TRACKED_FIELDS)]
    )
    class_window = Window.partitionBy("class_id").orderBy(
        asc_nulls_first("snapshot_date")
    )
    changes = changed_fields(col("before"), col("now"), TRACKED_FIELDS)
    return (
        timeline.withColumn("now", struct(*TRACKED_FIELDS))
        .withColumns(
            {
                "before": lag("now").over(class_window),
                "is_last": lead("class_id").over(class_window).isNull(),
            }
        )
        .withColumns(
            {"is_new": isnull("before"), "changes": when(isnotnull("before"), changes)}
        )
        .drop("before", "now")
    )


def get_latest_class_state(timeline: DataFrame, latest_date: date) -> DataFrame:
    """Return each class's latest snapshot row, with `is_present` true if it is from the latest accepted date."""
    latest_rows = timeline.filter(col("is_last") & isnotnull("snapshot_date"))
    return latest_rows.withColumn("is_present", col("snapshot_date") == latest_date)


def build_change_log(timeline: DataFrame) -> DataFrame:
    """Return one row per tracked field change. Adding, removing or re-adding a class is not itself a change."""
    return timeline.select("snapshot_date", "class_id", inline("changes"))


def summarise_snapshots(timeline: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the registry's class and change counts as of each accepted snapshot, including empty snapshots."""
    padded_timeline = union_by_name(
        [timeline, _build_snapshot_calendar(timeline.sparkSession, dates)]
    )
    per_date = padded_timeline.groupBy("snapshot_date").agg(
        count("class_id").alias("present_classes"),
        count_if(col("status") == OPERATING).alias("active_classes"),
        count_if("is_new").alias("new_classes"),
        sum_counts(array_size("changes")).alias("logged_changes"),
    )
    # Existing classes have a null date and sort first, so the running total starts from their count.
    total_classes = F.sum("new_classes").over(Window.orderBy("snapshot_date"))
    return per_date.select(
        "snapshot_date",
        total_classes.alias("total_classes"),
        "present_classes",
        (total_classes - col("present_classes")).alias("absent_classes"),
        "active_classes",
        "new_classes",
        "logged_changes",
    ).dropna(subset="snapshot_date")


def presence_counts() -> dict[str, Column]:
    """Return aggregates counting the total, present, absent and active rows of the registry or classless funds."""
    return {
        "total": count("*"),
        "present": count_if("is_present"),
        "absent": count_if(~col("is_present")),
        "active": count_if(col("is_present") & (col("status") == OPERATING)),
    }


def build_validity_periods(
    accepted_classes: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Build SCD Type 2 history: one row per class and run of consecutive snapshots with unchanged tracked fields."""
    class_window = Window.partitionBy("class_id").orderBy("snapshot_date")
    values = struct(*TRACKED_FIELDS)
    is_consecutive = lag("next_date").over(class_window) == col("snapshot_date")
    return (
        accepted_classes.join(
            broadcast(_build_snapshot_calendar(accepted_classes.sparkSession, dates)),
            "snapshot_date",
        )
        .withColumn(
            "starts_run",
            when(
                is_consecutive & (lag(values).over(class_window) == values), 0
            ).otherwise(1),
        )
        .withColumn("version", F.sum("starts_run").over(class_window).cast("int"))
        .groupBy("class_id", "version", *TRACKED_FIELDS)
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            max_by("next_date", "snapshot_date").alias("valid_to"),
        )
        .select("class_id", "valid_from", "valid_to", "version", *TRACKED_FIELDS)
    )


def find_new_and_missing_classes(
    registry: DataFrame, classes: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Find classes that exist only in the latest accepted snapshot ("new") or only in the registry ("missing")."""
    details = struct("class_cnpj", "class_name", "status")
    snapshot = classes.filter(
        is_real_estate() & col("snapshot_date").isin(dates[-1:])
    ).select(alias_columns(class_columns()))
    existing = registry.select(
        "class_id", details.alias("held"), col("is_present").alias("was_present")
    )
    change_type = when(isnull("held"), "new").when(
        isnull("arrived") & lit(bool(dates)), "missing"
    )
    return (
        snapshot.select("class_id", details.alias("arrived"))
        .join(existing, "class_id", "full")
        .withColumns({"change": change_type, "shown": coalesce("arrived", "held")})
        .dropna(subset="change")
        .select("class_id", "change", "shown.*", "was_present")
    )


def _build_snapshot_calendar(spark: SparkSession, dates: Sequence[date]) -> DataFrame:
    """Return each accepted date with its `next_date`, which is null for the last one."""
    date_array = lit(list(dates)).cast("array<date>")
    indexed_dates = spark.range(1, numPartitions=1).select(
        posexplode(date_array).alias("index", "snapshot_date")
    )
    return indexed_dates.select(
        "snapshot_date", get(date_array, col("index") + 1).alias("next_date")
    )


def _catalog_join_inputs(
    classes: DataFrame, funds: DataFrame
) -> tuple[DataFrame, DataFrame]:
    is_current = col("snapshot_date") == global_max(classes, "snapshot_date")
    operating_classes = classes.filter(
        is_current & is_real_estate() & (col("situacao") == OPERATING)
    )
    fund_rows = funds.filter(is_current).select(
        col("row_ord").alias("fund_row"),
        col("id_registro_fundo").alias("fund_id"),
        cleaned_cnpj("cnpj_fundo").alias("fund_cnpj"),
        trimmed("denominacao_social").alias("fund_name"),
        trimmed("administrador").alias("administrator"),
        trimmed("gestor").alias("manager"),
    )
    return (
        operating_classes.select(
            col("row_ord").alias("class_row"), *alias_columns(class_columns())
        ),
        fund_rows,
    )
