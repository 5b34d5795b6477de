"""Share splits. Prices are unadjusted, so a split looks like an extreme price move and distorts subsequent scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    product,
    when,
)

from fundwatch.functions.numbers import (
    cents_change_pct,
    exceeds,
    safe_divide,
    round_half_up,
)
from fundwatch.functions.scoring import should_alert
from fundwatch.plans.indicators import score_returns, with_scores
from fundwatch.schemas import ADJUSTED_HISTORY, QUOTE_KEY
from fundwatch.settings import DEFAULT_SCORING, Scoring

SPLIT, REVERSE_SPLIT = "split", "reverse_split"
# Maximum absolute difference between the ratio of two closes and the nearest integer. A relative tolerance would
# classify every crash beyond a certain factor as a split.
FACTOR_TOLERANCE = 0.1
# Only the factors that issuers commonly use get extra tolerance for a typical daily price move on top of the split.
COMMON_SPLIT_FACTORS = (4, 5, 8, 10, 20, 25, 50, 100)
TYPICAL_PRICE_MOVE = 0.03


def with_splits(returns: DataFrame) -> DataFrame:
    """Add the split `event` and `factor` where consecutive closes differ by approximately an integer factor."""
    is_price_drop = col("close_cents") < col("prev_cents")
    lower = least("close_cents", "prev_cents")
    higher = greatest("close_cents", "prev_cents")
    factor = col("factor")
    deviation = F.abs(col("multiple") - col("factor"))
    within_tolerance = ~exceeds(deviation, FACTOR_TOLERANCE) | factor.isin(
        *COMMON_SPLIT_FACTORS
    ) & ~exceeds(deviation / factor, TYPICAL_PRICE_MOVE)
    return (
        returns.withColumn("multiple", when(lower > 0, safe_divide(higher, lower)))
        .withColumn("factor", round_half_up("multiple", 0))
        .withColumn(
            "event",
            when(
                (factor >= 2) & within_tolerance,
                when(is_price_drop, SPLIT).otherwise(REVERSE_SPLIT),
            ),
        )
        .drop("multiple")
    )


def find_suspected_splits(scored: DataFrame) -> DataFrame:
    """Return the scored quotes that look like a split or reverse split, and whether each raised an alert."""
    splits = with_splits(scored).dropna(subset="event")
    return splits.select(
        *QUOTE_KEY,
        "event",
        "factor",
        "prev_close",
        "close",
        should_alert().alias("raised_alert"),
    )


def build_adjusted_history(
    quotes: DataFrame, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Adjust each close to its ticker's latest share basis, and score each quote before and after split adjustment.

    Only returns on split dates change. They are computed from integer cents, so a flat price series stays flat.
    """
    new_shares, old_shares = (
        when(col("event") == event, col("factor")).otherwise(1.0)
        for event in (SPLIT, REVERSE_SPLIT)
    )
    lookahead = (
        Window.partitionBy("ticker")
        .orderBy(desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    unadjusted = with_splits(with_scores(quotes, scoring)).select(
        *QUOTE_KEY,
        "close",
        "turnover_cents",
        "trades",
        "event",
        "factor",
        cents_change_pct(
            col("close_cents") * new_shares, col("prev_cents") * old_shares
        ).alias("return_pct"),
        col("attention_score").alias("unadjusted_score"),
        should_alert().alias("alerted"),
    )
    alert_effect = when(
        col("alerted"), when(should_alert(), "kept").otherwise("caused")
    ).when(should_alert(), "hidden")
    adjustment = coalesce(
        product(old_shares).over(lookahead) / product(new_shares).over(lookahead),
        lit(1.0),
    )
    return (
        score_returns(unadjusted, scoring)
        .withColumns({"alert_effect": alert_effect, "adjustment": adjustment})
        .withColumn("adjusted_close", col("close").cast("double") * col("adjustment"))
        .select(*ADJUSTED_HISTORY.columns)
    )
