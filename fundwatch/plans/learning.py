"""Spark ML models trained on scored quotes: peer group clustering and next-alert prediction."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from fundwatch.functions.numbers import TOLERANCE
from fundwatch.functions.scoring import COMPONENTS, should_alert
from fundwatch.operators.order_statistics import with_exclusive_prefix_sum
from fundwatch.plans.indicators import ticker_window
from fundwatch.plans.market import build_trading_calendar
from fundwatch.schemas import QUOTE_KEY
from fundwatch.sources.scratch import checkpoint_df

BEHAVIOUR_FEATURES = ("mean_liquidity", "log_volatility", "mean_score", "traded_share")
EXAMPLE_COLUMNS = (*QUOTE_KEY, "next_date", "attention_score", "label")
_PROBABILITY_EPSILON = 1e-6


def build_behaviour_features(
    scored: DataFrame, quotes: DataFrame, min_scored: int = 10
) -> DataFrame:
    """Compute each ticker's mean liquidity, log mean volatility, mean attention score and fraction of sessions traded."""
    is_scored = isnotnull("attention_score")
    return (
        scored.groupBy("ticker")
        .agg(
            count_if(is_scored).alias("scored"),
            avg(when(is_scored, zeroifnull("liquidity_score"))).alias("mean_liquidity"),
            log1p(avg(when(is_scored, col("volatility")))).alias("log_volatility"),
            avg("attention_score").alias("mean_score"),
            (count("*") / quotes.agg(count_distinct("trade_date")).scalar()).alias(
                "traded_share"
            ),
        )
        .filter(col("scored") >= min_scored)
        .drop("scored")
    )


def cluster_peer_groups(
    profiles: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Assign a `cluster` to each `build_behaviour_features` row using k-means on the standardised features."""
    profiles = checkpoint_df(profiles)
    feature_stats = profiles.agg(
        *[struct(avg(name), stddev_pop(name)) for name in BEHAVIOUR_FEATURES]
    ).first()
    standardised = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(BEHAVIOUR_FEATURES, feature_stats)
        if (stddev or 0) > TOLERANCE
    ]
    if not standardised:
        return profiles.withColumn("cluster", lit(0))
    features_df = profiles.withColumn("features", array_to_vector(array(*standardised)))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def build_next_alert_examples(
    scored: DataFrame, quotes: DataFrame, test_sessions: int = 20
) -> DataFrame:
    """Build examples from scored quotes, labelled by whether the ticker's next quote raised an alert.

    To avoid leakage, features use no data later than the quote itself. `is_test` marks examples whose label falls
    in the last `test_sessions` sessions, so the model is always evaluated on an out-of-time holdout.
    """
    window = ticker_window()
    expanding_window = window.rowsBetween(Window.unboundedPreceding, 0)
    rolling_window = window.rowsBetween(-4, 0)
    alert = should_alert().cast("double")
    features = [
        "attention_score",
        *COMPONENTS,
        alert,
        log1p("volatility"),
        log1p(F.abs("return_zscore")),
        avg(alert).over(rolling_window),
        avg("attention_score").over(rolling_window),
        avg(alert).over(expanding_window),
        avg("attention_score").over(expanding_window),
        # Scores are noisy while the trailing window has few rows.
        1 / count("*").over(expanding_window),
    ]
    test_start_date = (
        build_trading_calendar(quotes)
        .filter(col("age") < test_sessions)
        .agg(F.min("trade_date"))
        .scalar()
    )
    derived_cols = {
        "next_date": lead("trade_date").over(window),
        "label": lead(when(isnotnull("attention_score"), should_alert())).over(window),
        "inputs": array(*features),
    }
    return (
        scored.withColumns(derived_cols)
        .dropna(subset=["attention_score", "label"])
        .select(
            *EXAMPLE_COLUMNS,
            "inputs",
            (col("next_date") >= test_start_date).alias("is_test")
        )
    )


def fit_next_alert(training_examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression model. The training set must not be empty."""
    train_df = training_examples.select(
        array_to_vector("inputs").alias("features"), col("label").cast("double")
    )
    return LogisticRegression(
        regParam=1e-3, maxIter=25, tol=1e-4, family="binomial"
    ).fit(train_df)


def predict_next_alert(
    model: LogisticRegressionModel, examples: DataFrame
) -> DataFrame:
    """Predict each example's alert `probability`, clipped to lie strictly between 0 and 1."""
    predictions = model.transform(
        examples.withColumn("features", array_to_vector("inputs"))
    )
    return predictions.select(
        *EXAMPLE_COLUMNS,
        _clip_probability(vector_to_array("probability")[1]).alias("probability")
    )


def evaluate_next_alert(predictions: DataFrame, base_rate: float) -> DataFrame:
    """Return one row comparing the model with two baselines: the raw score on ROC AUC, and the base rate on log loss."""

    def log_loss(probability: Column) -> Column:
        return -avg(log(when(col("label"), probability).otherwise(1 - probability)))

    return predictions.agg(
        _roc_auc(predictions, col("probability")).scalar().alias("roc_area"),
        _roc_auc(predictions, col("attention_score")).scalar().alias("score_roc_area"),
        log_loss(col("probability")).alias("log_loss"),
        log_loss(_clip_probability(lit(base_rate))).alias("base_rate_log_loss"),
    )


def _clip_probability(probability: Column) -> Column:
    return least(
        greatest(probability, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
    )


def _roc_auc(predictions: DataFrame, score: Column) -> DataFrame:
    """Compute ROC AUC as the probability that a positive example ranks above a negative one. Ties count as 0.5."""
    counts_by_score = predictions.groupBy(score.alias("level")).agg(
        count_if("label").cast("double").alias("hits"),
        count_if(~col("label")).alias("misses"),
    )
    negatives_outranked = col("misses_below") + col("misses") / 2
    return with_exclusive_prefix_sum(
        counts_by_score, "level", "misses", "misses_below"
    ).agg(
        try_divide(
            F.sum(col("hits") * negatives_outranked), F.sum("hits") * F.sum("misses")
        )
    )
