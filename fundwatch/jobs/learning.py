"""Step that trains, saves and evaluates the next-alert model."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit

from fundwatch.jobs.run import Run, step
from fundwatch.plans import indicators, learning
from fundwatch.sources.scratch import checkpoint_df


@step("next_attention_model")
def train_next_alert_model(run: Run, quotes: DataFrame) -> DataFrame:
    """Train with the latest sessions held out, save the model, and return its predictions for those sessions.

    If the training set is empty, no model is saved and every predicted probability is 0.5.
    """
    scored_df = indicators.with_scores(indicators.activity(quotes), run.scoring)
    examples_df = checkpoint_df(learning.build_next_alert_examples(scored_df, quotes))
    train_df = examples_df.filter("NOT is_test")
    test_df = examples_df.filter("is_test")
    base_rate = train_df.agg(avg(col("label").cast("double"))).first()[0]
    if base_rate is None:
        return test_df.select(*learning.EXAMPLE_COLUMNS, lit(0.5).alias("probability"))

    model_path = run.path("next_alert_model")
    learning.fit_next_alert(train_df).save(model_path)
    predictions_df = checkpoint_df(
        learning.predict_next_alert(LogisticRegressionModel.load(model_path), test_df)
    )
    run.report(
        learning.evaluate_next_alert(predictions_df, base_rate), model=model_path
    )
    return predictions_df
