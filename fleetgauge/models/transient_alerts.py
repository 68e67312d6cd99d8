"""Predict whether an alert will auto-resolve within minutes, using only features available when it fires."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.alerts import group_key, format_tags
from fleetgauge.functions.lists import first_element_field
from fleetgauge.functions.times import MINUTE
from fleetgauge.operators.skew import salted_join
from fleetgauge.storage import materialize

TRANSIENT_SECONDS = 15 * MINUTE


def label_alerts(problems: DataFrame, triggers: DataFrame) -> DataFrame:
    """Label each problem with ``is_transient`` and build ``tokens`` from its name, severity, tags and metric."""
    metrics = triggers.select(
        F.col("triggerid").alias("objectid"),
        F.substring_index(first_element_field("items", "key_"), "[", 1).alias("metric"),
    )

    def key_value_token(column_name: str) -> Column:
        return F.concat_ws("=", F.lit(column_name), column_name)

    words = F.regexp_extract_all(F.lower(group_key(F.col("name"))), F.lit(r"\p{L}+"), 0)
    tokens = F.concat(
        words,
        format_tags(F.col("tags")),
        F.array(key_value_token("severity"), key_value_token("metric")),
    )
    is_transient = (F.col("r_clock") != 0) & (
        F.col("r_clock") - F.col("clock") <= TRANSIENT_SECONDS
    )
    return salted_join(
        problems, metrics, ["objectid"], "left", spread_by=["eventid"]
    ).select(
        "eventid",
        "clock",
        F.array_distinct(tokens).alias("tokens"),
        is_transient.alias("is_transient"),
    )


def fit_transient_classifier(alerts: DataFrame, now: int) -> PipelineModel:
    """Fit a logistic regression on hashed tokens, using only alerts whose outcome was known at ``now``.

    Alerts with the same tokens and label are aggregated into one weighted row, so noisy alerts add little cost.
    """
    training_data = (
        alerts.filter(F.col("clock") < now - TRANSIENT_SECONDS)
        .groupBy("tokens", F.col("is_transient").cast("double").alias("label"))
        .count()
    )
    # One pseudo-observation per class keeps probabilities away from 0 and 1, even without training data.
    prior = alerts.sparkSession.range(0, 2, 1, 1).select(
        F.array(), F.col("id").cast("double"), F.lit(1)
    )
    stages = [
        HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=1 << 14, binary=True
        ),
        LogisticRegression(weightCol="count", regParam=0.02, maxIter=20, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(materialize(training_data.union(prior)))


def predict_transient_alerts(alerts: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each alert's predicted ``probability`` of being transient, along with its actual label."""
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(alerts).select("eventid", "is_transient", probability)


def evaluate_predictions(predictions: DataFrame) -> dict:
    """Return the ROC AUC, and the mean squared error of the model and of the best constant baseline."""
    labelled = predictions.withColumn("label", F.col("is_transient").cast("double"))
    metrics = labelled.selectExpr(
        "count(*) AS scored",
        "avg(pow(probability - label, 2)) AS squared_error",
        "var_pop(label) AS constant_error",
    ).first()
    has_both_labels = bool(metrics.constant_error)
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(labelled)
        if has_both_labels
        else None
    )
    return {**metrics.asDict(), "area_under_roc": auc}
