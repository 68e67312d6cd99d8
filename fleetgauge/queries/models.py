"""Models trained on an export and, where ground truth exists, evaluated on a holdout of its final days."""

import logging
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import DAY, utc_date
from fleetgauge.models import (
    alert_templates,
    capacity_forecast,
    host_anomalies,
    transient_alerts,
    usage_clusters,
)
from fleetgauge.operators.capacity import daily_levels
from fleetgauge.operators.inventory import CPU_FAMILY
from fleetgauge.queries.defaults import EXPORTED_AT, HOLDOUT_START
from fleetgauge.queries.layers import (
    load_metric_hours,
    stored_as,
    load_filesystem_daily,
)
from fleetgauge.sources.export import ParquetExport
from fleetgauge.storage import Store, materialize, scratch_folder

log = logging.getLogger(__name__)


def capacity_forecast_model(
    spark: SparkSession,
    data_dir: str,
    holdout_start: int = HOLDOUT_START,
    fit_days: int | None = None,
) -> DataFrame:
    """Forecast each volume's usage for the next seven days, with a 90% prediction interval."""
    levels_df = materialize(
        daily_levels(load_filesystem_daily(ParquetExport(spark, data_dir)))
    )
    train_end_date = utc_date(holdout_start - DAY)
    model = capacity_forecast.fit_forecast(levels_df, train_end_date, fit_days)
    forecasts_df = stored_as(
        "capacity_forecasts",
        capacity_forecast.forecast(levels_df, train_end_date, model),
        model=asdict(model),
    )
    log.info(
        "held-out error of the capacity forecast: %s",
        capacity_forecast.evaluate_forecasts(forecasts_df),
    )
    return forecasts_df


def host_usage_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster hosts by their daily CPU usage pattern."""
    hourly_cpu_df = load_metric_hours(
        ParquetExport(spark, data_dir), F.col("metric_family") == CPU_FAMILY
    )
    return usage_clusters.cluster_hosts(
        hourly_cpu_df, Store.scratch(spark, "usage_clusters"), num_clusters
    )


def transient_alert_model(
    spark: SparkSession,
    data_dir: str,
    holdout_start: int = HOLDOUT_START,
    now: int = EXPORTED_AT,
) -> DataFrame:
    """Predict the probability of clearing within 15 minutes for each holdout alert whose label is known by ``now``."""
    export = ParquetExport(spark, data_dir)
    model_path = scratch_folder(spark, "transience_model")
    labeled_df = transient_alerts.label_alerts(export.problems(), export.triggers())
    transient_alerts.fit_transient_classifier(labeled_df, holdout_start).save(
        model_path
    )

    holdout_df = labeled_df.filter(
        F.col("clock").between(holdout_start, now - transient_alerts.TRANSIENT_SECONDS)
    )
    predictions_df = stored_as(
        "alert_transience",
        transient_alerts.predict_transient_alerts(
            holdout_df, PipelineModel.load(model_path)
        ),
    )
    log.info(
        "held-out quality of the transience model: %s",
        transient_alerts.evaluate_predictions(predictions_df),
    )
    return predictions_df


def host_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each host and hour."""
    return host_anomalies.score_host_hours(
        load_metric_hours(
            ParquetExport(spark, data_dir), host_anomalies.is_signal_metric()
        )
    )


def alert_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each problem with the template mined from its name and the template's parameter values."""
    problems_df = ParquetExport(spark, data_dir).problems()
    templates_df = stored_as(
        "alert_templates", alert_templates.mine_templates(problems_df)
    )
    return alert_templates.with_templates(problems_df, templates_df)


def alert_template_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the group keys that each mined template would merge, to help decide which masks to add."""
    return alert_templates.summarize_templates(
        alert_templates.mine_templates(ParquetExport(spark, data_dir).problems())
    )
