"""Forecast each volume's usage level, with a prediction interval.

A linear trend is fitted to each volume's history. The weight of that trend relative to the last observation is
learned across the fleet by backtesting the forecast from every past day. The backtest errors, normalised by each
volume's standard error, determine the width of the interval.
"""

import math
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.times import to_epoch_day, epoch_day_to_timestamp
from fleetgauge.operators.capacity import VOLUME_KEY

HORIZON_DAYS = 7
MIN_OBSERVATIONS = 5
INTERVAL_COVERAGE = 0.9

# Lower bound on a volume's residual standard deviation, in percentage points.
_MIN_RESIDUAL_STD = 0.05
# Normalised errors are counted in 2%-wide log-scale bins, so their quantile is reproducible on any cluster.
_BIN_RATIO = 1.02


@dataclass(frozen=True)
class ForecastModel:
    """Forecast parameters. The defaults, used without training data, follow the trend and assume normal errors."""

    # Weights for the gap from the last observation to the trend line, and for the trend's projected growth.
    reversion: float = 1.0
    growth: float = 1.0
    # Half-width of the prediction interval, in units of the volume's standard error.
    half_width: float = 1.645
    # Lookback window for the trend fit, in days. None uses the full history.
    fit_days: int | None = None

    def predicted(self) -> Column:
        return _clamp_percent(
            F.col("level")
            + self.reversion * F.col("to_line")
            + self.growth * F.col("along_line")
        )


def fit_forecast(
    levels: DataFrame, through: date, fit_days: int | None = None
) -> ForecastModel:
    """Fit the model on daily levels up to ``through``. Only a few sums and a histogram are collected to the driver.

    Set ``fit_days`` to fit each trend on recent levels only, for volumes whose growth rate changes over time.
    """
    horizon_window = (
        Window.partitionBy(*VOLUME_KEY).orderBy("day_no").rangeBetween(1, HORIZON_DAYS)
    )
    backtest = _with_features(
        _fit_rolling_trends(levels, through, fit_days)
        .withColumn(
            "outcomes", F.collect_list(F.struct("day_no", "level")).over(horizon_window)
        )
        .filter(F.col("levels_so_far") >= MIN_OBSERVATIONS)
        .select("*", F.inline("outcomes").alias("target_day", "actual"))
    ).withColumn("change", F.col("actual") - F.col("level"))

    # Weighted least squares, regularised towards the defaults with the weight of one observation.
    features = ("to_line", "along_line")
    products = [
        F.expr(f"coalesce(sum({row} * {column} / (scale * scale)), 0)")
        for row in features
        for column in (*features, "change")
    ]
    moments = np.array(backtest.agg(*products).first()).reshape(2, 3)
    if not np.isfinite(moments).all():
        return ForecastModel(fit_days=fit_days)
    reversion, growth = np.linalg.lstsq(moments[:, :2] + np.eye(2), moments[:, 2] + 1)[
        0
    ].tolist()

    error = F.abs(
        F.col("actual") - ForecastModel(reversion, growth).predicted()
    ) / F.col("scale")
    bins = sorted(
        backtest.groupBy(F.ceil(F.log1p(error) / math.log(_BIN_RATIO)))
        .count()
        .collect()
    )
    if not bins:
        return ForecastModel(fit_days=fit_days)
    cumulative_counts = np.cumsum([count for _, count in bins])
    quantile_bin = bins[
        np.searchsorted(cumulative_counts, INTERVAL_COVERAGE * cumulative_counts[-1])
    ][0]
    return ForecastModel(reversion, growth, _BIN_RATIO**quantile_bin - 1, fit_days)


def forecast(levels: DataFrame, through: date, model: ForecastModel) -> DataFrame:
    """Forecast the days after ``through`` for each volume with enough history, including ``actual`` where known."""
    cutoff = to_epoch_day(through)
    is_latest = (
        F.lead("day_no")
        .over(Window.partitionBy(*VOLUME_KEY).orderBy("day_no"))
        .isNull()
    )
    future_features = _with_features(
        _fit_rolling_trends(levels, through, model.fit_days)
        .withColumn("is_latest", is_latest)
        .filter(F.col("is_latest") & (F.col("levels_so_far") >= MIN_OBSERVATIONS))
        .withColumn(
            "target_day", F.explode(F.sequence(cutoff + 1, cutoff + HORIZON_DAYS))
        )
    )
    actuals = levels.filter(F.col("day_no") > cutoff).toDF(
        *VOLUME_KEY, "target_day", "actual"
    )
    predicted = model.predicted()
    margin = model.half_width * F.col("scale")
    return future_features.join(actuals, [*VOLUME_KEY, "target_day"], "left").select(
        *VOLUME_KEY,
        epoch_day_to_timestamp(F.col("target_day")).alias("day"),
        "baseline",
        "actual",
        predicted.alias("predicted"),
        _clamp_percent(predicted - margin).alias("lower_bound"),
        _clamp_percent(predicted + margin).alias("upper_bound"),
    )


def evaluate_forecasts(forecasts: DataFrame) -> dict:
    """Return the mean absolute error of the forecast and of a no-change baseline, and the interval coverage."""
    metrics = forecasts.selectExpr(
        "count(actual) AS scored",
        "avg(abs(predicted - actual)) AS error",
        "avg(abs(baseline - actual)) AS baseline_error",
        "avg(int(actual BETWEEN lower_bound AND upper_bound)) AS coverage",
    )
    return metrics.first().asDict()


def _fit_rolling_trends(
    levels: DataFrame, through: date, fit_days: int | None
) -> DataFrame:
    """Fit a linear trend per volume and day over the trailing ``fit_days``, with levels clamped to 0-100."""
    volume_window = Window.partitionBy(*VOLUME_KEY).orderBy("day_no")
    fit_window = volume_window.rangeBetween(
        1 - fit_days if fit_days else Window.unboundedPreceding, 0
    )
    x = F.col("elapsed").cast("double")
    y = F.col("level")
    totals = {
        "n": F.count(y),
        "x": F.sum(x),
        "y": F.sum(y),
        "xx": F.sum(x * x),
        "xy": F.sum(x * y),
        "yy": F.sum(y * y),
    }
    rolling_sums = (
        levels.filter(F.col("day_no") <= to_epoch_day(through))
        .withColumns(
            {"baseline": F.col("level"), "level": _clamp_percent(F.col("level"))}
        )
        .withColumn("elapsed", F.col("day_no") - F.first("day_no").over(volume_window))
        .withColumn("levels_so_far", F.count("*").over(volume_window))
        .withColumns({name: total.over(fit_window) for name, total in totals.items()})
    )
    return rolling_sums.withColumn(
        "slope", F.expr("coalesce(try_divide(n * xy - x * y, n * xx - x * x), 0)")
    )


def _with_features(trends: DataFrame) -> DataFrame:
    """Add the trend features for ``target_day``, and ``scale``, the standard error of the prediction."""
    residual_std = F.expr(
        "sqrt(greatest(try_divide(yy - y * y / n - slope * (xy - x * y / n), n - 2), 0))"
    )
    leverage = F.expr(
        "1 / n + coalesce(try_divide(pow(elapsed + target_day - day_no - x / n, 2), xx - x * x / n), 0)"
    )
    return trends.withColumns(
        {
            "to_line": F.expr("y / n + slope * (elapsed - x / n) - level"),
            "along_line": F.expr("slope * (target_day - day_no)"),
            "scale": F.greatest(residual_std, F.lit(_MIN_RESIDUAL_STD))
            * F.sqrt(1 + leverage),
        }
    )


def _clamp_percent(value: Column) -> Column:
    return F.least(F.greatest(value, F.lit(0.0)), F.lit(100.0))
