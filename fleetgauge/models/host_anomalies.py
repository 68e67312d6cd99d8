"""How unusual each hour is for its host, judging processor, memory, network and volumes together.

A host's normal behaviour is the means, spreads and correlations of its signals. An hour's Mahalanobis distance
from it is large when one signal is extreme, and also when ordinary values come in an odd combination, such as a
busy processor with idle memory.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.operators.inventory import (
    CPU_FAMILY,
    MEMORY_FAMILY,
    NETWORK_FAMILY,
    PERCENT_USED,
)
from fleetgauge.storage import materialize_with_metrics

# Each signal with the least spread that it is credited with, so that a flat line does not make noise look huge.
MIN_STDDEVS = {
    "cpu_pct": 1.0,
    "memory_pct": 1.0,
    "log_network": 0.1,
    "volume_swing_pct": 0.25,
}
SIGNALS = tuple(MIN_STDDEVS)
MIN_HOURS = 24

# Correlations are shrunk a little, which keeps their matrix invertible when two signals move as one.
SHRINKAGE = 0.98


def is_signal_metric() -> Column:
    """The condition on silver items, or metric hours, that the model uses."""
    families = F.col("metric_family").isin(CPU_FAMILY, MEMORY_FAMILY, NETWORK_FAMILY)
    return families | (F.col("measurement_mode") == PERCENT_USED)


def build_host_signals(hours: DataFrame) -> DataFrame:
    """One row per host and hour. A volume's level drifts, so its signal is how far it moved within the hour."""

    def mean_of(family: str) -> Column:
        return F.avg(F.when(F.col("metric_family") == family, F.col("value_avg")))

    swing = F.when(
        F.col("measurement_mode") == PERCENT_USED,
        F.col("value_max") - F.col("value_min"),
    )
    signals = (
        mean_of(CPU_FAMILY),
        mean_of(MEMORY_FAMILY),
        F.log1p(mean_of(NETWORK_FAMILY)),
        F.max(swing),
    )
    return (
        hours.filter(is_signal_metric() & (F.col("hostid") != 0))
        .groupBy("hostid", "hour_ts")
        .agg(*(signal.alias(name) for name, signal in zip(SIGNALS, signals)))
    )


def score_host_hours(hours: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Learn each host from its own hours, and score them.

    A signal that the host has reported for fewer than ``MIN_HOURS`` is judged by the whole fleet's mean and spread.
    ``anomaly_score`` is on the scale of a standard normal however many signals an hour has; only an hour without
    any reading has no score and no verdict. A host has one row per hour, so its window is bounded by the calendar.
    """
    host = Window.partitionBy("hostid")
    moments = {
        f"{name}_{moment.__name__}": moment(name)
        for name in SIGNALS
        for moment in (F.avg, F.stddev_pop)
    }
    signals, of_fleet = materialize_with_metrics(build_host_signals(hours), **moments)

    def z_score(name: str) -> Column:
        known = F.count(name).over(host) >= MIN_HOURS
        mean, spread = (
            F.when(known, moments[key].over(host)).otherwise(of_fleet[key])
            for key in (f"{name}_avg", f"{name}_stddev_pop")
        )
        return (F.col(name) - mean) / F.greatest(spread, F.lit(MIN_STDDEVS[name]))

    def correlation(i: int, j: int) -> Column:
        # Scaling by each signal's own count keeps the matrix positive definite despite missing hours.
        overall = F.try_divide(
            F.sum(F.expr(f"z{i} * z{j}")).over(host),
            F.sqrt(F.count(f"z{i}").over(host) * F.count(f"z{j}").over(host)),
        )
        return F.when(
            F.expr(f"z{i} * z{j} IS NOT NULL"), overall * SHRINKAGE
        ).otherwise(0.0)

    def departure(i: int) -> Column:
        return F.when(
            F.isnotnull(f"z{i}"),
            F.struct(F.abs(f"z{i}").alias("size"), F.lit(SIGNALS[i]).alias("name")),
        )

    indexes = range(len(SIGNALS))
    departures = F.array_compact(F.array(*map(departure, indexes)))
    described = (
        signals.withColumns({f"z{i}": z_score(name) for i, name in enumerate(SIGNALS)})
        .withColumns(
            {f"c{i}{j}": correlation(i, j) for i, j in combinations(indexes, 2)}
        )
        .withColumns(
            {
                "signals": F.size(departures),
                "top_signal": F.array_max(departures)["name"],
            }
        )
    )

    # Wilson and Hilferty's normal approximation of the chi-squared distribution.
    score = F.expr(
        "if(signals > 0, (cbrt(squared / signals) - 1 + 2 / (9 * signals)) / sqrt(2 / (9 * signals)), NULL)"
    )
    return _with_squared_mahalanobis(described).select(
        "hostid",
        "hour_ts",
        *SIGNALS,
        "signals",
        "top_signal",
        score.alias("anomaly_score"),
        (score >= threshold).alias("is_anomaly"),
    )


def _with_squared_mahalanobis(rows: DataFrame) -> DataFrame:
    """Add ``squared``, z' C^-1 z, by taking one signal at a time and conditioning the others on it."""
    indexes = range(len(SIGNALS))
    rows = rows.fillna(0.0, [f"z{i}" for i in indexes])
    rows = rows.withColumns(
        {"squared": F.lit(0.0), **{f"c{i}{i}": F.lit(1.0) for i in indexes}}
    )
    for k in indexes:
        updates = {"squared": f"squared + z{k} * z{k} / c{k}{k}"}
        for i in indexes[k + 1 :]:
            updates[f"z{i}"] = f"z{i} - c{k}{i} * z{k} / c{k}{k}"
            updates |= {
                f"c{i}{j}": f"c{i}{j} - c{k}{i} * c{k}{j} / c{k}{k}"
                for j in indexes[i:]
            }
        rows = rows.withColumns(
            {name: F.expr(update) for name, update in updates.items()}
        )
    return rows
