"""Capacity marts: usage, growth rate and projected days to full for each volume.

Everything downstream of ``filesystem_daily`` works on one row per volume and day, so a volume's group size is
bounded by the number of days, regardless of how much telemetry it sends.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.lists import distinct_field_values
from fleetgauge.functions.numbers import round_half_away
from fleetgauge.functions.slopes import (
    collect_points,
    least_squares_slope,
    theil_sen_slope,
)
from fleetgauge.functions.times import to_epoch_day, epoch_day_to_timestamp
from fleetgauge.operators.inventory import filter_volume_usage
from fleetgauge.operators.skew import salted_join

VOLUME_KEY = ("host", "hostid", "filesystem")
STATUSES = ("ok", "trending", "warning", "critical", "stale")


@dataclass(frozen=True)
class CapacityRules:
    """Thresholds for capacity projections and statuses."""

    trend_days: int = 14
    min_days_observed: int = 5
    min_pct_per_day: float = 0.01
    stale_days: int = 2
    critical_pct: float = 95
    warning_pct: float = 85
    critical_days: float = 7
    warning_days: float = 30
    trending_days: float = 90

    def trend_window(self, as_of: date) -> tuple[date, date]:
        """Return the inclusive date range used to fit the trend for ``as_of``."""
        return as_of - timedelta(self.trend_days), as_of

    def days_to_full(self) -> Column:
        """Linearly extrapolate the days until 100% usage, or null if there is too little growth or history."""
        growth = F.col("pct_per_day")
        has_reliable_trend = (growth > self.min_pct_per_day) & (
            F.col("days_observed") >= self.min_days_observed
        )
        return F.when(has_reliable_trend, (100 - F.col("pct_used_current")) / growth)

    def status(self) -> Column:
        days_left = F.col("days_to_full")
        pct_used = F.col("pct_used_current")
        return (
            F.when(F.col("days_since_last_report") >= self.stale_days, "stale")
            .when(
                (days_left <= self.critical_days) | (pct_used >= self.critical_pct),
                "critical",
            )
            .when(
                (days_left <= self.warning_days) | (pct_used >= self.warning_pct),
                "warning",
            )
            .when(days_left <= self.trending_days, "trending")
            .otherwise("ok")
        )

    def level(self, pct_used: Column) -> Column:
        """Classify a volume as ok, warning or critical by usage alone, ignoring growth."""
        critical = F.when(pct_used >= self.critical_pct, "critical")
        return critical.when(pct_used >= self.warning_pct, "warning").otherwise("ok")


DEFAULT_RULES = CapacityRules()


def filesystem_daily(hourly_metrics: DataFrame) -> DataFrame:
    """Build ``gold_filesystem_daily``: percent used per volume and day, from the silver hourly metrics."""
    return (
        filter_volume_usage(hourly_metrics)
        .groupBy(*VOLUME_KEY, "day")
        .agg(
            F.avg("value_avg").alias("pct_used_avg"),
            F.max("value_max").alias("pct_used_max"),
            F.min("value_min").alias("pct_used_min"),
            F.max_by("value_avg", F.struct("hour_ts", "itemid")).alias("pct_used_last"),
            F.count("*").alias("hours_observed"),
            F.max("hour_ts").alias("last_seen_at"),
        )
    )


def daily_levels(daily: DataFrame) -> DataFrame:
    """Return each volume's non-null end-of-day usage as ``level``, keyed by epoch day ``day_no``."""
    levels = daily.select(
        *VOLUME_KEY,
        to_epoch_day(F.col("day")).alias("day_no"),
        F.col("pct_used_last").alias("level"),
    )
    return levels.filter("level IS NOT NULL")


def host_headroom(
    daily: DataFrame, as_of: date, rules: CapacityRules = DEFAULT_RULES
) -> DataFrame:
    """Build ``gold_host_headroom``: usage, growth, days to full and status of every recently seen volume."""
    recent = filter_date_range(daily, *rules.trend_window(as_of))
    return _compute_headroom(
        recent.withColumn("age", to_epoch_day(as_of) - to_epoch_day(F.col("day"))),
        VOLUME_KEY,
        rules,
    )


def headroom_history(
    daily: DataFrame, first: date, last: date, rules: CapacityRules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``host_headroom`` as of every day from ``first`` through ``last`` and flag status changes."""
    ages = F.explode(F.sequence(F.lit(0), F.lit(rules.trend_days)))
    # Repartition before exploding each day into its trend windows; the groupBy and the lag reuse this shuffle.
    exploded = (
        filter_date_range(daily, first - timedelta(rules.trend_days), last)
        .repartition(*VOLUME_KEY)
        .withColumn("age", ages)
        .withColumn("as_of", to_epoch_day(F.col("day")) + F.col("age"))
        .filter(F.col("as_of").between(to_epoch_day(first), to_epoch_day(last)))
    )
    volume_window = Window.partitionBy(*VOLUME_KEY).orderBy("as_of")
    previous_status = F.when(
        F.lag("as_of").over(volume_window) == F.col("as_of") - 1,
        F.lag("status").over(volume_window),
    )
    history = _compute_headroom(exploded, ("as_of", *VOLUME_KEY), rules).withColumn(
        "previous_status", previous_status
    )
    return history.select(
        epoch_day_to_timestamp(F.col("as_of")).alias("as_of"),
        *VOLUME_KEY,
        "days_observed",
        "pct_used_current",
        "days_to_full",
        "status",
        "previous_status",
        F.expr("coalesce(previous_status != status, false)").alias("changed"),
    )


def get_fullest_volumes(daily: DataFrame) -> DataFrame:
    """Return each host's fullest volume per day. Hosts are identified by name."""
    pct_used = F.col("pct_used_last")
    candidate = F.when(
        pct_used.isNotNull(),
        F.struct((-pct_used).alias("rank"), "filesystem", "hostid"),
    )
    grouped = daily.groupBy("day", "host").agg(
        F.count("*").alias("volumes"),
        F.max(pct_used).alias("worst_volume_pct"),
        F.min(candidate).alias("fullest"),
    )
    return grouped.select(
        "day",
        "host",
        "volumes",
        "worst_volume_pct",
        "fullest.hostid",
        "fullest.filesystem",
    )


def fleet_daily(daily: DataFrame, rules: CapacityRules = DEFAULT_RULES) -> DataFrame:
    """Build ``gold_fleet_daily``: the number of reporting hosts and the usage of their fullest volumes per day."""
    level = rules.level(F.col("worst_volume_pct"))
    return (
        get_fullest_volumes(daily)
        .groupBy("day")
        .agg(
            F.count("*").alias("hosts_reporting"),
            round_half_away(F.avg("worst_volume_pct"), 2).alias("avg_worst_volume_pct"),
            round_half_away(F.max("worst_volume_pct"), 2).alias("max_volume_pct"),
            F.count_if(level == "critical").alias("hosts_critical"),
            F.count_if(level == "warning").alias("hosts_warning"),
        )
    )


def backtest_projection(
    daily: DataFrame, horizon_days: int = 7, rules: CapacityRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the linear projection's errors per day and horizon, along with a naive no-change baseline."""
    volume_window = Window.partitionBy(*VOLUME_KEY).orderBy("day_no")
    fit_window = volume_window.rangeBetween(-rules.trend_days, 0)
    horizon_window = volume_window.rangeBetween(1, horizon_days)
    forecasts = (
        daily_levels(daily)
        .withColumns(
            {
                "points": _collect_level_points().over(fit_window),
                "outcomes": _collect_level_points().over(horizon_window),
            }
        )
        .filter(F.size("points") >= rules.min_days_observed)
        .withColumn("pct_per_day", least_squares_slope("points"))
        .withColumn("outcome", F.explode("outcomes"))
        .withColumn("horizon_days", F.expr("outcome.x - day_no"))
    )
    abs_error = F.expr(
        "abs(least(greatest(level + pct_per_day * horizon_days, 0), 100) - outcome.y)"
    )
    return forecasts.groupBy(
        epoch_day_to_timestamp(F.col("day_no")).alias("as_of"), "horizon_days"
    ).agg(
        F.count("*").alias("forecasts"),
        F.avg(abs_error).alias("mean_abs_error"),
        F.max(abs_error).alias("max_abs_error"),
        F.expr("avg(abs(level - outcome.y))").alias("naive_mean_abs_error"),
    )


def compute_robust_growth(
    daily: DataFrame, as_of: date, rules: CapacityRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate growth as the median pairwise slope (Theil-Sen), which is robust to outliers such as a disk cleanup.

    A volume has at most ``trend_days + 1`` points, so its slopes are computed within a single row.
    """
    levels = daily_levels(filter_date_range(daily, *rules.trend_window(as_of)))
    growth = levels.groupBy(*VOLUME_KEY).agg(
        F.sort_array(_collect_level_points()).alias("points")
    )
    growth = growth.select(
        *VOLUME_KEY,
        F.size("points").cast("bigint").alias("days_observed"),
        F.element_at("points", -1)["y"].alias("pct_used_current"),
        theil_sen_slope("points").alias("pct_per_day"),
    )
    return growth.withColumn("days_to_full", rules.days_to_full())


def compute_alert_coverage(
    headroom: DataFrame,
    silver_items: DataFrame,
    open_problems: DataFrame,
    triggers: DataFrame,
) -> DataFrame:
    """Join each volume's status to its open alerts; ``unalerted`` marks warning or critical volumes with none."""
    per_trigger = open_problems.groupBy(F.col("objectid").alias("triggerid")).agg(
        F.count("*").alias("problems"), F.min("clock").alias("clock")
    )
    trigger_items = per_trigger.join(triggers, "triggerid").select(
        "triggerid",
        "problems",
        "clock",
        F.explode(distinct_field_values("items", "itemid")).alias("itemid"),
    )
    volume_items = filter_volume_usage(silver_items).select("itemid", *VOLUME_KEY)
    alerts = (
        salted_join(trigger_items, volume_items, ["itemid"], spread_by=["triggerid"])
        .drop("itemid")
        .distinct()
        .groupBy(*VOLUME_KEY)
        .agg(
            F.sum("problems").alias("problems"),
            F.min("clock").alias("first_alert_clock"),
        )
    )
    is_urgent = F.col("status").isin("critical", "warning")
    has_alert = F.isnotnull("problems")
    coverage = (
        F.when(is_urgent & has_alert, "alerted")
        .when(is_urgent, "unalerted")
        .when(has_alert, "alert_only")
    )
    return headroom.join(alerts, list(VOLUME_KEY), "left").select(
        *VOLUME_KEY,
        "status",
        F.coalesce("problems", F.lit(0)).alias("open_problems"),
        "first_alert_clock",
        coverage.otherwise("quiet").alias("verdict"),
    )


def filter_date_range(df: DataFrame, first: date, last: date) -> DataFrame:
    return df.filter(
        F.col("day").between(
            epoch_day_to_timestamp(to_epoch_day(first)),
            epoch_day_to_timestamp(to_epoch_day(last)),
        )
    )


def _collect_level_points() -> Column:
    return collect_points(F.col("day_no"), F.col("level"))


def _compute_headroom(
    daily: DataFrame, keys: Sequence[str], rules: CapacityRules
) -> DataFrame:
    """Compute headroom grouped by ``keys``, from daily rows with an ``age`` column in days."""
    trend = daily.groupBy(*keys).agg(
        F.max("day").alias("last_day"),
        F.count("*").alias("days_observed"),
        F.min("age").alias("days_since_last_report"),
        F.min_by("pct_used_last", "age").alias("pct_used_current"),
        F.sort_array(collect_points(-F.col("age"), F.col("pct_used_last"))).alias(
            "points"
        ),
    )
    trend = trend.withColumn("pct_per_day", least_squares_slope("points"))
    # Derive the status from unrounded values; only the output columns are rounded.
    with_status = trend.withColumn("days_to_full", rules.days_to_full()).withColumn(
        "status", rules.status()
    )
    pct_used = F.col("pct_used_current")
    return with_status.select(
        *keys,
        "last_day",
        "days_observed",
        "days_since_last_report",
        round_half_away(pct_used, 2).alias("pct_used_current"),
        round_half_away(100 - pct_used, 2).alias("pct_free"),
        round_half_away(F.col("pct_per_day"), 4).alias("pct_per_day"),
        round_half_away(F.col("days_to_full"), 1).alias("days_to_full"),
        "status",
    )
