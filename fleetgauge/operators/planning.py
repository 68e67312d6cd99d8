"""Capacity planning and procurement views built on the data marts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.times import to_epoch_day, epoch_day_to_timestamp
from fleetgauge.operators.capacity import DEFAULT_RULES, VOLUME_KEY, CapacityRules
from fleetgauge.operators.inventory import CPU_FAMILY, MEMORY_FAMILY

HOST_KEY = ["hostid", "host"]
TOTAL_BYTES, FREE_BYTES = "total", "free"

_STATUS_PRIORITY = ("critical", "warning", "trending", "ok")
# At or above this utilization, volume size cannot be reliably estimated from free bytes.
_MAX_PCT_FOR_SIZING = 99.9


def build_host_overview(
    items: DataFrame,
    hourly: DataFrame,
    headroom: DataFrame,
    as_of: date,
    rules: CapacityRules = DEFAULT_RULES,
) -> DataFrame:
    """Build ``gold_host_overview``: recent CPU and memory utilization and volume status per host."""
    is_recent = F.col("day").between(
        *(
            epoch_day_to_timestamp(to_epoch_day(day))
            for day in rules.trend_window(as_of)
        )
    )

    def recent_mean(family: str) -> Column:
        return F.avg(
            F.when(is_recent & (F.col("metric_family") == family), F.col("value_avg"))
        )

    usage = hourly.groupBy(*HOST_KEY).agg(
        F.max("hour_ts").alias("last_seen_at"),
        recent_mean(CPU_FAMILY).alias("cpu_pct"),
        recent_mean(MEMORY_FAMILY).alias("memory_pct"),
    )
    status = F.col("status")
    next_full = F.min(
        F.when(
            (status != "stale") & F.isnotnull("days_to_full"),
            F.struct("days_to_full", "filesystem"),
        )
    )
    volumes = headroom.groupBy(*HOST_KEY).agg(
        F.count("*").alias("volumes"),
        F.count_if(status == "stale").alias("stale_volumes"),
        F.coalesce(
            *(F.when(F.bool_or(status == name), name) for name in _STATUS_PRIORITY)
        ).alias("worst_status"),
        next_full["filesystem"].alias("next_full_volume"),
        next_full["days_to_full"].alias("days_to_full"),
    )
    hosts = items.groupBy(*HOST_KEY).agg(F.count("*").alias("items"))
    return (
        hosts.join(usage, HOST_KEY, "left")
        .join(volumes, HOST_KEY, "left")
        .fillna(0, ["volumes", "stale_volumes"])
    )


def estimate_volume_sizes(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Estimate each volume's ``size_bytes`` from its latest total, falling back to its latest valid free-space reading."""
    mode = F.col("measurement_mode")
    latest = F.max(F.struct("hour_ts", "itemid", "value_avg")).alias("latest")
    readings = hourly.filter(
        mode.isin(TOTAL_BYTES, FREE_BYTES) & (F.col("value_avg") > 0)
    )
    latest_per_day = readings.groupBy(*VOLUME_KEY, "day", mode).agg(latest)
    valid_readings = latest_per_day.join(
        daily.select(*VOLUME_KEY, "day", "pct_used_avg"), [*VOLUME_KEY, "day"], "left"
    ).filter((mode == TOTAL_BYTES) | (F.col("pct_used_avg") < _MAX_PCT_FOR_SIZING))
    value = F.col("latest.value_avg")
    size = F.when(mode == TOTAL_BYTES, value).otherwise(
        100 * value / (100 - F.col("pct_used_avg"))
    )
    best_estimate = F.max(
        F.struct(
            mode == TOTAL_BYTES,
            "day",
            mode.alias("size_source"),
            size.alias("size_bytes"),
        )
    )
    return (
        valid_readings.groupBy(*VOLUME_KEY)
        .agg(best_estimate.alias("best"))
        .select(*VOLUME_KEY, "best.size_source", "best.size_bytes")
    )


def forecast_storage_demand(
    headroom: DataFrame, sizes: DataFrame, horizon_days: int, target_pct: float
) -> DataFrame:
    """Forecast the size each non-stale volume needs to stay within ``target_pct`` for the next ``horizon_days``."""
    current_pct = F.col("pct_used_current")
    size = F.col("size_bytes")
    projected_pct = F.when(F.isnull("days_to_full"), current_pct).otherwise(
        current_pct + horizon_days * F.col("pct_per_day")
    )
    return (
        headroom.filter("status != 'stale'")
        .join(sizes, list(VOLUME_KEY), "left")
        .select(
            *VOLUME_KEY,
            "status",
            projected_pct.alias("projected_pct"),
            "size_source",
            size,
            (size * current_pct / 100).alias("used_bytes"),
            F.when(
                projected_pct.isNotNull(),
                F.greatest(size, size * projected_pct / target_pct),
            ).alias("needed_bytes"),
        )
    )
