"""CPU and memory utilisation: summary statistics, hourly anomalies and sustained busy intervals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.lists import first_element_field
from fleetgauge.functions.times import HOUR, floor_to
from fleetgauge.operators.inventory import CPU_FAMILY, MEMORY_FAMILY, filter_by_families
from fleetgauge.operators.ordering import aggregate_with_percentiles
from fleetgauge.operators.samples import (
    SAMPLE_ORDER,
    TIME_BUCKET_SECONDS,
    get_item_samples,
)
from fleetgauge.storage import materialize

BUSY_THRESHOLD_PCT = 85


def compute_host_utilisation(
    metric_hours: DataFrame, busy_pct: float = BUSY_THRESHOLD_PCT
) -> DataFrame:
    """Compute the mean, median, 95th percentile and peak CPU and memory usage per host from silver metric hours."""
    group_keys = ["hostid", "host", "metric_family"]
    row_key = ["itemid", "clock_epoch"]
    usage = materialize(
        _filter_usage_hours(metric_hours).select(
            *group_keys, *row_key, "sample_count", "value_avg", "value_max"
        )
    )
    weight = F.when(F.col("sample_count") > 0, F.col("sample_count"))
    agg_exprs = [
        F.count("*").alias("hours_observed"),
        (F.sum(F.col("value_avg") * weight) / F.sum(weight)).alias("mean_pct"),
        F.max("value_max").alias("peak_pct"),
        F.count_if(F.col("value_avg") >= busy_pct).alias("busy_hours"),
    ]
    summary = aggregate_with_percentiles(
        usage,
        group_keys,
        "value_avg",
        {"p50_pct": 50, "p95_pct": 95},
        agg_exprs,
        row_key,
    )
    return summary.select(
        *group_keys,
        "hours_observed",
        "mean_pct",
        "p50_pct",
        "p95_pct",
        "peak_pct",
        "busy_hours",
    )


def detect_seasonal_anomalies(
    metric_hours: DataFrame,
    score_from: int,
    min_baseline_hours: int = 7,
    min_stddev: float = 1,
    z_threshold: float = 3,
) -> DataFrame:
    """Return the hours from ``score_from`` onward that are z-score outliers against the item's hour-of-day baseline."""
    in_scoring_period = F.col("clock_epoch") >= score_from
    baseline_value = F.when(~in_scoring_period, F.col("value_avg"))
    hour_of_day_window = Window.partitionBy("itemid", F.hour("hour_ts"))
    baseline_cols = {
        "baseline_hours": F.count(baseline_value).over(hour_of_day_window),
        "expected": F.avg(baseline_value).over(hour_of_day_window),
        "spread": F.greatest(
            F.stddev_samp(baseline_value).over(hour_of_day_window),
            F.lit(float(min_stddev)),
        ),
    }
    with_baseline = (
        _filter_usage_hours(metric_hours)
        .withColumns(baseline_cols)
        .filter(in_scoring_period & (F.col("baseline_hours") >= min_baseline_hours))
    )
    z_score = F.expr("(value_avg - expected) / spread").alias("z_score")
    scored = with_baseline.select(
        "itemid",
        "hour_ts",
        "hostid",
        "metric_family",
        "value_avg",
        *baseline_cols,
        z_score,
    )
    return scored.filter(F.abs("z_score") >= z_threshold)


def find_busy_intervals(
    history: DataFrame,
    items: DataFrame,
    busy_pct: float = BUSY_THRESHOLD_PCT,
    max_gap_seconds: int = 300,
    min_duration_seconds: int = 1_800,
) -> DataFrame:
    """Return sustained intervals of consecutive busy CPU samples, with the host's peak memory usage during each."""
    item_hosts = items.select("itemid", "key_", first_element_field("hosts", "hostid"))
    cpu_items = item_hosts.filter(F.col("key_") == CPU_FAMILY).drop("key_")
    memory_items = item_hosts.filter(
        (F.col("key_") == MEMORY_FAMILY) & F.isnotnull("hostid")
    ).drop("key_")

    intervals = _sessionize_busy_samples(
        get_item_samples(history, cpu_items),
        busy_pct,
        max_gap_seconds,
        min_duration_seconds,
    )
    intervals = intervals.join(cpu_items, "itemid")
    host_memory = (
        get_item_samples(history, memory_items)
        .groupBy("itemid", "clock")
        .agg(F.max("value").alias("memory"))
        .join(memory_items, "itemid")
        .groupBy(F.col("hostid").alias("memory_hostid"), "clock")
        .agg(F.max("memory").alias("memory"))
    )
    # Bin the range join by hour: each join key matches at most one reading per second, not the host's whole series.
    hour_bins = F.sequence(
        floor_to(F.col("start_clock"), HOUR), F.col("end_clock"), F.lit(HOUR)
    )
    join_condition = (
        (F.col("hostid") == F.col("memory_hostid"))
        & (F.col("hour") == floor_to(F.col("clock"), HOUR))
        & F.expr("clock BETWEEN start_clock AND end_clock")
    )
    return (
        intervals.withColumn("hour", F.explode(hour_bins))
        .join(host_memory, join_condition, "left")
        .groupBy(
            "itemid",
            "start_clock",
            "end_clock",
            "hostid",
            "samples",
            "cpu_mean",
            "cpu_peak",
        )
        .agg(F.max("memory").alias("memory_peak"))
    )


def _filter_usage_hours(metric_hours: DataFrame) -> DataFrame:
    return filter_by_families(metric_hours, CPU_FAMILY, MEMORY_FAMILY).filter(
        "value_avg IS NOT NULL"
    )


def _sessionize_busy_samples(
    samples: DataFrame, busy_pct: float, max_gap_seconds: int, min_duration_seconds: int
) -> DataFrame:
    """Find busy segments within short time buckets, then merge each item's adjacent segments into intervals.

    A bucket is too short to contain a session-ending gap or a complete interval. A segment with an idle sample on
    both sides can therefore be dropped, which leaves at most two per bucket regardless of the sampling rate.
    """
    bucket_seconds = max(
        1, min(TIME_BUCKET_SECONDS, max_gap_seconds, min_duration_seconds)
    )
    bucket_window = Window.partitionBy("itemid", "slice").orderBy(*SAMPLE_ORDER)
    full_bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_idle = F.col("value") < busy_pct
    with_idle_counts = samples.withColumn(
        "slice", floor_to(F.col("clock"), bucket_seconds)
    ).withColumns(
        {
            "idle_before": F.count_if(is_idle).over(bucket_window),
            "idle_in_slice": F.count_if(is_idle).over(full_bucket_window),
        }
    )
    can_reach_min_duration = F.expr("idle_before IN (0, idle_in_slice)") | F.lit(
        min_duration_seconds <= 0
    )
    # A bucket that ends on an idle sample yields an empty segment, which acts as a session boundary.
    segments = (
        with_idle_counts.filter(can_reach_min_duration)
        .withColumns(
            {name: F.when(~is_idle, F.col(name)) for name in ("clock", "value")}
        )
        .groupBy("itemid", "slice", "idle_before")
        .agg(
            F.min("clock").alias("start_clock"),
            F.max("clock").alias("end_clock"),
            F.count("value").alias("samples"),
            F.sum("value").alias("total"),
            F.max("value").alias("peak"),
        )
    )

    item_window = Window.partitionBy("itemid").orderBy("slice", "idle_before")
    gap_seconds = F.col("start_clock") - F.lag("end_clock").over(item_window)
    return (
        segments.withColumn(
            "starts_run", (F.col("idle_before") > 0) | (gap_seconds > max_gap_seconds)
        )
        .withColumn("run_no", F.count_if("starts_run").over(item_window))
        .groupBy("itemid", "run_no")
        .agg(
            F.min("start_clock").alias("start_clock"),
            F.max("end_clock").alias("end_clock"),
            F.sum("samples").alias("samples"),
            F.try_divide(F.sum("total"), F.sum("samples")).alias("cpu_mean"),
            F.max("peak").alias("cpu_peak"),
        )
        .filter(F.col("end_clock") - F.col("start_clock") >= min_duration_seconds)
    )
