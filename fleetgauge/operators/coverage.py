"""Telemetry coverage: host reporting gaps, fleet-wide drops, and approximate counts of reporting items and hosts.

Rolling calendar windows are computed by exploding each daily row to the days it affects and re-aggregating,
which avoids moving the whole calendar into a single partition.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.lists import first_element_field
from fleetgauge.functions.times import (
    to_epoch_day,
    epoch_seconds_to_day,
    epoch_day_to_timestamp,
)
from fleetgauge.storage import materialize_with_metrics

DAYS_PER_WEEK = 7
# 2^14 registers give a standard error of 0.8% and near-exact counts at low cardinality.
_HLL_PRECISION_BITS = 14


def find_reporting_gaps(
    trends: DataFrame, items: DataFrame, end_date: date
) -> DataFrame:
    """Return each range of consecutive days without telemetry, from a host's first report through ``end_date``."""
    end_day = to_epoch_day(end_date)
    item_hosts = items.filter("hostid != 0").select("itemid", "hostid")
    item_days = (
        _count_by_item_day(trends)
        .filter(F.col("day_no") <= end_day)
        .join(item_hosts, "itemid")
    )
    next_report_day = F.coalesce(
        F.lead("day_no").over(Window.partitionBy("hostid").orderBy("day_no")),
        end_day + 1,
    )
    gaps = (
        item_days.select("hostid", "day_no")
        .distinct()
        .select(
            "hostid",
            (F.col("day_no") + 1).alias("first"),
            (next_report_day - 1).alias("last"),
        )
        .filter("first <= last")
    )
    return gaps.select(
        "hostid",
        epoch_day_to_timestamp(F.col("first")).alias("gap_start"),
        epoch_day_to_timestamp(F.col("last")).alias("gap_end"),
        F.expr("last - first + 1").alias("days"),
        (F.col("last") == end_day).alias("ongoing"),
    )


def find_coverage_drops(daily: DataFrame, threshold_pct: int = 80) -> DataFrame:
    """Count reporting, lost and gained hosts per day, and flag drops relative to the previous seven days' peak."""
    day_no = F.col("day_no")
    is_retained = (
        F.lag("day_no").over(Window.partitionBy("host").orderBy("day_no")) == day_no - 1
    )
    host_days = daily.select(
        "host", to_epoch_day(F.col("day")).alias("day_no")
    ).distinct()
    counts, day_range = materialize_with_metrics(
        host_days.withColumn("stayed", is_retained)
        .groupBy("day_no")
        .agg(F.count("*").alias("hosts"), F.count_if("stayed").alias("stayed")),
        first=F.min("day_no"),
        last=F.max("day_no"),
    )
    first_day, last_day = (
        (0, -1)
        if day_range["first"] is None
        else (day_range["first"], day_range["last"])
    )
    calendar = daily.sparkSession.range(first_day, last_day + 1).select(
        F.col("id").cast("int").alias("day_no")
    )

    def value_at_lag(lag: int, col_name: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("lag") == lag, F.col(col_name))), F.lit(0))

    prior_week_max = F.coalesce(
        F.max(F.when(F.col("lag") > 0, F.col("hosts"))), F.lit(0)
    )
    daily_coverage = (
        _explode_following_days(counts, DAYS_PER_WEEK)
        .filter(day_no <= last_day)
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("day_no")
        .agg(
            epoch_day_to_timestamp(day_no).alias("day"),
            value_at_lag(0, "hosts").alias("hosts_reporting"),
            (value_at_lag(1, "hosts") - value_at_lag(0, "stayed")).alias("hosts_lost"),
            (value_at_lag(0, "hosts") - value_at_lag(0, "stayed")).alias(
                "hosts_gained"
            ),
            F.when(day_no > first_day, prior_week_max).alias("baseline"),
        )
    )
    is_drop = F.col("hosts_reporting") * 100 < F.col("baseline") * threshold_pct
    return daily_coverage.withColumn("is_drop", F.coalesce(is_drop, F.lit(False))).drop(
        "day_no"
    )


def estimate_coverage(trends: DataFrame, items: DataFrame) -> DataFrame:
    """Estimate distinct items and hosts per day, and per trailing week by merging the daily HyperLogLog sketches."""
    item_days = _count_by_item_day(trends).join(
        items.select("itemid", first_element_field("hosts", "hostid")), "itemid", "left"
    )
    sketches = item_days.groupBy("day_no").agg(
        F.sum("count").alias("rows_loaded"),
        F.hll_sketch_agg("itemid", _HLL_PRECISION_BITS).alias("items"),
        F.hll_sketch_agg("hostid", _HLL_PRECISION_BITS).alias("hosts"),
    )

    def current_day_value(value: Column) -> Column:
        return F.max(F.when(F.col("lag") == 0, value))

    weekly = (
        _explode_following_days(sketches, DAYS_PER_WEEK - 1)
        .groupBy(epoch_day_to_timestamp(F.col("day_no")).alias("day"))
        .agg(
            current_day_value(F.col("rows_loaded")).alias("rows_loaded"),
            current_day_value(F.hll_sketch_estimate("items")).alias("items_day"),
            current_day_value(F.hll_sketch_estimate("hosts")).alias("hosts_day"),
            F.hll_sketch_estimate(F.hll_union_agg("items")).alias("items_week"),
            F.hll_sketch_estimate(F.hll_union_agg("hosts")).alias("hosts_week"),
        )
    )
    return weekly.filter("rows_loaded IS NOT NULL")


def _count_by_item_day(trends: DataFrame) -> DataFrame:
    """Count rows per item and day. Duplicate hours do not affect presence, so they are not deduplicated."""
    return trends.groupBy(
        "itemid", epoch_seconds_to_day(F.col("clock")).alias("day_no")
    ).count()


def _explode_following_days(df: DataFrame, num_days: int) -> DataFrame:
    """Replicate each row for its own ``day_no`` and the next ``num_days`` days, with the offset in ``lag``."""
    lagged = df.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(num_days))))
    return lagged.withColumn("day_no", F.col("day_no") + F.col("lag"))
