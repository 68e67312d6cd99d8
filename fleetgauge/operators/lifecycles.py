"""Reconstruct closed and ongoing incidents from problem history.

Each problem contributes a delta of +1 when it opens and -1 when it closes, and incident state is derived from running
sums of these deltas. The data is skewed (one alert group may hold a third of all problems), so running sums are
partitioned by day and then offset by the total of the preceding days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.times import DAY, floor_to
from fleetgauge.operators.incidents import (
    DEFAULT_RULES,
    CorrelationRules,
    build_incident_members,
)
from fleetgauge.operators.skew import salted_join
from fleetgauge.storage import materialize


def build_incident_lifecycles(
    problems: DataFrame, triggers: DataFrame, rules: CorrelationRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per ``group_key`` and continuous interval in which at least one of its problems is open.

    ``closed_clock`` is null while any problem is unresolved. ``fleet_clock`` is null unless the number of
    concurrently affected hosts reached the fleet threshold.
    """
    members = build_incident_members(
        problems.filter("r_clock = 0 OR r_clock > clock"), triggers, rules
    )
    members = materialize(
        members.select("group_key", "host", "eventid", "severity", "clock", "r_clock")
    )
    timeline = materialize(_build_state_timeline(members))

    interval_key = ["group_key", "stretch_no"]
    intervals = timeline.groupBy(*interval_key).agg(
        F.min("clock").alias("opened_clock"),
        F.max(F.when(F.col("hosts") == 0, F.col("clock"))).alias("closed_clock"),
        F.max("hosts").alias("peak_hosts"),
        F.min(F.when(F.col("hosts") >= rules.fleet_threshold, F.col("clock"))).alias(
            "fleet_clock"
        ),
    )
    problem_stats = (
        salted_join(members, timeline, ["group_key", "clock"], spread_by=["eventid"])
        .groupBy(*interval_key)
        .agg(
            F.count("*").alias("problems"),
            F.count_distinct("host").alias("host_count"),
            F.max("severity").alias("severity"),
            F.min(F.struct("clock", "eventid"))["eventid"].alias("first_eventid"),
        )
    )
    columns = [
        "opened_clock",
        "closed_clock",
        *problem_stats.columns[2:],
        "peak_hosts",
        "fleet_clock",
    ]
    return intervals.join(problem_stats, interval_key).select("group_key", *columns)


def _build_state_timeline(members: DataFrame) -> DataFrame:
    """Return each group's affected host count and interval number after every second with an open or close event."""
    deltas = members.selectExpr(
        "group_key",
        "host",
        "stack(2, clock, 1, nullif(r_clock, 0), -1) AS (clock, step)",
    )
    open_per_host = _compute_running_sum(
        deltas.filter("clock IS NOT NULL"), ["group_key", "host"], F.col("step")
    )
    host_delta = F.expr("int(total > 0) - int(total - step > 0)")
    host_counts = _compute_running_sum(open_per_host, ["group_key"], host_delta)
    is_interval_start = F.expr("int(total > 0 AND total = step)")
    numbered = _compute_running_sum(
        host_counts, ["group_key"], is_interval_start, F.max("total").alias("hosts")
    )
    return numbered.selectExpr("group_key", "clock", "hosts", "total AS stretch_no")


def _compute_running_sum(
    df: DataFrame, keys: Sequence[str], delta: Column, *extra_aggs: Column
) -> DataFrame:
    """Sum ``delta`` per key and second as ``step``, and add the running sum per key as ``total``."""
    per_second = df.groupBy(*keys, "clock").agg(F.sum(delta).alias("step"), *extra_aggs)
    per_second = materialize(
        per_second.withColumn("day", floor_to(F.col("clock"), DAY))
    )
    per_day = per_second.groupBy(*keys, "day").agg(F.sum("step").alias("step"))
    prior_days_sum = F.sum("step").over(
        Window.partitionBy(*keys).orderBy("day")
    ) - F.col("step")
    intraday_sum = F.sum("step").over(Window.partitionBy(*keys, "day").orderBy("clock"))
    with_offsets = per_second.join(
        per_day.select(*keys, "day", prior_days_sum.alias("before")), [*keys, "day"]
    )
    return with_offsets.withColumn("total", F.col("before") + intraday_sum).drop(
        "day", "before"
    )
