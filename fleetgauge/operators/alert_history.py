"""Historical alert analytics over the table of all problems, open or resolved.

The data is skewed: one trigger, name or host may account for a third of the problems. Every operator pre-aggregates
per second (or hour), so the size of later sorts is bounded by the time range rather than by alert volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.alerts import (
    HIGH,
    group_key,
    has_min_severity,
    parse_severity_code,
    severity_label,
)
from fleetgauge.functions.times import DAY, HOUR, ceil_to, floor_to, utc_timestamp
from fleetgauge.operators.evidence import explode_trigger_hosts
from fleetgauge.operators.incidents import (
    DEFAULT_RULES,
    CorrelationRules,
    filter_and_key_problems,
    with_first_host,
)
from fleetgauge.operators.inventory import filter_by_value_type
from fleetgauge.operators.ordering import (
    aggregate_with_percentiles,
    with_rolling_aggregates,
)
from fleetgauge.operators.samples import SAMPLE_ORDER, TREND_HOURS, numeric_samples
from fleetgauge.operators.skew import salted_join, semi_join_and_transform
from fleetgauge.storage import materialize

_MAX_BOUNDARIES_PER_HOUR = 8


def filter_open_at(problems: DataFrame, as_of: int) -> DataFrame:
    """Return the problems that had started, and not yet recovered, at ``as_of``."""
    return problems.filter(
        (F.col("clock") <= as_of)
        & ((F.col("r_clock") == 0) | (F.col("r_clock") > as_of))
    )


def compute_resolution_times(problems: DataFrame) -> DataFrame:
    """Compute problem counts and time-to-resolution statistics per group key."""
    seconds = F.expr(
        "CASE WHEN r_clock != 0 THEN greatest(r_clock - clock, 0) END"
    ).alias("seconds")
    durations = materialize(
        problems.select("eventid", group_key(F.col("name")).alias("group_key"), seconds)
    )
    aggregates = [
        F.count("*").alias("problems"),
        F.count_if(F.isnull("seconds")).alias("still_open"),
        F.count("seconds").alias("resolved"),
        F.avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    ]
    percentiles = {"p50_seconds": 50, "p90_seconds": 90}
    summary = aggregate_with_percentiles(
        durations, ["group_key"], "seconds", percentiles, aggregates, ["eventid"]
    )
    return summary.select(
        "group_key",
        "problems",
        "still_open",
        "resolved",
        "mean_seconds",
        *percentiles,
        "max_seconds"
    )


def find_flapping_triggers(
    problems: DataFrame, window_seconds: int = HOUR, min_burst: int = 5
) -> DataFrame:
    """Return the triggers that fired at least ``min_burst`` times within a rolling window of ``window_seconds``."""
    per_second = problems.groupBy("objectid", "clock").agg(
        F.count("*").alias("fired"), F.max(F.struct("eventid", "name")).alias("newest")
    )
    bursts = with_rolling_aggregates(
        per_second, ["objectid"], window_seconds, {"burst": (F.sum, "fired")}
    )
    per_trigger = bursts.groupBy("objectid").agg(
        F.max("newest")["name"].alias("name"),
        F.sum("fired").alias("problems"),
        F.sum(F.when(F.col("burst") >= min_burst, F.col("fired"))).alias(
            "flapping_problems"
        ),
        F.max("burst").alias("peak_burst"),
        F.min_by("clock", F.struct(-F.col("burst"), "clock")).alias("peak_clock"),
    )
    return per_trigger.filter(F.col("peak_burst") >= min_burst)


def compute_correlation_savings(
    problems: DataFrame,
    triggers: DataFrame,
    first: int,
    last: int,
    rules: CorrelationRules = DEFAULT_RULES,
) -> DataFrame:
    """Count open problems, exact names and masked-name incidents every 24 hours from ``first`` through ``last``."""
    intervals = _open_intervals(
        filter_and_key_problems(problems, rules), first, last, DAY
    )
    snapshot_times = F.explode(F.sequence("opens", F.col("closes") - DAY, F.lit(DAY)))
    per_incident = (
        with_first_host(intervals, triggers)
        .withColumn("moment", snapshot_times)
        .groupBy("moment", "group_key")
        .agg(
            F.count("*").alias("instances"),
            F.count_distinct("name").alias("names"),
            F.count_distinct("host").alias("hosts"),
        )
    )
    date_spine = problems.sparkSession.range(first, last + 1, DAY, 1).toDF("moment")
    return (
        per_incident.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(utc_timestamp(F.col("moment")).alias("snapshot_at"))
        .agg(
            F.expr("coalesce(sum(instances), 0)").alias("problems"),
            F.expr("coalesce(sum(names), 0)").alias("exact_names"),
            F.count("group_key").alias("incidents"),
            F.count_if(F.col("hosts") >= rules.fleet_threshold).alias(
                "fleet_incidents"
            ),
            F.expr("coalesce(max(instances), 0)").alias("largest_incident"),
        )
    )


def build_open_timeline(
    problems: DataFrame, triggers: DataFrame, first: int, last: int
) -> DataFrame:
    """Count open problems and affected hosts per severity for every hour from ``first`` through ``last``.

    Each problem becomes two delta rows regardless of duration: +1 when it opens and -1 when it closes. Running sums
    per host detect when a host becomes affected or recovers, and running sums of those changes give the timeline.
    """
    labelled = problems.withColumn(
        "severity_label", severity_label(parse_severity_code(F.col("severity")))
    )
    deltas = (
        with_first_host(_open_intervals(labelled, first, last, HOUR), triggers)
        .select("severity_label", "hostid", _explode_interval_deltas("opens", "closes"))
        .groupBy("severity_label", "hostid", "at")
        .agg(F.sum("step").alias("step"))
    )
    open_on_host = F.sum("step").over(
        Window.partitionBy("severity_label", "hostid").orderBy("at")
    )
    host_delta = F.expr("if(hostid IS NULL, 0, int(open > 0) - int(open - step > 0))")
    fleet_deltas = (
        deltas.withColumn("open", open_on_host)
        .groupBy("severity_label", "at")
        .agg(F.sum("step").alias("step"), F.sum(host_delta).alias("host_step"))
    )
    severity_window = Window.partitionBy("severity_label").orderBy("at")
    running_totals = fleet_deltas.withColumns(
        {
            "open_problems": F.sum("step").over(severity_window),
            "hosts": F.sum("host_step").over(severity_window),
            "through": F.lead("at").over(severity_window) - HOUR,
        }
    ).filter("open_problems > 0")
    hourly = running_totals.withColumn(
        "at", F.explode(F.sequence("at", "through", F.lit(HOUR)))
    )
    return hourly.select(
        utc_timestamp(F.col("at")).alias("hour_ts"),
        "severity_label",
        "open_problems",
        "hosts",
    )


def compute_problem_duration(
    problems: DataFrame,
    triggers: DataFrame,
    since: int,
    until: int,
    min_severity: int = HIGH,
) -> DataFrame:
    """Sum the seconds per host and day with an open problem of at least ``min_severity``; overlaps count once."""
    intervals = _open_intervals(
        problems.filter(has_min_severity(F.col("severity"), min_severity)),
        since,
        until - 1,
        1,
    )
    days = F.explode(
        F.sequence(floor_to(F.col("opens"), DAY), F.col("closes") - 1, F.lit(DAY))
    )
    clipped_to_day = {
        "opens": F.greatest("opens", "day"),
        "closes": F.least("closes", F.col("day") + DAY),
    }
    deltas = (
        explode_trigger_hosts(intervals, triggers, spread_by=["eventid"])
        .withColumn("day", days)
        .withColumns(clipped_to_day)
        .select("hostid", "day", _explode_interval_deltas("opens", "closes"))
        .groupBy("hostid", "day", "at")
        .agg(F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("opened"))
    )
    host_day_window = Window.partitionBy("hostid", "day").orderBy("at")
    running_totals = deltas.withColumns(
        {
            "open": F.sum("step").over(host_day_window),
            "seconds": F.lead("at").over(host_day_window) - F.col("at"),
        }
    )
    per_day = running_totals.groupBy("hostid", "day").agg(
        F.expr("sum(if(open > 0, seconds, 0))").alias("problem_seconds"),
        F.sum("opened").alias("problems"),
        F.max("open").alias("peak_open"),
    )
    return per_day.withColumn("day", utc_timestamp(F.col("day")))


def summarize_pre_alert_metrics(
    problems: DataFrame,
    triggers: DataFrame,
    history: DataFrame,
    items: DataFrame,
    hours: int = TREND_HOURS,
) -> DataFrame:
    """Return the sample count and the first and latest sample of each problem's metric in the preceding ``hours``.

    To avoid joining problems to raw samples, each item's samples are pre-aggregated into segments that never cross
    a lookback boundary. The alerts are unioned into that smaller series and get their values from rolling aggregates.
    """
    lookback = hours * HOUR
    min_clock, max_clock = history.agg(
        F.min("clock"), F.max("clock") + lookback
    ).first()
    events = with_first_host(
        problems.filter(F.col("clock").between(min_clock, max_clock)), triggers
    )
    events = salted_join(
        events,
        filter_by_value_type(items).select("itemid"),
        ["itemid"],
        "left_semi",
        spread_by=["eventid"],
    )
    events = materialize(events.select("eventid", "itemid", "clock"))
    alerts = events.select("itemid", "clock").distinct()

    series = _aggregate_segments(history, alerts, lookback).unionByName(
        alerts, allowMissingColumns=True
    )
    aggregates = {
        "samples": (F.sum, "readings"),
        "first": (F.min, "opening"),
        "latest": (F.max, "closing"),
    }
    rolling_stats = with_rolling_aggregates(
        series, ["itemid"], lookback + 1, aggregates
    )
    alert_stats = rolling_stats.filter("readings IS NULL AND samples > 0").selectExpr(
        "itemid",
        "clock",
        "samples",
        "latest.clock AS latest_clock",
        "latest.value AS latest_value",
        "first.clock AS first_clock",
        "first.value AS first_value",
    )
    matched = salted_join(
        events, alert_stats, ["itemid", "clock"], spread_by=["eventid"]
    )
    return matched.select("eventid", *alert_stats.drop("clock").columns)


def find_precursors(
    problems: DataFrame, triggers: DataFrame, lead_seconds: int = 600
) -> DataFrame:
    """Find pairs of group keys where one fires shortly before the other on the same host.

    Time is split into buckets of ``lead_seconds``. A key precedes a problem if and only if its first firing in the
    problem's bucket is earlier, or its last firing in the previous bucket is within ``lead_seconds``. The join can
    therefore run between group keys, like the result, rather than between individual problems.
    """
    with_host = with_first_host(problems, triggers).filter("hostid IS NOT NULL")
    per_second = with_host.groupBy(
        "hostid", group_key(F.col("name")).alias("key"), "clock"
    ).count()
    buckets = materialize(
        per_second.groupBy(
            "hostid", "key", floor_to(F.col("clock"), lead_seconds).alias("slot")
        ).agg(
            F.min("clock").alias("first"),
            F.max("clock").alias("last"),
            F.sum("count").alias("problems"),
            F.collect_list(F.struct("clock", "count")).alias("firings"),
        )
    )
    match_bounds = F.array(
        F.struct(
            "slot",
            F.col("first").alias("after"),
            F.lit(None).cast("bigint").alias("through"),
        ),
        F.struct(
            (F.col("slot") + lead_seconds).alias("slot"),
            F.lit(None).cast("bigint").alias("after"),
            (F.col("last") + lead_seconds).alias("through"),
        ),
    )
    earlier = (
        buckets.select(
            "hostid", F.col("key").alias("earlier_key"), F.inline(match_bounds)
        )
        .groupBy("hostid", "slot", "earlier_key")
        .agg(F.min("after").alias("after"), F.max("through").alias("through"))
    )
    later = buckets.withColumnRenamed("key", "later_key")
    preceded_count = F.expr(
        "aggregate(firings, 0L, (n, f) -> n + if(f.clock > after OR f.clock <= through, f.count, 0))"
    )
    pairs = (
        salted_join(later, earlier, ["hostid", "slot"], spread_by=["later_key"])
        .withColumn("preceded", preceded_count)
        .filter("earlier_key != later_key AND preceded > 0")
        .groupBy("earlier_key", "later_key")
        .agg(
            F.sum("preceded").alias("preceded"),
            F.count_distinct("hostid").alias("hosts"),
        )
    )
    totals = later.groupBy("later_key").agg(F.sum("problems").alias("problems"))
    with_totals = salted_join(
        pairs, totals, ["later_key"], spread_by=["earlier_key"], census=later
    )
    return with_totals.selectExpr(
        "earlier_key", "later_key", "preceded", "hosts", "preceded / problems AS share"
    )


def _aggregate_segments(
    history: DataFrame, alerts: DataFrame, lookback: int
) -> DataFrame:
    """Aggregate the samples near ``alerts`` into time segments, each starting at ``clock``.

    Segments are split on the hour and at the lookback boundaries of the item's alerts, so each lies entirely inside
    or outside every lookback window. An hour with too many boundaries falls back to one-second segments.
    """
    clock = F.col("clock")
    hour = floor_to(F.col("clock"), HOUR)
    lookback_hours = F.sequence(floor_to(clock - lookback, HOUR), clock, F.lit(HOUR))
    hour_boundary = F.when(floor_to(F.col("cut"), HOUR) == F.col("hour"), F.col("cut"))
    boundary_set = F.when(
        F.size(F.collect_set(hour_boundary)) <= _MAX_BOUNDARIES_PER_HOUR,
        F.collect_set(hour_boundary),
    )
    boundaries = materialize(
        alerts.withColumn("hour", F.explode(lookback_hours))
        .withColumn("cut", F.explode(F.array(clock - lookback, clock + 1)))
        .groupBy("itemid", "hour")
        .agg(boundary_set.alias("cuts"))
    )

    join_keys = ["itemid", "hour"]
    history_with_hour = history.withColumn("hour", hour)
    samples = semi_join_and_transform(
        history_with_hour, boundaries, join_keys, then=numeric_samples
    ).withColumn("hour", hour)
    prior_boundaries = (
        F.when(F.get("cuts", i) <= clock, F.get("cuts", i))
        for i in range(_MAX_BOUNDARIES_PER_HOUR)
    )
    segment_start = F.when(F.isnull("cuts"), clock).otherwise(
        F.greatest("hour", *prior_boundaries)
    )
    sample = F.struct(*SAMPLE_ORDER, "value")
    return (
        salted_join(
            samples,
            boundaries,
            join_keys,
            spread_by=SAMPLE_ORDER,
            census=history_with_hour,
        )
        .groupBy("itemid", segment_start.alias("start"))
        .agg(
            F.count("*").alias("readings"),
            F.min(sample).alias("opening"),
            F.max(sample).alias("closing"),
        )
        .withColumnRenamed("start", "clock")
    )


def _open_intervals(problems: DataFrame, first: int, last: int, step: int) -> DataFrame:
    """Return the problems open at any point of the time grid ``first``, ``first + step``, ... up to ``last``.

    ``opens`` is the first grid point at which the problem is open and ``closes`` is one step past the last.
    """
    end = last - (last - first) % step + step

    def ceil_to_grid(clock: Column) -> Column:
        return (
            ceil_to(F.least(F.greatest(clock, F.lit(first)), F.lit(end)) - first, step)
            + first
        )

    recovery_clock = F.when(F.col("r_clock") != 0, F.col("r_clock")).otherwise(end)
    intervals = problems.withColumns(
        {"opens": ceil_to_grid(F.col("clock")), "closes": ceil_to_grid(recovery_clock)}
    )
    return intervals.filter("opens < closes")


def _explode_interval_deltas(start_col: str, end_col: str) -> Column:
    """Explode an interval into two (``at``, ``step``) rows: +1 at its start and -1 at its end."""
    return F.stack(
        F.lit(2), F.col(start_col), F.lit(1), F.col(end_col), F.lit(-1)
    ).alias("at", "step")
