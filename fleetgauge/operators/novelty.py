"""Detect new incidents. An event is *seen* once an incident containing it has been triaged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.operators.incidents import (
    DEFAULT_RULES,
    INCIDENT_KEY,
    CorrelationRules,
    filter_and_key_problems,
)
from fleetgauge.operators.skew import salted_join
from fleetgauge.storage import materialize

# An event that drops out of a poll and reappears is new again, so each run of consecutive polls is keyed separately.
PRESENCE_KEY = ("eventid", "open_since")


def with_presence_intervals(snapshots: DataFrame, polls: Sequence[int]) -> DataFrame:
    """Add the bounds of each run of consecutive polls containing an event (gaps and islands). ``open_since`` is the
    run's first poll, and ``closed_at`` is the poll after its last, or null if the run is ongoing.
    """
    poll_clocks = F.lit(list(polls)).cast("array<bigint>")
    numbered = snapshots.withColumn(
        "poll_no", F.array_position(poll_clocks, F.col("poll_clock")).cast("int")
    )
    missed_polls = F.col("poll_no") - F.row_number().over(
        Window.partitionBy("eventid").orderBy("poll_no")
    )
    run_window = Window.partitionBy("eventid", "missed")
    bounds = {
        "open_since": F.min("poll_clock").over(run_window),
        "closed_at": F.get(poll_clocks, F.max("poll_no").over(run_window)),
    }
    return (
        numbered.withColumn("missed", missed_polls)
        .withColumns(bounds)
        .drop("poll_no", "missed")
    )


def flag_unseen_events(
    members: DataFrame, seen_events: DataFrame, first_poll: int
) -> DataFrame:
    """Add ``unseen``, true if the event is not in ``seen_events`` or appeared or reappeared after ``first_poll``."""
    joined = members.join(
        seen_events.select("eventid", F.lit(True).alias("known")), "eventid", "left"
    )
    return joined.withColumn(
        "unseen", F.isnull("known") | (F.col("open_since") > first_poll)
    ).drop("known")


def flag_answered_incidents(members: DataFrame, replies: DataFrame) -> DataFrame:
    """Return each incident's ``instances`` count and ``answered``, true if its lead event has a recorded reply."""
    incidents = members.groupBy(*INCIDENT_KEY).agg(
        F.max("eventid").alias("eventid"), F.count("*").alias("instances")
    )
    replied_events = (
        replies.select("eventid").distinct().withColumn("replied", F.lit(True))
    )
    joined = incidents.join(replied_events, "eventid", "left")
    return joined.select(
        *INCIDENT_KEY, "instances", F.isnotnull("replied").alias("answered")
    )


def filter_unseen_observations(
    observations: DataFrame,
    incidents: DataFrame,
    event_key: Sequence[str] = ("eventid",),
) -> DataFrame:
    """Keep each event's observations up to and including its first one in an ``answered`` incident.

    ``observations`` has one row per event and poll, for events that were unseen before the first poll.
    """
    joined = salted_join(
        observations,
        incidents.select(*INCIDENT_KEY, "answered"),
        INCIDENT_KEY,
        spread_by=["eventid"],
    )
    seen_at = F.min(F.when(F.col("answered"), F.col("poll_clock"))).over(
        Window.partitionBy(*event_key)
    )
    return (
        joined.withColumn("seen_at", seen_at)
        .filter("seen_at IS NULL OR poll_clock <= seen_at")
        .drop("seen_at")
    )


def get_pending_model_calls(
    observations: DataFrame, attempted_calls: DataFrame, with_retries: bool
) -> DataFrame:
    """Return the incidents to send to the model next, given ``attempted_calls`` and their ``answered`` flags.

    An incident is guaranteed to be new if it is the first unattempted one containing a still unseen event. Each such
    incident starts a ``series``. Its retries are the later incidents that still contain one of those events, and so
    are new only if every earlier call in the series fails.
    """
    event_window = Window.partitionBy(*PRESENCE_KEY).orderBy("poll_clock")
    joined = salted_join(
        observations,
        attempted_calls.select(*INCIDENT_KEY, "answered"),
        INCIDENT_KEY,
        "left",
        spread_by=["eventid"],
    )
    joined = joined.withColumn("seen", F.bool_or("answered").over(event_window))
    pending = joined.filter("answered IS NULL AND seen IS NOT TRUE")
    is_same_group = F.min("group_key").over(event_window) == F.max("group_key").over(
        event_window
    )
    with_wait_start = pending.withColumn(
        "waiting_since", F.when(is_same_group, F.first("poll_clock").over(event_window))
    )
    incidents = with_wait_start.groupBy(*INCIDENT_KEY).agg(
        F.max("waiting_since").alias("head")
    )

    is_head = F.col("head") == F.col("poll_clock")
    latest_head = F.max(F.when(is_head, F.col("head"))).over(
        Window.partitionBy("group_key").orderBy("poll_clock")
    )
    due_calls = incidents.withColumn(
        "due", F.col("head") == latest_head if with_retries else is_head
    ).filter("due")
    return due_calls.select(
        *INCIDENT_KEY, F.xxhash64("head", "group_key").alias("series")
    )


def summarize_polls(
    snapshots: DataFrame,
    seen_events: DataFrame,
    replies: DataFrame,
    rules: CorrelationRules = DEFAULT_RULES,
) -> DataFrame:
    """Count problems, incidents, new incidents and unanswered new incidents for every recorded poll in one batch."""
    members = materialize(
        filter_and_key_problems(snapshots, rules)
        .select(*INCIDENT_KEY, "eventid")
        .distinct()
    )
    incidents = materialize(flag_answered_incidents(members, replies))
    new_incidents = (
        filter_unseen_observations(
            members.join(seen_events, "eventid", "left_anti"), incidents
        )
        .groupBy(*INCIDENT_KEY)
        .count()
    )
    all_polls = snapshots.select("poll_clock")
    return (
        incidents.join(new_incidents, INCIDENT_KEY, "left")
        .unionByName(all_polls, allowMissingColumns=True)
        .groupBy("poll_clock")
        .agg(
            F.coalesce(F.sum("instances"), F.lit(0)).alias("problems"),
            F.count("instances").alias("incidents"),
            F.count("count").alias("new_incidents"),
            F.count_if(F.isnotnull("count") & ~F.col("answered")).alias("unanswered"),
        )
    )


def flag_latest_events(events: DataFrame, limit: int) -> DataFrame:
    """Add ``within_cap``, true for the ``limit`` events with the highest ids."""
    cutoff_id = (
        events.select("eventid")
        .orderBy(F.desc("eventid"))
        .limit(limit)
        .agg(F.min("eventid"))
    )
    return events.withColumn(
        "within_cap", F.coalesce(F.col("eventid") >= cutoff_id.scalar(), F.lit(False))
    )
