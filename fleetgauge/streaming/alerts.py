"""Micro-batch steps for streams of problems, snapshots and pushed alerts. Results do not depend on arrival order."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.times import DAY, floor_to
from fleetgauge.operators import alert_patterns
from fleetgauge.operators.alert_patterns import SESSION_GAP_SECONDS, SlidingWindows
from fleetgauge.operators.incidents import (
    DEFAULT_RULES,
    CorrelationRules,
    build_incident_members,
    filter_and_key_problems,
)
from fleetgauge.storage import Store
from fleetgauge.streaming.deltas import MergeOnReadTable
from fleetgauge.streaming.runner import Step, get_affected_partitions

FIRINGS = "firings"
STORMS = "alert_storms"
EPISODES = "alert_episodes"
SNAPSHOTS = "snapshots"
PROBLEM_CHANGES = "problem_changes"
FIRST_SIGHTINGS = MergeOnReadTable("first_sightings", alert_patterns.first_sightings)

DEFAULT_STORM_WINDOWS = SlidingWindows()


def detect_storms(
    triggers: DataFrame,
    rules: CorrelationRules = DEFAULT_RULES,
    windows: SlidingWindows = DEFAULT_STORM_WINDOWS,
    partition_seconds: int = DAY,
) -> Step:
    """Build a step that recomputes alert storms in each partition where a window affected by the batch starts.

    Daily partitions suit backfills. Hourly partitions reduce recomputation for a live stream.
    """
    partition = floor_to(F.col("window_start"), partition_seconds)

    def step(batch: DataFrame, store: Store) -> None:
        new_firings = alert_patterns.count_firings(
            build_incident_members(batch, triggers, rules), windows
        )
        store.append_partitions(
            FIRINGS, new_firings, floor_to(F.col("slide"), partition_seconds)
        )

        partitions = get_affected_partitions(
            batch.select(
                F.explode(windows.containing(F.col("clock"))).alias("window_start")
            ),
            partition,
        )
        lookahead_offsets = range(
            0, partition_seconds + windows.reach, partition_seconds
        )
        firings = store.read(
            FIRINGS,
            partitions={
                start + offset for start in partitions for offset in lookahead_offsets
            },
        )
        storms = alert_patterns.find_storms(firings, windows, rules.fleet_threshold)
        store.replace_partitions(
            STORMS, storms.filter(partition.isin(partitions)), partition, partitions
        )

    return step


def track_episodes(
    rules: CorrelationRules = DEFAULT_RULES, gap_seconds: int = SESSION_GAP_SECONDS
) -> Step:
    """Build a step that sessionizes each batch's problems into the stored episodes, which are its only state."""

    def step(batch: DataFrame, store: Store) -> None:
        # Episodes are partitioned by end day. Those that ended more than a session gap before the batch are unaffected.
        affected_days = get_affected_partitions(
            batch, floor_to(F.col("clock") - gap_seconds, DAY)
        )
        days = {
            day
            for day in (*store.partitions(EPISODES), *affected_days)
            if affected_days and day >= affected_days[0]
        }
        partial_episodes = alert_patterns.build_partial_episodes(
            filter_and_key_problems(batch, rules), gap_seconds
        )
        episodes = alert_patterns.sessionize_episodes(
            partial_episodes.union(store.read(EPISODES, partial_episodes.schema, days)),
            gap_seconds,
        )
        store.replace_partitions(
            EPISODES, episodes, floor_to(F.col("end_clock"), DAY), days
        )

    return step


def feed_problem_changes(batch: DataFrame, store: Store) -> None:
    """Update the change feed with problems that opened, closed or changed severity between consecutive snapshots.

    When a snapshot arrives late or across several batches, its diff and the next snapshot's diff are recomputed.
    """
    poll_clock = F.col("poll_clock")
    batch_polls = store.append_partitions(
        SNAPSHOTS, batch.select(poll_clock, "eventid", "name", "severity"), poll_clock
    )
    poll_pairs = list(pairwise(store.partitions(SNAPSHOTS)))
    affected_polls = {
        *batch_polls,
        *(newer for older, newer in poll_pairs if older in batch_polls),
    }
    successors = {
        older: newer for older, newer in poll_pairs if newer in affected_polls
    }
    changes = alert_patterns.diff_snapshots(
        store.read(SNAPSHOTS, partitions=affected_polls),
        store.read(SNAPSHOTS, partitions=successors),
        successors,
    )
    store.replace_partitions(PROBLEM_CHANGES, changes, poll_clock, affected_polls)


def match_sightings(batch: DataFrame, store: Store) -> None:
    """Merge a batch of ``union_sightings`` rows into the stored first sightings. Matching has no time limit."""
    FIRST_SIGHTINGS.add(
        store, alert_patterns.first_sightings(batch).filter("eventid IS NOT NULL")
    )
