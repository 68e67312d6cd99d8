"""Alert storm detection, episode sessionization, snapshot diffs, and push versus poll latency.

Each is built on mergeable partial aggregates, so a streaming job can merge new problems into its stored result and
a batch job gets the same result from the full dataset.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions import strict_json
from fleetgauge.functions.times import epoch_seconds, floor_to

SESSION_GAP_SECONDS = 1_800
OPTIONAL_PUSH_MEMBERS = ("trigger_name", "host", "severity")


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding windows of length ``slides * slide_seconds``, starting at every multiple of ``slide_seconds``."""

    slide_seconds: int = 120
    slides: int = 5

    @property
    def reach(self) -> int:
        """Offset in seconds from the start of a window to the start of its last slide."""
        return (self.slides - 1) * self.slide_seconds

    def containing(self, clock: Column) -> Column:
        """Return the start times of the windows that contain ``clock``."""
        latest_start = floor_to(clock, self.slide_seconds)
        return F.sequence(
            latest_start - self.reach, latest_start, F.lit(self.slide_seconds)
        )


def count_firings(problems: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Pre-aggregate problems per group key, host and slide, as input for ``find_storms``."""
    slide = floor_to(F.col("clock"), windows.slide_seconds).alias("slide")
    return problems.groupBy("group_key", "host", slide).agg(
        F.count("*").alias("problems"),
        F.max("severity").alias("severity"),
        F.min("clock").alias("first_clock"),
    )


def find_storms(
    firings: DataFrame, windows: SlidingWindows, min_hosts: int
) -> DataFrame:
    """Find the windows in which one group key fires on at least ``min_hosts`` hosts."""
    return (
        firings.withColumn(
            "window_start", F.explode(windows.containing(F.col("slide")))
        )
        .groupBy("window_start", "group_key")
        .agg(
            F.count_distinct("host").alias("host_count"),
            F.sum("problems").alias("problems"),
            F.max("severity").alias("severity"),
            F.min("first_clock").alias("first_clock"),
        )
        .filter(F.col("host_count") >= min_hosts)
    )


def build_partial_episodes(
    problems: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate keyed problems into time buckets that are too short to contain a session gap.

    ``sessionize_episodes`` then sorts only one row per group key and bucket, regardless of alert volume.
    """
    single_problem_episodes = problems.selectExpr(
        "*",
        "clock AS start_clock",
        "clock AS end_clock",
        "1L AS problems",
        "eventid AS lead_eventid",
    )
    return _merge_episodes(
        single_problem_episodes, floor_to(F.col("clock"), gap_seconds)
    )


def sessionize_episodes(
    episodes: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge partial or complete episodes of the same group key that are at most ``gap_seconds`` apart."""
    key_window = Window.partitionBy("group_key").orderBy("start_clock", "end_clock")
    previous_max_end = F.max("end_clock").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = episodes.withColumn(
        "after_silence", F.col("start_clock") - previous_max_end > gap_seconds
    )
    with_episode_no = with_gap_flag.withColumn(
        "episode_no", F.count_if("after_silence").over(key_window)
    )
    return _merge_episodes(with_episode_no, F.col("episode_no"))


def diff_snapshots(
    newer: DataFrame, older: DataFrame, next_poll_clocks: Mapping[int, int]
) -> DataFrame:
    """Return the problems that opened, closed or changed severity at each poll of ``newer``.

    ``next_poll_clocks`` maps each poll of ``older`` to the following poll of ``newer``.
    """
    state = F.struct("name", F.coalesce("severity", F.lit("0")).alias("severity"))
    next_poll = F.map_from_arrays(
        F.lit(list(next_poll_clocks)), F.lit(list(next_poll_clocks.values()))
    )
    previous_states = older.select(
        next_poll.cast("map<bigint, bigint>")[F.col("poll_clock")].alias("poll_clock"),
        "eventid",
        state.alias("before"),
    )
    # A single aggregation both deduplicates rows and pairs the two snapshots.
    paired_states = (
        newer.select("poll_clock", "eventid", state.alias("now"))
        .unionByName(previous_states, allowMissingColumns=True)
        .groupBy("poll_clock", "eventid")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
    )
    return paired_states.filter("NOT (now.severity <=> before.severity)").selectExpr(
        "poll_clock",
        "eventid",
        "CASE WHEN before IS NULL THEN 'opened' WHEN now IS NULL THEN 'closed' ELSE 'regraded' END AS change_type",
        "coalesce(now.name, before.name) AS name",
        "now.severity AS severity",
        "before.severity AS previous_severity",
    )


def validate_pushes(pushes: DataFrame) -> DataFrame:
    """Extract ``eventid`` verbatim from the payload, or null if any known field is present but not a string."""

    def extract_valid_eventid(payload: Column) -> Column:
        eventid = strict_json.as_string(payload["eventid"])
        for name in OPTIONAL_PUSH_MEMBERS:
            eventid = F.when(
                payload[name].isNull()
                | strict_json.as_string(payload[name]).isNotNull(),
                eventid,
            )
        return eventid

    fields = strict_json.members(F.col("payload"), ["eventid", *OPTIONAL_PUSH_MEMBERS])
    parsed = pushes.withColumn("payload", strict_json.parse(F.col("body")))
    return parsed.withColumn(
        "eventid", strict_json.evaluate_once(fields, extract_valid_eventid)
    ).drop("payload", "body")


def union_sightings(pushes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Union pushes and polled problems into a common schema, as input for ``first_sightings``."""
    pushed = validate_pushes(pushes).selectExpr(
        "eventid", "1L AS pushes", "received_at AS first_push_at"
    )
    polled = snapshots.selectExpr(
        "string(eventid) AS eventid", "0L AS pushes", "poll_clock AS first_poll_clock"
    )
    return pushed.unionByName(polled, allowMissingColumns=True)


def first_sightings(sightings: DataFrame) -> DataFrame:
    """Return each event's first push and poll times. Invalid pushes are grouped under a null ``eventid``."""
    first_seen = sightings.groupBy("eventid").agg(
        F.sum("pushes").alias("pushes"),
        F.min("first_push_at").alias("first_push_at"),
        F.min("first_poll_clock").alias("first_poll_clock"),
    )
    seen_by = (
        F.when(F.col("pushes") == 0, "poll")
        .when(F.isnull("first_poll_clock"), "push")
        .otherwise("both")
    )
    return first_seen.select(
        "eventid",
        seen_by.alias("seen_by"),
        "pushes",
        "first_push_at",
        "first_poll_clock",
        (F.col("first_poll_clock") - epoch_seconds(F.col("first_push_at"))).alias(
            "push_lead_seconds"
        ),
    )


def _merge_episodes(episodes: DataFrame, merge_key: Column) -> DataFrame:
    merged = episodes.groupBy("group_key", merge_key.alias("within")).agg(
        F.min("start_clock").alias("start_clock"),
        F.max("end_clock").alias("end_clock"),
        F.sum("problems").alias("problems"),
        F.max("severity").alias("severity"),
        F.max("lead_eventid").alias("lead_eventid"),
    )
    return merged.drop("within")
