"""Persistent set of triaged events, used to avoid duplicate notifications for long-running problems."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.operators.novelty import flag_latest_events
from fleetgauge.sources.schemas import SEEN_EVENTS
from fleetgauge.storage import Store, materialize, materialize_with_metrics

SEEN_EVENTS_TABLE = "seen_events"
SEEN_CHANGES_TABLE = "seen_changes"
MAX_SEEN_EVENTS = 5_000

_SEEN_CHANGES_SCHEMA = "eventid bigint, poll_clock bigint, entered boolean"


def read_seen_events(store: Store) -> DataFrame:
    """Read the seen set, which is empty before the first poll."""
    return store.read(SEEN_EVENTS_TABLE, SEEN_EVENTS)


def bootstrap_seen_events(store: Store, path: str) -> None:
    """Initialize the seen set by linking to the existing data at ``path``, without copying or modifying it."""
    with store.transaction():
        store.link(SEEN_EVENTS_TABLE, [path], read_seen_events(store).schema)


def append_seen_events(store: Store, events: DataFrame) -> None:
    """Append ``events``, which must be distinct and not yet in the seen set, and periodically compact the table."""
    store.append(SEEN_EVENTS_TABLE, events.select("eventid"))
    store.merge_small_folders(SEEN_EVENTS_TABLE)


def evict_absent_events(store: Store, presence: DataFrame, first_poll: int) -> None:
    """Evict events missing from any poll in a batch and log when. ``presence`` is from ``with_presence_intervals``."""
    present = presence.filter(F.col("poll_clock") == first_poll).select(
        "eventid", "open_since", "closed_at"
    )
    left_clock = (
        F.when(F.isnull("open_since"), first_poll)
        .otherwise(F.col("closed_at"))
        .alias("left_clock")
    )
    eviction_times = (
        read_seen_events(store)
        .join(present, "eventid", "left")
        .select("eventid", left_clock)
    )
    eviction_times, metrics = materialize_with_metrics(
        eviction_times, leaving=F.count("left_clock")
    )
    if metrics["leaving"]:
        store.replace(
            SEEN_EVENTS_TABLE,
            eviction_times.filter("left_clock IS NULL").select("eventid"),
        )
        record_seen_changes(
            store,
            eviction_times.withColumn("entered_clock", F.lit(None).cast("bigint")),
        )


def record_seen_changes(store: Store, intervals: DataFrame) -> None:
    """Append a change log row for each non-null ``entered_clock`` and ``left_clock`` in ``intervals``."""
    changes = intervals.selectExpr(
        "eventid",
        "stack(2, entered_clock, true, left_clock, false) AS (poll_clock, entered)",
    )
    store.append(SEEN_CHANGES_TABLE, changes.filter("poll_clock IS NOT NULL"))
    store.merge_small_folders(SEEN_CHANGES_TABLE)


def read_seen_intervals(store: Store, initial_events: DataFrame) -> DataFrame:
    """Return each interval an event spent in the seen set. An initial event's first has a null ``entered_clock``."""
    changes = store.read(SEEN_CHANGES_TABLE, _SEEN_CHANGES_SCHEMA).union(
        initial_events.selectExpr("eventid", "NULL", "true")
    )
    event_window = Window.partitionBy("eventid").orderBy("poll_clock", "entered")
    numbered = changes.withColumns(
        {
            "stay_no": F.count_if("entered").over(event_window).cast("int"),
            "left_clock": F.lead("poll_clock").over(event_window),
        }
    )
    return numbered.filter("entered").selectExpr(
        "eventid", "stay_no", "poll_clock AS entered_clock", "left_clock"
    )


def merge_seen_events(
    store: Store,
    handled_events: DataFrame,
    open_problems: DataFrame,
    *,
    cap: int = MAX_SEEN_EVENTS,
    enforce_cap: bool = False,
    dry_run: bool = False,
) -> DataFrame:
    """Merge ``handled_events`` into the seen set and return each event ID with flags showing if it can be evicted.

    With ``enforce_cap``, only the ``cap`` newest IDs are stored, so an older event that is ``still_open`` will
    be triaged again.
    """
    existing = read_seen_events(store).withColumn("added", F.lit(False))
    combined = existing.union(handled_events.select("eventid", F.lit(True)))
    merged = flag_latest_events(
        materialize(
            combined.groupBy("eventid").agg(F.bool_and("added").alias("added"))
        ),
        cap,
    )
    if not dry_run:
        with store.transaction():
            store.replace(
                SEEN_EVENTS_TABLE,
                (merged.filter("within_cap") if enforce_cap else merged).select(
                    "eventid"
                ),
            )
    flagged = merged.join(
        open_problems.select("eventid", F.lit(True).alias("open")), "eventid", "left"
    )
    return flagged.select(
        "eventid", "added", F.isnotnull("open").alias("still_open"), "within_cap"
    )
