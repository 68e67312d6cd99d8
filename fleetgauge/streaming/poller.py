"""Run the alert cycle as a service, either over a snapshot stream or by polling a server at a fixed interval."""

import logging
import math
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.plans.poll import Poller
from fleetgauge.sources.schemas import SNAPSHOTS
from fleetgauge.storage import Store, discarding_scratch
from fleetgauge.streaming.runner import LAST_BATCH, start_foreach_batch

log = logging.getLogger(__name__)

POLL_SECONDS = 120
LATE_ROWS = "late_snapshot_rows"

# Stores the last processed snapshot, plus the next one if it is still pending.
_RECENT_SNAPSHOTS = "recent_snapshots"
_LAST_POLL_CLOCK = "polled_through"
_PENDING_SINCE = "held_since"


def process_snapshot_stream(
    snapshots: DataFrame, poller: Poller, store: Store, *, hold_seconds: float = 0
) -> None:
    """Run an alert cycle for every snapshot available in the stream. Call again to process later arrivals.

    Snapshots arrive in order, but each may span several micro-batches. A snapshot is complete once a later one
    begins or an end marker (a row with a null ``eventid``) arrives. Otherwise, the latest snapshot is processed when
    the stream is drained and its last rows arrived at least ``hold_seconds`` ago.

    Late rows are never dropped. Those of the last processed snapshot cause the affected incidents to be reassessed.
    Those of earlier polls are written to ``late_snapshot_rows``; any of their problems that are still open also
    appear in later snapshots.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_store = store.reopen()
        if batch_id > current_store.marks.get(LAST_BATCH, -1):
            with discarding_scratch(store.spark):
                _process_complete_snapshots(batch_df, poller, current_store, batch_id)

    start_foreach_batch(snapshots, store, process_batch, None).awaitTermination()
    final_store = store.reopen()
    if (
        final_store.marks.get(_PENDING_SINCE)
        and time.time() - final_store.marks[_PENDING_SINCE] >= hold_seconds
    ):
        with discarding_scratch(store.spark):
            _process_complete_snapshots(
                final_store.read(_RECENT_SNAPSHOTS).limit(0),
                poller,
                final_store,
                batch_id=None,
            )


def poll_continuously(
    poller: Poller, store: Store, every_seconds: int = POLL_SECONDS
) -> StreamingQuery:
    """Poll the server at a fixed interval. A failed cycle is logged, and the next one picks up the same problems."""

    def run_poll_cycle(tick_df: DataFrame, batch_id: int) -> None:
        try:
            poller.poll(store.reopen(), int(time.time()))
        except Exception:
            log.exception("poll %d failed", batch_id)

    rate_stream = (
        store.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start_foreach_batch(rate_stream, store, run_poll_cycle, every_seconds)


def _process_complete_snapshots(
    batch_df: DataFrame, poller: Poller, store: Store, batch_id: int | None
) -> None:
    """Process the complete snapshots. If ``batch_id`` is None, expect no more rows and flush the pending one too."""
    poll_clock = F.col("poll_clock")
    last_processed = store.marks.get(_LAST_POLL_CLOCK, -math.inf)
    recent_df = store.read(_RECENT_SNAPSHOTS, SNAPSHOTS)
    unprocessed_df = recent_df.filter(poll_clock > last_processed).unionByName(batch_df)
    has_end_marker = dict(
        unprocessed_df.groupBy(poll_clock).agg(F.bool_or(F.isnull("eventid"))).collect()
    )
    polls = sorted(poll for poll in has_end_marker if poll >= last_processed)
    has_pending = (
        bool(polls)
        and polls[-1] > last_processed
        and batch_id is not None
        and not has_end_marker[polls[-1]]
    )
    polls = polls[:-1] if has_pending else polls

    problems_df = (
        recent_df.unionByName(batch_df).filter("eventid IS NOT NULL").distinct()
    )
    if polls:
        complete_df = problems_df.filter(poll_clock.between(polls[0], polls[-1]))
        already_processed_df = (
            recent_df.filter(poll_clock == last_processed)
            if polls[0] == last_processed
            else None
        )
        assessment = poller.assess(store, complete_df, polls, already_processed_df)
        poller.consult(store, assessment)
    with store.transaction():
        if polls:
            poller.conclude(store, assessment)
            store.marks[_LAST_POLL_CLOCK] = polls[-1]
        if min(has_end_marker, default=last_processed) < last_processed:
            log.warning(
                "rows of polls before %d arrived out of order and are kept in %s",
                last_processed,
                LATE_ROWS,
            )
            store.append(LATE_ROWS, batch_df.filter(poll_clock < last_processed))
        store.replace(
            _RECENT_SNAPSHOTS,
            problems_df.filter(poll_clock >= max(polls, default=last_processed)),
        )
        store.marks[_PENDING_SINCE] = time.time() if has_pending else None
        if batch_id is not None:
            store.marks[LAST_BATCH] = batch_id
