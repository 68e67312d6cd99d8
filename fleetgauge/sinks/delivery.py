"""Send triaged incidents to the chat channel and back to the monitoring server.

Messages are sent from tasks, which Spark retries if an executor is lost, so delivery is at-least-once. Each message
has an idempotency key that receivers can use to deduplicate. The key depends only on the sink, the incident and its
events, so it is stable across retries and restarts. Each task sends its highest-priority incidents first.
"""

import json
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.incidents import INCIDENT_KEY, priority_sort_key
from fleetgauge.operators.messages import (
    NOTE_METHOD,
    format_note_message,
    build_note_params,
    with_chat_card,
)
from fleetgauge.operators.skew import salted_join
from fleetgauge.remote import Transport, call_per_row, build_rpc_body

CHAT, WRITEBACK = "chat", "writeback"
CHAT_TIMEOUT_SECONDS = 15
# A note covering more events than this is split into multiple calls of roughly this size.
EVENTS_PER_CALL = 1_000

RECEIPTS_SCHEMA = (
    "poll_clock bigint, group_key string, sink string, message_key string, events int, sender int, error string,"
    " turn bigint"
)


@dataclass(frozen=True)
class Message:
    key: str
    lead_eventid: int
    payload: str


# Delivers one message and raises on failure.
Sender = Callable[[Message], None]


@dataclass(frozen=True)
class Sinks:
    """Sender configuration. Each sink uses its own ``concurrency`` tasks and is skipped if set to ``None``.

    A write-back call is attempted up to ``writeback_attempts`` times, so that a transient failure does not leave an
    incident with only some of its events annotated.
    """

    chat: Sender | None = None
    writeback: Sender | None = None
    concurrency: int = 4
    writeback_attempts: int = 3


def make_webhook_sender(transport: Transport) -> Sender:
    """Create a sender that posts cards to a chat webhook."""

    def send(message: Message) -> None:
        _parse_delivery_response(*transport(message.payload))

    return send


def make_note_sender(transport: Transport) -> Sender:
    """Create a sender that adds notes to events. Use a separate token so that the polling token stays read-only."""

    def send(message: Message) -> None:
        response = json.loads(
            _parse_delivery_response(
                *transport(build_rpc_body(NOTE_METHOD, message.payload, message.key))
            )
        )
        if "error" in response:
            raise ConnectionError(f"the server refused the note: {response['error']}")

    return send


def make_fake_sender(refuse_every: int | None = None) -> Sender:
    """Create a no-op sender. To simulate an outage, it fails if the lead event ID is a multiple of ``refuse_every``."""

    def send(message: Message) -> None:
        if refuse_every and message.lead_eventid % refuse_every == 0:
            raise ConnectionError("rehearsed outage")

    return send


def send_to_sinks(
    triaged_df: DataFrame, members_df: DataFrame, sinks: Sinks
) -> DataFrame:
    """Send materialized, triaged incidents to every sink. Return one receipt per message, with ``error`` on failure.

    Messages are sent each time the receipts are evaluated, so write the result to a table exactly once.
    """
    receipt_dfs = []
    triaged_df = triaged_df.withColumn("urgency", priority_sort_key())
    if sinks.chat:
        cards_df = with_chat_card(triaged_df).withColumns(
            {"payload": F.col("card"), "events": F.lit(0), "call_no": F.lit(0)}
        )
        receipt_dfs.append(
            _send(cards_df, CHAT, sinks.chat, sinks.concurrency, attempts=1)
        )
    if sinks.writeback:
        notes_df = _build_writeback_calls(triaged_df, members_df)
        receipt_dfs.append(
            _send(
                notes_df,
                WRITEBACK,
                sinks.writeback,
                sinks.concurrency,
                sinks.writeback_attempts,
            )
        )
    return (
        reduce(DataFrame.union, receipt_dfs)
        if receipt_dfs
        else triaged_df.sparkSession.createDataFrame([], RECEIPTS_SCHEMA)
    )


def with_delivery_status(incidents_df: DataFrame, receipts_df: DataFrame) -> DataFrame:
    """Add the ``delivered_to``, ``failed_sinks`` and ``events_annotated`` columns.

    Delivery to a sink succeeds only if it accepts all of an incident's messages. A partially failed write-back counts
    as zero events annotated; its receipts show which calls succeeded.
    """

    def all_delivered(sink: str) -> Column:
        return F.bool_and(F.when(F.col("sink") == sink, F.isnull("error")))

    def sinks_with_status(delivered: bool) -> Column:
        return F.array_compact(
            F.array(
                *(
                    F.when(all_delivered(sink) == delivered, sink)
                    for sink in (CHAT, WRITEBACK)
                )
            )
        )

    status_df = receipts_df.groupBy(*INCIDENT_KEY).agg(
        sinks_with_status(delivered=True).alias("delivered_to"),
        sinks_with_status(delivered=False).alias("failed_sinks"),
        F.when(all_delivered(WRITEBACK), F.sum("events")).alias("events_annotated"),
    )
    defaults = {
        "delivered_to": F.array(),
        "failed_sinks": F.array(),
        "events_annotated": F.lit(0),
    }
    joined_df = incidents_df.join(status_df, INCIDENT_KEY, "left")
    return joined_df.withColumns(
        {name: F.coalesce(name, default) for name, default in defaults.items()}
    )


def _build_writeback_calls(triaged_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Build the write-back calls, bucketing a large incident's events by hash to avoid collecting them in one list."""
    num_calls = F.ceil(F.col("instances") / EVENTS_PER_CALL).alias("calls")
    events_df = members_df.select(*INCIDENT_KEY, "eventid")
    event_buckets_df = (
        salted_join(
            events_df,
            triaged_df.select(*INCIDENT_KEY, num_calls),
            INCIDENT_KEY,
            spread_by=["eventid"],
        )
        .groupBy(
            *INCIDENT_KEY,
            F.pmod(F.xxhash64("eventid"), F.col("calls")).alias("call_no"),
        )
        .agg(F.sort_array(F.collect_list("eventid"), asc=False).alias("event_ids"))
    )
    call_no = F.explode(F.sequence(F.lit(0), num_calls - 1)).alias("call_no")
    message = format_note_message().alias("message")
    messages_df = triaged_df.select(
        *INCIDENT_KEY, call_no, "lead_eventid", "events_digest", "urgency", message
    )
    notes_df = event_buckets_df.join(messages_df, [*INCIDENT_KEY, "call_no"])
    return notes_df.withColumns(
        {
            "payload": build_note_params(F.col("event_ids"), F.col("message")),
            "events": F.size("event_ids"),
        }
    )


def _send(
    messages_df: DataFrame, sink: str, sender: Sender, concurrency: int, attempts: int
) -> DataFrame:
    def send_with_retries(*fields) -> dict:
        for _ in range(attempts - 1):
            with suppress(Exception):
                sender(Message(*fields))
                return {}
        sender(Message(*fields))
        return {}

    idempotency_key = F.sha2(
        F.to_json(F.struct("sink", "group_key", "events_digest", "call_no")), 256
    )
    return call_per_row(
        messages_df.withColumn("sink", F.lit(sink)).withColumn(
            "message_key", idempotency_key
        ),
        lambda: send_with_retries,
        ["message_key", "lead_eventid", "payload"],
        None,
        concurrency,
        keep=[*INCIDENT_KEY, "sink", "message_key", "events"],
        subject=F.struct(*INCIDENT_KEY),
        order=["urgency", "call_no"],
    )


def _parse_delivery_response(status: int, body: str) -> str:
    if not 200 <= status < 300:
        raise ConnectionError(f"HTTP status {status}")
    return body
