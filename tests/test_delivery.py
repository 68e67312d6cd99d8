import json
from itertools import groupby

import pytest

from fleetgauge.queries import incidents, incidents_sql
from fleetgauge.sinks.delivery import (
    Message,
    Sinks,
    make_note_sender,
    make_webhook_sender,
)
from tests.builders import make_problem, make_reply, trigger
from tests.comparison import assert_matches_sql, collect_dicts, collect_sorted_tuples
from tests.conditions import CallRecorder


@pytest.fixture
def nine_hosts(export_of):
    return export_of(
        api_problems=[make_problem(n, objectid=n) for n in range(1, 10)],
        api_triggers=[trigger(n) for n in range(1, 10)],
        model_replies=[
            make_reply(9, {"probable_cause": "é" * 3_000, "confidence": "medium"})
        ],
    ).folder


def test_chat_cards_follow_adaptive_card_layout(spark, any_export):
    cards_df = incidents.chat_cards(spark, any_export.folder)
    assert_matches_sql(
        cards_df.drop("card"), any_export.folder, incidents_sql.CHAT_CARD_PARTS
    )
    for row in collect_dicts(cards_df):
        fact_columns = {
            "Severity": "severity",
            "Hosts": "hosts_fact",
            "First seen": "first_seen",
            "Confidence": "confidence",
        }
        text_block = {"type": "TextBlock", "wrap": True}
        body = [
            {
                **text_block,
                "text": row["headline"],
                "weight": "bolder",
                "size": "medium",
                "color": row["color"],
            },
            {
                "type": "FactSet",
                "facts": [
                    {"title": title, "value": row[name]}
                    for title, name in fact_columns.items()
                ],
            },
            *({**text_block, "text": section} for section in row["sections"]),
        ]
        content = {"type": "AdaptiveCard", "version": "1.4", "body": body}
        attachment = {
            "contentType": "application/vnd.microsoft.card.adaptive",
            "content": content,
        }
        assert json.loads(row["card"]) == {
            "type": "message",
            "attachments": [attachment],
        }


def test_long_host_lists_are_abbreviated_and_only_ack_message_is_truncated(
    spark, nine_hosts
):
    card = incidents.chat_cards(spark, nine_hosts).first()
    assert (card.color, card.hosts_fact[:11], card.hosts_fact[-17:]) == (
        "warning",
        "9: host-01,",
        "host-08 (+1 more)",
    )
    assert len(incidents.ack_messages(spark, nine_hosts).first().message) == 2_048
    lines = incidents.incident_reports(spark, nine_hosts).first().report.split("\n")
    assert (
        lines[4]
        == "Hosts ( 9)   : host-01, host-02, host-03, host-04, host-05, host-06 (+3 more)"
    )
    assert lines[7:9] == ["Probable cause (MEDIUM confidence):", "  " + "é" * 3_000]


def refuse(message):
    raise ConnectionError("down")


@pytest.mark.parametrize(
    "sinks, expected",
    [
        (Sinks(chat=refuse, writeback=id), (["writeback"], ["chat"], 9)),
        (Sinks(chat=id, writeback=refuse), (["chat"], ["writeback"], 0)),
        (Sinks(chat=id), (["chat"], [], 0)),
        (Sinks(), ([], [], 0)),
    ],
)
def test_sink_failures_are_isolated_and_unconfigured_sinks_are_skipped(
    spark, nine_hosts, sinks, expected
):
    result_df = incidents.delivery_fanout(spark, nine_hosts, sinks)
    assert collect_sorted_tuples(
        result_df, "delivered_to", "failed_sinks", "events_annotated"
    ) == [expected]


def test_large_incident_is_annotated_in_batches_covering_each_event_once(
    spark, export_of, tmp_path
):
    export = export_of(
        api_problems=[make_problem(n) for n in range(3_500)],
        model_replies=[make_reply(3_499, {})],
    )
    recorder = CallRecorder(tmp_path / "calls")

    def fake_transport(body):
        recorder.add(json.loads(body))
        return 200, '{"result": {}}'

    result_df = incidents.delivery_fanout(
        spark, export.folder, Sinks(writeback=make_note_sender(fake_transport))
    )
    assert collect_sorted_tuples(result_df, "delivered_to", "events_annotated") == [
        (["writeback"], 3_500)
    ]
    calls = recorder.entries()
    assert [(call["method"], call["params"]["action"]) for call in calls] == [
        ("event.acknowledge", 4)
    ] * 4
    assert sorted(
        int(eventid) for call in calls for eventid in call["params"]["eventids"]
    ) == list(range(3_500))


@pytest.mark.parametrize(
    ("refusals", "expected"), [(2, (["writeback"], 2_500)), (3, ([], 0))]
)
def test_failed_batch_is_retried_and_fails_writeback_when_retries_are_exhausted(
    spark, export_of, tmp_path, refusals, expected
):
    export = export_of(
        api_problems=[make_problem(n) for n in range(2_500)],
        model_replies=[make_reply(2_499, {})],
    )
    failed_calls = CallRecorder(tmp_path / "refused")

    def flaky_sender(message):
        if '"0"' in message.payload and len(failed_calls.entries()) < refusals:
            failed_calls.add(message.key)
            raise ConnectionError("busy")

    result_df = incidents.delivery_fanout(
        spark, export.folder, Sinks(writeback=flaky_sender)
    )
    assert collect_sorted_tuples(result_df, "delivered_to", "events_annotated") == [
        expected
    ]


def test_each_sender_dispatches_in_priority_order(spark, any_export):
    dispatch_log_df = incidents.dispatch_worst_first(spark, any_export.folder)
    assert_matches_sql(
        dispatch_log_df.drop("sender", "turn"),
        any_export.folder,
        incidents_sql.DISPATCHED_CALLS,
    )
    assert dispatch_log_df.dtypes[-2:] == [("sender", "int"), ("turn", "bigint")]
    for _, calls in groupby(
        collect_sorted_tuples(dispatch_log_df, "stage", "sender", "turn", "queue_rank"),
        key=lambda call: call[:2],
    ):
        _, senders, turns, ranks = zip(*calls)
        assert (
            senders[0] in range(4)
            and turns == tuple(range(1, len(turns) + 1))
            and ranks == tuple(sorted(ranks))
        )
    assert dispatch_log_df.select("sender").distinct().count() > 1


def test_senders_raise_on_error_response():
    message = Message("key", 1, "{}")
    make_webhook_sender(lambda body: (202, ""))(message)
    with pytest.raises(ConnectionError, match="500"):
        make_webhook_sender(lambda body: (500, ""))(message)
    with pytest.raises(ConnectionError, match="read-only"):
        make_note_sender(lambda body: (200, '{"error": "read-only"}'))(message)
