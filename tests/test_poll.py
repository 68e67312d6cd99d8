import json
import time
import uuid
from collections import defaultdict
from itertools import pairwise
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from fleetgauge.operators.triage import REQUEST_PREFIX, HostedModel, RecordedModel
from fleetgauge.plans.poll import (
    EMITTED_INCIDENTS_TABLE,
    RECEIPTS_TABLE,
    REPORTS_TABLE,
    Poller,
)
from fleetgauge.plans.replay import replay_log
from fleetgauge.plans.seen import merge_seen_events, read_seen_events
from fleetgauge.queries.incidents_sql import POLLED_INCIDENTS
from fleetgauge.queries.streams import stream_seen_retention
from fleetgauge.sinks.delivery import Sinks, make_fake_sender
from fleetgauge.sinks.enrichment_log import ENRICHMENT_LOG_TABLE, read_log
from fleetgauge.sources.export import read_parquet_stream
from fleetgauge.sources.schemas import SNAPSHOTS
from fleetgauge.storage import Store
from fleetgauge.streaming.poller import (
    LATE_ROWS,
    process_snapshot_stream,
    poll_continuously,
)
from tests.builders import (
    NOW,
    make_arrow_table,
    make_item,
    make_problem,
    make_reply,
    sample,
    trigger,
)
from tests.comparison import run_sql, collect_sorted_tuples
from tests.conditions import CallRecorder, stopped_at_commit


@pytest.fixture
def questions(tmp_path):
    return CallRecorder(tmp_path / "questions")


@pytest.fixture
def model(questions):
    """Return a fake model that records each request context and times out on incidents named ``unlucky``."""

    def fake_client(request):
        context = json.loads(request.removeprefix(REQUEST_PREFIX))
        questions.add(context)
        if context["problem"] == "unlucky":
            raise TimeoutError
        return "{}", "end_turn"

    return HostedModel(lambda settings: fake_client, concurrency=2)


@pytest.fixture
def inbox(spark, tmp_path):
    """Return a snapshot stream and a function that appends a file of (minute, event id) rows to it."""
    folder = tmp_path / "snapshots"
    folder.mkdir()

    def add_file(*observations, **fields):
        rows = [
            {**make_problem(eventid, **fields), "poll_clock": NOW + 60 * minute}
            for minute, eventid in observations
        ]
        pq.write_table(
            make_arrow_table(SNAPSHOTS, rows),
            folder / f"{len(list(folder.iterdir()))}.parquet",
        )

    return read_parquet_stream(spark, str(folder), SNAPSHOTS), add_file


def read_seen_event_ids(store) -> list[int]:
    return [
        eventid
        for (eventid,) in collect_sorted_tuples(read_seen_events(store.reopen()))
    ]


def read_emissions(store) -> list[tuple]:
    emitted = collect_sorted_tuples(
        store.reopen().read(EMITTED_INCIDENTS_TABLE),
        "poll_clock",
        "instances",
        "new_events",
        "outcome",
    )
    return [((poll_clock - NOW) // 60, *rest) for poll_clock, *rest in emitted]


def test_second_poll_retries_only_failed_incidents(
    spark, export_of, store, model, questions
):
    export = export_of(
        api_problems=[
            make_problem(1, "unlucky"),
            make_problem(2, "lucky"),
            make_problem(3, "lucky"),
        ]
    )
    poller = Poller(
        export,
        model,
        Sinks(chat=make_fake_sender(refuse_every=1), writeback=make_fake_sender()),
    )
    first_poll_rows = collect_sorted_tuples(
        poller.poll(store, NOW), "name", "outcome", "delivered_to"
    )
    assert first_poll_rows == [
        ("lucky", "parsed", ["writeback"]),
        ("unlucky", "error", []),
    ]
    assert collect_sorted_tuples(poller.poll(store.reopen(), NOW + 120), "name") == [
        ("unlucky",)
    ]

    store = store.reopen()
    assert sorted(context["problem"] for context in questions.entries()) == [
        "lucky",
        "unlucky",
        "unlucky",
    ]
    assert read_seen_event_ids(store) == [2, 3]
    assert collect_sorted_tuples(
        read_log(store), "context.problem", "delivered_to"
    ) == [("lucky", ["writeback"])]
    errors = dict(collect_sorted_tuples(store.read(RECEIPTS_TABLE), "sink", "error"))
    assert errors == {"chat": "ConnectionError: rehearsed outage", "writeback": None}
    assert ("[High] lucky",) in collect_sorted_tuples(
        spark.read.text(store.folders(REPORTS_TABLE))
    )


def test_dry_run_logs_counts_without_model_calls_or_writes(
    export_of, store, model, questions, caplog
):
    export = export_of(
        api_problems=[make_problem(1), make_problem(2), make_problem(3, "other")]
    )
    with caplog.at_level("INFO", "fleetgauge"):
        assert Poller(export, model).poll(store, NOW, dry_run=True).count() == 2
    assert "3 problems form 2 incidents, 2 with unseen events" in caplog.text
    assert (questions.entries(), store.reopen().tables()) == ([], [])


def test_retry_after_crash_following_delivery_reuses_triage_and_message_keys(
    export_of, store, model, questions, tmp_path
):
    sent_keys = CallRecorder(tmp_path / "sent")
    poller = Poller(
        export_of(api_problems=[make_problem(1)]),
        model,
        Sinks(chat=lambda message: sent_keys.add(message.key)),
    )
    with stopped_at_commit(2):
        poller.poll(store, NOW)
    assert read_seen_event_ids(store) == []
    assert collect_sorted_tuples(
        poller.poll(store.reopen(), NOW + 120), "poll_clock", "outcome"
    ) == [(NOW, "parsed")]
    assert (
        len(questions.entries()),
        read_log(store.reopen()).count(),
        read_seen_event_ids(store),
    ) == (1, 1, [1])
    assert (len(sent_keys.entries()), len(set(sent_keys.entries()))) == (2, 1)


def test_log_appends_records_and_keeps_raw_text_only_for_unparseable_replies(
    spark, export_of, store
):
    for eventid, text in enumerate(["{}", "no\njson"], start=1):
        export = export_of(
            api_problems=[make_problem(eventid)],
            model_replies=[make_reply(eventid, text)],
        )
        Poller(export, RecordedModel(export.table("model_replies"))).poll(
            store, NOW + eventid
        )
    first, second = (
        json.loads(line)
        for (line,) in collect_sorted_tuples(
            spark.read.text(store.folders(ENRICHMENT_LOG_TABLE))
        )
    )
    assert list(first) == [
        "timestamp",
        "context",
        "triage",
        "delivered_to",
        "group_key",
        "lead_eventid",
    ]
    assert (first["timestamp"], first["context"]["metric_trend"]) == (
        "2025-04-03T06:00:01",
        None,
    )
    assert ("_raw" in first["triage"], second["triage"]["_raw"]) == (False, "no\njson")


def test_backlog_emits_incident_on_new_event_with_point_in_time_context(
    export_of, store, model, questions, inbox
):
    export = export_of(
        api_items=[make_item(1)],
        api_triggers=[trigger(1, itemid=1)],
        api_history=[sample(1, NOW + n, n) for n in range(-300, 500)],
    )
    snapshots_df, add_file = inbox
    add_file((0, 1), (0, 2), (2, 1), (2, 2), (4, 1), (4, 2), (4, 3), (6, 3))
    process_snapshot_stream(snapshots_df, Poller(export, model), store)
    assert read_emissions(store) == [(0, 2, 2, "parsed"), (4, 3, 1, "parsed")]
    trends = [context["metric_trend"] for context in questions.entries()]
    assert sorted((trend["first_in_window"], trend["latest"]) for trend in trends) == [
        (-199, 0),
        (41, 240),
    ]


def test_emissions_are_exactly_once_across_split_snapshots_and_restarts(
    export_of, store, inbox
):
    export = export_of(model_replies=[make_reply(3, {})])
    poller, (snapshots_df, add_file) = (
        Poller(export, RecordedModel(export.table("model_replies"))),
        inbox,
    )

    def run_stream():
        process_snapshot_stream(snapshots_df, poller, store, hold_seconds=3_600)

    add_file((0, 1), (0, 2), (2, 1))
    run_stream()
    add_file((2, 2), (2, 2), (4, 1), (4, 3), (6, 2))
    with stopped_at_commit(2):
        run_stream()
    run_stream()
    add_file((6, 3))
    run_stream()
    process_snapshot_stream(snapshots_df, poller, store)
    assert read_emissions(store) == [
        (0, 2, 2, "error"),
        (2, 2, 2, "error"),
        (4, 2, 2, "parsed"),
        (6, 2, 1, "parsed"),
    ]
    assert (read_seen_event_ids(store), read_log(store.reopen()).count()) == (
        [1, 2, 3],
        2,
    )


@pytest.mark.parametrize(
    "cuts",
    [[], [3], [1, 2, 3, 4, 5, 6]],
    ids=["one batch", "two batches", "many batches"],
)
def test_failed_call_is_retried_each_poll_regardless_of_batch_boundaries(
    export_of, store, questions, inbox, cuts
):
    def fail_twice(request):
        questions.add(request)
        if len(questions.entries()) <= 2:
            raise TimeoutError
        return "{}", "end_turn"

    poller, (snapshots_df, add_file) = (
        Poller(export_of(), HostedModel(lambda settings: fail_twice)),
        inbox,
    )
    rows = [(0, 1), (2, 1), (4, 1), (4, 1), (6, 1), (8, 1), (8, 2)]
    for start, end in pairwise([0, *cuts, len(rows)]):
        add_file(*rows[start:end])
        process_snapshot_stream(
            snapshots_df, poller, store, hold_seconds=0 if end == len(rows) else 3_600
        )
    assert read_emissions(store) == [
        (0, 1, 1, "error"),
        (2, 1, 1, "error"),
        (4, 1, 1, "parsed"),
        (8, 2, 1, "parsed"),
    ]
    assert len(questions.entries()) == 4


def test_end_marker_flushes_snapshot_and_late_rows_are_retained(
    export_of, store, model, inbox
):
    poller, (snapshots_df, add_file) = Poller(export_of(), model), inbox
    add_file((2, 1), (2, None), name="unlucky")
    process_snapshot_stream(snapshots_df, poller, store, hold_seconds=3_600)
    assert read_emissions(store) == [(2, 1, 1, "error")]
    add_file((2, 2), (0, 3))
    process_snapshot_stream(snapshots_df, poller, store, hold_seconds=3_600)
    assert read_emissions(store) == [(2, 1, 1, "error"), (2, 1, 1, "parsed")]
    assert collect_sorted_tuples(store.reopen().read(LATE_ROWS), "eventid") == [(3,)]


def test_crash_during_final_snapshot_flush_does_not_lose_later_rows(
    export_of, store, model, questions, inbox
):
    poller, (snapshots_df, add_file) = Poller(export_of(), model), inbox
    add_file((0, 1))
    with stopped_at_commit(3):
        process_snapshot_stream(snapshots_df, poller, store)
    add_file((2, 1), (2, 2), (2, None))
    process_snapshot_stream(snapshots_df, poller, store)
    assert (read_emissions(store), len(questions.entries())) == (
        [(0, 1, 1, "parsed"), (2, 2, 1, "parsed")],
        2,
    )


def test_idle_poll_leaves_no_files_and_evicting_resolved_events_is_opt_in(
    export_of, store, model, tmp_path
):
    Poller(export_of(api_problems=[make_problem(1), make_problem(2)]), model).poll(
        store, NOW
    )
    partly_resolved_export = export_of(api_problems=[make_problem(2)])
    with patch(
        "fleetgauge.storage.scratch_folder",
        lambda spark, purpose: str(tmp_path / uuid.uuid4().hex),
    ):
        files_before = set(tmp_path.rglob("*.*"))
        assert Poller(partly_resolved_export, model).poll(store, NOW + 120).isEmpty()
        assert (set(tmp_path.rglob("*.*")), read_seen_event_ids(store)) == (
            files_before,
            [1, 2],
        )
    Poller(partly_resolved_export, model, forget_resolved=True).poll(store, NOW + 240)
    assert read_seen_event_ids(store) == [2]


@pytest.mark.parametrize("batches", [1, 3])
def test_seen_set_retention_intervals_with_eviction_match_sequential_polls(
    spark, awkward_export, batches
):
    def fetch_rows(sql: str) -> list[tuple]:
        return [
            tuple(row.values())
            for row in run_sql(awkward_export.folder, sql).to_pylist()
        ]

    replied_ids = {
        eventid for (eventid,) in fetch_rows("SELECT eventid FROM model_replies")
    }
    incidents = fetch_rows(f"SELECT poll_clock, event_ids FROM ({POLLED_INCIDENTS})")
    added_at = {eventid: None for (eventid,) in fetch_rows("FROM seen_events")}
    intervals = defaultdict(list)
    for poll_clock, open_ids in fetch_rows(
        "SELECT poll_clock, list(eventid) FROM poll_snapshots GROUP BY 1 ORDER BY 1"
    ):
        for event_ids in (
            event_ids
            for clock, event_ids in incidents
            if clock == poll_clock and max(event_ids) in replied_ids
        ):
            added_at = dict.fromkeys(event_ids, poll_clock) | added_at
        for eventid in added_at.keys() - open_ids:
            intervals[eventid].append((added_at.pop(eventid), poll_clock))
    for eventid, start_clock in added_at.items():
        intervals[eventid].append((start_clock, None))
    expected = [
        (eventid, interval_no, *interval)
        for eventid in sorted(intervals)
        for interval_no, interval in enumerate(intervals[eventid], 1)
    ]
    assert max(interval_no for _, interval_no, *_ in expected) > 1
    assert (
        collect_sorted_tuples(
            stream_seen_retention(spark, awkward_export.folder, batches)
        )
        == expected
    )


def test_replay_sends_logged_contexts_unchanged_and_does_not_modify_store(
    spark, export_of, store, model, questions
):
    export = export_of(
        api_problems=[make_problem(1, 'Disk "é"\n'), make_problem(2, "other")]
    )
    Poller(export, model).poll(store, NOW)
    logged_contexts = questions.entries()
    version = store.version

    def candidate_client(request):
        context = json.loads(request.removeprefix(REQUEST_PREFIX))
        if context not in logged_contexts or context["problem"] == "other":
            raise TimeoutError
        return '{"confidence": "high"}', "end_turn"

    comparison_df = replay_log(
        store,
        HostedModel(lambda settings: candidate_client),
        Store.scratch(spark, "replay"),
    )
    assert collect_sorted_tuples(
        comparison_df.selectExpr(
            "lead_eventid", "replay_outcome", "size(changed_fields)", "regressed"
        )
    ) == [
        (1, "parsed", 1, False),
        (2, "error", 5, True),
    ]
    assert store.reopen().version == version


def test_continuous_polling_recovers_from_failed_cycle(
    export_of, store, model, monkeypatch
):
    export = export_of(api_problems=[make_problem(1)])
    pending_errors = [ConnectionError("the server is away")]
    open_problems = export.open_problems

    def flaky_open_problems():
        if pending_errors:
            raise pending_errors.pop()
        return open_problems()

    monkeypatch.setattr(export, "open_problems", flaky_open_problems)
    streaming_query = poll_continuously(Poller(export, model), store, every_seconds=1)
    deadline = time.monotonic() + 120
    while (
        streaming_query.isActive
        and not read_seen_event_ids(store)
        and time.monotonic() < deadline
    ):
        time.sleep(0.2)
    streaming_query.stop()
    assert (pending_errors, read_seen_event_ids(store)) == ([], [1])


def test_seen_set_cap_orders_ids_numerically_and_is_opt_in(spark, store):
    events_df = spark.range(9_998, 10_002).toDF("eventid")
    flagged_df = merge_seen_events(
        store, events_df, events_df.limit(0), cap=2, dry_run=True
    )
    assert (
        collect_sorted_tuples(flagged_df.filter("within_cap"), "eventid"),
        read_seen_event_ids(store),
    ) == ([(10_000,), (10_001,)], [])
    for _ in range(2):
        merge_seen_events(store, events_df, events_df, cap=2)
        assert read_seen_event_ids(store) == [9_998, 9_999, 10_000, 10_001]
    merge_seen_events(store, events_df, events_df, cap=2, enforce_cap=True)
    assert read_seen_event_ids(store) == [10_000, 10_001]
