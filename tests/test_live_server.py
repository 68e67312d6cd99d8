"""Tests for the API source against an in-process fake server. No network connections are opened."""

import io
import json
import urllib.error
from unittest.mock import MagicMock, patch

import pytest

from fleetgauge.functions.times import DAY, HOUR
from fleetgauge.plans.extract import ITEMS_TABLE, extract_trends, land_in_chunks
from fleetgauge.plans.history import (
    HISTORY_TABLE,
    REJECTED_SAMPLES_TABLE,
    extract_history,
)
from fleetgauge.plans.poll import Poller
from fleetgauge.remote import HttpTransport
from fleetgauge.sources.live import LiveServer
from fleetgauge.sources.responses import ApiError
from fleetgauge.storage import Store
from tests.awkward_fleet import generate_edge_case_tables
from tests.builders import (
    NOW,
    make_df,
    make_host,
    make_item,
    make_api_trend,
    make_problem,
    sample,
    trigger,
)
from tests.comparison import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.conditions import CallRecorder

TABLES = {
    "api_hosts": [
        {**make_host(hostid), "interfaces": [{"ip": "10.0.0.1"}]}
        for hostid in (1, 2, 3)
    ],
    "api_items": [
        *(
            make_item(2**40 + n, hostid=1 + n % 3, value_type="03"[n % 2], name='~"é"')
            for n in range(259)
        ),
        make_item(2**40 + 259, "VM.Memory.Util[x]", value_type="3", hosts=[]),
        make_item(1, status="1"),
        make_item(2, value_type="4"),
    ],
    "api_trends": [
        make_api_trend(2**40 + n, NOW - hours_ago * HOUR)
        for n in (0, 249, 259)
        for hours_ago in (1, 24, 25, 48, 49)
    ],
    "api_history": [
        sample(2**40 + n, NOW - 60 * minutes_ago, minutes_ago + n, ns=5)
        for n in (0, 1)
        for minutes_ago in range(3)
    ],
    "api_triggers": [trigger(1, 1, 3, itemid=2**40), trigger(2, itemid=2**40 + 1)],
    "api_problems": [
        make_problem(11, "Link is down", 1, tags=[{"tag": "a", "value": "b"}]),
        make_problem(12, "Busy", 2),
        make_problem(13, "Its trigger is gone", 3),
    ],
}


def stringify_values(value):
    if value is None:
        return None
    if isinstance(value, dict):
        return {name: stringify_values(member) for name, member in value.items()}
    return (
        [stringify_values(entry) for entry in value]
        if isinstance(value, list)
        else str(value)
    )


def stand_in_api(body: str, tables: dict = TABLES) -> tuple[int, str]:
    request = json.loads(body)
    resource = request["method"].removesuffix(".get")
    params = request["params"]
    id_field = {"problem": "eventid", "trend": "itemid", "history": "itemid"}.get(
        resource, f"{resource}id"
    )
    value_types = {row["itemid"]: row["value_type"] for row in tables["api_items"]}

    def matches_request(row: dict) -> bool:
        return (
            str(row[id_field]) in params.get(f"{id_field}s", [str(row[id_field])])
            and all(
                row[name] in stringify_values(values)
                for name, values in params.get("filter", {}).items()
            )
            and all(
                text in row[name].lower()
                for name, text in params.get("search", {}).items()
            )
            and (
                "time_from" not in params
                or params["time_from"] <= row["clock"] <= params["time_till"]
            )
            and not row.get("r_clock")
            and row.get("visible_at", NOW) <= NOW
            and (
                "history" not in params
                or str(params["history"]) == value_types.get(row["itemid"])
            )
        )

    rows = list(
        filter(
            matches_request,
            tables["api_history" if resource == "history" else f"api_{resource}s"],
        )
    )
    if "sortfield" in params:
        rows.sort(
            key=lambda row: row[params["sortfield"]],
            reverse=params["sortorder"] == "DESC",
        )
    return 200, json.dumps(
        {
            "jsonrpc": "2.0",
            "id": request["id"],
            "result": stringify_values(rows[: params.get("limit")]),
        }
    )


@pytest.fixture
def watched(spark, tmp_path):
    """Return a fake server factory that accepts table overrides, and a function listing the params sent to a method."""
    recorder = CallRecorder(tmp_path / "requests")

    def make_server(**tables):
        def recording_api(body):
            recorder.add(json.loads(body))
            return stand_in_api(body, TABLES | tables)

        return LiveServer(spark, recording_api)

    return make_server, lambda method: [
        call["params"] for call in recorder.entries() if call["method"] == method
    ]


def test_api_load_matches_export_and_bounds_request_size(
    spark, export_of, store, watched
):
    (make_server, get_sent_params), export_store = watched, Store.scratch(spark, "test")
    live_load = extract_trends(make_server(), store, NOW, backfill_days=2)
    export_load = extract_trends(
        export_of(**TABLES), export_store, NOW, backfill_days=2
    )
    assert live_load.accepted == 12
    assert (
        collect_sorted_tuples(live_load.rows),
        collect_sorted_tuples(store.read(ITEMS_TABLE)),
    ) == (
        collect_sorted_tuples(export_load.rows),
        collect_sorted_tuples(export_store.read(ITEMS_TABLE)),
    )

    assert {
        "output": ["itemid"],
        "filter": {"status": "0", "value_type": [0, 3]},
    } in get_sent_params("item.get")
    trend_requests = sorted(
        (params["time_from"], params["time_till"], len(params["itemids"]))
        for params in get_sent_params("trend.get")
    )
    windows = [(NOW - 2 * DAY, NOW - DAY - 1), (NOW - DAY, NOW)]
    assert trend_requests == [
        (*window, batch_size) for window in windows for batch_size in (10, 250)
    ]


def test_api_poll_context_matches_export(spark, export_of, store):
    live_server = LiveServer(spark, stand_in_api)
    export = export_of(**TABLES)
    requests = [
        collect_sorted_tuples(Poller(server).poll(store, NOW, dry_run=True), "request")
        for server in (live_server, export)
    ]
    assert requests[0] == requests[1]
    assert ['"samples":3' in request for (request,) in requests[0]] == [
        True,
        False,
        True,
    ]
    assert collect_sorted_tuples(live_server.hosts()) == collect_sorted_tuples(
        export.hosts()
    )


@pytest.fixture(scope="module")
def awkward_server(spark):
    tables = generate_edge_case_tables(seed=1)
    return LiveServer(spark, lambda body: stand_in_api(body, tables), concurrency=2)


@pytest.mark.parametrize(
    "reading", ["hosts", "items", "enabled_items", "triggers", "open_problems"]
)
def test_api_records_match_export_on_edge_cases(
    awkward_server, awkward_export, reading
):
    assert_same_rows(
        *(
            collect_dicts(getattr(server, reading)())
            for server in (awkward_server, awkward_export)
        )
    )


def test_api_load_matches_export_on_edge_cases(spark, awkward_server, awkward_export):
    loads = [
        extract_trends(server, Store.scratch(spark, "test"), NOW)
        for server in (awkward_server, awkward_export)
    ]
    assert loads[0].accepted
    assert_same_rows(*(collect_dicts(load.rows) for load in loads))


def test_api_poll_matches_export_on_edge_cases(awkward_server, awkward_export, store):
    polls = [
        Poller(server).poll(store, NOW, dry_run=True)
        for server in (awkward_server, awkward_export)
    ]
    live_requests, export_requests = (
        collect_sorted_tuples(poll, "request") for poll in polls
    )
    assert live_requests and live_requests == export_requests


def test_recent_history_requests_only_latest_samples_and_paginates_past_invalid_values(
    spark, watched
):
    make_server, get_sent_params = watched
    history = [
        sample(2**40, NOW - seconds_ago, "n/a" if seconds_ago < 7 else seconds_ago)
        for seconds_ago in range(100)
    ]
    items_df = make_df(
        spark, "itemid bigint, value_type string, as_of bigint", [(2**40, "0", NOW)]
    )
    fetched_df = make_server(api_history=history).recent_history(
        items_df, HOUR, samples=4
    )
    assert {
        NOW - clock for (clock,) in collect_sorted_tuples(fetched_df, "clock")
    } == set(range(16))
    assert {
        (params["sortorder"], params["limit"])
        for params in get_sent_params("history.get")
    } == {("DESC", 6)}


def test_history_load_keeps_all_samples_when_page_ends_mid_second(
    spark, export_of, store, watched
):
    make_server, get_sent_params = watched
    history = [
        sample(2**40 + n, NOW - seconds_ago, n, ns)
        for n in (1, 259)
        for seconds_ago in (0, 5, 9)
        for ns in range(1 + seconds_ago // 4)
    ]
    history += [history[0], sample(2**40 + 259, NOW - 1, "12,5"), sample(1, NOW, 7)]
    expected = {(row["itemid"], row["clock"], row["ns"]) for row in history[:-2]}
    servers = make_server(api_history=history), export_of(
        **TABLES | {"api_history": history}
    )
    for server, target_store in zip(servers, (store, Store.scratch(spark, "test"))):
        for now in (NOW - 5, NOW):
            extract_history(
                server, target_store, now, ["cpu.util", "vm.memory"], limit=4
            )
        assert collect_sorted_tuples(
            target_store.read(HISTORY_TABLE), "itemid", "clock", "ns"
        ) == sorted(expected)
        assert collect_sorted_tuples(
            target_store.read(REJECTED_SAMPLES_TABLE), "text", "reason"
        ) == [("12,5", "malformed value")]
    assert {
        params["search"]["key_"]
        for params in get_sent_params("item.get")
        if "filter" in params
    } == {"cpu.util", "vm.memory"}
    assert {
        (params["sortorder"], params["limit"])
        for params in get_sent_params("history.get")
    } == {("ASC", 4)}


def test_history_load_fails_when_samples_in_one_second_exceed_page_limit(
    export_of, store
):
    export = export_of(
        api_items=[make_item(1)], api_history=[sample(1, NOW, 1, ns) for ns in range(3)]
    )
    with pytest.raises(ApiError, match="one second of item 1"):
        extract_history(export, store, NOW, ["cpu"], limit=2)
    assert store.reopen().tables() == []


def time_out(body):
    raise TimeoutError("no answer")


@pytest.mark.parametrize(
    "answer, complaint",
    [
        (lambda body: (502, "<html>"), "HTTP error"),
        (
            lambda body: (200, '{"error": {"message": "Too many ids."}}'),
            "API error.*Too many ids",
        ),
        (time_out, "TimeoutError: no answer"),
    ],
)
def test_single_failed_request_fails_entire_read(spark, store, answer, complaint):
    def failing_api(body):
        return (answer if f'"time_till": {NOW}' in body else stand_in_api)(body)

    with pytest.raises(ApiError, match=complaint):
        land_in_chunks(LiveServer(spark, failing_api), store, NOW - 2 * DAY, NOW)
    assert store.reopen().tables() == []


def test_http_transport_sends_bearer_token_and_returns_any_status_code():
    # The URL and token are dummy values.
    transport = HttpTransport("https://monitor.invalid/api", "made-up-token")
    ok_response = MagicMock()
    ok_response.__enter__().configure_mock(status=200, read="é".encode)
    rate_limit_error = urllib.error.HTTPError("", 429, "busy", {}, io.BytesIO(b"later"))
    with patch(
        "urllib.request.urlopen", side_effect=[ok_response, rate_limit_error]
    ) as urlopen:
        assert [transport("{}"), transport("{}")] == [(200, "é"), (429, "later")]
    assert (
        urlopen.call_args.args[0].get_header("Authorization") == "Bearer made-up-token"
    )
    assert urlopen.call_args.kwargs == {"timeout": 30}
    assert "made-up-token" not in repr(transport)
