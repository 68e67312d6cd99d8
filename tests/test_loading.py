import json

import pytest
from pyspark.sql import functions as F

from fleetgauge.functions.times import DAY, HOUR
from fleetgauge.operators.rollups import deduplicate_rollups
from fleetgauge.operators.samples import rollups_as_metrics, samples_as_metrics
from fleetgauge.plans.extract import (
    TRENDS_CURSOR,
    FAILED_CALLS_TABLE,
    ITEMS_TABLE,
    REJECTED_TRENDS_TABLE,
    TRENDS_TABLE,
    MalformedRollupsError,
    extract_trends,
    ingest_responses,
)
from fleetgauge.plans.landing import land_metrics
from fleetgauge.sources.responses import ApiError
from tests.builders import NOW, make_item, make_api_trend, sample, make_bronze_trend
from tests.comparison import collect_sorted_tuples
from tests.conditions import stopped_at_commit


def hours_ago(df) -> list[int]:
    return sorted(
        (NOW - clock) // HOUR for (clock,) in collect_sorted_tuples(df, "clock")
    )


@pytest.fixture
def server(export_of):
    """Serve hourly rollups from 1 to 60 hours ago; the one from 30 hours ago arrives late, at ``NOW``."""
    on_time = [
        make_api_trend(1, NOW - age_hours * HOUR) for age_hours in (1, 25, 48, 49, 60)
    ]
    late = make_api_trend(1, NOW - 30 * HOUR, visible_at=NOW)
    return export_of(
        api_items=[make_item(1), make_item(2, status="1")],
        api_trends=[*on_time, late, make_api_trend(2, NOW - HOUR)],
    )


def test_initial_run_loads_one_day_and_next_run_resumes_from_cursor(server, store):
    assert hours_ago(extract_trends(server, store, NOW - DAY).rows) == [25, 48]
    assert hours_ago(extract_trends(server, store.reopen(), NOW).rows) == [1, 25]
    assert hours_ago(store.reopen().read(TRENDS_TABLE)) == [1, 25, 25, 48]
    assert store.reopen().marks[TRENDS_CURSOR] == NOW - HOUR


def test_empty_run_writes_no_trends_and_keeps_cursor(server, export_of, store):
    extract_trends(server, store, NOW)
    folders = store.folders(TRENDS_TABLE)
    assert (
        extract_trends(export_of(api_items=[make_item(7)]), store, NOW + DAY).accepted
        == 0
    )
    assert (store.folders(TRENDS_TABLE), store.marks[TRENDS_CURSOR]) == (
        folders,
        NOW - HOUR,
    )
    assert collect_sorted_tuples(store.read(ITEMS_TABLE), "itemid") == [(7,)]


def test_interrupted_run_can_be_retried(server, store):
    with stopped_at_commit():
        extract_trends(server, store, NOW)
    extract_trends(server, store.reopen(), NOW)
    assert hours_ago(store.reopen().read(TRENDS_TABLE)) == [1]


def test_backfill_loads_late_rows_and_is_idempotent(server, store):
    extract_trends(server, store, NOW - DAY)
    extract_trends(server, store, NOW, backfill_days=2)
    first_backfill_rows = collect_sorted_tuples(
        deduplicate_rollups(store.read(TRENDS_TABLE))
    )
    extract_trends(server, store, NOW, backfill_days=2)
    assert hours_ago(deduplicate_rollups(store.read(TRENDS_TABLE))) == [1, 25, 30, 48]
    assert (
        collect_sorted_tuples(deduplicate_rollups(store.read(TRENDS_TABLE)))
        == first_backfill_rows
    )


def test_dry_run_does_not_require_store(server):
    result = extract_trends(server, None, NOW, backfill_days=4, dry_run=True)
    assert [
        row_count
        for _, row_count in collect_sorted_tuples(
            result.rows, "window_start", "trend_rows"
        )
    ] == [0, 2, 3, 1]
    assert (result.accepted, result.newest_clock) == (6, NOW - HOUR)


def test_malformed_rollups_are_quarantined_or_raise_in_strict_mode(export_of, store):
    api_trends = [
        make_api_trend(1, NOW - 2 * HOUR, None, num=None),
        make_api_trend(1, NOW - HOUR, value_avg="abc"),
    ]
    server = export_of(api_items=[make_item(1)], api_trends=api_trends)
    with pytest.raises(MalformedRollupsError):
        extract_trends(server, store, NOW, strict=True)
    assert (store.reopen().tables(), store.reopen().marks) == ([], {})

    assert collect_sorted_tuples(
        extract_trends(server, store, NOW).rows, "num", "value_avg"
    ) == [(0, 0.0)]
    [(reason, record)] = collect_sorted_tuples(
        store.read(REJECTED_TRENDS_TABLE), "reason", "record"
    )
    assert (reason, json.loads(record)["value_avg"]) == ("malformed value_avg", "abc")
    assert store.marks[TRENDS_CURSOR] == NOW - 2 * HOUR


def test_failed_api_calls_are_recorded_with_reason(export_of, store):
    # Synthetic responses, some of them deliberately malformed.
    raw_responses = [
        (
            200,
            '{"result": [{"itemid": "1", "clock": "0", "num": 3}, {"itemid": "1", "clock": "3600"}, 5]}',
        ),
        (503, '{"result": []}'),
        (200, '{"error": {"code": -1}}'),
        (200, '{"result": [{"itemid": "1"'),
    ]
    calls = [
        {"call_id": n, "api_method": "trend.get", "http_status": status, "body": body}
        for n, (status, body) in enumerate(raw_responses)
    ]
    responses_df = export_of(api_responses=calls).table("api_responses")
    with pytest.raises(ApiError):
        ingest_responses(responses_df, store, strict=True)
    assert store.reopen().tables() == []

    assert collect_sorted_tuples(
        ingest_responses(responses_df, store).rows, "element_no", "clock", "num"
    ) == [(1, 3600, 0)]
    failures = dict(
        collect_sorted_tuples(store.read(FAILED_CALLS_TABLE), "call_id", "failure")
    )
    assert failures == {1: "HTTP error", 2: "API error", 3: "unreadable body"}
    assert collect_sorted_tuples(
        store.read(REJECTED_TRENDS_TABLE), "element_no", "reason"
    ) == [(0, "malformed num"), (2, "malformed itemid")]


def test_reloading_source_overwrites_only_its_own_rows(export_of, store):
    export = export_of(
        api_items=[make_item(1)],
        api_history=[sample(1, NOW, 5)],
        bronze_trends=[make_bronze_trend(1, NOW, 7.0)],
    )
    samples_df = samples_as_metrics(export.table("api_history"), export.items())
    land_metrics(store, "history", samples_df)
    land_metrics(
        store, "trends", rollups_as_metrics(export.table(TRENDS_TABLE), export.items())
    )
    landed_df = land_metrics(
        store, "history", samples_df.withColumn("value", F.lit(6.0))
    )
    assert collect_sorted_tuples(landed_df, "source", "value") == [
        ("history", 6.0),
        ("trends", 7.0),
    ]
