"""Streaming tests covering out-of-order input, a restart after each batch, a crash and a replayed batch."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetgauge.functions.times import DAY, HOUR
from fleetgauge.operators.alert_patterns import union_sightings
from fleetgauge.operators.triage import RecordedModel
from fleetgauge.plans.extract import REJECTED_TRENDS_TABLE
from fleetgauge.queries import streams_sql
from fleetgauge.queries.layers import load_parsed_items
from fleetgauge.sinks.enrichment_log import read_log
from fleetgauge.sources import schemas
from fleetgauge.sources.export import read_parquet_stream
from fleetgauge.streaming import alerts, pushes, telemetry
from fleetgauge.streaming.deltas import UpsertTable
from fleetgauge.streaming.runner import run_available_now
from tests.builders import (
    NOW,
    make_df,
    make_item,
    make_api_trend,
    make_problem,
    make_reply,
    sample,
    make_bronze_trend,
    trigger,
    volume,
)
from tests.comparison import assert_matches_sql, collect_sorted_tuples
from tests.conditions import stopped_after_commit, stopped_at_commit


def make_push_step(export):
    return pushes.enrich_pushes(
        export, RecordedModel(export.table("model_replies")), clock=lambda: NOW
    )


# Maps each output table to its input tables and the SQL query for its expected final contents.
STREAMS = {
    telemetry.ARRIVED_TRENDS: (["api_trends"], streams_sql.ARRIVED_ROLLUPS),
    telemetry.ITEM_HOURS: (["bronze_trends"], streams_sql.ITEM_HOURS),
    telemetry.FILESYSTEM_DAILY: (["bronze_trends"], streams_sql.FILESYSTEM_DAILY),
    telemetry.HOURLY_ROLLUPS: (["api_history"], streams_sql.HOURLY_ROLLUPS),
    telemetry.LEVEL_CHANGES: (["api_history"], streams_sql.LEVEL_CHANGES),
    alerts.STORMS: (["api_problems"], streams_sql.STORMS),
    alerts.EPISODES: (["api_problems"], streams_sql.EPISODES),
    alerts.PROBLEM_CHANGES: (["poll_snapshots"], streams_sql.PROBLEM_CHANGES),
    alerts.FIRST_SIGHTINGS: (
        ["pushed_alerts", "poll_snapshots"],
        streams_sql.FIRST_OBSERVATIONS,
    ),
    pushes.PUSH_RESULTS: (["pushed_alerts"], streams_sql.PUSH_RESULTS),
}


def make_steps(export) -> dict:
    return {
        telemetry.ARRIVED_TRENDS: telemetry.ingest_rollups(export.items()),
        telemetry.ITEM_HOURS: telemetry.upsert_item_hours,
        telemetry.FILESYSTEM_DAILY: telemetry.maintain_filesystem_daily(
            load_parsed_items(export)
        ),
        telemetry.HOURLY_ROLLUPS: telemetry.maintain_hourly_rollups(export.items()),
        telemetry.LEVEL_CHANGES: telemetry.track_volume_levels(
            load_parsed_items(export)
        ),
        alerts.STORMS: alerts.detect_storms(export.triggers()),
        alerts.EPISODES: alerts.track_episodes(),
        alerts.PROBLEM_CHANGES: alerts.feed_problem_changes,
        alerts.FIRST_SIGHTINGS: alerts.match_sightings,
        pushes.PUSH_RESULTS: make_push_step(export),
    }


def read_table(table, store):
    if table is telemetry.LEVEL_CHANGES:
        return telemetry.read_level_changes(store)
    return store.read(table) if isinstance(table, str) else table.read(store)


@pytest.mark.parametrize(
    "table", STREAMS, ids=lambda table: getattr(table, "name", table)
)
def test_output_is_independent_of_arrival_order_and_restarts(
    spark, awkward_export, store, tmp_path, table
):
    input_names, expected_sql = STREAMS[table]
    for name in input_names:
        (tmp_path / name).mkdir()
    input_streams = [
        read_parquet_stream(spark, str(tmp_path / name), schemas.EXPORTED_TABLES[name])
        for name in input_names
    ]
    stream_df = (
        input_streams[0] if len(input_streams) == 1 else union_sightings(*input_streams)
    )
    step = make_steps(awkward_export)[table]

    def write_input_batch(start_fraction: float, end_fraction: float) -> None:
        for name in input_names:
            source_table = pq.read_table(awkward_export.path(name))
            shuffled_indices = Random(1).sample(
                range(len(source_table)), len(source_table)
            )
            batch = source_table.take(
                shuffled_indices[
                    int(start_fraction * len(source_table)) : int(
                        end_fraction * len(source_table)
                    )
                ]
            )
            pq.write_table(batch, tmp_path / name / f"{start_fraction}.parquet")

    write_input_batch(0, 0.6)
    with stopped_after_commit():
        run_available_now(stream_df, store, step)
    write_input_batch(0.6, 0.99)
    with stopped_at_commit():
        run_available_now(stream_df, store, step)
    write_input_batch(0.99, 1)
    assert_matches_sql(
        read_table(table, run_available_now(stream_df, store, step)),
        awkward_export.folder,
        expected_sql,
    )


def test_upsert_rewrites_only_affected_day_partitions(spark, store):
    def upsert(*trends):
        return telemetry.upsert_item_hours(
            make_df(spark, schemas.BRONZE_TRENDS, list(trends)), store
        )

    yesterday, _ = upsert(
        make_bronze_trend(1, NOW - DAY, 1.0), make_bronze_trend(1, NOW, 2.0)
    )
    yesterday_folders = store.folders(telemetry.ITEM_HOURS.name, [yesterday])
    upsert(make_bronze_trend(1, NOW, 9.0, loaded_at=NOW - 1))
    assert store.folders(telemetry.ITEM_HOURS.name, [yesterday]) == yesterday_folders
    assert collect_sorted_tuples(
        telemetry.ITEM_HOURS.read(store), "copies", "value_avg"
    ) == [(1, 1.0), (2, 2.0)]


@pytest.mark.parametrize(
    ("table", "most_rows"),
    [
        (telemetry.ITEM_HOURS, 1),
        (telemetry.FILESYSTEM_DAILY, 2),
        (telemetry.HOURLY_ROLLUPS, 2),
        (telemetry.LEVEL_CHANGES, 4),
        (alerts.FIRST_SIGHTINGS, 1),
    ],
    ids=lambda value: getattr(value, "name", value),
)
def test_single_row_batch_has_bounded_write_amplification(
    spark, export_of, store, tmp_path, table, most_rows
):
    export = export_of(
        api_items=[volume(n, hostid=n) for n in range(20)],
        bronze_trends=[
            make_bronze_trend(n, NOW + hour * HOUR, 50.0)
            for n in range(20)
            for hour in range(3)
        ],
        api_history=[
            sample(n, NOW + half_hour * 1_800, 90 * (half_hour % 2))
            for n in range(20)
            for half_hour in range(6)
        ],
        poll_snapshots=[{**make_problem(n), "poll_clock": NOW} for n in range(60)],
    )
    input_dfs = [export.table(name) for name in STREAMS[table][0]]
    step = make_steps(export)[table]
    batch_df = input_dfs[0] if len(input_dfs) == 1 else union_sightings(*input_dfs)
    step(batch_df, store)
    count_before = read_table(table, store).count()
    files_before = set(tmp_path.rglob("*.parquet"))
    step(spark.createDataFrame(batch_df.tail(1), batch_df.schema), store)
    assert (
        0
        < sum(
            pq.read_metadata(file).num_rows
            for file in set(tmp_path.rglob("*.parquet")) - files_before
        )
        <= most_rows
    )
    assert read_table(table, store).count() == count_before


def test_compaction_drops_superseded_rows_and_preserves_result(
    spark, store, monkeypatch
):
    monkeypatch.setattr("fleetgauge.storage.MERGE_WIDTH", 2)
    table = UpsertTable("levels", ["key"], lambda: F.col("key") % 2)
    for rows in ([(1, 9), (1, 8), (2, 7)], [(1, 6), (3, 5)], [(3, 4)]):
        table.add(store, make_df(spark, "key int, value int", rows))
    assert collect_sorted_tuples(table.read(store)) == [(1, 6), (2, 7), (3, 4)]
    assert (len(store.folders("levels")), store.read("levels").count()) == (3, 4)


def test_late_sample_moves_level_change_to_earlier_hour(spark, export_of, store):
    step = telemetry.track_volume_levels(
        load_parsed_items(export_of(api_items=[volume(1)]))
    )

    def ingest_and_collect_changes(*readings):
        step(
            make_df(
                spark,
                schemas.HISTORY,
                [sample(1, hour * HOUR, value) for hour, value in readings],
            ),
            store,
        )
        return collect_sorted_tuples(
            telemetry.read_level_changes(store).selectExpr(
                "clock div 3600", "previous_level", "level"
            )
        )

    assert ingest_and_collect_changes((1, 50), (2, 50), (9, 96)) == [
        (1, None, "ok"),
        (9, "ok", "critical"),
    ]
    assert ingest_and_collect_changes((4, 95)) == [
        (1, None, "ok"),
        (4, "ok", "critical"),
    ]
    assert ingest_and_collect_changes() == [(1, None, "ok"), (4, "ok", "critical")]


def test_late_problem_merges_two_episodes_across_midnight(spark, store):
    step = alerts.track_episodes()
    for clocks in ([0, 5 * DAY - 1_000, 5 * DAY + 2_600], [5 * DAY + 800], []):
        step(
            make_df(
                spark,
                schemas.PROBLEMS,
                [make_problem(clock, clock=clock) for clock in clocks],
            ),
            store,
        )
    episodes = collect_sorted_tuples(
        store.read(alerts.EPISODES), "start_clock", "end_clock", "problems"
    )
    assert episodes == [(0, 0, 1), (5 * DAY - 1_000, 5 * DAY + 2_600, 3)]


def test_detects_alert_storm_spanning_midnight(spark, export_of, store):
    step = alerts.detect_storms(
        export_of(api_triggers=[trigger(n) for n in range(3)]).triggers()
    )
    for n, clock in enumerate([DAY - 400, DAY - 1, DAY + 100]):
        step(
            make_df(
                spark, schemas.PROBLEMS, [make_problem(n, objectid=n, clock=clock)]
            ),
            store,
        )
    assert collect_sorted_tuples(
        store.read(alerts.STORMS), "window_start", "host_count"
    ) == [(DAY - 480, 3)]


def test_malformed_streamed_rollups_are_quarantined(export_of, store):
    export = export_of(
        api_items=[make_item(1)], api_trends=[make_api_trend(1, NOW, num="6O")]
    )
    store = run_available_now(
        export.stream("api_trends"), store, telemetry.ingest_rollups(export.items())
    )
    assert collect_sorted_tuples(store.read(REJECTED_TRENDS_TABLE), "reason") == [
        ("malformed num",)
    ]


def test_each_triaged_push_is_logged_with_full_context(export_of, store):
    # Synthetic payloads: a retry, an event whose triage fails, an unknown event and a malformed body.
    bodies = [
        '{"eventid": "1"}',
        '{"eventid": "1"}',
        '{"eventid": "2"}',
        '{"eventid": "3"}',
        "{",
    ]
    export = export_of(
        api_problems=[make_problem(1, severity=None), make_problem(2, "Unanswered")],
        api_triggers=[trigger(1)],
        model_replies=[make_reply(1, {"headline": "Full"})],
        pushed_alerts=[
            {"request_id": request_id, "body": body}
            for request_id, body in enumerate(bodies)
        ],
    )
    store = run_available_now(
        export.stream("pushed_alerts"), store, make_push_step(export)
    )
    log_rows = collect_sorted_tuples(
        read_log(store), "request_id", "source", "triage.headline"
    )
    assert log_rows == [(0, "webhook", "Full"), (1, "webhook", "Full")]
    context_rows = collect_sorted_tuples(
        read_log(store), "context.affected_hosts", "context.other_problems_on_host"
    )
    assert context_rows == [(["host-01"], ["Unanswered"])] * 2
    assert store.tables() == ["enrichment_log", pushes.PUSH_RESULTS, pushes.PUSH_TRIAGE]


def test_alert_storm_log_is_complete_and_compact(export_of, store, tmp_path):
    # Synthetic alert storm: the same problem on every host, with one pushed alert per host.
    host_ids = range(100, 400)
    export = export_of(
        api_problems=[
            make_problem(n, 'Disk "é" is full}', objectid=n) for n in host_ids
        ],
        api_triggers=[trigger(n) for n in host_ids],
        model_replies=[make_reply(host_ids[-1], {"headline": "Full"})],
        pushed_alerts=[
            {"request_id": n, "body": f'{{"eventid": "{n}"}}'} for n in host_ids
        ],
    )
    store = run_available_now(
        export.stream("pushed_alerts"), store, make_push_step(export)
    )
    host_names = [f"host-{n}" for n in host_ids]
    log_rows = collect_sorted_tuples(
        read_log(store),
        "request_id",
        "source",
        "group_key",
        "lead_eventid",
        "context.affected_hosts",
    )
    assert log_rows == [
        (n, "webhook", 'Disk "é" is full}', host_ids[-1], host_names) for n in host_ids
    ]
    stored_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("store/enrichment_log/*/part-*")
    )
    assert 0 < stored_bytes < len(host_ids) * len("".join(host_names)) / 20
