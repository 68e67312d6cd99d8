"""Streaming jobs that replay an export to completion. Each returns the table it maintains."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators.alert_patterns import union_sightings
from fleetgauge.operators.triage import RecordedModel
from fleetgauge.plans.poll import EMITTED_INCIDENTS_TABLE, Poller
from fleetgauge.plans.seen import read_seen_intervals
from fleetgauge.queries.defaults import EXPORTED_AT
from fleetgauge.queries.incidents import create_poller_store, build_offline_poller
from fleetgauge.queries.layers import load_parsed_items
from fleetgauge.sources.export import ParquetExport
from fleetgauge.storage import Store
from fleetgauge.streaming import alerts, pushes, telemetry
from fleetgauge.streaming.poller import LATE_ROWS, process_snapshot_stream
from fleetgauge.streaming.runner import Step, run_available_now

_EMITTED_INCIDENTS_SCHEMA = (
    "poll_clock bigint, group_key string, name string, kind string, severity int, host_count bigint,"
    " instances bigint, lead_eventid bigint, new_events bigint, outcome string, headline string, confidence string"
)


def stream_trend_ingest(
    spark: SparkSession, data_dir: str, batches: int = 1
) -> DataFrame:
    """Ingest rollups as they arrive, including late-arriving ones that a cursor-based load would miss."""
    export = ParquetExport(spark, data_dir)
    step = telemetry.ingest_rollups(export.items())
    return _drain_to_store(export.stream("api_trends", batches), step).read(
        telemetry.ARRIVED_TRENDS
    )


def stream_trends_upsert(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Upsert incoming loads and backfills into a table with one row per item and hour."""
    bronze_stream = ParquetExport(spark, data_dir).stream("bronze_trends", batches)
    return telemetry.ITEM_HOURS.read(
        _drain_to_store(bronze_stream, telemetry.upsert_item_hours)
    )


def stream_filesystem_daily(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Maintain the daily filesystem mart, updating any day that a reload revises."""
    export = ParquetExport(spark, data_dir)
    step = telemetry.maintain_filesystem_daily(load_parsed_items(export))
    return telemetry.FILESYSTEM_DAILY.read(
        _drain_to_store(export.stream("bronze_trends", batches), step)
    )


def stream_hourly_rollup(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Aggregate a stream of raw samples into hourly rollups that include each hour's last value."""
    export = ParquetExport(spark, data_dir)
    step = telemetry.maintain_hourly_rollups(export.items())
    return telemetry.HOURLY_ROLLUPS.read(
        _drain_to_store(export.stream("api_history", batches), step)
    )


def stream_volume_level_changes(
    spark: SparkSession, data_dir: str, batches: int = 1
) -> DataFrame:
    """Track each volume's transitions into and out of the warning and critical levels."""
    export = ParquetExport(spark, data_dir)
    step = telemetry.track_volume_levels(load_parsed_items(export))
    return telemetry.read_level_changes(
        _drain_to_store(export.stream("api_history", batches), step)
    )


def stream_alert_storms(
    spark: SparkSession, data_dir: str, batches: int = 1
) -> DataFrame:
    """Detect the same alert firing on several hosts within minutes, which suggests a shared root cause."""
    export = ParquetExport(spark, data_dir)
    return _drain_to_store(
        export.stream("api_problems", batches), alerts.detect_storms(export.triggers())
    ).read(alerts.STORMS)


def stream_alert_episodes(
    spark: SparkSession, data_dir: str, batches: int = 1
) -> DataFrame:
    """Sessionize the alerts of each group key into episodes."""
    problems_stream = ParquetExport(spark, data_dir).stream("api_problems", batches)
    return _drain_to_store(problems_stream, alerts.track_episodes()).read(
        alerts.EPISODES
    )


def stream_problem_changes(
    spark: SparkSession, data_dir: str, batches: int = 1
) -> DataFrame:
    """Convert full snapshots into a change feed of opened problems, closed problems and severity changes."""
    snapshots_stream = ParquetExport(spark, data_dir).stream("poll_snapshots", batches)
    return _drain_to_store(snapshots_stream, alerts.feed_problem_changes).read(
        alerts.PROBLEM_CHANGES
    )


def stream_push_poll_latency(
    spark: SparkSession, data_dir: str, batches: int = 1
) -> DataFrame:
    """Compare push and poll detection latency per event, and identify events that either path misses."""
    export = ParquetExport(spark, data_dir)
    observations_stream = union_sightings(
        export.stream("pushed_alerts", batches),
        export.stream("poll_snapshots", batches),
    )
    return alerts.FIRST_SIGHTINGS.read(
        _drain_to_store(observations_stream, alerts.match_sightings)
    )


def pushed_alert_stream(
    spark: SparkSession, data_dir: str, batches: int = 1, now: int = EXPORTED_AT
) -> DataFrame:
    """Validate each pushed alert, match it to its incident and triage it."""
    export = ParquetExport(spark, data_dir)
    step = pushes.enrich_pushes(
        export, RecordedModel(export.table("model_replies")), clock=lambda: now
    )
    return _drain_to_store(export.stream("pushed_alerts", batches), step).read(
        pushes.PUSH_RESULTS
    )


def poll_service_stream(
    spark: SparkSession, data_dir: str, batches: int = 1
) -> DataFrame:
    """Replay the recorded snapshots through the poller and return every incident it emits."""
    export = ParquetExport(spark, data_dir)
    return _run_streaming_poller(export, build_offline_poller(export), batches).read(
        EMITTED_INCIDENTS_TABLE, _EMITTED_INCIDENTS_SCHEMA
    )


def stream_seen_retention(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Run the poller with eviction of resolved events and return the intervals each event spent in the seen set."""
    export = ParquetExport(spark, data_dir)
    store = _run_streaming_poller(
        export, replace(build_offline_poller(export), forget_resolved=True), batches
    )
    return read_seen_intervals(store, export.table("seen_events"))


def _run_streaming_poller(export: ParquetExport, poller: Poller, batches: int) -> Store:
    store = create_poller_store(export)
    process_snapshot_stream(
        export.stream("poll_snapshots", batches, order=["poll_clock", "eventid"]),
        poller,
        store,
    )
    if LATE_ROWS in store.reopen().tables():
        raise RuntimeError(
            "this file system cannot replay files in order; use a single batch"
        )
    return store.reopen()


def _drain_to_store(stream: DataFrame, step: Step) -> Store:
    return run_available_now(stream, Store.scratch(stream.sparkSession, "stream"), step)
