"""Compare every query expressible in SQL with its reference SQL on the sample, edge-case and empty exports."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetgauge.queries import (
    alerts,
    alerts_sql,
    capacity,
    capacity_sql,
    incidents,
    incidents_sql,
    inventory,
    inventory_sql,
    marts,
    marts_sql,
    samples,
    samples_sql,
    streams,
    streams_sql,
)
from tests.comparison import assert_matches_sql
from tests.conditions import PRODUCTION_CONF, large_input_paths, session_settings

EQUIVALENT_SQL = {
    marts.silver_items: marts_sql.PARSED_ITEMS,
    marts.silver_metric_hours: marts_sql.METRIC_HOURS,
    marts.gold_filesystem_daily: marts_sql.FILESYSTEM_DAILY,
    marts.gold_host_headroom: marts_sql.HOST_HEADROOM,
    marts.gold_fleet_daily: marts_sql.FLEET_DAILY,
    marts.build_marts: marts_sql.STORED_MODELS,
    marts.data_test_report: marts_sql.DATA_TEST_RESULTS,
    marts.gated_refresh: marts_sql.REFRESHED_HEADROOM,
    marts.publish_host_overview: marts_sql.HOST_OVERVIEW,
    inventory.host_inventory: inventory_sql.HOST_INVENTORY,
    inventory.item_search: inventory_sql.ITEM_SEARCH,
    inventory.host_item_sample: inventory_sql.HOST_ITEM_SAMPLE,
    capacity.worst_volume_daily: capacity_sql.WORST_VOLUMES,
    capacity.headroom_history: capacity_sql.HEADROOM_HISTORY,
    capacity.forecast_backtest: capacity_sql.PROJECTION_ERRORS,
    capacity.robust_volume_growth: capacity_sql.ROBUST_GROWTH,
    capacity.capacity_alert_coverage: capacity_sql.ALERT_COVERAGE,
    capacity.storage_demand_plan: capacity_sql.STORAGE_DEMAND,
    capacity.reporting_gaps: capacity_sql.REPORTING_GAPS,
    capacity.fleet_coverage_drops: capacity_sql.COVERAGE_DROPS,
    capacity.host_utilisation: capacity_sql.HOST_UTILISATION,
    capacity.seasonal_anomalies: capacity_sql.SEASONAL_ANOMALIES,
    samples.hourly_rollup: samples_sql.HOURLY_ROLLUPS,
    samples.item_recent_trend: samples_sql.RECENT_TRENDS,
    samples.history_range_export: samples_sql.OLDEST_SAMPLES,
    samples.busy_runs: samples_sql.BUSY_INTERVALS,
    incidents.active_problems: incidents_sql.ACTIVE_PROBLEMS,
    incidents.problem_triggers: incidents_sql.FIRING_TRIGGERS,
    incidents.alert_group_keys: incidents_sql.GROUP_KEYS,
    incidents.host_neighbourhood: incidents_sql.HOST_NEIGHBOURHOODS,
    incidents.correlate_incidents: incidents_sql.RANKED_INCIDENTS,
    incidents.incident_context: incidents_sql.INCIDENT_CONTEXTS,
    incidents.triage_reply_json: incidents_sql.REPLY_FIELDS,
    incidents.triage_reply_health: incidents_sql.REPLY_HEALTH,
    incidents.triage_results: incidents_sql.TRIAGE_RESULTS,
    incidents.ack_messages: incidents_sql.WRITEBACK_NOTES,
    incidents.incident_reports: incidents_sql.TEXT_REPORTS,
    incidents.delivery_fanout: incidents_sql.DELIVERY_OUTCOMES,
    incidents.seen_events_update: incidents_sql.MERGED_SEEN_SET,
    incidents.poll_cycle_summary: incidents_sql.POLL_COUNTS,
    incidents.poll_once: incidents_sql.POLL_OUTCOMES,
    incidents.enrichment_log: incidents_sql.LOG_RECORDS,
    incidents.triage_replay: incidents_sql.REPLAY_COMPARISON,
    alerts.correlation_savings: alerts_sql.CORRELATION_SAVINGS,
    alerts.mask_candidates: alerts_sql.MASK_CANDIDATES,
    alerts.alert_resolution_times: alerts_sql.RESOLUTION_TIMES,
    alerts.flapping_triggers: alerts_sql.FLAPPING_TRIGGERS,
    alerts.open_problem_timeline: alerts_sql.OPEN_TIMELINE,
    alerts.host_problem_time: alerts_sql.PROBLEM_TIME,
    alerts.metric_at_alert: alerts_sql.METRIC_AT_ALERT,
    alerts.alert_precursors: alerts_sql.PRECURSORS,
    alerts.incident_lifecycles: alerts_sql.INCIDENT_LIFECYCLES,
    alerts.linked_host_groups: alerts_sql.LINKED_GROUPS,
    alerts.blast_radius_hops: alerts_sql.HOPS_FROM_DISASTERS,
    alerts.shared_dependency_rank: alerts_sql.PAGE_RANK,
    streams.stream_trend_ingest: streams_sql.ARRIVED_ROLLUPS,
    streams.stream_trends_upsert: streams_sql.ITEM_HOURS,
    streams.stream_filesystem_daily: streams_sql.FILESYSTEM_DAILY,
    streams.stream_hourly_rollup: streams_sql.HOURLY_ROLLUPS,
    streams.stream_volume_level_changes: streams_sql.LEVEL_CHANGES,
    streams.stream_alert_storms: streams_sql.STORMS,
    streams.stream_alert_episodes: streams_sql.EPISODES,
    streams.stream_problem_changes: streams_sql.PROBLEM_CHANGES,
    streams.stream_push_poll_latency: streams_sql.FIRST_OBSERVATIONS,
    streams.pushed_alert_stream: streams_sql.PUSH_RESULTS,
    streams.poll_service_stream: streams_sql.EMITTED_INCIDENTS,
}


@pytest.fixture(
    scope="module", params=["sample_export", "awkward_export", "empty_export"]
)
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since query planning dominates runtime on small inputs."""
    folder = request.getfixturevalue(request.param).folder
    cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    selected_queries = [
        case["query"] for case in cases if case["comparisons"] == request.param
    ]

    def compare(query):
        assert_matches_sql(query(spark, folder), folder, EQUIVALENT_SQL[query])

    is_edge_case_export = request.param == "awkward_export"
    conf_overrides = (
        large_input_paths(spark)
        if is_edge_case_export
        else session_settings(spark, PRODUCTION_CONF)
    )
    with conf_overrides, ThreadPoolExecutor(max_workers=6) as pool:
        yield {query: pool.submit(compare, query) for query in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EQUIVALENT_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
