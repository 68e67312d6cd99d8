"""Boundary tests for the load, item and capacity reports, with hand-computed expected results."""

import pytest

from fleetgauge.functions.times import DAY, HOUR, parse_time
from fleetgauge.queries import capacity, inventory, marts, samples, streams
from tests.builders import (
    make_host,
    make_item,
    to_datetime,
    make_problem,
    sample,
    make_bronze_trend,
    trigger,
    volume,
)
from tests.comparison import collect_sorted_tuples


def march_timestamp(day: int) -> int:
    return parse_time("2025-03-01") + (day - 1) * DAY


def make_daily_trends(
    itemid: int, values_by_day: dict[int, float | None]
) -> list[dict]:
    return [
        make_bronze_trend(itemid, march_timestamp(day), value)
        for day, value in values_by_day.items()
    ]


def test_item_search_is_case_insensitive_for_ascii_only(run):
    items = [
        make_item(1, "x[PUsed]", hosts=[]),
        make_item(2, "puſed"),
        make_item(3, None),
        make_item(4, "pused", status="1"),
    ]
    items += [
        make_item(5, "pused", value_type="1"),
        make_item(6, "selfmon[pused]", value_type="3"),
    ]
    matches_df = run(inventory.item_search, api_items=items)
    assert collect_sorted_tuples(matches_df, "itemid", "hostid", "value_type") == [
        (1, None, 0),
        (6, 1, 3),
    ]


def test_host_item_sample_returns_first_ten_items_in_code_point_order(run):
    names = {1: "b", 2: "Z", 3: "", 4: None, **dict.fromkeys(range(5, 12), "c")}
    items = [make_item(itemid, name=name) for itemid, name in names.items()]
    items += [
        make_item(20, name="A", status="1"),
        make_item(21, name="z", hosts=[make_host(1), make_host(2), make_host(2)]),
    ]
    actual = collect_sorted_tuples(
        run(inventory.host_item_sample, api_items=items), "hostid", "item_no", "itemid"
    )
    assert actual == [
        (1, *ranked_item)
        for ranked_item in enumerate([3, 4, 2, 1, 5, 6, 7, 8, 9, 10], start=1)
    ] + [(2, 1, 21)]


def test_worst_volume_breaks_ties_by_name(run):
    items = [volume(1, "/b"), volume(2, "/a"), volume(3, "/")]
    trends = (
        make_daily_trends(1, {1: 70.0, 2: None})
        + make_daily_trends(2, {1: 70.0})
        + make_daily_trends(3, {1: 69.9})
    )
    assert collect_sorted_tuples(
        run(capacity.worst_volume_daily, api_items=items, bronze_trends=trends)
    ) == [
        (to_datetime(march_timestamp(1)), "host-01", 3, 70, 1, "/a"),
        (to_datetime(march_timestamp(2)), "host-01", 1, None, None, None),
    ]


def test_headroom_history_forecasts_from_fifth_day_and_extends_to_window_end(run):
    trends = make_daily_trends(1, {day: 65.0 + day for day in range(1, 6)})
    history_df = run(
        capacity.headroom_history, api_items=[volume(1)], bronze_trends=trends
    )
    daily_rows = collect_sorted_tuples(
        history_df.selectExpr("day(as_of)", "days_to_full", "status", "changed")
    )
    assert daily_rows[3:5] == [(4, None, "ok", False), (5, 30, "warning", True)]
    assert daily_rows[5:7] == [(6, 30, "warning", False), (7, 30, "stale", True)]
    assert (daily_rows[0], daily_rows[-1]) == (
        (1, None, "ok", False),
        (19, None, "stale", False),
    )


def test_backtest_requires_five_data_points_and_caps_predictions_at_100(run):
    trends = make_daily_trends(
        1, {1: 80.0, 2: 82.0, 3: 84.0, 4: 86.0, 5: 88.0, 12: 97.0, 20: 50.0}
    )
    backtest_df = run(
        capacity.forecast_backtest, api_items=[volume(1)], bronze_trends=trends
    )
    assert collect_sorted_tuples(backtest_df) == [
        (to_datetime(march_timestamp(5)), 7, 1, 3, 3, 9)
    ]


def test_alert_coverage_is_evaluated_as_of_last_load(run):
    as_of = march_timestamp(31) + 6 * HOUR
    used_pct_by_host = {1: 85.0, 2: 95.0, 3: 84.9, 4: 10.0}
    problem_intervals = {
        1: (as_of, as_of + 1),
        2: (as_of - 5, as_of),
        3: (as_of - 5, 0),
        4: (as_of + 1, 0),
    }
    coverage_df = run(
        capacity.capacity_alert_coverage,
        api_items=[volume(n, hostid=n) for n in used_pct_by_host],
        bronze_trends=[
            make_bronze_trend(n, march_timestamp(31), used_pct)
            for n, used_pct in used_pct_by_host.items()
        ],
        api_triggers=[trigger(n, itemid=n) for n in used_pct_by_host],
        api_problems=[
            make_problem(n, objectid=n, clock=start, r_clock=end)
            for n, (start, end) in problem_intervals.items()
        ],
    )
    assert collect_sorted_tuples(
        coverage_df, "hostid", "status", "first_alert_clock", "verdict"
    ) == [
        (1, "warning", as_of, "alerted"),
        (2, "critical", None, "unalerted"),
        (3, "ok", as_of - 5, "alert_only"),
        (4, "ok", None, "quiet"),
    ]


def test_storage_demand_prefers_total_size_and_skips_nearly_full_days(run):
    size_key_params = {3: "/a,total", 4: "/a,free", 5: "/b,free"}
    items = [
        volume(1, "/a"),
        volume(2, "/b"),
        *(
            make_item(n, f"vfs.fs.dependent.size[{params}]")
            for n, params in size_key_params.items()
        ),
    ]
    trends = make_daily_trends(
        1, {day: 49.0 + day for day in range(27, 32)}
    ) + make_daily_trends(2, {30: 75.0, 31: 99.9})
    trends += (
        make_daily_trends(3, {1: 1_000.0, 2: 0.0, 32: 5.0})
        + make_daily_trends(4, {31: 1.0})
        + make_daily_trends(5, {30: 212.5, 31: 1.0})
    )
    plan_df = run(
        capacity.storage_demand_plan, api_items=items, bronze_trends=trends
    ).drop("host", "hostid", "status")
    expected = [
        ("/a", 170, "total", 1_000, 800, 2_000),
        ("/b", 99.9, "free", 850, 849.15, 999),
    ]
    assert collect_sorted_tuples(plan_df) == [pytest.approx(row) for row in expected]


def test_host_overview_averages_fifteen_days_and_ignores_stale_volumes(run):
    trends = make_daily_trends(
        1, {16: 90.0, 17: 10.0, 31: 20.0, 32: 90.0}
    ) + make_daily_trends(2, {day: 68.0 + day for day in range(25, 30)})
    trends += make_daily_trends(3, {day: 9.0 + day for day in range(27, 32)})
    items = [make_item(1), volume(2, "/old"), volume(3, "/new"), make_item(4, hosts=[])]
    assert collect_sorted_tuples(
        run(marts.publish_host_overview, api_items=items, bronze_trends=trends)
    ) == [
        (0, "", 1, None, None, None, 0, 0, None, None, None),
        (
            1,
            "host-01",
            3,
            to_datetime(march_timestamp(32)),
            15,
            None,
            2,
            1,
            "trending",
            "/new",
            60,
        ),
    ]


def test_reporting_gaps_end_on_last_day_of_month(run):
    trends = (
        make_daily_trends(1, {26: None, 28: 1.0, 29: 1.0, 33: 1.0})
        + make_daily_trends(2, {30: 1.0, 31: 1.0})
        + make_daily_trends(3, {1: 1.0})
    )
    items = [make_item(1), make_item(2, hostid=2), make_item(3, hosts=[])]
    assert collect_sorted_tuples(
        run(capacity.reporting_gaps, api_items=items, bronze_trends=trends)
    ) == [
        (
            1,
            to_datetime(march_timestamp(27)),
            to_datetime(march_timestamp(27)),
            1,
            False,
        ),
        (
            1,
            to_datetime(march_timestamp(30)),
            to_datetime(march_timestamp(31)),
            2,
            True,
        ),
    ]


def test_coverage_drop_is_flagged_below_80_percent_of_seven_day_max(run):
    host_counts_by_day = {1: 5, 2: 4, 3: 3, 8: 3, 9: 4}
    trends = [
        make_bronze_trend(n, march_timestamp(day), 1.0)
        for day, host_count in host_counts_by_day.items()
        for n in range(host_count)
    ]
    coverage_df = run(
        capacity.fleet_coverage_drops,
        api_items=[volume(n, hostid=n) for n in range(5)],
        bronze_trends=trends,
    )
    assert [row[1:] for row in collect_sorted_tuples(coverage_df)] == [
        (5, 0, 5, None, False),
        (4, 1, 0, 5, False),
        (3, 1, 0, 5, True),
        (0, 3, 0, 5, True),
        *[(0, 0, 0, 5, True)] * 3,
        (3, 0, 3, 5, True),
        (4, 0, 1, 4, False),
    ]


def test_seasonal_anomaly_requires_abs_z_score_of_three_and_seven_baseline_points(run):
    trends = make_daily_trends(
        1, {**dict.fromkeys(range(17, 24), 10.0), 24: 13.0, 25: 12.9, 26: 7.0}
    )
    trends += make_daily_trends(2, {**dict.fromkeys(range(18, 24), 10.0), 24: 99.0}) + [
        make_bronze_trend(1, march_timestamp(24) + HOUR, 99.0)
    ]
    anomalies_df = run(
        capacity.seasonal_anomalies,
        api_items=[make_item(1), make_item(2)],
        bronze_trends=trends,
    )
    expected = [(1, 24, 7, 1, 3), (1, 26, 7, 1, -3)]
    assert (
        collect_sorted_tuples(
            anomalies_df.selectExpr(
                "itemid", "day(hour_ts)", "baseline_hours", "spread", "z_score"
            )
        )
        == expected
    )


@pytest.mark.parametrize("query", [samples.hourly_rollup, streams.stream_hourly_rollup])
def test_hourly_rollup_includes_last_second_and_deduplicates_samples(run, query):
    history = [
        sample(1, HOUR - 1, "1e1", ns=1),
        sample(1, 0, 1),
        sample(1, HOUR - 1, 4, ns=2),
        sample(1, 9, "4d"),
    ]
    history += [sample(1, HOUR, 7), sample(2, 0, 1), sample(3, 0, 1), sample(1, 0, 1)]
    rollups_df = run(
        query,
        api_history=history,
        api_items=[make_item(1, status="1"), make_item(2, value_type="4")],
    )
    expected = [(1, 0, 3, 1, 5, 10, 4), (1, HOUR, 1, 7, 7, 7, 7)]
    assert collect_sorted_tuples(rollups_df) == [
        row[: len(rollups_df.columns)] for row in expected
    ]
