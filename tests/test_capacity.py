"""Threshold tests for the capacity marts, with hand-computed expected results."""

import pytest

from fleetgauge.functions.times import DAY, HOUR, parse_time
from fleetgauge.queries import marts
from tests.builders import NOW, make_item, make_bronze_trend, volume, write_export
from tests.comparison import collect_dicts, collect_sorted_tuples

TODAY = parse_time("2025-03-31")


def make_rising_levels(final_level: float) -> list[float]:
    return [
        final_level - 4,
        final_level - 3,
        final_level - 2,
        final_level - 1,
        final_level,
    ]


# End-of-day usage through today (None for a day without data), and the expected usage, growth, days to full and status.
VOLUME_CASES = {
    "fills in four days": ([68, 72, 76, 80, 84], (84, 4, 4, "critical")),
    "too new to project": ([72, 76, 80, 84], (84, 4, None, "ok")),
    "seven days": (make_rising_levels(93), (93, 1, 7, "critical")),
    "thirty days": (make_rising_levels(70), (70, 1, 30, "warning")),
    "ninety days": (make_rising_levels(10), (10, 1, 90, "trending")),
    "ninety-one days": (make_rising_levels(9), (9, 1, 91, "ok")),
    "flat at 95": ([95] * 5, (95, 0, None, "critical")),
    "only shown as 95": ([94.996] * 5, (95, 0, None, "warning")),
    "flat at 85": ([85] * 5, (85, 0, None, "warning")),
    "just under 85": ([84.99] * 5, (84.99, 0, None, "ok")),
    "gaps count as time": ([10, None, None, None, 18], (18, 2, None, "ok")),
    "silent one day": ([99, None], (99, None, None, "critical")),
    "silent two days": ([99, None, None], (99, None, None, "stale")),
    "silent fourteen days": ([50] + [None] * 14, (50, None, None, "stale")),
    "silent fifteen days": ([50] + [None] * 15, None),
}


@pytest.fixture(scope="module")
def headroom(spark, tmp_path_factory):
    items = [volume(itemid, name) for itemid, name in enumerate(VOLUME_CASES)]
    trends = [
        make_bronze_trend(itemid, TODAY - days_ago * DAY, level)
        for itemid, (levels, _) in enumerate(VOLUME_CASES.values())
        for days_ago, level in enumerate(reversed(levels))
        if level is not None
    ]
    future_trends = [make_bronze_trend(0, TODAY + DAY, 1.0)]
    export = write_export(
        spark,
        tmp_path_factory.mktemp("volumes"),
        api_items=items,
        bronze_trends=trends + future_trends,
    )
    headroom_df = marts.gold_host_headroom(spark, export.folder)
    rows = collect_sorted_tuples(
        headroom_df,
        "filesystem",
        "pct_used_current",
        "pct_per_day",
        "days_to_full",
        "status",
    )
    return {row[0]: row[1:] for row in rows}


@pytest.mark.parametrize("name", VOLUME_CASES)
def test_headroom(headroom, name):
    assert headroom.get(name) == VOLUME_CASES[name][1]


def test_metric_hours_keeps_entire_latest_row_and_drops_orphans(spark, export_of):
    duplicates = [
        make_bronze_trend(1, TODAY, 90.0, NOW - DAY),
        make_bronze_trend(1, TODAY, None),
        make_bronze_trend(1, TODAY, 70.0, num=1),
    ]
    orphans = [make_bronze_trend(2, TODAY, 1.0), make_bronze_trend(3, TODAY, 1.0)]
    export = export_of(
        api_items=[make_item(1), make_item(2, status="1")],
        bronze_trends=duplicates + orphans,
    )
    hourly_df = marts.silver_metric_hours(spark, export.folder)
    assert collect_sorted_tuples(hourly_df, "itemid", "sample_count", "value_avg") == [
        (1, 60, None)
    ]


def test_daily_mean_is_not_weighted_by_sample_count(spark, export_of):
    trends = [
        make_bronze_trend(1, TODAY, 10.0, num=1),
        make_bronze_trend(1, TODAY + HOUR, 20.0, num=59),
    ]
    [daily_row] = collect_dicts(
        marts.gold_filesystem_daily(
            spark, export_of(api_items=[volume(1)], bronze_trends=trends).folder
        )
    )
    assert (
        daily_row["pct_used_avg"],
        daily_row["pct_used_last"],
        daily_row["hours_observed"],
    ) == (15, 20, 2)


def test_fleet_daily_counts_each_host_once_by_worst_volume(spark, export_of):
    trends = [make_bronze_trend(1, TODAY, 96.0), make_bronze_trend(2, TODAY, 86.0)]
    export = export_of(
        api_items=[volume(1, "C:"), volume(2, "D:")], bronze_trends=trends
    )
    fleet_df = marts.gold_fleet_daily(spark, export.folder)
    assert collect_sorted_tuples(
        fleet_df, "hosts_reporting", "hosts_critical", "hosts_warning"
    ) == [(1, 1, 0)]


def test_silver_items_parses_item_keys(spark, export_of):
    expected = {
        "system.cpu.util": (None, None, None, False),
        "vfs.fs.dependent.size[/]": ("/", "/", "", False),
        "vfs.fs.dependent.size[/,pused": (None, None, None, False),
        'vfs.fs.dependent.size["/a,b",pused]': ('"/a,b",pused', '"/a', 'b"', False),
        "vfs.fs.size[/x[0],pused]": ("/x[0],pused", None, None, False),
        "SelfMon[queue]": ("queue", None, None, True),
    }
    export = export_of(
        api_items=[make_item(itemid, key) for itemid, key in enumerate(expected)]
    )
    items_df = marts.silver_items(spark, export.folder)
    parsed = collect_sorted_tuples(
        items_df, "key_", "parameters", "filesystem", "measurement_mode", "is_internal"
    )
    assert {row[0]: row[1:] for row in parsed} == expected
