import pytest

from fleetgauge.operators.utilisation import find_busy_intervals
from fleetgauge.queries import alerts, samples
from tests.builders import NOW, make_item, make_problem, sample, trigger
from tests.comparison import collect_sorted_tuples


@pytest.mark.parametrize("limit", [0, 7, 500])
def test_export_limit_counts_distinct_samples_across_all_items(spark, export_of, limit):
    rows = [
        sample(itemid, NOW - 600 * steps_ago, "n/a")
        for steps_ago in reversed(range(100))
        for itemid in (1, 2)
    ]
    export = export_of(
        api_items=[make_item(1), make_item(2)], api_history=rows + rows[:1] * 50
    )
    exported_df = samples.history_range_export(spark, export.folder, limit=limit)
    assert collect_sorted_tuples(exported_df, "clock", "itemid") == [
        (row["clock"], row["itemid"]) for row in rows[:limit]
    ]


def test_busy_interval_tolerates_five_minute_gap_but_ends_on_sample_below_threshold(
    export_of,
):
    def make_busy_samples(itemid: int, step: int = 300) -> list[dict]:
        return [sample(itemid, 150 + step * n, 85) for n in range(7)]

    interrupted_samples = [*make_busy_samples(3), sample(3, 1_050, 84.9, ns=1)]
    memory_samples = [
        sample(9, clock, value)
        for clock, value in [(149, 99), (1_950, 60), (1_951, 99)]
    ]
    export = export_of(
        api_items=[
            make_item(1),
            make_item(2),
            make_item(3),
            make_item(9, "vm.memory.util"),
        ],
        api_history=make_busy_samples(1)
        + make_busy_samples(2, step=301)
        + interrupted_samples
        + memory_samples,
    )
    intervals_df = find_busy_intervals(export.table("api_history"), export.items())
    assert collect_sorted_tuples(
        intervals_df, "itemid", "start_clock", "end_clock", "samples", "memory_peak"
    ) == [(1, 150, 1_950, 7, 60)]


def test_alert_lookback_window_is_exactly_six_hours_and_excludes_later_samples(
    spark, export_of
):
    fired_at = NOW + 17
    boundary_offsets = [
        (-21_601, 9),
        (-21_600, 0),
        (-21_600, 1),
        (0, 0),
        (0, 9),
        (1, 0),
    ]
    export = export_of(
        api_items=[make_item(1)],
        api_triggers=[trigger(1, itemid=1)],
        api_problems=[make_problem(1, clock=fired_at)],
        api_history=[
            sample(1, fired_at + offset, value, ns)
            for value, (offset, ns) in enumerate(boundary_offsets)
        ],
    )
    assert collect_sorted_tuples(
        alerts.metric_at_alert(spark, export.folder),
        "samples",
        "first_value",
        "latest_value",
    ) == [(4, 1, 4)]
