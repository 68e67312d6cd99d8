"""Boundary-case tests for the alert reports, with hand-computed expected results."""

from fleetgauge.functions.times import DAY, HOUR
from fleetgauge.operators.triage import TRIAGE_FIELDS
from fleetgauge.queries import alerts, incidents, streams
from tests.builders import (
    NOW,
    make_host,
    to_datetime,
    make_problem,
    make_reply,
    trigger,
)
from tests.comparison import collect_sorted_tuples

MIDNIGHT = NOW - 6 * HOUR


def make_snapshot_row(
    poll_clock: int, eventid: int, name: str = "Disk is full", **fields
) -> dict:
    return {**make_problem(eventid, name, **fields), "poll_clock": poll_clock}


def test_problem_triggers_lists_triggers_with_open_warning_or_higher_once(run):
    problems = [
        make_problem(1, severity="2"),
        make_problem(2),
        make_problem(3, objectid=2, severity="1"),
    ]
    problems.append(make_problem(4, objectid=2, r_clock=1))
    firing_df = run(
        incidents.problem_triggers,
        api_problems=problems,
        api_triggers=[trigger(1, 2, 1), trigger(2)],
    )
    assert collect_sorted_tuples(firing_df, "triggerid", "hosts") == [
        (1, ["host-02", "host-01"])
    ]


def test_host_neighbourhood_counts_each_problem_once_per_host(run):
    problems = [
        make_problem(1, "b", severity="9", clock=5),
        make_problem(2, "b", 2, severity=None),
    ]
    problems += [
        make_problem(3, "B", 2, severity="x"),
        make_problem(4, "gone", r_clock=1),
        make_problem(5, "nowhere", 9),
    ]
    result_df = run(
        incidents.host_neighbourhood,
        api_problems=problems,
        api_triggers=[trigger(1, 1, 2, 2), trigger(2)],
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 1, 1, ["b"], None, 5),
        (2, 3, 2, ["B", "b", "b"], 0, 5),
    ]


def test_reply_health(run):
    complete_triage = dict.fromkeys(TRIAGE_FIELDS, "low")
    replies = [
        make_reply(1, "{}", "max_tokens"),
        make_reply(2, "{😀", "max_tokens"),
        make_reply(3, "no"),
    ]
    replies += [
        {**make_reply(n, complete_triage | {"confidence": level}), "model_name": "m"}
        for n, level in ((4, "low"), (5, "Low"))
    ]
    unnamed_model, named_model = collect_sorted_tuples(
        run(incidents.triage_reply_health, model_replies=replies)
    )
    assert (unnamed_model, named_model[:-1]) == (
        ("", 3, 1, 1, 1, 1, 0, 2),
        ("m", 2, 2, 0, 0, 0, 1),
    )


def test_incident_stays_new_until_its_events_are_triaged(run):
    snapshots = [
        make_snapshot_row(1, 1),
        make_snapshot_row(1, 1),
        make_snapshot_row(1, 8, "known"),
        make_snapshot_row(2, 1),
        make_snapshot_row(2, 2),
        make_snapshot_row(3, 1),
    ]
    snapshots.append(make_snapshot_row(4, 9, severity="1"))
    tables = {
        "poll_snapshots": snapshots,
        "seen_events": [{"eventid": 8}],
        "model_replies": [make_reply(2, {})],
    }
    expected = [(1, 2, 2, 1, 1), (2, 2, 1, 1, 0), (3, 1, 1, 0, 0), (4, 0, 0, 0, 0)]
    assert (
        collect_sorted_tuples(run(incidents.poll_cycle_summary, **tables)) == expected
    )


def test_correlation_savings_counts_problems_open_at_6am(run):
    problems = [
        make_problem(n, f"App 1.2.{n} is down", n, clock=NOW - DAY + n - 2)
        for n in (1, 2, 3)
    ]
    problems += [
        make_problem(4, "other", clock=NOW - DAY, r_clock=NOW),
        make_problem(5, "mild", severity="1"),
    ]
    daily_rows = collect_sorted_tuples(
        run(
            alerts.correlation_savings,
            api_problems=problems,
            api_triggers=[trigger(1), trigger(2)],
        )
    )
    assert [row[1:] for row in daily_rows] == [(0, 0, 0, 0, 0)] * 32 + [
        (3, 3, 2, 0, 2),
        (3, 3, 1, 1, 3),
    ]


def test_mask_candidate_requires_three_keys_differing_in_one_token(run):
    names = ["a x b", "a x b", "a Y b", "a  b", "A z b", "a\tq b", "c d", "c e"]
    candidates_df = run(
        alerts.mask_candidates,
        api_problems=[make_problem(n, name) for n, name in enumerate(names)],
    )
    assert collect_sorted_tuples(candidates_df) == [("a <?> b", 2, 3, 4, "a  b")]


def test_timeline_counts_problems_open_on_the_hour(run):
    intervals = [
        (NOW - 2 * HOUR, NOW),
        (NOW - HOUR - 1, NOW - HOUR + 1),
        (NOW - HOUR + 1, NOW),
        (NOW, NOW - HOUR),
    ]
    problems = [
        make_problem(n, clock=start, r_clock=end)
        for n, (start, end) in enumerate(intervals)
    ]
    problems.append(make_problem(9, objectid=9, clock=NOW, severity=None))
    assert collect_sorted_tuples(
        run(
            alerts.open_problem_timeline,
            api_problems=problems,
            api_triggers=[trigger(1)],
        )
    ) == [
        (to_datetime(NOW - 2 * HOUR), "High", 1, 1),
        (to_datetime(NOW - HOUR), "High", 2, 1),
        (to_datetime(NOW), "Not classified", 1, 0),
    ]


def test_problem_time_merges_overlaps_and_splits_at_midnight(run):
    intervals = [(-30, 0), (-20, 10), (10, 15), (50, 50)]
    problems = [
        make_problem(n, clock=MIDNIGHT + start, r_clock=MIDNIGHT + end)
        for n, (start, end) in enumerate(intervals)
    ]
    problems += [
        make_problem(8, clock=NOW - 7),
        make_problem(9, clock=MIDNIGHT, severity="3"),
    ]
    expected = [
        (1, to_datetime(MIDNIGHT - DAY), 30, 2, 2),
        (1, to_datetime(MIDNIGHT), 22, 3, 1),
    ]
    assert (
        collect_sorted_tuples(
            run(
                alerts.host_problem_time,
                api_problems=problems,
                api_triggers=[trigger(1)],
            )
        )
        == expected
    )


def test_precursor_fires_1_to_600_seconds_earlier_on_same_host(run):
    firings = [("A", 1, 0)] * 2 + [
        ("B", 1, 0),
        ("B", 1, 1),
        ("B", 1, 600),
        ("B", 1, 601),
        ("B", 2, 5),
        ("B", 9, 5),
    ]
    problems = [
        make_problem(n, name, triggerid, clock=NOW + offset)
        for n, (name, triggerid, offset) in enumerate(firings)
    ]
    pairs_df = run(
        alerts.alert_precursors,
        api_problems=problems,
        api_triggers=[trigger(1), trigger(2)],
    )
    assert collect_sorted_tuples(pairs_df) == [("A", "B", 2, 1, 0.4)]


def test_lifecycles_merge_adjacent_problems_and_split_on_one_second_gap(run):
    intervals = [
        (1, -10, 0),
        (2, 0, 9),
        (3, 2, 5),
        (1, 4, 6),
        (1, 4, 7),
        (4, 5, 6),
        (5, 3, 3),
    ]
    problems = [
        make_problem(n, objectid=triggerid, clock=DAY + start, r_clock=DAY + end)
        for n, (triggerid, start, end) in enumerate(intervals)
    ]
    problems.append(make_problem(9, clock=DAY + 10, severity="2"))
    lifecycles_df = run(
        alerts.incident_lifecycles,
        api_problems=problems,
        api_triggers=[trigger(n) for n in range(1, 6)],
    )
    assert [row[1:] for row in collect_sorted_tuples(lifecycles_df)] == [
        (DAY - 10, DAY + 9, 6, 4, 4, 0, 3, DAY + 4),
        (DAY + 10, None, 1, 1, 2, 9, 1, None),
    ]


def test_blast_radius_picks_nearest_source_with_lowest_id_and_skips_unknown_hosts(run):
    triggers = [
        trigger(n, *edge)
        for n, edge in enumerate(
            [(5, 2), (1, 2), (5, 3), (3, 4), (4, 99), (6, 99)], start=1
        )
    ]
    problems = [
        make_problem(1, severity="5"),
        make_problem(2, objectid=2, severity="5"),
        make_problem(3, objectid=4),
    ]
    hosts = [make_host(hostid) for hostid in range(1, 7)]
    hops_df = run(
        alerts.blast_radius_hops,
        api_hosts=hosts,
        api_triggers=triggers,
        api_problems=problems,
    )
    assert collect_sorted_tuples(hops_df) == [
        (1, 0, 1),
        (2, 1, 1),
        (3, 1, 5),
        (4, 2, 5),
        (5, 0, 5),
        (6, None, None),
    ]


def test_problem_changes_track_open_severity_change_close_and_reopen(run):
    snapshots = [
        make_snapshot_row(1, 1, "old", severity=None),
        make_snapshot_row(2, 1, "old", severity="0"),
        make_snapshot_row(3, 1, "new"),
    ]
    snapshots += [
        make_snapshot_row(9, 2, "other"),
        make_snapshot_row(9, 2, "other"),
        make_snapshot_row(10, 2, "other"),
        make_snapshot_row(10, 1, "back"),
    ]
    assert collect_sorted_tuples(
        run(streams.stream_problem_changes, poll_snapshots=snapshots)
    ) == [
        (1, 1, "opened", "old", "0", None),
        (3, 1, "regraded", "new", "4", "0"),
        (9, 1, "closed", "new", None, "4"),
        (9, 2, "opened", "other", "4", None),
        (10, 1, "opened", "back", "4", None),
    ]


def test_pushes_join_polls_on_exact_event_id_string(run):
    # Synthetic payloads: a push and its retry, a zero-padded id, and a non-string id.
    bodies = {
        100.9: '{"eventid": "1"}',
        130: '{"eventid": "1"}',
        50: '{"eventid": "02"}',
        60: '{"eventid": 2}',
    }
    pushed_alerts = [
        dict(request_id=n, received_at=to_datetime(clock), body=bodies[clock])
        for n, clock in enumerate(bodies)
    ]
    snapshots = [
        make_snapshot_row(120, 1),
        make_snapshot_row(240, 1),
        make_snapshot_row(240, 2),
    ]
    assert collect_sorted_tuples(
        run(
            streams.stream_push_poll_latency,
            pushed_alerts=pushed_alerts,
            poll_snapshots=snapshots,
        )
    ) == [
        ("02", "push", 1, to_datetime(50), None, None),
        ("1", "both", 2, to_datetime(100.9), 120, 20),
        ("2", "poll", 0, None, 240, None),
    ]
