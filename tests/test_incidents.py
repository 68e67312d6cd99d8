import json

import pytest

from fleetgauge.operators.incidents import CorrelationRules
from fleetgauge.operators.triage import REQUEST_PREFIX
from fleetgauge.queries import incidents, incidents_sql
from tests.builders import NOW, make_item, make_problem, sample, trigger
from tests.comparison import assert_same_rows, collect_dicts, run_sql


@pytest.fixture
def correlated(spark, export_of):
    """Return a helper that correlates problems into incidents, sorted by rank. Trigger n monitors host n."""

    def correlate(*problems, **rule_overrides) -> list[dict]:
        export = export_of(
            api_problems=list(problems), api_triggers=[trigger(n) for n in range(50)]
        )
        incidents_df = incidents.correlate_incidents(
            spark, export.folder, CorrelationRules(**rule_overrides)
        )
        return collect_dicts(incidents_df.orderBy("incident_rank"))

    return correlate


def test_same_name_on_many_hosts_forms_one_fleet_incident(correlated):
    [incident] = correlated(
        *(make_problem(9_990 + n, "Probe is silent", n) for n in range(37))
    )
    assert (incident["kind"], incident["host_count"], incident["lead_eventid"]) == (
        "fleet",
        37,
        10_026,
    )
    assert incident["event_ids"] == list(range(10_026, 9_989, -1))


def test_distinct_problems_are_not_merged(correlated):
    names = [
        "Disk is low (over 80%)",
        "Disk is critically low (over 90%)",
        "Probe is silent",
    ]
    actual = correlated(*(make_problem(n, name, n) for n, name in enumerate(names)))
    assert {incident["name"]: incident["kind"] for incident in actual} == dict.fromkeys(
        names, "single"
    )


def test_two_hosts_form_fleet_incident_only_with_lowered_threshold(correlated):
    problems = [make_problem(1, objectid=1), make_problem(2, objectid=2)]
    assert [
        (incident["kind"], incident["hosts"]) for incident in correlated(*problems)
    ] == [("single", ["host-01", "host-02"])]
    assert correlated(*problems, fleet_threshold=2)[0]["kind"] == "fleet"


def test_incidents_rank_fleet_first_then_by_severity_then_age(correlated):
    single_host_problems = [
        make_problem(1, "old", clock=5),
        make_problem(2, "worst", severity="5"),
        make_problem(3, "tied"),
        make_problem(4, "newest"),
    ]
    fleet_problems = [
        make_problem(10 + n, "everywhere", n, severity="2") for n in range(5)
    ]
    ranking = [
        incident["name"]
        for incident in correlated(*single_host_problems, *fleet_problems)
    ]
    assert ranking == ["everywhere", "worst", "old", "newest", "tied"]


def test_name_variants_merge_under_unmasked_name(correlated):
    single_host_problems = [
        make_problem(n, f"Helper sync_{n:06x} stopped") for n in range(5)
    ]
    multi_host_problems = [
        make_problem(10 + n, f"Updater 4.0.{n}.1 stopped", n) for n in range(8)
    ]
    actual = [
        (i["name"], i["kind"], i["instances"], i["host_count"])
        for i in correlated(*single_host_problems, *multi_host_problems)
    ]
    assert actual == [
        ("Updater 4.0.0.1 stopped  (+7 name variants)", "fleet", 8, 8),
        ("Helper sync_000000 stopped  (+4 name variants)", "single", 5, 1),
    ]


def test_incident_takes_max_severity_of_open_problems_meeting_min_severity(correlated):
    problems = [
        make_problem(n, severity=severity) for n, severity in enumerate("2531")
    ] + [make_problem(9, r_clock=NOW)]
    [incident] = correlated(*problems)
    assert (
        incident["severity"],
        incident["severity_label"],
        incident["instances"],
    ) == (5, "Disaster", 3)
    assert correlated(*problems, min_severity=1)[0]["instances"] == 4


def test_problems_without_trigger_share_one_unknown_host(correlated):
    [incident] = correlated(*(make_problem(n, objectid=900 + n) for n in range(4)))
    assert (incident["hosts"], incident["kind"]) == (["unknown"], "single")


def test_single_host_incident_context(spark, export_of):
    export = export_of(
        api_items=[make_item(1), make_item(2, value_type="4")],
        api_history=[
            sample(itemid, NOW - 60 * minutes_ago, minutes_ago)
            for itemid in (1, 2)
            for minutes_ago in range(360)
        ],
        api_triggers=[trigger(1, itemid=1), trigger(2, 9, 1, itemid=2)],
        api_problems=[
            make_problem(1, "Busy"),
            make_problem(2, "Busy"),
            make_problem(3, "Log says no", objectid=2),
            make_problem(4, "Note", severity="0"),
        ],
    )
    numeric_context, text_context = collect_dicts(
        incidents.incident_context(spark, export.folder).orderBy("problem")
    )
    assert numeric_context["other_problems_on_host"] == ["Log says no", "Note"]
    assert [
        numeric_context[f"trend_{name}"]
        for name in ("samples", "latest", "first_in_window", "mean")
    ] == [200, 0, 199, 99.5]
    assert (text_context["other_problems_on_host"], text_context["trend_samples"]) == (
        [],
        None,
    )


def test_dry_run_returns_json_context_for_each_new_incident(spark, any_export):
    new_events_sql = f"SELECT group_key, lead_eventid, new_events FROM ({incidents_sql.POLL_OUTCOMES})"
    contexts_sql = f"FROM ({new_events_sql}) JOIN ({incidents_sql.INCIDENT_CONTEXTS}) USING (group_key)"
    expected = run_sql(any_export.folder, contexts_sql)

    actual = []
    for row in collect_dicts(incidents.poll_dry_run(spark, any_export.folder)):
        assert row["request"].startswith("Incident context:\n\n{")
        context = json.loads(row["request"].removeprefix(REQUEST_PREFIX))
        required_keys = {
            "problem",
            "severity",
            "kind",
            "affected_hosts",
            "host_count",
            "first_seen",
            "tags",
        }
        kind_keys = (
            {"note"}
            if context["kind"] == "fleet"
            else {"other_problems_on_host", "metric_trend"}
        )
        merged_keys = {"merged_note"} if context.get("merged_note") else set()
        assert (
            row["context_keys"]
            == sorted(context)
            == sorted(required_keys | kind_keys | merged_keys)
        )
        trend = context.get("metric_trend") or {}
        assert (row["has_trend"], trend.get("window_hours", 6)) == (bool(trend), 6)
        flattened = (
            row | context | {f"trend_{name}": value for name, value in trend.items()}
        )
        actual.append({name: flattened.get(name) for name in expected.column_names})
    assert actual
    assert_same_rows(actual, expected.to_pylist())
