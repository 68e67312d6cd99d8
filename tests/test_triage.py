"""Tests for incident triage. All model replies are synthetic, and several are intentionally malformed."""

import json

import pytest

from fleetgauge.operators.triage import (
    TRIAGE_FIELDS,
    HostedModel,
    ModelSettings,
    parse_replies,
)
from fleetgauge.queries import incidents, incidents_sql
from tests.builders import make_problem, make_reply, write_export
from tests.comparison import collect_dicts, run_sql, collect_sorted_tuples

FULL_TRIAGE = dict(
    zip(TRIAGE_FIELDS, ['Disk {C:} is "full"', "Logs", "One host", "Look", "high"])
)
FULL_TRIAGE_JSON = json.dumps(FULL_TRIAGE)
DEFAULTS = ("-", "-", "-", "low")
FALLBACK = ("unknown", "Read the raw reply in the log.", "low")

# Case name -> (reply text, stop reason, expected outcome and fields). The case name is also the incident name.
CASES = {
    "bare": (FULL_TRIAGE_JSON, "end_turn", ("parsed", *FULL_TRIAGE.values())),
    "fenced": (
        f"```json\n{FULL_TRIAGE_JSON}\n```",
        "end_turn",
        ("parsed", *FULL_TRIAGE.values()),
    ),
    "after prose": (
        f"My view follows.\n{FULL_TRIAGE_JSON}",
        "end_turn",
        ("parsed", *FULL_TRIAGE.values()),
    ),
    "amid prose": (
        f"Well {{hm}}: {FULL_TRIAGE_JSON} Anything el",
        "max_tokens",
        ("parsed", *FULL_TRIAGE.values()),
    ),
    "in an array": (
        f"[{FULL_TRIAGE_JSON}]",
        "end_turn",
        ("parsed", *FULL_TRIAGE.values()),
    ),
    "empty": ("{}", "end_turn", ("parsed", "empty", *DEFAULTS)),
    "nulls": (
        '{"headline": "", "confidence": null, "blast_radius": 3}',
        None,
        ("parsed", "", *DEFAULTS),
    ),
    "prose": (
        "Hard to say.",
        None,
        ("invalid", "prose", "Reply was not valid JSON.", *FALLBACK),
    ),
    "numbers": (
        "[1, 2, 3]",
        "end_turn",
        ("invalid", "numbers", "Reply was not valid JSON.", *FALLBACK),
    ),
    "cut off": (
        FULL_TRIAGE_JSON[:20] + "😀" * 3_000,
        "max_tokens",
        ("truncated", "cut off", "Reply was truncated.", *FALLBACK),
    ),
    "no reply": (None, None, ("error", *[None] * 5)),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    export = write_export(
        spark,
        tmp_path_factory.mktemp("replies"),
        api_problems=[
            make_problem(eventid, name) for eventid, name in enumerate(CASES, start=1)
        ],
        model_replies=[
            make_reply(eventid, text, stop_reason)
            for eventid, (text, stop_reason, _) in enumerate(CASES.values(), start=1)
            if text
        ],
    )
    return {
        row["group_key"]: row
        for row in collect_dicts(incidents.triage_results(spark, export.folder))
    }


@pytest.mark.parametrize("name", CASES)
def test_each_reply_produces_expected_triage_result(results, name):
    text, _, expected = CASES[name]
    assert (
        tuple(results[name][column] for column in ("outcome", *TRIAGE_FIELDS))
        == expected
    )
    assert results[name]["raw_text"] == (
        text[:2_000] if expected[0] in ("invalid", "truncated") else None
    )


def test_hosted_model_receives_settings_and_isolates_failures_per_incident(
    spark, export_of
):
    def create_client(settings):
        def send_request(request):
            if "unlucky" in request:
                raise TimeoutError("too slow")
            return (
                f"{settings.endpoint} {settings.instructions} {settings.max_tokens} \ud83d",
                "max_tokens",
            )

        return send_request

    export = export_of(
        api_problems=[make_problem(1, "unlucky"), make_problem(2, "lucky")]
    )
    model = HostedModel(
        create_client,
        ModelSettings(endpoint="gateway", instructions="Be brief."),
        concurrency=1,
    )
    replies_df = incidents.triage_inference(spark, export.folder, model)
    assert collect_sorted_tuples(
        replies_df, "group_key", "reply_text", "stop_reason", "error"
    ) == [
        ("lucky", "gateway Be brief. 1500 ?", "max_tokens", None),
        ("unlucky", None, None, "TimeoutError: too slow"),
    ]


def test_each_incident_gets_parseable_reply_with_matching_headline(spark, any_export):
    replies_df = parse_replies(incidents.triage_inference(spark, any_export.folder))
    expected = run_sql(any_export.folder, incidents_sql.RANKED_INCIDENTS).to_pylist()
    assert collect_sorted_tuples(replies_df, "group_key", "headline") == sorted(
        (row["group_key"], row["name"]) for row in expected
    )
