"""Webhook enrichment: triage the incident associated with each alert that the monitoring server pushes."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.alerts import format_tags
from fleetgauge.operators.alert_patterns import validate_pushes
from fleetgauge.operators.evidence import with_context
from fleetgauge.operators.incidents import (
    CorrelationRules,
    collect_hosts,
    as_snapshot,
    correlate,
    filter_and_key_problems,
    priority_sort_key,
    with_first_host,
)
from fleetgauge.operators.skew import salted_join
from fleetgauge.operators.triage import ERROR, Model, triage_incidents, with_request
from fleetgauge.sinks.enrichment_log import append_requests_to_log
from fleetgauge.sources.server import MonitoringServer
from fleetgauge.storage import Store, materialize
from fleetgauge.streaming.runner import Step

PUSH_RESULTS = "push_results"
PUSH_TRIAGE = "push_triage"

# The server has already decided which alerts to push, so no minimum severity applies.
PUSH_RULES = CorrelationRules(min_severity=0)


def enrich_pushes(
    server: MonitoringServer,
    model: Model,
    rules: CorrelationRules = PUSH_RULES,
    clock: Callable[[], float] = time.time,
) -> Step:
    """Return a step that enriches each webhook request using the problems that are open when its batch runs.

    Each incident is triaged once per batch, regardless of how many requests reference it, and written to
    ``push_triage``. Every triaged request is logged with its full context. Nothing is delivered or marked as seen.
    """

    def step(batch_df: DataFrame, store: Store) -> None:
        now = int(clock())
        snapshot = as_snapshot(server.open_problems(), now)
        triggers = server.triggers(snapshot)
        problems = filter_and_key_problems(snapshot, rules)
        event_keys = problems.select(F.col("eventid").cast("string"), "group_key")
        requests = materialize(
            salted_join(
                validate_pushes(batch_df),
                event_keys,
                ["eventid"],
                "left",
                spread_by=["request_id"],
            )
        )

        requested_keys = requests.select("group_key").distinct()
        members = with_first_host(
            salted_join(
                problems,
                requested_keys,
                ["group_key"],
                "left_semi",
                spread_by=["eventid"],
            ),
            triggers,
        )
        incidents = materialize(
            correlate(
                members.withColumn("tags", format_tags(F.col("tags"))),
                rules,
                hosts=collect_hosts(),
            )
        )
        contexts = with_context(
            incidents.withColumn("urgency", priority_sort_key()),
            snapshot,
            triggers,
            server,
            [now],
        )
        triaged = store.append(
            PUSH_TRIAGE,
            triage_incidents(with_request(contexts), model).drop(
                "request", "hosts", "lead"
            ),
        )

        summary_cols = [
            "group_key",
            "kind",
            "severity",
            "host_count",
            "lead_eventid",
            "outcome",
            "headline",
            "confidence",
        ]
        enriched = salted_join(
            requests,
            triaged.select(*summary_cols),
            ["group_key"],
            "left",
            spread_by=["request_id"],
        )
        status = (
            F.when(F.isnull("eventid"), "invalid")
            .when(F.isnull("group_key"), "not_found")
            .otherwise("found")
        )
        store.append(
            PUSH_RESULTS,
            enriched.select(
                "request_id", status.alias("status"), "eventid", *summary_cols
            ),
        )

        append_requests_to_log(
            store, triaged.filter(F.col("outcome") != ERROR), requests, source="webhook"
        )
        for table in (PUSH_TRIAGE, PUSH_RESULTS):
            store.merge_small_folders(table)

    return step
