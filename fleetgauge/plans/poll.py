"""The alert cycle: correlate, skip known incidents, gather evidence, triage, deliver, log and update the seen set."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from fleetgauge.operators.evidence import with_context
from fleetgauge.operators.incidents import (
    DEFAULT_RULES,
    INCIDENT_KEY,
    CorrelationRules,
    collect_hosts,
    as_snapshot,
    correlate,
    build_incident_members,
    priority_sort_key,
)
from fleetgauge.operators.messages import MAX_CARD_HOSTS, format_text_report
from fleetgauge.operators.novelty import (
    PRESENCE_KEY,
    get_pending_model_calls,
    flag_unseen_events,
    filter_unseen_observations,
    with_presence_intervals,
)
from fleetgauge.operators.skew import salted_join
from fleetgauge.operators.triage import (
    TRIAGE_FIELDS,
    Model,
    triage_incidents,
    with_request,
)
from fleetgauge.plans.seen import (
    append_seen_events,
    evict_absent_events,
    read_seen_events,
    record_seen_changes,
)
from fleetgauge.sinks import delivery
from fleetgauge.sinks.delivery import Sinks, send_to_sinks, with_delivery_status
from fleetgauge.sinks.enrichment_log import append_to_log
from fleetgauge.sources.server import MonitoringServer
from fleetgauge.storage import (
    Store,
    discarding_scratch,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)

EMITTED_INCIDENTS_TABLE = "emitted_incidents"
RECEIPTS_TABLE = "delivery_receipts"
REPORTS_TABLE = "incident_reports"
UNSENT_TRIAGE_TABLE = "unsent_triage"
UNSENT_EVENTS_TABLE = "unsent_events"

EMITTED_INCIDENTS_SCHEMA = f"""
    poll_clock bigint, group_key string, name string, kind string, severity int, host_count bigint, instances bigint,
    lead_eventid bigint, first_seen_epoch bigint, first_seen string, new_events bigint, other_problems bigint,
    trend_latest double, outcome string, {", ".join(f"{name} string" for name in TRIAGE_FIELDS)}, error string,
    sender int, turn bigint, delivered_to array<string>, failed_sinks array<string>, events_annotated bigint
"""


@dataclass(frozen=True)
class PollAssessment:
    """Incidents from one or more polls, compared with the seen set as it was before the first poll."""

    polls: Sequence[int]
    snapshots: DataFrame
    triggers: DataFrame
    members: DataFrame
    # Incidents with at least one unseen event; ``idle`` is true when there are none.
    candidates: DataFrame
    idle: bool


@dataclass(frozen=True)
class Poller:
    """Runs alert cycles against a server, persisting all state and output in a ``Store``.

    With ``forget_resolved``, an event is evicted from the seen set at the first poll it is absent from, so the set is
    bounded by the number of open events. Insertions and evictions are then recorded in a separate table.
    """

    server: MonitoringServer
    model: Model | None = None
    sinks: Sinks = Sinks()
    rules: CorrelationRules = DEFAULT_RULES
    forget_resolved: bool = False

    def poll(self, store: Store, now: int, *, dry_run: bool = False) -> DataFrame:
        """Run one cycle over the currently open problems and return the new incidents.

        Triage stored by an interrupted cycle is delivered first, without calling the model again, and is also returned.
        A dry run needs no model. It only builds the ``request`` that would be sent, and changes nothing.
        """
        if dry_run:
            assessment = self.assess(
                store, as_snapshot(self.server.open_problems(), now), [now]
            )
            return self._requests(assessment.candidates, assessment)
        with discarding_scratch(store.spark):
            recovered_incidents = self._deliver(store)
            assessment = self.assess(
                store, as_snapshot(self.server.open_problems(), now), [now]
            )
            self.consult(store, assessment)
            return recovered_incidents.union(self.conclude(store, assessment))

    def assess(
        self,
        store: Store,
        snapshots: DataFrame,
        polls: Sequence[int],
        processed_events: DataFrame | None = None,
    ) -> PollAssessment:
        """Correlate the snapshots into incidents and identify those with unseen events.

        ``polls`` must be ascending and ``snapshots`` deduplicated. Incidents whose rows are all in
        ``processed_events`` are excluded.
        """
        if self.forget_resolved:
            snapshots = materialize(with_presence_intervals(snapshots, polls))
        else:
            snapshots = snapshots.selectExpr(
                "*", f"{polls[0]}L AS open_since", "bigint(NULL) AS closed_at"
            )
        triggers = self.server.triggers(snapshots)
        members = build_incident_members(snapshots, triggers, self.rules)
        members = materialize(
            flag_unseen_events(members, read_seen_events(store), polls[0])
        )
        if processed_events is not None:
            unprocessed_keys = (
                members.join(processed_events, ["poll_clock", "eventid"], "left_anti")
                .select(*INCIDENT_KEY)
                .distinct()
            )
            members = materialize(
                salted_join(
                    members,
                    unprocessed_keys,
                    INCIDENT_KEY,
                    "left_semi",
                    spread_by=["eventid"],
                )
            )

        is_new = F.col("new_events") > 0
        incidents, counts = materialize_with_metrics(
            correlate(
                members,
                self.rules,
                hosts=collect_hosts(),
                new_events=F.count_if("unseen"),
            ),
            problems=F.coalesce(F.sum("instances"), F.lit(0)),
            incidents=F.count("*"),
            new_incidents=F.count_if(is_new),
        )
        log.info(
            "%(problems)d problems form %(incidents)d incidents, %(new_incidents)d with unseen events",
            counts,
        )
        return PollAssessment(
            polls,
            snapshots,
            triggers,
            members,
            incidents.filter(is_new),
            not counts["new_incidents"],
        )

    def consult(self, store: Store, assessment: PollAssessment) -> None:
        """Make the model calls that sequential polls would have made, and commit the triage results.

        Whether an incident is new depends on the calls made at earlier polls, but the polls need not be processed
        sequentially: an incident containing an event's first observation is always new, so all such incidents are
        triaged in one batch. Only failed calls leave events unseen. Their incidents are retried for each later
        poll until a call succeeds, in additional and much smaller batches.
        """
        if self.model is None:
            raise ValueError("a poller without a model can only make dry runs")
        if assessment.idle:
            return
        # Committed with the first triage batch. After a restart, there may be more events than were stored before.
        store.replace(
            UNSENT_EVENTS_TABLE,
            assessment.members.select(
                *INCIDENT_KEY, *PRESENCE_KEY, "closed_at", "unseen"
            ),
        )
        if len(assessment.polls) == 1 and UNSENT_TRIAGE_TABLE not in store.tables():
            self._ask(
                store,
                assessment.candidates.withColumn("series", F.xxhash64(*INCIDENT_KEY)),
                assessment,
            )
            return
        unseen_observations = assessment.members.filter("unseen").select(
            *INCIDENT_KEY, *PRESENCE_KEY
        )
        while True:
            pending = get_pending_model_calls(
                unseen_observations,
                _read_unsent_triage(store),
                with_retries=UNSENT_TRIAGE_TABLE in store.tables(),
            )
            pending, pending_count = materialize_with_count(
                assessment.candidates.join(pending, INCIDENT_KEY)
            )
            if not pending_count or not self._ask(store, pending, assessment):
                return

    def conclude(self, store: Store, assessment: PollAssessment) -> DataFrame:
        """Deliver the stored triage, atomically commit receipts, reports, log and seen set, and return the incidents.

        An incident whose model call failed is returned, but stays unseen so that the next cycle retries it. Idle
        polls leave the store unchanged.
        """
        with store.transaction():
            if self.forget_resolved:
                evict_absent_events(store, assessment.snapshots, assessment.polls[0])
            return self._deliver(store)

    def _requests(self, incidents: DataFrame, assessment: PollAssessment) -> DataFrame:
        contexts = with_context(
            incidents,
            assessment.snapshots,
            assessment.triggers,
            self.server,
            assessment.polls,
        )
        return with_request(contexts)

    def _ask(
        self, store: Store, incidents: DataFrame, assessment: PollAssessment
    ) -> int:
        """Triage ``incidents`` with the model, store the results and return the number of failed calls."""
        responses = triage_incidents(
            self._requests(
                incidents.withColumn("urgency", priority_sort_key()), assessment
            ),
            self.model,
        )
        if UNSENT_TRIAGE_TABLE in store.tables():
            first_success_clock = F.min(
                F.when(F.isnull("error"), F.col("poll_clock"))
            ).over(Window.partitionBy("series"))
            responses = responses.withColumn(
                "surplus", F.col("poll_clock") > first_success_clock
            ).filter("surplus IS NOT TRUE")
        # Truncate the host list: the context already holds all hosts, and a message shows only the first few.
        trimmed = responses.drop("request", "surplus", "lead").withColumn(
            "hosts", F.slice("hosts", 1, MAX_CARD_HOSTS)
        )
        observation = Observation()
        with store.transaction():
            store.append(
                UNSENT_TRIAGE_TABLE,
                trimmed.observe(observation, F.count("error").alias("failed")),
            )
        return observation.get["failed"]

    def _deliver(self, store: Store) -> DataFrame:
        """Deliver unsent triage using only stored state, so that any later cycle can resume an interrupted one."""
        empty_incidents = store.read(
            EMITTED_INCIDENTS_TABLE, EMITTED_INCIDENTS_SCHEMA, partitions=[]
        )
        if UNSENT_TRIAGE_TABLE not in store.tables():
            return empty_incidents
        model_calls = _read_unsent_triage(store)
        events = store.read(UNSENT_EVENTS_TABLE)
        triaged = model_calls.filter("answered")
        unseen_observations = filter_unseen_observations(
            events.filter("unseen"), model_calls, PRESENCE_KEY
        )
        with store.transaction():
            receipts = store.append(
                RECEIPTS_TABLE, send_to_sinks(triaged, events, self.sinks)
            )
            store.append_text(
                REPORTS_TABLE, triaged.select(format_text_report().alias("report"))
            )
            append_to_log(
                store,
                with_delivery_status(triaged, receipts),
                "delivered_to",
                "group_key",
                "lead_eventid",
            )
            self._remember(store, unseen_observations.filter("answered"))
            outcomes = with_delivery_status(
                _with_context_summary(model_calls, unseen_observations), receipts
            )
            schema_aligned = empty_incidents.unionByName(
                outcomes, allowMissingColumns=True
            )
            emitted = store.append(
                EMITTED_INCIDENTS_TABLE, schema_aligned.select(*empty_incidents.columns)
            )
            for table in (RECEIPTS_TABLE, REPORTS_TABLE, EMITTED_INCIDENTS_TABLE):
                store.merge_small_folders(table)
            store.drop(UNSENT_TRIAGE_TABLE)
            store.drop(UNSENT_EVENTS_TABLE)
        return emitted

    def _remember(self, store: Store, triaged_events: DataFrame) -> None:
        append_seen_events(store, triaged_events.filter("closed_at IS NULL"))
        if self.forget_resolved:
            seen_intervals = triaged_events.selectExpr(
                "eventid", "poll_clock AS entered_clock", "closed_at AS left_clock"
            )
            record_seen_changes(store, seen_intervals)


def build_call_log(store: Store) -> DataFrame:
    """Return whether calls ``succeeded`` per emitted incident, ``stage`` (the model or a sink), ``sender`` and ``turn``."""
    model_calls = store.read(
        EMITTED_INCIDENTS_TABLE, EMITTED_INCIDENTS_SCHEMA
    ).selectExpr(*INCIDENT_KEY, "'model' AS sink", "sender", "turn", "error")
    all_calls = model_calls.union(
        store.read(RECEIPTS_TABLE, delivery.RECEIPTS_SCHEMA).select(
            *model_calls.columns
        )
    )
    grouped_calls = all_calls.groupBy(
        *INCIDENT_KEY, F.col("sink").alias("stage"), "sender", "turn"
    )
    return grouped_calls.agg(F.bool_and(F.isnull("error")).alias("succeeded"))


def _read_unsent_triage(store: Store) -> DataFrame:
    """Read the stored triage results awaiting delivery, including those from an interrupted attempt."""
    schema = (
        None
        if UNSENT_TRIAGE_TABLE in store.tables()
        else "poll_clock bigint, group_key string, error string"
    )
    return store.read(UNSENT_TRIAGE_TABLE, schema).withColumn(
        "answered", F.isnull("error")
    )


def _with_context_summary(
    model_calls: DataFrame, unseen_observations: DataFrame
) -> DataFrame:
    """Add each incident's unseen event count at its poll and a context summary. The full context is in the log."""
    new_event_counts = unseen_observations.groupBy(*INCIDENT_KEY).agg(
        F.count("*").alias("new_events")
    )
    return (
        model_calls.drop("new_events")
        .join(new_event_counts, INCIDENT_KEY)
        .withColumns(
            {
                "other_problems": F.array_size("context.other_problems_on_host").cast(
                    "bigint"
                ),
                "trend_latest": F.col("context.metric_trend.latest"),
            }
        )
    )
