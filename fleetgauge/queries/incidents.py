"""Queries for the pipeline from open alerts to triage delivery, as individual stages and full poll cycles.

The language model is stubbed with the export's recorded replies, and the sinks use fake senders.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.alerts import (
    NAME_MASKS,
    Mask,
    group_key,
    parse_severity_code,
    severity_label,
)
from fleetgauge.operators import evidence, incidents, messages, novelty, triage
from fleetgauge.operators.incidents import (
    DEFAULT_RULES,
    INCIDENT_KEY,
    CorrelationRules,
    collect_event_ids,
    collect_hosts,
)
from fleetgauge.operators.skew import salted_join
from fleetgauge.operators.triage import TRIAGE_FIELDS, HostedModel, Model, RecordedModel
from fleetgauge.plans.poll import RECEIPTS_TABLE, REPORTS_TABLE, Poller, build_call_log
from fleetgauge.plans.replay import replay_log
from fleetgauge.plans.seen import bootstrap_seen_events, merge_seen_events
from fleetgauge.queries.defaults import EXPORTED_AT
from fleetgauge.queries.layers import stored_as
from fleetgauge.sinks.delivery import (
    Sinks,
    make_fake_sender,
    send_to_sinks,
    with_delivery_status,
)
from fleetgauge.sinks.enrichment_log import read_log
from fleetgauge.sources.export import ParquetExport
from fleetgauge.storage import Store, materialize

BERLIN_RULES = CorrelationRules(time_zone="Europe/Berlin")
OFFLINE_MODEL = HostedModel(triage.offline_client)
HEALTHY_SINKS = Sinks(chat=make_fake_sender(), writeback=make_fake_sender())
SINKS_WITH_OUTAGES = Sinks(
    chat=make_fake_sender(refuse_every=7), writeback=make_fake_sender(refuse_every=11)
)


def active_problems(
    spark: SparkSession, data_dir: str, rules: CorrelationRules = DEFAULT_RULES
) -> DataFrame:
    """Return unresolved problems of severity Warning or higher, with their host, first item and tags."""
    label = severity_label(F.col("severity")).alias("severity_label")
    members = _build_incident_members(ParquetExport(spark, data_dir), rules=rules)
    return members.select(
        "eventid",
        "name",
        "clock",
        "severity",
        label,
        "hostid",
        "host",
        "itemid",
        "tags",
    )


def problem_triggers(
    spark: SparkSession, data_dir: str, rules: CorrelationRules = DEFAULT_RULES
) -> DataFrame:
    """Return the triggers of the active problems, with all the hosts and items they reference."""
    export = ParquetExport(spark, data_dir)
    firing = incidents.filter_firing_triggers(
        export.triggers(),
        incidents.filter_and_key_problems(export.open_problems(), rules),
    )
    return firing.selectExpr(
        "triggerid", "description", "hosts.host AS hosts", "items.key_ AS item_keys"
    )


def alert_group_keys(
    spark: SparkSession, data_dir: str, masks: Sequence[Mask] = NAME_MASKS
) -> DataFrame:
    """Return the correlation key and severity label of every problem."""
    return (
        ParquetExport(spark, data_dir)
        .problems()
        .select(
            "eventid",
            group_key(F.col("name"), masks).alias("group_key"),
            severity_label(parse_severity_code(F.col("severity"))).alias(
                "severity_label"
            ),
        )
    )


def host_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the currently open problems by host."""
    export = ParquetExport(spark, data_dir)
    return evidence.aggregate_host_problems(
        _build_snapshot(export), export.triggers()
    ).drop("poll_clock")


def correlate_incidents(
    spark: SparkSession, data_dir: str, rules: CorrelationRules = DEFAULT_RULES
) -> DataFrame:
    """Group open alerts into incidents, ranked by priority for the on-call engineer."""
    members = _build_incident_members(ParquetExport(spark, data_dir), rules=rules)
    correlated = incidents.correlate(
        members, rules, hosts=collect_hosts(), event_ids=collect_event_ids()
    )
    return incidents.rank_incidents(correlated.drop("lead")).select(
        "group_key",
        "incident_rank",
        "kind",
        "name",
        "name_variants",
        "instances",
        "hosts",
        "host_count",
        "severity",
        "severity_label",
        "first_seen_epoch",
        "first_seen",
        "event_ids",
        "lead_eventid",
    )


def incident_context(
    spark: SparkSession, data_dir: str, now: int = EXPORTED_AT
) -> DataFrame:
    """Return the context of each incident: tags, other problems on its host and its metric trend."""
    trend_fields = (
        "item",
        "units",
        "samples",
        "latest",
        "first_in_window",
        "min",
        "max",
        "mean",
    )
    contexts = _build_contexts(ParquetExport(spark, data_dir), now).select(
        "group_key", "context.*"
    )
    return contexts.select(
        *contexts.drop("merged_note", "metric_trend", "note").columns,
        *(F.col("metric_trend")[name].alias(f"trend_{name}") for name in trend_fields),
        "merged_note",
        "note",
    )


def triage_inference(
    spark: SparkSession,
    data_dir: str,
    model: HostedModel = OFFLINE_MODEL,
    now: int = EXPORTED_AT,
) -> DataFrame:
    """Send every incident's context to a model, and store each request with its raw reply."""
    requests = triage.with_request(_build_contexts(ParquetExport(spark, data_dir), now))
    queue = requests.select(
        "group_key",
        "lead_eventid",
        "request",
        incidents.priority_sort_key().alias("urgency"),
    )
    return stored_as(
        "model_replies", model.answer(queue).drop("urgency", "sender", "turn")
    )


def triage_reply_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the triage fields that can be parsed from each recorded reply."""
    return _load_parsed_replies(ParquetExport(spark, data_dir)).select(
        "reply_id", "parsed", *TRIAGE_FIELDS
    )


def triage_reply_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models by their rate of usable replies."""
    return triage.summarize_reply_health(
        _load_parsed_replies(ParquetExport(spark, data_dir))
    )


def triage_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a triage result for every incident, with fallbacks for partial, malformed or missing replies."""
    export = ParquetExport(spark, data_dir)
    results = _run_recorded_triage(export, _build_incident_members(export))
    return results.select(
        "group_key", "lead_eventid", "reply_id", "outcome", *TRIAGE_FIELDS, "raw_text"
    )


def chat_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a table of chat card payloads, one per triaged incident."""
    export = ParquetExport(spark, data_dir)
    cards = messages.with_chat_card(
        _build_notification_inputs(export, materialize(_build_incident_members(export)))
    ).selectExpr(
        "group_key",
        "headline",
        "color",
        "severity_label AS severity",
        "hosts_fact",
        "first_seen",
        "confidence",
        "sections",
        "card",
    )
    return stored_as("chat_cards", cards)


def ack_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a table of event note payloads, one per triaged incident."""
    export = ParquetExport(spark, data_dir)
    triaged = _run_recorded_triage(
        export, _build_incident_members(export), event_ids=collect_event_ids()
    )
    notes = triaged.filter("error IS NULL").select(
        "group_key",
        F.lit(messages.NOTE_METHOD).alias("api_method"),
        F.lit(messages.NOTE_ACTION).alias("action"),
        "event_ids",
        messages.format_note_message().alias("message"),
    )
    return stored_as("ack_messages", notes)


def incident_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a text report for each triaged incident, and also write the reports as text files."""
    export = ParquetExport(spark, data_dir)
    store = Store.scratch(spark, "reports")
    triaged = _build_notification_inputs(
        export, materialize(_build_incident_members(export))
    )
    reports = materialize(
        triaged.select("group_key", messages.format_text_report().alias("report"))
    )
    with store.transaction():
        store.append_text(REPORTS_TABLE, reports.select("report"))
    return reports


def delivery_fanout(
    spark: SparkSession, data_dir: str, sinks: Sinks = SINKS_WITH_OUTAGES
) -> DataFrame:
    """Send every triaged incident to every sink, and return the delivery status of each incident."""
    export = ParquetExport(spark, data_dir)
    store = Store.scratch(spark, "delivery")
    members = materialize(_build_incident_members(export))
    with store.transaction():
        triaged = store.replace("triage", _build_notification_inputs(export, members))
    with store.transaction():
        receipts = store.append(RECEIPTS_TABLE, send_to_sinks(triaged, members, sinks))
    delivered = with_delivery_status(triaged, receipts)
    return delivered.select(
        "group_key", "lead_eventid", "delivered_to", "failed_sinks", "events_annotated"
    )


def seen_events_update(
    spark: SparkSession, data_dir: str, enforce_cap: bool = False, dry_run: bool = False
) -> DataFrame:
    """Return the seen set after a poll, with flags showing which entries can be evicted."""
    export = ParquetExport(spark, data_dir)
    members = incidents.filter_and_key_problems(_build_snapshot(export))
    answered = novelty.flag_answered_incidents(
        members, export.table("model_replies")
    ).filter("answered")
    handled = salted_join(
        members, materialize(answered), INCIDENT_KEY, "left_semi", spread_by=["eventid"]
    )
    return merge_seen_events(
        create_poller_store(export),
        handled,
        export.open_problems(),
        enforce_cap=enforce_cap,
        dry_run=dry_run,
    )


def poll_cycle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count problems, incidents and new incidents for each recorded poll."""
    export = ParquetExport(spark, data_dir)
    return novelty.summarize_polls(
        *map(export.table, ("poll_snapshots", "seen_events", "model_replies"))
    )


def poll_dry_run(
    spark: SparkSession, data_dir: str, now: int = EXPORTED_AT
) -> DataFrame:
    """Return the exact model request for each new incident, without making calls or modifying state."""
    export = ParquetExport(spark, data_dir)
    context_json = F.substr("request", F.lit(len(triage.REQUEST_PREFIX) + 1))
    return (
        Poller(export)
        .poll(create_poller_store(export), now, dry_run=True)
        .select(
            "group_key",
            "lead_eventid",
            "new_events",
            F.sort_array(F.json_object_keys(context_json)).alias("context_keys"),
            F.isnotnull("context.metric_trend").alias("has_trend"),
            "request",
        )
    )


def poll_once(
    spark: SparkSession,
    data_dir: str,
    now: int = EXPORTED_AT,
    rules: CorrelationRules = DEFAULT_RULES,
) -> DataFrame:
    """Run one poll cycle and return the new incidents with their triage results and delivery status."""
    export = ParquetExport(spark, data_dir)
    return (
        build_offline_poller(export, rules)
        .poll(create_poller_store(export), now)
        .select(
            "group_key",
            "kind",
            "severity",
            "host_count",
            "instances",
            "lead_eventid",
            "new_events",
            "other_problems",
            "trend_latest",
            "outcome",
            *TRIAGE_FIELDS,
            "delivered_to",
        )
    )


def enrichment_log(
    spark: SparkSession, data_dir: str, now: int = EXPORTED_AT
) -> DataFrame:
    """Run one poll cycle and read back its enrichment log."""
    export = ParquetExport(spark, data_dir)
    store = create_poller_store(export)
    build_offline_poller(export).poll(store, now)
    return read_log(store).selectExpr(
        "timestamp AS logged_at",
        *(
            f"context.{name}"
            for name in ("problem", "severity", "kind", "affected_hosts", "tags")
        ),
        "context.metric_trend.latest AS trend_latest",
        "triage.headline",
        "triage.confidence",
        "triage._raw AS raw_text",
        "delivered_to",
    )


def dispatch_worst_first(
    spark: SparkSession,
    data_dir: str,
    concurrency: int = 4,
    rules: CorrelationRules = BERLIN_RULES,
    now: int = EXPORTED_AT,
) -> DataFrame:
    """Run one poll cycle with concurrent senders per stage, and return each call's sender and sequence number."""
    export = ParquetExport(spark, data_dir)
    model = RecordedModel(export.table("model_replies"), concurrency=concurrency)
    store = create_poller_store(export)
    handled = Poller(
        export, model, replace(HEALTHY_SINKS, concurrency=concurrency), rules
    ).poll(store, now)
    queue = incidents.rank_incidents(handled).selectExpr(
        "group_key", "incident_rank AS queue_rank", "kind", "severity", "first_seen"
    )
    call_log = build_call_log(store).join(queue, "group_key")
    return call_log.select(
        "group_key", "stage", *queue.columns[1:], "succeeded", "sender", "turn"
    )


def triage_replay(
    spark: SparkSession, data_dir: str, candidate: Model | None = None
) -> DataFrame:
    """Replay one poll's log against a candidate model (default: the oldest recorded replies) and compare results."""
    export = ParquetExport(spark, data_dir)
    baseline_store = create_poller_store(export)
    build_offline_poller(export).poll(baseline_store, EXPORTED_AT)
    candidate = candidate or RecordedModel(export.table("model_replies"), oldest=True)
    return replay_log(baseline_store, candidate, Store.scratch(spark, "replay"))


def build_offline_poller(
    export: ParquetExport, rules: CorrelationRules = DEFAULT_RULES
) -> Poller:
    """Build a poller that uses recorded replies and fake senders, so it needs no network access."""
    return Poller(
        export, RecordedModel(export.table("model_replies")), HEALTHY_SINKS, rules
    )


def create_poller_store(export: ParquetExport) -> Store:
    """Create a scratch store for a poller, initialized with the export's seen set."""
    store = Store.scratch(export.spark, "poller")
    bootstrap_seen_events(store, export.path("seen_events"))
    return store


def _build_snapshot(export: ParquetExport, now: int = EXPORTED_AT) -> DataFrame:
    return incidents.as_snapshot(export.open_problems(), now)


def _build_incident_members(
    export: ParquetExport,
    now: int = EXPORTED_AT,
    rules: CorrelationRules = DEFAULT_RULES,
) -> DataFrame:
    return incidents.build_incident_members(
        _build_snapshot(export, now), export.triggers(), rules
    )


def _build_contexts(export: ParquetExport, now: int) -> DataFrame:
    correlated = materialize(
        incidents.correlate(_build_incident_members(export, now), hosts=collect_hosts())
    )
    return evidence.with_context(
        correlated, _build_snapshot(export, now), export.triggers(), export, [now]
    )


def _load_parsed_replies(export: ParquetExport) -> DataFrame:
    replies = export.table_to_parse("model_replies")
    return triage.parse_replies(
        replies.withColumn("reply_text", triage.reply_text(F.col("content")))
    )


def _run_recorded_triage(
    export: ParquetExport, members: DataFrame, **aggregations: Column
) -> DataFrame:
    return triage.triage_incidents(
        incidents.correlate(members, **aggregations),
        RecordedModel(export.table("model_replies")),
    )


def _build_notification_inputs(export: ParquetExport, members: DataFrame) -> DataFrame:
    """Return triaged incidents with their hosts, limited to the maximum number that any message displays."""
    return incidents.with_first_hosts(
        _run_recorded_triage(export, members).filter("error IS NULL"),
        members,
        messages.MAX_CARD_HOSTS,
    )
