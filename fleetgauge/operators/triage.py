"""Send each incident to a language model and parse the reply into a five-field triage record."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions import strict_json
from fleetgauge.operators.evidence import build_context_document
from fleetgauge.remote import call_per_row
from fleetgauge.storage import materialize

TRIAGE_FIELDS = (
    "headline",
    "probable_cause",
    "blast_radius",
    "first_action",
    "confidence",
)
CONFIDENCE_LEVELS = ("high", "medium", "low")
PARSED = "parsed"
TRUNCATED = "truncated"
INVALID = "invalid"
ERROR = "error"
MAX_TOKENS_STOP_REASON = "max_tokens"

REQUEST_PREFIX = "Incident context:\n\n"
MAX_RAW_TEXT_LENGTH = 2_000
TRUNCATED_CAUSE = "Reply was truncated."

_NO_REPLY_ERROR = "no recorded reply"

SYSTEM_PROMPT = """\
The message describes one incident in a monitored fleet of machines. Write its triage for the engineer on call.
Reply with one JSON object only, holding these strings:
  headline        what is happening, in at most 100 characters
  probable_cause  the one explanation that fits the evidence best
  blast_radius    what is affected and what is probably not
  first_action    one harmless check to make next; never a restart or a deletion
  confidence      high, medium or low
An alert on many hosts at once usually has one shared cause. Where the evidence says little, answer low.
"""


class Model(Protocol):
    def answer(self, requests: DataFrame) -> DataFrame:
        """Add ``reply_id``, ``reply_text``, ``stop_reason`` and ``error`` to every incident.

        A failed call sets ``error`` and leaves the text null, without affecting other incidents.

        Models that make real calls honour two optional columns: requests are sent in ``urgency`` order, and once a
        call succeeds, later requests in the same ``series`` are skipped.
        """


@dataclass(frozen=True)
class ModelSettings:
    """Settings passed to the caller's client factory. Set ``endpoint`` to use a private gateway."""

    model: str | None = None
    endpoint: str | None = None
    instructions: str = SYSTEM_PROMPT
    max_tokens: int = 1_500


# Takes a request and returns the reply text and the model's stop reason.
Client = Callable[[str], tuple[str, str | None]]


@dataclass(frozen=True)
class HostedModel:
    """A model called from the executors, using at most ``concurrency`` clients created there by ``connect``."""

    connect: Callable[[ModelSettings], Client]
    settings: ModelSettings = ModelSettings()
    concurrency: int = 8

    def answer(self, requests: DataFrame) -> DataFrame:
        connect, settings = self.connect, self.settings

        def create_client() -> Callable[[str], dict]:
            client = connect(settings)

            def call_model(request: str) -> dict:
                text, stop_reason = client(request)
                # A reply can end in an unpaired surrogate, which cannot be encoded as UTF-8.
                return {
                    "reply_text": text.encode(errors="replace").decode(),
                    "stop_reason": stop_reason,
                }

            return call_model

        replies = _dispatch_model_calls(
            requests, create_client, ["request"], self.concurrency
        )
        return replies.withColumn(
            "reply_id", F.when(F.isnull("error"), F.xxhash64("request", "reply_text"))
        )


@dataclass(frozen=True)
class RecordedModel:
    """Replays the latest recorded reply for each incident's lead event, or the earliest if ``oldest`` is set.

    If ``concurrency`` is set, each reply is returned by a separate call to simulate the traffic of a real model.
    """

    replies: DataFrame
    oldest: bool = False
    concurrency: int | None = None

    def answer(self, requests: DataFrame) -> DataFrame:
        reply = F.struct(
            "reply_id", reply_text(F.col("content")).alias("reply_text"), "stop_reason"
        )
        selected_reply = (F.min if self.oldest else F.max)(reply).alias("reply")
        event_replies = self.replies.groupBy(
            F.col("eventid").alias("lead_eventid")
        ).agg(selected_reply)
        joined = requests.join(event_replies, "lead_eventid", "left")
        if self.concurrency:
            replayed = _dispatch_model_calls(
                joined, lambda: _echo_reply, ["reply"], self.concurrency
            )
            return replayed.select("*", "reply.reply_id").drop("reply")
        flattened = joined.select(*requests.columns, "reply.*")
        return flattened.withColumn(
            "error", F.when(F.isnull("reply_id"), _NO_REPLY_ERROR)
        )


def offline_client(settings: ModelSettings) -> Client:
    """Return a stub client for running the jobs without a model. It restates the context with low confidence."""

    def build_stub_reply(request: str) -> tuple[str, str]:
        context = json.loads(request.removeprefix(REQUEST_PREFIX))
        trend = context.get("metric_trend")
        trend_summary = (
            trend
            and f"{trend['item']} went from {trend['first_in_window']} to {trend['latest']}."
        )
        triage = {
            "headline": context["problem"],
            "probable_cause": context.get("note")
            or trend_summary
            or "The context holds no measurements.",
            "blast_radius": f"{context['host_count']} host(s).",
            "first_action": f"Look at {context['affected_hosts'][0]}.",
            "confidence": "low",
        }
        return json.dumps(triage), "end_turn"

    return build_stub_reply


def with_request(incidents: DataFrame) -> DataFrame:
    """Add ``request``, the exact text sent to the model, built from each incident's ``context``."""
    context_json = F.to_json(
        build_context_document(F.col("context")), {"ignoreNullFields": "true"}
    )
    return incidents.withColumn(
        "request", F.concat(F.lit(REQUEST_PREFIX), context_json)
    )


def reply_text(content: Column) -> Column:
    """Concatenate the text blocks of a reply."""
    texts = F.filter(content, lambda block: block["type"] == "text")["text"]
    return F.coalesce(F.array_join(texts, ""), F.lit(""))


def parse_replies(replies: DataFrame) -> DataFrame:
    """Add ``parsed`` and the triage fields from the JSON in ``reply_text``: bare, code-fenced or embedded in prose."""
    extracted = replies.withColumn(
        "_object", strict_json.extract_first_object(F.col("reply_text"))
    )
    extracted = extracted.withColumn(
        "_object", strict_json.members(F.col("_object"), TRIAGE_FIELDS)
    )
    fields = {
        name: strict_json.as_string(F.col("_object")[name]) for name in TRIAGE_FIELDS
    }
    return extracted.withColumns({"parsed": F.isnotnull("_object"), **fields}).drop(
        "_object"
    )


def triage_incidents(requests: DataFrame, model: Model) -> DataFrame:
    """Add ``outcome``, the triage fields and ``raw_text`` to every incident.

    Missing fields are filled with defaults. An unparseable reply falls back to a low-confidence triage, with the
    start of its text in ``raw_text``. Only a failed call (outcome ``error``) leaves the fields null.
    """
    outcome = F.col("outcome")
    parse_failure_message = F.when(outcome == TRUNCATED, TRUNCATED_CAUSE).otherwise(
        "Reply was not valid JSON."
    )
    # Per field: (default if missing from a parsed reply, fallback if the reply is unparseable).
    field_defaults = {
        "headline": (F.col("name"), F.col("name")),
        "probable_cause": ("-", parse_failure_message),
        "blast_radius": ("-", "unknown"),
        "first_action": ("-", "Read the raw reply in the log."),
        "confidence": ("low", "low"),
    }
    is_unparseable = outcome.isin(TRUNCATED, INVALID)
    fields = {
        name: F.when(F.col("parsed"), F.coalesce(name, F.lit(default))).when(
            is_unparseable, fallback
        )
        for name, (default, fallback) in field_defaults.items()
    }
    raw_text = F.when(is_unparseable, F.substring("reply_text", 1, MAX_RAW_TEXT_LENGTH))
    replies = parse_replies(model.answer(requests)).withColumn(
        "outcome", _classify_outcome()
    )
    return replies.withColumns({**fields, "raw_text": raw_text}).drop("parsed")


def summarize_reply_health(replies: DataFrame) -> DataFrame:
    """Count parsed, truncated, invalid and incomplete replies per model in the output of ``parse_replies``."""
    is_incomplete = F.col("parsed") & F.isnull(F.concat(*TRIAGE_FIELDS))
    return replies.groupBy(F.coalesce("model_name", F.lit("")).alias("model_name")).agg(
        F.count("*").alias("replies"),
        *(
            F.count_if(_classify_outcome() == outcome).alias(outcome)
            for outcome in (PARSED, TRUNCATED, INVALID)
        ),
        F.count_if(is_incomplete).alias("incomplete"),
        F.count_if(~F.col("confidence").isin(*CONFIDENCE_LEVELS)).alias(
            "odd_confidence"
        ),
        F.avg(F.length("reply_text")).alias("mean_length"),
    )


def _dispatch_model_calls(
    requests: DataFrame,
    client_factory: Callable[[], Callable[..., dict]],
    arg_columns: list[str],
    concurrency: int,
) -> DataFrame:
    """Call the model for each request and add the result, along with the call's ``sender`` and ``turn``.

    A context can be large and each row holds it in several forms, so only ``arg_columns`` are shuffled to the senders.
    """

    def create_series_client() -> Callable[..., dict]:
        call_model = client_factory()
        answered_series = set()

        def call_unless_answered(series_id: int, *args) -> dict:
            reply = (
                {"error": "not asked"}
                if series_id in answered_series
                else call_model(*args)
            )
            answered_series.add(series_id)
            return reply

        return call_unless_answered

    indexed_requests = materialize(
        requests.withColumn("call_no", F.monotonically_increasing_id())
    )
    series_key = F.col("series" if "series" in requests.columns else "call_no")
    sort_columns = ["urgency"] if "urgency" in requests.columns else []
    call_options = {"keep": ["call_no"], "subject": series_key, "order": sort_columns}
    return_schema = "reply_text string, stop_reason string"
    replies = call_per_row(
        indexed_requests,
        create_series_client,
        [series_key, *arg_columns],
        return_schema,
        concurrency,
        **call_options,
    )
    return indexed_requests.join(materialize(replies), "call_no").drop("call_no")


def _echo_reply(reply: dict | None) -> dict:
    if reply is None:
        raise LookupError(_NO_REPLY_ERROR)
    return reply


def _classify_outcome() -> Column:
    return (
        F.when(F.isnull("reply_text"), ERROR)
        .when(F.col("parsed"), PARSED)
        .when(F.col("stop_reason") == MAX_TOKENS_STOP_REASON, TRUNCATED)
        .otherwise(INVALID)
    )
