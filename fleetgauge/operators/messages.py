"""Format triaged incidents as chat cards, event notes and plain-text reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.lists import format_truncated_list

MAX_CARD_HOSTS = 8
MAX_REPORT_HOSTS = 6

# Adaptive Card colors by confidence level, and display titles for the card facts and triage sections.
CONFIDENCE_COLORS = {"high": "attention", "medium": "warning", "low": "accent"}
FACT_TITLES = {
    "severity_label": "Severity",
    "hosts_fact": "Hosts",
    "first_seen": "First seen",
    "confidence": "Confidence",
}
SECTION_TITLES = {
    "probable_cause": "Probable cause",
    "blast_radius": "Blast radius",
    "first_action": "First action",
}

# API method and action code for adding a message to events, and the server's maximum message length.
NOTE_METHOD = "event.acknowledge"
NOTE_ACTION = 4
MAX_NOTE_LENGTH = 2_048

_NOTE_TEMPLATE = """\
[triage — %s confidence]
%s

Probable cause: %s
Blast radius: %s
First action: %s"""

_SEPARATOR_LINE = "=" * 78
_REPORT_TEMPLATE = f"""\
{_SEPARATOR_LINE}
[%s] %s
{_SEPARATOR_LINE}
Trigger      : %s
Hosts (%2d)   : %s
First seen   : %s

Probable cause (%s confidence):
  %s

Blast radius:
  %s

First action:
  %s
"""


def with_chat_card(triaged: DataFrame) -> DataFrame:
    """Add ``card``, an Adaptive Card message as JSON, and its components ``color``, ``hosts_fact`` and ``sections``."""
    color_map = F.create_map(
        *(F.lit(text) for pair in CONFIDENCE_COLORS.items() for text in pair)
    )
    card_columns = {
        "color": F.coalesce(
            F.try_element_at(color_map, F.col("confidence")), F.lit("default")
        ),
        "hosts_fact": F.format_string(
            "%d: %s", "host_count", _format_hosts(MAX_CARD_HOSTS)
        ),
        "sections": F.array(
            *(
                F.concat(F.lit(f"**{title}:** "), name)
                for name, title in SECTION_TITLES.items()
            )
        ),
    }
    facts = F.array(
        *(
            _literal_struct(title=title, value=F.col(name))
            for name, title in FACT_TITLES.items()
        )
    )
    headline_style = {"weight": "bolder", "size": "medium", "color": F.col("color")}
    blocks = [
        _literal_struct(
            type="TextBlock", text=F.col("headline"), wrap=True, **headline_style
        ),
        _literal_struct(type="FactSet", facts=facts),
        *(
            _literal_struct(type="TextBlock", text=F.get("sections", index), wrap=True)
            for index in range(len(SECTION_TITLES))
        ),
    ]
    # The blocks have different schemas, so convert them to variants to store them in one array.
    content = _literal_struct(
        type="AdaptiveCard",
        version="1.4",
        body=F.array(*map(F.to_variant_object, blocks)),
    )
    attachment = _literal_struct(
        contentType="application/vnd.microsoft.card.adaptive", content=content
    )
    message = _literal_struct(type="message", attachments=F.array(attachment))
    return triaged.withColumns(card_columns).withColumn("card", F.to_json(message))


def format_note_message() -> Column:
    """Format the note written back to a triaged incident's events, truncated to ``MAX_NOTE_LENGTH``."""
    return F.substring(
        F.format_string(_NOTE_TEMPLATE, "confidence", "headline", *SECTION_TITLES),
        1,
        MAX_NOTE_LENGTH,
    )


def build_note_params(event_ids: Column, message: Column) -> Column:
    """Build the JSON parameters for the API call that adds ``message`` to the given events."""
    return F.to_json(
        _literal_struct(
            eventids=event_ids.cast("array<string>"),
            action=NOTE_ACTION,
            message=message,
        )
    )


def format_text_report() -> Column:
    """Format a triaged incident as a fixed-layout report for terminals and plain-text archives."""
    return F.format_string(
        _REPORT_TEMPLATE,
        "severity_label",
        "headline",
        "name",
        "host_count",
        _format_hosts(MAX_REPORT_HOSTS),
        "first_seen",
        F.upper("confidence"),
        *SECTION_TITLES,
    )


def _format_hosts(max_hosts: int) -> Column:
    return format_truncated_list(F.col("hosts"), F.col("host_count"), max_hosts)


def _literal_struct(**fields: Column | str | int) -> Column:
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
