"""Correlate alerts into incidents by grouping each poll's open problems by masked name.

The operators can process multiple polls at once, keyed by ``poll_clock``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.alerts import (
    NAME_MASKS,
    WARNING,
    Mask,
    group_key,
    has_min_severity,
    parse_severity_code,
    severity_label,
    format_tags,
)
from fleetgauge.functions.lists import first_element_field
from fleetgauge.functions.times import format_local_time
from fleetgauge.operators.ordering import with_global_row_number, top_n_per_group
from fleetgauge.operators.skew import salted_join
from fleetgauge.storage import materialize

INCIDENT_KEY = ["poll_clock", "group_key"]
FLEET, SINGLE = "fleet", "single"
UNKNOWN_HOST = "unknown"


@dataclass(frozen=True)
class CorrelationRules:
    """Correlation settings: minimum severity, name masks, and the host count at which an incident is fleet-wide.

    ``time_zone`` is used to display an incident's first-seen time.
    """

    min_severity: int = WARNING
    fleet_threshold: int = 3
    masks: Sequence[Mask] = NAME_MASKS
    time_zone: str = "UTC"


DEFAULT_RULES = CorrelationRules()


def as_snapshot(open_problems: DataFrame, poll_clock: int) -> DataFrame:
    """Convert open problems to a snapshot of the poll at ``poll_clock``."""
    return open_problems.drop("r_clock").withColumn(
        "poll_clock", F.lit(poll_clock).cast("bigint")
    )


def filter_firing_triggers(triggers: DataFrame, problems: DataFrame) -> DataFrame:
    """Return the triggers referenced by ``problems``. Join keys are deduplicated to avoid skew from noisy triggers."""
    return triggers.join(
        problems.select(F.col("objectid").alias("triggerid")).distinct(), "triggerid"
    )


def with_first_host(problems: DataFrame, triggers: DataFrame) -> DataFrame:
    """Add ``hostid``, ``host`` and ``itemid`` from the first host and item of each problem's trigger, if any."""
    trigger_lookup = triggers.select(
        F.col("triggerid").alias("objectid"),
        first_element_field("hosts", "hostid"),
        first_element_field("hosts", "host"),
        first_element_field("items", "itemid"),
    )
    joined = salted_join(
        problems, trigger_lookup, ["objectid"], "left", spread_by=["eventid"]
    )
    return joined.withColumn("host", F.coalesce("host", F.lit(UNKNOWN_HOST)))


def filter_and_key_problems(
    problems: DataFrame, rules: CorrelationRules = DEFAULT_RULES
) -> DataFrame:
    """Filter problems by minimum severity, parse ``severity`` as an integer and add ``group_key``."""
    return problems.filter(
        has_min_severity(F.col("severity"), rules.min_severity)
    ).withColumns(
        {
            "severity": parse_severity_code(F.col("severity")),
            "group_key": group_key(F.col("name"), rules.masks),
        }
    )


def build_incident_members(
    problems: DataFrame, triggers: DataFrame, rules: CorrelationRules = DEFAULT_RULES
) -> DataFrame:
    """Build the input to ``correlate``: apply ``filter_and_key_problems``, add host and item, and format tags."""
    return with_first_host(
        filter_and_key_problems(problems, rules), triggers
    ).withColumn("tags", format_tags(F.col("tags")))


def correlate(
    members: DataFrame, rules: CorrelationRules = DEFAULT_RULES, **extra_aggs: Column
) -> DataFrame:
    """Aggregate to one row per incident, plus any ``extra_aggs``. ``lead`` holds the latest problem's details.

    The default aggregates are fixed-size and partially aggregated before the shuffle, so they tolerate skew when
    one incident has most of the problems. The unbounded arrays, ``collect_hosts`` and ``collect_event_ids``, are
    built only when passed in ``extra_aggs``.
    """
    grouped = members.groupBy(*INCIDENT_KEY).agg(
        F.min("name").alias("name"),
        F.count_distinct("name").alias("name_variants"),
        F.count("*").alias("instances"),
        F.count_distinct("host").alias("host_count"),
        F.max("severity").alias("severity"),
        F.min("clock").alias("first_seen_epoch"),
        F.max("eventid").alias("lead_eventid"),
        F.bit_xor(F.xxhash64("eventid")).alias("events_digest"),
        F.max_by(F.struct("hostid", "itemid", "tags"), "eventid").alias("lead"),
        *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
    )
    extra_variants = F.col("name_variants") - 1
    return grouped.withColumns(
        {
            "name": F.concat_ws(
                "  ",
                "name",
                F.when(
                    extra_variants > 0,
                    F.format_string("(+%d name variants)", extra_variants),
                ),
            ),
            "kind": F.when(
                F.col("host_count") >= rules.fleet_threshold, FLEET
            ).otherwise(SINGLE),
            "severity_label": severity_label(F.col("severity")),
            "first_seen": format_local_time(F.col("first_seen_epoch"), rules.time_zone),
        }
    )


def collect_hosts() -> Column:
    """Aggregate an incident's distinct host names into an array in ascending order."""
    return F.sort_array(F.collect_set("host"))


def collect_event_ids() -> Column:
    """Aggregate an incident's event ids into an array, newest first. Meant for reports; jobs keep one row per event."""
    return F.sort_array(F.collect_list("eventid"), asc=False)


def with_first_hosts(incidents: DataFrame, members: DataFrame, limit: int) -> DataFrame:
    """Add ``hosts``, the first ``limit`` distinct host names in ascending order, without collecting the full list."""
    top_hosts = top_n_per_group(
        members.select(*INCIDENT_KEY, "host").distinct(),
        INCIDENT_KEY,
        ["host"],
        limit,
        "place",
    )
    return incidents.join(
        top_hosts.groupBy(*INCIDENT_KEY).agg(collect_hosts().alias("hosts")),
        INCIDENT_KEY,
    )


def priority_ordering() -> list[Column]:
    """Return the sort expressions for incident priority: fleet-wide first, then highest severity, then oldest."""
    return [
        F.col("kind") != FLEET,
        -F.col("severity"),
        F.col("first_seen_epoch"),
        F.bitwise_not("lead_eventid"),
    ]


def priority_sort_key() -> Column:
    """Return a struct that sorts incidents by poll, then by ``priority_ordering``."""
    sort_cols = [F.col("poll_clock"), *priority_ordering()]
    return F.struct(
        *(
            sort_col.alias(f"by_{index}")
            for index, sort_col in enumerate(sort_cols, start=1)
        )
    )


def rank_incidents(incidents: DataFrame) -> DataFrame:
    """Add ``incident_rank``, which ranks a single poll's incidents by ``priority_ordering``."""
    return with_global_row_number(
        materialize(incidents), priority_ordering(), "incident_rank"
    )
