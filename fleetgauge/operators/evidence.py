"""Enrich incidents with the diagnostic context needed for triage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.alerts import parse_severity_code
from fleetgauge.functions.lists import distinct_field_values
from fleetgauge.functions.times import HOUR
from fleetgauge.operators.incidents import SINGLE
from fleetgauge.operators.inventory import filter_by_value_type
from fleetgauge.operators.samples import (
    TREND_HOURS,
    MAX_TREND_SAMPLES,
    summarize_recent_trends,
)
from fleetgauge.operators.skew import salted_join
from fleetgauge.sources.server import MonitoringServer
from fleetgauge.storage import materialize

TREND_FIELDS = (
    "item",
    "units",
    "window_hours",
    "samples",
    "latest",
    "min",
    "max",
    "mean",
    "first_in_window",
)

_MERGED_NOTE = "This incident joins %d alerts under %d names that differ only in instance ids or versions."
_FLEET_NOTE = "The alert is open on %d hosts at the same time, which points to a cause that they share."


def explode_trigger_hosts(
    df: DataFrame, triggers: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Join each row to its trigger on ``objectid`` and explode to one row per distinct ``hostid``."""
    hosts = triggers.select(
        F.col("triggerid").alias("objectid"),
        distinct_field_values("hosts", "hostid").alias("hostid"),
    )
    return salted_join(df, hosts, ["objectid"], spread_by=spread_by).withColumn(
        "hostid", F.explode("hostid")
    )


def aggregate_host_problems(
    snapshots: DataFrame, triggers: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Aggregate open problems per (``poll_clock``, ``hostid``), optionally restricted to the keys in ``only``.

    Problems are pre-aggregated by name, so the final aggregation reads one row per distinct name on a host.
    """
    keys = ["poll_clock", "hostid"]
    host_problems = explode_trigger_hosts(snapshots, triggers, spread_by=["eventid"])
    per_name = host_problems.groupBy(*keys, "name").agg(
        F.count("*").alias("problems"),
        F.max(parse_severity_code(F.col("severity"))).alias("severity"),
        F.min("clock").alias("clock"),
    )
    if only is not None:
        per_name = per_name.join(only, keys, "left_semi")
    repeated_names = F.array_repeat("name", F.col("problems").cast("int"))
    return per_name.groupBy(*keys).agg(
        F.sum("problems").alias("open_problems"),
        F.count("*").alias("distinct_names"),
        F.sort_array(F.flatten(F.collect_list(repeated_names))).alias("names"),
        F.max("severity").alias("worst_severity"),
        F.min("clock").alias("oldest_clock"),
    )


def with_context(
    incidents: DataFrame,
    snapshots: DataFrame,
    triggers: DataFrame,
    server: MonitoringServer,
    polls: Sequence[int],
) -> DataFrame:
    """Add a ``context`` struct to each incident, as of its poll. Requires the ``hosts`` column.

    Single-host incidents are enriched with the other problems on the lead event's host and the recent metric trend.
    Fleet-wide incidents skip these lookups, as the number of affected hosts is the evidence. ``incidents`` is read
    three times, so it should be materialized.
    """
    is_single = F.col("kind") == SINGLE
    leads = incidents.withColumns(
        {name: F.when(is_single, F.col("lead")[name]) for name in ("hostid", "itemid")}
    )

    host_problems = aggregate_host_problems(
        snapshots, triggers, only=leads.select("poll_clock", "hostid").distinct()
    )
    lookup_keys = leads.select("itemid", F.col("poll_clock").alias("as_of")).distinct()
    items = materialize(
        filter_by_value_type(server.items(lookup_keys)).join(lookup_keys, "itemid")
    )
    history = server.recent_history(items, TREND_HOURS * HOUR, MAX_TREND_SAMPLES)
    trends = summarize_recent_trends(history, items, polls).select(
        F.col("as_of").alias("poll_clock"),
        "itemid",
        F.struct(*TREND_FIELDS).alias("trend"),
    )
    # The name arrays can be large, so join them last to avoid shuffling them again.
    problem_names = host_problems.select("poll_clock", "hostid", "names")
    joined = salted_join(
        leads, trends, ["poll_clock", "itemid"], "left", spread_by=["group_key"]
    )
    joined = salted_join(
        joined,
        problem_names,
        ["poll_clock", "hostid"],
        "left",
        spread_by=["group_key"],
        census=leads,
    )

    merged_note = F.when(
        F.col("name_variants") > 1,
        F.format_string(_MERGED_NOTE, "instances", "name_variants"),
    )
    other_problems = F.coalesce(F.array_remove("names", F.col("name")), F.array())
    context = F.struct(
        F.col("name").alias("problem"),
        F.col("severity_label").alias("severity"),
        "kind",
        F.col("hosts").alias("affected_hosts"),
        "host_count",
        "first_seen",
        "lead.tags",
        merged_note.alias("merged_note"),
        F.when(is_single, other_problems).alias("other_problems_on_host"),
        F.col("trend").alias("metric_trend"),
        F.when(~is_single, F.format_string(_FLEET_NOTE, "host_count")).alias("note"),
    )
    return joined.select(*incidents.columns, context.alias("context"))


def build_context_document(context: Column) -> Column:
    """Prepare a context struct for ``to_json``, which omits null fields.

    For a single-host incident without a trend, ``metric_trend`` is set to an explicit JSON null.
    """
    null_trend = F.when(context["kind"] == SINGLE, F.parse_json(F.lit("null")))
    return context.withField(
        "metric_trend",
        F.coalesce(F.to_variant_object(context["metric_trend"]), null_trend),
    )
