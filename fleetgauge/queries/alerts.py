"""Reports on alert history and on the host graph formed by shared triggers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.alerts import DISASTER, has_min_severity
from fleetgauge.functions.times import DAY
from fleetgauge.operators import alert_history, alert_names, lifecycles, topology
from fleetgauge.operators.incidents import (
    DEFAULT_RULES,
    CorrelationRules,
    with_first_host,
)
from fleetgauge.queries.defaults import EXPORTED_AT, RECORDS_SINCE
from fleetgauge.sources.export import ParquetExport


def correlation_savings(
    spark: SparkSession,
    data_dir: str,
    since: int = RECORDS_SINCE,
    now: int = EXPORTED_AT,
) -> DataFrame:
    """Compare open alert and correlated incident counts in daily snapshots taken at the time of day of ``now``."""
    export = ParquetExport(spark, data_dir)
    return alert_history.compute_correlation_savings(
        export.problems(), export.triggers(), since + (now - since) % DAY, now
    )


def mask_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new name masks from group keys that differ by a single word."""
    return alert_names.find_mask_candidates(ParquetExport(spark, data_dir).problems())


def approx_noisy_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent alert types."""
    return alert_names.find_noisiest_alerts(ParquetExport(spark, data_dir).problems())


def similar_past_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each open incident to the most similar other resolved alert, by name."""
    return alert_names.find_similar_resolved_alerts(
        ParquetExport(spark, data_dir).problems()
    )


def alert_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return problem counts and resolution time statistics per alert type."""
    return alert_history.compute_resolution_times(
        ParquetExport(spark, data_dir).problems()
    )


def flapping_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find triggers that fire repeatedly within an hour, causing a new triage each time."""
    return alert_history.find_flapping_triggers(
        ParquetExport(spark, data_dir).problems()
    )


def open_problem_timeline(
    spark: SparkSession,
    data_dir: str,
    since: int = RECORDS_SINCE,
    now: int = EXPORTED_AT,
) -> DataFrame:
    """Return hourly counts of open problems and affected hosts."""
    export = ParquetExport(spark, data_dir)
    return alert_history.build_open_timeline(
        export.problems(), export.triggers(), since, now
    )


def host_problem_time(
    spark: SparkSession,
    data_dir: str,
    since: int = RECORDS_SINCE,
    now: int = EXPORTED_AT,
) -> DataFrame:
    """Return the time spent with a high-severity problem open, per host and day."""
    export = ParquetExport(spark, data_dir)
    return alert_history.compute_problem_duration(
        export.problems(), export.triggers(), since, now
    )


def metric_at_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and latest values of each alert's metric in the six hours before it fired."""
    export = ParquetExport(spark, data_dir)
    history = export.table("api_history")
    return alert_history.summarize_pre_alert_metrics(
        export.problems(), export.triggers(), history, export.items()
    )


def alert_precursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alert types that tend to shortly precede other alert types on the same host."""
    export = ParquetExport(spark, data_dir)
    return alert_history.find_precursors(export.problems(), export.triggers())


def incident_lifecycles(
    spark: SparkSession, data_dir: str, rules: CorrelationRules = DEFAULT_RULES
) -> DataFrame:
    """Return the open time, affected host counts and close time of every past and ongoing incident."""
    export = ParquetExport(spark, data_dir)
    return lifecycles.build_incident_lifecycles(
        export.problems(), export.triggers(), rules
    )


def linked_host_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's connected component and degree in the shared-trigger graph."""
    export = ParquetExport(spark, data_dir)
    graph = topology.build_graph(export.hosts(), export.triggers())
    host_names = export.hosts().select("hostid", "host")
    return host_names.join(topology.find_connected_components(graph), "hostid").join(
        topology.compute_degrees(graph), "hostid"
    )


def blast_radius_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's hop count in the shared-trigger graph to the nearest host with an open Disaster problem."""
    export = ParquetExport(spark, data_dir)
    disasters = export.open_problems().filter(
        has_min_severity(F.col("severity"), DISASTER)
    )
    graph = topology.build_graph(export.hosts(), export.triggers())
    return topology.compute_shortest_paths(
        graph, with_first_host(disasters, export.triggers())
    )


def shared_dependency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hosts by PageRank on the shared-trigger graph to identify likely common root causes."""
    export = ParquetExport(spark, data_dir)
    return topology.compute_page_rank(
        topology.build_graph(export.hosts(), export.triggers())
    )
