"""Shared landing table for any telemetry source, with columns ``source``, ``host``, ``metric``, ``ts`` and ``value``."""

from pyspark.sql import DataFrame

from fleetgauge.storage import Store

METRICS_TABLE = "metrics"
METRIC_COLUMNS = ("source", "host", "metric", "ts", "value")


def land_metrics(store: Store, source: str, metrics: DataFrame) -> DataFrame:
    """Overwrite only the partition for ``source`` and return the full table."""
    with store.transaction():
        store.replace_partition(METRICS_TABLE, metrics.select(*METRIC_COLUMNS), source)
    return store.read(METRICS_TABLE)
