"""Inventory queries for monitored hosts and items."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import inventory
from fleetgauge.sources.export import ParquetExport


def host_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every host with its IP addresses and monitoring status."""
    return inventory.describe_hosts(ParquetExport(spark, data_dir).hosts())


def item_search(
    spark: SparkSession,
    data_dir: str,
    text: str = "pused",
    value_types: Sequence[int] = inventory.NUMERIC_TYPES,
) -> DataFrame:
    """Return enabled items of the given value types (numeric by default) whose key contains ``text``."""
    return inventory.search_items(
        ParquetExport(spark, data_dir).items(), text, value_types
    )


def host_item_sample(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return each host's first ``limit`` items by name with their latest values, to spot-check data collection."""
    return inventory.get_first_items_per_host(
        ParquetExport(spark, data_dir).items(), limit
    )
