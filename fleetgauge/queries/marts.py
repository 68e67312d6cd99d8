"""Queries that build the silver and gold tables, individually or as end-to-end jobs."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators import capacity
from fleetgauge.operators.rollups import build_metric_hours
from fleetgauge.plans import marts
from fleetgauge.plans.publish import OVERVIEW_TABLE, publish_marts
from fleetgauge.plans.refresh import TEST_RESULTS_TABLE, refresh_warehouse
from fleetgauge.queries.defaults import EXPORTED_AT, LAST_LOAD_DAY
from fleetgauge.queries.layers import (
    create_bronze_warehouse,
    load_parsed_items,
    stored_as,
    trend_days,
    load_filesystem_daily,
    create_working_warehouse,
)
from fleetgauge.sources.export import ParquetExport

log = logging.getLogger(__name__)


def silver_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items with their keys parsed into metric family, parameters, filesystem and measurement mode."""
    return stored_as("silver_items", load_parsed_items(ParquetExport(spark, data_dir)))


def silver_metric_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated metrics, one row per item and hour."""
    export = ParquetExport(spark, data_dir)
    return stored_as(
        "silver_metric_hours",
        build_metric_hours(export.table("bronze_trends"), load_parsed_items(export)),
    )


def gold_filesystem_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return percent used per volume and day."""
    return stored_as(
        "gold_filesystem_daily", load_filesystem_daily(ParquetExport(spark, data_dir))
    )


def gold_host_headroom(
    spark: SparkSession, data_dir: str, as_of: date = LAST_LOAD_DAY
) -> DataFrame:
    """Return each volume's headroom and projected days until full."""
    return stored_as(
        "gold_host_headroom",
        capacity.host_headroom(
            trend_days(ParquetExport(spark, data_dir), as_of), as_of
        ),
    )


def gold_fleet_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fleet-wide disk usage and the number of reporting hosts per day."""
    return stored_as(
        "gold_fleet_daily",
        capacity.fleet_daily(load_filesystem_daily(ParquetExport(spark, data_dir))),
    )


def build_marts(
    spark: SparkSession, data_dir: str, as_of: date = LAST_LOAD_DAY
) -> DataFrame:
    """Build all models, rebuild the gold layer from the stored silver layer, and summarize the stored tables."""
    store = create_bronze_warehouse(ParquetExport(spark, data_dir))
    marts.build_models(store, as_of)
    marts.build_models(store, as_of, select="gold")
    return marts.describe_models(store)


def data_test_report(
    spark: SparkSession, data_dir: str, as_of: date = LAST_LOAD_DAY, select: str = "all"
) -> DataFrame:
    """Build the models, run the data tests and return one row per test."""
    store = create_bronze_warehouse(ParquetExport(spark, data_dir))
    with store.transaction():
        marts.build_models(store, as_of)
        results_df = store.replace(
            TEST_RESULTS_TABLE, marts.run_data_tests(store, select)
        )
    if failures := marts.format_test_failures(results_df):
        log.warning("%d data tests failed: %s", len(failures), "; ".join(failures))
    return results_df


def gated_refresh(
    spark: SparkSession, data_dir: str, now: int = EXPORTED_AT
) -> DataFrame:
    """Run the daily refresh and return the rebuilt headroom mart with the failed test count and publish status."""
    export = ParquetExport(spark, data_dir)
    result = refresh_warehouse(export, create_working_warehouse(export), now)
    status_columns = {
        "failed_tests": F.lit(len(result.failures)),
        "published": F.lit(result.published),
    }
    return result.candidate.read("gold_host_headroom").withColumns(status_columns)


def publish_host_overview(
    spark: SparkSession,
    data_dir: str,
    as_of: date = LAST_LOAD_DAY,
    families: marts.KeyFamilies = marts.KeyFamilies(),
) -> DataFrame:
    """Publish the models and per-host overview to the current database, then read the overview from the catalog."""
    store = create_bronze_warehouse(ParquetExport(spark, data_dir))
    marts.build_models(store, as_of, families=families)
    publish_marts(store, as_of)
    return spark.table(OVERVIEW_TABLE)
