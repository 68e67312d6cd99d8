"""Capacity, reporting coverage and utilisation reports built on the marts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import DAY, day_start, utc_date
from fleetgauge.operators import capacity, coverage, planning, utilisation
from fleetgauge.operators.alert_history import filter_open_at
from fleetgauge.operators.inventory import CPU_FAMILY, MEMORY_FAMILY, PERCENT_USED
from fleetgauge.operators.rollups import build_metric_hours
from fleetgauge.queries.defaults import (
    HOLDOUT_START,
    LAST_LOAD,
    LAST_LOAD_DAY,
    RECORDS_SINCE,
)
from fleetgauge.queries.layers import (
    load_metric_hours,
    load_parsed_items,
    stored_as,
    trend_days,
    load_filesystem_daily,
)
from fleetgauge.sources.export import ParquetExport
from fleetgauge.storage import materialize


def worst_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fullest volume per host and day."""
    return capacity.get_fullest_volumes(
        load_filesystem_daily(ParquetExport(spark, data_dir))
    )


def headroom_history(
    spark: SparkSession,
    data_dir: str,
    first: date = utc_date(RECORDS_SINCE),
    last: date = LAST_LOAD_DAY,
) -> DataFrame:
    """Backfill the headroom mart for each day from ``first`` to ``last`` and flag volume status changes."""
    daily = load_filesystem_daily(
        ParquetExport(spark, data_dir),
        (capacity.DEFAULT_RULES.trend_window(first)[0], last),
    )
    return stored_as("headroom_history", capacity.headroom_history(daily, first, last))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the projection used for days-to-full against the following week's actuals."""
    return capacity.backtest_projection(
        load_filesystem_daily(ParquetExport(spark, data_dir))
    )


def robust_volume_growth(
    spark: SparkSession, data_dir: str, as_of: date = LAST_LOAD_DAY
) -> DataFrame:
    """Estimate growth rate and days to full with a method robust to disk cleanups and outliers."""
    return capacity.compute_robust_growth(
        trend_days(ParquetExport(spark, data_dir), as_of), as_of
    )


def capacity_alert_coverage(
    spark: SparkSession, data_dir: str, now: int = LAST_LOAD
) -> DataFrame:
    """Compare the forecast with open alerts to find volumes that are filling up without an alert."""
    export = ParquetExport(spark, data_dir)
    headroom = capacity.host_headroom(trend_days(export, utc_date(now)), utc_date(now))
    return capacity.compute_alert_coverage(
        headroom,
        load_parsed_items(export),
        filter_open_at(export.problems(), now),
        export.triggers(),
    )


def storage_demand_plan(
    spark: SparkSession,
    data_dir: str,
    as_of: date = LAST_LOAD_DAY,
    horizon_days: int = 90,
    target_pct: float = 85,
) -> DataFrame:
    """Forecast the bytes each volume needs to stay within ``target_pct`` usage for the next ``horizon_days`` days."""
    export = ParquetExport(spark, data_dir)
    trends = export.table("bronze_trends").filter(
        F.col("clock") < day_start(as_of) + DAY
    )
    mode_filter = F.col("measurement_mode").isin(
        PERCENT_USED, planning.TOTAL_BYTES, planning.FREE_BYTES
    )
    hourly = materialize(
        build_metric_hours(trends, load_parsed_items(export).filter(mode_filter))
    )
    daily = capacity.filesystem_daily(hourly)
    sizes = planning.estimate_volume_sizes(hourly, daily)
    return planning.forecast_storage_demand(
        capacity.host_headroom(daily, as_of), sizes, horizon_days, target_pct
    )


def reporting_gaps(
    spark: SparkSession, data_dir: str, through: date = LAST_LOAD_DAY
) -> DataFrame:
    """Return each range of consecutive days on which a host reported no data."""
    export = ParquetExport(spark, data_dir)
    return coverage.find_reporting_gaps(
        export.table("bronze_trends"), load_parsed_items(export), through
    )


def fleet_coverage_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hosts gained and lost per day, and flag days with a large drop in reporting hosts."""
    return coverage.find_coverage_drops(
        load_filesystem_daily(ParquetExport(spark, data_dir))
    )


def approx_reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of reporting items and hosts, per day and trailing week."""
    export = ParquetExport(spark, data_dir)
    return coverage.estimate_coverage(export.table("bronze_trends"), export.items())


def host_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typical and peak CPU and memory utilisation per host, for right-sizing."""
    return utilisation.compute_host_utilisation(
        _read_usage_hours(ParquetExport(spark, data_dir))
    )


def seasonal_anomalies(
    spark: SparkSession, data_dir: str, score_from: int = HOLDOUT_START
) -> DataFrame:
    """Find hours in which CPU or memory utilisation deviates from its hour-of-day baseline."""
    return utilisation.detect_seasonal_anomalies(
        _read_usage_hours(ParquetExport(spark, data_dir)), score_from
    )


def _read_usage_hours(export: ParquetExport) -> DataFrame:
    return load_metric_hours(
        export, F.col("metric_family").isin(CPU_FAMILY, MEMORY_FAMILY)
    )
