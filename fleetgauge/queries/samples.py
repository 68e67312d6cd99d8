"""Reports on raw samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import DAY
from fleetgauge.operators import samples, utilisation
from fleetgauge.operators.inventory import (
    CPU_FAMILY,
    MEMORY_FAMILY,
    filter_by_value_type,
)
from fleetgauge.queries.defaults import EXPORTED_AT
from fleetgauge.queries.layers import stored_as
from fleetgauge.sources.export import ParquetExport


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate samples by item and hour, so that raw history can be loaded into the warehouse."""
    export = ParquetExport(spark, data_dir)
    return stored_as(
        "hourly_rollups",
        samples.build_hourly_rollups(export.table("api_history"), export.items()),
    )


def item_recent_trend(
    spark: SparkSession, data_dir: str, now: int = EXPORTED_AT
) -> DataFrame:
    """Summarize the trend of each numeric item over its latest samples from the last six hours."""
    export = ParquetExport(spark, data_dir)
    items_df = export.items().withColumn("as_of", F.lit(now))
    return samples.summarize_recent_trends(
        export.table("api_history"), items_df, [now]
    ).drop("as_of")


def history_range_export(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = (CPU_FAMILY, MEMORY_FAMILY),
    value_type: int = 0,
    since: int = EXPORTED_AT - DAY,
    until: int = EXPORTED_AT,
    limit: int = 100_000,
) -> DataFrame:
    """Return up to ``limit`` of the oldest raw samples for the given item keys and time range."""
    export = ParquetExport(spark, data_dir)
    items_df = filter_by_value_type(export.items(), [value_type]).filter(
        F.col("key_").isin(*keys)
    )
    return samples.get_oldest_samples(
        export.table("api_history"), items_df, since, until, limit
    )


def approx_sample_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail percentiles of each numeric item."""
    export = ParquetExport(spark, data_dir)
    return samples.estimate_percentiles(export.table("api_history"), export.items())


def busy_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-CPU intervals of at least 30 minutes, with their CPU load and peak memory usage."""
    export = ParquetExport(spark, data_dir)
    return utilisation.find_busy_intervals(export.table("api_history"), export.items())
