"""Build warehouse layers from an export, as lazy DataFrames for queries or as scratch stores for jobs."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.times import DAY, day_start
from fleetgauge.operators.capacity import DEFAULT_RULES, filesystem_daily
from fleetgauge.operators.inventory import (
    build_item_snapshot,
    parse_item_keys,
    filter_volume_usage,
)
from fleetgauge.operators.rollups import build_metric_hours
from fleetgauge.plans.extract import TRENDS_TABLE, bootstrap_trends, replace_items
from fleetgauge.queries.defaults import EXPORTED_AT
from fleetgauge.sources.export import ParquetExport
from fleetgauge.storage import Store


def load_parsed_items(export: ParquetExport) -> DataFrame:
    return parse_item_keys(build_item_snapshot(export.items(), EXPORTED_AT))


def load_metric_hours(export: ParquetExport, item_condition: Column) -> DataFrame:
    """Return silver metric hours for matching items. Filtering items first keeps other rows out of the shuffle."""
    return build_metric_hours(
        export.table(TRENDS_TABLE), load_parsed_items(export).filter(item_condition)
    )


def load_filesystem_daily(
    export: ParquetExport, date_range: tuple[date, date] | None = None
) -> DataFrame:
    """Return the daily filesystem mart, optionally limited to an inclusive ``date_range``.

    Duplicates of an hourly rollup share the same ``clock``, so the filter can be pushed down to the scan.
    """
    trends_df = export.table(TRENDS_TABLE)
    if date_range:
        trends_df = trends_df.filter(
            F.col("clock").between(
                day_start(date_range[0]), day_start(date_range[1]) + DAY - 1
            )
        )
    return filesystem_daily(
        build_metric_hours(trends_df, filter_volume_usage(load_parsed_items(export)))
    )


def trend_days(export: ParquetExport, as_of: date) -> DataFrame:
    """Return the ``load_filesystem_daily`` rows in the trend window for ``as_of``."""
    return load_filesystem_daily(export, DEFAULT_RULES.trend_window(as_of))


def create_working_warehouse(export: ParquetExport) -> Store:
    """Create a scratch warehouse seeded with the export's bronze rollups, ready for further loads."""
    store = Store.scratch(export.spark, "warehouse")
    bootstrap_trends(store, export.path(TRENDS_TABLE), export.table(TRENDS_TABLE))
    return store


def create_bronze_warehouse(export: ParquetExport) -> Store:
    """Create a scratch warehouse with both bronze tables, ready for model builds."""
    store = Store.scratch(export.spark, "warehouse")
    with store.transaction():
        store.link(
            TRENDS_TABLE, [export.path(TRENDS_TABLE)], export.table(TRENDS_TABLE).schema
        )
        replace_items(export, store, EXPORTED_AT)
    return store


def stored_as(table_name: str, df: DataFrame, **marks) -> DataFrame:
    """Write ``df`` to a table in a new scratch store and return the stored table."""
    store = Store.scratch(df.sparkSession, table_name)
    with store.transaction():
        store.marks.update(marks)
        return store.replace(table_name, df)
