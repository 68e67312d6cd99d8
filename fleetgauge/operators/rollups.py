"""Hourly rollups: validation at ingestion, deduplication per item and hour, and load audits.

The bronze table is append-only, so it may hold many rows for the same hour. Deduplication uses an aggregation, which
runs partially before the shuffle; after that an item has one row per hour, and joins on ``itemid`` are not skewed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import parse_digits, parse_number
from fleetgauge.functions.times import (
    HOUR,
    epoch_seconds_to_day,
    epoch_day_to_timestamp,
    utc_timestamp,
)
from fleetgauge.operators.skew import semi_join_and_transform

ROLLUP_KEY = ("itemid", "clock")
VALUE_COLUMNS = ("value_min", "value_avg", "value_max")
MEASURE_COLUMNS = ("num", *VALUE_COLUMNS)

_DEDUP_ORDER = ("_loaded_at", *MEASURE_COLUMNS)


def validate_rollups(raw_rollups: DataFrame) -> DataFrame:
    """Parse the measures and any string key columns as numbers, defaulting null measures to 0.

    Malformed rows are kept, with a ``reason`` and their original fields as JSON in ``record``.
    """
    zero = F.lit("0")
    parsed_columns = {
        name: parse_digits(F.col(name), "bigint")
        for name in ROLLUP_KEY
        if (name, "string") in raw_rollups.dtypes
    }
    parsed_columns["num"] = parse_digits(F.coalesce("num", zero), "int")
    parsed_columns |= {
        name: parse_number(F.coalesce(name, zero)) for name in VALUE_COLUMNS
    }

    fields = (*ROLLUP_KEY, *MEASURE_COLUMNS)
    reason = F.coalesce(
        *(F.when(F.isnull(name), f"malformed {name}") for name in fields)
    )
    validated = (
        raw_rollups.withColumn("record", F.struct(*fields))
        .withColumns(parsed_columns)
        .withColumn("reason", reason)
    )
    return validated.withColumn(
        "record", F.when(F.isnotnull("reason"), F.to_json("record"))
    )


def summarize_malformed_rollups(raw_rollups: DataFrame) -> DataFrame:
    """Return the count and time range of the rollups that ``validate_rollups`` rejects, per item and ``reason``."""
    return (
        validate_rollups(raw_rollups)
        .filter("reason IS NOT NULL")
        .groupBy("itemid", "reason")
        .agg(
            F.count("*").alias("rollups"),
            F.min("clock").alias("first_clock"),
            F.max("clock").alias("last_clock"),
        )
    )


def deduplicate_rollups(trends: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the latest record for each item and hour, plus ``extra_aggs`` computed over all its versions.

    Rows from the same load share ``_loaded_at``, so ties are broken by the highest measures.
    """
    latest_record = F.max(F.struct(*_DEDUP_ORDER)).alias("winner")
    grouped = trends.groupBy(*ROLLUP_KEY).agg(
        latest_record, *(agg.alias(name) for name, agg in extra_aggs.items())
    )
    return grouped.select(
        *ROLLUP_KEY,
        *(f"winner.{name}" for name in (*MEASURE_COLUMNS, "_loaded_at")),
        *extra_aggs,
    )


def get_superseded_rollups(trends: DataFrame) -> DataFrame:
    """Return the rows that ``deduplicate_rollups`` drops, including exact duplicates of the latest record."""
    row_number = F.row_number().over(
        Window.partitionBy(*ROLLUP_KEY).orderBy(*map(F.desc, _DEDUP_ORDER))
    )
    return trends.withColumn("_place", row_number).filter("_place > 1").drop("_place")


def build_metric_hours(trends: DataFrame, items: DataFrame) -> DataFrame:
    """Build ``silver_metric_hours``: deduplicated rollups of the given silver items, with timestamps and metadata."""
    clock = F.col("clock")
    metric_hours = semi_join_and_transform(
        trends,
        items,
        ["itemid"],
        then=lambda df: deduplicate_rollups(df).join(items, "itemid"),
    )
    return metric_hours.select(
        "itemid",
        "hostid",
        "host",
        F.col("name").alias("item_name"),
        "metric_family",
        "filesystem",
        "measurement_mode",
        "units",
        "is_internal",
        utc_timestamp(clock).alias("hour_ts"),
        epoch_day_to_timestamp(epoch_seconds_to_day(clock)).alias("day"),
        clock.alias("clock_epoch"),
        F.col("num").alias("sample_count"),
        *VALUE_COLUMNS,
        "_loaded_at",
    )


def merge_reload(stored: DataFrame, reloaded: DataFrame) -> DataFrame:
    """Upsert reloaded rollups into the stored history; ``origin`` marks each hour as stored, added or reloaded."""
    combined = stored.withColumn("fresh", F.lit(False)).unionByName(
        reloaded.withColumn("fresh", F.lit(True))
    )
    origin = (
        F.when(F.bool_and("fresh"), "added")
        .when(F.bool_or("fresh"), "reloaded")
        .otherwise("stored")
    )
    return deduplicate_rollups(combined, origin=origin)


def audit_loads(trends: DataFrame, loaded_items: DataFrame) -> DataFrame:
    """Count the new, revised and unchanged hours of each load, and the orphaned hours that have no current item."""
    versions = trends.groupBy(*ROLLUP_KEY, "_loaded_at").agg(
        F.count("*").alias("copies"), F.max(F.struct(*MEASURE_COLUMNS)).alias("version")
    )
    previous_version = F.lag("version").over(
        Window.partitionBy(*ROLLUP_KEY).orderBy("_loaded_at")
    )
    item_stats = (
        versions.withColumn("earlier", previous_version)
        .groupBy("itemid", "_loaded_at")
        .agg(
            F.sum("copies").alias("rows_loaded"),
            F.count("*").alias("hours"),
            F.min("clock").alias("first_clock"),
            F.max("clock").alias("last_clock"),
            F.expr("count_if(earlier IS NULL)").alias("new_hours"),
            F.expr("count_if(earlier != version)").alias("revised_hours"),
        )
    )
    return (
        item_stats.join(
            loaded_items.select("itemid", F.lit(True).alias("known")), "itemid", "left"
        )
        .groupBy("_loaded_at")
        .agg(
            F.sum("rows_loaded").alias("rows_loaded"),
            F.sum("hours").alias("hours"),
            F.min("first_clock").alias("first_clock"),
            F.max("last_clock").alias("last_clock"),
            F.sum("new_hours").alias("new_hours"),
            F.sum("revised_hours").alias("revised_hours"),
            F.expr("sum(hours - new_hours - revised_hours)").alias("unchanged_hours"),
            F.expr("sum(if(known, 0, hours))").alias("orphan_hours"),
        )
    )


def reconcile_rollups(raw_rollups: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the hours that differ between the server and the warehouse, within their overlapping time range."""
    # Collect the bounds first so that they are pushed down to both scans as literal filters.
    bounds = raw_rollups.select(F.min("clock").alias("since")).unionByName(
        stored.select(F.max("clock").alias("until")), allowMissingColumns=True
    )
    since, until = bounds.select(F.max("since"), F.max("until")).first()
    in_overlap = F.col("clock").between(since, until)

    server_rollups = validate_rollups(raw_rollups.filter(in_overlap)).select(
        *ROLLUP_KEY, F.struct(*MEASURE_COLUMNS).alias("server"), "reason", "visible_at"
    )
    warehouse_rollups = deduplicate_rollups(stored.filter(in_overlap)).select(
        *ROLLUP_KEY, F.struct(*MEASURE_COLUMNS).alias("stored")
    )
    finding = (
        F.when(F.isnotnull("reason"), "unreadable")
        .when(F.isnull("stored"), "missing")
        .when(F.isnull("server"), "extra")
        .when(F.col("server") != F.col("stored"), "changed")
    )
    compared = server_rollups.join(warehouse_rollups, list(ROLLUP_KEY), "full").select(
        *ROLLUP_KEY,
        finding.alias("finding"),
        F.when(F.isnull("reason"), F.col("server.value_avg")).alias("server_avg"),
        F.col("stored.value_avg").alias("stored_avg"),
        (F.col("visible_at") - F.col("clock") - HOUR).alias("late_seconds"),
    )
    return compared.filter("finding IS NOT NULL")
