"""Steps that incrementally update rollup and sample tables. Results match the batch jobs for any arrival order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.times import (
    DAY,
    HOUR,
    NANOS_PER_SECOND,
    epoch_seconds,
    floor_to,
)
from fleetgauge.operators.capacity import (
    DEFAULT_RULES,
    VOLUME_KEY,
    CapacityRules,
    filesystem_daily,
)
from fleetgauge.operators.inventory import (
    enabled_items,
    filter_by_value_type,
    filter_volume_usage,
)
from fleetgauge.operators.rollups import deduplicate_rollups, build_metric_hours
from fleetgauge.operators.samples import (
    SAMPLE_ORDER,
    detect_level_changes,
    parsed_samples,
    aggregate_samples_hourly,
)
from fleetgauge.operators.skew import salted_join, semi_join_and_transform
from fleetgauge.plans.extract import land_rollups
from fleetgauge.storage import Store, materialize
from fleetgauge.streaming.deltas import MergeOnReadTable, UpsertTable
from fleetgauge.streaming.runner import Step


def _day_partition() -> Column:
    return floor_to(F.col("clock"), DAY)


def _hour_partition() -> Column:
    return floor_to(F.col("clock"), HOUR)


ARRIVED_TRENDS = "arrived_trends"
ITEM_HOURS = MergeOnReadTable(
    "item_hours",
    lambda df: deduplicate_rollups(df, copies=F.sum("copies")),
    _day_partition,
)
FILESYSTEM_DAILY = UpsertTable(
    "gold_filesystem_daily", [*VOLUME_KEY, "day"], lambda: epoch_seconds(F.col("day"))
)
SAMPLES = MergeOnReadTable("samples", lambda df: df.distinct(), _hour_partition)
HOURLY_ROLLUPS = UpsertTable("hourly_rollups", ["itemid", "clock"], _hour_partition)
# Also stores each hour's first sample with its previous level, even if the level did not change.
LEVEL_CHANGES = UpsertTable("level_changes", ["itemid", "hour"], _hour_partition)
CLOSING_LEVELS = UpsertTable("closing_levels", ["itemid"])


def ingest_rollups(items: DataFrame) -> Step:
    """Validate and land the server's rollups as they become visible, keeping and flagging ``late`` ones."""

    def step(batch_df: DataFrame, store: Store) -> None:
        enabled_df = batch_df.join(enabled_items(items), "itemid", "left_semi")
        flagged_df = enabled_df.withColumn(
            "late", F.col("visible_at") - F.col("clock") > HOUR
        )
        land_rollups(flagged_df.drop("visible_at"), store, ARRIVED_TRENDS)

    return step


def upsert_item_hours(batch_df: DataFrame, store: Store) -> list[int]:
    """Upsert bronze rollups, deduplicated to one row per item and hour. Return the affected day partitions."""
    return ITEM_HOURS.add(store, deduplicate_rollups(batch_df, copies=F.count("*")))


def maintain_filesystem_daily(silver_items: DataFrame) -> Step:
    """Recompute the daily volume mart for the volumes and days whose hourly rollups a batch inserts or updates."""
    volumes = filter_volume_usage(silver_items)
    item_volumes = volumes.select("itemid", *VOLUME_KEY)

    def step(batch_df: DataFrame, store: Store) -> None:
        days = upsert_item_hours(
            semi_join_and_transform(batch_df, volumes, ["itemid"]), store
        )
        affected_df = (
            batch_df.select("itemid", _day_partition().alias("start"))
            .distinct()
            .join(item_volumes, "itemid")
        )
        # A volume may be measured by several items, so include every item of each affected volume.
        item_days = (
            affected_df.drop("itemid")
            .distinct()
            .join(item_volumes, list(VOLUME_KEY))
            .select("itemid", "start")
        )
        hourly_df = store.read(ITEM_HOURS.name, partitions=days).withColumn(
            "start", _day_partition()
        )
        FILESYSTEM_DAILY.add(
            store,
            filesystem_daily(
                build_metric_hours(
                    hourly_df.join(item_days, item_days.columns), volumes
                )
            ),
        )

    return step


def maintain_hourly_rollups(items: DataFrame) -> Step:
    """Recompute the rollups, including each hour's last value, for the items and hours in a batch of samples."""

    def step(batch_df: DataFrame, store: Store) -> None:
        samples, _ = _store_and_get_affected_samples(
            batch_df, filter_by_value_type(items), store
        )
        value_last = F.max_by(
            "value", F.pmod("clock", F.lit(HOUR)) * NANOS_PER_SECOND + F.col("ns")
        )
        HOURLY_ROLLUPS.add(
            store, aggregate_samples_hourly(samples, value_last=value_last)
        )

    return step


def track_volume_levels(
    silver_items: DataFrame, rules: CapacityRules = DEFAULT_RULES
) -> Step:
    """Record each sample at which a volume's level changes. Use ``read_level_changes`` to read the result.

    A late sample can also alter the next level change, even hours later. Each affected item's ``previous_level`` is
    therefore recomputed at every hour boundary from its earliest affected hour onward. Earlier hours are never
    read: the initial level comes from the first stored row in that range, or else the item's stored closing level.
    """
    volumes = filter_volume_usage(silver_items).select("itemid", "host", "filesystem")
    join_keys = ["itemid", "hour"]

    def step(batch_df: DataFrame, store: Store) -> None:
        samples, hours = _store_and_get_affected_samples(batch_df, volumes, store)
        intra_hour_changes = detect_level_changes(
            samples.withColumn("level", rules.level(F.col("value"))), restart_every=HOUR
        )
        enriched_df = salted_join(
            intra_hour_changes,
            volumes,
            ["itemid"],
            spread_by=SAMPLE_ORDER,
            census=batch_df,
        )
        updates_df = materialize(
            enriched_df.withColumn("opens_hour", F.isnull("previous_level"))
        )
        if LEVEL_CHANGES.name not in store.tables():
            LEVEL_CHANGES.add(store, updates_df.limit(0))
            CLOSING_LEVELS.add(
                store, updates_df.limit(0).selectExpr("itemid", "level AS closing")
            )

        earliest_hours = updates_df.groupBy("itemid").agg(F.min("hour").alias("since"))
        partitions_to_read = [
            hour
            for hour in store.partitions(LEVEL_CHANGES.name)
            if hours and hour >= hours[0]
        ]
        stored_df = salted_join(
            LEVEL_CHANGES.read(store, partitions_to_read),
            earliest_hours,
            ["itemid"],
            spread_by=SAMPLE_ORDER,
        )
        stored_df = materialize(stored_df.filter("hour >= since").drop("since"))
        changes_df = updates_df.unionByName(
            stored_df.join(
                updates_df.select(*join_keys).distinct(), join_keys, "left_anti"
            )
        )
        hourly_levels = materialize(
            _get_hourly_closing_levels(
                changes_df, stored_df, CLOSING_LEVELS.read(store)
            )
        )

        joined_df = salted_join(
            changes_df,
            hourly_levels.select(*join_keys, "before"),
            join_keys,
            spread_by=SAMPLE_ORDER,
        )
        previous_level = F.expr("if(opens_hour, before, previous_level)")
        LEVEL_CHANGES.add(
            store,
            joined_df.withColumn("previous_level", previous_level).select(
                *updates_df.columns
            ),
        )
        CLOSING_LEVELS.add(
            store,
            hourly_levels.groupBy("itemid").agg(
                F.max_by("level", "hour").alias("closing")
            ),
        )

    return step


def read_level_changes(store: Store) -> DataFrame:
    changes_df = LEVEL_CHANGES.read(store).filter("NOT (level <=> previous_level)")
    return changes_df.select(
        "itemid",
        *SAMPLE_ORDER,
        "host",
        "filesystem",
        "value",
        "level",
        "previous_level"
    )


def _store_and_get_affected_samples(
    batch_df: DataFrame, items: DataFrame, store: Store
) -> tuple[DataFrame, list[int]]:
    """Store the numeric samples of ``items``. Return all samples for the affected items and hours, and those hours."""
    hours = SAMPLES.add(
        store, semi_join_and_transform(batch_df, items, ["itemid"], then=parsed_samples)
    )
    affected_keys = batch_df.select(
        "itemid", _hour_partition().alias("hour")
    ).distinct()
    stored_df = store.read(SAMPLES.name, partitions=hours).withColumn(
        "hour", _hour_partition()
    )
    return (
        semi_join_and_transform(
            stored_df, affected_keys, ["itemid", "hour"], then=SAMPLES.merge
        ),
        hours,
    )


def _get_hourly_closing_levels(
    changes_df: DataFrame, stored_df: DataFrame, closing_levels: DataFrame
) -> DataFrame:
    """Return the closing ``level`` and the preceding level (``before``) for each item and hour in ``changes_df``."""
    first_stored = (
        stored_df.filter("opens_hour")
        .groupBy("itemid")
        .agg(F.min(F.struct("hour", "previous_level")).alias("first"))
    )
    hourly_levels = changes_df.groupBy("itemid", "hour").agg(
        F.max_by("level", F.struct(*SAMPLE_ORDER)).alias("level")
    )
    hourly_levels = hourly_levels.join(first_stored, "itemid", "left").join(
        closing_levels, "itemid", "left"
    )
    initial_level = F.expr("if(first IS NULL, closing, first.previous_level)")
    previous_level = F.coalesce(
        F.lag("level").over(Window.partitionBy("itemid").orderBy("hour")), initial_level
    )
    return hourly_levels.select(
        "itemid", "hour", "level", previous_level.alias("before")
    )
