"""Bronze rollup compaction: archive superseded duplicates and partition the remaining rows by day.

Most item-hours have no duplicates, so map-side aggregation saves little and makes each task hold every row it scans.
The rows are repartitioned first instead, with the number of partitions scaled to the row count.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.times import DAY, floor_to, utc_timestamp
from fleetgauge.operators.rollups import (
    ROLLUP_KEY,
    MEASURE_COLUMNS,
    deduplicate_rollups,
    get_superseded_rollups,
)
from fleetgauge.operators.skew import salted_join
from fleetgauge.plans.extract import TRENDS_TABLE
from fleetgauge.sources.schemas import BRONZE_TRENDS
from fleetgauge.storage import Store

ARCHIVE_TABLE = "archived_trends"
ROWS_PER_TASK = 1_000_000

_COMPACTED_MARK = "compacted_trends"


def compact_trends(store: Store) -> None:
    """Deduplicate rollups by item and hour in the day partitions that changed since the last compaction.

    Silver and gold results and the load cursor are unaffected. The table and its archive are updated in one commit,
    and only if their combined row count is unchanged.
    """
    changed_days = store.changed_partitions(
        TRENDS_TABLE, store.marks.get(_COMPACTED_MARK)
    )
    day_partition = floor_to(F.col("clock"), DAY)
    if changed_days == []:
        return

    def count_stored_rows() -> int:
        return (
            store.read(TRENDS_TABLE, BRONZE_TRENDS, changed_days)
            .union(store.read(ARCHIVE_TABLE, BRONZE_TRENDS, changed_days))
            .count()
        )

    trends = store.read(TRENDS_TABLE, BRONZE_TRENDS, changed_days)
    rows_before = count_stored_rows()
    with store.transaction():
        # Range partitioning co-locates an hour's duplicates and clusters rows by day, so one shuffle serves both tables.
        repartitioned = trends.repartitionByRange(
            _compute_num_partitions(trends), "clock", "itemid"
        )
        deduplicated = deduplicate_rollups(repartitioned).withColumn(
            "table", F.lit(TRENDS_TABLE)
        )
        superseded = get_superseded_rollups(repartitioned).withColumn(
            "table", F.lit(ARCHIVE_TABLE)
        )
        store.drop(TRENDS_TABLE, changed_days)
        store.route(
            deduplicated.unionByName(superseded),
            F.col("table"),
            dict.fromkeys((TRENDS_TABLE, ARCHIVE_TABLE), trends.columns),
            day_partition,
        )
        if (rows_after := count_stored_rows()) != rows_before:
            raise RuntimeError(
                f"compaction would turn {rows_before} rows into {rows_after}"
            )
        store.marks[_COMPACTED_MARK] = store.fingerprints(TRENDS_TABLE)


def describe_compaction(store: Store) -> DataFrame:
    """Summarise a compacted store by day: retained rows, archived rows, and archived rows that differ from the retained one."""
    retained = store.read(TRENDS_TABLE, BRONZE_TRENDS)
    archive = store.read(ARCHIVE_TABLE, BRONZE_TRENDS)
    num_partitions = _compute_num_partitions(retained.union(archive))
    measures = F.struct(*MEASURE_COLUMNS)
    archived_versions = (
        archive.repartition(num_partitions, *ROLLUP_KEY)
        .groupBy(*ROLLUP_KEY, measures.alias("version"))
        .count()
    )
    retained_versions = retained.repartition(num_partitions, *ROLLUP_KEY).select(
        *ROLLUP_KEY, measures.alias("winner")
    )
    day = utc_timestamp(floor_to(F.col("clock"), DAY)).alias("day")
    archived_stats = (
        salted_join(
            archived_versions, retained_versions, ROLLUP_KEY, spread_by=["version"]
        )
        .groupBy(day)
        .agg(
            F.sum("count").alias("rows_archived"),
            F.expr("sum(if(version = winner, 0, count))").alias("differing_rows"),
        )
    )
    retained_stats = (
        retained.select("*", day)
        .repartition(num_partitions, "day", "itemid")
        .groupBy("day")
        .agg(
            F.count("*").alias("rows_kept"),
            F.count_distinct("itemid").alias("items"),
            F.sum("num").alias("samples"),
            F.max("_loaded_at").alias("last_loaded_at"),
        )
    )
    count_cols = ["rows_kept", "rows_archived", "differing_rows", "items", "samples"]
    return (
        retained_stats.join(archived_stats, "day", "left")
        .fillna(0, count_cols)
        .select("day", *count_cols, "last_loaded_at")
    )


def _compute_num_partitions(df: DataFrame) -> int:
    return max(
        math.ceil(df.count() / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
