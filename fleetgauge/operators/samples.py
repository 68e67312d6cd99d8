"""Transformations of raw samples, the largest table.

A single item may account for a third of the rows, and any row may be duplicated. Deduplication therefore shuffles
on the full sample key, which distributes a hot item evenly, and samples are pre-aggregated or pruned before they
are shuffled by item.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.lists import first_element_field
from fleetgauge.functions.numbers import is_number, integer_divide, round_half_away
from fleetgauge.functions.times import HOUR, MINUTE, ceil_to, floor_to, utc_timestamp
from fleetgauge.operators.inventory import enabled_items, filter_by_value_type
from fleetgauge.operators.ordering import top_n_per_group
from fleetgauge.operators.rollups import deduplicate_rollups
from fleetgauge.operators.skew import salted_join, semi_join_and_transform
from fleetgauge.storage import materialize_with_count

SAMPLE_ORDER = ("clock", "ns")
TREND_HOURS = 6
MAX_TREND_SAMPLES = 200
# Order-dependent operations on an item's samples run per time bucket of this length; the results are then merged.
TIME_BUCKET_SECONDS = 5 * MINUTE

_CUTOFF_BUCKETS = 1_024


def parsed_samples(history: DataFrame) -> DataFrame:
    """Return the samples with a numeric ``value``, cast to double."""
    value = F.col("value")
    return history.filter(is_number(value)).select(
        "itemid", *SAMPLE_ORDER, value.try_cast("double")
    )


def numeric_samples(history: DataFrame) -> DataFrame:
    """Return ``parsed_samples`` with duplicates removed."""
    return parsed_samples(history).distinct()


def get_item_samples(history: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``numeric_samples`` for the given items only."""
    return semi_join_and_transform(history, items, ["itemid"], then=numeric_samples)


def aggregate_samples_hourly(samples: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute the count, min, mean and max of ``numeric_samples`` per item and hour, like the server's rollups."""
    hourly = samples.groupBy(
        "itemid", floor_to(F.col("clock"), HOUR).alias("hour")
    ).agg(
        F.count("*").cast("int").alias("num"),
        F.min("value").alias("value_min"),
        F.avg("value").alias("value_avg"),
        F.max("value").alias("value_max"),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )
    return hourly.withColumnRenamed("hour", "clock")


def build_hourly_rollups(history: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate the raw samples of all numeric items into hourly rollups."""
    return aggregate_samples_hourly(numeric_samples(history)).join(
        filter_by_value_type(items), "itemid", "left_semi"
    )


def estimate_percentiles(
    history: DataFrame, items: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of each numeric item, using mergeable quantile sketches."""
    percentiles = F.approx_percentile("value", [0.5, 0.95, 0.99], round(1 / rank_error))
    item_stats = (
        numeric_samples(history)
        .groupBy("itemid")
        .agg(
            F.count("*").alias("samples"),
            F.min("value").alias("value_min"),
            F.max("value").alias("value_max"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(("p50", "p95", "p99"))
            ),
        )
    )
    return item_stats.join(filter_by_value_type(items), "itemid", "left_semi")


def summarize_recent_trends(
    history: DataFrame,
    items: DataFrame,
    as_of_times: Sequence[int],
    hours: int = TREND_HOURS,
    limit: int = MAX_TREND_SAMPLES,
) -> DataFrame:
    """Summarize the latest ``limit`` samples of each numeric item in the lookback window ending at its ``as_of``.

    An item may appear with several ``as_of`` values; ``as_of_times`` must list every value that occurs.
    """
    numeric_items = filter_by_value_type(items)
    clock = F.col("clock")
    newest_first = [F.desc(name) for name in SAMPLE_ORDER]
    samples = get_item_samples(
        history.filter(
            clock.between(min(as_of_times) - hours * HOUR, max(as_of_times))
        ),
        numeric_items,
    )
    if len(as_of_times) == 1:
        candidates = samples.withColumn("as_of", F.lit(as_of_times[0]).cast("bigint"))
    else:
        # Only the latest samples between two consecutive as-of times can affect a later summary, so prune the
        # rest before the join replicates each sample to every window that contains it.
        interval_id = F.size(
            F.filter(F.lit(list(as_of_times)), lambda as_of: as_of >= clock)
        )
        pruned = top_n_per_group(
            samples, ["itemid", interval_id], newest_first, limit, "place"
        )
        candidates = pruned.join(
            numeric_items.select("itemid", "as_of"), "itemid"
        ).filter(clock.between(F.col("as_of") - hours * HOUR, F.col("as_of")))

    latest_samples = top_n_per_group(
        candidates, ["itemid", "as_of"], newest_first, limit, "place"
    )
    summary = latest_samples.groupBy("itemid", "as_of").agg(
        F.lit(hours).alias("window_hours"),
        F.count("*").alias("samples"),
        F.min_by("value", "place").alias("latest"),
        F.max_by("value", "place").alias("first_in_window"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        round_half_away(F.avg("value"), 4).alias("mean"),
    )
    labels = numeric_items.selectExpr(
        "itemid", "as_of", "coalesce(name, '') AS item", "coalesce(units, '') AS units"
    )
    return labels.join(summary, ["itemid", "as_of"])


def get_oldest_samples(
    history: DataFrame, items: DataFrame, since: int, until: int, limit: int
) -> DataFrame:
    """Return the oldest ``limit`` distinct samples of the given items in a time range, with their values unparsed.

    A plain sort and limit would shuffle the whole range, and send ``limit`` rows from every partition to one task.
    Instead, row counts per time bucket determine how much of the range to scan. Duplicates inflate those counts, so
    the cutoff is extended until the limit is reached or the range is exhausted.
    """

    def scan_until(end: int, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return semi_join_and_transform(
            history.filter(F.col("clock").between(since, min(end, until))),
            items,
            ["itemid"],
            transform,
        )

    bucket_seconds = max(until - since, 0) // _CUTOFF_BUCKETS + 1
    bucket_ends = scan_until(
        until,
        lambda df: df.select(ceil_to(F.col("clock"), bucket_seconds).alias("end")),
    )
    bucket_counts = dict(sorted(bucket_ends.groupBy("end").count().collect()))
    target_rows = limit + limit // 4
    while True:
        cutoff = next(
            (
                end
                for end, running_total in zip(
                    bucket_counts, accumulate(bucket_counts.values())
                )
                if running_total >= target_rows
            ),
            until,
        )
        oldest = (
            scan_until(cutoff, lambda df: df.distinct())
            .orderBy("clock", "itemid", "ns")
            .limit(limit)
        )
        oldest, row_count = materialize_with_count(oldest)
        if row_count == limit or cutoff >= until:
            return oldest
        target_rows = 2 * sum(
            count for end, count in bucket_counts.items() if end <= cutoff
        )


def detect_level_changes(
    readings: DataFrame, restart_every: int | None = None
) -> DataFrame:
    """Return each item's first reading and every reading whose ``level`` differs from its ``previous_level``.

    Changes within a time bucket are detected first. Only the first reading of each bucket is then compared
    with the last level of the previous bucket. If ``restart_every`` is set (a multiple of
    ``TIME_BUCKET_SECONDS``), each period of that many seconds is treated as a separate series.
    """
    bucketed = readings.withColumn(
        "_slice", floor_to(F.col("clock"), TIME_BUCKET_SECONDS)
    )
    bucket_window = Window.partitionBy("itemid", "_slice").orderBy(*SAMPLE_ORDER)
    full_bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    level_changed = "NOT (level <=> previous_level)"
    bucket_changes = bucketed.withColumns(
        {
            "previous_level": F.lag("level").over(bucket_window),
            "_closing": F.last("level").over(full_bucket_window),
        }
    ).filter(level_changed)

    # The first rows of an item's buckets share one window partition; resolved rows stay partitioned by bucket.
    resolved_bucket = F.when(F.isnotnull("previous_level"), F.col("_slice"))
    series_keys = (
        ["itemid", floor_to(F.col("clock"), restart_every)]
        if restart_every
        else ["itemid"]
    )
    previous_bucket_level = F.lag("_closing").over(
        Window.partitionBy(*series_keys, resolved_bucket).orderBy("_slice")
    )
    merged = bucket_changes.withColumn(
        "previous_level", F.coalesce("previous_level", previous_bucket_level)
    )
    return merged.filter(level_changed).drop("_slice", "_closing")


def samples_as_metrics(history: DataFrame, items: DataFrame) -> DataFrame:
    """Convert raw samples to the common metric schema: ``source``, ``host``, ``metric``, ``ts``, ``value``."""
    labelled = salted_join(
        numeric_samples(history),
        _get_metric_labels(items),
        ["itemid"],
        spread_by=SAMPLE_ORDER,
        census=history,
    )
    timestamp = F.timestamp_add(
        "MICROSECOND", integer_divide(F.col("ns"), 1_000), utc_timestamp(F.col("clock"))
    )
    return labelled.select(
        F.lit("history").alias("source"),
        "host",
        "metric",
        timestamp.alias("ts"),
        "value",
    )


def rollups_as_metrics(trends: DataFrame, items: DataFrame) -> DataFrame:
    """Convert hourly means to the same schema as ``samples_as_metrics``."""
    labelled = (
        deduplicate_rollups(trends)
        .filter("value_avg IS NOT NULL")
        .join(_get_metric_labels(items), "itemid")
    )
    return labelled.select(
        F.lit("trends").alias("source"),
        "host",
        "metric",
        utc_timestamp(F.col("clock")).alias("ts"),
        F.col("value_avg").alias("value"),
    )


def _get_metric_labels(items: DataFrame) -> DataFrame:
    host = F.coalesce(first_element_field("hosts", "host"), F.lit(""))
    return enabled_items(items).select(
        "itemid", host.alias("host"), F.coalesce("key_", F.lit("")).alias("metric")
    )
