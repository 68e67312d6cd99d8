"""Ranking, percentile and rolling-window operators that avoid sorting a whole table or skewed group in one task."""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import integer_divide
from fleetgauge.functions.times import floor_to
from fleetgauge.operators.skew import salted_join
from fleetgauge.storage import materialize

# Number of low bits in which monotonically_increasing_id() stores the row's position within its partition.
_POSITION_BITS = 33
# The relative rank error of approx_percentile is at most 1/accuracy.
_SKETCH_ACCURACY = 10_000


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str | Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    For limits up to 1,000, Spark also applies the limit before the shuffle, which reduces skew from large groups.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= limit)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str | Column], rank_col: str
) -> DataFrame:
    """Add a 1-based global row number in ``rank_col``.

    Range partitions are sorted and numbered in parallel, then offset by the sizes of the preceding partitions.
    Range boundaries are sampled, so the partitions are materialized to keep them stable across task retries.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        partitioned.withColumn("_slot", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_slot", _POSITION_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
        )
    )
    position = F.col("_slot").bitwiseAND((1 << _POSITION_BITS) - 1)
    return indexed.withColumn(
        rank_col, F.get(F.lit(offsets), partition_id) + position
    ).drop("_slot")


def aggregate_with_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    aggs: Sequence[Column],
    spread_by: Sequence[str],
) -> DataFrame:
    """Compute ``aggs`` and exact nearest-rank percentiles of ``value_col`` per group.

    ``percentiles`` maps output column names to percentages. Null values are skipped and keys must not be null.
    Spark's exact ``percentile`` collects every distinct value of a group in one task. Instead, a mergeable sketch
    first bounds each percentile, and a second pass over ``df`` sorts only the values within those bounds, less
    than 0.1% of a large group. ``spread_by`` is passed to ``salted_join``.
    """
    margin = 2 / _SKETCH_ACCURACY
    bounds = [
        min(max(p / 100 + offset, 0.0), 1.0)
        for p in percentiles.values()
        for offset in (-margin, margin)
    ]
    sketch = F.approx_percentile(value_col, bounds, _SKETCH_ACCURACY)
    summary = materialize(
        df.groupBy(*keys).agg(
            *aggs, F.count(value_col).alias("_n"), sketch.alias("_at")
        )
    )

    brackets = [
        F.struct(
            F.lit(name).alias("_name"),
            integer_divide(F.col("_n") * percent + 99, 100).alias("_rank"),
            F.get("_at", 2 * index).alias("_low"),
            F.get("_at", 2 * index + 1).alias("_high"),
        )
        for index, (name, percent) in enumerate(percentiles.items())
    ]
    group_brackets = summary.select(*keys, F.array(*brackets).alias("_brackets"))
    # Values below the lower bound are grouped into a single null row, which sorts first.
    bounded_value = F.when(F.col("_value") >= F.col("_low"), F.col("_value"))
    histogram = (
        salted_join(df, group_brackets, keys, spread_by=spread_by)
        .select(*keys, F.col(value_col).alias("_value"), F.inline("_brackets"))
        .filter("_value <= _high")
        .groupBy(*keys, "_name", "_rank", bounded_value.alias("_value"))
        .count()
    )
    reaches_rank = F.sum("count").over(
        Window.partitionBy(*keys, "_name").orderBy("_value")
    ) >= F.col("_rank")
    exact_percentiles = (
        histogram.withColumn("_value", F.when(reaches_rank, F.col("_value")))
        .groupBy(*keys)
        .agg(
            *(
                F.min(F.when(F.col("_name") == name, F.col("_value"))).alias(name)
                for name in percentiles
            )
        )
    )
    return summary.drop("_n", "_at").join(exact_percentiles, list(keys), "left")


def with_rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    window_seconds: int,
    aggs: Mapping[str, tuple[Callable, str]],
) -> DataFrame:
    """Add rolling aggregates per key over the trailing ``window_seconds``, including the current row.

    ``df`` must have a ``clock`` column and be pre-aggregated to a few rows per key and second. ``aggs`` maps
    output column names to ``(F.sum | F.min | F.max, column)``.

    Time is bucketed into blocks of ``window_seconds``, so a trailing window is a prefix of one block plus a suffix
    of the previous block. Both are running aggregates, so the cost is linear, whereas a sliding frame would
    recompute every window. No window partition holds more than two blocks of a key.
    """
    combiners = {
        F.sum: lambda a, b: F.coalesce(a + b, a, b),
        F.min: F.least,
        F.max: F.greatest,
    }
    duplicated = df.withColumn("_carried", F.explode(F.lit([False, True])))
    is_shifted = F.col("_carried")
    bucketed = duplicated.withColumn(
        "_at", F.col("clock") + F.when(is_shifted, window_seconds).otherwise(0)
    )
    bucketed = bucketed.withColumn("_block", floor_to(F.col("_at"), window_seconds))

    block_window = Window.partitionBy(*keys, "_block")
    prefix_window = block_window.orderBy("_at").rangeBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = block_window.orderBy(F.desc("_at")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    columns = {
        name: combiners[agg_func](
            agg_func(F.when(~is_shifted, F.col(column))).over(prefix_window),
            agg_func(F.when(is_shifted, F.col(column))).over(suffix_window),
        )
        for name, (agg_func, column) in aggs.items()
    }
    return (
        bucketed.withColumns(columns)
        .filter(~is_shifted)
        .drop("_carried", "_at", "_block")
    )
