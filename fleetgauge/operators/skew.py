"""Skew-resistant joins of fact tables to dimension tables.

Dimensions grow with the fleet, so none is broadcast without a size check. A dimension within the session's broadcast
threshold uses a regular join, and Spark broadcasts it. For a larger one, the fact rows are counted per join key
first, and hot keys are handled separately.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.storage import materialize, materialize_with_metrics

# A key is hot if it has at least half the rows of an average task, and enough rows for the skew to matter.
HOT_SHARE_OF_A_TASK = 0.5
MIN_HOT_ROWS = 1_000
# Minimum number of salt buckets for each average task's worth of rows in a hot key.
SALT_BUCKETS_PER_TASK = 8
# Target output size per task in ``fan_out_join``; may be exceeded once the task count reaches its cap.
FAN_OUT_BYTES = 128 * 2**20


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    census: DataFrame | None = None,
) -> DataFrame:
    """Join with salted hot keys; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    The salt is a hash of ``spread_by``, so it is deterministic across task retries. A hot key's dimension rows are
    replicated to each of its salt buckets. ``census`` is a cheaper proxy for ``facts`` used to detect hot keys; it
    affects only the partition balance, never the result.
    """
    on = tuple(on)
    census = facts if census is None else census
    skip_salting = fits_in_broadcast(dimension) or fits_in_broadcast(census, times=10)
    hot_keys = {} if skip_salting else _find_hot_keys(census, on)
    if not hot_keys:
        return facts.join(dimension, list(on), how)

    # Round bucket counts up to a power of two so that each row is tested against only a few sets of keys.
    keys_by_bucket_count = defaultdict(list)
    for key_hash, task_load in hot_keys.items():
        keys_by_bucket_count[
            2 ** math.ceil(math.log2(task_load * SALT_BUCKETS_PER_TASK))
        ].append(key_hash)
    num_buckets = F.coalesce(
        *(
            F.when(_is_hot_key(on, keys), count)
            for count, keys in keys_by_bucket_count.items()
        ),
        F.lit(1),
    )
    salted = facts.withColumn("_salt", F.pmod(F.hash(*spread_by), num_buckets))
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def fan_out_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    size: Column,
) -> DataFrame:
    """Inner join small fact rows to a dimension with one large row, of ``size`` bytes, per key.

    Spark picks the join strategy and task count from the input sizes, but the output can be far larger, so keys are
    salted by their estimated output size. Both inputs are scanned more than once, so pass materialized tables.
    """
    on, spark = list(on), facts.sparkSession
    key_counts = (
        facts.groupBy(*on).count().join(dimension.select(*on, size.alias("_size")), on)
    )
    output_bytes = (F.col("count") * F.greatest("_size", F.lit(1))).alias("_bytes")
    key_sizes, metrics = materialize_with_metrics(
        key_counts.select(*on, output_bytes), total=F.sum("_bytes")
    )
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )

    bucket_counts = key_sizes.select(
        *on,
        F.least(F.ceil(F.col("_bytes") / FAN_OUT_BYTES), F.lit(num_partitions)).alias(
            "_pieces"
        ),
    )
    salted = salted_join(facts, bucket_counts, on, spread_by=spread_by).withColumn(
        "_piece", F.pmod(F.xxhash64(*spread_by), "_pieces")
    )
    salt_buckets = bucket_counts.select(
        *on, F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1)).alias("_piece")
    )
    # A join buffers all the matches of a streamed row in memory. A sort-merge join streams its left side, so with
    # the large rows on the right, they are replicated one at a time.
    replicated = salt_buckets.join(dimension.hint("merge"), on)
    join_keys = [*on, "_piece"]
    if (metrics["total"] or 0) > FAN_OUT_BYTES:
        # Set an explicit partition count, or AQE would coalesce these small partitions.
        salted = salted.repartition(num_partitions, *join_keys)
        replicated = replicated.repartition(num_partitions, *join_keys)
    return salted.join(replicated.hint("merge"), join_keys).drop("_piece", "_pieces")


def semi_join_and_transform(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    then: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Semi-join ``facts`` to ``dimension`` and apply ``then``, which must process each key independently.

    Intended for raw facts, whose hot keys may consist of exact duplicates that salting cannot distribute. Hot keys
    use a broadcast join, so that ``then`` can aggregate them map-side. All other rows are shuffled by key once,
    and ``then`` reuses that partitioning without another shuffle.
    """
    on, dimension_keys = list(on), dimension.select(*on)
    if not fits_in_broadcast(dimension_keys):
        # Spark's size estimate ignores filters, so the keys may turn out small enough to broadcast once materialized.
        dimension_keys = materialize(dimension_keys)
    hot_keys = (
        {} if fits_in_broadcast(dimension_keys) else _find_hot_keys(facts, tuple(on))
    )
    if not hot_keys:
        return then(facts.join(dimension_keys, on, "left_semi"))

    is_hot = _is_hot_key(on, hot_keys)
    # Safe to broadcast: by definition, there are at most two hot keys per shuffle partition.
    hot_dimension_keys = F.broadcast(dimension_keys.filter(is_hot).distinct())
    non_hot_facts = facts.filter(~is_hot).join(dimension_keys, on, "left_semi")
    return then(non_hot_facts).union(
        then(facts.filter(is_hot).join(hot_dimension_keys, on, "left_semi"))
    )


def fits_in_broadcast(df: DataFrame, times: int = 1) -> bool:
    """Check whether the estimated size, multiplied by ``times``, is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return times * estimate_size_bytes(df) <= threshold


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


# Cached because iterative jobs join the same facts repeatedly, and only need to count their keys once.
@lru_cache(maxsize=16)
def _find_hot_keys(facts: DataFrame, on: tuple[str, ...]) -> dict[int, float]:
    """Map the hash of each hot key to its row count, as a multiple of the average rows per task."""
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = facts.groupBy(F.xxhash64(*on).alias("key_hash")).count()
    key_loads = key_counts.withColumn(
        "tasks",
        F.try_divide(
            F.col("count") * num_partitions, key_counts.agg(F.sum("count")).scalar()
        ),
    )
    hot_keys = key_loads.filter(
        (F.col("tasks") >= HOT_SHARE_OF_A_TASK) & (F.col("count") >= MIN_HOT_ROWS)
    )
    return dict(hot_keys.select("key_hash", "tasks").collect())


def _is_hot_key(on: Sequence[str], key_hashes: Iterable[int]) -> Column:
    return F.xxhash64(*on).isin(*key_hashes)
