"""Shared helpers for the corpus operators: materialisation, row keys, and partitioning documents into chunks."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.repeated_rows import profile_skew
from fleetgauge.operators.ordering import top_n_per_group
from fleetgauge.operators.skew import estimate_size_bytes, semi_join_and_transform
from fleetgauge.storage import materialize, materialize_with_metrics

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Less text than this does not justify the overhead of a separate task.
_MIN_BYTES_PER_TASK = 512 << 10
# An input with less than this per core may be a single row group, which only one task can read.
_SMALL_INPUT_BYTES_PER_CORE = 4 << 20


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to shared storage, and clean up its shuffle files.

    A shuffle of texts is as large as the corpus, and Spark would otherwise retain each one until the job ends.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


def materialise_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialise``, but also return aggregate metrics computed in the same pass."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize_with_metrics(df, **metrics)


def row_key() -> Column:
    """Build a key that identifies a document even if its id is null or reused. Only duplicate rows share a key."""
    # Match the type of a stored key, so that joins need no cast and later steps can reuse the partitioning.
    return (
        F.struct("doc_id", F.xxhash64("text"))
        .cast("struct<doc_id: bigint, text_hash: bigint>")
        .alias("row_key")
    )


def filter_by_row_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``row_key`` in ``keys_df``."""

    def deduplicate(df: DataFrame) -> DataFrame:
        tiebreaker = F.col("row").dropFields("text").cast("string")
        return top_n_per_group(df, ["row_key"], [tiebreaker], 1, "repeat").select(
            "row.*"
        )

    return semi_join_and_transform(
        docs.select(row_key(), F.struct("*").alias("row")),
        keys_df,
        ["row_key"],
        then=deduplicate,
    )


def deterministic_uniform(seed: int, *columns: str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the columns, so reruns are reproducible."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores. Large inputs, and those too small to split, are left unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    should_repartition = (
        _MIN_BYTES_PER_TASK
        < estimate_size_bytes(df)
        < num_cores * _SMALL_INPUT_BYTES_PER_CORE
    )
    return df.repartition(num_cores) if should_repartition else df


def assign_chunks(
    docs: DataFrame, chunk_bytes: int, *extra_cols: str
) -> tuple[DataFrame, int]:
    """Return ``doc_id``, ``text`` and ``extra_cols`` with a ``chunk`` id, plus the total size of all rows in bytes.

    Rows are hash-partitioned by id and text, so a chunk holds about ``chunk_bytes`` regardless of corpus size,
    copies of a text are spread across chunks, and every pass sees the same chunks. Duplicates of a single row are
    also spread once they would fill a chunk.
    """
    skew_profile = profile_skew(docs, chunk_bytes)
    total_bytes = skew_profile.total_bytes
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    num_chunks = max(
        1,
        math.ceil(total_bytes / chunk_bytes),
        min(num_cores, total_bytes // _MIN_BYTES_PER_TASK),
    )
    numbered = skew_profile.numbered(
        docs.select(F.col("doc_id").cast("bigint"), "text", *extra_cols)
    )
    chunk_id = F.pmod(F.xxhash64("doc_id", "text", "repeat"), F.lit(num_chunks)).cast(
        "int"
    )
    return (
        numbered.select(chunk_id.alias("chunk"), "doc_id", "text", *extra_cols),
        total_bytes,
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
