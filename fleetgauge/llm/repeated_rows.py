"""Skew handling for hot rows: rows with enough duplicates to overload a single task.

Duplicates have the same id and text, so hash partitioning cannot spread them, and a random salt would change on task
retry. Instead, they are counted with map-side aggregation and regenerated, each with its own index.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TASK_BYTES = 16 << 20
# Caps the number of hashes collected to the driver. The duplicates of any row beyond the cap make up less than
# 1 / MAX_HOT_ROWS of the corpus, and are processed together like ordinary rows.
MAX_HOT_ROWS = 1 << 16

# Added to each row's text size, so that a byte limit also bounds the row count.
_ROW_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class SkewProfile:
    """The total size of all rows and the hashes of the hot rows. Affects only load balancing, never the result."""

    total_bytes: int
    hot_hashes: tuple[int, ...] = ()

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add a ``repeat`` column that indexes the duplicates of each hot row from 0 and is null for other rows."""
        unnumbered = df.withColumn("repeat", F.lit(None).cast("bigint"))
        if not self.hot_hashes:
            return unnumbered
        hot_counts = (
            df.filter(self._is_hot())
            .groupBy(*df.columns)
            .agg(F.count("*").alias("repeats"))
        )
        # Explode in two stages of sqrt(n) each, so that no task generates more than a small share of the duplicates.
        with_step = hot_counts.withColumn("step", F.ceil(F.sqrt("repeats")))
        blocks = with_step.withColumn(
            "first", F.expr("explode(sequence(0, repeats - 1, step))")
        ).repartition("first")
        exploded = blocks.withColumn(
            "repeat",
            F.expr("explode(sequence(first, least(first + step, repeats) - 1))"),
        )
        return unnumbered.filter(~self._is_hot()).union(
            exploded.select(*unnumbered.columns)
        )

    def thinned(self, df: DataFrame) -> DataFrame:
        """Deduplicate only the hot rows, for steps whose result is unaffected by duplicates."""
        if not self.hot_hashes:
            return df
        return df.filter(~self._is_hot()).union(df.filter(self._is_hot()).distinct())

    def _is_hot(self) -> Column:
        return _row_hash().isin(*self.hot_hashes)


def profile_skew(docs: DataFrame, task_bytes: int | None = None) -> SkewProfile:
    """Find hot rows, whose duplicates total more than ``task_bytes``. Only hashes and sizes are shuffled."""
    size = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
        + _ROW_OVERHEAD_BYTES
    )
    stats = docs.groupBy(_row_hash().alias("row_hash")).agg(
        F.count("*").alias("repeats"), F.sum(size).alias("weight")
    )
    is_hot = (F.col("repeats") > 1) & (F.col("weight") > (task_bytes or TASK_BYTES))
    total_bytes, has_hot_rows = stats.agg(F.sum("weight"), F.bool_or(is_hot)).first()
    if not has_hot_rows:
        return SkewProfile(total_bytes or 0)
    top_hot_rows = (
        stats.filter(is_hot).orderBy(F.desc("weight"), "row_hash").limit(MAX_HOT_ROWS)
    )
    return SkewProfile(
        total_bytes, tuple(row.row_hash for row in top_hot_rows.collect())
    )


def _row_hash() -> Column:
    return F.xxhash64(F.col("doc_id").cast("bigint"), "text")
