"""Merge-on-read tables that streams maintain by appending only each batch's changes."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.storage import Store, repartition_for_write

_REVISION = "_revision"


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that applies ``merge`` to its rows on read and during compaction.

    ``merge`` must give the same result regardless of how its input was previously split and partially merged.
    """

    name: str
    merge: Callable[[DataFrame], DataFrame]
    partition: Callable[[], Column] | None = None

    def add(self, store: Store, df: DataFrame) -> list[int]:
        """Append ``df`` and return the partitions written."""
        if self.partition is None:
            store.append(self.name, df)
            store.merge_small_folders(self.name, self.merge)
            return []
        partitions = store.append_partitions(
            self.name, repartition_for_write(df, self.partition()), self.partition()
        )
        store.merge_small_folders(self.name, self.merge, self.partition())
        return partitions

    def read(
        self, store: Store, partitions: Collection[int] | None = None
    ) -> DataFrame:
        return self.merge(store.read(self.name, partitions=partitions))


class UpsertTable(MergeOnReadTable):
    """A merge-on-read table in which a batch's rows replace all earlier rows with the same ``key``."""

    def __init__(
        self,
        name: str,
        key: Sequence[str],
        partition: Callable[[], Column] | None = None,
    ):
        def keep_latest_revision(df: DataFrame) -> DataFrame:
            revision_rank = F.rank().over(
                Window.partitionBy(*key).orderBy(F.desc(_REVISION))
            )
            return df.withColumn("_age", revision_rank).filter("_age = 1").drop("_age")

        super().__init__(name, keep_latest_revision, partition)

    def add(self, store: Store, df: DataFrame) -> list[int]:
        revision_key = f"{self.name}{_REVISION}"
        store.marks[revision_key] = store.marks.get(revision_key, 0) + 1
        return super().add(
            store,
            df.withColumn(_REVISION, F.lit(store.marks[revision_key]).cast("bigint")),
        )

    def read(
        self, store: Store, partitions: Collection[int] | None = None
    ) -> DataFrame:
        return super().read(store, partitions).drop(_REVISION)
